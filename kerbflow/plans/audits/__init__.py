"""Data quality audits of the feeds and trace files."""

from kerbflow.plans.audits.messages import (
    event_vs_arrival_means,
    feed_health_by_minute,
    late_report_audit,
    map_extent_audit,
    message_rejects,
)
from kerbflow.plans.audits.trace_files import trace_file_audit

__all__ = [
    "event_vs_arrival_means",
    "feed_health_by_minute",
    "late_report_audit",
    "map_extent_audit",
    "message_rejects",
    "trace_file_audit",
]
