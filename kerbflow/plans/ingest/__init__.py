"""Ingest messages, traces and daily loads into stored tables."""

from kerbflow.plans.ingest.archive import vehicle_track_compression
from kerbflow.plans.ingest.merges import (
    history_corrections_upsert,
    zone_summary_incremental_merge,
)
from kerbflow.plans.ingest.reload import fcd_landing
from kerbflow.plans.ingest.trace_loads import (
    ems_trace_to_zone_means,
    fcd_trace_to_lane_counts,
    project_fields,
    strict_trace_load,
)

__all__ = [
    "ems_trace_to_zone_means",
    "fcd_landing",
    "fcd_trace_to_lane_counts",
    "history_corrections_upsert",
    "project_fields",
    "strict_trace_load",
    "vehicle_track_compression",
    "zone_summary_incremental_merge",
]
