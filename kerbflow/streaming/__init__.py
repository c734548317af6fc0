"""Structured Streaming jobs.

Each ``start_*`` function starts a job without blocking. The functions exported here run a job to
completion over a data folder and return its result.
"""

from kerbflow.streaming.alerts import zone_nox_alerts_stream
from kerbflow.streaming.arrival_time import (
    ems_arrival_means_stream,
    fcd_arrival_counts_stream,
    fcd_arrival_sliding_stream,
    live_clock_windows_stream,
)
from kerbflow.streaming.custom import fcd_window_function_stream
from kerbflow.streaming.event_time import (
    ems_closed_windows_stream,
    fcd_on_time_counts_stream,
)
from kerbflow.streaming.landing import ems_landing_stream
from kerbflow.streaming.publishing import trace_publish_clock, trace_publish_millis
from kerbflow.streaming.serving import (
    ems_dedup_means_stream,
    lane_vehicles_approx_stream,
)
from kerbflow.streaming.snapshots import ems_zone_means_stream, fcd_busiest_lanes_stream
from kerbflow.streaming.vehicles import (
    ems_fcd_join_stream,
    vehicle_last_position_stream,
    vehicle_sessions_stream,
)

__all__ = [
    "ems_arrival_means_stream",
    "ems_closed_windows_stream",
    "ems_dedup_means_stream",
    "ems_fcd_join_stream",
    "ems_landing_stream",
    "ems_zone_means_stream",
    "fcd_arrival_counts_stream",
    "fcd_arrival_sliding_stream",
    "fcd_busiest_lanes_stream",
    "fcd_on_time_counts_stream",
    "fcd_window_function_stream",
    "lane_vehicles_approx_stream",
    "live_clock_windows_stream",
    "trace_publish_clock",
    "trace_publish_millis",
    "vehicle_last_position_stream",
    "vehicle_sessions_stream",
    "zone_nox_alerts_stream",
]
