"""Traffic volume, trip and congestion analytics."""

from kerbflow.plans.traffic.distinct_vehicles import zone_distinct_vehicles_approx
from kerbflow.plans.traffic.flow import (
    lane_following_gaps,
    road_congestion_index,
    segment_travel_times,
)
from kerbflow.plans.traffic.journeys import (
    position_jumps,
    vehicle_trips,
    zone_origin_destination,
    zone_visits,
)
from kerbflow.plans.traffic.lanes import (
    fcd_busiest_lanes,
    heavy_roads_approx,
    top_roads_per_zone,
)

__all__ = [
    "fcd_busiest_lanes",
    "heavy_roads_approx",
    "lane_following_gaps",
    "position_jumps",
    "road_congestion_index",
    "segment_travel_times",
    "top_roads_per_zone",
    "vehicle_trips",
    "zone_distinct_vehicles_approx",
    "zone_origin_destination",
    "zone_visits",
]
