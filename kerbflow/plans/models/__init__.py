"""Models trained on the history tables."""

from kerbflow.plans.models.emission_models import (
    co2_from_motion_model,
    speed_emission_curves,
)
from kerbflow.plans.models.forecast import zone_traffic_forecast
from kerbflow.plans.models.road_patterns import road_traffic_patterns
from kerbflow.plans.models.roads import missing_road_recovery, next_road_prediction
from kerbflow.plans.models.vehicle_types import vehicle_type_classifier
from kerbflow.plans.models.zoning import adaptive_zones, learned_zones

__all__ = [
    "adaptive_zones",
    "co2_from_motion_model",
    "learned_zones",
    "missing_road_recovery",
    "next_road_prediction",
    "road_traffic_patterns",
    "speed_emission_curves",
    "vehicle_type_classifier",
    "zone_traffic_forecast",
]
