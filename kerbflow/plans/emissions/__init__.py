"""Emission analyses by pollutant, location, time and vehicle."""

from kerbflow.plans.emissions.fleet import (
    emission_class_inventory,
    road_emissions,
    top_emitting_vehicles,
    vehicle_idling_stops,
)
from kerbflow.plans.emissions.maps import emission_hotspot_regions, nox_heatmap
from kerbflow.plans.emissions.series import (
    zone_emission_anomalies,
    zone_nox_episodes,
    zone_peak_windows,
    zone_series_gap_fill,
)
from kerbflow.plans.emissions.zones import (
    scenario_zone_comparison,
    traffic_emission_correlation,
    zone_emission_rollup,
    zone_means_all_grids,
    zone_pollutant_quantiles_approx,
)

__all__ = [
    "emission_class_inventory",
    "emission_hotspot_regions",
    "nox_heatmap",
    "road_emissions",
    "scenario_zone_comparison",
    "top_emitting_vehicles",
    "traffic_emission_correlation",
    "vehicle_idling_stops",
    "zone_emission_anomalies",
    "zone_emission_rollup",
    "zone_means_all_grids",
    "zone_nox_episodes",
    "zone_peak_windows",
    "zone_pollutant_quantiles_approx",
    "zone_series_gap_fill",
]
