"""Graph analytics on the street network inferred from observed vehicle transitions."""

from kerbflow.plans.network.corridors import frequent_corridors
from kerbflow.plans.network.jams import congestion_clusters
from kerbflow.plans.network.structure import road_importance_rank, segment_reach_times

__all__ = [
    "congestion_clusters",
    "frequent_corridors",
    "road_importance_rank",
    "segment_reach_times",
]
