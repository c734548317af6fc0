"""Traffic volume by lane and road, computed from retained position messages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from kerbflow.operators.heavy_hitters import find_heavy_hitters
from kerbflow.operators.reports import read_reports
from kerbflow.operators.summaries import LANE_COUNTS
from kerbflow.operators.windows import SLIDING, Windows
from kerbflow.sources.feeds import FCD
from kerbflow.sources.tables import read_table

_SLIDING_MINUTES = Windows(60, 10)


def top_roads(
    messages_df: DataFrame, windows: Windows = _SLIDING_MINUTES, top_n: int = 3
) -> DataFrame:
    """Return the top N roads by report count per zone and window, with their share of the total."""
    group_keys = ["zone", "window_start"]
    counts_df = LANE_COUNTS.of_messages(messages_df, windows)
    # Filtering on rank alone lets Spark apply the top-N limit in each task before the shuffle.
    rank = row_number().over(
        Window.partitionBy(*group_keys).orderBy(desc("reports"), "lane")
    )
    top_roads_df = counts_df.withColumn("place", rank).where(col("place") <= top_n)
    totals_df = counts_df.groupBy(*group_keys).agg(F.sum("reports").alias("total"))
    return top_roads_df.join(totals_df, group_keys).selectExpr(
        *group_keys, "place", "lane AS road", "reports", "reports / total AS share"
    )


def fcd_busiest_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per lane, zone and sliding 5 s window in one batch, busiest first."""
    counts_df = LANE_COUNTS.of_messages(
        read_table(spark, data_dir, "fcd_messages"), SLIDING
    )
    return LANE_COUNTS.in_order(counts_df)


def top_roads_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's three busiest roads per 1-minute window, sliding every 10 s."""
    return top_roads(read_table(spark, data_dir, "fcd_messages"))


def heavy_roads_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which roads have at least 0.5% of position reports, without counting every road."""
    reports_df = read_reports(
        read_table(spark, data_dir, "fcd_messages"), FCD, None, [FCD.road]
    )
    heavy_hitters_df = find_heavy_hitters(reports_df, "road", share=0.005, error=0.0005)
    return heavy_hitters_df.selectExpr(
        "road", "estimate AS reports", "total AS total_reports"
    )
