"""Continuously ingest a topic into a typed landing table with zone assignments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kerbflow.functions.grid import CITY_GRID, Grid
from kerbflow.operators.landing import OUTCOME_EXPR, select_landed, classify_messages
from kerbflow.sources.feeds import EMS, Feed
from kerbflow.sources.topics import Source, retained_topic
from kerbflow.streaming.runner import Job, Run, start_query


def start_landing(
    spark: SparkSession, source: Source, run: Run, feed: Feed, *, grid: Grid = CITY_GRID
) -> Job:
    """Append valid reports to ``results/outcome=landed``, partitioned by arrival date.

    Other messages go to ``results/outcome=quarantined`` with their raw bytes and a reason. A single
    exactly-once file sink writes both, so together they always account for all input. The job's
    result is the landed rows.
    """
    classified_df = classify_messages(source.stream(spark, run.batch_limit), feed, grid)
    output_df = classified_df.withColumn("outcome", expr(OUTCOME_EXPR))
    writer = output_df.writeStream.format("parquet").partitionBy(
        "outcome", "arrival_date"
    )

    def read_landed() -> DataFrame:
        stored_df = spark.read.schema(output_df.schema).parquet(run.path("results"))
        return select_landed(
            stored_df.where("outcome = 'landed'").select(*classified_df.columns)
        )

    return Job(
        start_query(spark, writer.option("path", run.path("results")), run), read_landed
    )


def ems_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the emissions topic and return one typed row per report, with its zone."""
    return start_landing(
        spark, retained_topic(data_dir, EMS), Run.once(spark), EMS
    ).finish()
