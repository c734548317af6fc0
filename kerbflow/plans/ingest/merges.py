"""Merge daily loads, including late-arriving rows and corrections, into stored tables.

Tables are partitioned by report date and hour. A merge reads and rewrites only the partitions that
its load affects. Merges are idempotent, so a load that was interrupted, or has since gained rows,
can simply be rerun.
"""

from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from kerbflow.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    on_utc_dates,
    period_start,
    utc_date,
)
from kerbflow.operators.history import (
    HAS_RECORD_KEY,
    RECORD_KEY,
    get_latest_versions,
    assign_zones,
    nullify_invalid_doubles,
)
from kerbflow.operators.measures import REPORT_TOTALS, to_named_columns, mean_columns
from kerbflow.session import run_concurrently
from kerbflow.sources.scratch import Scratch
from kerbflow.sources.stored_table import StoredTable
from kerbflow.sources.tables import read_table

_HOUR_SQL_TEMPLATE = f"pmod(unix_seconds({{}}), {DAY}) div {HOUR}"

# Load statistics per hourly partition. A row with a null id is treated as the oldest version.
_MIN_REPORT_ID = f"min(nvl(report_id, {-(2**63)}))"
_LOAD_STATS = (
    f"struct(count_if({HAS_RECORD_KEY}) AS records, {_MIN_REPORT_ID} AS lowest_id)"
)

HourlyStats = dict[str, Row]
"""Maps each hourly partition that a load affects to its ``records`` count and ``lowest_id``."""


class CurrentRecords:
    """The latest version of each record in a feed, stored in a folder's ``records`` table.

    Rows missing a vehicle or timestamp go to the folder's ``quarantine``, partitioned by load.
    ``template`` is any DataFrame with the schema of a load. The keys of up to
    ``max_broadcast_keys`` late rows are broadcast to avoid shuffling stored rows; larger key sets
    use a regular join.
    """

    def __init__(
        self, folder: str, template: DataFrame, max_broadcast_keys: int = 1_000_000
    ) -> None:
        spark = template.sparkSession
        self._max_broadcast_keys = max_broadcast_keys
        self._values = [name for name in template.columns if name not in RECORD_KEY]
        schema = self._latest(template).schema
        partition_by = "report_date", _HOUR_SQL_TEMPLATE.format("reported_at")
        self.table = StoredTable.create(
            spark, f"{folder}/records", schema, *partition_by
        )
        schema = _select_quarantine_rows(template, 0).schema
        self.quarantine = StoredTable.create(
            spark, f"{folder}/quarantine", schema, "load_id"
        )

    def hours_by_arrival(self, history: DataFrame) -> dict[date, HourlyStats]:
        """Return hourly partition statistics for each UTC arrival date, using a single scan."""
        partition_stats = self.table.partitions_of(
            _with_report_date(history), _LOAD_STATS, per=[utc_date("arrived_at")]
        )
        stats_by_day = {day: {} for day, _ in partition_stats}
        for (day, hour), stats in partition_stats.items():
            if stats.records:
                stats_by_day[day][hour] = stats
        return stats_by_day

    def merge(
        self, load: DataFrame, load_id: int, stats: HourlyStats | None = None
    ) -> set[str]:
        """Upsert a load and return the affected partitions. Loads can be applied in any order.

        Passing ``stats`` from :meth:`hours_by_arrival` saves a scan; they must match this load.
        """
        valid_rows = _with_report_date(load.where(HAS_RECORD_KEY))
        affected, _ = run_concurrently(
            load.sparkSession,
            lambda: self._apply(valid_rows, stats),
            lambda: self.quarantine.replace(
                _select_quarantine_rows(load, load_id), clear=[str(load_id)]
            ),
        )
        return affected

    def _apply(self, load: DataFrame, stats: HourlyStats | None) -> set[str]:
        """Upsert the load, deduplicating against matching stored rows and copying the rest."""
        stored_partitions = self.table.partitions
        if stats is None:
            stats = (
                self.table.partitions_of(load, _LOAD_STATS) if stored_partitions else {}
            )
        overlapping = sorted(stored_partitions & stats.keys())
        if not overlapping:
            return self.table.replace(self._latest(load))
        keys = load.where(self.table.partition_name.isin(overlapping)).select(
            *RECORD_KEY
        )
        can_broadcast = (
            sum(stats[hour].records for hour in overlapping) <= self._max_broadcast_keys
        )
        keys = broadcast(keys) if can_broadcast else keys.distinct()
        stored = self.table.read(overlapping)
        unmatched = stored.join(keys, keys.columns, "anti")
        # Matched rows older than every late row are superseded, so this scan can skip their files.
        lowest_id = min(stats[hour].lowest_id for hour in overlapping)
        matched = stored.where(col("report_id") >= lowest_id).join(
            keys, keys.columns, "semi"
        )
        return self.table.replace(
            unmatched.unionByName(self._latest(matched.unionByName(load)))
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        report_date = utc_date("reported_at").alias("report_date")
        return get_latest_versions(rows, *self._values).select(
            *RECORD_KEY, report_date, *self._values
        )


class ZoneSummary:
    """Pollutant means per zone and minute, stored in a folder's ``summary`` table.

    Affected partitions are recomputed from the folder's current records. This retracts values
    superseded by corrections without the floating-point error that subtracting them would leave.
    """

    def __init__(self, folder: str, template: DataFrame) -> None:
        self.records = CurrentRecords(folder, template)
        spark = template.sparkSession
        schema = _minute_means(self.records.table.read()).schema
        partition_by = "report_date", _HOUR_SQL_TEMPLATE.format("minute_start")
        self.table = StoredTable.create(
            spark, f"{folder}/summary", schema, *partition_by
        )

    def hours_by_arrival(self, history: DataFrame) -> dict[date, HourlyStats]:
        """See :meth:`CurrentRecords.hours_by_arrival`."""
        return self.records.hours_by_arrival(history)

    def merge(
        self, load: DataFrame, load_id: int, stats: HourlyStats | None = None
    ) -> set[str]:
        """Merge a load of emission records and return the affected partitions."""
        if affected := self.records.merge(load, load_id, stats):
            self.table.replace(
                _minute_means(self.records.table.read(affected)), clear=affected
            )
        return affected


def _with_report_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("report_date", utc_date("reported_at"))


def _select_quarantine_rows(load: DataFrame, load_id: int) -> DataFrame:
    return load.where(f"NOT ({HAS_RECORD_KEY})").withColumn(
        "load_id", lit(load_id).cast("bigint")
    )


def _minute_means(records: DataFrame) -> DataFrame:
    minute = period_start("reported_at", MINUTE).alias("minute_start")
    located = assign_zones(nullify_invalid_doubles(records))
    return located.groupBy("report_date", "zone", minute).agg(
        *to_named_columns(REPORT_TOTALS), *mean_columns()
    )


def merge_daily(target: CurrentRecords | ZoneSummary, history: DataFrame) -> DataFrame:
    """Merge each UTC arrival date in order, with a YYYYMMDD load id, and return the table."""
    # Only per-hour stats are collected, so their size scales with the date range, not the traffic.
    for day, stats in sorted(target.hours_by_arrival(history).items()):
        target.merge(
            history.where(on_utc_dates("arrived_at", [day])),
            int(f"{day:%Y%m%d}"),
            stats,
        )
    return target.table.read()


def history_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the position history day by day and return one record per vehicle and timestamp."""
    history = read_table(spark, data_dir, "fcd_history")
    return merge_daily(CurrentRecords(Scratch(spark).path, history), history)


def zone_summary_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the emission history day by day and return pollutant means per zone and minute."""
    history = read_table(spark, data_dir, "ems_history").drop("speed", "emission_class")
    return merge_daily(ZoneSummary(Scratch(spark).path, history), history).drop(
        "report_date"
    )
