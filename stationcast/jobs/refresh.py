"""Incrementally refresh a table of tree features with new and late-arriving observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.operators import features
from stationcast.operators.features import HISTORY_ROWS, LOOKAHEAD_ROWS, TREE_FEATURES
from stationcast.operators.joins import Lookup, prune_by_id_ranges
from stationcast.operators.series import SeriesSpec
from stationcast.sources.station_months import STATION_BUCKETS, StationMonthTable
from stationcast.sources.tables import build_columns_ddl
from stationcast.workspace import materialize


class FeatureTable:
    """The ``tree_features`` of all loaded observations, partitioned by station bucket and month.

    A batch affects a station's rows from its earliest new timestamp onward, so only that tail is
    recomputed, using the stored rows and a short lookback. Stations without new rows are skipped.
    """

    SCHEMA = (
        "obs_id bigint, station string, datetime timestamp_ntz, idx bigint,"
        f" {build_columns_ddl('double', TREE_FEATURES)}"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        block_rows: int | None = None,
        buckets: int = STATION_BUCKETS,
    ):
        self.table = StationMonthTable(spark, path, self.SCHEMA, "datetime", buckets)
        self.series = SeriesSpec(block_rows=block_rows)

    def read(self) -> DataFrame:
        """Read the current features."""
        return self.table.read()

    def rows_around(self, batch: DataFrame) -> DataFrame:
        """Read the stored rows that a batch may change, plus the history their features depend on.

        The scan starts one month before the batch. A bucket is read in full only if a station has
        too few rows in that lookback period, as a new station does.
        """
        recent_partitions = self.table.months_from(
            self.table.partitions_of(batch), n_earlier=1
        )
        earliest_times = _earliest_times(batch)
        n_before = F.count_if(F.col("datetime") < F.col("earliest"))
        has_history = (n_before > HISTORY_ROWS + LOOKAHEAD_ROWS) | (F.min("idx") == 0)
        by_station = earliest_times.attach(self.table.read(recent_partitions)).groupBy(
            "station"
        )
        with_history = by_station.agg(has_history.alias("has_history")).where(
            "has_history"
        )
        without_history = earliest_times.table.join(
            with_history, "station", "left_anti"
        )
        full_scan_partitions = self.table.partitions_of(
            without_history.withColumnRenamed("earliest", "datetime")
        )
        return self.table.read(
            recent_partitions | self.table.months_from(full_scan_partitions)
        )

    def apply(self, observations: DataFrame) -> None:
        """Merge a batch of observations into the table, skipping those that are already stored."""
        batch = features.select_tree_inputs(observations)
        if not self.table.finished():
            self.table.replace_partitions(features.tree_features(batch, self.series))
            return

        stored = self.rows_around(batch)
        new_rows = materialize(
            batch.join(
                prune_by_id_ranges(stored, batch, "obs_id"), "obs_id", "left_anti"
            )
        )
        recompute_ranges = Lookup(_find_recompute_ranges(stored, new_rows), ["station"])
        if not recompute_ranges.n_rows:
            return

        history = recompute_ranges.attach(stored).where(
            F.col("idx") >= F.col("read_from")
        )
        inputs = materialize(history.select(*new_rows.columns).unionByName(new_rows))
        recomputed = (
            recompute_ranges.attach(features.tree_features(inputs, self.series))
            .withColumn("idx", F.col("idx") + F.col("read_from"))
            .where(F.col("idx") >= F.col("changed_from"))
            .select(*stored.columns)
        )
        partition_rows = self.table.read(self.table.partitions_of(inputs))
        is_unchanged = F.isnull("changed_from") | (F.col("idx") < F.col("changed_from"))
        unchanged = (
            recompute_ranges.attach(partition_rows, "left")
            .where(is_unchanged)
            .select(*stored.columns)
        )
        self.table.replace_partitions(recomputed.unionByName(unchanged))


def _earliest_times(df: DataFrame) -> Lookup:
    return Lookup(
        df.groupBy("station").agg(F.min("datetime").alias("earliest")), ["station"]
    )


def _find_recompute_ranges(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """For each station with new rows, find the first ``idx`` that changes and the first to read."""
    earliest_times = _earliest_times(new_rows)
    with_earliest = earliest_times.attach(stored.select("station", "datetime", "idx"))
    preceding_rows = with_earliest.where(F.col("datetime") < F.col("earliest")).select(
        "station", "idx"
    )
    sentinel_rows = earliest_times.table.select("station", F.lit(-1).alias("idx"))

    first_affected_idx = F.max("idx") + 1 - LOOKAHEAD_ROWS
    # Warm-up rows are backfilled from the row that ends the warm-up, so they change when it does.
    changed_from = F.when(
        first_affected_idx > HISTORY_ROWS, first_affected_idx
    ).otherwise(0)
    read_from = F.greatest(changed_from - HISTORY_ROWS, F.lit(0))
    return (
        preceding_rows.unionByName(sentinel_rows)
        .groupBy("station")
        .agg(changed_from.alias("changed_from"), read_from.alias("read_from"))
    )
