"""Streaming jobs over typed observations."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stationcast.functions.clock import add_steps, steps_between
from stationcast.operators.features import TREE_INPUTS, select_tree_inputs
from stationcast.operators.loads import get_latest_versions
from stationcast.operators.samples import TREE_SPAN
from stationcast.operators.uploads import MEASUREMENTS
from stationcast.sources.folders import glob
from stationcast.sources.station_months import STATION_BUCKETS, StationMonthTable
from stationcast.sources.tables import create_small_df, build_columns_ddl
from stationcast.sources.versions import AppendTable
from stationcast.streaming.base import MergingJob, StreamJob, replay


class MergeObservations(MergingJob):
    """Deduplicates observations by station and time, keeping the highest ID and a version count.

    Each micro-batch appends only the latest row for each affected key. On read, the row with the
    highest ``n_versions`` is selected for each key.
    """

    output_mode = "update"
    KEYS = ("station", "datetime")
    tables = ("observations",)
    SCHEMA = (
        "station string, datetime timestamp_ntz, obs_id bigint, n_versions bigint,"
        f" {build_columns_ddl('double', MEASUREMENTS)}"
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.upserts = AppendTable(spark, f"{path}/observations", self.SCHEMA)

    def transform(self, observations_df: DataFrame) -> DataFrame:
        df = observations_df.select(*self.KEYS, "obs_id", *MEASUREMENTS)
        return get_latest_versions(
            df, self.KEYS, "obs_id", F.count("*").alias("n_versions")
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        if self.upserts.is_current(label):
            replay(batch_df)
        else:
            self.upserts.append(batch_df, label)

    def result(self) -> DataFrame:
        latest_df = get_latest_versions(self.upserts.read(), self.KEYS, "n_versions")
        return latest_df.select(*self.upserts.schema.names)


class LatestWindow(StreamJob):
    """Maintains a sliding window of each station's latest complete observations for forecasting.

    Each window is held as group state, and results are read directly from the state store. Only
    the latest rows are kept before the shuffle, which limits the data sent by high-volume stations.
    """

    tables = ("observations",)
    STATE = "micros array<bigint>, obs_id array<bigint>, " + build_columns_ddl(
        "array<double>", TREE_INPUTS
    )

    def __init__(self, spark: SparkSession, path: str, size: int = TREE_SPAN.past):
        super().__init__(spark, path)
        self.size = size

    def writer(self, observations_df: DataFrame) -> DataStreamWriter:
        size, sort_cols = self.size, ["micros", "obs_id"]
        state_cols = [*sort_cols, *TREE_INPUTS]

        def keep_latest_rows(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in pdfs:
                yield pdf.sort_values(sort_cols).groupby("station", dropna=False).tail(
                    size
                )

        def update_window(
            _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            window = list(zip(*state.get)) if state.exists else []
            for pdf in pdfs:
                window = sorted(
                    [*window, *zip(*(pdf[name].tolist() for name in state_cols))]
                )[-size:]
            state.update(tuple(map(list, zip(*window))))
            return iter(())

        seconds = (F.col("datetime") - _epoch()).cast("decimal(18, 6)")
        micros = (seconds * 1_000_000).cast("long")
        inputs_df = (
            select_tree_inputs(observations_df)
            .withColumn("micros", micros)
            .select("station", *state_cols)
        )
        by_station = inputs_df.mapInPandas(keep_latest_rows, inputs_df.schema).groupBy(
            "station"
        )
        stateful_df = by_station.applyInPandasWithState(
            update_window,
            "station string",
            self.STATE,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        return stateful_df.writeStream.outputMode("update").format("noop")

    def result(self) -> DataFrame:
        def micros_to_timestamp(micros: Column) -> Column:
            return _epoch() + micros * F.expr("INTERVAL 1 MICROSECOND")

        return self._windows().select(
            "station",
            F.size("micros").alias("n_rows"),
            micros_to_timestamp(F.array_min("micros")).alias("first_time"),
            micros_to_timestamp(F.array_max("micros")).alias("last_time"),
            (F.size("micros") == self.size).alias("is_ready"),
            F.transform(
                F.arrays_zip(*TREE_INPUTS),
                lambda row: F.array(*(row[name] for name in TREE_INPUTS)),
            ).alias("x"),
        )

    def _windows(self) -> DataFrame:
        if not glob(self.spark, f"{self.checkpoint}/commits/[0-9]*"):
            return create_small_df(self.spark, [], f"station string, {self.STATE}")
        state_df = self.spark.read.format("statestore").load(self.checkpoint)
        return state_df.select("key.station", "value.groupState.*")


class FindGaps(MergingJob):
    """Tracks gaps longer than 30 minutes in each station's observations.

    Contiguous intervals (``stretches``) are stored per station and month. A late row can add,
    extend or merge intervals, which splits, shortens or closes a gap. Intervals are at least 30
    minutes apart, so their number is bounded by the time range rather than the row count.
    """

    tables = ("observations",)
    SCHEMA = "station string, first_time timestamp_ntz, last_time timestamp_ntz"

    def __init__(self, spark: SparkSession, path: str, buckets: int = STATION_BUCKETS):
        super().__init__(spark, path)
        table_path = f"{path}/stretches"
        self.stretches = StationMonthTable(
            spark, table_path, self.SCHEMA, "first_time", buckets
        )

    def transform(self, observations_df: DataFrame) -> DataFrame:
        return observations_df.select("station", "datetime")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        event_time = F.col("datetime")
        day_start = event_time.cast("date").cast("timestamp_ntz")
        # A 30-minute bucket cannot contain a gap, so its rows already form a contiguous interval.
        intervals_df = batch_df.groupBy(
            "station", day_start, steps_between(day_start, event_time)
        ).agg(
            F.min(event_time).alias("first_time"), F.max(event_time).alias("last_time")
        )
        self.stretches.merge(
            intervals_df.select(*self.stretches.schema.names), self._join, label
        )

    def result(self) -> DataFrame:
        before_time = F.col("before_time")
        after_time = F.col("after_time")
        previous_end = F.lag("last_time").over(
            Window.partitionBy("station").orderBy("first_time")
        )
        return (
            self.stretches.read()
            .withColumns(
                {"before_time": previous_end, "after_time": F.col("first_time")}
            )
            .select("station", "before_time", "after_time")
            .where(after_time > add_steps(before_time, 1))
            .withColumn(
                "gap_minutes", steps_between(before_time, after_time, step_seconds=60)
            )
        )

    def _join(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Merge intervals that overlap or are at most 30 minutes apart."""
        window_spec = Window.partitionBy("station", "month").orderBy("first_time")
        max_previous_end = F.max("last_time").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            existing_df.unionByName(updates_df)
            .withColumn("month", self.stretches.partition)
            .withColumn(
                "follows_gap", F.col("first_time") > add_steps(max_previous_end, 1)
            )
            .withColumn("stretch", F.count_if("follows_gap").over(window_spec))
            .groupBy("station", "month", "stretch")
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
            )
        )


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
