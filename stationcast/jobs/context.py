"""Observations that are bucketed and sorted once, for repeated joins with forecasts."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions import metrics
from stationcast.functions.clock import steps_between
from stationcast.functions.values import all_finite, finite_or_null
from stationcast.operators import windows
from stationcast.operators.samples import TREE_SPAN
from stationcast.operators.series import add_window_features
from stationcast.sources.folders import get_fs_and_path
from stationcast.sources.versions import VersionedFolder, identity

# Target bucket size, and Spark's default limit on the number of buckets.
ROWS_PER_BUCKET, MOST_BUCKETS = 5_000_000, 100_000

_KEY_COLUMNS = ("station", "obs_id")
_SORT_COLUMNS = ("station", "datetime", "obs_id")


class ObservationStore:
    """A bucketed table of observations with their series index and forecast origin time.

    Each file is sorted in series order. Bucketing by station and id spreads a skewed station
    evenly across all buckets, and a join on these two keys shuffles only the other side.
    """

    def __init__(self, spark: SparkSession, path: str):
        # Qualify the path, since a catalog resolves relative paths against its warehouse directory.
        file_system, hadoop_path = get_fs_and_path(spark, str(path))
        self.spark = spark
        self.folder = VersionedFolder(
            spark, file_system.makeQualified(hadoop_path).toString()
        )

    def write(self, observations: DataFrame, horizon: int = TREE_SPAN.future) -> None:
        """Overwrite the table, adding ``idx`` and ``origin_time`` (lagged by ``horizon`` rows)."""
        parallelism = self.spark.sparkContext.defaultParallelism
        n_buckets = min(
            max(parallelism, math.ceil(observations.count() / ROWS_PER_BUCKET)),
            MOST_BUCKETS,
        )
        indexed = add_window_features(
            observations, {"origin_time": windows.lagged("datetime", horizon)}
        ).rows()
        df = indexed.select(*observations.columns, "idx", "origin_time")
        # Repartition by the bucket keys so that each task holds one bucket and writes one file.
        writer = (
            df.repartition(n_buckets, *_KEY_COLUMNS)
            .write.bucketBy(n_buckets, *_KEY_COLUMNS)
            .sortBy(*_SORT_COLUMNS)
        )

        def save_table(path: str) -> None:
            writer.saveAsTable(_table_name(path), format="parquet", path=path)

        self.folder.publish_with(save_table, label=str(n_buckets))

    def read(self) -> DataFrame:
        """Read the latest version, registering it and its bucket spec in the catalog if needed."""
        path = self.folder.latest()
        table_name = _table_name(path)
        n_buckets = int(path.rsplit("-", 1)[1])
        if not self.spark.catalog.tableExists(table_name):
            columns_ddl = self.spark.read.parquet(path).schema.toDDL()
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}) USING parquet"
                f" CLUSTERED BY ({', '.join(_KEY_COLUMNS)}) SORTED BY ({', '.join(_SORT_COLUMNS)})"
                f" INTO {n_buckets} BUCKETS LOCATION '{location}'"
            )
        return self.spark.table(table_name)


def forecast_context(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """Enrich each forecast with its target's hour and humidity and its actual lead time in minutes.

    ``observations`` is read from an ``ObservationStore``. Forecasts with no matching observation
    are dropped. Models measure horizons in rows, so a gap in a series lengthens the lead time.
    """
    target_time = F.col("datetime")
    projected = forecasts.select(
        "forecast_id", "model", *_KEY_COLUMNS, "y_true", "y_pred"
    )
    return projected.join(observations, list(_KEY_COLUMNS)).select(
        "forecast_id",
        "model",
        "station",
        F.col("idx").alias("target_idx"),
        target_time.alias("target_time"),
        F.hour(target_time).alias("hour"),
        finite_or_null("humidity").alias("humidity"),
        "origin_time",
        steps_between(F.col("origin_time"), target_time, step_seconds=60).alias(
            "lead_minutes"
        ),
        F.when(all_finite(["y_true", "y_pred"]), metrics.residual()).alias("residual"),
    )


def _table_name(path: str) -> str:
    return f"stationcast_observations_{identity(path)}"
