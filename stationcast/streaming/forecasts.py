"""Streaming jobs that score forecasts as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.values import is_finite
from stationcast.operators import scoring
from stationcast.sources.versions import SnapshotTable
from stationcast.streaming.base import MergingJob, replay


class Leaderboard(MergingJob):
    """Maintains the model ranking. The state is one row of running sums per model."""

    tables = ("forecasts",)
    SCHEMA = "model string, place int, n bigint, mae double, rmse double, r2 double, smape double"
    output_mode = "complete"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.ranking = SnapshotTable(spark, f"{path}/leaderboard", self.SCHEMA)

    def transform(self, forecasts_df: DataFrame) -> DataFrame:
        return scoring.score(forecasts_df, ["model"]).drop("bias")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        # A retried batch must still run for Spark to commit its state; it writes the same scores.
        self.ranking.replace(scoring.leaderboard(batch_df), label)

    def result(self) -> DataFrame:
        return self.ranking.read()


class HourlyErrors(MergingJob):
    """Joins forecasts to their observations and tracks each model's error by hour of day.

    Either side may arrive first. Both are buffered in the state of a stream-stream join, and each
    micro-batch adds its newly matched pairs to the stored totals.
    """

    tables = ("forecasts", "observations")
    TOTALS = "model string, hour int, n bigint, total_error double"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.totals = SnapshotTable(spark, f"{path}/totals", self.TOTALS)

    def transform(
        self, forecasts_df: DataFrame, observations_df: DataFrame
    ) -> DataFrame:
        predicted_df = forecasts_df.where(is_finite("y_pred") & F.isnotnull("obs_id"))
        observed_df = observations_df.where(is_finite("temp"))
        joined_df = predicted_df.select("obs_id", "model", "y_pred").join(
            observed_df.select("obs_id", F.hour("datetime").alias("hour"), "temp"),
            "obs_id",
        )
        abs_error = F.abs(F.col("y_pred") - F.col("temp")).alias("total_error")
        return joined_df.select("model", "hour", F.lit(1).alias("n"), abs_error)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        if self.totals.is_current(label):
            replay(batch_df)
            return
        by_hour = batch_df.unionByName(self.totals.read()).groupBy("model", "hour")
        sum_exprs = [F.sum(name).alias(name) for name in ("n", "total_error")]
        self.totals.replace(by_hour.agg(*sum_exprs), label)

    def result(self) -> DataFrame:
        mae = (F.col("total_error") / F.col("n")).alias("mae")
        return self.totals.read().select("model", "hour", "n", mae)
