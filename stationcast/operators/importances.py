"""Feature importances as rows of ``model``, ``pos`` (flattened sample index) and ``importance``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationcast.functions.values import is_finite
from stationcast.operators.features import TREE_FEATURES
from stationcast.operators.samples import TREE_SPAN

TOP_FEATURES = 15


@dataclass(frozen=True)
class FlatInputSchema:
    """Schema of a flattened sample: all ``features`` for each of ``past`` rows, oldest first."""

    features: Sequence[str] = TREE_FEATURES
    past: int = TREE_SPAN.past

    @property
    def size(self) -> int:
        return self.past * len(self.features)

    def is_known(self) -> Column:
        """Return whether ``pos`` is within the bounds of the sample."""
        return F.col("pos").between(0, self.size - 1)

    def feature(self) -> Column:
        """Return the name of the feature at ``pos``."""
        return F.get(F.lit(list(self.features)), F.col("pos") % len(self.features))

    def lag(self) -> Column:
        """Return the lag at ``pos``, in rows before the forecast origin."""
        return self.past - 1 - F.floor(F.col("pos") / len(self.features))

    def names(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``pos``, with its name in ``feature``."""
        positions = spark.range(self.size, numPartitions=1)
        return add_feature_names(
            positions.select(F.col("id").cast("int").alias("pos")), self
        )


def add_feature_names(
    importances: DataFrame, schema: FlatInputSchema = FlatInputSchema()
) -> DataFrame:
    """Add ``feature``, a name such as ``temp_t-71``, or null if ``pos`` is out of bounds."""
    name = F.concat_ws("_t-", schema.feature(), schema.lag().cast("string"))
    return importances.withColumn("feature", F.when(schema.is_known(), name))


def top_features(
    importances: DataFrame,
    k: int = TOP_FEATURES,
    schema: FlatInputSchema = FlatInputSchema(),
) -> DataFrame:
    """Return each model's top ``k`` features by finite importance, ranked from 1 in ``place``."""
    rank = F.row_number().over(
        Window.partitionBy("model").orderBy(F.desc("importance"), "pos")
    )
    ranked = importances.where(is_finite("importance")).withColumn("place", rank)
    top_k = ranked.where(F.col("place") <= k)
    return add_feature_names(top_k, schema).select(
        "model", "place", "pos", "feature", "importance"
    )


def importance_rollup(
    importances: DataFrame, schema: FlatInputSchema = FlatInputSchema()
) -> DataFrame:
    """Sum each model's importances by feature and by lag, and add their ``share`` of its total."""
    lag = schema.lag().cast("string")
    items_by_axis = F.create_map(F.lit("feature"), schema.feature(), F.lit("lag"), lag)
    total = F.sum("importance").over(Window.partitionBy("model", "axis"))
    return (
        importances.where(is_finite("importance") & schema.is_known())
        .select("model", "importance", F.explode(items_by_axis).alias("axis", "item"))
        .groupBy("model", "axis", "item")
        .agg(F.sum("importance").alias("importance"))
        .withColumn("share", F.try_divide("importance", total))
    )
