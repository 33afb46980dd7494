"""Feature and target scaling, and categorical encoding of series keys.

Fitting returns a table of ``feature``, ``center`` and ``spread``, either per series or globally.
The table can be persisted and applied to new data with a ``Scaler``.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stationcast.functions.values import finite_or_null
from stationcast.operators.joins import Lookup
from stationcast.operators.quantiles import (
    approx_quantiles,
    exact_quantiles,
    aggregate_per_feature,
)

QUARTILES = (0.25, 0.5, 0.75)

# Features with a spread below this threshold are treated as constant and only centred.
MIN_SPREAD = 1e-9


def fit_robust_scaler(
    train_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    approximate: bool = False,
) -> DataFrame:
    """Fit the median and interquartile range per series, also returning ``q1`` and ``q3``.

    ``train_df`` must contain only training rows and include ``series_rows``.
    """
    quantile_fn = approx_quantiles if approximate else exact_quantiles
    q1, median, q3 = (F.col("quantiles")[i] for i in range(3))
    return quantile_fn(train_df, keys, features, QUARTILES).select(
        *keys,
        "feature",
        "n_values",
        q1.alias("q1"),
        median.alias("center"),
        q3.alias("q3"),
        F.when(q3 - q1 < MIN_SPREAD, 1.0).otherwise(q3 - q1).alias("spread"),
    )


def fit_standard_scaler(
    train_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    sample: bool = False,
) -> DataFrame:
    """Fit the mean and the population or sample standard deviation (1 for a constant feature)."""
    stddev_fn = F.stddev_samp if sample else F.stddev_pop

    def build_aggregates(name: str) -> list[Column]:
        spread = F.when(F.min(name) == F.max(name), 1.0).otherwise(stddev_fn(name))
        return [F.avg(name).alias("center"), spread.alias("spread")]

    return aggregate_per_feature(train_df, keys, features, build_aggregates)


def standardise_per_series(
    df: DataFrame, features: Sequence[str], is_training: Column, window: WindowSpec
) -> DataFrame:
    """Standardise short series on their own training rows, keeping the center and spread columns.

    An ordered ``window`` fixes the summation order, so identical series give bit-identical results.
    Values that overflow during scaling are set to 0.
    """
    stats = {}
    for name in features:
        train_value = F.when(is_training, F.col(name))
        stats[f"{name}_center"] = F.avg(train_value).over(window)
        stats[f"{name}_spread"] = F.stddev_pop(train_value).over(window)
    spread_cols = [f"{name}_spread" for name in features]
    safe_spreads = {
        c: F.when(F.col(c) < MIN_SPREAD, 1.0).otherwise(F.col(c)) for c in spread_cols
    }
    return (
        df.withColumns(stats)
        .withColumns(safe_spreads)
        .withColumns({name: scale_value(F.col(name), name) for name in features})
        .withColumns({name: F.zeroifnull(finite_or_null(name)) for name in features})
    )


class Scaler:
    """Applies fitted centers and spreads to the given features. Unseen series get nulls."""

    def __init__(self, fitted: DataFrame, keys: Sequence[str], features: Sequence[str]):
        self.fitted = fitted.where(F.col("feature").isin(*features))
        self.keys = list(keys)
        self.features = list(features)

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the columns ``<feature>_center`` and ``<feature>_spread``."""
        if self.keys:
            return self._per_series.attach(df, "left")
        return df.withColumns(self._constants)

    def scale(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Scale every feature, in place or into a column named with ``suffix``."""
        columns = {
            name + suffix: scale_value(F.col(name), name) for name in self.features
        }
        return self.attach(df).withColumns(columns).drop(*self._names)

    def unscale(
        self, df: DataFrame, feature: str, column_names: Sequence[str]
    ) -> DataFrame:
        """Inverse-transform the given columns to the original units of ``feature``."""
        columns = {name: restored(F.col(name), feature) for name in column_names}
        return self.attach(df).withColumns(columns).drop(*self._names)

    @property
    def _names(self) -> dict[str, tuple[str, str]]:
        return {
            f"{f}_{stat}": (f, stat)
            for f in self.features
            for stat in ("center", "spread")
        }

    @cached_property
    def _per_series(self) -> Lookup:
        entries = F.collect_list(F.struct("feature", F.struct("center", "spread")))
        grouped = self.fitted.groupBy(*self.keys).agg(
            F.map_from_entries(entries).alias("of")
        )
        columns = [
            F.col(f"of.`{f}`.{stat}").alias(name)
            for name, (f, stat) in self._names.items()
        ]
        return Lookup(grouped.select(*self.keys, *columns), self.keys)

    @cached_property
    def _constants(self) -> dict[str, Column]:
        stats = {row["feature"]: row for row in self.fitted.collect()}
        return {
            name: F.lit(stats[f][stat]).cast("double")
            for name, (f, stat) in self._names.items()
        }


def scale_value(value: Column, feature: str) -> Column:
    """Scale a value using the columns added by ``Scaler.attach``."""
    return (value - F.col(f"{feature}_center")) / F.col(f"{feature}_spread")


def restored(value: Column, feature: str) -> Column:
    """Apply the inverse of ``scale_value``."""
    return value * F.col(f"{feature}_spread") + F.col(f"{feature}_center")


def build_category_index(df: DataFrame, column: str) -> DataFrame:
    """Map a string column's distinct values to a zero-based ``<column>_index`` in code point order.

    Values are ranked within groups that share a two-character prefix, so only the group counts pass
    through a single-partition window.
    """
    categories = (
        df.select(column).distinct().withColumn("group", F.substring(column, 1, 2))
    )
    preceding_groups = Window.orderBy("group").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = F.zeroifnull(F.sum("count").over(preceding_groups)).alias("offset")
    offsets = categories.groupBy("group").count().select("group", offset)
    rank = F.row_number().over(Window.partitionBy("group").orderBy(column))
    index = (F.col("offset") + rank - 1).cast("int").alias(f"{column}_index")
    return categories.join(offsets, "group").select(column, index)


def encode_static(df: DataFrame, category_index: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_index`` from the output of ``build_category_index``; null if unseen."""
    return Lookup(category_index, [column]).attach(df, "left")
