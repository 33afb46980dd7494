"""Scoring and ranking of forecasts with the columns ``model``, ``y_true`` and ``y_pred``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions import clock, metrics
from stationcast.functions.values import (
    all_finite,
    finite_or_null,
    format_fixed_point,
    is_finite,
)
from stationcast.operators import windows
from stationcast.operators.samples import TREE_SPAN
from stationcast.operators.series import SeriesSpec, add_window_features
from stationcast.workspace import materialize

METRICS = ("mae", "rmse", "r2", "smape")


def filter_scorable(forecasts: DataFrame) -> DataFrame:
    """Keep the forecasts whose observed and predicted values are both finite."""
    return forecasts.where(all_finite(["y_true", "y_pred"]))


def residuals(forecasts: DataFrame) -> DataFrame:
    """Add ``residual`` (predicted minus observed) and ``abs_error``."""
    return forecasts.withColumns(
        {"residual": metrics.residual(), "abs_error": F.abs(metrics.residual())}
    )


def score(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``bias`` and ``METRICS`` per group of scorable forecasts."""
    aggregates = [
        metrics.bias(),
        metrics.mae(),
        metrics.rmse(),
        metrics.r2(),
        metrics.smape(),
    ]
    return (
        filter_scorable(forecasts)
        .groupBy(*keys)
        .agg(F.count("*").alias("n"), *aggregates)
    )


def leaderboard(scores: DataFrame) -> DataFrame:
    """Add a 1-based rank, ``place``, by ``mae`` and then name. Expects one row per model."""
    rank = F.row_number().over(Window.orderBy("mae", "model")).alias("place")
    return scores.select("model", rank, *scores.drop("model").columns)


def format_metrics(scores: DataFrame, digits: int = 3) -> DataFrame:
    """Add a formatted string column for each metric, such as ``mae_text``."""
    return scores.withColumns(
        {f"{name}_text": format_fixed_point(name, digits) for name in METRICS}
    )


def select_best_model(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the row with the lowest ``mae``, overall or per group, breaking ties by model name."""
    if not keys:
        return scores.orderBy("mae", "model").limit(1)
    best_row = F.min_by(F.struct(*scores.drop(*keys).columns), F.struct("mae", "model"))
    return scores.groupBy(*keys).agg(best_row.alias("winner")).select(*keys, "winner.*")


def is_best_model(scores: DataFrame) -> Column:
    """Return a predicate that is true where ``model`` is the best model in ``scores``."""
    return F.col("model").eqNullSafe(select_best_model(scores).select("model").scalar())


def filter_best_model_forecasts(forecasts: DataFrame) -> DataFrame:
    """Keep the scorable forecasts of the best overall model."""
    return filter_scorable(forecasts).where(is_best_model(score(forecasts, ["model"])))


def explode_horizons(forecasts: DataFrame) -> DataFrame:
    """Explode the ``y_true`` and ``y_pred`` arrays into one row per 1-based ``step``.

    A value is null if its array is too short or the element is not finite.
    """
    arrays = [F.coalesce(name, F.array()).alias(name) for name in ("y_true", "y_pred")]
    exploded = forecasts.select(
        "*", F.posexplode(F.arrays_zip(*arrays)).alias("step", "pair")
    )
    columns = {name: finite_or_null(f"pair.{name}") for name in ("y_true", "y_pred")}
    return exploded.withColumns({**columns, "step": F.col("step") + 1}).drop("pair")


def with_valid_time(df: DataFrame) -> DataFrame:
    """Add ``valid_time``, the time being forecast, from ``origin_time`` and ``step``."""
    return df.withColumn(
        "valid_time", clock.add_steps(F.col("origin_time"), F.col("step"))
    )


def add_macro_average(
    scores: DataFrame, keys: Sequence[str], metric_cols: Sequence[str]
) -> DataFrame:
    """Append a row per group with target ``average``, the total ``n`` and each metric's mean.

    Targets are weighted equally even though their units differ. A mean is null if any input is.
    """
    means = [
        F.when(F.count(name) == F.count("*"), F.avg(name)).alias(name)
        for name in metric_cols
    ]
    averages = scores.groupBy(*keys).agg(F.sum("n").alias("n"), *means)
    return scores.unionByName(averages.withColumn("target", F.lit("average")), True)


def build_persistence_forecasts(
    observations: DataFrame,
    steps: int = TREE_SPAN.future,
    series: SeriesSpec = SeriesSpec(),
) -> DataFrame:
    """Forecast ``temp`` as its value ``steps`` rows earlier; each row represents ``weight`` rows.

    The input may contain exact duplicates. All duplicates after the first ``steps`` have the same
    forecast, so they are collapsed into one weighted row before sorting.
    """
    dedup_keys = [*series.keys, *series.order, "temp"]
    copy_idx = F.explode(
        F.sequence(F.lit(0), F.least(F.col("count") - 1, F.lit(steps)))
    )
    weight = (
        F.when(F.col("copy") == steps, F.col("count") - steps)
        .otherwise(1)
        .alias("weight")
    )
    counts = observations.groupBy(*dedup_keys).count()
    weighted = counts.withColumn("copy", copy_idx).select(*dedup_keys, weight)
    layout = add_window_features(
        materialize(weighted), {"y_pred": windows.lagged("temp", steps)}, series
    )
    return (
        layout.rows().where(F.isnotnull("y_pred")).withColumnRenamed("temp", "y_true")
    )


def skill_over_no_change(
    forecasts: DataFrame, observations: DataFrame, steps: int = TREE_SPAN.future
) -> DataFrame:
    """Compute MAE skill per model and station against persistence (``temp`` lagged ``steps`` rows)."""
    baselines = add_window_features(
        observations, {"baseline": windows.lagged("temp", steps)}
    ).rows()
    baselines = baselines.where(is_finite("baseline")).select("obs_id", "baseline")
    baseline_mae = F.avg(F.abs(F.col("baseline") - F.col("y_true"))).alias(
        "baseline_mae"
    )
    return (
        filter_scorable(forecasts)
        .join(baselines, "obs_id")
        .groupBy("model", "station")
        .agg(F.count("*").alias("n"), metrics.mae(), baseline_mae)
        .withColumn("skill", 1 - F.try_divide("mae", "baseline_mae"))
    )
