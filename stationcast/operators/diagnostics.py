"""Forecast error diagnostics: hourly MAE, residual trends and histograms, and recent forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions import metrics
from stationcast.functions.values import finite_or_null
from stationcast.operators.joins import Lookup
from stationcast.operators.series import SeriesSpec, get_latest_rows

# Dashboard panel sizes, and the minimum number of (x, residual) pairs needed to fit a trend.
HISTOGRAM_BINS = 48
TREND_POINTS = 100
TAIL_POINTS = 360
MIN_TREND_PAIRS = 9

HOURS_PER_DAY = 24


def attach_target_context(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """Add ``datetime``, ``hour`` and ``humidity`` from each forecast's target observation.

    Forecasts whose ``obs_id`` matches no observation are dropped.
    """
    context = observations.select(
        "obs_id", "datetime", finite_or_null("humidity").alias("humidity")
    )
    return forecasts.join(context, "obs_id").withColumn("hour", F.hour("datetime"))


def hourly_mae(
    forecasts: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute ``n`` and ``mae`` per group for all 24 hours of ``datetime``; ``mae`` may be null."""
    row_weight = F.col(weight) if weight else F.lit(1)
    n = F.sum(row_weight)
    total_error = F.sum(F.abs(metrics.residual()) * row_weight)
    by_hour = forecasts.groupBy(*keys, F.hour("datetime").alias("hour"))
    return _fill_missing_bins(
        by_hour.agg(n.alias("n"), (total_error / n).alias("mae")),
        keys,
        "hour",
        HOURS_PER_DAY,
    )


def residual_trend(
    forecasts: DataFrame, keys: Sequence[str], x: str = "humidity"
) -> DataFrame:
    """Regress the residual on ``x`` by least squares; ``low`` and ``high`` are the range of ``x``.

    ``slope`` and ``intercept`` are null if there are too few pairs or ``x`` is constant.
    """
    residual = metrics.residual()
    has_trend = (F.count("*") >= MIN_TREND_PAIRS) & (F.min(x) < F.max(x))
    return (
        forecasts.where(F.isnotnull(x))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.when(has_trend, F.regr_slope(residual, x)).alias("slope"),
            F.when(has_trend, F.regr_intercept(residual, x)).alias("intercept"),
            F.min(x).alias("low"),
            F.max(x).alias("high"),
        )
    )


def residual_trend_line(
    trends: DataFrame,
    keys: Sequence[str],
    x: str = "humidity",
    points: int = TREND_POINTS,
) -> DataFrame:
    """Evaluate each line fitted by ``residual_trend`` at evenly spaced points over its range."""
    x_value = F.col("low") + (F.col("high") - F.col("low")) * F.col("point_no") / (
        points - 1
    )
    fitted = F.col("intercept") + F.col("slope") * x_value
    return (
        trends.where(F.isnotnull("slope"))
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .select(*keys, "point_no", x_value.alias(x), fitted.alias("fitted"))
    )


def residual_histogram(
    forecasts: DataFrame, keys: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count each group's residuals in equal-width bins over their range, including empty bins.

    The last bin includes its upper edge, and a zero-width range is padded by 0.5 on both sides.
    """
    residual = metrics.residual()
    low = F.col("low")
    high = F.col("high")
    margin = F.when(F.min(residual) == F.max(residual), 0.5).otherwise(0.0)
    ranges = forecasts.groupBy(*keys).agg(
        (F.min(residual) - margin).alias("low"),
        (F.max(residual) + margin).alias("high"),
    )
    bin_no = F.least(
        F.floor(F.try_divide(bins * (residual - low), high - low)), F.lit(bins - 1)
    )
    counts = (
        Lookup(ranges, keys)
        .attach(forecasts)
        .groupBy(*keys, low, high, bin_no.cast("int").alias("bin_no"))
        .agg(F.count("*").alias("n"))
    )
    edges = [
        (low + (F.col("bin_no") + offset) * (high - low) / bins).alias(name)
        for offset, name in enumerate(("bin_low", "bin_high"))
    ]
    all_bins = _fill_missing_bins(counts, [*keys, "low", "high"], "bin_no", bins)
    return all_bins.select(*keys, "bin_no", *edges, "n")


def forecast_tail(forecasts: DataFrame, points: int = TAIL_POINTS) -> DataFrame:
    """Return each station's latest forecasts by target time; ``point_no`` is 0 for the oldest."""
    station_window = Window.partitionBy("station").orderBy(
        "datetime", "obs_id", "forecast_id"
    )
    point_no = (F.row_number().over(station_window) - 1).alias("point_no")
    return get_latest_rows(forecasts, points, SeriesSpec(), "forecast_id").select(
        "station", point_no, "model", "forecast_id", "datetime", "y_true", "y_pred"
    )


def _fill_missing_bins(
    counts: DataFrame, keys: Sequence[str], bin_col: str, num_bins: int
) -> DataFrame:
    """Return a row per group for every bin below ``num_bins``; missing bins get ``n`` = 0."""
    entry = F.struct(bin_col, F.struct(*counts.drop(*keys, bin_col).columns))
    return (
        counts.groupBy(*keys)
        .agg(F.map_from_entries(F.collect_list(entry)).alias("found"))
        .withColumn(bin_col, F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1))))
        .withColumn("found", F.try_element_at("found", F.col(bin_col)))
        .select(*keys, bin_col, "found.*")
        .fillna(0, ["n"])
    )
