"""Lag and rolling window features. Frames are row-based, so time gaps in a series are ignored."""

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from stationcast.operators.series import Layout, WindowFeature

# Window sizes and lags in rows; 48 rows is one day of half-hourly reports.
ROLLING_SIZES = (6, 12, 24, 48)
LAGS = (1, 2, 6, 12)
TREND_SHORT, TREND_LONG = 6, 24

STATISTICS = ("mean", "std", "min", "max")

# Frames up to this size are aggregated directly; larger ones merge the summaries of two halves.
_SMALL_FRAME_ROWS = 8


def lagged(column: str, offset: int) -> WindowFeature:
    """Return ``column`` lagged by ``offset`` rows."""
    return WindowFeature(
        lambda window: F.lag(column, offset).over(window), before=offset
    )


def lag_features(column: str, lags: Sequence[int] = LAGS) -> dict[str, WindowFeature]:
    """Build one feature per lag, with names such as ``temp_lag_1``."""
    return {f"{column}_lag_{lag}": lagged(column, lag) for lag in lags}


def first_difference(column: str) -> WindowFeature:
    """Return the difference from the previous row, or 0 if either value is null."""
    return WindowFeature(
        lambda window: F.zeroifnull(F.col(column) - F.lag(column).over(window)),
        before=1,
    )


def laplacian(column: str) -> WindowFeature:
    """Return the central second difference, or 0 if any input is null.

    This reads one row ahead, so it leaks data from one step past the forecast origin.
    """

    def second_difference(window: WindowSpec) -> Column:
        return F.zeroifnull(
            F.lead(column).over(window) - 2 * F.col(column) + F.lag(column).over(window)
        )

    return WindowFeature(second_difference, before=1, after=1)


def rolling_mean_partial(column: str, size: int) -> WindowFeature:
    """Return the mean of the non-null values in the last ``size`` rows, allowing partial windows."""
    return WindowFeature(
        lambda window: F.avg(column).over(window.rowsBetween(1 - size, 0)),
        before=size - 1,
    )


def trend(
    column: str, short_size: int = TREND_SHORT, long_size: int = TREND_LONG
) -> WindowFeature:
    """Return the short minus the long partial rolling mean; positive when the value is rising."""
    short_mean = rolling_mean_partial(column, short_size)
    long_mean = rolling_mean_partial(column, long_size)
    return WindowFeature(
        lambda w: short_mean.over(w) - long_mean.over(w),
        before=max(short_size, long_size) - 1,
    )


def rolling_names(column: str, sizes: Sequence[int] = ROLLING_SIZES) -> list[str]:
    """Return the column names added by ``rolling_statistics``, such as ``temp_mean_6``."""
    return [
        f"{column}_{statistic}_{size}" for statistic in STATISTICS for size in sizes
    ]


def rolling_statistics(
    layout: Layout, column: str, sizes: Sequence[int] = ROLLING_SIZES
) -> Layout:
    """Add the rolling mean, sample standard deviation, minimum and maximum for each window size.

    Results are null unless the window is full and has no nulls. Spark recomputes a sliding frame for
    every row, so large frames are instead merged from the summaries of their two halves.
    """
    layout.require_reach(max(sizes) - 1)
    df, window = layout.df, layout.window
    for size in sorted(_required_frame_sizes(sizes)):
        if size <= _SMALL_FRAME_ROWS:
            df = _add_frame_summary(df, window, column, size)
        else:
            df = _merge_frame_summaries(df, window, size)
    stats = (
        _extract_statistic(statistic, size)
        for statistic in STATISTICS
        for size in sizes
    )
    stat_cols = [
        stat.alias(name) for name, stat in zip(rolling_names(column, sizes), stats)
    ]
    return replace(layout, df=df.select(*layout.df.columns, *stat_cols))


def _required_frame_sizes(sizes: Iterable[int]) -> set[int]:
    halves = {
        half
        for size in sizes
        if size > _SMALL_FRAME_ROWS
        for half in _split_frame_size(size)
    }
    return set(sizes) | (_required_frame_sizes(halves) if halves else set())


def _split_frame_size(size: int) -> tuple[int, int]:
    return size // 2, size - size // 2


def _frame_column_name(size: int) -> str:
    return f"_frame_{size}"


def _summary_struct(
    mean: Column, sum_sq_dev: Column, minimum: Column, maximum: Column
) -> Column:
    """Build a struct of a frame's mean, sum of squared deviations, minimum and maximum."""
    fields = {"mean": mean, "squares": sum_sq_dev, "min": minimum, "max": maximum}
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _add_frame_summary(
    df: DataFrame, window: WindowSpec, column: str, size: int
) -> DataFrame:
    current = F.col(column)
    lag_cols = {
        f"_back_{lag}": F.lag(column, lag).over(window) for lag in range(1, size)
    }
    # Centring on the current value keeps the sums small, and exactly 0 for a constant frame.
    deltas = [F.col(name) - current for name in lag_cols]
    delta_sum = sum(deltas, current * 0.0)
    sum_sq_dev = sum((delta * delta for delta in deltas), -F.pow("_total", 2) / size)
    min_max = [
        fn(column, *lag_cols) if lag_cols else current for fn in (F.least, F.greatest)
    ]
    summary = _summary_struct(current + F.col("_total") / size, sum_sq_dev, *min_max)
    df = df.withColumns(lag_cols).withColumn("_total", delta_sum)
    return df.withColumn(
        _frame_column_name(size), F.when(F.isnotnull("_total"), summary)
    )


def _merge_frame_summaries(df: DataFrame, window: WindowSpec, size: int) -> DataFrame:
    """Merge the summaries of a frame's two halves using the Chan-Golub-LeVeque pairwise update."""
    n_old, n_new = _split_frame_size(size)
    old = F.col("_older")
    new = F.col(_frame_column_name(n_new))
    delta = old["mean"] - new["mean"]
    summary = _summary_struct(
        new["mean"] + delta * (n_old / size),
        old["squares"] + new["squares"] + delta * delta * (n_old * n_new / size),
        F.least(old["min"], new["min"]),
        F.greatest(old["max"], new["max"]),
    )
    df = df.withColumn("_older", F.lag(_frame_column_name(n_old), n_new).over(window))
    return df.withColumn(
        _frame_column_name(size), F.when(old.isNotNull() & new.isNotNull(), summary)
    )


def _extract_statistic(statistic: str, size: int) -> Column:
    summary = F.col(_frame_column_name(size))
    if statistic == "std":
        return F.sqrt(F.try_divide(summary["squares"], F.lit(size - 1)))
    return summary[statistic]
