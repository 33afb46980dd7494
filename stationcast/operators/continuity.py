"""Half-hourly time series: gap detection, resampling and windowing of regular series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions import clock, physics
from stationcast.operators import cleaning, fills, samples, splits, windows
from stationcast.operators.joins import Lookup
from stationcast.operators.loads import get_latest_versions
from stationcast.operators.samples import VISIBILITY_SPAN, SampleSpan
from stationcast.operators.series import (
    WindowFeature,
    SeriesSpec,
    add_time_index,
    add_window_features,
)
from stationcast.workspace import materialize

# Raw measurements, past covariates and known future covariates of the visibility forecast.
VISIBILITY_INPUTS = (
    "visibility",
    "wind_speed",
    "temp",
    "dew_point",
    "humidity",
    "pressure",
)
VISIBILITY_OBSERVED = (*VISIBILITY_INPUTS, "dew_diff")
VISIBILITY_KNOWN = ("time_idx", "hour", "month")

# Gaps are filled in chunks of this many steps, to avoid building one large array for a long gap.
STEPS_PER_BITMAP = 64


def find_gaps(df: DataFrame, series: SeriesSpec = SeriesSpec()) -> DataFrame:
    """Return one row for each gap of one or more time steps in a series."""
    times_df = df.select(*series.keys, *series.order)
    lagged_df = add_window_features(
        times_df, {"before_time": windows.lagged(series.time, 1)}, series
    ).rows()
    before_idx = clock.steps_between(F.col("series_start"), F.col("before_time"))
    after_idx = clock.steps_between(F.col("series_start"), F.col(series.time))
    return lagged_df.select(
        *series.keys,
        before_idx.alias("before_idx"),
        after_idx.alias("after_idx"),
        (after_idx - before_idx - 1).alias("n_missing"),
        "before_time",
        F.col(series.time).alias("after_time"),
    ).where(F.col("n_missing") > 0)


def half_hour_grid(
    df: DataFrame, columns: Sequence[str], series: SeriesSpec = SeriesSpec()
) -> DataFrame:
    """Resample each series to exactly one row per half-hour step.

    Each step keeps the row with the highest id, and missing values are interpolated by time. Only
    those rows are sorted: duplicates are removed before the sort and empty steps are added after.
    """
    step = F.col("time_idx")
    next_step = F.col("next_step")
    step_time = clock.add_steps(F.col("series_start"), step)
    step_keys = [*series.keys, "series_start", "time_idx"]
    indexed_df = add_time_index(df, series).select(
        *step_keys, series.tiebreak, *columns
    )
    deduped_df = get_latest_versions(indexed_df, step_keys, series.tiebreak)
    deduped_df = cleaning.nullify_non_finite(deduped_df, columns).withColumn(
        series.time, step_time
    )

    lead_step = WindowFeature(lambda window: F.lead(step).over(window), after=1)
    layout = add_window_features(
        materialize(deduped_df.drop("series_start")), {"next_step": lead_step}, series
    )
    grid_df = fills.add_interpolation_anchors(layout, columns, "time_idx").rows()

    # A row's own value, if present, is the earlier anchor for the empty steps that follow it.
    anchors = [anchor for name in columns for anchor in (name, f"{name}_at")]
    grid_df = grid_df.withColumns(
        {f"{a}_earlier": F.coalesce(a, f"{a}_earlier") for a in anchors}
    )
    first_step = F.col("first_step")
    last_step = F.col("last_step")
    grid_df = (
        grid_df.withColumns(
            {"own_step": step, "last_step": F.coalesce(next_step - 1, step)}
        )
        .withColumn(
            "first_step",
            F.explode(F.sequence(step, last_step, F.lit(STEPS_PER_BITMAP))),
        )
        .withColumn(
            "last_step", F.least(last_step, first_step + (STEPS_PER_BITMAP - 1))
        )
        .withColumn("time_idx", F.explode(F.sequence(first_step, last_step)))
    )
    return grid_df.select(
        *series.keys,
        "time_idx",
        step_time.alias("slot_time"),
        F.when(step == F.col("own_step"), F.col(series.tiebreak)).alias(
            series.tiebreak
        ),
        *(fills.interpolate_linear(name, step).alias(name) for name in columns),
    )


def check_continuity(df: DataFrame, series: SeriesSpec = SeriesSpec()) -> DataFrame:
    """Flag each series as ``is_regular`` if every time step has exactly one row.

    Observed steps are aggregated into 64-bit bitmaps, which shrinks the shuffle by up to 64x.
    """
    step = F.col("time_idx")
    step_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (step % 64).cast("int")
    )
    group_cols = [*series.keys, "series_start", "last_time_idx"]
    bitmap_counts_df = (
        add_time_index(df, series)
        .groupBy(*group_cols, F.shiftright(step, 6))
        .agg(F.count("*").alias("n"), F.bit_count(F.bit_or(step_bit)).alias("n_steps"))
    )
    n_rows = F.sum("n")
    is_regular = (F.sum("n_steps") == n_rows) & (F.col("last_time_idx") == n_rows - 1)
    return (
        bitmap_counts_df.groupBy(*group_cols)
        .agg(n_rows.alias("series_rows"), is_regular.alias("is_regular"))
        .drop("last_time_idx")
    )


def select_visibility_inputs(
    observations_df: DataFrame, series: SeriesSpec = SeriesSpec()
) -> DataFrame:
    """Select the input columns of the visibility forecast and drop incomplete rows."""
    columns = [*series.keys, series.time, *VISIBILITY_INPUTS]
    inputs_df = cleaning.select_features(observations_df, columns)
    return cleaning.drop_incomplete(inputs_df, VISIBILITY_INPUTS)


def build_visibility_features(
    inputs_df: DataFrame, continuity_df: DataFrame, series: SeriesSpec = SeriesSpec()
) -> DataFrame:
    """Derive the visibility model's features for the series marked regular in ``continuity_df``.

    In a regular series the time index equals the row position, so no sort is needed.
    """
    regular_df = continuity_df.where("is_regular").select(
        *series.keys, "series_start", "series_rows"
    )
    time = F.col(series.time)
    step = clock.steps_between(F.col("series_start"), time)
    derived_cols = {
        "idx": step,
        "dew_diff": physics.dew_spread(F.col("temp"), F.col("dew_point")),
        "time_idx": step.cast("double"),
        "hour": F.hour(time).cast("double"),
        "month": F.month(time).cast("double"),
    }
    return (
        Lookup(regular_df, series.keys)
        .attach(inputs_df)
        .withColumns(derived_cols)
        .drop("series_start")
    )


def build_visibility_windows(
    features_df: DataFrame,
    span: SampleSpan = VISIBILITY_SPAN,
    series: SeriesSpec = SeriesSpec(),
) -> DataFrame:
    """Build the training windows and a single holdout window for each series."""
    columns = {
        "past": F.array(*VISIBILITY_OBSERVED),
        "known": F.array(*VISIBILITY_KNOWN),
        "y_true": F.col("visibility"),
    }
    split = splits.split_by_tail(
        F.col("origin_idx"), F.col("series_rows") - 1, span.future
    )
    return (
        samples.explode_origins(
            samples.strips(features_df, columns, span, series), span
        )
        .where(split.isNotNull())
        .select(
            *series.keys,
            "origin_idx",
            split.alias("split"),
            samples.slice_past("past", span).alias("past"),
            F.slice("known", F.col("start"), span.rows).alias("known"),
            samples.slice_future("y_true", span).alias("y_true"),
        )
    )
