"""Sliding-window samples for supervised learning: past rows paired with future targets.

Consecutive samples overlap almost entirely, so a table of samples is about 70 times the size of
its source series. The series are therefore shuffled and stored as *strips* (short chunks of
consecutive rows packed into arrays), and samples are sliced from them only when consumed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.operators import splits
from stationcast.operators.series import BLOCK, Layout, SeriesSpec, partition_series
from stationcast.operators.splits import SplitFractions
from stationcast.workspace import compute_task_count

# Maximum number of samples that start in one strip.
SAMPLES_PER_STRIP = 512
# Bounds on input rows per task when building samples, which expands the data up to 72 times.
MIN_TASK_ROWS, MAX_TASK_ROWS = 1_000, 100_000


@dataclass(frozen=True)
class SampleSpan:
    """Window lengths: ``past`` rows ending at the forecast origin and ``future`` rows after it."""

    past: int
    future: int

    @property
    def rows(self) -> int:
        return self.past + self.future


# Sample spans for the tree models, the four-target forecast and the visibility forecast.
TREE_SPAN = SampleSpan(past=72, future=12)
HORIZON_SPAN = SampleSpan(past=48, future=6)
VISIBILITY_SPAN = SampleSpan(past=24, future=12)


def partition_for_samples(
    df: DataFrame, span: SampleSpan, series: SeriesSpec = SeriesSpec()
) -> Layout:
    """Partition series so that ``strips`` needs no further shuffle."""
    return partition_series(
        df, series, before=span.rows - 1, most_task_rows=MAX_TASK_ROWS
    )


def estimate_sample_tasks(df: DataFrame) -> int:
    """Estimate the task count for building samples; Spark would only see the small input size."""
    return compute_task_count(df.sparkSession, df.count(), MIN_TASK_ROWS, MAX_TASK_ROWS)


def strips(
    indexed: DataFrame | Layout,
    columns: Mapping[str, Column],
    span: SampleSpan,
    series: SeriesSpec = SeriesSpec(),
    num_partitions: int | None = None,
) -> DataFrame:
    """Pack rows that have ``idx`` and ``series_rows`` into overlapping strips.

    Each of ``columns`` becomes an array with one element per row, starting at ``first_idx``. Every
    sample is fully contained in exactly one strip: the one with its origin between ``first_origin``
    and ``last_origin``. Gaps or duplicates in ``idx`` fail the job.

    A DataFrame is shuffled into ``num_partitions`` partitions. A ``Layout`` from
    ``partition_for_samples`` needs no shuffle: each block yields the samples that end in its own
    (non-overlap) rows.
    """
    idx = F.col("idx")
    begin = F.col("_begin")
    end = F.col("_end")
    strip_keys = [*series.keys, "series_rows", "first_idx"]
    if isinstance(indexed, Layout):
        indexed.require_reach(span.rows - 1)
        block_start, block_end = indexed.own_range()
        df, block_cols = indexed.df, [BLOCK]
    else:
        block_start = F.lit(0).cast("long")
        block_end = F.col("series_rows") - 1
        df, block_cols = indexed, []
    bounds = {
        "_begin": F.greatest(block_start - (span.rows - 1), F.lit(0)),
        "_end": block_end,
    }

    stride = min(series.block_rows or SAMPLES_PER_STRIP, SAMPLES_PER_STRIP)
    first_start = F.greatest(idx - (span.rows - 1), begin)
    last_start = F.least(idx, end - (span.rows - 1))
    strip_starts = F.sequence(
        first_start - (first_start - begin) % stride, last_start, F.lit(stride)
    )
    entry = F.struct("idx", *(column.alias(name) for name, column in columns.items()))
    entries = (
        df.withColumns(bounds)
        .where((end - begin >= span.rows - 1) & (idx >= begin))
        .select(
            *series.keys,
            *block_cols,
            *bounds,
            "series_rows",
            "idx",
            entry.alias("entry"),
        )
        .withColumn("first_idx", F.explode(strip_starts))
    )
    if not block_cols:
        entries = entries.repartition(
            num_partitions or estimate_sample_tasks(df), *strip_keys
        )

    first_idx = F.col("first_idx")
    last_idx = F.least(first_idx + (stride + span.rows - 2), end)
    is_contiguous = F.col("entries.idx") == F.sequence(first_idx, last_idx)
    index_error = F.raise_error(
        F.concat_ws(" ", F.lit("The index skips or repeats in"), *series.keys)
    )
    return (
        entries.groupBy(*strip_keys, *block_cols, *bounds)
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .select(
            *strip_keys,
            (first_idx + (span.past - 1)).alias("first_origin"),
            F.when(is_contiguous, last_idx - span.future)
            .otherwise(index_error)
            .alias("last_origin"),
            *(F.col("entries")[name].alias(name) for name in columns),
        )
    )


def filter_origin_range(
    strips_df: DataFrame, min_origin: Column, max_origin: Column
) -> DataFrame:
    """Restrict strips to samples with origins in an inclusive range, dropping empty strips."""
    bounds = {
        "first_origin": F.greatest("first_origin", min_origin),
        "last_origin": F.least("last_origin", max_origin),
    }
    return strips_df.withColumns(bounds).where(
        F.col("first_origin") <= F.col("last_origin")
    )


def count_samples(strips_df: DataFrame) -> int:
    """Count the samples across all strips."""
    return (
        strips_df.agg(F.sum(F.col("last_origin") - F.col("first_origin") + 1)).first()[
            0
        ]
        or 0
    )


def explode_origins(strips_df: DataFrame, span: SampleSpan) -> DataFrame:
    """Explode to one row per sample, with ``origin_idx`` and in-strip ``number`` and ``start``."""
    origins = F.posexplode(F.sequence("first_origin", "last_origin")).alias(
        "number", "origin_idx"
    )
    start = (F.col("origin_idx") - F.col("first_idx") - (span.past - 2)).cast("int")
    return strips_df.select("*", origins).withColumn("start", start)


def slice_past(array_col: str, span: SampleSpan) -> Column:
    """Slice a sample's past rows from a strip's array."""
    return F.slice(array_col, F.col("start"), span.past)


def slice_flat_past(array_col: str, span: SampleSpan, width: int) -> Column:
    """Slice a sample's past rows from a strip's flattened array of ``width`` values per row."""
    return F.slice(array_col, (F.col("start") - 1) * width + 1, span.past * width)


def slice_future(array_col: str, span: SampleSpan) -> Column:
    """Slice a sample's future rows from a strip's array."""
    return F.slice(array_col, F.col("start") + span.past, span.future)


def get_target_element(array_col: str, span: SampleSpan) -> Column:
    """Return a sample's target (its last future row) from a strip's array."""
    return F.element_at(array_col, F.col("start") + (span.rows - 1))


def build_sliding_samples(
    indexed: DataFrame | Layout,
    names: Sequence[str],
    span: SampleSpan = TREE_SPAN,
    fractions: SplitFractions = SplitFractions(),
    series: SeriesSpec = SeriesSpec(),
) -> DataFrame:
    """Build samples with the past rows as ``x`` and the target row's ``names[0]`` as ``label``."""
    columns = {
        "x": to_float_array(names),
        "label": F.col(names[0]),
        "time": F.col(series.time),
    }
    target_idx = F.col("origin_idx") + span.future
    return explode_origins(strips(indexed, columns, span, series), span).select(
        *series.keys,
        target_idx.alias("target_idx"),
        get_target_element("time", span).alias("target_time"),
        splits.split_by_target(target_idx, F.col("series_rows"), fractions).alias(
            "split"
        ),
        slice_past("x", span).alias("x"),
        get_target_element("label", span).alias("label"),
    )


def build_horizon_windows(
    indexed: DataFrame,
    observed_cols: Sequence[str],
    known_cols: Sequence[str],
    target_cols: Sequence[str],
    span: SampleSpan = HORIZON_SPAN,
    fractions: SplitFractions = SplitFractions(),
    series: SeriesSpec = SeriesSpec(),
    num_partitions: int | None = None,
) -> DataFrame:
    """Build the windows whose forecast horizon falls within a single split.

    ``past`` holds ``observed_cols``. Over the horizon, ``future_known`` holds the covariates known
    in advance and ``future_targets`` holds the values to predict.
    """
    columns = {
        "past": F.array(*observed_cols),
        "known": F.array(*known_cols),
        "targets": F.array(*target_cols),
    }
    last_idx = F.col("series_rows") - 1
    split = splits.split_by_future(
        F.col("origin_idx"), last_idx, span.future, fractions
    )
    return (
        explode_origins(strips(indexed, columns, span, series, num_partitions), span)
        .where(split.isNotNull())
        .select(
            *series.keys,
            "origin_idx",
            split.alias("split"),
            slice_past("past", span).alias("past"),
            slice_future("known", span).alias("future_known"),
            slice_future("targets", span).alias("future_targets"),
        )
    )


def add_window_position_features(
    windows: DataFrame, span: SampleSpan = HORIZON_SPAN
) -> DataFrame:
    """Add each time step's position relative to the first future row, and the encoder length."""
    positions = F.sequence(F.lit(-span.past), F.lit(span.future - 1))
    return windows.withColumns(
        {"positions": positions, "encoder_length": F.lit(span.past)}
    )


def last_window(
    indexed: DataFrame,
    name: str,
    span: SampleSpan = HORIZON_SPAN,
    fractions: SplitFractions = SplitFractions(),
    series: SeriesSpec = SeriesSpec(),
) -> DataFrame:
    """Build only the last validation window and the last test window of each series."""
    idx = F.col("idx")
    origin = F.col("origin_idx")
    last_idx = F.col("series_rows") - 1
    split_ends = {splits.VALIDATION: fractions.cuts(last_idx)[1], splits.TEST: last_idx}
    last_origins = [
        F.struct(F.lit(split).alias("split"), (end - span.future).alias("origin_idx"))
        for split, end in split_ends.items()
    ]
    fits_split = splits.split_by_future(
        origin, last_idx, span.future, fractions
    ) == F.col("split")
    values = F.col("entries")[name]
    return (
        indexed.select("*", F.inline(F.array(*last_origins)))
        .where(idx.between(origin - (span.past - 1), origin + span.future))
        .where(fits_split & (origin >= span.past - 1))
        .groupBy(*series.keys, "split", "origin_idx")
        .agg(
            F.sort_array(F.collect_list(F.struct("idx", series.time, name))).alias(
                "entries"
            )
        )
        .select(
            *series.keys,
            "split",
            "origin_idx",
            F.col("entries")[span.past - 1][series.time].alias("origin_time"),
            F.slice(values, 1, span.past).alias(f"past_{name}"),
            F.slice(values, span.past + 1, span.future).alias(f"future_{name}"),
        )
    )


def to_float_array(names: Sequence[str]) -> Column:
    """Pack columns into one single-precision array."""
    return F.array(*names).cast("array<float>")
