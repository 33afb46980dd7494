"""Chronological train/validation/test splits, applied per series to prevent look-ahead leakage."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.operators.joins import Lookup
from stationcast.operators.series import SeriesSpec, add_time_index, add_row_index

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
HOLDOUT = "holdout"


@dataclass(frozen=True)
class SplitFractions:
    """The training and validation fractions of a series; the remainder is the test set."""

    train: float = 0.70
    validation: float = 0.15

    def cuts(self, size: Column) -> tuple[Column, Column]:
        """Return both split cutoffs for a row count or last index, using double arithmetic."""
        return F.floor(size * self.train), F.floor(
            size * (self.train + self.validation)
        )


def split_by_target(
    target_idx: Column,
    series_rows: Column,
    fractions: SplitFractions = SplitFractions(),
) -> Column:
    """Assign a sample to a split by its target index. Its inputs may overlap an earlier split."""
    train_cut, validation_cut = fractions.cuts(series_rows)
    return (
        F.when(target_idx < train_cut, TRAIN)
        .when(target_idx < validation_cut, VALIDATION)
        .otherwise(TEST)
    )


def split_by_future(
    origin_idx: Column,
    last_idx: Column,
    steps: int,
    fractions: SplitFractions = SplitFractions(),
) -> Column:
    """Return the split containing all ``steps`` rows after an origin; null if they span a cutoff."""
    train_cut, validation_cut = fractions.cuts(last_idx)
    end_idx = origin_idx + steps
    return (
        F.when(end_idx <= train_cut, TRAIN)
        .when((origin_idx >= train_cut) & (end_idx <= validation_cut), VALIDATION)
        .when(origin_idx >= validation_cut, TEST)
    )


def split_by_tail(origin_idx: Column, last_idx: Column, steps: int) -> Column:
    """Hold out the window that predicts the last ``steps`` rows, and train on those before it."""
    return F.when(origin_idx <= last_idx - 2 * steps, TRAIN).when(
        origin_idx == last_idx - steps, HOLDOUT
    )


def union_train_val(samples: DataFrame) -> DataFrame:
    """Keep the training and validation samples, for fitting the final model."""
    return samples.where(F.col("split").isin(TRAIN, VALIDATION))


def split_with_context(
    indexed_df: DataFrame,
    context_rows: int = 48,
    fractions: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Emit each row once for every split that uses it.

    The validation and test splits also include the preceding ``context_rows`` rows, flagged by
    ``is_context``, so that their first forecast has a full lookback window.
    """
    idx = F.col("idx")
    train_cut, validation_cut = fractions.cuts(F.col("series_rows") - 1)

    def build_membership(split: str, in_split: Column, is_context: Column) -> Column:
        membership = F.struct(
            F.lit(split).alias("split"), is_context.alias("is_context")
        )
        return F.when(in_split, membership)

    memberships = F.array(
        build_membership(TRAIN, idx <= train_cut, F.lit(False)),
        build_membership(
            VALIDATION,
            (idx > train_cut - context_rows) & (idx <= validation_cut),
            idx <= train_cut,
        ),
        build_membership(
            TEST, idx > validation_cut - context_rows, idx <= validation_cut
        ),
    )
    return indexed_df.select("*", F.inline(memberships)).where(F.isnotnull("split"))


def holdout_tail(
    df: DataFrame, steps: int = 12, series: SeriesSpec = SeriesSpec()
) -> DataFrame:
    """Add ``time_idx`` and ``is_train``, which is false for the last ``steps`` time steps."""
    is_train = F.col("time_idx") <= F.col("last_time_idx") - steps
    return add_time_index(df, series).select(
        *df.columns, "time_idx", is_train.alias("is_train")
    )


def mark_training_rows(
    df: DataFrame,
    last_train_idx_fn: Callable[[Column], Column],
    series: SeriesSpec = SeriesSpec(),
) -> DataFrame:
    """Add ``series_rows`` and ``is_train``, true through index ``last_train_idx_fn(series_rows)``.

    Only the key and ordering columns are sorted to find each series' last training row. That
    boundary is then joined back to the input, so the result is cheap to scan repeatedly.
    """
    sort_key = F.struct(*series.order)
    last_idx = last_train_idx_fn(F.col("series_rows"))
    boundaries = (
        add_row_index(df.select(*series.keys, *series.order), series)
        .where(F.col("idx") == F.greatest(last_idx, F.lit(0)))
        .select(
            *series.keys,
            "series_rows",
            F.when(last_idx >= 0, sort_key).alias("_boundary")
        )
    )
    is_train = F.coalesce(sort_key <= F.col("_boundary"), F.lit(False)).alias(
        "is_train"
    )
    return (
        Lookup(boundaries, series.keys)
        .attach(df)
        .select(*df.columns, "series_rows", is_train)
    )


def count_split_samples(
    series_lengths: DataFrame,
    first_target_idx: int,
    fractions: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Count the samples per split from the series length ``n``, without building the samples."""
    train_cut, validation_cut = fractions.cuts(F.col("n"))

    def count_targets_before(cut: Column) -> Column:
        return F.greatest(cut - first_target_idx, F.lit(0))

    return series_lengths.withColumns(
        {
            "train_cut": train_cut,
            "validation_cut": validation_cut,
            "n_train": count_targets_before(train_cut),
            "n_validation": count_targets_before(validation_cut)
            - count_targets_before(train_cut),
            "n_test": count_targets_before(F.col("n"))
            - count_targets_before(validation_cut),
            "n_fit": count_targets_before(validation_cut),
        }
    )
