"""Samples for the temperature tree models: 36 scaled features, 72-row lookback, 12-row horizon."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.operators import samples, splits
from stationcast.operators.features import TREE_FEATURES
from stationcast.operators.importances import FlatInputSchema
from stationcast.operators.samples import TREE_SPAN, SampleSpan
from stationcast.operators.scaling import Scaler, fit_robust_scaler
from stationcast.operators.series import SeriesSpec
from stationcast.operators.splits import TEST, TRAIN, VALIDATION, SplitFractions
from stationcast.workspace import materialize, compute_task_count

N_FEATURES = len(TREE_FEATURES)

MIN_TASK_ROWS, MAX_TASK_ROWS = 2_000, 500_000


def fit_tree_scaler(
    features_df: DataFrame,
    fractions: SplitFractions = SplitFractions(),
    series: SeriesSpec = SeriesSpec(),
) -> DataFrame:
    """Fit a robust scaler (median and range) for the tree features on each series' training rows."""
    train_cutoff, _ = fractions.cuts(F.col("series_rows"))
    return fit_robust_scaler(
        features_df.where(F.col("idx") < train_cutoff), series.keys, TREE_FEATURES
    )


def build_tree_strips(
    scaled_df: DataFrame,
    n_rows: int,
    passthrough_cols: Sequence[str],
    span: SampleSpan,
    series: SeriesSpec,
) -> DataFrame:
    """Group scaled features into strips of flattened ``x``, ``label`` and ``passthrough_cols``."""
    columns = {"x": samples.to_float_array(TREE_FEATURES), "label": F.col("temp")}
    columns |= {name: F.col(name) for name in passthrough_cols}
    n_tasks = compute_task_count(
        scaled_df.sparkSession, n_rows, MIN_TASK_ROWS, MAX_TASK_ROWS
    )
    return samples.strips(scaled_df, columns, span, series, n_tasks).withColumn(
        "x", F.flatten("x")
    )


@dataclass(frozen=True)
class TreeSamples:
    """Samples stored as strips, with the scaler that converts predictions back to degrees.

    Without a ``scaler``, the samples can only be used for training.
    """

    strips: DataFrame
    scaler: Scaler | None
    span: SampleSpan
    shares: SplitFractions
    series: SeriesSpec

    @classmethod
    def of(
        cls,
        features_df: DataFrame,
        scaler_stats_df: DataFrame,
        span: SampleSpan = TREE_SPAN,
        fractions: SplitFractions = SplitFractions(),
        series: SeriesSpec = SeriesSpec(),
    ) -> "TreeSamples":
        """Scale a materialized table of tree features and group it into strips."""
        scaler = Scaler(scaler_stats_df, series.keys, TREE_FEATURES)
        scaled_df = scaler.scale(features_df.withColumn("y_true", F.col("temp")))
        strips_df = build_tree_strips(
            scaled_df, features_df.count(), ["y_true", series.tiebreak], span, series
        )
        return cls(strips_df, scaler, span, fractions, series)

    @property
    def inputs(self) -> FlatInputSchema:
        """The schema of a flattened input vector."""
        return FlatInputSchema(TREE_FEATURES, self.span.past)

    @cached_property
    def count(self) -> int:
        """The number of samples."""
        return samples.count_samples(self.strips)

    def materialized(self) -> "TreeSamples":
        """Materialize the strips, for samples that are read repeatedly."""
        return replace(self, strips=materialize(self.strips))

    def with_units(self) -> "TreeSamples":
        """Add ``unit`` to each strip: the factor that converts a scaled error to degrees."""
        if self.scaler is None:
            return replace(self, strips=self.strips.withColumn("unit", F.lit(1.0)))
        unit = F.col("temp_spread").alias("unit")
        strips_df = self.scaler.attach(self.strips).select(*self.strips.columns, unit)
        return replace(self, strips=strips_df)

    def where(self, condition: Column) -> "TreeSamples":
        """Filter series by a condition on their keys or on ``series_rows``."""
        return replace(self, strips=self.strips.where(condition))

    def split(self, first: str, last: str | None = None) -> "TreeSamples":
        """Keep the samples of one split, or of the splits from ``first`` to ``last`` inclusive."""
        length = F.col("series_rows")
        order = [TRAIN, VALIDATION, TEST]
        bounds = [F.lit(0), *self.shares.cuts(length), length]
        start = bounds[order.index(first)]
        end = bounds[order.index(last or first) + 1]
        origin_range = start - self.span.future, end - self.span.future - 1
        return replace(
            self, strips=samples.filter_origin_range(self.strips, *origin_range)
        )

    def last(self) -> "TreeSamples":
        """Keep the last sample of each series."""
        origin = F.col("series_rows") - 1 - self.span.future
        return replace(
            self, strips=samples.filter_origin_range(self.strips, origin, origin)
        )

    def rows(self, *columns: Column) -> DataFrame:
        """Return one row per sample with ``target_idx``, target id, split and ``columns``."""
        target_idx = F.col("origin_idx") + self.span.future
        return samples.explode_origins(self.strips, self.span).select(
            *self.series.keys,
            target_idx.alias("target_idx"),
            self._at_target(self.series.tiebreak),
            splits.split_by_target(target_idx, F.col("series_rows"), self.shares).alias(
                "split"
            ),
            *columns,
            self._at_target("y_true"),
        )

    def flatten_samples(self) -> DataFrame:
        """Return one row per sample with the flattened input ``x`` and the scaled ``label``."""
        x = samples.slice_flat_past("x", self.span, N_FEATURES)
        return self.rows(x.alias("x"), self._at_target("label"))

    def with_predictions(self, strip_predictions: Column) -> DataFrame:
        """Return each sample's ``y_pred`` in degrees, given a per-strip array of scaled predictions."""
        scored = replace(
            self, strips=self.strips.withColumn("predictions", strip_predictions)
        )
        y_pred = F.col("predictions")[F.col("number")].alias("y_pred")
        return self.in_degrees(scored.rows(y_pred))

    def in_degrees(self, predictions_df: DataFrame) -> DataFrame:
        """Convert ``y_pred`` to degrees by inverting the per-series scaling."""
        return self.scaler.unscale(predictions_df, "temp", ["y_pred"])

    def _at_target(self, name: str) -> Column:
        return samples.get_target_element(name, self.span).alias(name)
