"""Shared helpers for the multi-step jobs: staged training, model persistence and scoring."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.models.linear import LinearForecaster
from stationcast.models.stages import EarlyStopping, StagedFit
from stationcast.models.window_set import Predictor, WindowSet
from stationcast.operators import scoring
from stationcast.sources.arrays import load_arrays, save_arrays
from stationcast.sources.versions import VersionedFolder
from stationcast.workspace import run_concurrently


@dataclass(frozen=True)
class TrainingResult:
    """One target's training history, and a predictor for its selected stage loaded from storage."""

    fit: StagedFit
    predict: Predictor


def train_and_reload(
    forecaster: LinearForecaster,
    training: WindowSet,
    validation: WindowSet,
    targets: Sequence[str],
    loss: str,
    stopping: EarlyStopping,
    output: str,
) -> dict[str, TrainingResult]:
    """Train one model per target, save it to ``<output>/models/<target>`` and reload it.

    If there are no training windows, no stages run, nothing is saved and nothing can be forecast.
    """
    spark = training.strips.sparkSession
    if not training.count:
        return dict.fromkeys(
            targets, TrainingResult(StagedFit({}, []), partial(forecaster.predict, {}))
        )
    stages = forecaster.stages(training, validation, loss)

    def train_target(target: str) -> TrainingResult:
        fit = stopping.run(stages[target])
        folder = _model_folder(spark, output, target)
        folder.publish_with(
            lambda path: save_arrays(spark, fit.weights, f"{path}/weights")
        )
        return TrainingResult(fit, load_predictor(spark, forecaster, output, target))

    return run_concurrently(
        spark, {target: partial(train_target, target) for target in targets}
    )


def load_predictor(
    spark: SparkSession, forecaster: LinearForecaster, output: str, target: str
) -> Predictor:
    """Load a target's model, which ``train_and_reload`` saved using the same forecaster."""
    path = _model_folder(spark, output, target).latest()
    return partial(forecaster.predict, load_arrays(spark, f"{path}/weights"))


def forecast_targets(
    windows: WindowSet, predictors: Mapping[str, Predictor]
) -> DataFrame:
    """Forecast every window once per ``target``."""
    target_forecasts = (
        windows.forecast(predict, target).withColumn("target", F.lit(target))
        for target, predict in predictors.items()
    )
    return reduce(DataFrame.unionByName, target_forecasts)


def score_windows(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Score forecasts with one window per key, retaining the ``y_true`` and ``y_pred`` arrays."""
    with_copies = forecasts.withColumns(
        {"all_true": F.col("y_true"), "all_pred": F.col("y_pred")}
    )
    scores = scoring.score(
        scoring.explode_horizons(with_copies), [*keys, "all_true", "all_pred"]
    )
    return scores.withColumnsRenamed({"all_true": "y_true", "all_pred": "y_pred"})


def _model_folder(spark: SparkSession, output: str, target: str) -> VersionedFolder:
    return VersionedFolder(spark, f"{output}/models/{target}")
