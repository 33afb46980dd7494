"""Six-hour visibility forecasts for series that are half-hourly or resampled to be."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.values import is_finite
from stationcast.jobs.multi_step import score_windows, train_and_reload
from stationcast.models.linear import LinearForecaster
from stationcast.models.stages import EarlyStopping
from stationcast.models.window_set import ABSOLUTE, Roles, WindowSet
from stationcast.operators import continuity, splits
from stationcast.operators.continuity import (
    VISIBILITY_INPUTS,
    VISIBILITY_KNOWN,
    VISIBILITY_OBSERVED,
)
from stationcast.operators.joins import Lookup
from stationcast.operators.samples import VISIBILITY_SPAN, SampleSpan
from stationcast.operators.scaling import Scaler, scale_value, fit_standard_scaler
from stationcast.sources.versions import SnapshotTable, write_snapshots

# The held-out rows are also scored, so they drive early stopping but not best-stage selection.
STOPPING = EarlyStopping(max_stages=20, patience=5, keep_best=False)

_TARGET = "visibility"


def build_regular_features(
    observations: DataFrame, output: str
) -> tuple[DataFrame, DataFrame]:
    """Return the features of regularly sampled stations and the continuity check of all stations.

    The check is written to ``<output>/stations``, where ``is_regular`` marks those that passed.
    """
    inputs = continuity.select_visibility_inputs(observations)
    table = SnapshotTable(observations.sparkSession, f"{output}/stations")
    stations = table.replace(continuity.check_continuity(inputs))
    return continuity.build_visibility_features(inputs, stations), stations


def forecast_visibility(
    observations: DataFrame,
    output: str,
    forecaster: LinearForecaster = LinearForecaster(),
    stopping: EarlyStopping = STOPPING,
    span: SampleSpan = VISIBILITY_SPAN,
) -> DataFrame:
    """Hold out each station's last rows, train on earlier ones, and forecast and score the holdout.

    ``status`` is ``scored``, ``irregular`` or ``short`` (too few rows). The model is never fitted
    on held-out values; they affect training only through early stopping.
    """
    return _forecast(
        *build_regular_features(observations, output),
        output,
        forecaster,
        stopping,
        span,
    )


def build_imputed_features(
    observations: DataFrame, output: str, span: SampleSpan = VISIBILITY_SPAN
) -> tuple[DataFrame, DataFrame]:
    """Resample every series to the half-hour grid, then apply ``build_regular_features``.

    Training steps are imputed from training data only. Held-out steps keep their observed
    visibility, or null if there is none. Rows without a finite visibility are ignored.
    """
    split_df = splits.holdout_tail(observations.where(is_finite(_TARGET)), span.future)
    masked_df = split_df.withColumns(
        {name: F.when(F.col("is_train"), F.col(name)) for name in VISIBILITY_INPUTS}
    )
    grid = continuity.half_hour_grid(
        masked_df.select(*observations.columns), VISIBILITY_INPUTS
    )
    grid = SnapshotTable(observations.sparkSession, f"{output}/grid").replace(grid)
    features, stations = build_regular_features(
        grid.withColumnRenamed("slot_time", "datetime"), output
    )

    held_out = split_df.where("not is_train").groupBy(
        "station", F.col("time_idx").alias("idx")
    )
    observed = held_out.agg(F.max_by(_TARGET, "obs_id").alias("observed"))
    features = Lookup(observed, ["station", "idx"], has_hot_keys=False).attach(
        features, "left"
    )
    is_held_out = F.col("idx") >= F.col("series_rows") - span.future
    target_value = F.when(is_held_out, F.col("observed")).otherwise(F.col(_TARGET))
    return features.withColumn(_TARGET, target_value).drop("observed"), stations


def forecast_imputed(
    observations: DataFrame,
    output: str,
    forecaster: LinearForecaster = LinearForecaster(),
    stopping: EarlyStopping = STOPPING,
    span: SampleSpan = VISIBILITY_SPAN,
) -> DataFrame:
    """Run ``forecast_visibility`` on ``build_imputed_features``, scoring only observed steps."""
    features, stations = build_imputed_features(observations, output, span)
    return _forecast(features, stations, output, forecaster, stopping, span)


def _forecast(
    features: DataFrame,
    stations: DataFrame,
    output: str,
    forecaster: LinearForecaster,
    stopping: EarlyStopping,
    span: SampleSpan,
) -> DataFrame:
    last_origin = F.col("series_rows") - 1 - span.future
    is_long_enough = F.col("series_rows") >= span.rows + span.future
    is_scored = F.col("is_regular") & is_long_enough

    scaled_df = _standardise(
        features.where(is_long_enough), F.col("idx") <= last_origin, output
    )
    n_rows = stations.where(is_scored).agg(F.sum("series_rows")).first()[0] or 0
    roles = Roles(
        span, (*VISIBILITY_OBSERVED, *VISIBILITY_KNOWN), VISIBILITY_KNOWN, (_TARGET,)
    )
    windows = WindowSet.of(scaled_df, n_rows, roles)
    training = windows.between(F.lit(0), last_origin - span.future)
    held_out = windows.between(last_origin, last_origin)
    models = train_and_reload(
        forecaster, training, held_out, [_TARGET], ABSOLUTE, stopping, output
    )

    scores = score_windows(
        held_out.forecast(models[_TARGET].predict, _TARGET), ["station"]
    )
    status = (
        F.when(is_scored, "scored")
        .when(F.col("is_regular"), "short")
        .otherwise("irregular")
    )
    result = stations.join(scores, "station", "left").select(
        "station", status.alias("status"), "y_true", "y_pred", "mae", "rmse", "r2"
    )
    return SnapshotTable(features.sparkSession, f"{output}/scores").replace(result)


def _standardise(df: DataFrame, is_training: Column, output: str) -> DataFrame:
    """Scale visibility per station and the other inputs globally, fitting on training rows only."""
    input_columns = [
        name for name in (*VISIBILITY_OBSERVED, *VISIBILITY_KNOWN) if name != _TARGET
    ]
    training_df = df.where(is_training)
    scaler_stats = {
        "target_scaling": fit_standard_scaler(
            training_df, ["station"], [_TARGET], sample=True
        ),
        "input_scaling": fit_standard_scaler(training_df, [], input_columns),
    }
    scaler_stats = write_snapshots(output, scaler_stats)
    df = Scaler(scaler_stats["input_scaling"], [], input_columns).scale(df)
    df = Scaler(scaler_stats["target_scaling"], ["station"], [_TARGET]).attach(df)
    target = F.col(_TARGET)
    return df.withColumns(
        {f"{_TARGET}_true": target, _TARGET: scale_value(target, _TARGET)}
    )
