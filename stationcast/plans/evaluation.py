"""Queries that score stored forecasts and analyze their errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.jobs import context
from stationcast.jobs.dashboard import build_dashboard
from stationcast.operators import diagnostics, importances, scoring
from stationcast.operators.features import TARGETS
from stationcast.operators.quantiles import approx_quantiles
from stationcast.sources.tables import read_table
from stationcast.workspace import new_scratch_path

RESIDUAL_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models across all forecasts, with both numeric and formatted metrics."""
    scores = scoring.score(_read_scorable_forecasts(spark, data_dir), ["model"]).drop(
        "bias"
    )
    return scoring.format_metrics(scoring.leaderboard(scores))


def best_model_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best model per station, which may differ from the best model overall."""
    scores = scoring.score(
        _read_scorable_forecasts(spark, data_dir), ["station", "model"]
    ).drop("bias")
    return scoring.select_best_model(scores, ["station"])


def best_model_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best model's residuals with the hour and humidity at each target time."""
    best_forecasts = scoring.filter_best_model_forecasts(
        _read_scorable_forecasts(spark, data_dir)
    )
    residuals = scoring.residuals(_join_observations(best_forecasts, spark, data_dir))
    context_cols = ["datetime", "hour", "humidity"]
    return residuals.select(
        "forecast_id", "model", "station", *context_cols, "residual", "abs_error"
    )


def forecast_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bucketed observations, then look up each forecast's target and actual lead time."""
    store = context.ObservationStore(
        spark, new_scratch_path(spark, "observation-store")
    )
    store.write(read_table(spark, data_dir, "observations"))
    return context.forecast_context(
        read_table(spark, data_dir, "forecasts"), store.read()
    )


def forecast_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best model's last 360 observed and predicted temperatures per station."""
    best_forecasts = scoring.filter_best_model_forecasts(
        _read_scorable_forecasts(spark, data_dir)
    )
    return diagnostics.forecast_tail(
        _join_observations(best_forecasts, spark, data_dir)
    )


def hourly_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE by model, station and hour of day."""
    joined = _join_observations(
        _read_scorable_forecasts(spark, data_dir), spark, data_dir
    )
    return diagnostics.hourly_mae(joined, ["model", "station"])


def residual_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress residuals on humidity per model and station to detect bias."""
    joined = _join_observations(
        _read_scorable_forecasts(spark, data_dir), spark, data_dir
    )
    return diagnostics.residual_trend(joined, ["model", "station"]).drop("low", "high")


def residual_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress residuals on humidity across all stations and return 100 fitted points per model."""
    joined = _join_observations(
        _read_scorable_forecasts(spark, data_dir), spark, data_dir
    )
    trends = diagnostics.residual_trend(joined, ["model"])
    return diagnostics.residual_trend_line(trends, ["model"])


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's residuals in 48 equal-width bins."""
    return diagnostics.residual_histogram(
        _read_scorable_forecasts(spark, data_dir), ["model"]
    )


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each model's residuals in a single pass."""
    residuals = scoring.residuals(_read_scorable_forecasts(spark, data_dir))
    estimates = approx_quantiles(
        residuals, ["model"], ["residual"], list(RESIDUAL_QUANTILES.values())
    )
    quantile_cols = [
        F.col("quantiles")[i].alias(name) for i, name in enumerate(RESIDUAL_QUANTILES)
    ]
    return estimates.select("model", F.col("n_values").alias("n"), *quantile_cols)


def skill_over_no_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skill score per model and station against a temperature persistence baseline."""
    observations = read_table(spark, data_dir, "observations")
    return scoring.skill_over_no_change(
        _read_scorable_forecasts(spark, data_dir), observations
    )


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top 15 features by importance, flagging the best model's rows."""
    weights = read_table(spark, data_dir, "feature_weights")
    top_weights = importances.top_features(
        weights.where(importances.FlatInputSchema().is_known())
    )
    scores = scoring.score(_read_scorable_forecasts(spark, data_dir), ["model"])
    return top_weights.withColumn("is_best", scoring.is_best_model(scores))


def importance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each model's importances by feature and by lag."""
    return importances.importance_rollup(read_table(spark, data_dir, "feature_weights"))


def benchmark_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data for every dashboard panel and return the best model's one-row summary."""
    table_names = ("forecasts", "observations", "feature_weights")
    tables = [read_table(spark, data_dir, name) for name in table_names]
    return build_dashboard(*tables, new_scratch_path(spark, "dashboard"))["summary"]


def explode_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode multi-step forecasts into one row of observed and predicted values per step."""
    steps = scoring.residuals(
        scoring.with_valid_time(_read_horizon_steps(spark, data_dir))
    )
    id_cols = ["window_id", "step", "station", "target", "valid_time"]
    return steps.select(*id_cols, "y_true", "y_pred", "residual")


def target_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score multi-step forecasts per station and target, and add a macro average over targets."""
    metric_cols = ["mae", "rmse", "r2"]
    steps = _read_horizon_steps(spark, data_dir).where(F.col("target").isin(*TARGETS))
    scores = scoring.score(steps, ["station", "target"]).select(
        "station", "target", "n", *metric_cols
    )
    return scoring.add_macro_average(scores, ["station"], metric_cols)


def horizon_step_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per target and horizon step to show how error grows with lead time."""
    return scoring.score(_read_horizon_steps(spark, data_dir), ["target", "step"]).drop(
        "smape"
    )


def _read_scorable_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.filter_scorable(read_table(spark, data_dir, "forecasts"))


def _join_observations(
    forecasts: DataFrame, spark: SparkSession, data_dir: str
) -> DataFrame:
    return diagnostics.attach_target_context(
        forecasts, read_table(spark, data_dir, "observations")
    )


def _read_horizon_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.explode_horizons(read_table(spark, data_dir, "horizon_forecasts"))
