"""Queries that train models and generate forecasts.

Tree ensembles are trained at full size unless the session sets ``spark.stationcast.modelSize`` to
``quick``, which is intended for experimentation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.jobs import (
    benchmark,
    boosted,
    chains,
    curves,
    file_forecasts,
    forecaster,
    serving,
    visibility,
)
from stationcast.jobs.benchmark import TreeBenchmark
from stationcast.jobs.four_targets import FourTargetJob
from stationcast.models import catalog
from stationcast.models.ensembles import TreeLearner
from stationcast.models.pipeline import temperature_pipeline
from stationcast.models.station_forests import predict_per_series
from stationcast.operators.splits import TEST
from stationcast.sources.tables import (
    read_table_with_inferred_schema,
    read_table,
    table_path,
)
from stationcast.workspace import new_scratch_path

MODEL_SIZE_SETTING = "spark.stationcast.modelSize"


def tree_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three tree ensembles on the same samples and rank them on the test split."""
    return (
        _create_benchmark(spark, data_dir)
        .compare_models(_learners(spark))
        .drop("fit_seconds")
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the random forest with a ridge regression baseline on the same samples."""
    learners = {"forest": _learners(spark)["forest"], "mllib_ridge": catalog.ridge()}
    return (
        _create_benchmark(spark, data_dir).compare_models(learners).drop("fit_seconds")
    )


def trained_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the benchmark, build the dashboard from its forecasts, and return the summary."""
    job = _create_benchmark(spark, data_dir)
    job.compare_models(_learners(spark))
    return job.dashboard()["summary"]


def reports_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw report lines to clean CSV and run the benchmark on the result."""
    paths = table_path(data_dir, "raw_reports"), new_scratch_path(spark, "benchmark")
    return chains.reports_to_leaderboard(spark, *paths, _learners(spark)).drop(
        "fit_seconds"
    )


def keep_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and save the best ensemble with the test split held out, then evaluate on it."""
    return _create_benchmark(spark, data_dir).keep_best_model(_learners(spark))


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast temperatures for the test split with the random forest."""
    return _predict_test_split(spark, data_dir, "forest")


def fit_boosted_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast temperatures for the test split with depth-limited boosted trees."""
    return _predict_test_split(spark, data_dir, "boosted_deep")


def fit_boosted_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast temperatures for the test split with boosted trees limited by leaf count."""
    return _predict_test_split(spark, data_dir, "boosted_compact")


def boosting_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both boosters' training and validation error per round, up to early stopping."""
    return curves.boosting_curves(
        _create_benchmark(spark, data_dir), catalog.boosters(_learners(spark))
    )


def fit_station_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a separate random forest per station and forecast that station's test split."""
    learner = _learners(spark)["forest"]
    forecasts = predict_per_series(_create_benchmark(spark, data_dir).samples, learner)
    return _with_tree_count(forecasts, learner.settings.n_trees)


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest and return each lagged feature's share of the error reduction."""
    forest = _create_benchmark(spark, data_dir).fit_final(_learners(spark)["forest"])
    return benchmark.importances(spark, forest)


def predict_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the forest, then forecast six hours past each station's last observation."""
    job = _create_benchmark(spark, data_dir)
    saved_model = serving.SavedModel(spark, f"{job.output}/model")
    saved_model.save(job.fit_final(_learners(spark)["forest"]), job.scaling)
    return serving.predict_latest(job.observations, saved_model, job.output)


def replay_saved_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save features, scaling, windows and forest as one pipeline, and forecast from all origins."""
    observations = read_table_with_inferred_schema(spark, data_dir, "observations")
    pipeline = temperature_pipeline(_learners(spark)["forest"].settings)
    model_path = new_scratch_path(spark, "forecaster")
    forecaster.train_and_save(pipeline, observations, model_path)
    return forecaster.replay(model_path, observations)


def visibility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and score the last six hours of visibility for each regularly sampled station."""
    observations = read_table_with_inferred_schema(spark, data_dir, "observations")
    scores = visibility.forecast_visibility(
        observations, new_scratch_path(spark, "visibility")
    )
    return scores.drop("rmse")


def repaired_visibility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast visibility, imputing irregular stations' history. Only observed steps are scored."""
    observations = read_table_with_inferred_schema(spark, data_dir, "observations")
    return visibility.forecast_imputed(
        observations, new_scratch_path(spark, "visibility")
    )


def forecast_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and score each station's last three hours of all four targets."""
    return _four_targets(spark, data_dir).forecast_targets()


def boosted_target_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast all four targets per test window using boosted trees with station as a feature."""
    readings = read_table_with_inferred_schema(spark, data_dir, "text_observations")
    return boosted.forecast_targets(
        readings, new_scratch_path(spark, "boosted-targets")
    )


def boosted_visibility_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six hours of visibility per test window using boosted trees with L1 loss."""
    observations = read_table_with_inferred_schema(spark, data_dir, "observations")
    return boosted.forecast_visibility(
        observations, new_scratch_path(spark, "boosted-visibility")
    )


def reports_to_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four-target job on raw report lines, deriving humidity from the dew point."""
    paths = table_path(data_dir, "raw_reports"), new_scratch_path(spark, "four-targets")
    return chains.reports_to_forecasts(spark, *paths)


def fit_multi_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the six-step temperature model from every forecast origin in the test split."""
    return _four_targets(spark, data_dir, targets=["temp"]).backtest().drop("target")


def fit_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's validation loss per training stage, and which stage was selected."""
    return _four_targets(spark, data_dir).training_report()


def predict_latest_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the four models, then forecast three hours past each station's last row."""
    job = _four_targets(spark, data_dir)
    job.train()
    return job.predict_latest()


def files_to_target_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train four models per uploaded file, then forecast and score its last three hours."""
    files = read_table(spark, data_dir, "observation_files")
    return file_forecasts.forecast_targets(
        spark, files, new_scratch_path(spark, "file-targets")
    )


def files_to_visibility_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a visibility model per uploaded file, then forecast and score its last six hours."""
    files = read_table(spark, data_dir, "observation_files")
    return file_forecasts.forecast_visibility(
        spark, files, new_scratch_path(spark, "file-visibility")
    )


def _learners(spark: SparkSession) -> dict[str, TreeLearner]:
    model_size = spark.conf.get(MODEL_SIZE_SETTING, "full")
    if model_size not in catalog.SIZES:
        raise ValueError(
            f"{MODEL_SIZE_SETTING} must be one of {', '.join(catalog.SIZES)}"
        )
    return catalog.SIZES[model_size]


def _create_benchmark(spark: SparkSession, data_dir: str) -> TreeBenchmark:
    observations = read_table_with_inferred_schema(spark, data_dir, "observations")
    return TreeBenchmark(observations, new_scratch_path(spark, "benchmark"))


def _predict_test_split(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    job = _create_benchmark(spark, data_dir)
    model = job.fit_final(_learners(spark)[name])
    return _with_tree_count(model.predict(job.samples.split(TEST)), model.n_trees)


def _with_tree_count(forecasts: DataFrame, n_trees: int) -> DataFrame:
    columns = ["station", "target_idx", "obs_id", "y_true", "y_pred"]
    return forecasts.select(*columns, F.lit(n_trees).alias("n_trees"))


def _four_targets(spark: SparkSession, data_dir: str, **settings) -> FourTargetJob:
    readings = read_table_with_inferred_schema(spark, data_dir, "text_observations")
    return FourTargetJob(readings, new_scratch_path(spark, "four-targets"), **settings)
