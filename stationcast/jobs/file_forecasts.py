"""Multi-step forecasts for uploaded CSV files, treating each file as an independent series.

Spark validates, parses, featurizes and scales all files together, and each task then trains the
models of one file at a time. Files share no state, so one cannot affect or fail another, and
identical contents give identical results. For a series too long for a single upload, use the jobs
that train across stations, which partition it across tasks.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.jobs import four_targets, visibility
from stationcast.jobs.multi_step import score_windows
from stationcast.models.linear import LinearForecaster
from stationcast.models.series_models import SeriesModels
from stationcast.models.window_set import ABSOLUTE, SQUARED, Roles
from stationcast.operators import cleaning, continuity, features, scoring, uploads
from stationcast.operators.continuity import VISIBILITY_KNOWN, VISIBILITY_OBSERVED
from stationcast.operators.features import CALENDAR, HORIZON_FEATURES, TARGETS
from stationcast.operators.samples import HORIZON_SPAN, VISIBILITY_SPAN
from stationcast.operators.series import SeriesSpec
from stationcast.operators.splits import SplitFractions
from stationcast.sources.csv_files import read_uploads
from stationcast.sources.versions import SnapshotTable
from stationcast.workspace import materialize, spread

log = logging.getLogger(__name__)

FILE_SERIES = SeriesSpec(keys=("file_id",), tiebreak="record_no")

# A file may have only one training window, so its models take small steps and are strongly
# regularized toward the persistence (no-change) forecast.
CONSERVATIVE_FORECASTER = LinearForecaster(ridge=2_000.0, steps_per_stage=1)

TARGET_MODELS = SeriesModels(
    "file_id",
    Roles(HORIZON_SPAN, HORIZON_FEATURES, ("time_idx", *CALENDAR), TARGETS),
    SQUARED,
    four_targets.STOPPING,
    CONSERVATIVE_FORECASTER,
)
VISIBILITY_MODELS = SeriesModels(
    "file_id",
    Roles(
        VISIBILITY_SPAN,
        VISIBILITY_OBSERVED + VISIBILITY_KNOWN,
        VISIBILITY_KNOWN,
        ("visibility",),
    ),
    ABSOLUTE,
    visibility.STOPPING,
    CONSERVATIVE_FORECASTER,
)


def forecast_targets(
    spark: SparkSession,
    source: DataFrame | str,
    output: str,
    models: SeriesModels = TARGET_MODELS,
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Forecast and score each file's last window per target, and macro-average its scores.

    ``source`` is a DataFrame of uploads, or the path to a CSV file or a folder of them. Each file
    gets one row per target and one for ``average``. ``status`` is ``scored``, ``rejected`` (missing
    columns) or ``short`` (too few rows). Arrays and metrics are null for unscored files.

    Before training, each file's ``missing`` columns, row count and time range are written to
    ``<output>/files``. Each model's best stage is saved to ``models`` and reloaded from there.
    """
    files = _uploads(spark, source)
    row_count = F.col("n_rows")
    records = uploads.read_observation_files(
        uploads.filter_usable_files(files, "four_target")
    )
    features_df = features.horizon_features(materialize(records), FILE_SERIES)
    features_df = _write_snapshot(features_df, output, "features")

    summary = cleaning.dataset_summary(features_df, ["file_id"]).drop("n_undated")
    is_short = shares.cuts(row_count - 1)[0] < models.roles.span.rows - 1
    status = (
        F.when(~F.col("accepted"), "rejected")
        .when(is_short, "short")
        .otherwise("scored")
    )
    file_checks = (
        _check_columns(files, "four_target")
        .join(summary, "file_id", "left")
        .withColumn("n_rows", F.when(F.col("accepted"), F.zeroifnull(row_count)))
        .withColumn("status", status)
    )
    file_checks, n_rows = _report_file_checks(file_checks, output)

    training_end, validation_end = shares.cuts(F.col("series_rows") - 1)
    trainable_df = features_df.where(training_end >= models.roles.span.rows - 1)
    trainable_df = trainable_df.withColumn("time_idx", F.col("idx").cast("double"))
    scores = _train_and_score(
        models, trainable_df, n_rows, training_end, validation_end, output
    )
    scores = scoring.add_macro_average(
        materialize(scores), ["file_id"], four_targets.METRICS
    )

    target = F.explode(F.lit([*models.roles.targets, "average"])).alias("target")
    file_targets = file_checks.select("file_id", target, "status", "n_rows")
    result = file_targets.join(scores, ["file_id", "target"], "left")
    columns = [*file_targets.columns, "y_true", "y_pred", *four_targets.METRICS]
    return _write_snapshot(result.select(*columns), output, "scores")


def forecast_visibility(
    spark: SparkSession,
    source: DataFrame | str,
    output: str,
    models: SeriesModels = VISIBILITY_MODELS,
) -> DataFrame:
    """Hold out each file's last complete records, train on earlier ones, and score the forecast.

    ``source`` is a DataFrame of uploads, or the path to a CSV file or a folder of them. Each file
    gets one row, whose ``status`` is the first that applies: ``rejected`` (missing columns),
    ``bad_time`` (unparseable timestamp), ``irregular``, ``short`` or ``scored``. Only scored files
    have arrays and metrics. Held-out values affect training only through early stopping.

    Detailed validation results are written to ``<output>/files``, and the models to ``models``.
    """
    files = _uploads(spark, source)
    span = models.roles.span
    usable_files = uploads.filter_usable_files(files, "visibility")
    records = cleaning.drop_null_subset(
        uploads.read_observation_files(usable_files), [FILE_SERIES.time]
    )
    inputs = materialize(continuity.select_visibility_inputs(records, FILE_SERIES))

    timestamp_checks = uploads.validate_timestamps(usable_files).select(
        "file_id", "first_bad_record", "first_bad_value"
    )
    status = (
        F.when(~F.col("accepted"), "rejected")
        .when(F.isnotnull("first_bad_record"), "bad_time")
        .when(~F.col("is_regular"), "irregular")
        .when(F.col("n_rows") < span.rows + span.future, "short")
        .otherwise("scored")
    )
    file_checks = (
        _check_columns(files, "visibility")
        .join(timestamp_checks, "file_id", "left")
        .join(continuity.check_continuity(inputs, FILE_SERIES), "file_id", "left")
        .withColumn("n_rows", F.when(F.col("accepted"), F.zeroifnull("series_rows")))
        .withColumn("status", status)
    )
    file_checks, n_rows = _report_file_checks(file_checks.drop("series_rows"), output)

    scorable_files = file_checks.where("status = 'scored'").withColumnRenamed(
        "n_rows", "series_rows"
    )
    features_df = continuity.build_visibility_features(
        inputs, scorable_files, FILE_SERIES
    )
    last_idx = F.col("series_rows") - 1
    scores = _train_and_score(
        models, features_df, n_rows, last_idx - span.future, last_idx, output
    )
    result = file_checks.join(scores, "file_id", "left")
    columns = ["file_id", "status", "y_true", "y_pred", "mae", "r2"]
    return _write_snapshot(result.select(*columns), output, "scores")


def _uploads(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    return spread(
        source if isinstance(source, DataFrame) else read_uploads(spark, source)
    )


def _check_columns(files: DataFrame, job: str) -> DataFrame:
    return uploads.find_missing_columns(
        files, {job: uploads.REQUIRED_COLUMNS[job]}
    ).drop("job")


def _report_file_checks(file_checks: DataFrame, output: str) -> tuple[DataFrame, int]:
    """Write and log the validation results. Return them with the row count of the scored files."""
    file_checks = _write_snapshot(file_checks.drop("accepted"), output, "files")
    totals = sorted(
        file_checks.groupBy("status").agg(F.count("*"), F.sum("n_rows")).collect()
    )
    for status, n_files, n_rows in totals:
        log.info(
            "%s: %s files with %s rows; see %s/files",
            status,
            n_files,
            n_rows or 0,
            output,
        )
    return file_checks, sum(
        n_rows for status, _, n_rows in totals if status == "scored"
    )


def _train_and_score(
    models: SeriesModels,
    features_df: DataFrame,
    n_rows: int,
    training_end: Column,
    validation_end: Column,
    output: str,
) -> DataFrame:
    packed = materialize(models.pack(features_df, n_rows, training_end, validation_end))
    saved_models = _write_snapshot(models.train(packed), output, "models")
    return score_windows(models.forecast(packed, saved_models), ["file_id", "target"])


def _write_snapshot(df: DataFrame, output: str, name: str) -> DataFrame:
    return SnapshotTable(df.sparkSession, f"{output}/{name}").replace(df)
