"""End-to-end pipelines from raw report lines to scored forecasts.

On restart, completed stages are reused if the report files and settings are unchanged.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.jobs.benchmark import TreeBenchmark
from stationcast.jobs.clean import decode_to_csv
from stationcast.jobs.four_targets import FourTargetJob
from stationcast.models.catalog import FULL_SIZE, Learner
from stationcast.operators import cleaning, decoding
from stationcast.operators.decoding import REPORT_SERIES
from stationcast.operators.features import DEFAULT_HUMIDITY
from stationcast.operators.series import SeriesSpec, sort_by_time
from stationcast.sources.csv_files import read_csv
from stationcast.sources.versions import (
    SnapshotTable,
    VersionedFolder,
    identity,
    fingerprint_files,
)
from stationcast.workspace import materialize, spread


def reports_to_leaderboard(
    spark: SparkSession,
    reports_path: str,
    output: str,
    learners: Mapping[str, Learner] = FULL_SIZE,
) -> DataFrame:
    """Decode raw reports to clean CSV in ``<output>/clean``, and benchmark the models on it."""
    fingerprint = fingerprint_files(spark, reports_path)
    leaderboard = SnapshotTable(spark, f"{output}/leaderboard")
    run_label = identity(fingerprint, learners)
    if leaderboard.is_current(run_label):
        return leaderboard.read()
    clean_folder = VersionedFolder(spark, f"{output}/clean")
    if not clean_folder.is_current(fingerprint):
        decode_to_csv(spark.read.parquet(reports_path), output, fingerprint)
    table = SnapshotTable(spark, f"{output}/observations")
    observations = table.read_or_build(
        lambda: _load_clean_csv(spark, clean_folder.latest()), fingerprint
    )
    return TreeBenchmark(observations, output).compare_models(learners, run_label)


def reports_to_forecasts(
    spark: SparkSession, reports_path: str, output: str
) -> DataFrame:
    """Store what raw reports hold as ``<output>/observations``, and run the four-target job on it.

    Clean CSV cannot feed that job, because it has no humidity.
    """

    def decode() -> DataFrame:
        return decoding.reports_to_observations(
            spread(spark.read.parquet(reports_path))
        )

    fingerprint = fingerprint_files(spark, reports_path)
    table = SnapshotTable(spark, f"{output}/observations")
    observations = table.read_or_build(decode, identity(fingerprint, "with humidity"))
    return FourTargetJob(observations, output, series=SeriesSpec()).forecast_targets()


def _load_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read clean CSV, cast columns by name and add a default humidity. Fail on bad timestamps."""
    df = cleaning.parse_time_strict(read_csv(spark, path))
    df = cleaning.coerce_numeric(df, decoding.MEASUREMENTS)
    df = cleaning.add_column_if_missing(df, "humidity", DEFAULT_HUMIDITY)
    df = materialize(df.withColumn("report_id", F.col("report_id").cast("long")))
    # Duplicate reports share a report_id. A unique obs_id lets block boundaries fall between them.
    return sort_by_time(df, REPORT_SERIES).withColumn(
        "obs_id", F.monotonically_increasing_id()
    )
