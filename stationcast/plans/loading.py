"""Queries that validate and parse uploaded files and untyped readings."""

from pyspark.sql import DataFrame, SparkSession

from stationcast.operators import cleaning, decoding, features, uploads
from stationcast.operators.series import get_earliest_rows
from stationcast.sources.tables import read_table
from stationcast.workspace import spread

PREVIEW_ROWS = 5


def read_observation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read uploaded files with differing headers into a single typed table."""
    return uploads.read_observation_files(
        spread(read_table(spark, data_dir, "observation_files"))
    )


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upload against each forecasting job's required columns and list any missing."""
    return uploads.find_missing_columns(
        read_table(spark, data_dir, "observation_files")
    )


def parse_time_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject uploads that contain an unparseable timestamp and report the first one in each."""
    return uploads.validate_timestamps(
        spread(read_table(spark, data_dir, "observation_files"))
    )


def coerce_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast text readings without raising: null invalid numbers and drop invalid-timestamp rows."""
    return features.coerce_observations(
        spread(read_table(spark, data_dir, "text_observations"))
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's time range and row counts with and without a valid timestamp."""
    return cleaning.dataset_summary(
        read_table(spark, data_dir, "text_observations"), ["station"]
    )


def preview_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's earliest complete observations as a preview of the dataset."""
    observations = read_table(spark, data_dir, "observations")
    complete_rows = cleaning.drop_incomplete(observations, decoding.MEASUREMENTS)
    earliest_rows = get_earliest_rows(complete_rows, PREVIEW_ROWS)
    return earliest_rows.select("station", "idx", "obs_id", *decoding.FIELDS)
