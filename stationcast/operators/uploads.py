"""Parsing and validation of uploaded CSV files stored in ``csv_text``, each with its own header."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions import csv_text
from stationcast.functions.values import to_time
from stationcast.operators.cleaning import coerce_numeric
from stationcast.operators.continuity import VISIBILITY_INPUTS
from stationcast.operators.features import DEFAULT_HUMIDITY, HORIZON_INPUTS

MEASUREMENTS = (
    "wind_dir",
    "wind_speed",
    "visibility",
    "temp",
    "dew_point",
    "humidity",
    "pressure",
)

# Required input columns for each forecasting job.
REQUIRED_COLUMNS = {
    "tree": ("datetime", "temp", "pressure", "wind_speed"),
    "visibility": ("datetime", *VISIBILITY_INPUTS),
    "four_target": ("datetime", *HORIZON_INPUTS),
}


def read_observation_files(files: DataFrame) -> DataFrame:
    """Parse each record into a typed row, using the default humidity if that column is missing."""
    records = _parse_records(files, ["datetime", *MEASUREMENTS]).where(
        F.col("record_no") >= 0
    )
    humidity = F.when(F.col("humidity_at") < 0, DEFAULT_HUMIDITY).otherwise(
        F.col("humidity")
    )
    typed = coerce_numeric(records, MEASUREMENTS).withColumns(
        {"datetime": to_time(F.col("datetime")), "humidity": humidity}
    )
    return typed.select("file_id", "record_no", "station", "datetime", *MEASUREMENTS)


def find_missing_columns(
    files: DataFrame, required_columns: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS
) -> DataFrame:
    """List the required columns missing from the header, per file and job."""
    jobs = [
        F.struct(F.lit(job).alias("job"), F.lit(list(columns)).alias("required"))
        for job, columns in required_columns.items()
    ]
    return (
        files.select("file_id", csv_text.header(F.col("csv_text")).alias("header"))
        .select("*", F.inline(F.array(*jobs)))
        .select("file_id", "job", F.array_except("required", "header").alias("missing"))
        .withColumn("accepted", F.size("missing") == 0)
    )


def filter_usable_files(files: DataFrame, job: str) -> DataFrame:
    """Keep the files whose header has every column that the job requires."""
    header = csv_text.header(F.col("csv_text"))
    return files.where(
        F.size(F.array_except(F.lit(list(REQUIRED_COLUMNS[job])), header)) == 0
    )


def validate_timestamps(files: DataFrame) -> DataFrame:
    """Check that each file has a ``datetime`` column and that all its non-empty values parse."""
    records = _parse_records(files, ["datetime"]).withColumn(
        "time", to_time(F.col("datetime"))
    )
    is_data_row = F.col("record_no") >= 0
    is_invalid = is_data_row & (F.col("datetime") != "") & F.isnull("time")
    summary = records.groupBy("file_id", "datetime_at").agg(
        F.count_if(is_data_row).alias("n_records"),
        F.count_if(is_invalid).alias("n_bad"),
        F.min(F.when(is_invalid, F.struct("record_no", "datetime"))).alias("first_bad"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    is_accepted = (F.col("datetime_at") >= 0) & (F.col("n_bad") == 0)
    return summary.select(
        "file_id",
        "n_records",
        "n_bad",
        F.col("first_bad.record_no").alias("first_bad_record"),
        F.col("first_bad.datetime").alias("first_bad_value"),
        is_accepted.alias("accepted"),
        *(
            F.when(is_accepted, F.col(name)).alias(name)
            for name in ("first_time", "last_time")
        ),
    )


def _parse_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extract ``columns`` as strings, with each header position as ``<name>_at`` (-1 if missing).

    The header is record -1, and a file without records yields one row with a null ``record_no``.
    """
    text = F.col("csv_text")
    positions = {
        f"{name}_at": F.array_position("header", name).cast("int") - 1
        for name in columns
    }
    records = F.posexplode_outer(csv_text.split_records(text)).alias(
        "record_no", "record"
    )
    return (
        files.withColumn("header", csv_text.header(text))
        .withColumns(positions)
        .select("file_id", "station", *positions, records)
        .withColumn("record_no", F.col("record_no") - 1)
        .withColumn("cells", csv_text.cells(F.col("record")))
        .withColumns({name: F.get("cells", F.col(f"{name}_at")) for name in columns})
    )
