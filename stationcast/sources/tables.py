"""Schemas and readers for the standard input tables, each a Parquet file or directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "backfill_requests": "request_id bigint, station string, start_date date, end_date date",
    "report_pages": (
        "page_id bigint, request_id bigint, station string, chunk_start date,"
        " fetched_at timestamp_ntz, body string"
    ),
    "raw_reports": "report_id bigint, station string, date_range string, raw_metar string",
    "observations": (
        "obs_id bigint, station string, datetime timestamp_ntz, wind_dir double,"
        " wind_speed double, visibility double, temp double, dew_point double, humidity double,"
        " pressure double"
    ),
    "text_observations": (
        "row_id bigint, station string, datetime string, temp string, pressure string,"
        " wind_speed string, visibility string, humidity string, wind_dir string"
    ),
    "observation_files": "file_id bigint, station string, file_name string, csv_text string",
    "forecasts": (
        "forecast_id bigint, model string, station string, obs_id bigint, y_true double,"
        " y_pred double"
    ),
    "horizon_forecasts": (
        "window_id bigint, station string, target string, origin_time timestamp_ntz,"
        " y_true array<double>, y_pred array<double>"
    ),
    "feature_weights": "model string, pos int, importance double",
}


def build_columns_ddl(data_type: str, column_names: Iterable[str]) -> str:
    """Build a DDL schema fragment for columns that share a data type."""
    return ", ".join(f"{name} {data_type}" for name in column_names)


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table with its inferred schema, for jobs that check for or add missing columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` as a stream of existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    # By default Spark skips files more than a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob pattern so the path can be either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it needs no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)
