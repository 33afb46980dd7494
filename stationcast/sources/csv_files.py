"""CSV readers and writers for raw reports and clean observations."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationcast.functions.values import TIME_FORMAT

RAW_SCHEMA = "date_range string, raw_metar string"

# Fields may contain newlines, so the files are not splittable and must be kept small.
RECORDS_PER_FILE = 500_000

_CSV_OPTIONS = {"header": True, "escape": '"', "timestampNTZFormat": TIME_FORMAT}

# Spark reads a quoted empty string as null unless nullValue is overridden, so set it to a
# Unicode noncharacter.
_SENTINEL_VALUE = "\uffff"


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that preserves field values exactly; call ``save(path)`` to write.

    If ``df`` is sorted, reading the part files in file name order preserves the row order.
    """
    return df.write.format("csv").options(
        **_CSV_OPTIONS,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=RECORDS_PER_FILE,
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    line_end: str | None = "\n",
) -> DataFrame:
    """Read ``csv_writer`` output, failing on malformed records or a header/schema mismatch.

    Without a schema, column names come from the header and all columns are strings. Pass
    ``line_end=None`` to auto-detect the line separator. This is useful for external files, but may
    alter carriage returns inside fields.
    """
    reader = spark.read.options(**_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
    # This option defaults to NUL, which would strip NUL characters from quoted fields.
    reader = reader.option("charToEscapeQuoteEscaping", '"')
    return reader.csv(
        path, schema, multiLine=True, lineSep=line_end, nullValue=_SENTINEL_VALUE
    )


def read_observations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files of any size with a common header as string columns, to cast by name later."""
    return spark.read.options(**_CSV_OPTIONS, enforceSchema=False).csv(path)


def read_uploads(
    spark: SparkSession, path: str, station_pattern: str = r"^([^_.]+)"
) -> DataFrame:
    """Read a directory of small CSV uploads, whose headers may differ, as one row per file.

    The result has the ``observation_files`` schema. ``station`` is the first capture group of
    ``station_pattern`` in the file name, uppercased. Spark skips zero-byte files.
    """
    file_name = F.col("_metadata.file_name")
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.upper(F.regexp_extract(file_name, station_pattern, 1)).alias("station"),
        file_name.alias("file_name"),
        F.col("value").alias("csv_text"),
    )
