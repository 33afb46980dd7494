"""Decode collected report lines and persist them as clean observations."""

from pyspark.sql import DataFrame, SparkSession

from stationcast.operators import decoding
from stationcast.operators.cleaning import ensure_series_key
from stationcast.operators.decoding import REPORT_SERIES
from stationcast.operators.loads import get_latest_versions
from stationcast.operators.series import sort_by_time
from stationcast.sources import csv_files
from stationcast.sources.station_months import STATION_BUCKETS, StationMonthTable
from stationcast.sources.tables import SCHEMAS, build_columns_ddl
from stationcast.sources.versions import SnapshotTable, VersionedFolder
from stationcast.workspace import cached, spread

_MEASUREMENT_TYPES = build_columns_ddl("int", decoding.MEASUREMENTS)
CLEAN_SCHEMA = (
    f"report_id bigint, station string, datetime timestamp_ntz, {_MEASUREMENT_TYPES}"
)


def land_raw_csv(reports: DataFrame, output: str) -> str:
    """Write raw reports as CSV under ``<output>/raw`` and return the new version's path."""
    folder = VersionedFolder(reports.sparkSession, f"{output}/raw")
    return folder.publish(csv_files.csv_writer(spread(reports)))


def decode_to_csv(
    reports: DataFrame, output: str, label: str | None = None
) -> DataFrame:
    """Decode raw reports into time-ordered CSV under ``<output>/clean``, and read it back.

    Each run publishes a new version, tagged with ``label``, that replaces the previous output.
    """
    spark = reports.sparkSession
    decoded_df = decoding.decode_reports(
        spread(reports.select("report_id", "station", "raw_metar"))
    )
    # Cache because a sort reads its input twice, first to sample the range partition bounds.
    with cached(decoded_df):
        writer = csv_files.csv_writer(sort_by_time(decoded_df, REPORT_SERIES))
        path = VersionedFolder(spark, f"{output}/clean").publish(writer, label)
    return csv_files.read_csv(spark, path, CLEAN_SCHEMA)


def decode_csv(spark: SparkSession, csv_path: str, output: str) -> DataFrame:
    """Run ``decode_to_csv`` on CSV files with the ``raw_reports`` schema."""
    return decode_to_csv(
        csv_files.read_csv(spark, csv_path, SCHEMAS["raw_reports"]), output
    )


def decode_station_csv(
    spark: SparkSession, csv_path: str, station: str, output: str
) -> DataFrame:
    """Run ``decode_to_csv`` on a single-station file with only ``date_range`` and ``raw_metar``."""
    lines = csv_files.read_csv(spark, csv_path, csv_files.RAW_SCHEMA, line_end=None)
    return decode_to_csv(ensure_series_key(lines, station, REPORT_SERIES), output)


def quarantine_reports(reports: DataFrame, output: str) -> DataFrame:
    """Write undecodable lines and their rejection reasons to ``<output>/quarantine``."""
    table = SnapshotTable(reports.sparkSession, f"{output}/quarantine")
    return table.replace(decoding.get_rejected_reports(spread(reports)))


class ObservationTable:
    """Clean observations, deduplicated by station and time, keeping the highest ``report_id``."""

    SCHEMA = f"station string, datetime timestamp_ntz, report_id bigint, {_MEASUREMENT_TYPES}"

    def __init__(self, spark: SparkSession, path: str, buckets: int = STATION_BUCKETS):
        self.table = StationMonthTable(spark, path, self.SCHEMA, "datetime", buckets)

    def merge(self, reports: DataFrame) -> None:
        """Upsert a batch of raw reports, rewriting only the affected buckets and months."""

        def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            combined_df = existing_df.unionByName(updates_df)
            return get_latest_versions(
                combined_df, ["station", "datetime"], "report_id"
            )

        # A batch is often filtered from a larger table, which leaves most of its partitions empty.
        lines = spread(
            reports.select("station", "report_id", "raw_metar"), tasks_per_core=2
        )
        self.table.merge(decoding.decode_reports(lines), upsert)

    def read(self) -> DataFrame:
        """Read the current observations."""
        return self.table.read()
