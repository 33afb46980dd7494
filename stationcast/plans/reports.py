"""Queries that decode raw report lines and track the records dropped during decoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions import metar
from stationcast.jobs import clean, ingest
from stationcast.operators import decoding, diagnostics, scoring
from stationcast.operators.loads import split_into_batches
from stationcast.sources.tables import read_table, table_path
from stationcast.workspace import new_scratch_path, spread


def decode_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw reports as CSV, decode them into clean CSV, and return the clean rows."""
    output_path = new_scratch_path(spark, "decode")
    raw_csv = clean.land_raw_csv(
        read_table(spark, data_dir, "raw_reports"), output_path
    )
    return clean.decode_csv(spark, raw_csv, output_path)


def decode_report_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the available fields of each line, including dew point, without dropping rows."""
    reports = spread(read_table(spark, data_dir, "raw_reports").drop("date_range"))
    flagged_reports = reports.withColumn("is_nil", metar.is_nil(F.col("raw_metar")))
    return decoding.decode_fields(flagged_reports, with_dew_point=True).drop(
        "raw_metar"
    )


def reports_to_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode reports into the observation schema all forecasting jobs accept, with humidity."""
    return decoding.reports_to_observations(
        spread(read_table(spark, data_dir, "raw_reports"))
    )


def quarantine_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the lines rejected during decoding, each with its rejection reason."""
    reports = read_table(spark, data_dir, "raw_reports")
    return clean.quarantine_reports(reports, new_scratch_path(spark, "quarantine"))


def decode_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by decoding outcome, and distinct clean timestamps, per station and chunk."""
    return decoding.decode_yield(spread(read_table(spark, data_dir, "raw_reports")))


def approx_distinct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct lines per station; days where chunks overlap are collected twice."""
    return decoding.approx_distinct_reports(read_table(spark, data_dir, "raw_reports"))


def pages_to_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect and decode in one restartable job, recording each row's source page and line."""
    pages_path = table_path(data_dir, "report_pages")
    return ingest.pages_to_observations(
        spark, pages_path, new_scratch_path(spark, "observations")
    )


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job and summarize page and line outcomes from its write metrics."""
    output_path = new_scratch_path(spark, "observations")
    ingest.pages_to_observations(
        spark, table_path(data_dir, "report_pages"), output_path
    )
    return ingest.report(spark, output_path)


def merge_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the reports in batches into a table keyed by station and timestamp."""
    table = clean.ObservationTable(spark, new_scratch_path(spark, "merged"))
    for batch in split_into_batches(
        read_table(spark, data_dir, "raw_reports"), "date_range"
    ):
        table.merge(batch)
    return table.read()


def no_change_hourly_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly MAE of a lag-12 temperature persistence forecast from raw reports."""
    decoded = decoding.decode_reports(
        spread(read_table(spark, data_dir, "raw_reports"))
    )
    forecasts = scoring.build_persistence_forecasts(
        decoded, series=decoding.REPORT_SERIES
    )
    return diagnostics.hourly_mae(forecasts, ["station"], weight="weight")
