"""Streaming queries that process all available input and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from stationcast.sources.tables import read_table_stream
from stationcast.streaming import forecasts, observations, reports
from stationcast.streaming.base import StreamJob
from stationcast.workspace import new_scratch_path


def stream_collect_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the report lines of each incoming page to a raw table, exactly once."""
    return _run_stream_job(reports.CollectReports, spark, data_dir)


def stream_decode_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode incoming reports into a clean table, deduplicating redelivered reports."""
    return _run_stream_job(reports.DecodeReports, spark, data_dir)


def stream_chunk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track backfill progress by counting lines per station and chunk."""
    return _run_stream_job(reports.ChunkCounts, spark, data_dir)


def stream_merge_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert observations by station and timestamp, handling duplicates and corrections."""
    return _run_stream_job(observations.MergeObservations, spark, data_dir)


def stream_last_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each station's latest 72 complete observations as input for its next forecast."""
    return _run_stream_job(observations.LatestWindow, spark, data_dir)


def stream_find_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track gaps in each station's time series, closing them as late data arrives."""
    return _run_stream_job(observations.FindGaps, spark, data_dir)


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the model leaderboard as scored forecasts arrive."""
    return _run_stream_job(forecasts.Leaderboard, spark, data_dir)


def stream_hourly_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join forecasts to observations as they arrive and maintain the MAE by hour of day."""
    return _run_stream_job(forecasts.HourlyErrors, spark, data_dir)


def _run_stream_job(
    job: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    streams = [read_table_stream(spark, data_dir, name) for name in job.tables]
    return job(spark, new_scratch_path(spark, "stream")).catch_up(*streams)
