"""Ingest landed pages into clean observations, with audit counts covering every page and line."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions import metar
from stationcast.operators import backfill, decoding
from stationcast.sources.observed import ObservedTable, ObservedMetrics
from stationcast.sources.tables import SCHEMAS, create_small_df, build_columns_ddl
from stationcast.sources.versions import SnapshotTable, identity, fingerprint_files
from stationcast.workspace import cached, spread

_COUNT_COLUMNS = (
    *("n_pages", "n_failed", "n_superseded", "n_used", "n_lines", "n_collected"),
    *("n_nil", "n_undated", "n_incomplete", "n_clean"),
)
_TIME_COLUMNS = ("first_time", "last_time")


def pages_to_observations(
    spark: SparkSession, pages_path: str, output: str
) -> DataFrame:
    """Write the latest pages' lines to ``<output>/lines``, then decode them to ``observations``.

    Each clean row references its source page and line. A stage already completed in ``output`` for
    the same page files is skipped. Both stages persist their write metrics, so ``report`` is
    complete and identical no matter how often the run was interrupted.
    """
    fingerprint = identity(fingerprint_files(spark, pages_path), _COUNT_COLUMNS)
    lines_table, observations_table = (
        ObservedTable(spark, f"{output}/{name}") for name in ("lines", "observations")
    )
    pages = spark.read.schema(SCHEMAS["report_pages"]).parquet(pages_path)
    lines = lines_table.build_once(
        lambda metrics: _collect_report_lines(pages, metrics), fingerprint
    )
    with ExitStack() as cache_stack:
        observations = observations_table.build_once(
            lambda metrics: _decode_lines(lines, metrics, cache_stack), fingerprint
        )

    def build_report() -> DataFrame:
        metric_values = lines_table.figures() | observations_table.figures()
        schema = f"{build_columns_ddl('bigint', _COUNT_COLUMNS)}, {build_columns_ddl('timestamp_ntz', _TIME_COLUMNS)}"
        return create_small_df(
            spark,
            [tuple(metric_values[name] for name in (*_COUNT_COLUMNS, *_TIME_COLUMNS))],
            schema,
        )

    SnapshotTable(spark, f"{output}/report").read_or_build(build_report, fingerprint)
    return observations


def report(spark: SparkSession, output: str) -> DataFrame:
    """Read the single-row audit report of the last completed run in ``output``.

    Pages are counted as failed, superseded or used. Lines collected from the used pages are counted
    as NIL, undated (no timestamp), incomplete (another field is missing) or clean.
    """
    return SnapshotTable(spark, f"{output}/report").read()


def _collect_report_lines(pages: DataFrame, metrics: ObservedMetrics) -> DataFrame:
    has_failed = F.isnull("body")
    is_superseded = F.isnotnull("is_outdated")
    is_used = ~has_failed & ~is_superseded
    pages = metrics.take(
        backfill.find_outdated_pages(backfill.landed(pages)).attach(pages, "left"),
        F.count("*").alias("n_pages"),
        F.count_if(has_failed).alias("n_failed"),
        F.count_if(is_superseded).alias("n_superseded"),
        F.count_if(is_used).alias("n_used"),
    )
    is_report = metar.is_station_report(F.col("raw_metar"), F.col("station"))
    lines = backfill.explode_report_lines(
        pages.where(is_used).select("page_id", "station", "body")
    )
    lines = metrics.take(
        lines.select("page_id", "line_no", "station", "raw_metar"),
        F.count("*").alias("n_lines"),
        F.count_if(is_report).alias("n_collected"),
    )
    return lines.where(is_report)


def _decode_lines(
    lines: DataFrame, metrics: ObservedMetrics, cache_stack: ExitStack
) -> DataFrame:
    """Decode report lines into sorted, clean observations.

    Rejected lines also go through the sort, without their raw text, so they are counted after it.
    """
    classified = decoding.classify_reports(spread(lines, tasks_per_core=2)).drop(
        "raw_metar"
    )
    # Cache because a global sort reads its input twice, first to sample the range partition bounds.
    classified = cache_stack.enter_context(cached(classified))
    outcomes = decoding.outcome_conditions()
    clean_time = F.when(outcomes["n_clean"], F.col("datetime"))
    counted = metrics.take(
        classified.orderBy("station", "datetime", "page_id", "line_no"),
        *(F.count_if(condition).alias(name) for name, condition in outcomes.items()),
        F.min(clean_time).alias("first_time"),
        F.max(clean_time).alias("last_time"),
    )
    return counted.where(outcomes["n_clean"]).drop("reason")
