"""Tests for the run metrics of the pages-to-observations job, using synthetic pages and reports."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from stationcast.jobs import ingest
from stationcast.operators import joins
from stationcast.sources.observed import ObservedTable
from tests.support import (
    timestamp_at_step,
    table,
    collect_sorted_tuples,
    without_broadcasts,
)

DAY = date(2005, 1, 1)
FIELDS = "METAR ABCD 09004KT 3000 22/15 Q1012="
BODY = [
    *(
        "heading",
        "",
        f"200504030230 {FIELDS}",
        f"200501010000 {FIELDS}",
        f"200501010000 {FIELDS}",
    ),
    *(
        "200401010000 METAR ABCD NIL=",
        f"200513010000 {FIELDS}",
        FIELDS,
        "200601010000 METAR ABCD",
    ),
]
PAGES = [
    (1, 1, "ABCD", DAY, timestamp_at_step(0), f"200301010000 {FIELDS}"),
    (2, 1, "ABCD", DAY, timestamp_at_step(1), "\n".join(BODY)),
    (3, 1, "ABCD", DAY, timestamp_at_step(2), None),
    (4, 2, "ABCD", DAY, timestamp_at_step(0), ""),
]
EXPECTED_REPORT = [
    (4, 1, 1, 2, 10, 7, 1, 2, 1, 3, datetime(2005, 1, 1), datetime(2005, 4, 3, 2, 30))
]


@pytest.fixture(scope="module")
def pages(spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('landed')}/pages"
    table(spark, "report_pages", PAGES).write.parquet(path)
    return path


def test_resumed_run_reports_metrics_for_skipped_stage(spark, pages, tmp_path):
    ingest.pages_to_observations(spark, pages, tmp_path)
    assert collect_sorted_tuples(ingest.report(spark, tmp_path)) == EXPECTED_REPORT
    for stage in ("observations", "report"):
        next(tmp_path.glob(f"{stage}/*/_SUCCESS")).unlink()

    observations_df = ingest.pages_to_observations(spark, pages, tmp_path)
    lines_table = ObservedTable(spark, f"{tmp_path}/lines")
    assert collect_sorted_tuples(ingest.report(spark, tmp_path)) == EXPECTED_REPORT
    assert (
        len(lines_table.finished()),
        lines_table.read().count(),
        observations_df.count(),
    ) == (1, 7, 3)


def test_shuffled_pages_are_counted_once(spark, pages, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_CELLS", 0)
    with without_broadcasts(spark):
        ingest.pages_to_observations(spark, pages, tmp_path)
    assert collect_sorted_tuples(ingest.report(spark, tmp_path)) == EXPECTED_REPORT


def test_metrics_require_no_extra_scan(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def build_even_rows(collector):
        source_df = spark.range(10).mapInArrow(count_rows, "id long")
        even_df = collector.take(source_df, F.count("*").alias("n_in")).where(
            "id % 2 = 0"
        )
        return collector.take(even_df, F.max("id").alias("last"))

    observed_table = ObservedTable(spark, tmp_path)
    assert [
        observed_table.build_once(build_even_rows, "same").count() for _ in range(2)
    ] == [5, 5]
    assert (observed_table.figures(), rows_read.value) == ({"n_in": 10, "last": 8}, 10)
