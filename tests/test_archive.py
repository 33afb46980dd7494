"""Tests for the date-partitioned archive. All pages and reports are synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter

from stationcast.jobs.archive import LineArchive
from stationcast.workspace import defaulting_to
from tests.support import (
    timestamp_at_step,
    get_executed_plan,
    table,
    collect_sorted_tuples,
)

JANUARY = date(2005, 1, 1)
FEBRUARY = date(2005, 1, 31)
JUNE = date(2005, 6, 1)


def body(*timestamps, station="ABCD"):
    return "\n".join(f"{timestamp} METAR {station} NIL=" for timestamp in timestamps)


PAGES = [
    (
        1,
        1,
        "ABCD",
        JANUARY,
        timestamp_at_step(1),
        body("200501010000", "200501312330", "200502010000"),
    ),
    (
        2,
        1,
        "ABCD",
        FEBRUARY,
        timestamp_at_step(1),
        body("200501312330", "200502020000", "undated"),
    ),
    (3, 2, "WXYZ", JANUARY, timestamp_at_step(1), body("200501050000", station="WXYZ")),
    (4, 3, "ABCD", JUNE, timestamp_at_step(1), body("200506020000")),
    (5, 3, "ABCD", JUNE, timestamp_at_step(2), None),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive = LineArchive(spark, tmp_path_factory.mktemp("archive"))
    assert archive.save(table(spark, "report_pages", PAGES)) == 4
    return archive


def get_scanned_dates(lines_df):
    return {path.split("chunk_start=")[1][:10] for path in lines_df.inputFiles()}


def test_chunk_read_scans_only_its_date_partition(archive):
    lines_df = archive.chunk(1, FEBRUARY)
    assert collect_sorted_tuples(lines_df, "page_id", "line_no") == [
        (2, 0),
        (2, 1),
        (2, 2),
    ]
    assert get_scanned_dates(lines_df) == {"2005-01-31"}
    assert "PartitionFilters: [isnotnull(chunk_start" in get_executed_plan(lines_df)


def test_period_read_prunes_partitions(archive):
    overlap_df = archive.period(FEBRUARY, FEBRUARY)
    assert collect_sorted_tuples(overlap_df, "page_id", "line_no") == [(1, 1), (2, 0)]
    later_df = archive.period(date(2005, 2, 1), date(2005, 5, 31))
    assert collect_sorted_tuples(later_df, "page_id", "line_no") == [(2, 1)]
    assert get_scanned_dates(later_df) == {"2005-01-31"}


def test_coverage_includes_lines_from_other_requests(spark, archive):
    requests = [
        (7, "ABCD", date.min, date.max),
        (8, "ABCD", FEBRUARY, date(2005, 2, 1)),
        (9, "ABCD", FEBRUARY, FEBRUARY),
        (10, "ABCD", None, JUNE),
        (11, "abcd", JANUARY, JUNE),
    ]
    overlap_time = datetime(2005, 1, 31, 23, 30)
    assert collect_sorted_tuples(
        archive.coverage(table(spark, "backfill_requests", requests))
    ) == [
        (7, "ABCD", 5, 4, 4, datetime(2005, 1, 1), datetime(2005, 6, 2)),
        (8, "ABCD", 2, 1, 1, overlap_time, overlap_time),
        *((*request[:2], 0, 0, 0, None, None) for request in requests[2:]),
    ]


def test_refetch_replaces_chunk_without_modifying_existing_files(spark, tmp_path):
    def get_file_mtimes():
        return {
            (path, path.stat().st_mtime_ns) for path in tmp_path.glob("*/*.parquet")
        }

    archive = LineArchive(spark, tmp_path)
    archive.save(table(spark, "report_pages", PAGES))
    before = get_file_mtimes()
    busy_page = (6, 1, "ABCD", JANUARY, timestamp_at_step(2), "Server busy")
    stale_page = (7, 3, "ABCD", JUNE, timestamp_at_step(0), body("200506030000"))
    batch_df = table(spark, "report_pages", [busy_page, stale_page])
    assert [archive.save(batch_df), archive.save(batch_df)] == [1, 0]

    assert before < get_file_mtimes()
    assert [path.parent.name for path, _ in get_file_mtimes() - before] == [
        "chunk_start=2005-01-01"
    ]
    assert collect_sorted_tuples(archive.period(JANUARY, date.max), "page_id") == [
        (2,),
        (2,),
        (3,),
        (4,),
    ]


def test_task_count_is_bounded_with_many_date_partitions(spark, tmp_path):
    days = [JANUARY + timedelta(i) for i in range(60)]
    pages = [
        (i, i, "ABCD", day, timestamp_at_step(1), body(f"{day:%Y%m%d}0000"))
        for i, day in enumerate(days)
    ]
    archive = LineArchive(spark, tmp_path)
    sc = spark.sparkContext
    archive.save(table(spark, "report_pages", pages))
    sc.setJobGroup("many dates", "")
    try:
        assert archive.period(JANUARY, JUNE).count() == len(days)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("many dates"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) <= 4 * sc.defaultParallelism


def test_writes_one_file_per_partition_directly_to_mounted_directory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(DataFrameWriter, "parquet", None)
    archive = LineArchive(spark, tmp_path)
    with defaulting_to(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        archive.save(table(spark, "report_pages", PAGES))

    assert sorted((path.parent.name, path.suffix) for path in tmp_path.glob("*/*")) == [
        (f"chunk_start={day}", ".parquet") for day in (JANUARY, FEBRUARY, JUNE)
    ]
    assert collect_sorted_tuples(archive.chunk(1, JANUARY), "line_no") == [
        (0,),
        (1,),
        (2,),
    ]
    assert collect_sorted_tuples(
        archive.chunk(2, JANUARY), "station", "raw_metar", "datetime"
    ) == [("WXYZ", "200501050000 METAR WXYZ NIL=", datetime(2005, 1, 5))]
