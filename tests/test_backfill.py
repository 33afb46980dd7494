import re
from datetime import date, datetime

import pytest

from stationcast.jobs import collect, ingest
from stationcast.operators import backfill, joins
from stationcast.sources.tables import read_table
from stationcast.sources.versions import AppendTable, SnapshotTable, VersionedFolder
from tests.support import (
    timestamp_at_step,
    get_executed_plan,
    table,
    collect_sorted_tuples,
    without_broadcasts,
)

JANUARY = date(2005, 1, 1)
FEBRUARY = date(2005, 1, 31)


def report(minute: int, station: str = "ABCD") -> str:
    """Build a synthetic METAR report line."""
    return f"2005010100{minute:02d} METAR {station} 09004KT 3000 22/15 Q1012="


@pytest.fixture(scope="module")
def requests(spark):
    rows = [
        (1, "ABCD", JANUARY, date(2005, 3, 5)),
        (2, "WXYZ", JANUARY, JANUARY),
        (3, "WXYZ", None, FEBRUARY),
        (4, "", FEBRUARY, JANUARY),
    ]
    return table(spark, "backfill_requests", rows)


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        (1, 1, "ABCD", JANUARY, timestamp_at_step(1), report(1)),
        (
            2,
            1,
            "ABCD",
            FEBRUARY,
            timestamp_at_step(1),
            f"title\n {report(2)}\r\n{report(3, 'WXYZ')}\n",
        ),
        (3, 1, "ABCD", JANUARY, timestamp_at_step(1), f"{report(4)}\n{report(4)}"),
        (4, 1, "ABCD", JANUARY, timestamp_at_step(0), report(5)),
        (5, 1, "ABCD", JANUARY, timestamp_at_step(9), None),
        (6, 1, "ABCD", date(2005, 3, 2), timestamp_at_step(2), None),
    ]
    return table(spark, "report_pages", rows)


def test_splits_eleven_years_into_134_chunks(spark):
    request_df = table(
        spark, "backfill_requests", [(1, "ABCD", JANUARY, date(2016, 1, 1))]
    )
    chunks = collect_sorted_tuples(
        backfill.build_date_chunks(request_df), "chunk_no", "chunk_start", "to_time"
    )
    assert chunks[0] == (0, JANUARY, datetime(2005, 1, 31, 23))
    assert chunks[-1] == (133, date(2015, 12, 5), datetime(2016, 1, 1, 23))


def test_chunk_with_only_failed_fetches_is_pending(requests, pages):
    pending = collect_sorted_tuples(backfill.find_pending_chunks(requests, pages))
    assert pending == [
        (1, "ABCD", date(2005, 3, 2), date(2005, 3, 5), 1, timestamp_at_step(2))
    ]


def test_station_filter_matches_brute_force(spark):
    codes = ["ABCD", "BC", "ETA", "A.C", "[", "É😀", "", "ABCD", "AAA"]
    lines = [
        "METAR XABCDABCD",
        "metar ABCD",
        "METAR A.C [ É😀",
        "METAR AAAA AxC",
        "",
        "METAR abcd",
    ]
    matched_df = backfill.filter_station_reports(
        table(spark, "raw_reports", [(0, "", "", line) for line in lines]).select(
            "raw_metar"
        ),
        table(spark, "backfill_requests", [(0, code, None, None) for code in codes]),
    )
    expected = {
        (code, x)
        for code in codes
        for x in lines
        if code and code in x and "METAR" in x
    }
    assert collect_sorted_tuples(matched_df, "station", "raw_metar") == sorted(expected)


def test_station_filter_returns_no_rows_without_codes(requests, pages):
    lines_df = backfill.explode_report_lines(pages.drop("station"))
    assert (
        backfill.filter_station_reports(
            lines_df, requests.where("station = ''")
        ).count()
        == 0
    )


def test_union_chunks_preserves_duplicates(pages):
    lines_df = backfill.extract_station_reports(pages)
    assert (
        backfill.union_chunks(
            [lines_df, lines_df.select(lines_df.columns[::-1])]
        ).count()
        == 10
    )


def test_store_keeps_latest_page_per_chunk(spark, pages, tmp_path):
    store = collect.ChunkStore(spark, str(tmp_path))
    assert store.save(pages.where("page_id <= 2")) == 2
    assert store.save(pages.where("page_id = 3")) == 1
    assert store.save(pages) == 0
    assert collect_sorted_tuples(store.chunks(), "page_id", "n_reports") == [
        (2, 1),
        (3, 2),
    ]

    store.save(
        table(
            spark,
            "report_pages",
            [(7, 1, "ABCD", JANUARY, timestamp_at_step(2), "busy")],
        )
    )
    assert collect_sorted_tuples(store.chunks(), "page_id", "n_reports") == [
        (2, 1),
        (7, 0),
    ]


def test_collection_resumes_without_data_loss_or_duplication(
    spark, requests, pages, tmp_path, monkeypatch
):
    original_save = collect.ChunkStore.save

    def save_then_interrupt(store, *args):
        original_save(store, *args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(collect.ChunkStore, "save", save_then_interrupt)
        collect.collect_reports(requests, pages, str(tmp_path), loads=3)

    assert collect_sorted_tuples(
        collect.collect_reports(requests, pages, str(tmp_path))
    ) == [
        (1, "ABCD", "2005-01-01", 0, report(4)),
        (1, "ABCD", "2005-01-01", 1, report(4)),
        (1, "ABCD", "2005-01-31", 1, f" {report(2)}\r"),
    ]
    counts_df = SnapshotTable(spark, f"{tmp_path}/counts").read()
    assert collect_sorted_tuples(
        counts_df, "request_id", "date_range", "n_reports"
    ) == [
        *[
            (1, "2005-01-01", 2),
            (1, "2005-01-31", 1),
            (1, "2005-03-02", 0),
            (1, "total", 3),
        ],
        *[(2, "total", 0), (3, "total", 0), (4, "total", 0)],
    ]


def test_reuses_completed_stage_and_reruns_incomplete_stage(spark, pages, tmp_path):
    pages.write.parquet(f"{tmp_path}/pages")
    output = f"{tmp_path}/out"
    initial_rows = collect_sorted_tuples(
        ingest.pages_to_observations(spark, f"{tmp_path}/pages", output)
    )
    next(tmp_path.glob("out/observations/*/_SUCCESS")).unlink()

    assert (
        collect_sorted_tuples(
            ingest.pages_to_observations(spark, f"{tmp_path}/pages", output)
        )
        == initial_rows
    )
    assert [row[:2] for row in initial_rows] == [(2, 1), (3, 0), (3, 1)]
    assert "v000000001" in VersionedFolder(spark, f"{output}/lines").latest()
    assert "v000000002" in VersionedFolder(spark, f"{output}/observations").latest()

    new_page_df = table(
        spark,
        "report_pages",
        [(9, 1, "ABCD", JANUARY, timestamp_at_step(9), report(5))],
    )
    new_page_df.write.mode("append").parquet(f"{tmp_path}/pages")
    rebuilt_df = ingest.pages_to_observations(spark, f"{tmp_path}/pages", output)
    assert collect_sorted_tuples(rebuilt_df, "page_id", "line_no") == [(2, 1), (9, 0)]


def test_page_bodies_are_shuffled_once_without_broadcasts(
    spark, data_dir, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(joins, "BROADCAST_CELLS", 0)
    monkeypatch.setattr(
        AppendTable, "append", lambda _, df: plans.append(get_executed_plan(df))
    )
    tables = (
        read_table(spark, data_dir, name)
        for name in ("report_pages", "backfill_requests")
    )
    with without_broadcasts(spark):
        collect.ChunkStore(spark, str(tmp_path)).save(*tables)
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plans[0]) == [
        "page_id",
        "page_id",
    ]
