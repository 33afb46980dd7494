"""Tests for rebucketing a StationMonthTable as it grows, using synthetic stations."""

from datetime import datetime
from pathlib import Path

import pytest

from stationcast.operators.loads import get_latest_versions
from stationcast.sources.station_months import StationMonthTable
from stationcast.sources.tables import create_small_df
from tests.support import collect_sorted_tuples

SCHEMA = "station string, datetime timestamp_ntz, obs_id bigint"
JANUARY = datetime(2012, 1, 5)
FEBRUARY = datetime(2012, 2, 5)
ROWS = [(f"XA{i:02d}", time, 1) for i in range(12) for time in (JANUARY, FEBRUARY)]


def open_table(spark, path, **table_options):
    return StationMonthTable(
        spark, path, SCHEMA, "datetime", buckets=1, **table_options
    )


def upsert(table, rows, label=None):
    def merge_latest(existing_df, updates_df):
        return get_latest_versions(
            existing_df.unionByName(updates_df), ["station", "datetime"], "obs_id"
        )

    table.merge(create_small_df(table.spark, rows, SCHEMA), merge_latest, label)


def test_automatic_rebucketing_limits_rows_rewritten_by_upsert(spark, tmp_path):
    previously_opened_table = open_table(spark, tmp_path)
    upsert(open_table(spark, tmp_path, partition_bytes=200), ROWS)
    assert (
        previously_opened_table.buckets >= 4
        and collect_sorted_tuples(previously_opened_table.read()) == ROWS
    )

    upsert(previously_opened_table, [("XA00", JANUARY, 2)])
    assert collect_sorted_tuples(previously_opened_table.read()) == [
        ("XA00", JANUARY, 2),
        *ROWS[1:],
    ]
    assert spark.read.parquet(previously_opened_table.latest()).count() <= 6
    assert (
        sum("/v000000001/" in path for path in previously_opened_table.superseded())
        == 2
    )


def test_single_large_station_does_not_trigger_rebucket_on_every_upsert(
    spark, tmp_path
):
    table = open_table(spark, tmp_path, partition_bytes=200)
    upsert(table, ROWS[:1])
    upsert(table, ROWS[:1])
    assert (
        len(table.finished()) == 3 and collect_sorted_tuples(table.read()) == ROWS[:1]
    )


def test_rebucket_is_atomic_and_preserves_committed_batch_labels(spark, tmp_path):
    table = open_table(spark, tmp_path)
    upsert(table, ROWS, "first")
    Path(tmp_path, "v000000002-buckets4", "part=3201201").mkdir(parents=True)
    assert table.buckets == 1 and collect_sorted_tuples(table.read()) == ROWS

    for num_buckets in (4, 2):
        table.rebucket(num_buckets)
    upsert(table, [("XA00", JANUARY, 2)], "first")
    assert table.buckets == 2 and collect_sorted_tuples(table.read()) == ROWS


def test_empty_table_can_be_rebucketed(spark, tmp_path):
    table = open_table(spark, tmp_path)
    table.rebucket(8)
    assert table.buckets == 8 and table.read().isEmpty()
    with pytest.raises(ValueError, match="positive"):
        table.rebucket(0)
