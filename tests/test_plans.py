"""Tests for column pruning, predicate pushdown and shuffle counts in physical plans."""

import re

import pytest
from pyspark.sql import functions as F

from stationcast.operators import joins, quantiles, samples
from stationcast.plans.registry import QUERIES
from stationcast.sources.tables import read_table
from tests.support import get_executed_plan, without_broadcasts


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("require_columns", "file_id csv_text", 0),
        ("calendar_features", "obs_id datetime", 0),
        ("dataset_summary", "station datetime", 1),
        ("series_index", "obs_id station datetime", 1),
        ("lag_features", "obs_id station datetime temp", 1),
        ("rolling_statistics", "obs_id station datetime temp", 1),
        ("horizon_step_metrics", "target y_true y_pred", 1),
    ],
)
def test_column_pruning_and_shuffle_count(spark, data_dir, name, columns, shuffles):
    plan = get_executed_plan(QUERIES[name](spark, data_dir))
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert re.findall(r"(\w+)#", scanned_columns) == columns.split()
    assert plan.count("- Exchange ") == shuffles


def test_station_filter_is_pushed_down_through_windows(spark, data_dir):
    station_df = QUERIES["lag_features"](spark, data_dir).where("station = 'ABCD'")
    assert "EqualTo(station,ABCD)" in get_executed_plan(station_df)


def test_unpivoted_values_are_partially_aggregated_before_shuffle(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_CELLS", 0)
    df = read_table(spark, data_dir, "observations").withColumn(
        "series_rows", F.lit(10**6)
    )
    with without_broadcasts(spark):
        plan = get_executed_plan(
            quantiles.exact_quantiles(df, ["station"], ["temp", "pressure"], [0.5])
        )
    plan_nodes = " ".join(
        re.findall(r"- (Exchange|Expand|HashAggregate|SortMergeJoin)", plan)
    )
    assert "Exchange HashAggregate Expand SortMergeJoin" in plan_nodes


def test_id_range_pruning_avoids_full_scan_with_outlier_id(spark, tmp_path):
    spark.range(100_000).write.parquet(f"{tmp_path}/stored")
    batch_df = spark.range(99_990, 100_200).union(spark.range(7, 8))
    pruned_df = joins.prune_by_id_ranges(
        spark.read.parquet(f"{tmp_path}/stored"), batch_df, "id"
    )
    assert sorted(row.id for row in pruned_df.collect()) == [7, *range(99_990, 100_000)]
    assert "PushedFilters: [Or(" in get_executed_plan(pruned_df)
