"""Tests for the bucketed observation store and the joins that reuse its bucketing."""

import math
import re

import pyarrow.parquet as pq
import pytest

from stationcast.jobs.context import ObservationStore, forecast_context
from tests.support import (
    timestamp_at_step,
    get_executed_plan,
    table,
    collect_sorted_tuples,
    generate_weather_rows,
    without_broadcasts,
)

# One high-volume station, missing the four reports after its 20th, and one low-volume station.
HUB = [row for row in generate_weather_rows("HUBS", 400) if not 20 <= row[0] < 24]
ROWS = [*HUB, (900, "TINY", timestamp_at_step(5), *[math.nan] * 7)]
FORECASTS = [
    (1, "m", "HUBS", 12, 1.0, 3.0),
    (2, "m", "HUBS", 30, 1.0, math.inf),
    (3, "m", "TINY", 900, None, 1.0),
    (4, "m", "TINY", 12, 1.0, 1.0),
    (5, "m", "HUBS", None, 1.0, 1.0),
    (6, "m", "HUBS", 12, 1.0, 3.0),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("store")
    ObservationStore(spark, store_dir).write(table(spark, "observations", ROWS[::-1]))
    return store_dir


def test_gap_in_series_increases_lead_time(spark, folder):
    observations_df = ObservationStore(spark, folder).read()
    context_df = forecast_context(table(spark, "forecasts", FORECASTS), observations_df)
    no_gap_context = (
        12,
        timestamp_at_step(12),
        6,
        HUB[12][8],
        timestamp_at_step(0),
        360,
        2.0,
    )
    assert collect_sorted_tuples(context_df.drop("model", "station")) == [
        (1, *no_gap_context),
        (
            2,
            26,
            timestamp_at_step(30),
            15,
            HUB[26][8],
            timestamp_at_step(14),
            480,
            None,
        ),
        (3, 0, timestamp_at_step(5), 2, None, None, None, None),
        (6, *no_gap_context),
    ]


def test_skewed_station_is_spread_across_all_buckets_in_time_order(folder):
    buckets = [pq.read_table(file).to_pydict() for file in folder.glob("*/*.parquet")]
    assert len(buckets) == 4
    for bucket in buckets:
        sort_keys = list(zip(bucket["station"], bucket["idx"]))
        assert sort_keys == sorted(sort_keys) and 70 < len(sort_keys) < 130


@pytest.mark.parametrize("in_a_new_catalog", [False, True])
def test_bucketed_join_shuffles_only_forecasts(spark, folder, in_a_new_catalog):
    if in_a_new_catalog:
        for catalog_table in spark.catalog.listTables(
            pattern="stationcast_observations_*"
        ):
            spark.sql(f"DROP TABLE {catalog_table.name}")
    observations_df = ObservationStore(spark, folder).read()
    with without_broadcasts(spark):
        context_df = forecast_context(
            table(spark, "forecasts", FORECASTS), observations_df
        )
        plan = get_executed_plan(context_df)
        assert len(context_df.collect()) == 4
    (shuffle_input,) = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert "FileScan" not in shuffle_input and "Bucketed: true" in plan
