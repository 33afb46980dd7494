"""Tests for window features and null filling, with and without block partitioning."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationcast.functions import physics
from stationcast.operators import continuity, features, fills, windows
from stationcast.operators.series import (
    BLOCK,
    SeriesSpec,
    get_earliest_rows,
    partition_series,
    add_window_features,
)
from stationcast.sources.tables import create_small_df
from tests.support import (
    collect_column,
    timestamp_at_step,
    create_series_df,
    get_executed_plan,
    table,
    collect_sorted_tuples,
    generate_weather_rows,
)

SCHEMA = "obs_id long, station string, datetime timestamp_ntz, temp double"

parametrize_layouts = pytest.mark.parametrize(
    "series", [SeriesSpec(), SeriesSpec(block_rows=2)], ids=["whole", "cut"]
)


@parametrize_layouts
def test_window_features_on_short_series(spark, series):
    layout = partition_series(
        create_series_df(spark, [10, 12, 15, 11, 11, 14, 20]), series, before=2, after=1
    )
    layout = windows.rolling_statistics(layout, "temp", [3]).with_moving(
        {
            "difference": windows.first_difference("temp"),
            "laplacian": windows.laplacian("temp"),
            "lag": windows.lagged("temp", 2),
            "partial": windows.rolling_mean_partial("temp", 3),
        }
    )
    filled = fills.backfill_warm_up(
        layout, ["lag", *windows.rolling_names("temp", [3])]
    )
    actual_pdf = filled.rows().orderBy("idx").toPandas()
    expected = {
        "difference": [0, 2, 3, -4, 0, 3, 6],
        "laplacian": [0, 1, -7, 4, 3, 3, 0],
        "lag": [10, 10, 10, 12, 15, 11, 11],
        "partial": [10, 11, 12.333333, 12.666667, 12.333333, 12, 15],
        "temp_mean_3": [12.333333, 12.333333, 12.333333, 12.666667, 12.333333, 12, 15],
        "temp_std_3": [
            2.516611,
            2.516611,
            2.516611,
            2.081666,
            2.309401,
            1.732051,
            4.582576,
        ],
        "temp_min_3": [10, 10, 10, 11, 11, 11, 11],
        "temp_max_3": [15, 15, 15, 15, 15, 14, 20],
    }
    for name, values in expected.items():
        assert list(actual_pdf[name]) == pytest.approx(values), name


@parametrize_layouts
@pytest.mark.parametrize(
    ("fill", "expected"),
    [
        (fills.backward_fill, [2, 2, 8, 8, 8, None]),
        (fills.forward_fill, [None, 2, 2, 2, 8, 8]),
        (fills.interpolate, [2, 2, 4, 6, 8, 8]),
    ],
)
def test_fills_null_values(spark, series, fill, expected):
    layout = partition_series(
        create_series_df(spark, [None, 2, None, None, 8, None]), series
    )
    assert collect_column(fill(layout, ["temp"]).rows(), "temp") == expected


READING_STRATEGY = st.tuples(
    st.sampled_from("AAB"),
    st.sampled_from([0, 0, 0, 1, 2, 48, 49, 100, 200, 300, 5000]),
    st.none() | st.integers(-40, 40),
)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(READING_STRATEGY, min_size=40, max_size=90), st.integers(1, 15))
def test_block_partitioned_series_match_pandas(spark, readings, block_rows):
    rows = [
        (i, station, timestamp_at_step(step), temp)
        for i, (station, step, temp) in enumerate(readings)
    ]
    window_features = {
        "lag": windows.lagged("temp", 3),
        "laplacian": windows.laplacian("temp"),
    }
    layout = add_window_features(
        create_small_df(spark, rows, SCHEMA),
        window_features,
        SeriesSpec(block_rows=block_rows),
    )
    actual_pdf = (
        fills.interpolate(layout, ["temp"]).rows().toPandas().set_index("obs_id")
    )

    input_pdf = pd.DataFrame(rows, columns=["obs_id", "station", "datetime", "temp"])
    assert len(actual_pdf) == len(input_pdf)
    for _, group in input_pdf.sort_values(["datetime", "obs_id"]).groupby("station"):
        temp = group["temp"].astype(float)
        expected = {
            "idx": range(len(group)),
            "series_rows": len(group),
            "lag": temp.shift(3),
            "laplacian": temp.diff().diff().shift(-1).fillna(0),
            "temp": temp.interpolate(limit_direction="both"),
        }
        for name, values in expected.items():
            actual = actual_pdf.loc[group.index, name].astype(float)
            np.testing.assert_allclose(actual, values, atol=1e-9)


def test_rolling_statistics_match_numpy_across_window_sizes(spark):
    values = 1e6 + np.random.default_rng(0).normal(size=90)
    values[40], window_sizes = np.nan, [2, 9, 21]
    layout = partition_series(
        create_series_df(spark, [None if np.isnan(x) else x for x in values]), before=20
    )
    actual_pdf = (
        windows.rolling_statistics(layout, "temp", window_sizes)
        .rows()
        .orderBy("idx")
        .toPandas()
    )
    for size in window_sizes:
        padded = np.r_[[np.nan] * (size - 1), values]
        frames = np.lib.stride_tricks.sliding_window_view(padded, size)
        expected = [frames.mean(1), frames.std(1, ddof=1), frames.min(1), frames.max(1)]
        actual = actual_pdf[windows.rolling_names("temp", [size])].T
        np.testing.assert_allclose(actual, expected, rtol=1e-8)


def test_series_supports_composite_keys(spark):
    df = create_series_df(spark, list(range(200))).withColumn(
        "sensor", F.col("obs_id") % 2
    )
    series = SeriesSpec(keys=("station", "sensor"), block_rows=30)
    layout = add_window_features(df, {"lag": windows.lagged("temp", 1)}, series)
    assert collect_column(layout.rows(), "lag") == [None, None, *range(198)]


def test_rejects_window_exceeding_block_overlap(spark):
    with pytest.raises(ValueError, match="before=2"):
        partition_series(create_series_df(spark, [1]), before=1).with_moving(
            {"lag": windows.lagged("temp", 2)}
        )


@pytest.mark.parametrize(
    "steps_and_ids",
    [
        [(0, i) for i in range(3000)],
        [
            (0, 5),
            (9, -(2**63)),
            *((9, 2**62 + i) for i in range(3000)),
            (10, 0),
            (99, 1),
        ],
        [(i / 64, -i) for i in range(3000)],
    ],
    ids=["instant", "instant with far ids", "day"],
)
def test_skewed_timestamps_are_split_across_blocks(spark, steps_and_ids):
    skewed_df = create_small_df(
        spark, [(i, "A", timestamp_at_step(step)) for step, i in steps_and_ids], SCHEMA
    )
    layout = partition_series(
        skewed_df, SeriesSpec(block_rows=100), before=1
    ).without_copies()
    assert layout.df.groupBy(BLOCK).count().agg(F.max("count")).first()[0] <= 200
    assert collect_sorted_tuples(layout.rows(), "idx", "obs_id") == list(
        enumerate(i for _, i in steps_and_ids)
    )


@pytest.mark.parametrize(
    "series", [SeriesSpec(), SeriesSpec(block_rows=60)], ids=["whole", "cut"]
)
def test_tree_features_use_one_shuffle_and_one_sort(spark, series):
    observations_df = table(spark, "observations", generate_weather_rows("ABCD", 200))
    plan = get_executed_plan(features.tree_features(observations_df, series))
    assert plan.count("- Exchange ") == plan.count("Sort [") == 1


def test_tree_features_use_default_for_missing_humidity_column(spark):
    observations_df = table(
        spark, "observations", generate_weather_rows("ABCD", 3)
    ).drop("humidity")
    features_df = features.tree_features(observations_df)
    assert len(features.TREE_FEATURES) == 36
    assert (
        collect_sorted_tuples(features_df, "humidity", "temp_mean_6")
        == [(60, None)] * 3
    )


def test_get_earliest_rows_applies_limit_before_shuffle(spark):
    plan = get_executed_plan(get_earliest_rows(create_series_df(spark, [1, 2, 3]), 2))
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


@parametrize_layouts
def test_resampling_keeps_highest_id_and_interpolates_by_time(spark, series):
    rows = [
        (9, 0, 1),
        (1, 0.5, 50),
        (2, 1, 50),
        (3, 1.2, None),
        (4, 4.9, 9),
        (5, 6, float("nan")),
    ]
    df = create_small_df(
        spark,
        [(i, "A", timestamp_at_step(step), temp) for i, step, temp in rows],
        SCHEMA,
    )
    resampled_df = continuity.half_hour_grid(df, ["temp"], series)
    assert collect_column(resampled_df, "temp", "time_idx") == [1, 3, 5, 7, 9, 9, 9]
    assert collect_column(resampled_df, "obs_id", "time_idx") == [
        9,
        3,
        None,
        None,
        4,
        None,
        5,
    ]


def test_duplicate_time_step_does_not_mask_gap(spark):
    steps_by_station = {
        "BOTH": [0, 0.5, 2],
        "FINE": [0, 1.9, *range(2, 130)],
        "ONCE": [7],
        "SKIP": [0, 2],
    }
    rows = [
        (0, station, timestamp_at_step(step), 0)
        for station, steps in steps_by_station.items()
        for step in steps
    ]
    continuity_df = continuity.check_continuity(create_small_df(spark, rows, SCHEMA))
    assert collect_column(continuity_df, "is_regular", "station") == [
        False,
        True,
        True,
        False,
    ]


def test_undefined_vapor_pressure_is_null(spark):
    pressure = physics.vapor_pressure(F.col("temp"), F.lit(100.0))
    df = create_series_df(spark, [0, -237.7, -237.8, None]).withColumn(
        "pressure", pressure
    )
    assert collect_column(df, "pressure") == [6.105, None, None, None]
