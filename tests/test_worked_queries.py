"""End-to-end query tests on small tables with hand-calculated expected results."""

import math

import pytest

from stationcast.plans.registry import QUERIES
from stationcast.sources.tables import table_path
from tests.support import timestamp_at_step, table, collect_sorted_tuples


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name, **tables):
        for table_name, rows in tables.items():
            table(spark, table_name, rows).write.parquet(
                table_path(str(tmp_path), table_name)
            )
        return collect_sorted_tuples(QUERIES[name](spark, str(tmp_path)))

    return run_query


def make_observation(obs_id, step, temp=None, visibility=None, station="ABCD"):
    return obs_id, station, timestamp_at_step(step), None, None, visibility, temp


def test_decode_yield(query):
    # These METAR reports are synthetic.
    valid_line = "200501010000 METAR ABCD 09004KT 3000 22/15 Q1012="
    later_line = valid_line.replace("0000 ", "0030 ")
    gust_line = valid_line.replace("KT", "G20KT")
    lines = [
        valid_line,
        valid_line,
        later_line,
        gust_line,
        f"{valid_line} NIL",
        None,
        valid_line[13:],
    ]
    reports = [(i, "ABCD", "day", line) for i, line in enumerate(lines)]
    assert query("decode_yield", raw_reports=reports) == [
        ("ABCD", "day", 7, 1, 2, 1, 3, 2)
    ]


def test_calendar_features(query):
    # Saturday, 2012-03-10 06:00 (day of year 70), when the solar elevation proxy is at the horizon.
    (row,) = query("calendar_features", observations=[make_observation(1, 60)])
    week_sin_cos = (-0.974928, -0.222521)
    year_sin_cos = (0.933542, 0.358468)
    year_365_sin_cos = (0.933837, 0.357698)
    assert row[:5] == (1, 6, 5, 70, 3)
    assert row[5:] == pytest.approx(
        (1, 0, *week_sin_cos, *year_sin_cos, *year_365_sin_cos, 1, 0.5), abs=1e-5
    )


def test_physical_features(query):
    # Saturation vapor pressure at 0 degrees C is 6.105 hPa; an east wind has a negative u component.
    observation = (
        1,
        "ABCD",
        timestamp_at_step(0),
        450.0,
        10.0,
        None,
        0.0,
        -3.0,
        50.0,
        None,
    )
    (row,) = query("physical_features", observations=[observation])
    assert row == pytest.approx((1, 3.0525, -2.992675, -10, 0, -10, 3), abs=1e-9)


def test_best_model_by_station(query):
    errors = [
        ("a", "ONE", 1),
        ("b", "ONE", -1),
        ("a", "TWO", 4),
        ("b", "TWO", 1),
        ("b", "TWO", -3),
    ]
    forecasts = [
        (i, *key, i, 10.0, 10.0 + error) for i, (*key, error) in enumerate(errors)
    ]
    actual = query("best_model_by_station", forecasts=forecasts)
    assert [row[:5] for row in actual] == [
        ("ONE", "a", 1, 1, 1),
        ("TWO", "b", 2, 2, math.sqrt(5)),
    ]


def test_horizon_step_metrics(query):
    windows = [
        (1, "ABCD", "temp", timestamp_at_step(0), [0.0, 5.0], [1.0, 3.0]),
        (2, "WXYZ", "temp", timestamp_at_step(0), [20.0, None], [13.0, 1.0]),
    ]
    assert query("horizon_step_metrics", horizon_forecasts=windows) == [
        ("temp", 1, 2, -3.0, 4.0, 5.0, 0.75),
        ("temp", 2, 1, -2.0, 2.0, 2.0, None),
    ]


def test_top_features(spark, tmp_path):
    weights = [*(("m", 36 * step, float(step)) for step in range(72)), ("n", 2, 1.0)]
    forecasts = [(1, "m", "ABCD", 1, 0.0, 2.0), (2, "n", "ABCD", 1, 0.0, 1.0)]
    for name, rows in {"feature_weights": weights, "forecasts": forecasts}.items():
        table(spark, name, rows).write.parquet(table_path(str(tmp_path), name))
    top_features_df = QUERIES["top_features"](spark, str(tmp_path))
    assert collect_sorted_tuples(
        top_features_df, "model", "importance", "feature", "is_best"
    ) == [
        *(("m", 71 - lag, f"temp_t-{lag}", False) for lag in range(14, -1, -1)),
        ("n", 1, "pressure_t-71", True),
    ]


def test_skill_over_no_change(query):
    # Temperature rises one degree per row, so the lag-12 persistence baseline is 12 degrees too low.
    observations = [make_observation(i, i, float(i)) for i in range(14)]
    forecast_values = [
        (12, 12.0, 14.0),
        (13, 13.0, 9.0),
        (11, 11.0, 99.0),
        (13, 13.0, math.nan),
    ]
    forecasts = [(i, "m", "ABCD", *values) for i, values in enumerate(forecast_values)]
    actual = query(
        "skill_over_no_change", observations=observations, forecasts=forecasts
    )
    assert actual == [("m", "ABCD", 2, 3.0, 12.0, 0.75)]


def test_importance_rollup(query):
    weights = [
        ("m", 0, 1.0),
        ("m", 2, 1.0),
        ("m", 2556, 6.0),
        ("m", 2592, 9.0),
        ("none", 1, 0.0),
    ]
    assert query("importance_rollup", feature_weights=weights) == [
        ("m", "feature", "pressure", 1.0, 0.125),
        ("m", "feature", "temp", 7.0, 0.875),
        ("m", "lag", "0", 6.0, 0.75),
        ("m", "lag", "71", 2.0, 0.25),
        ("none", "feature", "apparent_temp", 0.0, None),
        ("none", "lag", "71", 0.0, None),
    ]


def test_target_metrics(query):
    windows = [
        (1, "ABCD", "temp", timestamp_at_step(0), [0.0, 10.0, 5.0], [1.0, 3.0]),
        (2, "ABCD", "pressure", timestamp_at_step(0), [4.0, None], [6.0, 1.0]),
        (3, "ABCD", "other", timestamp_at_step(0), [1.0], [1.0]),
    ]
    assert query("target_metrics", horizon_forecasts=windows) == [
        ("ABCD", "average", 3, 3.0, 3.5, None),
        ("ABCD", "pressure", 1, 2.0, 2.0, None),
        ("ABCD", "temp", 2, 4.0, 5.0, 0.0),
    ]


def test_forecast_tail(query):
    # Observation IDs decrease over time, and the last "good" forecast has no matching observation.
    observations = [make_observation(361 - step, step) for step in range(362)]
    forecasts = [(i, "good", "ABCD", i, 1.0, 2.0) for i in range(363)]
    forecasts.append((999, "bad", "ABCD", 0, 1.0, 5.0))
    actual = query("forecast_tail", observations=observations, forecasts=forecasts)
    assert actual == [
        ("ABCD", n, "good", 359 - n, timestamp_at_step(n + 2), 1.0, 2.0)
        for n in range(360)
    ]
