"""Tests for the boosted multi-step forecaster on synthetic series with known dynamics."""

from dataclasses import replace

import numpy as np
import pytest

from stationcast.functions import metrics
from stationcast.models.boosted_steps import BoostedForecaster
from stationcast.operators.features import TARGETS
from stationcast.operators.splits import TEST, TRAIN, VALIDATION
from stationcast.plans import forecasting, preparation_sql
from stationcast.sources.tables import create_small_df
from tests.support import run_sql, table, collect_sorted_tuples

FORECASTER = BoostedForecaster(learning_rate=0.5, max_depth=3, min_leaf_rows=5)


def series(spark, **values_by_station):
    rows = [
        (station, i, len(station_values), float(y), float(i % 2))
        for station, station_values in values_by_station.items()
        for i, y in enumerate(station_values)
    ]
    schema = "station string, idx long, series_rows long, y double, phase double"
    return create_small_df(spark, rows, schema).coalesce(1)


def generate_recurrence_series(step_fn, length, seed=0):
    rng, values = np.random.default_rng(seed), [0.3]
    while len(values) < length:
        values.append(step_fn(values[-1], rng))
    return np.array(values)


def rmse(forecasts_df):
    return forecasts_df.agg(metrics.rmse()).first()["rmse"]


def test_forecasts_cover_all_test_windows_and_beat_persistence_baseline(
    spark, data_dir
):
    forecasts = forecasting.boosted_target_forecasts(spark, data_dir).toPandas()
    windows = run_sql(data_dir, preparation_sql.HORIZON_WINDOWS).to_pandas()
    train_stations = set(windows.station[windows.split == TRAIN])
    windows = windows[windows.split == TEST].sort_values(["station", "origin_idx"])
    assert set(forecasts.station[forecasts.is_known]) == train_stations

    for i, target in enumerate(TARGETS):
        target_rows = forecasts[forecasts.target == target].sort_values(
            ["station", "origin_idx", "step"]
        )
        y_true = [step[i] for steps in windows.future_targets for step in steps]
        assert list(target_rows.y_true) == pytest.approx(y_true)
        assert list(target_rows.y_last[::6]) == pytest.approx(
            [past[-1][i] for past in windows.past]
        )
        assert ((target_rows.y_pred - y_true) ** 2).sum(skipna=False) < (
            (target_rows.y_last - y_true) ** 2
        ).sum()
