"""Tests for dataset splits, scalers and sample generation."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationcast.operators import quantiles, samples, scaling, splits
from stationcast.operators.series import SeriesSpec, add_row_index
from stationcast.plans import evaluation
from stationcast.sources.tables import create_small_df
from tests.support import (
    collect_column,
    create_series_df,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def thousand(spark):
    return add_row_index(create_series_df(spark, list(range(1000))))


def assert_near_rank(estimate, values, p):
    sorted_values = sorted(values)
    low = math.floor((p - 0.001) * len(values))
    high = math.ceil((p + 0.001) * len(values)) + 1
    assert (
        sorted_values[max(low, 1) - 1]
        <= estimate
        <= sorted_values[min(high, len(values)) - 1]
    )


def test_split_boundaries_are_computed_in_double_precision(spark):
    counts_df = splits.count_split_samples(
        create_small_df(spark, [(0,), (90,), (1000,)], "n long"), 83
    )
    assert collect_sorted_tuples(counts_df) == [
        (0, 0, 0, 0, 0, 0, 0),
        (90, 62, 76, 0, 0, 7, 0),
        (1000, 700, 850, 617, 150, 150, 767),
    ]


@pytest.mark.parametrize("series", [SeriesSpec(), SeriesSpec(block_rows=7)])
def test_sliding_samples_span_block_boundaries(thousand, series):
    samples_df = samples.build_sliding_samples(thousand, ["temp"], series=series)
    expected = [(t, [[i] for i in range(t - 83, t - 11)], t) for t in range(83, 1000)]
    assert collect_sorted_tuples(samples_df, "target_idx", "x", "label") == expected
    assert splits.union_train_val(samples_df).count() == 767


@pytest.mark.parametrize(("n_rows", "n_samples"), [(83, 0), (84, 1)])
def test_sliding_samples_require_minimum_length_and_preserve_nulls(
    spark, n_rows, n_samples
):
    samples_df = samples.build_sliding_samples(
        add_row_index(create_series_df(spark, [None] * n_rows)), ["temp"]
    )
    assert (
        collect_sorted_tuples(samples_df, "x", "label")
        == [([[None]] * 72, None)] * n_samples
    )


def test_rejects_non_contiguous_index(thousand):
    with pytest.raises(Exception, match="skips or repeats in AAAA"):
        samples.build_sliding_samples(thousand.where("idx != 500"), ["temp"]).collect()


def test_forecast_horizons_do_not_cross_split_boundaries(thousand):
    windows_df = samples.build_horizon_windows(thousand, ["temp"], ["temp"], ["temp"])
    counts = dict(collect_sorted_tuples(windows_df.groupBy("split").count()))
    assert counts == {"train": 647, "validation": 145, "test": 145}
    assert collect_sorted_tuples(
        samples.last_window(thousand, "temp"), "split", "future_temp"
    ) == [
        ("test", list(range(994, 1000))),
        ("validation", list(range(844, 850))),
    ]


def test_context_rows_overlap_adjacent_splits(thousand):
    ranges_df = (
        splits.split_with_context(thousand)
        .groupBy("split")
        .agg(F.min("idx"), F.max("idx"))
    )
    assert collect_sorted_tuples(ranges_df) == [
        ("test", 802, 999),
        ("train", 0, 699),
        ("validation", 652, 849),
    ]


def test_robust_scaling_is_per_series_and_invertible(spark):
    train_df = create_series_df(spark, [1, 2, 4, 8], "A").union(
        create_series_df(spark, [60, 60, None], "B")
    )
    params_df = scaling.fit_robust_scaler(
        add_row_index(train_df), ["station"], ["temp"]
    )
    assert collect_sorted_tuples(params_df, "n_values", "center", "spread") == [
        (2, 60, 1),
        (4, 3, 3.25),
    ]

    scaler = scaling.Scaler(params_df, ["station"], ["temp"])
    test_df = create_small_df(
        spark, [("A", 9.5), ("B", 65), ("C", 1)], "station string, temp double"
    )
    scaled_df = scaler.scale(test_df)
    assert collect_column(scaled_df, "temp", "station") == [2, 5, None]
    assert collect_column(
        scaler.unscale(scaled_df, "temp", ["temp"]), "temp", "station"
    ) == [9.5, 65, None]


@pytest.mark.parametrize("sortable_rows", [0, 100, 10**6])
def test_exact_quantiles_match_numpy_for_both_methods(spark, sortable_rows):
    rng = np.random.default_rng(1)
    n = 20_000
    columns = ["wild", "tied", "rare", "never"]
    heavy_tailed = rng.standard_cauchy(n).tolist()
    tied = rng.integers(3, size=n).tolist()
    groups = {"HUB": [heavy_tailed, tied, [5, 1, 2, 9], []], "ONE": [[3], [4], [], []]}
    rows = [
        (
            station,
            len(column_values[0]),
            *(values[i] if i < len(values) else None for values in column_values),
        )
        for station, column_values in groups.items()
        for i in range(len(column_values[0]))
    ]
    schema = "station string, series_rows long, " + ", ".join(
        f"{name} double" for name in columns
    )
    probabilities = [0.01, 0.25, 0.5, 0.75]
    quantile_rows = quantiles.exact_quantiles(
        create_small_df(spark, rows, schema),
        ["station"],
        columns,
        probabilities,
        sortable_rows=sortable_rows,
    ).collect()

    assert len(quantile_rows) == 8
    for station, feature, n_values, actual in quantile_rows:
        values = groups[station][columns.index(feature)]
        assert n_values == len(values)
        assert actual == (
            pytest.approx(np.quantile(values, probabilities), rel=1e-12)
            if values
            else None
        )


def test_approx_residual_quantiles_are_within_rank_tolerance(spark, data_dir):
    sql = """SELECT model, list(y_pred - y_true)
             FROM forecasts WHERE isfinite(y_pred - y_true) GROUP BY model"""
    residuals = dict(row.values() for row in run_sql(data_dir, sql).to_pylist())
    estimates = evaluation.approx_residual_quantiles(spark, data_dir).collect()
    counts = {model: len(values) for model, values in residuals.items()}
    assert {row["model"]: row["n"] for row in estimates} == counts
    for row in estimates:
        for name, p in evaluation.RESIDUAL_QUANTILES.items():
            assert_near_rank(row[name], residuals[row["model"]], p)


def test_category_index_follows_code_point_order(spark):
    stations = ["b", "B", "", " B", "BA", "BAA", "B", "😀", "\N{FULLWIDTH TILDE}", "é"]
    stations_df = create_small_df(
        spark, [(station,) for station in stations], "station string"
    )
    category_index = collect_sorted_tuples(
        scaling.build_category_index(stations_df, "station"), "station_index", "station"
    )
    assert category_index == list(enumerate(sorted(set(stations))))
