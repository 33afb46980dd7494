"""Edge-case tests for metrics and diagnostics."""

import math

import pytest
from pyspark.sql import functions as F

from stationcast.jobs.dashboard import build_dashboard
from stationcast.operators import diagnostics, importances, scoring
from tests.support import (
    collect_column,
    timestamp_at_step,
    create_series_df,
    table,
    collect_sorted_tuples,
    generate_weather_rows,
)


def forecasts(spark, **pairs_by_model):
    rows = [
        (model, i, *pair)
        for model, pairs in pairs_by_model.items()
        for i, pair in enumerate(pairs)
    ]
    return table(
        spark,
        "forecasts",
        [(n, row[0], "ABCD", *row[1:]) for n, row in enumerate(rows)],
    )


def test_metrics_skip_non_finite_pairs(spark):
    pairs = [
        (10, 12),
        (20, 18),
        (30, 33),
        (0, 0),
        (None, 1),
        (1, math.nan),
        (math.inf, 1),
    ]
    scores = collect_sorted_tuples(
        scoring.score(forecasts(spark, a=pairs), ["model"]), "n", *scoring.METRICS
    )
    assert scores == [pytest.approx((4, 1.75, 2.061553, 0.966, 9.557986))]


def test_r2_for_single_pair_and_constant_y_true(spark):
    forecasts_df = forecasts(
        spark, a=[(1, 2)], b=[(0.1, 0.1)] * 3, c=[(0.1, 0.1), (0.1, 0.2)]
    )
    assert collect_column(scoring.score(forecasts_df, ["model"]), "r2", "model") == [
        None,
        1,
        0,
    ]


def test_leaderboard_breaks_ties_by_name_and_omits_thousands_separator(spark):
    scores_df = scoring.score(
        forecasts(spark, b=[(0, 1)], B=[(0, 1)], a=[(0, 1234.5)]), ["model"]
    )
    leaderboard_df = scoring.format_metrics(scoring.leaderboard(scores_df))
    assert collect_sorted_tuples(
        leaderboard_df, "place", "model", "mae_text", "r2_text"
    ) == [
        (1, "B", "1.000", None),
        (2, "b", "1.000", None),
        (3, "a", "1234.500", None),
    ]
    assert scoring.select_best_model(scores_df).first()["model"] == "B"


def test_histogram_includes_upper_edge_and_widens_zero_range(spark):
    forecasts_df = forecasts(spark, a=[(0, 0), (0, 1), (0, 3)], b=[(0, 2), (1, 3)])
    assert collect_sorted_tuples(
        diagnostics.residual_histogram(forecasts_df, ["model"], bins=2)
    ) == [
        ("a", 0, 0.0, 1.5, 2),
        ("a", 1, 1.5, 3.0, 1),
        ("b", 0, 1.5, 2.0, 0),
        ("b", 1, 2.0, 2.5, 2),
    ]


def test_residual_trend_requires_nine_pairs_and_varying_humidity(spark):
    linear_pairs = [(0, 2 * i + 1) for i in range(9)]
    humidity = F.when(F.col("model") == "flat", 60.0).otherwise(F.col("obs_id"))
    forecasts_df = forecasts(
        spark, few=linear_pairs[:8], flat=linear_pairs, good=linear_pairs
    ).withColumn("humidity", humidity)
    trends_df = diagnostics.residual_trend(forecasts_df, ["model"])
    assert collect_column(trends_df, "slope", "model") == [None, None, pytest.approx(2)]
    points_df = diagnostics.residual_trend_line(trends_df, ["model"], points=3)
    assert collect_column(points_df, "fitted", "point_no") == pytest.approx([1, 9, 17])


def test_explode_horizons_pads_arrays_of_unequal_length(spark):
    array_pairs = [([1, math.nan], [2]), (None, [3]), ([], None)]
    rows = [
        (i, "ABCD", "temp", timestamp_at_step(0), *pair)
        for i, pair in enumerate(array_pairs)
    ]
    steps_df = scoring.explode_horizons(table(spark, "horizon_forecasts", rows))
    expected = [(0, 1, 1, 2), (0, 2, None, None), (1, 1, None, 3)]
    assert (
        collect_sorted_tuples(steps_df, "window_id", "step", "y_true", "y_pred")
        == expected
    )


def test_weighted_duplicates_match_row_by_row_persistence_scores(spark):
    temps = list(range(40))
    distinct_df = create_series_df(spark, temps)
    duplicates_df = distinct_df.where("obs_id = 15").select(
        "*", F.explode(F.array_repeat(F.lit(0), 499))
    )
    forecasts_df = scoring.build_persistence_forecasts(
        distinct_df.union(duplicates_df.drop("col"))
    )
    hourly_df = diagnostics.hourly_mae(forecasts_df, ["station"], weight="weight")

    sorted_temps = sorted(temps + [15] * 499)
    errors = [
        y_true - y_pred for y_pred, y_true in zip(sorted_temps, sorted_temps[12:])
    ]
    totals = hourly_df.agg(F.sum("n"), F.sum(F.col("n") * F.col("mae"))).first()
    assert tuple(totals) == pytest.approx((len(errors), sum(errors)))
    assert forecasts_df.count() < 60


def test_feature_names_are_ordered_oldest_step_first(spark):
    names = collect_column(importances.FlatInputSchema().names(spark), "feature", "pos")
    assert len(set(names)) == 2592
    assert (names[0], names[2556], names[-1]) == (
        "temp_t-71",
        "temp_t-0",
        "temp_lag_12_t-0",
    )


def test_dashboard_handles_model_without_observations_or_weights(spark, tmp_path):
    observations_df = table(
        spark, "observations", generate_weather_rows("ABCD", 1, first_id=99)
    )
    forecasts_df = forecasts(spark, a=[(0, 2)], b=[(0, 3)])
    weights_df = table(spark, "feature_weights", [])
    panels = build_dashboard(forecasts_df, observations_df, weights_df, str(tmp_path))
    histogram = [0] * 24 + [1] + [0] * 23
    assert collect_sorted_tuples(panels["summary"]) == [
        ("a", 1, 2, 2, histogram, [None] * 24, None, None, [])
    ]
    assert collect_column(panels["comparison"], "mae_text", "place") == [
        "2.000",
        "3.000",
    ]
