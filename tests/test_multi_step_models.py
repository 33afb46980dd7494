"""Tests for the multi-step forecasters: early stopping, data leakage and holdout accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationcast.jobs import chains, visibility
from stationcast.models import tasks
from stationcast.operators.features import TARGETS
from stationcast.plans import forecasting, series_sql
from tests.support import (
    assert_same_rows,
    run_sql,
    table,
    collect_sorted_tuples,
    generate_weather_rows,
)

ROWS = [
    *generate_weather_rows("LONG", 400),
    *generate_weather_rows("EDGE", 77, 1000, level=0),
    *generate_weather_rows("SHRT", 76, 2000),
    *generate_weather_rows("ONCE", 1, 3000),
]


def create_string_typed_df(spark, rows):
    typed_df = table(spark, "observations", rows)
    string_columns = [F.col(name).cast("string") for name in typed_df.columns[1:]]
    return typed_df.select(F.col("obs_id").alias("row_id"), *string_columns)


@pytest.fixture(scope="module")
def stations(data_dir):
    """Return the features of each station with enough rows to forecast, keyed by station."""
    features_pdf = (
        run_sql(data_dir, series_sql.HORIZON_FEATURES)
        .to_pandas()
        .sort_values("time_idx")
    )
    return {
        station: group
        for station, group in features_pdf.groupby("station")
        if len(group) >= 77
    }


def training_mean(pdf, target):
    return pdf[target].iloc[: int(0.7 * (len(pdf) - 1)) + 1].mean()


def assert_targets_beat_baselines(result_pdf, stations):
    for target in TARGETS:
        scores_pdf = result_pdf[result_pdf["target"] == target].set_index("station")
        assert set(scores_pdf.index) == set(stations)
        train_mean_maes, persistence_maes = [], []
        for station, row in scores_pdf.iterrows():
            y_true = stations[station][target].to_numpy()[-6:]
            assert list(row["y_true"]) == pytest.approx(y_true)
            assert row["mae"] == pytest.approx(np.abs(row["y_pred"] - y_true).mean())
            train_mean_maes.append(
                np.abs(y_true - training_mean(stations[station], target)).mean()
            )
            persistence_maes.append(
                np.abs(y_true - stations[station][target].iloc[-7]).mean()
            )
        assert scores_pdf["mae"].mean() < min(
            np.mean(train_mean_maes), 0.95 * np.mean(persistence_maes)
        ), target


def test_tree_aggregation_sums_partial_results(spark):
    numbers_df = spark.range(30, numPartitions=40)
    total = tasks.add_up(
        numbers_df, 40, lambda t: np.array([len(t), t["id"].to_numpy().sum()])
    )
    assert total.tolist() == [30, 435]


def test_visibility_scores_only_regular_series_with_at_least_48_rows(spark, tmp_path):
    with_gap = generate_weather_rows("SKIP", 60, 2000)
    with_duplicate = generate_weather_rows("TWIC", 60, 3000)
    with_gap[9] = (*with_gap[9][:-1], None)
    with_duplicate.append((9, *with_duplicate[5][1:]))
    rows = [
        *generate_weather_rows("GOOD", 300),
        *generate_weather_rows("JUST", 48, 500),
    ]
    rows += [*generate_weather_rows("SHRT", 47, 1000), *with_gap, *with_duplicate]
    result_df = visibility.forecast_visibility(
        table(spark, "observations", rows), str(tmp_path)
    )
    assert collect_sorted_tuples(
        result_df.select("station", "status", F.array_size("y_pred").alias("steps"))
    ) == [
        ("GOOD", "scored", 12),
        ("JUST", "scored", 12),
        ("SHRT", "short", None),
        ("SKIP", "irregular", None),
        ("TWIC", "irregular", None),
    ]
    scored_row = result_df.where("station = 'GOOD'").first()
    assert scored_row["y_true"] == [row[5] for row in rows[288:300]]
    assert scored_row["mae"] < 300 and scored_row["r2"] > 0.7


def test_forecasts_from_raw_reports_with_gaps(spark, tmp_path):
    # Synthetic reports. Every tenth includes a gust, so its wind cannot be decoded.
    template = (
        "{:%Y%m%d%H%M} METAR ABCD 090{:02d}{}KT {:04d} {:02.0f}/{:02.0f} Q{:04.0f}="
    )
    rows = generate_weather_rows("ABCD", 300)
    lines = [
        template.format(
            time,
            speed,
            "" if i % 10 else "G25",
            visibility_m,
            temp,
            dew_point,
            pressure,
        )
        for i, _, time, _, speed, visibility_m, temp, dew_point, _, pressure in rows
    ]
    reports = [
        (i, "ABCD", "day", x) for i, x in enumerate([None, "NIL", *lines, *lines[-3:]])
    ]
    table(spark, "raw_reports", reports).write.parquet(f"{tmp_path}/reports")

    scores_df = chains.reports_to_forecasts(
        spark, f"{tmp_path}/reports", f"{tmp_path}/out"
    )
    temp_row = scores_df.where("target = 'temp'").first()
    assert temp_row["y_true"] == [round(row[6]) for row in rows[-6:]]
    assert temp_row["mae"] < 1


def test_all_targets_beat_training_mean_and_persistence_baselines(
    spark, data_dir, stations
):
    result_pdf = forecasting.forecast_targets(spark, data_dir).toPandas()
    assert_targets_beat_baselines(result_pdf, stations)
    rmse_pdf = result_pdf.pivot(index="station", columns="target", values="rmse")
    assert list(rmse_pdf["average"]) == pytest.approx(
        list(rmse_pdf[list(TARGETS)].mean(axis=1))
    )


def test_visibility_beats_persistence_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    sql = "SELECT station, list(visibility ORDER BY datetime)[-13] FROM observations GROUP BY 1"
    last_values = dict(row.values() for row in run_sql(data_dir, sql).to_pylist())
    scored_rows = (
        forecasting.visibility_forecast(spark, data_dir)
        .where("status = 'scored'")
        .collect()
    )
    persistence_mae = np.abs(
        [np.array(row.y_true) - last_values[row.station] for row in scored_rows]
    ).mean()
    assert np.mean([row.mae for row in scored_rows]) < 0.95 * persistence_mae


def test_imputed_forecast_avoids_holdout_leakage_and_scores_only_observed_steps(
    spark, tmp_path
):
    # The last 12 of 200 steps are held out, and a gap spans the holdout boundary.
    rows = [
        row
        for row in generate_weather_rows("GAPS", 200)
        if row[0] not in range(185, 191)
    ]
    perturbed_rows = [
        (*row[:3], *(v + 50 for v in row[3:])) if row[0] > 187 else row for row in rows
    ]
    feature_dfs = [
        visibility.build_imputed_features(
            table(spark, "observations", input_rows), f"{tmp_path}/{i}"
        )[0]
        for i, input_rows in enumerate((rows, perturbed_rows))
    ]
    assert_same_rows(*(df.where("idx < 188") for df in feature_dfs))
    assert collect_sorted_tuples(feature_dfs[0].where("idx = 187"), "visibility") == [
        (rows[184][5],)
    ]

    scored_row = visibility.forecast_imputed(
        table(spark, "observations", rows), str(tmp_path)
    ).first()
    assert scored_row.y_true == [None] * 3 + [row[5] for row in rows[-9:]]
    errors = np.subtract(scored_row.y_pred[3:], scored_row.y_true[3:])
    assert scored_row.status == "scored" and scored_row.mae == pytest.approx(
        np.abs(errors).mean()
    )


def test_backtest_covers_every_origin_and_beats_baselines_at_every_step(
    spark, data_dir, stations
):
    result_pdf = forecasting.fit_multi_horizon(spark, data_dir).toPandas()
    for station, group in result_pdf.groupby("station"):
        features_pdf = stations[station]
        assert set(group["origin_idx"]) == set(
            range(int(0.85 * (len(features_pdf) - 1)), len(features_pdf) - 6)
        )
        y_true = features_pdf["temp"].to_numpy()[group["origin_idx"] + group["step"]]
        assert list(group["y_true"]) == pytest.approx(y_true)
    mean_by_station = {
        name: training_mean(pdf, "temp") for name, pdf in stations.items()
    }
    mean_baseline = result_pdf["station"].map(mean_by_station)
    persistence_baseline = [
        stations[row.station]["temp"].iloc[row.origin_idx]
        for row in result_pdf.itertuples()
    ]
    for baseline in (mean_baseline, persistence_baseline):
        error_reduction = (result_pdf["y_true"] - baseline).abs() - (
            result_pdf["y_true"] - result_pdf["y_pred"]
        ).abs()
        assert (error_reduction.groupby(result_pdf["step"]).mean() > 0).tolist() == [
            True
        ] * 6
