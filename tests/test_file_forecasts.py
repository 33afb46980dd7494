"""Tests for per-file forecasts, using synthetic valid and malformed uploads."""

import math

import numpy as np
import pytest

from stationcast import cli
from stationcast.jobs import file_forecasts
from stationcast.operators.features import TARGETS
from stationcast.operators.uploads import MEASUREMENTS
from stationcast.sources.versions import SnapshotTable
from tests.support import (
    timestamp_at_step,
    table,
    collect_sorted_tuples,
    generate_weather_rows,
)

HEADER = ("datetime", *MEASUREMENTS)


def generate_records(n):
    return [dict(zip(HEADER, row[2:])) for row in generate_weather_rows("ABCD", n)]


def override_cells(rows, row_indices, **overrides):
    return [row | overrides if i in row_indices else row for i, row in enumerate(rows)]


def to_csv_text(rows, header=HEADER):
    lines = [header, *([row[name] for name in header] for row in rows)]
    return "\n".join(",".join(map(str, line)) for line in lines)


def create_observation_files_df(spark, csv_texts):
    rows = [
        (file_id, "SAME", "same.csv", text) for file_id, text in enumerate(csv_texts)
    ]
    return table(spark, "observation_files", rows)


def read_snapshot(spark, output_dir, table_name):
    return SnapshotTable(spark, f"{output_dir}/{table_name}").read()


LONG = generate_records(300)
NO_HUMIDITY_CSV = to_csv_text(LONG, [name for name in HEADER if name != "humidity"])
EXTREME_VALUE_RECORDS = override_cells(
    override_cells(generate_records(90), range(0, 90, 2), temp=1.7e308),
    [77, 83],
    visibility=-1e308,
)

TARGET_FILES = [
    (to_csv_text(LONG), "scored", 300),
    (to_csv_text(LONG), "scored", 300),
    (to_csv_text(override_cells(LONG, range(294, 300), temp=-40)), "scored", 300),
    (to_csv_text(generate_records(77)), "scored", 77),
    (to_csv_text(EXTREME_VALUE_RECORDS), "scored", 90),
    (
        to_csv_text(override_cells(generate_records(77), [5], datetime="yesterday")),
        "short",
        76,
    ),
    (to_csv_text(override_cells(LONG, range(300), wind_dir="")), "short", 0),
    (to_csv_text([]), "short", 0),
    (NO_HUMIDITY_CSV, "rejected", None),
    (None, "rejected", None),
]
VISIBILITY_FILES = [
    (to_csv_text(LONG), "scored"),
    (to_csv_text(LONG[::-1], HEADER[::-1]), "scored"),
    (to_csv_text(generate_records(48)), "scored"),
    (to_csv_text(EXTREME_VALUE_RECORDS), "scored"),
    (to_csv_text(override_cells(generate_records(48), [0], datetime="")), "short"),
    (to_csv_text([]), "short"),
    (to_csv_text(override_cells(LONG, [9], dew_point="n/a")), "irregular"),
    (to_csv_text(generate_records(5) * 2), "irregular"),
    (to_csv_text(override_cells(LONG, [9], datetime="yesterday")), "bad_time"),
    (NO_HUMIDITY_CSV.replace("00:30:00", "0:30"), "rejected"),
    ("", "rejected"),
]


@pytest.fixture(scope="module")
def target_run(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("targets"))
    files_df = create_observation_files_df(spark, [text for text, *_ in TARGET_FILES])
    scores = file_forecasts.forecast_targets(spark, files_df, output_dir).collect()
    assert len(scores) == 5 * len(TARGET_FILES)
    return {(row.file_id, row.target): row for row in scores}, output_dir


@pytest.fixture(scope="module")
def visibility_run(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("visibility"))
    files_df = create_observation_files_df(
        spark, [text for text, _ in VISIBILITY_FILES]
    )
    scores_df = file_forecasts.forecast_visibility(spark, files_df, output_dir)
    return scores_df.orderBy("file_id").collect(), output_dir


def test_every_file_has_status_and_only_scored_files_have_forecasts(target_run):
    for (file_id, target), row in target_run[0].items():
        assert (row.status, row.n_rows) == TARGET_FILES[file_id][1:]
        if row.status != "scored":
            assert row[4:] == (None,) * 5
        elif target != "average":
            assert [*map(math.isfinite, row.y_pred)] == [True] * 6


def test_target_metrics_match_numpy_and_beat_persistence_baseline(target_run):
    scores, _ = target_run
    for target in TARGETS:
        row, (last_value, *y_true) = scores[0, target], [
            record[target] for record in LONG[-7:]
        ]
        errors = np.subtract(row.y_pred, y_true)
        mse = np.square(errors).mean()
        assert row.y_true == y_true
        assert row[6:] == pytest.approx(
            (abs(errors).mean(), mse**0.5, 1 - mse / np.var(y_true))
        )
        if target in ("temp", "visibility"):
            assert row.mae < 0.7 * abs(np.subtract(y_true, last_value)).mean()
    mean_metrics = np.mean([scores[0, target][6:] for target in TARGETS], axis=0)
    assert scores[0, "average"][6:] == pytest.approx(mean_metrics)


def test_forecasts_are_deterministic_and_do_not_leak_holdout_values(target_run):
    scores, _ = target_run
    for target in TARGETS:
        assert (
            scores[0, target].y_pred
            == scores[1, target].y_pred
            == scores[2, target].y_pred
        )
    assert scores[2, "temp"].y_true == [-40] * 6


def test_validation_results_and_models_are_stored_per_file(spark, target_run):
    _, output_dir = target_run
    files = collect_sorted_tuples(
        read_snapshot(spark, output_dir, "files"),
        "file_id",
        "missing",
        "first_time",
        "last_time",
    )
    assert files[0] == (0, [], timestamp_at_step(0), timestamp_at_step(299))
    assert files[8] == (8, ["humidity"], None, None)
    models = collect_sorted_tuples(
        read_snapshot(spark, output_dir, "models"), "file_id", "target", "losses"
    )
    assert [model[:2] for model in models] == [
        (i, t) for i in range(5) for t in sorted(TARGETS)
    ]
    assert all(8 <= len(losses) <= 40 for *_, losses in models)


def test_visibility_reports_first_matching_status(visibility_run):
    scores, _ = visibility_run
    assert [row.status for row in scores] == [status for _, status in VISIBILITY_FILES]
    for row in scores:
        if row.status == "scored":
            assert [*map(math.isfinite, row.y_pred)] == [True] * 12
        else:
            assert row[2:] == (None,) * 4


def test_visibility_beats_persistence_baseline_regardless_of_record_order(
    spark, visibility_run
):
    (ordered, reordered, *_), output_dir = visibility_run
    last_value, *y_true = (record["visibility"] for record in LONG[-13:])
    assert ordered.y_true == y_true and ordered.y_pred == reordered.y_pred
    assert ordered.mae < 0.7 * abs(np.subtract(y_true, last_value)).mean()
    assert all(
        5 <= len(row.losses) <= 20
        for row in read_snapshot(spark, output_dir, "models").collect()
    )


def test_single_file_run_matches_batch_run(spark, target_run, visibility_run, tmp_path):
    (tmp_path / "one.csv").write_text(to_csv_text(LONG))
    batch_predictions = {
        "file-targets": [target_run[0][0, target].y_pred for target in TARGETS],
        "file-visibility": [visibility_run[0][0].y_pred],
    }
    for job, expected in batch_predictions.items():
        cli.main(
            [
                "job",
                job,
                "--csv",
                f"{tmp_path}/one.csv",
                "--output",
                f"{tmp_path}/{job}",
            ]
        )
        scores = (
            read_snapshot(spark, tmp_path / job, "scores")
            .dropna(subset="y_pred")
            .collect()
        )
        assert sorted(row.y_pred for row in scores) == sorted(expected)


@pytest.mark.parametrize(
    "job", [file_forecasts.forecast_targets, file_forecasts.forecast_visibility]
)
def test_empty_input_returns_no_rows(spark, job, tmp_path):
    assert job(spark, create_observation_files_df(spark, []), str(tmp_path)).isEmpty()
