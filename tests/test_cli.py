import csv
import math

import pytest

from stationcast import cli
from stationcast.plans.registry import QUERIES
from stationcast.sources.tables import SCHEMAS
from stationcast.sources.versions import SnapshotTable, VersionedFolder
from tests.support import (
    timestamp_at_step,
    collect_sorted_tuples,
    generate_weather_rows,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments) -> str:
        cli.main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_command


def test_list_shows_all_queries_jobs_and_streams(run):
    assert len(run("list").splitlines()) == len(QUERIES) + len(cli.JOBS) + len(
        cli.STREAMS
    )


def test_query_does_not_overwrite_existing_output(spark, run, data_dir, tmp_path):
    arguments = (
        "query",
        "model_leaderboard",
        "--data",
        data_dir,
        "--output",
        tmp_path / "out",
    )
    assert "mae_text" in run(*arguments)
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4
    with pytest.raises(Exception, match="already exists"):
        run(*arguments)


def test_stream_processes_available_data_and_stops(run, data_dir, tmp_path):
    assert "is_ready" in run(
        "stream", "last-window", "--data", data_dir, "--output", tmp_path
    )


@pytest.fixture
def arguments(tmp_path):
    """Write one station's observations to CSV without station or ID columns; return CLI args."""
    header = [field.split()[0] for field in SCHEMAS["observations"].split(",")]
    with open(tmp_path / "clean.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            row[2:] for row in [header, *generate_weather_rows("ABCD", 200)]
        )
    return "--csv", tmp_path / "clean.csv", "--station", "ABCD", "--output", tmp_path


@pytest.mark.parametrize(("job", "steps"), [("targets", 6), ("visibility", 12)])
def test_job_produces_multi_step_forecasts_from_csv(
    spark, run, arguments, tmp_path, job, steps
):
    run("job", job, *arguments)
    y_last, *y_true = (
        row[5] for row in generate_weather_rows("ABCD", 200)[-steps - 1 :]
    )
    scores = SnapshotTable(spark, f"{tmp_path}/scores").read().collect()
    (score_row,) = (
        row for row in scores if (row.station, row.y_true) == ("ABCD", y_true)
    )
    assert score_row.mae < 0.7 * sum(abs(value - y_last) for value in y_true) / steps


def test_predict_job_uses_model_saved_by_select_job(spark, run, arguments, tmp_path):
    run("job", "select", *arguments, "--size", "quick")
    run("job", "predict", *arguments)
    (forecast,) = SnapshotTable(spark, f"{tmp_path}/forecasts").read().collect()
    assert (forecast["station"], forecast["valid_time"]) == (
        "ABCD",
        timestamp_at_step(211),
    )
    assert forecast["y_pred"] == pytest.approx(
        20 + 5 * math.sin(math.tau * 211 / 48), abs=2
    )


def test_table_based_job_requires_data_option(run, tmp_path):
    with pytest.raises(SystemExit, match="give --data"):
        run("job", "forecast-reports", "--csv", "anything", "--output", tmp_path)


def test_decode_and_refresh_jobs_build_features_from_raw_csv(spark, run, tmp_path):
    # The reports are synthetic, and the last one is duplicated.
    rows = generate_weather_rows("ABCD", 60)
    template = "{:%Y%m%d%H%M} METAR ABCD 09004KT 3000 {:02.0f}/10 Q1012="
    lines = [template.format(row[2], row[6]) for row in rows]
    with open(tmp_path / "raw.csv", "w", newline="") as file:
        records = [
            ("2012-03-09", line) for line in [*lines, "METAR ABCD NIL=", lines[-1]]
        ]
        csv.writer(file).writerows([("date_range", "raw_metar"), *records])

    run(
        "job",
        "decode",
        "--csv",
        tmp_path / "raw.csv",
        "--station",
        "ABCD",
        "--output",
        tmp_path,
    )
    clean_path = VersionedFolder(spark, f"{tmp_path}/clean").latest()
    run("job", "refresh", "--csv", clean_path, "--output", tmp_path / "features")
    features_df = SnapshotTable(spark, f"{tmp_path}/features").read()
    assert collect_sorted_tuples(features_df, "station", "idx", "humidity") == [
        ("ABCD", i, 60) for i in range(61)
    ]
