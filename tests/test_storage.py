import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stationcast.jobs import clean
from stationcast.jobs.refresh import FeatureTable
from stationcast.operators.features import tree_features
from stationcast.operators.loads import split_into_batches
from stationcast.sources import csv_files
from stationcast.sources.tables import SCHEMAS
from stationcast.sources.versions import AppendTable, SnapshotTable, VersionedFolder
from stationcast.workspace import CHECKPOINT_DIR_KEY, new_scratch_path
from tests.support import (
    assert_same_rows,
    table,
    collect_sorted_tuples,
    generate_weather_rows,
)


def reports(spark, rows):
    """Build a DataFrame of synthetic METAR reports from (id, time, temperature) tuples."""
    format_report = "{} METAR ABCD 09004KT 3000 {}/15 Q1012=".format
    report_rows = [
        (i, "ABCD", time[:6], format_report(time, temp)) for i, time, temp in rows
    ]
    return table(spark, "raw_reports", report_rows)


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_DIR_KEY) in new_scratch_path(spark, "anything")


def test_snapshot_read_does_not_check_older_versions(spark, tmp_path, monkeypatch):
    snapshot_table = SnapshotTable(spark, str(tmp_path))
    for n_rows in (1, 2):
        snapshot_table.replace(spark.range(n_rows), f"of{n_rows}")
    (tmp_path / "v000000003-unfinished").mkdir()
    monkeypatch.delattr(VersionedFolder, "finished")
    assert snapshot_table.read().count() == 2 and snapshot_table.is_current("of2")


def test_raw_csv_round_trip_is_lossless(spark, tmp_path):
    # Synthetic edge cases for CSV quoting, escaping and parsing.
    lines = [None, "", " padded ", "a,b", 'say "so"', '"', '""', "back\\slash\\", '\\"']
    lines += ["end\r", "\r", "two\nlines", "two\r\nlines", "\ttab\t", "# comment"]
    lines += ["café 😀", "null", "nul,\0", "x" * 100_000]
    raw_df = table(
        spark, "raw_reports", [(i, "ABCD", "day", x) for i, x in enumerate(lines)]
    )
    path = clean.land_raw_csv(raw_df, str(tmp_path))
    assert collect_sorted_tuples(
        csv_files.read_csv(spark, path, SCHEMAS["raw_reports"])
    ) == collect_sorted_tuples(raw_df)


def test_clean_csv_is_sorted_by_time_and_replaced_on_rerun(spark, tmp_path):
    clean.decode_to_csv(reports(spark, [(99, "200401010000", 20)]), str(tmp_path))
    descending_df = reports(
        spark, [(i, f"200501{28 - i:02d}0000", 20) for i in range(20)]
    )
    assert clean.decode_to_csv(descending_df, str(tmp_path)).count() == 20

    output_dir = Path(
        VersionedFolder(spark, f"{tmp_path}/clean").latest().removeprefix("file:")
    )
    parts = [part.read_text().splitlines() for part in sorted(output_dir.glob("*.csv"))]
    timestamps = [row["datetime"] for lines in parts for row in csv.DictReader(lines)]
    assert timestamps == [f"2005-01-{day:02d} 00:00:00" for day in range(9, 29)]


def test_clean_csv_preserves_special_characters_in_station_names(spark, tmp_path):
    names = ["", " AB ", "A,B", 'A"B', "A\nB"]
    single_report_df = reports(spark, [(1, "200501010000", 20)])
    reports_df = single_report_df.withColumn("station", F.explode(F.lit(names)))
    assert collect_sorted_tuples(
        clean.decode_to_csv(reports_df, str(tmp_path)), "station"
    ) == list(zip(sorted(names)))


def test_failed_write_preserves_previous_version(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path), "id long")
    assert snapshot_table.read().count() == 0
    snapshot_table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        snapshot_table.replace(
            spark.range(9).where(F.isnull(F.assert_true(F.col("id") < 8, "stopped")))
        )
    assert snapshot_table.read().count() == 3


def test_append_skips_already_committed_label(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), "id long")
    for label in ("batch1", "batch11", "batch1"):
        append_table.append(spark.range(2), label)
    assert append_table.read().count() == 4


@pytest.mark.parametrize("by", ["report_id", "date_range"])
def test_batches_contain_each_row_exactly_once(spark, by):
    days = [
        "2005-01-01",
        "2005-01-01",
        "2005-02-01",
        "2005-03-01",
        "not a day",
        "",
        None,
    ]
    reports_df = table(
        spark, "raw_reports", [(i, "ABCD", day, "") for i, day in enumerate(days)]
    )
    batches = [
        collect_sorted_tuples(batch_df)
        for batch_df in split_into_batches(reports_df, by)
    ]
    assert len(batches) == 3 and all(batches)
    assert sorted(sum(batches, [])) == collect_sorted_tuples(reports_df)


def test_merge_keeps_highest_id_and_rewrites_only_affected_months(spark, tmp_path):
    observation_table = clean.ObservationTable(spark, str(tmp_path))
    observation_table.merge(
        reports(spark, [(5, "200501010000", 15), (6, "200502010000", 16)])
    )
    observation_table.merge(reports(spark, [(3, "200502020000", 13)]))
    updates_df = reports(spark, [(2, "200502010000", 12), (8, "200502020000", 18)] * 2)
    for _ in range(2):
        observation_table.merge(updates_df)
        assert collect_sorted_tuples(observation_table.read(), "report_id", "temp") == [
            (5, 15),
            (6, 16),
            (8, 18),
        ]
    assert {path[-6:] for path in observation_table.table.superseded()} == {"200502"}


def test_incremental_features_match_full_rebuild_after_each_batch(spark, tmp_path):
    long_rows = generate_weather_rows("LONG", 1300)
    short_rows = generate_weather_rows("TINY", 50, first_id=5000)
    duplicate_timestamp_row = (9000, *long_rows[1250][1:])
    batches = [
        long_rows[:47] + long_rows[48:1200] + long_rows[1201:1290] + short_rows[:5],
        long_rows[1290:] + short_rows[5:48],
        [long_rows[1200], duplicate_timestamp_row, *short_rows[48:]],
        [long_rows[47], long_rows[3], *generate_weather_rows("LATE", 1, first_id=9001)],
    ]
    feature_table = FeatureTable(spark, str(tmp_path))
    ingested_rows = set()
    for batch in batches:
        feature_table.apply(table(spark, "observations", batch))
        ingested_rows.update(batch)
        expected_df = tree_features(
            table(spark, "observations", list(ingested_rows))
        ).drop("series_rows")
        assert_same_rows(feature_table.read(), expected_df)

    feature_table.apply(table(spark, "observations", batches[1]))
    assert len(feature_table.table.finished()) == len(batches)


def test_late_observation_reads_and_rewrites_only_affected_bucket(spark, tmp_path):
    rows = [
        row
        for i in range(40)
        for row in generate_weather_rows(f"S{i}", 3, first_id=3 * i)
    ]
    feature_table = FeatureTable(spark, str(tmp_path))
    late_df = table(spark, "observations", rows[:1])
    feature_table.apply(table(spark, "observations", rows[1:]))
    feature_table.apply(late_df)
    assert len(feature_table.table.superseded()) == 1
    assert (
        feature_table.table.read_buckets_of(late_df).count()
        < 24
        < feature_table.read().count()
        == len(rows)
    )


def test_incremental_load_prunes_old_months_unless_needed_for_lookback(spark, tmp_path):
    active_rows = generate_weather_rows("BUSY", 7_000)
    idle_rows = generate_weather_rows("IDLE", 7_000, first_id=10_000)
    feature_table = FeatureTable(spark, str(tmp_path), buckets=1)
    ingested_rows = active_rows[:-5] + idle_rows[:100]
    feature_table.apply(table(spark, "observations", ingested_rows))
    for rows, expected_months in (
        (active_rows[-5:], [7, 8]),
        (idle_rows[-5:], [3, 4, 5, 6, 7, 8]),
    ):
        batch_df = table(spark, "observations", rows)
        months_read_df = (
            feature_table.rows_around(batch_df)
            .select(F.month("datetime").alias("month"))
            .distinct()
        )
        assert collect_sorted_tuples(months_read_df) == list(zip(expected_months))
        feature_table.apply(batch_df)
        ingested_rows += rows
    expected_df = tree_features(table(spark, "observations", ingested_rows)).drop(
        "series_rows"
    )
    assert_same_rows(feature_table.read(), expected_df)
