"""Tests for type coercion, and for upload parsing against Python's built-in CSV reader."""

import csv
import io
import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationcast.operators import cleaning, uploads
from stationcast.sources import csv_files
from stationcast.sources.tables import read_table, create_small_df
from tests.support import collect_column, table, collect_sorted_tuples

# Synthetic files covering CSV edge cases and malformed input.
EDGE_CASE_FILES = [
    None,
    "",
    "\r\n\n",
    "datetime,temp",
    "\n\r\ndatetime,temp,temp\r\n\r\n2012-01-01 00:00:00,1,2\r\n2012-01-01 00:00:00,1,2",
    'note,"datetime",humidity\n"a,""b""\n\nc",2012-02-29 23:59:59,"7"\n5" pipe,,x\n,"2012-1-1"',
    'Datetime, temp,pressure\n2012-01-01 00:00:00,1,"23,5",surplus\nshort\n \n""',
    "temp,datetime\n1e999,2011-02-29 00:00:00\n.5,2012-01-01 00:00:60\n-5.,2012-01-01 24:00:00",
]


def number(text):
    try:
        value = float(text) if set(text) <= set("0123456789+-.eE ") else math.nan
    except (TypeError, ValueError):
        return None
    return value if math.isfinite(value) else None


def time(text):
    try:
        value = datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return value if str(value) == text else None


def parse_csv_text(text):
    rows = [row for row in csv.reader(io.StringIO(text or "", newline="")) if row]
    header, *records = rows or [[]]
    return header, [dict(reversed(list(zip(header, record)))) for record in records]


def expected_records(file_rows):
    for file_id, station, _, text in file_rows:
        header, records = parse_csv_text(text)
        defaults = {} if "humidity" in header else {"humidity": "60"}
        for record_no, record in enumerate(records):
            values = (
                number((record | defaults).get(name)) for name in uploads.MEASUREMENTS
            )
            yield file_id, record_no, station, time(record.get("datetime")), *values


@pytest.fixture(scope="module")
def files(spark, data_dir):
    edge_cases_df = table(
        spark,
        "observation_files",
        [(-i, "ABCD", "", x) for i, x in enumerate(EDGE_CASE_FILES)],
    )
    return read_table(spark, data_dir, "observation_files").unionByName(edge_cases_df)


def texts(spark, values):
    return create_small_df(spark, list(enumerate(values)), "obs_id long, value string")


def test_records_match_python_csv_reader(files):
    assert collect_sorted_tuples(uploads.read_observation_files(files)) == list(
        expected_records(collect_sorted_tuples(files))
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.lists(st.text('1.,"\n ', max_size=4), max_size=3), min_size=30),
    st.booleans(),
)
def test_csv_writer_output_round_trips(spark, records, use_crlf):
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\r\n" if use_crlf else "\n")
    writer.writerows([["note", "temp", "pressure"], *records])
    file_rows = [(1, "ABCD", "", buffer.getvalue())]
    actual_df = uploads.read_observation_files(
        table(spark, "observation_files", file_rows)
    )
    assert collect_sorted_tuples(actual_df) == list(expected_records(file_rows))


def test_reports_required_columns_missing_from_each_header(files):
    expected = []
    for file_id, _, _, text in collect_sorted_tuples(files):
        for job, required_columns in sorted(uploads.REQUIRED_COLUMNS.items()):
            missing = [
                name for name in required_columns if name not in parse_csv_text(text)[0]
            ]
            expected.append((file_id, job, missing, not missing))
    assert collect_sorted_tuples(uploads.find_missing_columns(files)) == expected


def test_rejects_file_with_any_invalid_timestamp(files):
    expected = []
    for file_id, _, _, text in collect_sorted_tuples(files):
        header, records = parse_csv_text(text)
        cells = [record.get("datetime") for record in records]
        invalid_cells = [
            (i, cell) for i, cell in enumerate(cells) if cell and not time(cell)
        ]
        accepted = "datetime" in header and not invalid_cells
        timestamps = [time(cell) for cell in cells if cell and accepted]
        time_range = min(timestamps, default=None), max(timestamps, default=None)
        first_invalid = invalid_cells[0] if invalid_cells else (None, None)
        expected.append(
            (
                file_id,
                len(cells),
                len(invalid_cells),
                *first_invalid,
                accepted,
                *time_range,
            )
        )
    assert collect_sorted_tuples(uploads.validate_timestamps(files)) == expected


def test_each_upload_in_directory_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "abcd_1.csv").write_text("temp,humidity\n1,2\n")
    (tmp_path / "wxyz.csv").write_text("pressure,temp\n3,4\n")
    records_df = uploads.read_observation_files(
        csv_files.read_uploads(spark, str(tmp_path))
    )
    assert collect_sorted_tuples(records_df, "station", "temp", "humidity") == [
        ("ABCD", 1, 2),
        ("WXYZ", 4, 60),
    ]


def test_coerce_numeric_accepts_only_finite_decimals(spark):
    valid = ["90", " 90.0 ", "+90", "0.9e2", "90.", ".9E+2"]
    invalid = [None, "", "n/a", "NaN", "inf", "Infinity", "23,5", "68F"]
    invalid += ["1d", "0x1p3", "9\n", "1e999", "٩"]
    values = collect_column(
        cleaning.coerce_numeric(texts(spark, valid + invalid), ["value"]), "value"
    )
    assert values == [90.0] * len(valid) + [None] * len(invalid)


def test_invalid_timestamp_raises_when_strict_and_is_dropped_when_lenient(spark):
    df = texts(spark, ["2012-03-11 02:30:00", None, "", "11/03/2012 02:30"])
    expected = datetime(2012, 3, 11, 2, 30)
    assert collect_column(cleaning.parse_time_lenient(df, "value"), "value") == [
        expected
    ]
    valid_df = cleaning.parse_time_strict(df.where("obs_id < 3"), "value")
    assert collect_column(valid_df, "value") == [expected, None, None]
    with pytest.raises(Exception, match="Unreadable time in column value: 11/03"):
        cleaning.parse_time_strict(df, "value").collect()


def test_column_checks_and_defaults(spark):
    df = create_small_df(
        spark, [(1, 2, 3, None)], "b_1 int, a int, b_0 int, humidity double"
    )
    with pytest.raises(ValueError, match="temp, pressure"):
        cleaning.require_columns(df, ["temp", "a", "pressure"])
    assert cleaning.select_features(df, ["a", "b_0"], ["b_"]).columns == [
        "a",
        "b_0",
        "b_1",
    ]
    assert (
        cleaning.add_column_if_missing(df, "humidity", 60.0).first()["humidity"] is None
    )
    no_humidity_df = df.drop("humidity")
    assert (
        cleaning.add_column_if_missing(no_humidity_df, "humidity", 60.0).first()[
            "humidity"
        ]
        == 60
    )
    assert cleaning.ensure_series_key(df, "ABCD").first()["station"] == "ABCD"
