from datetime import datetime

import pytest

from stationcast.operators import decoding
from stationcast.plans import reports
from tests.support import (
    collect_column,
    get_executed_plan,
    run_sql,
    table,
    collect_sorted_tuples,
)

# Synthetic reports, each paired with its expected measurements or rejection reason.
METAR_PREFIX = "200501010010 METAR ABCD 010010Z"
CASES = [
    (f"{METAR_PREFIX} 09004KT 3000 HZ NSC 22/15 Q1012 NOSIG=", (90, 4, 3000, 22, 1012)),
    (f"{METAR_PREFIX} 09004KT 3000 HZ NSC 22/15 Q1012 NOSIG=", (90, 4, 3000, 22, 1012)),
    (f"{METAR_PREFIX} 00000KT 0800 FG 09/08 Q0998=", (0, 0, 800, 9, 998)),
    (f"{METAR_PREFIX} 09004KT\t3000\t22/15 Q1012=\r", (90, 4, 3000, 22, 1012)),
    (f"{METAR_PREFIX} 270105KT 3000 22/15 Q1012=", (701, 5, 3000, 22, 1012)),
    (
        f"{METAR_PREFIX} 09004KT CAVOK 22/15 Q1012 BECMG 4000 HZ=",
        (90, 4, 4000, 22, 1012),
    ),
    (f"{METAR_PREFIX} 09004KT 0600 R27/0800 FG 18/17 Q1012=", (90, 4, 600, 27, 1012)),
    (
        f"KT / {METAR_PREFIX} VRB03KT 09004KT 3000 //// 22/15 Q1012=",
        (90, 4, 3000, 22, 1012),
    ),
    (f"😀 é {METAR_PREFIX} 09004KT 3000 😀22/15 Q1012=", (90, 4, 3000, 22, 1012)),
    (None, "empty"),
    ("", "empty"),
    (f"{METAR_PREFIX} NIL=", "nil"),
    (f"{METAR_PREFIX} 09004KT 3000 22/15 Q1012 RMK WX NIL=", "nil"),
    ("METAR ABCD 010210Z 09004KT 3000 22/15 Q1012=", "no_time"),
    ("200502300240 METAR ABCD 09004KT 3000 22/15 Q1012=", "bad_time"),
    ("200501012400 METAR ABCD 09004KT 3000 22/15 Q1012=", "bad_time"),
    ("167701010000 METAR ABCD 09004KT 3000 22/15 Q1012= 200501010000", "bad_time"),
    (f"{METAR_PREFIX} 27015G25KT 3000 22/15 Q1012=", "no_wind"),
    (f"{METAR_PREFIX} VRB03KT 3000 22/15 Q1012=", "no_wind"),
    (f"{METAR_PREFIX} 09004kt 3000 22/15 Q1012=", "no_wind"),
    (f"{METAR_PREFIX} 09004KT CAVOK 22/15 Q1012=", "no_visibility"),
    (f"{METAR_PREFIX} 09004KT\N{NO-BREAK SPACE}3000 22/15 Q1012=", "no_visibility"),
    (f"{METAR_PREFIX} 09004KT 3000 05/M01 Q1012=", "no_temp"),
    (f"{METAR_PREFIX} 09004KT 3000 22/15 A2992=", "no_pressure"),
]


def raw(spark, lines):
    return table(
        spark,
        "raw_reports",
        [(i, "ABCD", "2005-01-01", x) for i, x in enumerate(lines)],
    )


@pytest.fixture(scope="module")
def cases(spark):
    return raw(spark, [line for line, _ in CASES])


def test_each_report_is_decoded_or_rejected_with_first_matching_reason(cases):
    decoded = collect_sorted_tuples(
        decoding.decode_reports(cases), "report_id", *decoding.MEASUREMENTS
    )
    rejected = collect_sorted_tuples(
        decoding.get_rejected_reports(cases), "report_id", "reason"
    )
    outcomes = sorted([(row[0], row[1:]) for row in decoded] + rejected)
    assert outcomes == list(enumerate(outcome for _, outcome in CASES))


def test_fields_are_decoded_independently(spark):
    decoded_df = decoding.decode_fields(
        raw(spark, ["NIL 22/15", None]), with_dew_point=True
    )
    assert collect_sorted_tuples(
        decoded_df, "report_id", "datetime", "temp", "dew_point", "pressure"
    ) == [
        (0, None, 22, 15, None),
        (1, None, None, None, None),
    ]


def test_preserves_timestamp_in_dst_gap(spark):
    decoded_df = decoding.decode_fields(raw(spark, ["201203110230"]))
    assert collect_column(decoded_df, "datetime", "report_id") == [
        datetime(2012, 3, 11, 2, 30)
    ]


def test_undecodable_input_returns_no_rows(spark):
    assert decoding.decode_reports(raw(spark, [None, "# heading"])).count() == 0


def test_decoding_avoids_shuffles_and_regex_reevaluation_in_filters(cases):
    plan = get_executed_plan(decoding.decode_reports(cases.checkpoint()))
    assert "Exchange" not in plan
    assert not any("regexp" in line for line in plan.splitlines() if "Filter" in line)


def test_approx_distinct_counts_empty_strings_but_not_nulls(spark):
    rows = [("A", ""), ("A", "x"), ("A", "x"), ("A", "X"), ("A", None), ("B", None)]
    reports_df = table(
        spark, "raw_reports", [(0, station, "d", line) for station, line in rows]
    )
    assert collect_sorted_tuples(decoding.approx_distinct_reports(reports_df)) == [
        ("A", 4, 3),
        ("B", 0, 0),
    ]


def test_approx_distinct_is_within_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    sql = "SELECT station, count(raw_metar), count(DISTINCT raw_metar) FROM raw_reports GROUP BY 1"
    exact = sorted(tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist())
    expected = [
        (station, n, pytest.approx(n_distinct, rel=0.03))
        for station, n, n_distinct in exact
    ]
    assert (
        collect_sorted_tuples(reports.approx_distinct_reports(spark, data_dir))
        == expected
    )
