"""Tests that queries match their reference SQL on empty tables and on valid edge-case rows."""

import pyarrow.parquet as pq
import pytest

from stationcast.sources.tables import SCHEMAS, table_path
from tests.support import compare_with_sql, run_sql

# Synthetic corruptions: unusual station names, extreme numbers and timestamps, control
# characters, and a skewed join key (a third of all forecasts reference one observation).
STATION = (
    """['', ' A B ', 'a,"b', 'É😀', 'x\ny'][1 + ascii(station[4]) % 5] AS station"""
)
EXTREME_VALUE_SQL = "coalesce(['inf', '-inf', '-237.7', '-237.8', '1e6'][{1} % 173]::DOUBLE, {0}) AS {0}"
EXTREME_TIMESTAMPS_SQL = "['0001-01-01 00:00:00', '9999-12-31 23:59:59']"
CORRUPTIONS = {
    "report_pages": [
        STATION,
        """replace(body, 'HZ', chr(13) || chr(0) || '"\\') AS body""",
    ],
    "raw_reports": [
        STATION,
        "concat(['167801010000', '226112312359', 'KT / '][report_id % 61], raw_metar) AS raw_metar",
        "if(report_id % 40 = 0, 'a/b=', date_range) AS date_range",
    ],
    "observations": [
        STATION,
        EXTREME_VALUE_SQL.format("temp", "obs_id"),
        EXTREME_VALUE_SQL.format("pressure", "(obs_id + 9)"),
    ],
    "text_observations": [
        STATION,
        f"coalesce({EXTREME_TIMESTAMPS_SQL}[row_id % 97], datetime) AS datetime",
    ],
    "forecasts": [
        STATION,
        EXTREME_VALUE_SQL.format("y_pred", "forecast_id"),
        "if(forecast_id % 3 = 0, 700, obs_id) AS obs_id",
    ],
    "feature_weights": [
        "if(pos = 5, -3, pos) AS pos",
        EXTREME_VALUE_SQL.format("importance", "pos"),
    ],
}

SENSITIVE_QUERIES = [
    "ingest_report",
    "forecast_context",
    "decode_reports",
    "merge_observations",
    "physical_features",
    "half_hour_grid",
    "horizon_features",
    "benchmark_dashboard",
    "top_features",
    "stream_chunk_counts",
]


@pytest.fixture(scope="module", params=["odd", "empty"])
def comparisons(request, spark, data_root, tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp(request.param))
    for name in SCHEMAS:
        replacements = ", ".join(CORRUPTIONS.get(name, [STATION]))
        sql = f"SELECT * REPLACE ({replacements}) FROM {name} WHERE {request.param == 'odd'}"
        pq.write_table(
            run_sql(str(data_root / "sf0.001"), sql), table_path(tables_dir, name)
        )
    return compare_with_sql(spark, tables_dir, SENSITIVE_QUERIES)


@pytest.mark.parametrize("name", SENSITIVE_QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
