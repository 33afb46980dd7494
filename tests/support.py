"""Helpers for building small tables and comparing results."""

import importlib
import importlib.util
import math
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stationcast.plans.registry import QUERIES
from stationcast.sources.tables import SCHEMAS, create_small_df, table_path

START = datetime(2012, 3, 9)


def timestamp_at_step(steps: float) -> datetime:
    return START + timedelta(minutes=30 * steps)


def table(spark, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named standard table."""
    return create_small_df(spark, rows, SCHEMAS[name])


def create_series_df(spark, values: list, station: str = "AAAA") -> DataFrame:
    """Create a half-hourly time series of ``temp`` values."""
    rows = [(i, station, timestamp_at_step(i), value) for i, value in enumerate(values)]
    schema = "obs_id long, station string, datetime timestamp_ntz, temp double"
    return create_small_df(spark, rows, schema)


def generate_weather_rows(
    station: str, n_rows: int, first_id: int = 0, level: float = 20.0
) -> list[tuple]:
    """Generate synthetic half-hourly observations with a daily cycle and no missing values."""
    rng = np.random.default_rng([first_id, n_rows])
    rows = []
    for i in range(n_rows):
        cycle = math.sin(math.tau * i / 48)
        noise = rng.normal(size=5).tolist()
        temp = round(level + 5 * cycle + 0.3 * noise[0], 1)
        wind = float(rng.integers(36) * 10), round(8 + 3 * cycle + noise[1])
        moisture = temp - 4, round(70 - 15 * cycle + noise[2])
        visibility = round(5000 + 2000 * cycle + 99 * noise[3])
        measurements = *wind, visibility, temp, *moisture, 1010 - cycle + noise[4] / 9
        rows.append((first_id + i, station, timestamp_at_step(i), *measurements))
    return rows


def collect_column(df: DataFrame, name: str, order_by: str = "obs_id") -> list:
    return [row[name] for row in df.orderBy(order_by).collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    df = df.select(*columns) if columns else df
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def without_broadcasts(spark):
    """Disable automatic broadcast joins to simulate planning for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def find_reference_sql(name: str) -> str | None:
    """Return the reference SQL for a query, or ``None`` if it has none."""
    module = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), name.upper(), None)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL against the standard tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def compare_with_sql(
    spark, data_dir: str, query_names: Iterable[str]
) -> dict[str, Future]:
    """Check queries against their reference SQL; a future's ``result()`` raises on failure.

    Queries run concurrently because a single query on small tables leaves most cores idle.
    """

    def check_query(name: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        assert_same_rows(result_df, run_sql(data_dir, find_reference_sql(name)))
        for slow_operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "EvalPython",
        ):
            assert slow_operator not in get_executed_plan(result_df), slow_operator

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(check_query, name) for name in query_names}


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalars = [field for field in actual.schema if not _is_list(field.type)]
    sort_keys = [
        (field.name, "ascending")
        for field in scalars
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if _is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"lengths differ in {name}"
        _assert_same_values(name, actual.flatten(), expected.flatten())
        return
    assert actual.type == expected.type, name
    left, right = (
        values.to_numpy(zero_copy_only=False) for values in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        tolerance = 1e-9 if actual.type == pa.float64() else 1e-6
        np.testing.assert_allclose(
            left, right, rtol=tolerance, atol=tolerance, err_msg=name
        )
    else:
        np.testing.assert_array_equal(left, right, err_msg=name)


def _is_list(data_type: pa.DataType) -> bool:
    return pa.types.is_list(data_type)
