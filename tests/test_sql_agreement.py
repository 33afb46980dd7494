"""Check that each query with reference SQL returns the same rows as that SQL in DuckDB."""

import pytest

from stationcast.operators import joins, series
from stationcast.plans.registry import QUERIES
from tests.support import compare_with_sql, find_reference_sql

QUERIES_WITH_SQL = [name for name in QUERIES if find_reference_sql(name)]
ORDERED_QUERIES = [
    *(
        n
        for n in QUERIES_WITH_SQL
        if QUERIES[n].__module__.endswith(("series", "preparation"))
    ),
    "no_change_hourly_mae",
    "skill_over_no_change",
]
LOOKUP_QUERIES = [
    "lag_features",
]


@pytest.fixture(scope="module")
def as_planned(spark, data_dir):
    return compare_with_sql(spark, data_dir, QUERIES_WITH_SQL)


@pytest.fixture(scope="module")
def in_blocks(spark, data_dir):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(series, "MAX_BLOCK_ROWS", 100)
        return compare_with_sql(spark, data_dir, ORDERED_QUERIES)


@pytest.fixture(scope="module")
def without_broadcasts(spark, data_dir):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(series, "MAX_BLOCK_ROWS", 100)
        patch.setattr(series, "MOST_NAMED_SERIES", 5)
        patch.setattr(joins, "BROADCAST_CELLS", 0)
        return compare_with_sql(spark, data_dir, LOOKUP_QUERIES)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(as_planned, name):
    as_planned[name].result()


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_query_matches_reference_sql_with_block_partitioning(in_blocks, name):
    in_blocks[name].result()


@pytest.mark.parametrize("name", LOOKUP_QUERIES)
def test_query_matches_reference_sql_without_broadcast_joins(without_broadcasts, name):
    without_broadcasts[name].result()
