"""Registry of all public queries, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stationcast.plans import (
    evaluation,
    forecasting,
    loading,
    reports,
    series,
    streams,
)

QUERY_MODULES = (reports, loading, series, forecasting, evaluation, streams)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
