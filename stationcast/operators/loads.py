"""Batch splitting and deduplication for incremental loads."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_into_batches(
    df: DataFrame, key_col: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split a DataFrame into similarly sized batches by ranges of an id or date string column.

    Every row is in exactly one batch, and each batch's filter can be pushed down to the scan.
    """
    key = F.col(key_col)
    probabilities = [i / num_batches for i in range(1, num_batches)]
    if not probabilities:
        return [df]
    if dict(df.dtypes)[key_col] == "string":
        quantiles = F.percentile_approx(
            key.try_cast("date"), probabilities, 50 * num_batches
        ).cast("array<string>")
    else:
        quantiles = F.percentile_approx(key, probabilities, 50 * num_batches)
    bounds = df.agg(quantiles).first()[0]
    if not bounds:
        return [df]
    inner_ranges = [(key > low) & (key <= high) for low, high in pairwise(bounds)]
    return [
        df.where(cond)
        for cond in (key.isNull() | (key <= bounds[0]), *inner_ranges, key > bounds[-1])
    ]


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_col: str, *aggregates: Column
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire row with the highest ``version_col``.

    Rows with the same key and version must be identical. Each of ``aggregates`` is computed over
    all rows for the key and replaces the column of the same name.
    """
    grouped = df.groupBy(*keys)
    excluded_cols = grouped.agg(*aggregates).columns if aggregates else keys
    latest_values = [
        F.max_by(name, version_col).alias(name)
        for name in df.columns
        if name not in excluded_cols
    ]
    return grouped.agg(*latest_values, *aggregates)
