"""Skew-resistant joins between a large table and a per-key lookup table."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import batched, chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.workspace import materialize

# Broadcast threshold in cells, equivalent to a few tens of megabytes. Each value counts as one
# cell, plus one for every eight bytes of string or binary data.
BROADCAST_CELLS = 4_000_000
SALTS = 16

# A batch's ids are grouped into about 2**ID_BUCKET_BITS buckets, then at most ID_RANGES ranges.
ID_BUCKET_BITS, ID_RANGES = 12, 32

_SALT = "_salt"


class Lookup:
    """A lookup table that is materialized and sized once, then reused across joins.

    A small table is broadcast to avoid shuffling the large side. A larger one uses a salted join
    key, which spreads hot keys and lets adaptive query execution split them further. Salting
    replicates the table, so pass ``has_hot_keys=False`` if every key is known to have few rows.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        has_hot_keys: bool = True,
        store: Callable[[DataFrame], DataFrame] = materialize,
    ):
        self.keys = list(keys)
        self.has_hot_keys = has_hot_keys
        self.table = store(table)
        var_width_cols = [
            name for name, dtype in table.dtypes if dtype in ("string", "binary")
        ]
        byte_sizes = (
            F.zeroifnull(F.sum(F.octet_length(name))) for name in var_width_cols
        )
        self.n_rows, *n_bytes = self.table.agg(F.count("*"), *byte_sizes).first()
        self.is_small = (
            self.n_rows * len(table.columns) + sum(n_bytes) // 8 <= BROADCAST_CELLS
        )

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the lookup table; ``how`` must be inner or any left join type."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), self.keys, how)
        if not self.has_hot_keys:
            return rows.join(self.table, self.keys, how)
        replicated = self.table.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
        )
        # Include the partition id so duplicate rows in different partitions spread across salts.
        row_hash = F.hash(F.spark_partition_id(), *rows.columns)
        salted = rows.withColumn(_SALT, F.pmod(row_hash, F.lit(SALTS)))
        return salted.join(replicated, [*self.keys, _SALT], how).drop(_SALT)


def prune_by_id_ranges(existing: DataFrame, batch: DataFrame, id_col: str) -> DataFrame:
    """Filter ``existing`` to the rows that could match ``batch`` on the integer ``id_col``.

    The filter excludes the widest gaps between the batch's ids. Ids increase with load order, so
    Parquet min/max statistics can skip most of a stored table, even if the batch has a few old ids.
    """
    min_max = F.min(id_col), F.max(id_col)
    min_id, max_id = batch.agg(*min_max).first()
    if min_id is None:
        return existing.limit(0)
    bucket = F.shiftright(
        id_col, max(0, (max_id - min_id).bit_length() - ID_BUCKET_BITS)
    )
    bucket_bounds = sorted(
        batch.dropna(subset=id_col).groupBy(bucket).agg(*min_max).collect()
    )
    gaps = [(prev[2], curr[1]) for prev, curr in pairwise(bucket_bounds)]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: ID_RANGES - 1]
    ranges = batched([min_id, *chain.from_iterable(sorted(widest_gaps)), max_id], 2)
    return existing.where(
        reduce(operator.or_, (F.col(id_col).between(*bounds) for bounds in ranges))
    )
