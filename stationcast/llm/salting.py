"""Salted joins of rows to their group's aggregate, for heavily skewed keys.

Each row gets one of 64 salts. The aggregate tracks its group's salts in a bitmask and is replicated
only for those salts. Small groups therefore add almost no overhead, while a hot key is spread over
64 partitions, which adaptive query execution can split further.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.storage import prevent_broadcast

NUM_SALTS = 64


def salt(*cols: str | Column) -> Column:
    """Compute the ``salt`` column by hashing ``cols``, which should vary within a group."""
    return F.pmod(F.xxhash64(*cols), F.lit(NUM_SALTS)).cast("int").alias("salt")


def salt_bit() -> Column:
    """Return a bitmask with only the bit for this row's salt set."""
    return F.expr("shiftleft(1L, salt)")


def collect_salts() -> Column:
    """Aggregate the salts of a group into the bitmask ``salts``."""
    return F.bit_or(salt_bit()).alias("salts")


def join_salted(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``groups`` on ``keys`` and ``salt``, replicating groups by ``salts``."""
    all_salts = F.sequence(F.lit(0), F.lit(NUM_SALTS - 1))
    used_salts = F.filter(all_salts, lambda bit: F.bit_get("salts", bit) == 1)
    replicated = groups.withColumn("salt", F.explode(used_salts)).drop("salts")
    return rows.join(prevent_broadcast(replicated), [*keys, "salt"], how)
