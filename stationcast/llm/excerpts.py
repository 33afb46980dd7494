"""Distributed lookups in hash arrays that are too large for every worker to memory-map.

Texts are partitioned into groups of bounded size. Each group sends its keys to the shards that hold
them, and each shard's task memory-maps that one file and returns the matching entries. The results
are written as a small lookup table per group, so no task opens more than a few files, regardless of
the size of the full table.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm import records
from stationcast.llm.batches import Batches, run_starts, slice_batches
from stationcast.llm.hash_arrays import HashArrays
from stationcast.llm.records import BLOCK_SCHEMA, Records, ShuffleRoute
from stationcast.llm.storage import ScratchDir, releasing_shuffles

# Target bytes of text per group. Each group gets its own lookup table.
GROUP_BYTES = 16 << 20
# Groups are processed in this many waves to reduce the peak disk usage of requests and responses.
WAVES = 4

# Maps a group id and a slice of that group's texts to the hashes to look up.
KeyFunction = Callable[[int, pa.Array], np.ndarray]


@dataclass(frozen=True)
class GroupLookupTables:
    """The subset of a table's entries requested by each group of texts, one file per group."""

    prefix: str
    width: int

    def for_group(self, group: int) -> HashArrays:
        """Return the group's table, which gives the same results as the full table for its keys."""
        return HashArrays(f"{self.prefix}-{group}", 1, self.width)


@dataclass(frozen=True)
class TextGroups:
    """Documents as a struct ``row``, each assigned to one ``group`` out of ``n_groups``."""

    rows: DataFrame
    n_groups: int

    @classmethod
    def reading(cls, docs: DataFrame, scratch: ScratchDir, *tables: HashArrays) -> Self:
        """Spread documents, duplicates included, evenly across groups.

        Use a single group if all ``tables`` are shared by every worker.
        """
        rows = docs.select(F.struct("*").alias("row"))
        if all(table.is_shared for table in tables):
            return cls(rows.withColumn("group", F.lit(0)), 1)
        n_groups = math.ceil(total_text_bytes(docs) / GROUP_BYTES)
        partitioned = rows.repartition(n_groups).withColumn(
            "group", F.spark_partition_id()
        )
        return cls(scratch.store(partitioned), n_groups)

    def waves(self) -> Iterator[Self]:
        """Split the groups into waves, renumbering the groups from 0 within each wave."""
        wave_size = math.ceil(self.n_groups / WAVES)
        group = F.col("group")
        for start in range(0, self.n_groups, wave_size):
            n_groups = min(wave_size, self.n_groups - start)
            rows = self.rows.where(group.between(start, start + n_groups - 1))
            yield TextGroups(rows.withColumn("group", group - start), n_groups)

    @property
    def texts(self) -> DataFrame:
        """The ``text`` and ``group`` columns."""
        return self.rows.select("row.text", "group")

    def reach(
        self, table: HashArrays, keys: KeyFunction, scratch: ScratchDir
    ) -> HashArrays | GroupLookupTables:
        """Return ``table`` if it is shared; otherwise write and return per-group lookup tables."""
        if table.is_shared:
            return table
        spark = self.rows.sparkSession
        group_tables = GroupLookupTables(f"{scratch.new_path()}/group", table.n_columns)
        to_shards = ShuffleRoute.to(table.n_shards)
        to_groups = ShuffleRoute.to(self.n_groups)
        requests = self.texts.mapInArrow(
            partial(_request_keys, keys, to_shards), BLOCK_SCHEMA
        )
        responses = to_shards.deliver(requests).mapInArrow(
            partial(_serve_lookups, table, to_groups), BLOCK_SCHEMA
        )
        with releasing_shuffles(spark):
            to_groups.deliver(responses).mapInArrow(
                partial(_write, group_tables), BLOCK_SCHEMA
            ).count()
        return group_tables


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes, with a minimum of 1."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1


def split_by_group(texts: pa.Array, groups: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(group, texts)`` for each run of consecutive texts in the same group."""
    starts = run_starts(groups.to_numpy()).tolist()
    return (
        (groups[a].as_py(), texts[a:b])
        for a, b in zip(starts, [*starts[1:], len(texts)])
    )


def slices_by_group(batches: Batches) -> Iterator[tuple[int, pa.Array]]:
    """Split batches of ``TextGroups.texts`` into single-group slices of bounded size."""
    return (
        run
        for batch in slice_batches(batches)
        for run in split_by_group(batch["text"], batch["group"])
    )


def _deduplicate_records(rows: Records) -> Records:
    return records.sum_by(rows[0], rows, [])


def _request_keys(keys: KeyFunction, there: ShuffleRoute, batches: Batches) -> Batches:
    """Send lookup requests to the shards, deduplicating keys within each slice."""

    def generate_requests() -> Iterator[Records]:
        for group, texts in slices_by_group(batches):
            (hashes,) = _deduplicate_records([keys(group, texts)])
            yield [hashes, np.full(len(hashes), group, np.uint32)]

    for requests in records.coalesce_parts(generate_requests()):
        yield there.send(requests, records.shard_of(requests[0], there.n_shards))


def _serve_lookups(table: HashArrays, back: ShuffleRoute, batches: Batches) -> Batches:
    for hashes, groups in records.unpack_batches(batches):
        entries = table.lookup(hashes.astype(np.uint64, copy=False))
        hits = np.flatnonzero(entries.any(axis=1))
        yield back.send(
            [hashes[hits], *map(records.narrow, entries[hits].T)], groups[hits]
        )


def _write(excerpts: GroupLookupTables, batches: Batches) -> Batches:
    rows = [np.zeros(0, np.uint64), *[np.zeros(0, np.uint8)] * excerpts.width]
    for part in records.unpack_batches(batches):
        rows = _deduplicate_records(records.concatenate([rows, part]))
    excerpts.for_group(TaskContext.get().partitionId()).write_shard(
        0, rows[0], rows[1:]
    )
    return iter(())
