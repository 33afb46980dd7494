"""Lookup tables from 64-bit hashes to counts, stored as sorted arrays that workers memory-map.

A table has one file per shard. Within a shard, the upper 32 bits of a hash select a bucket of about
sixteen keys, and the lower 32 bits are sorted within each bucket. Rows of counts are highly
repetitive, so they are dictionary-encoded and each key stores only a row index. A key takes five to
seven bytes, and the false positive rate of a lookup is about four in a billion.
"""

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from typing import Self
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import SparkContext, SparkFiles

from stationcast.llm.batches import mix64, run_starts
from stationcast.llm.records import Records, narrow, shard_of, fast_argsort

KEYS_PER_BUCKET = 16
# Maximum number of files in a shared table. Beyond this, per-file overhead dominates lookups.
MOST_SHARED_FILES = 2048
# Maximum bytes that a worker memory-maps, and an executor fetches, across all tables of one model.
MOST_SHARED_BYTES = 16 << 30


@dataclass(frozen=True)
class HashArrays:
    """A sharded table of ``width`` counts per key, in files whose paths start with ``prefix``.

    If ``is_numbered``, each key also gets an id, with the smallest ids going to the keys with the
    largest first count. If ``is_shared``, every worker may memory-map the whole table; otherwise
    only one shard is mapped at a time.
    """

    prefix: str
    n_shards: int
    width: int
    is_numbered: bool = False
    is_shared: bool = False
    is_fetched: bool = False
    shared_bytes: int = 0
    _mapped: dict[int, dict] = field(default_factory=dict, compare=False, repr=False)

    @property
    def n_columns(self) -> int:
        """The number of columns that ``lookup`` returns."""
        return self.width + self.is_numbered

    def write_shard(self, shard: int, hashes: np.ndarray, counts: Records) -> None:
        """Write a shard's distinct keys and counts. The write is atomic, so retries are safe."""
        n_buckets = len(hashes) // KEYS_PER_BUCKET + 1
        buckets = self._buckets(hashes, n_buckets)
        low_bits = hashes.astype(np.uint32)
        order = fast_argsort(buckets.view(np.uint64) << 32 | low_bits)
        row_hashes = np.zeros(len(hashes), np.uint64)
        for column in counts:
            row_hashes = mix64(row_hashes + column + 1)
        codes = pa.array(row_hashes).dictionary_encode().indices.to_numpy()
        unique_idx = np.zeros(codes.max(initial=-1) + 1, np.int64)
        unique_idx[codes] = np.arange(len(codes))
        arrays = {
            "offsets": narrow(
                np.append(0, np.bincount(buckets, minlength=n_buckets).cumsum())
            ),
            "keys": low_bits[order],
            "codes": narrow(codes)[order],
            "rows": np.column_stack([column[unique_idx] for column in counts])
            .astype("i8")
            .ravel(),
            "uses": np.bincount(codes),
        }
        if self.is_numbered:
            arrays["ranks"] = narrow(
                (~counts[0][order]).argsort(kind="stable").argsort()
            )
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(a)], a)
                for name, a in arrays.items()
            }
        )
        file_system, path = _resolve_uri(self._path(shard))
        temp_path = f"{path}.{uuid.uuid4().hex}"
        file_system.create_dir(os.path.dirname(path))
        with file_system.open_output_stream(temp_path) as sink:
            with pa.ipc.new_file(sink, batch.schema) as writer:
                writer.write_batch(batch)
        file_system.move(temp_path, path)

    def published(self, context: SparkContext, *other_tables: Self) -> Self:
        """Share the written table with all workers if it fits the limits, given ``other_tables``.

        Files on a mounted file system are memory-mapped in place. Files in any other store cannot
        be mapped, so ``addFile`` distributes them to every executor, including those started later.
        """
        if self.n_shards > MOST_SHARED_FILES:
            return self
        pattern = context._jvm.org.apache.hadoop.fs.Path(f"{self.prefix}-*.arrow")
        files = list(
            pattern.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(
                pattern
            )
        )
        n_bytes = sum(file.getLen() for file in files)
        if (
            n_bytes + sum(table.shared_bytes for table in other_tables)
            > MOST_SHARED_BYTES
        ):
            return self
        if _is_mounted(self.prefix):
            return replace(self, is_shared=True, shared_bytes=n_bytes)
        for file in files:
            context.addFile(file.getPath().toString())
        return replace(self, is_shared=True, is_fetched=True, shared_bytes=n_bytes)

    def for_group(self, group: int) -> Self:
        """Return this table for any text group, matching the ``GroupLookupTables`` interface."""
        return self

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row of counts for each hash, or zeros if the hash is not found.

        A numbered table appends a column with the key's id. Ids start at 1 and have few gaps.
        """
        rows = [np.zeros((1, self.n_columns), np.int64)]
        n_rows = 1
        row_indices = np.zeros(len(hashes), np.int32)
        for shard, hits, positions in self._matches(hashes):
            rows.append(self._rows(shard, positions))
            row_indices[hits] = np.arange(
                n_rows, n_rows := n_rows + len(hits), dtype=np.int32
            )
        return np.concatenate(rows).take(row_indices, 0)

    def census(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct rows of counts in a shard and the number of keys with each row."""
        arrays = self._arrays(shard)
        return arrays["rows"].reshape(-1, self.width), arrays["uses"]

    def _rows(self, shard: int, positions: np.ndarray) -> np.ndarray:
        counts = self.census(shard)[0].take(
            self._arrays(shard)["codes"].take(positions), 0
        )
        if not self.is_numbered:
            return counts
        ranks = self._arrays(shard)["ranks"].take(positions).astype(np.int64)
        return np.column_stack([counts, ranks * self.n_shards + shard + 1])

    def _matches(
        self, hashes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each shard, the indices of the hashes it contains, and their positions in it."""
        shards = narrow(shard_of(hashes, self.n_shards))
        order = shards.argsort(kind="stable")
        for indices in np.split(order, run_starts(shards[order]))[1:]:
            arrays = self._arrays(shard := int(shards[indices[0]]))
            if len(arrays["keys"]):
                positions, is_present = self._search(arrays, hashes[indices])
                yield shard, indices[is_present], positions[is_present]

    def _search(
        self, arrays: dict, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized binary search for each hash within its bucket."""
        keys = arrays["keys"]
        targets = hashes.astype(np.uint32)
        buckets = self._buckets(hashes, len(arrays["offsets"]) - 1)
        positions, ends = (
            arrays["offsets"][buckets + i].astype(np.int64) for i in (0, 1)
        )
        for bit in reversed(range(int((ends - positions).max() - 1).bit_length())):
            probes = positions + (1 << bit)
            positions += (
                (probes < ends) & (keys.take(probes, mode="clip") <= targets)
            ) << bit
        return positions, (positions < ends) & (
            keys.take(positions, mode="clip") == targets
        )

    def _buckets(self, hashes: np.ndarray, n_buckets: int) -> np.ndarray:
        within_shard = (hashes >> 32) * np.uint64(self.n_shards) & 0xFFFFFFFF
        return (within_shard * np.uint64(n_buckets) >> 32).astype(np.int64)

    def _path(self, shard: int) -> str:
        return f"{self.prefix}-{shard}.arrow"

    def _arrays(self, shard: int) -> dict[str, np.ndarray]:
        if shard not in self._mapped:
            if not self.is_shared:
                self._mapped.clear()
            uri = self._path(shard)
            read_path = (
                SparkFiles.get(os.path.basename(uri)) if self.is_fetched else uri
            )
            self._mapped[shard] = _mmap_arrays(read_path)
        return self._mapped[shard]


def _mmap_arrays(uri: str) -> dict[str, np.ndarray]:
    """Memory-map a file, or read it into memory if its store does not support mapping."""
    file_system, path = _resolve_uri(uri)
    with (
        pa.memory_map(path) if _is_mounted(uri) else file_system.open_input_file(path)
    ) as file:
        batch = pa.ipc.open_file(file).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _is_mounted(uri: str) -> bool:
    return urlsplit(uri).scheme in ("", "file")


def _resolve_uri(uri: str) -> tuple[pa.fs.FileSystem, str]:
    if _is_mounted(uri):
        return pa.fs.LocalFileSystem(), urlsplit(uri).path
    return pa.fs.FileSystem.from_uri(uri)
