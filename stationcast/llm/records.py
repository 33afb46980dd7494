"""Shuffle billions of small integer records as compressed columnar blocks.

Shuffling a row costs about 40 bytes and a microsecond, which is too expensive at one row per word.
Instead, each task emits one row per destination shard, containing its records in columnar form.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from stationcast.llm.batches import Batches, run_starts

BLOCK_SCHEMA = "shard int, block binary"
# Target number of records per shard, and the number buffered before each aggregation.
SHARD_RECORDS = 1_200_000
# Maximum destinations per task. Beyond this, blocks get so small that an extra hop is cheaper.
FAN_OUT = 1024

Records = Sequence[np.ndarray]


def shard_of(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map 64-bit hashes to shards by splitting the hash space into equal ranges."""
    return ((hashes >> 32) * np.uint64(n_shards) >> 32).astype(np.int64)


@dataclass(frozen=True)
class ShuffleRoute:
    """A multi-hop shuffle to ``n_shards`` partitions that keeps blocks large at any shard count.

    Each hop routes a record to a narrower range of shards. ``spans`` holds the range width for each
    hop, ending at 1. The partitions in a range share the work of relaying its records. One hop
    supports about a thousand shards, two a million, and three a billion.
    """

    n_shards: int
    spans: tuple[int, ...]

    @classmethod
    def to(cls, n_shards: int) -> Self:
        """Build a route with the fewest hops and the same fan-out at each hop."""
        n_hops = max(1, math.ceil(math.log(n_shards, FAN_OUT)))
        fan_out = math.ceil(n_shards ** (1 / n_hops))
        return cls(n_shards, tuple(fan_out**hop for hop in reversed(range(n_hops))))

    def send(self, records: Records, shards: np.ndarray) -> pa.RecordBatch:
        """Pack records for their next hop. Relay selection is deterministic across task retries."""
        span = self.spans[0]
        shards = shards.astype(np.int64, copy=False)
        if span == 1:
            return to_blocks(records, shards)
        starts = shards - shards % span
        relays = starts + TaskContext.get().partitionId() % np.minimum(
            span, self.n_shards - starts
        )
        return to_blocks([*records, narrow(shards - starts)], relays)

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Shuffle blocks so that each shard's records land in the partition with the same id."""
        span = self.spans[0]
        remaining_route = replace(self, spans=self.spans[1:])

        def relay(batches: Batches) -> Batches:
            range_start = TaskContext.get().partitionId() // span * span
            for *records, offsets in unpack_batches(batches):
                yield remaining_route.send(
                    records, range_start + offsets.astype(np.int64)
                )

        shuffled = blocks.repartitionById(self.n_shards, "shard")
        return (
            shuffled
            if span == 1
            else remaining_route.deliver(shuffled.mapInArrow(relay, BLOCK_SCHEMA))
        )


def to_blocks(records: Records, shards: np.ndarray) -> pa.RecordBatch:
    """Pack unsigned integer records into one block per destination shard."""
    first_column = records[0].astype(np.uint64)
    excess_bits = max(0, int(first_column.max(initial=0)).bit_length() - 32)
    order = fast_argsort(shards.astype(np.uint64) << 32 | first_column >> excess_bits)
    shards = shards[order]
    starts = run_starts(shards)
    shard_indices = np.split(order, starts)[1:]
    blocks = [
        _pack_block([column[indices] for column in records])
        for indices in shard_indices
    ]
    return pa.record_batch(
        {
            "shard": pa.array(shards[starts], pa.int32()),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def unpack_batches(batches: Batches) -> Iterator[Records]:
    """Unpack this task's blocks and yield the records in chunks of bounded size."""
    return coalesce_parts(
        _unpack_block(block.as_py()) for batch in batches for block in batch["block"]
    )


def coalesce_parts(
    parts: Iterable[Records], min_records: int = SHARD_RECORDS
) -> Iterator[Records]:
    """Merge consecutive parts into chunks of at least ``min_records``; the last may be smaller."""
    buffer, n_buffered = [], 0
    for part in parts:
        buffer.append(part)
        n_buffered += len(part[0])
        if n_buffered >= min_records:
            merged = concatenate(buffer)
            buffer = []
            n_buffered = 0
            yield merged
    if buffer:
        yield concatenate(buffer)


def concatenate(parts: Iterable[Records]) -> Records:
    """Concatenate the parts column by column."""
    return [np.concatenate(columns) for columns in zip(*parts)]


def sum_by(hashes: np.ndarray, keys: Records, values: Records) -> Records:
    """Group by ``hashes`` and return each group's ``keys`` and summed ``values``, in hash order."""
    order = fast_argsort(hashes)
    group_starts = run_starts(hashes[order])
    key_indices = order[group_starts]

    def sum_groups(column: np.ndarray) -> np.ndarray:
        if not column.any():
            return np.zeros(len(group_starts), np.uint8)
        return narrow(
            np.add.reduceat(column.take(order), group_starts, dtype=np.uint64)
        )

    return [*(column.take(key_indices) for column in keys), *map(sum_groups, values)]


def fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort 64-bit keys using NumPy's much faster value sort.

    Each index is packed into the low bits of its key. If that truncates the keys, a second, stable
    sort orders those that differ only in the truncated bits.
    """
    index_bits = len(keys).bit_length()
    truncated_bits = max(0, int(keys.max(initial=0)).bit_length() + index_bits - 64)
    packed = keys >> truncated_bits << index_bits | np.arange(
        len(keys), dtype=np.uint64
    )
    packed.sort()
    order = packed.view(np.int64) & (1 << index_bits) - 1
    return order[keys.take(order).argsort(kind="stable")] if truncated_bits else order


def narrow(column: np.ndarray) -> np.ndarray:
    """Downcast to the smallest unsigned dtype that holds the values."""
    return column.astype(np.min_scalar_type(int(column.max(initial=0))), copy=False)


def _pack_block(records: Records) -> bytes:
    """Delta-encode the sorted first column, then compress all columns by byte plane."""
    first_column = records[0].astype(np.uint64)
    columns = [
        narrow(c) for c in (np.diff(first_column, prepend=np.uint64(0)), *records[1:])
    ]
    planes = (column.view(np.uint8).reshape(len(column), -1).T for column in columns)
    compressor = zstandard.ZstdCompressor(1).compressobj()
    # Flush a zstd block after each plane so that it gets its own entropy coding table.
    parts = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for column in planes
        for plane in column
    ]
    header = bytes([len(columns), *(column.itemsize for column in columns)])
    return b"".join([header, *parts, compressor.flush()])


def _unpack_block(block: bytes) -> Records:
    widths = list(block[1 : 1 + block[0]])
    raw = (
        zstandard.ZstdDecompressor()
        .decompressobj()
        .decompress(block[1 + len(widths) :])
    )
    planes = np.split(
        np.frombuffer(raw, np.uint8).reshape(sum(widths), -1), np.cumsum(widths)[:-1]
    )
    deltas, *other_columns = (
        part.T.copy().view(f"<u{len(part)}").ravel() for part in planes
    )
    return [narrow(deltas.cumsum(dtype=np.uint64)), *other_columns]
