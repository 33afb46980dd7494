"""Tests for packing records into blocks and routing them to shards."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from stationcast.llm import records
from stationcast.llm.records import ShuffleRoute
from tests.support import collect_sorted_tuples


def test_blocks_round_trip_records_per_shard():
    rng = np.random.default_rng(1)
    columns = [
        rng.integers(0, high, 5_000, np.uint64) for high in (2**64, 1, 300, 2**33)
    ]
    shards = rng.integers(0, 4, 5_000)
    blocks = records.to_blocks(columns, shards)
    for shard in range(4):
        (unpacked,) = records.unpack_batches([blocks.slice(shard, 1)])
        assert sorted(zip(*unpacked)) == sorted(
            zip(*(column[shards == shard] for column in columns))
        )


@pytest.mark.parametrize(
    ("n_shards", "n_hops"),
    [(1, 1), (1024, 1), (1025, 2), (1024**2, 2), (12_500_000, 3)],
)
def test_hops_respect_fan_out_limit(n_shards, n_hops):
    spans = ShuffleRoute.to(n_shards).spans
    assert len(spans) == n_hops and spans[-1] == 1
    assert all(
        prev <= span * records.FAN_OUT for prev, span in zip((n_shards, *spans), spans)
    )


@pytest.mark.parametrize("fan_out", [2, 4, 11])
def test_records_reach_target_shard_exactly_once_for_any_hop_count(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(records, "FAN_OUT", fan_out)
    route = ShuffleRoute.to(11)

    def pack_records(batches):
        for ids in (batch["id"].to_numpy().view(np.uint64) for batch in batches):
            yield route.send([ids, ids**2], ids % 11)

    def unpack_with_partition_id(batches):
        for ids, squares in records.unpack_batches(batches):
            columns = ids, squares, np.full(len(ids), TaskContext.get().partitionId())
            yield pa.record_batch(
                [column.astype(int) for column in columns], ["a", "b", "c"]
            )

    blocks_df = spark.range(0, 3_000, 1, 5).mapInArrow(
        pack_records, records.BLOCK_SCHEMA
    )
    shuffled_df = route.deliver(blocks_df).mapInArrow(
        unpack_with_partition_id, "a long, b long, c long"
    )
    assert collect_sorted_tuples(shuffled_df) == [
        (i, i**2, i % 11) for i in range(3_000)
    ]
