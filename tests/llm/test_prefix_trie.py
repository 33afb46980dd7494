"""Tests for the conversation prefix trie. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from stationcast.llm import prefix_trie
from stationcast.llm.prefix_trie import COLUMNS, build_trie, fingerprint_turns
from stationcast.operators import joins
from tests.llm import brute_force
from tests.llm.corpus import create_df

SCHEMA = "conv_id long, turn int, role string, text string"

EDGE_CASE_ROWS = [
    *[(-5, None, None, None), (-5, -3, "", ""), (-5, 1, "b", "a"), (-5, 1, "a", "z")],
    *[(-4, None, "", None), (-4, None, None, ""), (-4, 7, "a", "z"), (-4, 7, "a", "z")],
    *[(2**62, 0, "ab", "c"), (2**62 + 1, 0, "a", "bc"), (None, 0, "user", "nobody's")],
    *[(conv_id, 0, "user", "é😀" * 600_000) for conv_id in (70_000, 70_001)],
]


def generate_conversations(seed):
    """Generate shuffled rows for short random conversations and prefixes of one long conversation."""
    rng = random.Random(seed)
    turns = [("user", "Hi"), ("assistant", "Hi"), ("user", "Why is the sky blue?")]
    short_convs = [
        rng.choices(turns, [6, 2, 1], k=rng.randint(1, 4)) for _ in range(60)
    ]
    long_convs = [
        [("tool", f"step {i}") for i in range(n)]
        for n in (3, 9, 12, 12, 12, 12, 12, 13)
    ]
    ids = rng.sample(range(2_000), len(short_convs + long_convs))
    rows = [
        (conv_id, i, *turn)
        for conv_id, conv in zip(ids, short_convs + long_convs)
        for i, turn in enumerate(conv)
    ]
    return rng.sample(rows, len(rows))


def nodes(trie_df):
    assert tuple(trie_df.columns) == COLUMNS
    return sorted(map(tuple, trie_df.collect()))


def test_trie_matches_hand_computed_example(spark):
    rows = [(conv_id, 0, "system", "Be brief") for conv_id in (9, 10, 11)] + [
        (11, 1, "user", "Hi")
    ]
    turns_df = fingerprint_turns(create_df(spark, rows, SCHEMA))
    digest = brute_force.digest
    ids_only_df = create_df(spark, [(20,), (9,), (20,)], "conv_id long")
    assert nodes(
        build_trie(turns_df.unionByName(ids_only_df, allowMissingColumns=True))
    ) == [
        (9, 0, None, 4, 1, 1, 16, digest("20")),
        (9, 1, 9, 3, 1, 1, 16, digest("9,10")),
        (11, 2, 9, 1, 0, 1, 0, digest("11")),
    ]


@pytest.mark.parametrize("capacity", [3, 1_000])
def test_trie_matches_brute_force_regardless_of_bucket_capacity(
    spark, monkeypatch, capacity
):
    monkeypatch.setattr(prefix_trie, "ID_BITS_PER_PIECE", 9)
    rows = generate_conversations(capacity) + EDGE_CASE_ROWS
    conflicting_columns = dict.fromkeys(
        ("position", "count", "path", "depth", "a.b"), F.lit("other")
    )
    turns_df = fingerprint_turns(
        create_df(spark, rows, SCHEMA).withColumns(conflicting_columns)
    )
    expected = brute_force.build_prefix_trie(
        brute_force.group_turns_by_conversation(rows)
    )
    assert nodes(build_trie(turns_df, capacity=capacity)) == expected


def test_trie_matches_brute_force_when_broadcast_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_CELLS", 0)
    rows = [row for row in generate_conversations(0) if row[1] < 3]
    trie_df = build_trie(fingerprint_turns(create_df(spark, rows, SCHEMA)), capacity=5)
    assert nodes(trie_df) == brute_force.build_prefix_trie(
        brute_force.group_turns_by_conversation(rows)
    )


def test_empty_input_returns_no_nodes(spark):
    assert nodes(build_trie(fingerprint_turns(create_df(spark, [], SCHEMA)))) == []
