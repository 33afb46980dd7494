"""Tests for substring deduplication and the FM-index against brute-force references."""

import pickle

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationcast.llm import substring_dedup
from stationcast.llm.fm_index import FMIndex, RangeMinTree
from stationcast.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    replace_random_words,
    create_df,
    assign_ids,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

PASSAGE = generate_text(0, 50)


def texts_with_owners_strategy(max_symbol):
    text = st.lists(st.integers(1, max_symbol), max_size=25).map(bytes)
    return st.lists(st.tuples(text, st.integers(-2, 3)), min_size=1, max_size=6)


def to_numpy_arrays(texts_with_owners):
    texts, owners = zip(*texts_with_owners)
    return (
        np.frombuffer(b"".join(texts), np.uint8),
        np.array([*map(len, texts)]),
        np.array(owners),
    )


@settings(deadline=None)
@given(texts_with_owners_strategy(3), texts_with_owners_strategy(5))
def test_matching_statistics_match_brute_force(texts, queries):
    expected = []
    for query, query_owner in queries:
        earlier_text = b"\0".join(text for text, owner in texts if owner < query_owner)
        for i in range(len(query)):
            expected.append(
                max(
                    n
                    for n in range(len(query) - i + 1)
                    if query[i : i + n] in earlier_text
                )
            )
    assert (
        FMIndex(*to_numpy_arrays(texts))
        .matching_statistics(*to_numpy_arrays(queries))
        .tolist()
        == expected
    )


@pytest.mark.parametrize("size", [1, 8, 9, 64, 65, 3_000])
def test_range_min_tree_matches_linear_scan(size):
    rng = np.random.default_rng(size)
    values = rng.integers(1, 1_000, size)
    values[[0, -1]] = 0
    tree = RangeMinTree(values)
    bounds = rng.geometric(0.05, 500)
    starts, ends = np.sort(rng.integers(size, size=(2, 500)), axis=0)
    minima = [values[start : end + 1].min() for start, end in zip(starts, ends)]
    assert tree.between(starts, ends + 1).tolist() == minima
    for step in (1, -1):
        nearest = [
            pos + step * (values[pos::step] < b).argmax()
            for pos, b in zip(starts, bounds)
        ]
        assert tree.nearest_below(starts, bounds, step).tolist() == nearest


def test_full_shard_index_uses_at_most_eight_bytes_per_word():
    symbols = np.random.default_rng(0).integers(1, 60_000, substring_dedup.SHARD_WORDS)
    lengths = np.full(len(symbols) // 80, 80)
    index = FMIndex(symbols, lengths, np.arange(len(lengths)))
    assert len(pickle.dumps(index)) <= 8 * len(symbols)


def assert_matches_brute_force(spark, rows, window):
    deduplicated_words = brute_force.remove_duplicate_windows(rows, window)
    expected = [
        (
            doc_id,
            " ".join(words),
            n := len(brute_force.split_words(text)),
            n - len(words),
        )
        for (doc_id, text), words in zip(rows, deduplicated_words)
    ]
    assert any(row[-1] for row in expected)
    result_df = remove_repeated_passages(create_df(spark, rows), window).drop("removed")
    assert collect_sorted_tuples(result_df) == sorted(expected)


@pytest.mark.parametrize("crowded", [3, 2_000])
def test_matches_brute_force_with_duplicates_edits_and_skew(
    spark, monkeypatch, crowded
):
    monkeypatch.setattr(substring_dedup, "CROWDED", crowded)
    monkeypatch.setattr(substring_dedup, "SHARD_WORDS", 20_000)
    long_text = generate_text(1, 30_000)
    frequent_passage = generate_text(2, 70)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        replace_random_words(long_text, 1, 300),
        long_text.replace(" ", "\n\t", 9_000),
        *(
            f"{generate_text(i, i)} {frequent_passage} {generate_text(-i, 30)}"
            for i in range(3, 60)
        ),
        "ha " * 49,
        "he ha " * 99,
        "ha he " * 40,
    ]
    assert_matches_brute_force(spark, assign_ids(texts), 50)


@pytest.mark.parametrize("window", [1, 9])
def test_matches_brute_force_with_small_vocabulary_and_duplicate_ids(spark, window):
    rows = [
        (seed // 3 - 5, generate_text(seed // 2, 90, vocabulary=4))
        for seed in range(60)
    ]
    assert_matches_brute_force(spark, rows, window)


def test_removes_only_full_windows_seen_in_lower_doc_ids(spark):
    truncated = PASSAGE.rsplit(" ", 1)[0]
    rows = [
        (None, PASSAGE),
        (1, f"{PASSAGE} {PASSAGE}"),
        (2, truncated),
        (3, f"a b {PASSAGE} c"),
    ]
    result_df = remove_repeated_passages(
        create_df(spark, [*rows, (4, PASSAGE.upper())])
    )
    removed = [
        spans for _, spans in collect_sorted_tuples(result_df, "doc_id", "removed")
    ]
    assert removed == [[(0, 50)], [], [], [(2, 52)], []]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = create_df_with_conflicting_columns(
        spark, assign_ids([PASSAGE] * 2), "spans", "cut", "n_words"
    )
    result_df = remove_repeated_passages(docs_df)
    assert collect_sorted_tuples(result_df, "n_words", "n_removed") == [
        (50, 0),
        (50, 50),
    ]
    assert_columns_preserved(result_df, "spans", "cut")
    assert remove_repeated_passages(create_df(spark, [])).isEmpty()
