"""Tests for the n-gram model against a Kneser-Ney reference, and for its hash array storage."""

import math
from collections import Counter
from functools import partial

import numpy as np
import pytest

from stationcast.llm import excerpts, hash_arrays, language_model, records
from stationcast.llm.hash_arrays import HashArrays
from stationcast.sources.folders import glob
from stationcast.workspace import get_shared_folder
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_df,
    assign_ids,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

TRAINING_TEXTS = [
    *(generate_text(seed, 80, 300) for seed in range(150)),
    *EDGE_CASE_TEXTS,
    "one",
    "ONE",
]
SCORING_TEXTS = [
    *TRAINING_TEXTS[-20:],
    *(generate_text(seed, 60, 900) for seed in range(900, 910)),
]


@pytest.fixture
def train_in_shards(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_BYTES", 16_000)
    monkeypatch.setattr(language_model, "VOCABULARY_SHARD_BYTES", 30_000)
    monkeypatch.setattr(excerpts, "GROUP_BYTES", 9_000)
    return partial(
        language_model.train,
        create_df(spark, [(None, text) for text in TRAINING_TEXTS]),
    )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_sharded_model_scores_match_reference(spark, train_in_shards, order):
    model = train_in_shards(order)
    assert all(table.is_shared for table in (model.vocabulary, *model.grams))
    assert_matches_reference_model(spark, model, order)


@pytest.mark.parametrize(
    ("limit", "value", "shared"),
    [
        ("MOST_SHARED_FILES", 3, [True, True, False, False]),
        ("MOST_SHARED_BYTES", 0, [False] * 4),
    ],
)
def test_scores_match_reference_when_tables_exceed_sharing_limits(
    spark, monkeypatch, train_in_shards, limit, value, shared
):
    monkeypatch.setattr(hash_arrays, limit, value)
    monkeypatch.setattr(records, "FAN_OUT", 3)
    model = train_in_shards(3)
    assert [table.is_shared for table in (model.vocabulary, *model.grams)] == shared
    assert_matches_reference_model(spark, model, 3)
    assert not glob(spark, get_shared_folder(spark) + "/{excerpts,text-groups}-*")


def test_long_text_is_counted_and_scored_without_truncation(spark):
    docs = create_df(spark, [(1, "é word " * 500_000 + "last")])
    model = language_model.train(docs)
    assert (model.n_tokens, model.n_types) == (1_000_002, 4)
    assert collect_sorted_tuples(language_model.score(docs, model), "n_known") == [
        (1_000_002,)
    ]


def assert_matches_reference_model(spark, model, order):
    scored_rows = (
        language_model.score(create_df(spark, assign_ids(SCORING_TEXTS)), model)
        .sort("doc_id")
        .collect()
    )

    reference = brute_force.KneserNey(TRAINING_TEXTS, order)
    counts = Counter(
        gram[-1] for text in TRAINING_TEXTS for gram in reference.grams(text)
    )
    assert (model.n_tokens, model.n_types) == (counts.total(), len(counts))
    assert set(model.discounts) != {language_model.FALLBACK_DISCOUNTS} or order == 1
    for row, text in zip(scored_rows, SCORING_TEXTS, strict=True):
        token_counts = [counts[gram[-1]] for gram in reference.grams(text)]
        smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
        )
        assert row.score == pytest.approx(reference.score(text), rel=1e-9)
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_reference_probabilities_sum_to_one():
    reference = brute_force.KneserNey(TRAINING_TEXTS, 3)
    tokens = [token for (token,) in reference.counts[1]] + ["never seen"]
    for context in [(0, 0), ("w1", "w2"), ("never seen", "w1"), ("w1", "never seen")]:
        assert sum(
            reference.probability((*context, token)) for token in tokens
        ) == pytest.approx(1)


def test_discounts_are_estimated_from_counts_of_counts():
    assert language_model.estimate_discounts(100, 50, 30, 15) == pytest.approx(
        (0.5, 1.1, 2.0)
    )
    assert (
        language_model.estimate_discounts(9, 0, 0, 0)
        == language_model.FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize("most_shared", [hash_arrays.MOST_SHARED_BYTES, 0])
def test_preserves_extra_columns_and_handles_empty_input(
    spark, monkeypatch, most_shared
):
    monkeypatch.setattr(hash_arrays, "MOST_SHARED_BYTES", most_shared)
    monkeypatch.setattr(excerpts, "GROUP_BYTES", 2)
    model = language_model.train(create_df(spark, []))
    docs = create_df_with_conflicting_columns(
        spark, [(None, "a b"), (None, "a b")], "score", "scores", "group"
    )
    scored_df = language_model.score(docs, model)
    assert (
        collect_sorted_tuples(scored_df, *language_model.SCORES)
        == [(3, 0, 0.0, 0.0, 1.0)] * 2
    )
    assert_columns_preserved(scored_df, "scores", "group")
    assert language_model.score(create_df(spark, []), model).isEmpty()


@pytest.fixture
def stored(tmp_path):
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 50_000, np.uint64)
    counts = [
        rng.integers(0, 3, 50_000, np.uint8),
        rng.integers(0, 2**40, 50_000, np.uint64),
    ]
    table = HashArrays(f"file:{tmp_path}/table", n_shards=3, width=2, is_numbered=True)
    for shard in range(3):
        shard_mask = records.shard_of(hashes, 3) == shard
        table.write_shard(
            shard, hashes[shard_mask], [column[shard_mask] for column in counts]
        )
    return table, hashes, np.column_stack(counts)


def test_memory_mapped_lookup_finds_exactly_the_stored_keys(stored):
    table, hashes, counts = stored
    actual_counts = table.lookup(hashes)[:, :-1]
    entry_ids = table.lookup(hashes)[:, -1]
    assert (actual_counts == counts).all() and len(set(entry_ids) - {0}) == len(hashes)
    assert entry_ids[counts[:, 0] == 2].max() < entry_ids[counts[:, 0] == 0].min()
    assert not table.lookup(hashes + 1).any()


def test_arrays_on_unmounted_storage_are_fetched(spark, stored, monkeypatch):
    table, hashes, counts = stored
    monkeypatch.setattr(hash_arrays, "_is_mounted", lambda uri: False)
    fetched_table = table.published(spark.sparkContext)
    assert (
        fetched_table.is_fetched
        and (fetched_table.lookup(hashes)[:, :-1] == counts).all()
    )


def test_oversized_table_is_not_fetched_and_loads_one_shard_at_a_time(
    spark, stored, monkeypatch
):
    table, hashes, counts = stored
    monkeypatch.setattr(hash_arrays, "_is_mounted", lambda uri: False)
    monkeypatch.setattr(hash_arrays, "MOST_SHARED_BYTES", 100_000)
    unshared_table = table.published(spark.sparkContext)
    assert not unshared_table.is_shared and not unshared_table.is_fetched
    assert (unshared_table.lookup(hashes)[:, :-1] == counts).all() and len(
        unshared_table._mapped
    ) == 1


def test_sharing_limit_applies_to_combined_table_size(spark, stored, monkeypatch):
    table, sc = stored[0], spark.sparkContext
    shared_table = table.published(sc)
    monkeypatch.setattr(hash_arrays, "MOST_SHARED_BYTES", 2 * shared_table.shared_bytes)
    assert table.published(sc, shared_table).is_shared
    assert not table.published(sc, shared_table, shared_table).is_shared
