import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationcast.llm import batches, divergence
from stationcast.llm.batches import Words
from stationcast.llm.divergence import audit_sources
from stationcast.llm.term_counts import SEPARATORS, sort_pointers
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df
from tests.support import collect_sorted_tuples

SCHEMA = "lang string, source string, text string"


def generate_random_text(seed, alphabet):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 3))) for _ in range(30)
    )


DOCS = [
    *(
        ("en", f"s{i % 5}", generate_random_text(i, "abC" + "dé😀"[i % 5 :]))
        for i in range(40)
    ),
    *(
        (None, source, text)
        for source in (None, "", "ｚ", "😀")
        for text in EDGE_CASE_TEXTS
    ),
    *[("en", "long", "Word_word9" * 300_000)] * 3,
    ("en", "silent", "1 2 3"),
    ("rare", "a", "once"),
    ("rare", "b", None),
    ("alone", "a", "x"),
]

FRAGMENT_STRATEGY = st.sampled_from(
    ["a", "b", "é", "😀", "aaaa", "a" * 30, " ", "-", "\x00"]
)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(FRAGMENT_STRATEGY, max_size=40).map("".join), min_size=1, max_size=4
    )
)
def test_sort_pointers_sorts_stably_by_word(texts):
    texts = texts * 2
    sorted_indices, is_first = sort_pointers(Words.of(pa.array(texts), SEPARATORS))
    terms = [term.encode() for text in texts for term in brute_force.terms(text)]
    assert sorted_indices.tolist() == sorted(range(len(terms)), key=terms.__getitem__)
    assert [terms[i] for i in sorted_indices[np.flatnonzero(is_first)]] == sorted(
        set(terms)
    )


@pytest.mark.parametrize("in_small_pieces", [False, True])
def test_audit_sources_matches_brute_force(spark, monkeypatch, in_small_pieces):
    if in_small_pieces:
        monkeypatch.setattr(batches, "SLICE_BYTES", 50)
        monkeypatch.setattr(divergence, "SOURCES_PER_TILE", 2)
        monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", 20)
    conflicting_cols = dict.fromkeys(
        ("term", "count", "n_docs", "share", "rank", "a.b"), F.lit("other")
    )
    audit = audit_sources(
        create_df(spark, DOCS, SCHEMA).withColumns(conflicting_cols), min_documents=3
    )
    expected_distances, expected_overused = brute_force.source_divergence(
        DOCS, min_documents=3, most=7
    )
    assert sorted(map(tuple, audit.distances().collect())) == expected_distances
    assert sorted(map(tuple, audit.overused_terms(7).collect())) == expected_overused
    assert ("rare", "a", "b", 0, 1) in expected_distances
    assert [row[2] for row in expected_overused if row[1] == "long"] == ["word"]


def test_shares_are_exact_when_intermediate_values_exceed_long_range(
    spark, monkeypatch
):
    large_count = 10**14 + 1
    counts = [
        ("en", "a", "the", large_count, 30),
        ("en", "a", "of", 2 * large_count, 30),
    ]
    schema = "lang string, source string, term string, count long, n_docs long"
    monkeypatch.setattr(
        divergence, "count_terms", lambda _: create_df(spark, counts, schema)
    )
    assert collect_sorted_tuples(audit_sources(None).shares, "share") == [
        (1 + 10**9 * (n * large_count + 5) // (3 * large_count + 10),) for n in (1, 2)
    ]


def test_empty_input_returns_no_rows(spark):
    audit = audit_sources(create_df(spark, [], SCHEMA))
    assert audit.distances().union(audit.overused_terms()).collect() == []
