"""Tests for exact deduplication using tree aggregation."""

from collections import Counter

import pytest

from stationcast.llm import exact_dedup
from stationcast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_df,
    assign_ids,
    create_df_with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_tuples

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize(
    ("keep", "choose", "bits", "rounds"),
    [("smallest", min, 1, 4), ("largest", max, 3, 2)],
)
def test_groups_match_brute_force_at_different_tree_depths(
    spark, keep, choose, bits, rounds
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "École",
        "école",
        "éCOLE",
        "ONE",
        "one ",
        *["Hot"] * 200,
    ]
    rows = [(doc_id - 50, text) for doc_id, text in assign_ids(texts)]
    result_df = find_exact_duplicates(
        create_df(spark, rows).repartition(11), keep, bits
    )
    assert get_executed_plan(result_df).count(
        "partial_min"
    ) == rounds and "Python" not in get_executed_plan(result_df)

    expected = []
    for doc_id, text in rows:
        group = [
            i
            for i, other in rows
            if brute_force.lower(other) == brute_force.lower(text)
        ]
        digest = bytes.fromhex(brute_force.digest(brute_force.lower(text)))
        expected.append(
            (doc_id, choose(group), len(group), doc_id == choose(group), digest)
        )
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS, "digest") == expected


def test_non_null_ids_are_preferred_and_identical_rows_get_same_result(spark):
    docs = create_df(
        spark, [(None, "a"), (5, "a"), (5, "a"), (None, "b"), (None, "b"), (5, "c")]
    )
    assert Counter(
        collect_sorted_tuples(find_exact_duplicates(docs), *RESULT_COLUMNS)
    ) == {
        (None, 5, 3, False): 1,
        (5, 5, 3, True): 2,
        (None, None, 2, True): 2,
        (5, 5, 1, True): 1,
    }
    assert collect_sorted_tuples(drop_exact_duplicates(docs)) == [
        (None, "b"),
        (5, "a"),
        (5, "c"),
    ]


def test_extra_columns_break_ties_on_id_and_text(spark):
    rows = [(1, "a", [("lang", lang)]) for lang in ("fr", "de", "en")]
    docs = create_df(spark, rows, "doc_id int, text string, tags map<string, string>")
    assert drop_exact_duplicates(docs).collect() == [(1, "a", {"lang": "de"})]


def test_hash_collisions_do_not_merge_different_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "sha2", lambda *_: exact_dedup.F.lit("00"))
    result_df = find_exact_duplicates(create_df(spark, assign_ids(["ab", "cd", "AB"])))
    assert collect_sorted_tuples(result_df, "doc_id", "keep_id") == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = create_df_with_conflicting_columns(
        spark, assign_ids(["a", "A", "b"]), "digest", "run", "kept"
    )
    deduped_df = drop_exact_duplicates(docs, keep="largest")
    assert collect_sorted_tuples(deduped_df, "doc_id") == [(1,), (2,)]
    assert_columns_preserved(deduped_df, "digest", "run", "kept")
    assert find_exact_duplicates(create_df(spark, [])).isEmpty()


def test_long_texts_are_compared_without_truncation(spark):
    prefix = "Word " * 600_000
    docs = create_df(
        spark, assign_ids([f"{prefix}a", f"{prefix.upper()}A", f"{prefix}b"])
    )
    assert collect_sorted_tuples(
        find_exact_duplicates(docs), "doc_id", "group_size"
    ) == [(0, 2), (1, 2), (2, 1)]
