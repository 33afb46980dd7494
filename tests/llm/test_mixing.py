"""Tests for source mixing: target allocation, sampling accuracy and determinism."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from stationcast.llm.mixing import SourceMixture
from stationcast.operators import joins
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_columns_preserved,
    create_df,
    assign_ids,
    create_df_with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

SCHEMA = "doc_id long, text string, source string"


def create_docs_with_sizes(spark, sizes):
    """Create a documents DataFrame from a mapping of source to per-document word counts."""
    rows = [("w " * size, source) for source in sizes for size in sizes[source]]
    return create_df(
        spark, [(doc_id, *row) for doc_id, row in assign_ids(rows)], SCHEMA
    )


def targets(mixture):
    return dict(mixture.targets.select("source", "target").collect())


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Z, a, é and null have weights 1, 2, 3 and 1. Capping é at 30 pushes a over its cap of 330.
    mixture = SourceMixture(
        create_docs_with_sizes(spark, {"a": [110], None: [480], "é": [10], "Z": [400]}),
        (1, 2, 3),
    )
    assert targets(mixture) == pytest.approx({"Z": 320, "a": 330, "é": 30, None: 320})


def test_named_weights_with_budget_exceeding_source_caps(spark):
    docs = create_docs_with_sizes(
        spark, {"a": [10, 10], None: [30], "unnamed": [50], "blank": [0]}
    )
    mixture = SourceMixture(
        docs, {"a": 1, None: 1, "blank": 5, "absent": 9}, max_epochs=2, share=3.0
    )
    assert targets(mixture) == {"a": 40, None: 60, "unnamed": 0, "blank": 0}
    assert collect_sorted_tuples(mixture.ledger(), "doc_id", "copies") == [
        (0, 2),
        (1, 2),
        (2, 2),
        (3, 0),
        (4, 0),
    ]


def test_skewed_sources_are_sampled_near_target_regardless_of_partitioning(
    spark, monkeypatch
):
    docs = create_docs_with_sizes(
        spark, {"hot": [1, 2, 9] * 4_000, "mid": [3, 8] * 1_900, "rare": [5] * 2_000}
    )
    ledger = SourceMixture(docs, (1, 2, 3)).ledger()
    totals_df = ledger.groupBy("target").agg(
        F.sum(F.col("size") * F.col("copies")), F.max("copies")
    )
    assert all(
        abs(target - n_words) <= 5 and max_copies <= 3
        for target, n_words, max_copies in totals_df.collect()
    )

    monkeypatch.setattr(joins, "BROADCAST_CELLS", 0)
    assert collect_sorted_tuples(
        SourceMixture(docs.repartition(7), (1, 2, 3)).ledger()
    ) == collect_sorted_tuples(ledger)


def test_copy_counts_match_ledger_with_nulls_and_duplicate_rows(spark):
    rows = [
        (None, "a b", "x"),
        (1, "a b c", "x"),
        (1, "a b c", "x"),
        (2, None, "y"),
        (3, "", None),
    ]
    mixture = SourceMixture(
        create_df(spark, [*rows, (4, "w", "y"), (5, "w " * 50_000, "big")], SCHEMA),
        (1, 2, 3),
    )
    expected = Counter()
    for row in mixture.ledger().collect():
        expected[row.doc_id] += row.copies
    assert Counter(row.doc_id for row in mixture.documents().collect()) == expected
    assert +expected == {None: 3, 1: 6, 2: 3, 4: 3, 5: 1}


def test_preserves_extra_columns_and_handles_empty_input(spark):
    columns = "source", "size", "draw", "copies", "target"
    mixed_df = SourceMixture(
        create_df_with_conflicting_columns(spark, assign_ids(["a", "b c"]), *columns),
        [1],
    ).documents()
    assert mixed_df.count() == 2
    assert_columns_preserved(mixed_df, *columns)
    assert SourceMixture(create_df(spark, [], SCHEMA), [1]).documents().isEmpty()


def test_targets_with_many_capped_sources_match_water_filling_reference(spark):
    sizes = {f"s{i}": int(1.7**i) for i in range(14)}
    weights = {name: 1 + size % 4 for name, size in sizes.items()}
    mixture = SourceMixture(
        create_docs_with_sizes(spark, {name: [size] for name, size in sizes.items()}),
        weights,
    )
    assert targets(mixture) == pytest.approx(
        brute_force.compute_water_filling_targets(sizes, weights, max_epochs=3)
    )
