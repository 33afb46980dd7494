"""Tests for near-duplicate detection and connected components against brute-force references."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stationcast.llm import near_dedup
from stationcast.llm.components import connected_components
from stationcast.llm.minhash import MinHash
from stationcast.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from stationcast.llm.outlines import outline, find_candidate_pairs
from stationcast.llm.salting import salt
from stationcast.llm.storage import ScratchDir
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

BASE_TEXT = generate_text(0, 200)


def make_sequential_text(start, end):
    return " ".join(f"n{i}" for i in range(start, end))


def test_groups_match_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_SHINGLES", 3_000)
    template = generate_text(1, 100)
    excluded_original = generate_text(2, 150)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("a b", "A\tB", "a b c", "b a"),
        # Near duplicates of two originals, only the first of which is in the corpus.
        *(replace_random_words(BASE_TEXT, seed, seed % 7) for seed in range(80)),
        *(
            replace_random_words(excluded_original, seed, 1 + seed % 2)
            for seed in range(100, 180)
        ),
        *(f"{template} {generate_text(seed, seed % 40)}" for seed in range(200, 320)),
        # A transitive chain with dissimilar endpoints, and pairs at and just below the threshold.
        *(make_sequential_text(shift, shift + 200) for shift in range(0, 150, 10)),
        *(
            make_sequential_text(1000, 1104),
            make_sequential_text(1000, 1089),
            make_sequential_text(2000, 2104),
            make_sequential_text(2000, 2088),
        ),
        *(
            generate_text(3, 30_000),
            replace_random_words(generate_text(3, 30_000), 3, 100),
        ),
    ]
    random.Random(0).shuffle(texts)
    rows = assign_ids(texts)
    groups = brute_force.near_duplicate_groups(rows, 85)
    expected = [
        (i, len(brute_force.shingles(text)), groups[i], groups[i] == i)
        for i, text in rows
    ]
    assert (
        collect_sorted_tuples(
            find_near_duplicates(create_df(spark, rows), 85).drop("doc")
        )
        == expected
    )


def fill_template(seed, n_slots):
    rng = random.Random(seed)
    slots = (
        f"{make_sequential_text(14 * i, 14 * i + 14)} s{i}{rng.choice('ab')}"
        for i in range(n_slots)
    )
    return " ".join(slots)


@pytest.mark.parametrize("pairs_per_seat", [0, near_dedup.PAIRS_PER_SEAT])
def test_templated_document_groups_match_all_pairs_comparison(
    spark, monkeypatch, pairs_per_seat
):
    original_screened = near_dedup._screened
    tile_rows = []

    def spy_screened(*args):
        tiles_df = original_screened(*args)
        tile_rows.extend(tiles_df.collect())
        return tiles_df

    monkeypatch.setattr(near_dedup, "_screened", spy_screened)
    monkeypatch.setattr(near_dedup, "TILE_SHINGLES", 2_000)
    monkeypatch.setattr(near_dedup, "PAIRS_PER_SEAT", pairs_per_seat)
    rows = assign_ids(fill_template(seed, 24) for seed in range(150))
    groups = brute_force.near_duplicate_groups(rows, 85)
    assert 20 < len(set(groups.values())) < 140
    result_df = find_near_duplicates(create_df(spark, rows), 85)
    assert collect_sorted_tuples(result_df, "doc_id", "component_id") == sorted(
        groups.items()
    )
    assert (0 < len(tile_rows) < 20 * len(rows)) == bool(pairs_per_seat)


@pytest.mark.parametrize("percent", [50, 85, 100])
def test_candidate_pairs_have_no_false_negatives_and_limited_false_positives(percent):
    rng = np.random.default_rng(percent)
    hash_pool = rng.integers(0, 2**64, 700, np.uint64)
    shingle_arrays = [
        hash_pool[rng.integers(n // 3 + 1) :][:n] for n in rng.integers(1, 500, 120)
    ] * 2
    sizes = np.array([*map(len, shingle_arrays)])
    is_left = np.arange(240) < 120
    blocks = find_candidate_pairs(
        [*map(outline, shingle_arrays)], sizes, is_left, percent
    )
    candidate_pairs = {pair for block in blocks for pair in zip(*block.tolist())}
    shingle_sets = [set(hashes.tolist()) for hashes in shingle_arrays]
    similar_pairs = {
        (i, j)
        for i in range(120)
        for j in range(120, 240)
        if 100 * len(shingle_sets[i] & shingle_sets[j])
        >= percent * len(shingle_sets[i] | shingle_sets[j])
    }
    assert similar_pairs <= candidate_pairs and len(candidate_pairs) < 2 * len(
        similar_pairs
    )


@pytest.mark.parametrize("n_partitions", [2, 20])
def test_star_tile_count_scales_with_partitions_only_for_large_groups(
    spark, n_partitions
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", n_partitions)
    members_df = session.range(5_010).select(
        F.struct("id", F.col("id").alias("tag")).alias("doc"),
        F.when(F.col("id") < 10, 0).otherwise(10).cast("long").alias("pivot"),
        F.lit(1_000).alias("size"),
        salt("id"),
    )
    tile_rows = near_dedup._build_star_tiles(members_df).collect()
    pivot_by_tile = {row.tile: row.doc.id for row in tile_rows if row.is_left}
    member_pivot_pairs = sorted(
        (row.doc.id, pivot_by_tile[row.tile]) for row in tile_rows if not row.is_left
    )
    assert member_pivot_pairs == [
        (i, 0 if i < 10 else 10) for i in range(5_010) if i not in (0, 10)
    ]
    assert Counter(pivot_by_tile.values()) == {
        0: 1,
        10: n_partitions * near_dedup.TILES_PER_PARTITION,
    }


def test_non_null_ids_are_preferred_and_identical_rows_get_same_result(spark):
    rows = [
        (None, replace_random_words(BASE_TEXT, 1, 1)),
        (7, BASE_TEXT),
        (7, BASE_TEXT),
        (7, "other"),
        (None, "alone"),
    ]
    result_df = find_near_duplicates(create_df(spark, [*rows, (8, None), (9, "")]))
    assert collect_sorted_tuples(result_df, "doc_id", "component_id", "kept") == [
        (None, None, True),
        (None, 7, False),
        *[(7, 7, True)] * 3,
        (8, 8, True),
        (9, 9, True),
    ]


def test_keeps_one_row_per_group_and_preserves_extra_columns(spark):
    rows = [
        (1, BASE_TEXT),
        (1, BASE_TEXT),
        (1, replace_random_words(BASE_TEXT, 1, 1)),
        (2, replace_random_words(BASE_TEXT, 2, 1)),
        (3, "other"),
    ]
    deduped_df = drop_near_duplicates(
        create_df_with_conflicting_columns(spark, rows, "kept", "size", "component")
    )
    assert collect_sorted_tuples(deduped_df, "doc_id") == [(1,), (3,)]
    assert_columns_preserved(deduped_df, "kept", "size", "component")


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(create_df(spark, [])).isEmpty()


def test_minhash_agreement_estimates_jaccard_similarity():
    pairs = [
        (make_sequential_text(i, i + 104), make_sequential_text(i + 25, i + 129))
        for i in range(0, 40_000, 200)
    ]
    sketches = MinHash(85, 5, 42).sketch(
        pa.array([text for pair in pairs for text in pair])
    )
    signatures = np.array(
        [list(signature) for signature in sketches.field("signature").to_pylist()]
    )
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.6, abs=0.015)
    assert agreement.std() == pytest.approx(np.sqrt(0.6 * 0.4 / 120), rel=0.2)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(100, 600)),
        (5, 5),
        (900, 100),
    ]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    roots = brute_force.components({node for edge in edges for node in edge}, edges)
    with ScratchDir(spark, "test") as scratch:
        actual = collect_sorted_tuples(
            connected_components(create_df(spark, edges, "a long, b long"), scratch)
        )
    assert actual == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
