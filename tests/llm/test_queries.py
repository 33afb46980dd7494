"""Tests for the corpus queries on the standard tables."""

import os
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from stationcast.llm import queries, queries_sql
from stationcast.sources.tables import table_path
from tests.llm import brute_force
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def texts(data_dir):
    rows = pq.read_table(table_path(data_dir, "documents")).to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


def pair_rows_with_texts(result_df, texts):
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    return [(row, texts[row.doc_id]) for row in rows]


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    "name",
    [
        *(
            "quality_rules",
            "line_dedup",
            "exact_dedup",
            "substring_dedup",
            "near_dedup",
        ),
        *("source_divergence", "url_verdicts"),
    ],
)
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, data_dir), expected)


def test_personal_data_lists_pattern_spans_first_and_ignores_clean_texts(
    spark, data_dir, texts
):
    for row, text in pair_rows_with_texts(
        queries.personal_data(spark, data_dir), texts
    ):
        spans = brute_force.find_pattern_spans(text)
        serialized, counts = ",".join("%s:%d:%d" % span for span in spans), Counter(
            s[0] for s in spans
        )
        assert row[1:5] == tuple(
            counts[pii_type] for pii_type in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == brute_force.digest(serialized)
        assert row.spans.startswith(serialized) and bool(row.spans) == bool(spans)


def test_toxicity_scores_meet_min_f1_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = queries.toxicity_scores(spark, data_dir).toPandas()
    assert list(scored.held_out) == [
        assign_fold(doc_id, 4) == 2 for doc_id in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    holdout = scored[scored.held_out].merge(
        pq.read_table(table_path(data_dir, "labels")).to_pandas()
    )
    for y_pred in (holdout.predicted, holdout.flagged):
        assert (
            2 * (y_pred * holdout.toxic).sum() / (y_pred.sum() + holdout.toxic.sum())
            > 0.88
        )


def test_source_mix_meets_targets_within_half_a_document(spark, data_dir, texts):
    mix = queries.source_mix(spark, data_dir).toPandas()
    assert list(mix["size"]) == [
        len(brute_force.split_words(texts[doc_id])) for doc_id in mix.doc_id
    ]
    sources = mix.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    weights = np.resize([1, 2, 3], len(sources))
    assert list(sources.target) == pytest.approx(
        mix["size"].sum() * weights / weights.sum()
    )
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2 + 1).all()


def test_language_model_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir, texts
):
    scored = queries.language_model_scores(spark, data_dir).toPandas()
    assert list(scored.held_out) == [
        assign_fold(doc_id, 10) == 0 for doc_id in scored.doc_id
    ]
    assert list(scored.n_tokens) == [
        len(brute_force.split_words(texts[i])) + 1 for i in scored.doc_id
    ]
    assert set(scored.train_tokens) == {scored.n_tokens[~scored.held_out].sum()}
    assert (
        scored.score[scored.held_out].sum() > scored.base_score[scored.held_out].sum()
    )


def test_token_digests_match_reference_tokenizer(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    for row, text in pair_rows_with_texts(
        queries.bpe_round_trip(spark, data_dir), texts
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded_digest = brute_force.digest(
            tokenizer.decode(ids, skip_special_tokens=False)
        )
        assert row[1:] == (
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            decoded_digest,
        )
