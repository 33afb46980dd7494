"""Tests for the toxicity classifier. The "toxic" words are made-up nonsense words."""

import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationcast.llm import toxicity
from stationcast.llm.text_network import TextNetwork
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_df,
    assign_ids,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["Blarg!", "snarfle", "(grumpkin)"]


def text_of(i):
    insult = INSULTS[i % 3] if i % 5 == 0 else ""
    return f"{generate_text(i, 5 + i % 40)} {insult} {generate_text(-i, 10)}"


def scores(spark, network, texts):
    scored_df = toxicity.score(create_df(spark, assign_ids(texts)), network)
    return np.array(
        [score for _, score in collect_sorted_tuples(scored_df, "doc_id", "score")]
    )


@pytest.fixture(scope="module")
def training(spark):
    rows = [(i, text_of(i)) for i in range(300)]
    docs_df = create_df(
        spark, [*rows, rows[0], (None, "no id"), (300, None), (301, "no label")]
    )
    labels = [(i, int(i % 5 == 0)) for i in range(300)]
    return docs_df, create_df(
        spark,
        [*labels, (0, 0), (None, 1), (300, 0), (301, None), (999, 1)],
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def network(training):
    return toxicity.fit_classifier(*training)


def test_classifies_held_out_texts(spark, network):
    held_out_scores = scores(spark, network, map(text_of, range(1000, 1200)))
    assert list(held_out_scores >= 0.3) == [i % 5 == 0 for i in range(1000, 1200)]


def test_edge_cases_are_non_toxic_and_long_texts_are_not_truncated(spark, network):
    long_text = generate_text(1, 100_000)
    *clean_scores, toxic_score = scores(
        spark, network, [*EDGE_CASE_TEXTS, long_text, f"{long_text} BLARG"]
    )
    assert 0 < min(clean_scores) and max(clean_scores) < 0.3 < toxic_score <= 1
    assert clean_scores[0] == clean_scores[1]


def test_training_sample_is_bounded_and_independent_of_partitioning(
    training, monkeypatch
):
    docs_df, labels_df = training
    monkeypatch.setattr(
        TextNetwork, "fit", lambda _, texts, labels: [len(t) for t in texts]
    )
    row_capped = toxicity.fit_classifier(docs_df, labels_df, max_examples=40)
    byte_capped = toxicity.fit_classifier(
        docs_df.repartition(5), labels_df, max_examples=40, max_bytes=1000
    )
    assert (
        35 < len(row_capped) <= 40
        and 0 < len(byte_capped) < 15
        and set(byte_capped) <= set(row_capped)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = TextNetwork(0)
    network.embeddings = rng.normal(size=(20, 4))
    network.filters, network.biases = network.filters.astype(
        float
    ), network.biases.astype(float)
    texts = [rng.integers(1, 20, 2 * n) for n in (1, 4, 9)]
    labels = np.array([0, 1, 0])

    def estimate_gradient(weights, index):
        losses = []
        for step in (1e-6, -1e-6):
            weights[index] += step
            losses.append(-np.log(abs(1 - labels - network.predict(texts))).mean())
            weights[index] -= step
        return pytest.approx((losses[0] - losses[1]) / 2e-6, rel=1e-3, abs=1e-7)

    d_filters, d_biases, d_weights, d_intercept, windows, d_embeddings = (
        network.gradients(texts, labels)
    )
    assert d_filters[9, 17] == estimate_gradient(network.filters, (9, 17))
    assert d_biases[2] == estimate_gradient(network.biases, 2)
    assert d_weights[5] == estimate_gradient(network.weights, 5)
    assert d_intercept[0] == estimate_gradient(network.intercept, 0)
    assert d_embeddings[windows == texts[0][0]].sum(axis=0)[1] == estimate_gradient(
        network.embeddings, (texts[0][0], 1)
    )


def test_calibrates_separating_threshold_per_language(spark):
    lang_scores = [("en", 0.2, 0.9), ("de", 0.05, 0.25), (None, 0.7, 0.8)]
    rows = [
        (lang, score, toxic)
        for lang, *class_scores in lang_scores
        for toxic, score in enumerate(class_scores)
    ] * 3
    rows = assign_ids([*rows, ("rare", 0.4, 1)])
    scored_df = create_df(
        spark,
        [(i, *row[:2]) for i, row in rows],
        "doc_id long, lang string, score double",
    )
    labels_df = create_df(spark, [(i, row[2]) for i, row in rows], LABELS_SCHEMA)
    thresholds_df = toxicity.calibrate(scored_df, labels_df, min_toxic=3)
    assert collect_sorted_tuples(thresholds_df) == [
        (None, 0.705, 1),
        ("de", 0.25, 1),
        ("en", 0.5, 1),
    ]
    flagged = collect_sorted_tuples(
        toxicity.flag(scored_df, thresholds_df), "doc_id", "flagged"
    )
    assert [flag for _, flag in flagged] == [False, True] * 9 + [False]


def test_preserves_extra_columns_and_empty_input_leaves_model_untrained(spark):
    untrained = toxicity.fit_classifier(
        create_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    scored_df = toxicity.score(
        create_df_with_conflicting_columns(spark, [(1, "text")], "score"), untrained
    )
    assert collect_sorted_tuples(scored_df, "score") == [(0.5,)]
    assert_columns_preserved(scored_df)
    assert toxicity.score(create_df(spark, []), untrained).isEmpty()


def test_network_matches_reference_convolution_with_max_pooling():
    rng = np.random.default_rng(0)
    network = TextNetwork(seed=1)
    network.embeddings[1:50] = rng.normal(size=(49, 4))
    network.weights = rng.normal(size=12) / 4
    texts = [rng.integers(1, 50, size=2 * n_words) for n_words in (0, 1, 2, 40)]

    def predict_reference(text):
        words = np.pad(network.embeddings[text].reshape(-1, 8), [(2, 2), (0, 0)])
        pooled = [
            max(
                words[i : i + width].ravel() @ kernel[: 8 * width]
                for i in range(len(words) - 2)
            )
            for width, kernel in zip(np.repeat([1, 2, 3], 4), network.filters)
        ]
        return 1 / (
            1 + np.exp(-np.maximum(pooled + network.biases, 0) @ network.weights)
        )

    assert network.predict(texts) == pytest.approx(
        [*map(predict_reference, texts)], abs=1e-6
    )


def test_calibration_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    rows = [
        (1, None, 0.875, "x", "x"),
        (1, None, 0.875, "x", "x"),
        (2, None, 0.75, "x", "x"),
    ]
    schema = "doc_id long, lang string, score double, threshold string, language string"
    scored_df = create_df(spark, rows, schema)
    labels_df = create_df(spark, [(1, 1), (1, 0), (2, 0)], LABELS_SCHEMA)
    flagged_df = toxicity.flag(
        scored_df, toxicity.calibrate(scored_df, labels_df, min_toxic=2)
    )
    assert collect_sorted_tuples(flagged_df, "doc_id", "language", "flagged") == [
        (doc_id, "x", doc_id == 1) for doc_id in (1, 1, 2)
    ]
    empty_df = create_df(spark, [], schema)
    assert toxicity.flag(empty_df, toxicity.calibrate(empty_df, labels_df)).isEmpty()


def test_thresholds_are_calibrated_on_held_out_fold(training, network):
    docs_df = training[0].withColumn("lang", F.lit("en"))
    labels_df = training[1]
    model, thresholds_df = toxicity.fit_calibrated(
        docs_df, labels_df, default=1.0, min_toxic=5
    )
    assert np.array_equal(model.embeddings, network.embeddings)

    is_held_out = toxicity.in_calibration_fold()
    fold_model = toxicity.fit_classifier(docs_df, labels_df.where(~is_held_out))
    expected_df = toxicity.calibrate(
        toxicity.score(docs_df, fold_model), labels_df.where(is_held_out), 1.0, 5
    )
    assert (
        collect_sorted_tuples(thresholds_df) == collect_sorted_tuples(expected_df) != []
    )


def test_calibration_returns_no_thresholds_for_empty_input(spark):
    docs_df = create_df(spark, []).withColumn("lang", F.lit("en"))
    labels_df = create_df(spark, [], LABELS_SCHEMA)
    assert toxicity.fit_calibrated(docs_df, labels_df)[1].isEmpty()
    with pytest.raises(ValueError, match="two folds"):
        toxicity.fit_calibrated(docs_df, labels_df, folds=1)


def test_network_serializes_only_trained_embedding_rows(network):
    serialized = pickle.dumps(network)
    assert len(serialized) < network.embeddings.nbytes / 20
    assert np.array_equal(pickle.loads(serialized).embeddings, network.embeddings)
