"""Toxicity scoring with a convolutional network and per-language thresholds.

The network is trained on a bounded sample of the labelled documents, then sent to the executors,
which score each text in full. Thresholds are calibrated in Spark on all the labels provided, which
should be held out from the scoring network's training data: see ``fit_calibrated``.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.llm.batches import Words, to_list_array, map_texts
from stationcast.llm.columns import WHITESPACE, document_key, text_or_empty
from stationcast.llm.storage import prevent_broadcast, store
from stationcast.llm.text_network import BUCKETS, ROWS_PER_WORD, TextNetwork
from stationcast.operators.joins import Lookup

# Number of evenly spaced candidate thresholds.
THRESHOLD_STEPS = 200
# Words with a common prefix of this many bytes, such as inflections, share part of their embedding.
STEM_BYTES = 5
# Size limits for the labelled training sample.
MAX_EXAMPLES, MAX_BYTES = 12_000, 32 << 20


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_BYTES,
    seed: int = 42,
) -> TextNetwork:
    """Train a network to predict the ``toxic`` column of ``labels`` from text alone.

    Whole documents are sampled in a seeded random order, up to ``max_examples`` documents and
    ``max_bytes`` of text. Null labels and null ids are skipped, an id with conflicting labels
    counts as toxic, and duplicate rows count once. Without any labels, every text scores 0.5.
    """
    return _fit_network(
        _collect_sorted(_sample_examples(docs, labels, max_examples, max_bytes, seed)),
        seed,
    )


def fit_calibrated(
    docs: DataFrame,
    labels: DataFrame,
    default: float = 0.5,
    folds: int = 4,
    min_toxic: int = 20,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_BYTES,
    seed: int = 42,
) -> tuple[TextNetwork, DataFrame]:
    """Return the ``fit_classifier`` network and thresholds calibrated on held-out texts.

    A network is overconfident on its training texts, so their scores would bias the thresholds.
    The ids are therefore split into ``folds`` folds and one is held out. A second network is
    trained on the rest of the sample and scores the entire held-out fold, and only those scores are
    passed to ``calibrate``. Edge cases and empty inputs are handled as in those two functions.
    """
    if folds < 2:
        raise ValueError("Calibration needs at least two folds")
    is_holdout = in_calibration_fold(folds, seed)
    sample = _sample_examples(docs, labels, max_examples, max_bytes, seed)
    examples = _collect_sorted(sample.withColumn("is_aside", is_holdout))
    calibration_network = _fit_network(
        examples.filter(pc.invert(examples["is_aside"])), seed
    )
    holdout_scores = score(
        docs.select("doc_id", "lang", "text").where(is_holdout), calibration_network
    )
    thresholds = calibrate(holdout_scores, labels.where(is_holdout), default, min_toxic)
    return _fit_network(examples, seed), store(thresholds, "toxicity-thresholds")


def in_calibration_fold(folds: int = 4, seed: int = 42) -> Column:
    """Return whether ``doc_id`` is in the held-out fold, independently of the sampling order."""
    fold_hash = F.xxhash64(
        F.lit("calibration"), F.lit(seed), F.col("doc_id").cast("long")
    )
    return F.pmod(fold_hash, F.lit(folds)) == 0


def score(docs: DataFrame, network: TextNetwork) -> DataFrame:
    """Add a ``score`` column with the probability that each text is toxic, without a shuffle.

    Null and empty texts get the baseline score of a text with no informative words. Long texts are
    not truncated. Identical texts get the same score regardless of id. Other columns pass through,
    and empty input gives empty output.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        buckets = _buckets(texts)
        encoded_texts = np.split(
            buckets.values.to_numpy(), buckets.offsets.to_numpy()[1:-1]
        )
        return pa.array(network.predict(encoded_texts))

    return docs.withColumn("score", map_texts(predict_batch, "double", "text"))


def calibrate(
    scored: DataFrame, labels: DataFrame, default: float = 0.5, min_toxic: int = 20
) -> DataFrame:
    """Return the ``threshold`` that maximises F1 on the labelled rows of each ``lang``.

    Ties go to the threshold nearest ``default``. Null is treated as its own language, and languages
    with fewer than ``min_toxic`` toxic rows are omitted. Duplicate rows all count, and other
    columns are not read. The result is empty if either input is empty.
    """
    score_bin = F.floor(F.col("score") * THRESHOLD_STEPS).alias("step")
    histogram = (
        scored.select("doc_id", "lang", score_bin)
        .join(prevent_broadcast(_label_per_id(labels)), "doc_id")
        .groupBy("lang", "step")
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    )
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(F.desc("step"))
    n_toxic = F.sum("toxic").over(lang_window)
    f1 = 2 * F.sum("toxic").over(desc_window) / (F.sum("n").over(desc_window) + n_toxic)
    # Every threshold down to the next non-empty bin flags the same rows.
    min_threshold = (F.lead("step", default=-1).over(desc_window) + 1) / THRESHOLD_STEPS
    threshold = F.greatest(
        min_threshold, F.least(F.col("step") / THRESHOLD_STEPS, F.lit(default))
    )
    ranking_key = F.struct("f1", -F.abs(F.col("threshold") - default), "threshold")
    return (
        histogram.withColumns({"n_toxic": n_toxic, "f1": f1, "threshold": threshold})
        .where(F.col("n_toxic") >= min_toxic)
        .groupBy("lang")
        .agg(
            F.max_by("threshold", ranking_key).alias("threshold"),
            F.max("f1").alias("f1"),
        )
    )


def flag(scored: DataFrame, thresholds: DataFrame, default: float = 0.5) -> DataFrame:
    """Add the per-language ``threshold``, falling back to ``default``, and a ``flagged`` column.

    All rows are preserved, including duplicates. Existing ``threshold`` and ``flagged`` columns are
    replaced, and other columns pass through. Either input may be empty.
    """
    threshold_lookup = Lookup(
        thresholds.select(_language_key(), "threshold"), ["language"]
    )
    rows = scored.drop("threshold", "flagged").select(
        F.struct("*").alias("row"), _language_key()
    )
    threshold = F.coalesce("threshold", F.lit(default))
    flagged = (F.col("row.score") >= threshold).alias("flagged")
    return threshold_lookup.attach(rows, "left").select(
        "row.*", threshold.alias("threshold"), flagged
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int, seed: int
) -> DataFrame:
    """Draw a bounded training sample, with each text encoded as its words' hash ``buckets``."""
    order = F.xxhash64(F.lit(seed), "doc_id").alias("order")
    sampled_labels = _label_per_id(labels).orderBy(order).limit(max_examples)
    n_bytes = F.octet_length(text_or_empty()).alias("n")
    doc_sizes = docs.select("doc_id", document_key().alias("doc"), n_bytes)
    sample = (
        doc_sizes.join(F.broadcast(sampled_labels), "doc_id")
        .distinct()
        .where(F.col("n") <= max_bytes)
    )
    sample = sample.orderBy(order, "doc").limit(max_examples).toArrow()
    sample = sample.filter(sample["n"].to_numpy().cumsum() <= max_bytes)

    sample_df = docs.sparkSession.createDataFrame(sample.select(["doc", "toxic"]))
    buckets = map_texts(_buckets, "array<int>", "text").alias("buckets")
    return (
        docs.select(document_key().alias("doc"), "text")
        .join(F.broadcast(sample_df), "doc")
        .dropDuplicates(["doc"])
        .select(F.col("doc.id").alias("doc_id"), "doc.tag", "toxic", buckets)
    )


def _collect_sorted(examples: DataFrame) -> pa.Table:
    return examples.toArrow().sort_by([("doc_id", "ascending"), ("tag", "ascending")])


def _fit_network(examples: pa.Table, seed: int) -> TextNetwork:
    texts = [buckets.values.to_numpy() for buckets in examples["buckets"]]
    return TextNetwork(seed).fit(texts, examples["toxic"].to_numpy())


def _language_key() -> Column:
    return F.xxhash64("lang", F.isnull("lang")).alias("language")


def _label_per_id(labels: DataFrame) -> DataFrame:
    valid_labels = labels.dropna(subset=["doc_id", "toxic"])
    return valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )


def _buckets(texts: pa.Array) -> pa.ListArray:
    """Hash each word and its stem to embedding row indices, ignoring case and punctuation."""
    words = Words.of(pc.utf8_lower(texts), WHITESPACE + string.punctuation)
    hashes = np.column_stack([words.hashes, words.stem_hashes(STEM_BYTES)]).ravel()
    return to_list_array(
        (hashes % (BUCKETS - 1) + 1).astype(np.int32), ROWS_PER_WORD * words.counts
    )
