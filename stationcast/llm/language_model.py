"""Interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) and perplexity scoring.

Tokens are the words of a text, ASCII-lowercased, plus one end token. Spark counts the vocabulary,
then the n-grams from the highest order down: the task that aggregates a shard of n-grams writes it
as sorted hash arrays and emits the contributions of its n-grams to their suffixes and contexts.
Every shuffle is keyed by the hash of a full, pre-aggregated n-gram, so frequent words and phrases
do not cause skew. The model is not pruned.

Workers memory-map a whole table if its measured size allows, and otherwise only the subset that
their texts need. Counts and scores are identical in both cases.
"""

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm import records
from stationcast.llm.batches import Batches, Words, map_texts, mix64, slice_batches
from stationcast.llm.columns import document_key, with_document_key
from stationcast.llm.excerpts import (
    GroupLookupTables,
    TextGroups,
    split_by_group,
    slices_by_group,
    total_text_bytes,
)
from stationcast.llm.hash_arrays import HashArrays
from stationcast.llm.records import BLOCK_SCHEMA, Records, ShuffleRoute
from stationcast.llm.storage import (
    ScratchDir,
    releasing_shuffles,
    prevent_broadcast,
    store,
)
from stationcast.workspace import new_scratch_path

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Target bytes of input text per n-gram shard and per vocabulary shard.
SHARD_BYTES = 8 << 20
VOCABULARY_SHARD_BYTES = 48 << 20

# Below the highest order, each n-gram stores its continuation count and four context statistics:
# the sum of its successors' counts, and the number of successors with a count of 1, 2 and 3+.
N_STATISTICS = 5
SCORES = ("n_tokens", "n_known", "base_score", "score", "perplexity")

_END = np.uint64(1)
_UNKNOWN = np.uint64(2**64 - 1)

CountTable = HashArrays | GroupLookupTables


@dataclass(frozen=True)
class LanguageModel:
    """A trained model's count tables (lowest order first), discounts and corpus statistics."""

    vocabulary: HashArrays
    grams: tuple[HashArrays, ...]
    discounts: tuple[tuple[float, float, float], ...]
    empty_context: tuple[int, int, int, int]
    n_tokens: int
    n_types: int

    def log_probabilities(
        self, ids: np.ndarray, codes: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each token ``ids[codes]`` at its position in a text."""
        uniform = np.full(len(ids), 1 / (self.n_types + 1))
        stats = self.grams[0].lookup(_lookup_keys(ids, codes, positions, 1))
        empty_context = np.array([self.empty_context])
        probability = _interpolate(
            stats[:-1, 0], empty_context, self.discounts[0], uniform
        )[codes]
        context_idx = np.where(positions > 0, np.roll(codes, 1), -1)
        for order, (table, discounts) in enumerate(
            zip(self.grams[1:], self.discounts[1:]), 2
        ):
            context = stats.take(context_idx, axis=0)[:, 1:]
            stats = table.lookup(_lookup_keys(ids, codes, positions, order))
            probability = _interpolate(stats[:-1, 0], context, discounts, probability)
            context_idx = np.where(positions > 0, np.arange(len(positions)), 0) - 1
        return np.log10(probability)


def train(docs: DataFrame, order: int = 3) -> LanguageModel:
    """Train a model on all texts in ``docs`` and write its tables to the shared scratch directory.

    Only ``text`` is read. A null or empty text contributes one end token, and duplicate rows are
    all counted. Empty input yields a model with an empty vocabulary that assigns probability 1 to
    every text. Long texts are not split, so a task's memory use grows with its longest text.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select("text")
    model_dir = new_scratch_path(spark, "language-model")
    n_bytes = total_text_bytes(texts)
    # Executors fetch all files into one directory, so file names must be unique across models.
    prefix = f"{model_dir}/{os.path.basename(model_dir)}"

    # Frequent words get small ids, which makes blocks of n-grams compress well.
    n_shards = math.ceil(n_bytes / VOCABULARY_SHARD_BYTES)
    vocabulary = HashArrays(f"{prefix}-words", n_shards, width=1, is_numbered=True)
    blocks = texts.mapInArrow(
        partial(_count_words, ShuffleRoute.to(n_shards)), BLOCK_SCHEMA
    )
    with releasing_shuffles(spark):
        _store_ngram_order(blocks, vocabulary, 1).count()
    vocabulary = vocabulary.published(spark.sparkContext)

    n_shards = math.ceil(n_bytes / SHARD_BYTES)
    tables = [
        HashArrays(
            f"{prefix}-{n}grams",
            n_shards if n > 1 else math.ceil(n_shards / 3),
            N_STATISTICS if n < order else 1,
        )
        for n in range(1, order + 1)
    ]
    with ScratchDir(spark, "excerpts") as scratch, releasing_shuffles(spark):
        groups = TextGroups.reading(texts, scratch, vocabulary)
        vocab_lookup = groups.reach(vocabulary, _word_keys, scratch)
        route = ShuffleRoute.to(tables[-1].n_shards)
        blocks = groups.texts.mapInArrow(
            partial(_count_ngrams, vocab_lookup, order, route), BLOCK_SCHEMA
        )
        for n in range(order, 0, -1):
            blocks = _store_ngram_order(
                blocks, tables[n - 1], n, tables[n - 2] if n > 1 else None
            )
        blocks.count()
    for n in range(order):
        tables[n] = tables[n].published(spark.sparkContext, vocabulary, *tables[:n])

    vocab_stats, *ngram_stats = _counts_of_counts(spark, [vocabulary, *tables])
    total, n1, n2, *higher_counts = ngram_stats[0]
    return LanguageModel(
        vocabulary,
        tuple(tables),
        tuple(estimate_discounts(*stats[1:5]) for stats in ngram_stats),
        (total, n1, n2, sum(higher_counts)),
        n_tokens=vocab_stats[0],
        n_types=sum(vocab_stats[1:]),
    )


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add language model scores to every row. No shuffle is needed if all tables are shared.

    ``score`` is the log10 probability of the whole text, ``perplexity`` is derived from it, and
    ``base_score`` is the log10 probability under a smoothed unigram model. ``n_known`` is how many
    of the ``n_tokens`` were seen in training. A null or empty text is one end token. Rows are
    scored independently, so ids may be null or duplicated, and empty input yields empty output.
    Other columns pass through, and long texts are not truncated. Per-group lookup tables and the
    intermediate copy of the texts are temporary; only the scores remain on disk.
    """
    spark = docs.sparkSession
    tables = (model.vocabulary, *model.grams)
    with ScratchDir(spark, "text-groups") as scratch:
        if all(table.is_shared for table in tables):
            return _score_groups(
                TextGroups.reading(docs.drop(*SCORES), scratch), model, scratch
            )
        texts = docs.select(document_key().alias("doc"), "text")
        score_dfs = []
        for group_batch in TextGroups.reading(texts, scratch, *tables).waves():
            with ScratchDir(spark, "excerpts") as lookup_dir:
                score_dfs.append(
                    store(
                        _score_groups(group_batch, model, lookup_dir).drop("text"),
                        "scores",
                    )
                )
    scores = reduce(DataFrame.union, score_dfs).dropDuplicates(["doc"])
    return (
        with_document_key(docs, *SCORES)
        .join(prevent_broadcast(scores), "doc")
        .select("row.*", *SCORES)
    )


def _score_groups(
    groups: TextGroups, model: LanguageModel, scratch: ScratchDir
) -> DataFrame:
    schema = "n_tokens long, n_known long, base_score double, score double, perplexity double"
    vocabulary = groups.reach(model.vocabulary, _word_keys, scratch)
    ngram_tables = [
        groups.reach(table, partial(_ngram_keys, vocabulary, order), scratch)
        for order, table in enumerate(model.grams, 1)
    ]

    def score_group(group: int, texts: pa.Array) -> pa.StructArray:
        group_vocab, *group_ngrams = (
            table.for_group(group) for table in (vocabulary, *ngram_tables)
        )
        return _score_slice(
            replace(model, vocabulary=group_vocab, grams=tuple(group_ngrams)), texts
        )

    def score_batch(*columns: pa.Array) -> pa.StructArray:
        return pa.concat_arrays([score_group(*run) for run in split_by_group(*columns)])

    scores = map_texts(score_batch, schema, "row.text", "group").alias("scores")
    return groups.rows.select("row", scores).select("row.*", "scores.*")


def estimate_discounts(
    n1: int, n2: int, n3: int, n4: int
) -> tuple[float, float, float]:
    """Estimate the discounts from the number of n-grams with counts of 1, 2, 3 and 4."""
    if min(n1, n2, n3, n4) == 0:
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _interpolate(
    counts: np.ndarray,
    contexts: np.ndarray,
    discounts: tuple[float, ...],
    lower_probs: np.ndarray,
) -> np.ndarray:
    """Interpolate discounted counts with ``lower_probs``. Unseen contexts back off entirely."""
    discounted = counts - np.array([0, *discounts]).take(counts, mode="clip")
    backoff_mass = sum(
        contexts[:, k] * discount for k, discount in enumerate(discounts, 1)
    )
    is_unseen = contexts[:, 0] == 0
    return (discounted + (backoff_mass + is_unseen) * lower_probs) / (
        contexts[:, 0] + is_unseen
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, and each token's dictionary code and position in text."""
    words = Words.of(pc.ascii_lower(texts))
    ends = words.counts.cumsum()
    encoded = pa.array(np.insert(words.hashes, ends, _END)).dictionary_encode()
    positions = np.insert(words.places, ends, words.counts)
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), positions


def _build_ngrams(ids: np.ndarray, positions: np.ndarray, order: int) -> Records:
    """Return the n-gram ending at each token, padding the start of each text with id 0."""
    return [np.roll(ids, lag) * (positions >= lag) for lag in reversed(range(order))]


def _hash_ngram(ngram: Records) -> np.ndarray:
    return reduce(
        lambda hashes, ids: mix64(hashes + ids), ngram, np.uint64(0x9E3779B97F4A7C15)
    )


def _lookup_keys(
    ids: np.ndarray, codes: np.ndarray, positions: np.ndarray, order: int
) -> np.ndarray:
    """Hash each distinct word (order 1) or token n-gram, then append the start-of-text context."""
    ngrams = [ids] if order == 1 else _build_ngrams(ids[codes], positions, order)
    return np.append(_hash_ngram(ngrams), _hash_ngram(np.zeros((order, 1), np.uint64)))


def _counts_and_ids(
    vocabulary: HashArrays, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts, ids = vocabulary.lookup(_hash_ngram([hashes])).T
    return counts, np.where(counts > 0, ids.astype(np.uint64), _UNKNOWN)


def _word_keys(group: int, texts: pa.Array) -> np.ndarray:
    return _hash_ngram([_tokenize(texts)[0]])


def _ngram_keys(
    vocabulary: CountTable, order: int, group: int, texts: pa.Array
) -> np.ndarray:
    hashes, codes, positions = _tokenize(texts)
    return _lookup_keys(
        _counts_and_ids(vocabulary.for_group(group), hashes)[1], codes, positions, order
    )


def _sum_by_ngram(rows: Records, order: int) -> Records:
    return records.sum_by(_hash_ngram(rows[:order]), rows[:order], rows[order:])


def _route_ngrams(rows: Records, order: int, route: ShuffleRoute) -> pa.RecordBatch:
    rows = _sum_by_ngram(rows, order)
    return route.send(rows, records.shard_of(_hash_ngram(rows[:order]), route.n_shards))


def _count_words(route: ShuffleRoute, batches: Batches) -> Batches:
    tokens = (_tokenize(batch["text"]) for batch in slice_batches(batches))
    word_counts = (
        [hashes, np.bincount(codes).astype(np.uint64)] for hashes, codes, _ in tokens
    )
    return (
        _route_ngrams(rows, 1, route) for rows in records.coalesce_parts(word_counts)
    )


def _count_ngrams(
    vocabulary: CountTable, order: int, route: ShuffleRoute, batches: Batches
) -> Batches:
    def iter_ngrams() -> Iterator[Records]:
        for group, texts in slices_by_group(batches):
            hashes, codes, positions = _tokenize(texts)
            ids = records.narrow(
                _counts_and_ids(vocabulary.for_group(group), hashes)[1]
            )[codes]
            yield [*_build_ngrams(ids, positions, order), np.ones(len(ids), np.uint8)]

    return (
        _route_ngrams(rows, order, route)
        for rows in records.coalesce_parts(iter_ngrams())
    )


def _store_ngram_order(
    blocks: DataFrame,
    table: HashArrays,
    order: int,
    lower_table: HashArrays | None = None,
) -> DataFrame:
    """Aggregate and write the n-grams of one order, and return the blocks for ``lower_table``."""
    lower_route = lower_table and ShuffleRoute.to(lower_table.n_shards)

    def store_shard(batches: Batches) -> Batches:
        rows = [np.zeros(0, np.uint8)] * (order + table.width)
        for part in records.unpack_batches(batches):
            rows = _sum_by_ngram(records.concatenate([rows, part]), order)
        table.write_shard(
            TaskContext.get().partitionId(), _hash_ngram(rows[:order]), rows[order:]
        )
        if lower_route:
            # Skip start-of-text contexts: they have a zero count and are not n-grams themselves.
            *ngram, count = (column[rows[order] > 0] for column in rows[: order + 1])
            zeros = np.zeros(len(count), np.uint8)
            ones = np.ones(len(count), np.uint8)
            count_flags = [
                (np.minimum(count, 3) == k).view(np.uint8) for k in (1, 2, 3)
            ]
            yield _route_ngrams(
                [*ngram[1:], ones, zeros, zeros, zeros, zeros], order - 1, lower_route
            )
            yield _route_ngrams(
                [*ngram[:-1], zeros, count, *count_flags], order - 1, lower_route
            )

    return (
        ShuffleRoute.to(table.n_shards)
        .deliver(blocks)
        .mapInArrow(store_shard, BLOCK_SCHEMA)
    )


def _counts_of_counts(spark: SparkSession, tables: list[HashArrays]) -> list[list[int]]:
    """Return each table's total count and its number of keys with a count of 1, 2, 3, 4 and 5+."""

    def sum_shards(batches: Batches) -> Batches:
        sums = np.zeros((len(tables), 6), np.int64)
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for table, table_sums in zip(tables, sums):
                if shard < table.n_shards:
                    rows, n_keys = table.census(shard)
                    table_sums[0] += rows[:, 0] @ n_keys
                    np.add.at(
                        table_sums, np.minimum(rows[:, 0], 5), n_keys * (rows[:, 0] > 0)
                    )
        yield pa.record_batch({"cell": np.arange(sums.size), "n": sums.ravel()})

    shards = spark.range(max(table.n_shards for table in tables))
    totals = (
        shards.mapInArrow(sum_shards, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n"))
        .collect()
    )
    return np.reshape([n for _, n in sorted(totals)], (len(tables), 6)).tolist()


def _score_slice(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    hashes, codes, positions = _tokenize(texts)
    counts, ids = _counts_and_ids(model.vocabulary, hashes)
    smoothed_total = model.n_tokens + BASE_SMOOTHING * (model.n_types + 1)
    per_token = (
        np.ones(len(codes), np.int64),
        (counts > 0).astype(np.int64)[codes],
        np.log10((counts + BASE_SMOOTHING) / smoothed_total)[codes],
        model.log_probabilities(ids, codes, positions),
    )
    sums = [
        np.add.reduceat(values, np.flatnonzero(positions == 0)) for values in per_token
    ]
    return pa.StructArray.from_arrays([*sums, 10 ** (-sums[-1] / sums[0])], SCORES)
