"""Cross-document substring deduplication using one FM-index per shard.

Querying every shard with every document would take quadratic time, so text is partitioned by
content. The anchor (minimizer) of a window is the smallest hash among its short word n-grams, and
consecutive windows with the same anchor form a passage. Identical windows have the same anchor and
land in the same shard. Passages whose anchor occurs in only one document cannot match and are
dropped. Each shard indexes its distinct passages, queries the index for the documents that contain
them, and reports matches at least one window long.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.llm.batches import (
    Batches,
    SpanHashes,
    Words,
    to_list_array,
    map_texts,
    slice_batches,
    split_words,
)
from stationcast.llm.columns import document_key, with_document_key, let, words
from stationcast.llm.fm_index import FMIndex
from stationcast.llm.salting import join_salted, salt, collect_salts
from stationcast.llm.storage import ScratchDir, prevent_broadcast, store
from stationcast.workspace import compute_task_count

# Target number of words per shard index.
SHARD_WORDS = 500_000
# Anchors with more passages than this would skew their shard, so they are split by full window.
CROWDED = 2_000

RESULTS = ("n_words", "n_removed", "removed")
_SPANS = "array<struct<start: int, end: int>>"


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Returns every row with ``text`` set to the remaining words joined by single spaces, plus
    ``n_words``, ``n_removed`` and the ``removed`` word ranges. Windows are matched against the
    original input.

    Null and empty texts are returned as empty strings. Duplicates within a document, or between
    rows with the same id, are kept. Null ids sort last. Texts of any length are split into passages
    shorter than two windows. Other columns pass through, and empty input gives empty output.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    texts = docs.select(document_key().alias("doc"), "text")
    with ScratchDir(docs.sparkSession, "passages") as scratch:
        matches = _matches(texts, window, (max(1, window // 4), window), scratch)
        spans = matches.groupBy("doc").agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )
        spans = store(spans, "repeated-spans")

    result_schema = f"text string, n_words long, n_removed long, removed {_SPANS}"
    return (
        with_document_key(docs, *RESULTS)
        .join(prevent_broadcast(spans), "doc", "left")
        .select(
            "row",
            map_texts(_remove_spans, result_schema, "row.text", "spans").alias("cut"),
        )
        .withColumn("row", F.col("row").withField("text", F.col("cut.text")))
        .select("row.*", *(f"cut.{name}" for name in RESULTS))
    )


def _matches(
    texts: DataFrame, window: int, anchor_widths: Sequence[int], scratch: ScratchDir
) -> DataFrame:
    """Find the ``start`` to ``end`` ranges of each ``doc`` that also occur in a smaller ``doc.id``.

    Anchors span ``anchor_widths[0]`` words. Passages with skewed (``crowded``) anchors are searched
    recursively as separate texts using the next width. Once the width equals the window size, each
    anchor has exactly one distinct passage.
    """
    key_type = texts.schema["doc"].dataType.simpleString()
    schema = f"doc {key_type}, anchor long, passage long, offset int, length int"
    extracted = texts.mapInArrow(
        partial(_extract_passages, window, anchor_widths[0]), schema
    )
    occurrences = scratch.store(
        _with_shared_anchor(scratch.store(extracted), can_split=len(anchor_widths) > 1)
    )
    passages = scratch.store(_distinct_passages(occurrences, texts))
    words_by_skew = dict(passages.groupBy("crowded").agg(F.sum("length")).collect())

    # Only search a passage's first and last document: all but the first get the same matches.
    def passage_key(doc_id: Column) -> Column:
        return F.struct(doc_id.alias("id"), "first", "anchor", "passage", "salts")

    passage_keys = F.transform(F.array_distinct(F.array("first", "last")), passage_key)
    text_columns = F.explode(passage_keys).alias("doc"), "text"
    n_shards = compute_task_count(
        texts.sparkSession, words_by_skew.get(False, 0), SHARD_WORDS // 10, SHARD_WORDS
    )
    shards = (
        passages.where("not crowded")
        .repartition(n_shards, "anchor")
        .select(*text_columns)
    )
    schema = f"doc {shards.schema['doc'].dataType.simpleString()}, start int, end int"
    matches = shards.mapInArrow(partial(_search_shard, window), schema)
    if True in words_by_skew:
        skewed = passages.where("crowded").select(*text_columns)
        matches = matches.unionByName(
            _merged(_matches(skewed, window, anchor_widths[1:], scratch))
        )

    return (
        join_salted(
            occurrences, matches.select("doc.*", "start", "end"), ["anchor", "passage"]
        )
        .where((F.col("doc.id") == F.col("first")) == (F.col("id") == F.col("first")))
        .select(
            "doc",
            *(
                (F.col("offset") + F.col(bound)).alias(bound)
                for bound in ("start", "end")
            ),
        )
    )


def _merged(matches: DataFrame) -> DataFrame:
    """Merge each passage's overlapping ranges before the join fans them out to its documents."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("follows_gap", F.col("start") > prev_max_end)
        .withColumn("stretch", F.count_if("follows_gap").over(doc_window))
        .groupBy("doc", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("stretch")
    )


def _with_shared_anchor(cut: DataFrame, can_split: bool) -> DataFrame:
    cut = cut.select("*", salt("doc", "offset"))
    anchors = cut.groupBy("anchor").agg(
        (F.min("doc.id") < F.max("doc.id")).alias("shared"),
        ((F.count("*") > CROWDED) & can_split).alias("crowded"),
        collect_salts(),
    )
    return join_salted(cut, anchors.where("shared").drop("shared"), ["anchor"])


def _distinct_passages(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct passage with its text and its ``first`` and ``last`` document ids."""
    distinct = occurrences.groupBy("anchor", "passage", "length", "crowded").agg(
        F.min(F.struct("doc", "offset")).alias("source"),
        F.max("doc.id").alias("last"),
        collect_salts(),
    )
    request = F.struct(
        "anchor", "passage", "length", "crowded", "source.offset", "last", "salts"
    )
    requests = distinct.groupBy("source.doc").agg(
        F.collect_list(request).alias("requests")
    )

    def resolve_requests(doc_words: Column) -> Column:
        def add_text(passage: Column) -> Column:
            passage_words = F.slice(doc_words, passage.offset + 1, passage.length)
            return passage.withField("text", F.array_join(passage_words, " "))

        return F.transform("requests", add_text)

    sources = texts.dropDuplicates(["doc"]).join(prevent_broadcast(requests), "doc")
    passage_columns = F.inline(let(words(F.col("text")), resolve_requests))
    return sources.select(F.col("doc.id").alias("first"), passage_columns)


def _extract_passages(window: int, width: int, batches: Batches) -> Batches:
    ngrams_per_window = window - width + 1
    for batch in slice_batches(batches):
        tokens = Words.of(batch["text"])
        rows = tokens.rows
        positions = tokens.places
        hashes = SpanHashes(tokens.hashes)
        window_starts = np.flatnonzero(positions + window <= tokens.counts[rows])
        if not len(window_starts):
            continue
        anchors = _sliding_minimum(hashes.grams(width), ngrams_per_window)[
            window_starts
        ]
        is_run_start = np.append(True, anchors[1:] != anchors[:-1]) | (
            positions[window_starts] == 0
        )
        # The anchor never changes in periodic text, so long runs are also split.
        run_offsets = window_starts - np.maximum.accumulate(
            window_starts * is_run_start
        )
        first_windows = np.flatnonzero(run_offsets % ngrams_per_window == 0)
        starts = window_starts[first_windows]
        lengths = np.diff(first_windows, append=len(window_starts)) + window - 1
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(rows[starts]),
                "anchor": anchors[first_windows].view(np.int64),
                "passage": hashes.between(starts, starts + lengths).view(np.int64),
                "offset": positions[starts].astype(np.int32),
                "length": lengths.astype(np.int32),
            }
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _search_shard(window: int, batches: Batches) -> Batches:
    if not (batches := list(batches)):
        return
    shard = pa.concat_batches(batches)
    tokens = split_words(shard["text"])
    ids = shard["doc"].field("id").to_numpy()
    symbols = tokens.flatten().dictionary_encode().indices.to_numpy() + 1
    lengths = tokens.value_lengths().to_numpy().astype(np.int64)
    is_first = ids == shard["doc"].field("first").to_numpy()
    index = FMIndex(
        symbols[np.repeat(is_first, lengths)], lengths[is_first], ids[is_first]
    )

    match_lengths = index.matching_statistics(symbols, lengths, before=ids)
    # Skip matches that are just a suffix of the match at the previous position.
    positions = np.flatnonzero(
        (match_lengths >= window) & (np.diff(match_lengths, prepend=0) != -1)
    )
    rows = lengths.cumsum().searchsorted(positions, side="right")
    starts = (positions - (lengths.cumsum() - lengths)[rows]).astype(np.int32)
    yield pa.record_batch(
        {
            "doc": shard["doc"].take(rows),
            "start": starts,
            "end": starts + match_lengths[positions],
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    tokens = split_words(texts)
    n_words = tokens.value_lengths().to_numpy().astype(np.int64)
    # Pad each text by one position so that ranges in adjacent texts do not merge.
    text_offsets = (n_words + 1).cumsum() - (n_words + 1)
    span_offsets = np.repeat(text_offsets, spans.value_lengths().fill_null(0))
    start_counts, end_counts = (
        np.bincount(
            span_offsets + spans.flatten().field(bound).to_numpy(),
            minlength=(n_words + 1).sum(),
        )
        for bound in ("start", "end")
    )
    is_removed = (start_counts - end_counts).cumsum() > 0
    n_removed = np.add.reduceat(is_removed, text_offsets)
    remaining_words = tokens.flatten().filter(
        ~np.delete(is_removed, text_offsets + n_words)
    )

    bounds = np.flatnonzero(np.diff(is_removed, prepend=False)).reshape(-1, 2)
    rows = text_offsets.searchsorted(bounds[:, 0], side="right") - 1
    ranges = pa.StructArray.from_arrays(
        (bounds.T - text_offsets[rows]).astype(np.int32), ["start", "end"]
    )
    columns = [
        pc.binary_join(to_list_array(remaining_words, n_words - n_removed), " "),
        n_words,
        n_removed,
        to_list_array(ranges, np.bincount(rows, minlength=len(texts))),
    ]
    return pa.StructArray.from_arrays(columns, ["text", *RESULTS])
