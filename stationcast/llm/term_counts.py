"""Term counting that sorts pointers into the texts to avoid copying terms before they are counted.

A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased.
"""

from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import Batches, Words, iter_slices
from stationcast.llm.columns import text_or_empty
from stationcast.llm.records import fast_argsort

SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalpha()
)

# Number of text slices that a task sorts together.
SLICES_PER_SHARD = 4
# Terms with a common prefix of this many bytes fall back to full string comparison.
MAX_SORT_DEPTH = 64

_HIGH_BYTE_MASKS = np.array([2**64 - 2 ** (64 - 8 * n) for n in range(9)], np.uint64)
_SCHEMA = "lang string, source string, term string, count long, n_docs long"


def count_terms(docs: DataFrame) -> DataFrame:
    """Return each term's ``count`` and document frequency ``n_docs`` per ``lang`` and ``source``.

    Nulls in ``lang``, ``source`` and ``text`` are treated as empty strings, and every row counts as
    a document. Each language and source pair also gets a row with a null ``term`` and zero counts,
    even if its texts contain no terms.
    """

    def count_partition(batches: Batches) -> Batches:
        for batch in batches:
            for slices in batched(iter_slices(batch["text"]), SLICES_PER_SHARD):
                yield from count_shard(batch[slices[0].start : slices[-1].stop])

    texts = docs.select(
        *(text_or_empty(name).alias(name) for name in ("lang", "source", "text"))
    )
    partial_counts = texts.mapInArrow(count_partition, _SCHEMA).groupBy(
        "lang", "source", "term"
    )
    return partial_counts.agg(
        F.sum("count").alias("count"), F.sum("n_docs").alias("n_docs")
    )


def count_shard(shard: pa.RecordBatch) -> Batches:
    """Count a shard's terms from sorted runs of equal terms, which preserve document order."""
    shard = shard.sort_by([("lang", "ascending"), ("source", "ascending")])
    groups = shard.select(["lang", "source"])
    codes = [column.dictionary_encode().indices.to_numpy() for column in groups.columns]
    is_new_group = _run_start_mask(codes[0]) | _run_start_mask(codes[1])

    def build_batch(
        doc_indices: np.ndarray, terms: pa.Array, *counts: np.ndarray
    ) -> pa.RecordBatch:
        names = ["lang", "source", "term", "count", "n_docs"]
        return pa.record_batch(
            [*groups.take(doc_indices).columns, terms, *counts], names
        )

    zeros = np.zeros(is_new_group.sum(), np.int64)
    yield build_batch(
        np.flatnonzero(is_new_group), pa.nulls(len(zeros), pa.string()), zeros, zeros
    )

    words = Words.of(pc.ascii_lower(shard["text"]), SEPARATORS)
    if len(words.starts):
        order, is_new_term = sort_pointers(words)
        doc_indices = words.rows[order]
        run_starts = np.flatnonzero(
            is_new_term | _run_start_mask(is_new_group.cumsum()[doc_indices])
        )
        n_docs = np.add.reduceat(
            is_new_term | _run_start_mask(doc_indices), run_starts, dtype=np.int64
        )
        counts = np.diff(run_starts, append=len(order))
        yield build_batch(
            doc_indices[run_starts],
            _take_words(words, order[run_starts]),
            counts,
            n_docs,
        )


def sort_pointers(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices stably sorted in byte order, and a mask of where equal-word runs start.

    Uses multikey quicksort (Bentley and Sedgewick, 1997), treating a chunk of several bytes as one
    character. Words are partitioned by the chunk at the current depth, and only tied words that
    have not ended advance to the next chunk. All partitions at one depth are sorted in a single
    NumPy quicksort call by prefixing each chunk with its partition id.
    """
    padded = np.append(words.data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(words.data), ">u8", padded, strides=(1,))
    order = np.arange(len(words.starts))
    pending = np.arange(len(words.starts))
    is_run_start, depth = order == 0, 0
    while len(pending):
        indices = order[pending]
        partition_ids = is_run_start[pending].cumsum(dtype=np.uint64)
        offsets = words.starts[indices] + depth
        remaining = words.lengths[indices] - depth
        width = max(
            1,
            (64 - len(indices).bit_length() - int(partition_ids[-1]).bit_length()) // 8,
        )
        if depth < MAX_SORT_DEPTH:
            chunks = (
                uint64_view[offsets] & _HIGH_BYTE_MASKS[np.minimum(remaining, width)]
            ) >> 64 - 8 * width
            keys = partition_ids << 8 * width | chunks
        else:
            keys = (
                pc.rank(_take_words(words, indices), tiebreaker="dense").to_numpy() << 8
            )
        key_order = fast_argsort(keys)
        keys, order[pending] = keys[key_order], indices[key_order]
        is_run_start[pending] = is_new_key = _run_start_mask(keys)
        is_unique = is_new_key & np.append(is_new_key[1:], True)
        has_ended = keys & 0xFF == 0
        pending = pending[~(is_unique | has_ended)]
        depth = depth + width
    return order, is_run_start


def _take_words(words: Words, indices: np.ndarray) -> pa.Array:
    """Copy the words at ``indices`` from a view that alternates between words and separators."""
    offsets = np.column_stack([words.starts, words.starts + words.lengths]).astype(
        np.int32
    )
    view = pa.StringArray.from_buffers(
        offsets.size - 1, *map(pa.py_buffer, (offsets, words.data))
    )
    return view.take(2 * indices)


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])
