"""Vectorized text helpers for executor tasks: size-bounded slicing, tokenization and hashing."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from stationcast.llm.columns import WHITESPACE

# Bytes of text that a task processes at a time. A slice may exceed this by at most one document.
SLICE_BYTES = 2 << 20
# Words longer than this many bytes are hashed individually instead of vectorized.
LONG_WORD = 64

Batches = Iterator[pa.RecordBatch]

_LOW_BYTES = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_BASE = 0x9E3779B97F4A7C15


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Split an array of texts into contiguous row slices of about ``SLICE_BYTES`` each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    slice_starts = run_starts((sizes.cumsum() - sizes) // SLICE_BYTES).tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(texts)])


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split record batches by the byte size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    )


def map_texts(
    function: Callable[..., pa.Array],
    result_type: str | DataType,
    *columns: str | Column
) -> Column:
    """Apply ``function`` to size-bounded slices of ``columns``, the first of which is the text."""

    @F.arrow_udf(result_type)
    def apply(*arrays: pa.Array) -> pa.Array:
        slices = iter_slices(arrays[0])
        return concat_arrays(
            function(*(array[row_slice] for array in arrays)) for row_slice in slices
        )

    return apply(*columns)


def concat_arrays(parts: Iterable[pa.Array]) -> pa.Array:
    """Concatenate arrays, releasing unused Arrow pool memory after each one is produced."""
    arrays = []
    for part in parts:
        arrays.append(part)
        pa.default_memory_pool().release_unused()
    return pa.concat_arrays(arrays)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace into a list of words."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.fill_null([])


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges into ``data``, where ``offsets`` marks the start of each text."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: str = WHITESPACE) -> Self:
        """Tokenize texts on the ASCII characters in ``separators``, which must include a space."""
        joined = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        offsets = np.frombuffer(joined.buffers()[1], np.int32, len(texts) + 1)
        data = np.frombuffer(joined.buffers()[2], np.uint8, offsets[-1])
        is_word_byte = np.ones(256, bool)
        is_word_byte[list(separators.encode())] = False
        boundaries = np.flatnonzero(np.diff(is_word_byte[data], prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        return cls(data, offsets, starts, ends - starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.starts.searchsorted(self.offsets))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        return _hash_bytes(self.data, self.starts, self.lengths)

    def stem_hashes(self, n_bytes: int) -> np.ndarray:
        """Hash the first ``n_bytes`` of each word, independently of ``hashes``."""
        return mix64(
            _hash_bytes(self.data, self.starts, np.minimum(self.lengths, n_bytes))
        )

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and end offsets within its text, in code points."""
        is_char_start = (self.data & 0xC0) != 0x80
        char_index = is_char_start.cumsum(dtype=np.int32)
        text_start = np.repeat(char_index[self.offsets[:-1]], self.counts)
        return (
            char_index[self.starts] - text_start,
            char_index[self.starts + self.lengths] - text_start,
        )

    @property
    def firsts(self) -> np.ndarray:
        """The index of each text's first word."""
        return self.counts.cumsum() - self.counts

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def places(self) -> np.ndarray:
        """The position of each word within its text."""
        return np.arange(len(self.starts)) - np.repeat(self.firsts, self.counts)


class SpanHashes:
    """Position-independent rolling hash of any span of word hashes, computed in constant time."""

    def __init__(self, hashes: np.ndarray):
        powers = np.full(len(hashes), _BASE, np.uint64).cumprod()
        self._sums = np.append(np.uint64(0), (hashes * powers).cumsum())
        self._undo = np.full(len(hashes), pow(_BASE, -1, 2**64), np.uint64).cumprod()

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Hash the words in each half-open range ``[start, end)``."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._undo[starts])

    def grams(self, width: int) -> np.ndarray:
        """Hash every n-gram of ``width`` words."""
        return self.between(
            slice(0, max(0, len(self._sums) - width)), slice(width, None)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = values ^ values >> 30
    for multiplier, shift in ((0xBF58476D1CE4E5B9, 27), (0x94D049BB133111EB, 31)):
        values *= np.uint64(multiplier)
        values ^= values >> shift
    return values


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists whose lengths are given by ``counts``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )


def _hash_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def read_block(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return uint64_view[positions] & _LOW_BYTES[np.minimum(remaining, 8)]

    hashes = mix64(
        lengths.astype(np.uint64) * np.uint64(_BASE) ^ read_block(starts, lengths)
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, LONG_WORD, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending] ^ read_block(starts[pending] + offset, remaining)
        )
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes
