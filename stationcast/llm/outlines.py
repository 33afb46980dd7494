"""Bitmap filter for set similarity joins: rules out most pairs using a few bits per shingle.

A set's outline is a parity bitmap in which each shingle toggles one bit. Shared shingles toggle the
same bits, so the Hamming distance between two outlines is at most the size of the sets' symmetric
difference (Sandes, Teodoro and Melo, 2020). Unlike a MinHash signature, an outline therefore never
produces false negatives.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np

# Minimum bits per shingle. The total bitmap size is rounded up to a power of two.
BITS_PER_SHINGLE = 2
# Approximate number of 64-bit words compared per vectorised operation.
BLOCK_WORDS = 1 << 17


def outline(shingles: np.ndarray) -> bytes:
    """Compute the parity bitmap of a set of 64-bit hashes."""
    n_bits = max(64, 1 << (BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
    bit_counts = np.bincount(shingles.view(np.int64) & n_bits - 1, minlength=n_bits)
    return np.packbits(bit_counts & 1).tobytes()


def find_candidate_pairs(
    outlines: Sequence[bytes], sizes: np.ndarray, is_left: np.ndarray, percent: int
) -> Iterator[np.ndarray]:
    """Yield blocks of (left, right) indices of sets whose similarity may reach ``percent``.

    Assumes a threshold of at least 50 percent, so that matching sets differ in size by at most a
    factor of two.
    """
    sides = (
        _group_by_width(outlines, np.flatnonzero(mask)) for mask in (is_left, ~is_left)
    )
    for (left, left_bits), (right, right_bits) in product(*sides):
        min_width, max_width = sorted([left_bits.shape[1], right_bits.shape[1]])
        if max_width > 2 * min_width:
            continue
        left_bits = _fold_bitmaps(left_bits, min_width)
        right_bits = _fold_bitmaps(right_bits, min_width)
        block_size = max(1, BLOCK_WORDS // right_bits.size)
        for start in range(0, len(left), block_size):
            rows = left[start : start + block_size]
            bits = left_bits[:, start : start + block_size, None]
            distances = np.bitwise_count(bits ^ right_bits[:, None]).sum(
                axis=0, dtype=np.int32
            )
            total_sizes = sizes[rows, None] + sizes[right]
            i, j = np.nonzero(
                distances <= total_sizes * (100 - percent) // (100 + percent)
            )
            yield np.stack([rows[i], right[j]])


def _group_by_width(
    outlines: Sequence[bytes], rows: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    rows_by_width = defaultdict(list)
    for row in rows:
        rows_by_width[len(outlines[row])].append(row)
    for group in rows_by_width.values():
        words = np.frombuffer(b"".join(outlines[row] for row in group), np.uint64)
        yield np.array(group), words.reshape(len(group), -1)


def _fold_bitmaps(words: np.ndarray, width: int) -> np.ndarray:
    """XOR-fold bitmaps to ``width`` words, as if built at that width, and return one per column."""
    return np.bitwise_xor.reduce(words.reshape(len(words), -1, width), axis=1).T.copy()
