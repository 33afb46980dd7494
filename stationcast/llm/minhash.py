"""Shingling, MinHash signatures, and comparison of candidate documents within a single task."""

import math
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stationcast.llm.batches import SpanHashes, Words, to_list_array, mix64, run_starts
from stationcast.models.tasks import concat_ranges

ROWS_PER_BAND = 5
# False negative rate for a pair exactly at the threshold. Applies separately to LSH banding and to
# the signature filter.
MISS_RATE = 1e-6
# Number of shingles hashed at a time when computing the minima.
BLOCK_SIZE = 256

SKETCH_TYPE = "size long, digest binary, signature binary, buckets array<long>"

DocumentKey = tuple[int, int]


class Candidate(NamedTuple):
    """A document to compare, with its connected component, signature and shingle set."""

    doc: DocumentKey
    component: DocumentKey
    signature: np.ndarray
    shingles: np.ndarray


class MinHash:
    """A MinHash family with enough LSH bands for a Jaccard similarity threshold of ``percent``."""

    def __init__(self, percent: int, shingle_words: int, seed: int):
        if not 50 <= percent <= 100 or shingle_words < 1:
            raise ValueError("Use 50 to 100 percent, and at least one word per shingle")
        self.percent = percent
        self.shingle_words = shingle_words
        similarity = min(percent, 99) / 100
        self.n_bands = math.ceil(
            math.log(MISS_RATE) / math.log(1 - similarity**ROWS_PER_BAND)
        )
        n_hashes = self.n_bands * ROWS_PER_BAND
        self.min_agreement = _binomial_quantile(n_hashes, similarity, MISS_RATE)
        coefficients = np.random.default_rng(seed).integers(
            0, 2**64, (2, n_hashes), np.uint64
        )
        self._factors, self._shifts = coefficients

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted distinct 64-bit hashes of each text's shingles.

        A text with fewer than ``shingle_words`` words has one shingle; one with no words has none.
        """
        words = Words.of(pc.ascii_lower(texts))
        n_words = np.repeat(words.counts, words.counts)
        width = np.minimum(n_words, self.shingle_words)
        starts = np.flatnonzero(words.places + width <= n_words)
        hashes = SpanHashes(words.hashes).between(starts, starts + width[starts])
        sorted_hashes = map(
            np.sort, np.split(hashes, starts.searchsorted(words.firsts[1:]))
        )
        return [shingles[run_starts(shingles)] for shingles in sorted_hashes]

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return the size, digest, signature and per-band LSH buckets of each text's shingle set.

        Signatures keep only the low byte of each minimum, which can only increase their agreement.
        """
        sets = self.shingle_sets(texts)
        minima = np.stack([self._minima(shingles) for shingles in sets])
        bands = mix64(minima + self._shifts).reshape(
            len(sets), self.n_bands, ROWS_PER_BAND
        )
        buckets = bands.sum(axis=2).view(np.int64).ravel()
        columns = {
            "size": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "signature": pa.array(map(bytes, minima.astype(np.uint8)), pa.binary()),
            "buckets": to_list_array(buckets, [self.n_bands] * len(sets)),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    def links(
        self, left: list[Candidate], right: Iterable[Candidate]
    ) -> Iterator[tuple[DocumentKey, DocumentKey]]:
        """Yield only the component edges needed to connect all similar left and right documents.

        ``right`` is streamed. When a right document passes the signature filter against a left
        document in another component, its exact Jaccard similarity to the left documents is
        computed through an inverted index.
        """
        signatures = np.stack([candidate.signature for candidate in left])
        sizes = np.array([len(candidate.shingles) for candidate in left])
        shingles = np.concatenate([candidate.shingles for candidate in left])
        order = shingles.argsort(kind="stable")
        shingles, postings = (
            shingles[order],
            np.repeat(np.arange(len(left)), sizes)[order],
        )
        # Map each known component to a left document, whose label identifies the merged component.
        representatives = {candidate.component: i for i, candidate in enumerate(left)}
        labels = np.array([representatives[candidate.component] for candidate in left])

        for candidate in right:
            right_label = (
                labels[representatives[candidate.component]]
                if candidate.component in representatives
                else -1
            )
            agreement = (signatures == candidate.signature).sum(axis=1, dtype=np.int16)
            is_candidate = (agreement >= self.min_agreement) & (labels != right_label)
            if not is_candidate.any():
                continue
            starts, ends = (
                shingles.searchsorted(candidate.shingles, s) for s in ("left", "right")
            )
            overlap = np.bincount(
                postings[concat_ranges(starts, ends - starts)], minlength=len(left)
            )
            is_similar = 100 * overlap >= self.percent * (
                sizes + len(candidate.shingles) - overlap
            )
            matched_labels = list(set(labels[is_candidate & is_similar].tolist()))
            yield from (
                (left[label].component, candidate.component) for label in matched_labels
            )
            if matched_labels:
                labels[np.isin(labels, [*matched_labels, right_label])] = (
                    matched_labels[0]
                )
                if candidate.component != candidate.doc:
                    representatives[candidate.component] = matched_labels[0]

    def _minima(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum of each multiply-add-shift hash (universal for 32-bit keys)."""
        minima = np.full(len(self._factors), 2**64 - 1, np.uint64)
        keys = shingles >> 32
        for start in range(0, len(keys), BLOCK_SIZE):
            hashed = keys[start : start + BLOCK_SIZE, None] * self._factors
            hashed += self._shifts
            np.minimum(minima, hashed.min(axis=0), out=minima)
        return minima >> 32


def _binomial_quantile(n: int, p: float, tail_prob: float) -> int:
    """Return the largest k such that P(X < k) <= ``tail_prob``, where X ~ Binomial(n, p)."""
    log_pmf = (
        math.log(math.comb(n, k)) + k * math.log(p) + (n - k) * math.log(1 - p)
        for k in range(n)
    )
    return sum(cdf <= tail_prob for cdf in accumulate(map(math.exp, log_pmf)))
