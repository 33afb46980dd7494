"""Residual histograms over sliding windows, and best-split search for tree nodes.

Input ``lag * width + feature`` of the sample that starts at row ``s`` is that feature in row
``s + lag``. A task therefore holds one byte per row and feature, and never materializes a sample.

A histogram is indexed by bin, statistic and input. The two statistics are the residual sum and the
sample count. Residuals are multiples of ``QUANTUM``, so the sums are exact: histograms can be
merged across tasks in any order, and a parent's histogram minus one child's gives the sibling's.

In most nodes of a deep tree the sums, in units of ``QUANTUM``, fit into 32-bit integers. Such a
fixed-point (*narrow*) histogram is equally exact and has half as many bytes to scan.
"""

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import compress
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from numpy.typing import ArrayLike

NUM_BINS = 32
QUANTUM = 2.0**-20

# Nodes with at most this many samples are split by enumerating subsets, without a histogram.
FEW_SAMPLES = 12

# Nodes with at least this many samples are accumulated two lags at a time.
MANY_SAMPLES = 250

# Number of histograms a task caches to derive others from, at 1.3 MB each.
HISTOGRAM_CACHE_SIZE = 64

# Approximate cost of building one extra histogram, measured in sample reads.
_HISTOGRAM_COST = 600
# Approximate cost of adding two histograms, measured in sample reads.
_ADDITION_COST = 40
# Up to this many samples are scatter-added directly into a fixed-point histogram.
_DIRECT_SAMPLES = 96

# These batch sizes keep the working arrays within the CPU caches.
_SAMPLES_AT_ONCE = 400
_PAIRS_AT_ONCE = 8_000
_BINS_AT_ONCE = 8
_INPUTS_AT_ONCE = 100_000
# The subset search starts with this many of the most recent inputs.
_RECENT_INPUTS = 64
_SUBSET_MATRIX = (
    np.arange(2**FEW_SAMPLES) >> np.arange(FEW_SAMPLES)[:, None] & 1
).astype(float)


class Split(NamedTuple):
    """A split that sends samples with input ``pos`` above ``bin`` right, reducing error by ``gain``."""

    gain: float
    pos: int
    bin: int
    left_sum: float
    left_count: float
    right_sum: float
    right_count: float


def to_bins(scaled: np.ndarray) -> np.ndarray:
    """Bin robustly scaled values at the quantiles of Student's t with two degrees of freedom.

    Every feature has median 0 and interquartile range 1, so fixed edges work for all of them, need
    no pass over the data and cannot leak information between series or splits.
    """
    p = np.arange(1, NUM_BINS) / NUM_BINS
    edges = (2 * p - 1) / np.sqrt(p * (1 - p)) * np.sqrt(3) / 4
    bins = np.zeros(scaled.shape, np.uint8)
    for edge in edges.astype(scaled.dtype):
        bins += scaled > edge
    return bins


def quantise(values: np.ndarray) -> np.ndarray:
    """Round to multiples of ``QUANTUM``."""
    return np.rint(values / QUANTUM) * QUANTUM


@dataclass(frozen=True)
class Shard:
    """Samples of ``n_lags`` rows of ``bins``, each with a start row, stable id and residual."""

    bins: np.ndarray
    starts: np.ndarray
    ids: np.ndarray
    residuals: np.ndarray
    n_lags: int

    @classmethod
    def joined(cls, shards: Sequence[Self]) -> Self:
        """Concatenate shards."""
        offsets = np.cumsum([0, *(len(shard.bins) for shard in shards)])
        parts = (
            (s.bins, s.starts + offset, s.ids, s.residuals)
            for s, offset in zip(shards, offsets)
        )
        return cls(*map(np.concatenate, zip(*parts)), shards[0].n_lags)

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a shard written by ``to_bytes``."""
        n, width, n_lags = np.frombuffer(data, np.int64, 3).tolist()
        starts, ids, residuals = np.frombuffer(data, np.int64, 3 * n, 24).reshape(3, n)
        bins = np.frombuffer(data, np.uint8, offset=24 * (n + 1)).reshape(-1, width)
        return cls(bins, starts, ids, residuals.view(float), n_lags)

    def to_bytes(self) -> bytes:
        """Serialize the shard for storage in a binary column."""
        header = np.array([len(self.starts), self.bins.shape[1], self.n_lags], np.int64)
        arrays = header, self.starts, self.ids, self.residuals, self.bins
        return b"".join(array.tobytes() for array in arrays)

    @property
    def n_inputs(self) -> int:
        return self.n_lags * self.bins.shape[1]

    def only(self, selected: np.ndarray) -> Self:
        """Filter to the ``selected`` samples and drop the rows they do not reference."""
        starts = self.starts[selected]
        n_started = np.bincount(starts, minlength=len(self.bins)).cumsum()
        is_used = (
            n_started
            > np.append(np.zeros(self.n_lags, int), n_started)[: len(n_started)]
        )
        sample_fields = (
            is_used.cumsum()[starts] - 1,
            self.ids[selected],
            self.residuals[selected],
        )
        return type(self)(self.bins[is_used], *sample_fields, self.n_lags)

    def goes_right(
        self, selected: np.ndarray, pos: ArrayLike, limit: ArrayLike
    ) -> np.ndarray:
        """Return a mask of the ``selected`` samples whose input ``pos`` is above ``limit``."""
        return self._inputs[self.starts[selected], pos] > limit

    def histogram(
        self, selected: np.ndarray, weights: np.ndarray, out: np.ndarray | None = None
    ) -> np.ndarray:
        """Build the weighted histogram of the ``selected`` samples."""
        out = np.empty((NUM_BINS, 2, self.n_inputs)) if out is None else out
        sums, counts = out[:, 0], out[:, 1]
        starts = self.starts[selected]
        sample_weights = weights[selected].astype(float)
        terms = sample_weights * self.residuals[selected]
        scale = 2.0 ** np.ceil(np.log2(2 * np.abs(terms).sum() + 1))
        if scale * (np.abs(sample_weights).sum() + 1) <= 2**53 * QUANTUM:
            # Save a pass by packing the count (integer part) and exact sum (fraction) in one double.
            self._gather(starts, sample_weights + terms / scale, sums)
            sums -= np.rint(sums, out=counts)
            sums *= scale
        elif len(selected) > _SAMPLES_AT_ONCE:
            first_half, second_half = np.array_split(selected, 2)
            self.histogram(first_half, weights, out)
            out += self.histogram(second_half, weights)
        else:
            self._gather(starts, terms, sums)
            self._gather(starts, sample_weights, counts)
        return out

    def histograms(
        self, weight_matrix: np.ndarray, selected: np.ndarray | None = None
    ) -> list[np.ndarray]:
        """Build a histogram of the ``selected`` samples (default: all) for each of a few weight rows.

        Samples whose weights share a frequent ratio, such as 1:0:2, are read once for all rows.
        """
        selected = np.arange(len(self.ids)) if selected is None else selected
        gcds = np.zeros(len(self.ids), int)
        gcds[selected] = np.gcd.reduce(weight_matrix[:, selected])
        ratios = weight_matrix[:, selected] // np.maximum(gcds[selected], 1)
        ratio_ids = np.ravel_multi_index(ratios, ratios.max(axis=1) + 1)
        is_common = (
            np.bincount(ratio_ids, np.count_nonzero(ratios, axis=0) - 1)
            > _HISTOGRAM_COST
        )
        rare = selected[~is_common[ratio_ids]]
        totals = [
            self.histogram(rare[weights[rare] > 0], weights)
            for weights in weight_matrix
        ]
        for ratio_id in np.flatnonzero(is_common):
            group = np.flatnonzero(ratio_ids == ratio_id)
            group_hist = self.histogram(selected[group], gcds, self._wide)
            for row in np.arange(len(weight_matrix)).repeat(ratios[:, group[0]]):
                totals[row] += group_hist
        return totals

    def is_light(self, selected: np.ndarray, weights: np.ndarray) -> bool:
        """Return whether every subset of the ``selected`` samples fits an int32 histogram."""
        return (
            np.abs(self.residuals[selected] * weights[selected]).sum() < 2**31 * QUANTUM
        )

    def narrow_histogram(
        self, selected: np.ndarray, weights: np.ndarray, out: np.ndarray | None = None
    ) -> np.ndarray:
        """Build an int32 fixed-point histogram. The samples must satisfy ``is_light``."""
        out = np.empty((NUM_BINS, 2, self.n_inputs), np.int32) if out is None else out
        if len(selected) > _DIRECT_SAMPLES:
            return to_fixed_point(self.histogram(selected, weights, self._wide), out)
        out.fill(0)
        self._add_directly(selected, weights[selected], out)
        return out

    def take_out(
        self, selected: np.ndarray, weights: np.ndarray, histogram: np.ndarray
    ) -> None:
        """Subtract a few samples from a histogram in place, updating only the affected cells."""
        self._add_directly(selected, -weights[selected], histogram)

    def split_few(
        self,
        nodes: np.ndarray,
        weights: np.ndarray,
        allowed: np.ndarray,
        min_leaf_samples: int,
    ) -> list[Split]:
        """Find the best split of each node, given as a row of at most ``FEW_SAMPLES`` samples.

        Equivalent to ``best_split``, but enumerates the few possible left subsets as bitmasks.
        """
        n = nodes.shape[1]
        node_idx = np.arange(len(nodes))
        starts = self.starts[nodes]
        terms = np.stack([weights[nodes] * self.residuals[nodes], weights[nodes]])
        sums, counts = terms @ _SUBSET_MATRIX[:n, : 2**n]
        if n < 2:
            return [
                Split(0.0, 0, 0, *totals, 0.0, 0.0)
                for totals in zip(sums[:, -1], counts[:, -1])
            ]
        gains = _split_gains(
            sums, counts, sums[:, -1:], counts[:, -1:], min_leaf_samples
        )
        pos = self._best_inputs(starts, gains, allowed)
        inputs = self._inputs[starts, pos[:, None]]
        subsets = _subset_masks(inputs[:, :, None])[:, :, 0]
        best = gains[node_idx[:, None], subsets].argmax(axis=1)
        left = node_idx, subsets[node_idx, best]
        split_args = (
            gains[left] * allowed[pos],
            pos,
            inputs[node_idx, best],
            sums[left],
            counts[left],
        )
        return list(
            map(
                _build_split,
                *(arg.tolist() for arg in (*split_args, sums[:, -1], counts[:, -1])),
            )
        )

    def _best_inputs(
        self, starts: np.ndarray, gains: np.ndarray, allowed: np.ndarray
    ) -> np.ndarray:
        """Find each node's best input, scanning newest first until it reaches its maximum gain."""
        best_gains = np.zeros(len(starts), np.float32)
        pos = np.full(len(starts), self.n_inputs - 1)
        max_gains = gains.max(axis=1)
        end = self.n_inputs
        size = _RECENT_INPUTS
        while end and len(pending := np.flatnonzero(best_gains < max_gains)):
            begin = max(end - size, 0)
            step = max(_INPUTS_AT_ONCE // (starts.shape[1] * (end - begin)), 1)
            for batch in (
                pending[offset : offset + step]
                for offset in range(0, len(pending), step)
            ):
                subsets = _subset_masks(self._inputs[starts[batch], begin:end])
                subset_gains = gains.take(
                    subsets + batch[:, None, None] * gains.shape[1]
                )
                input_gains = subset_gains.max(axis=1) * allowed[begin:end]
                best = input_gains.max(axis=1)
                latest = end - 1 - input_gains[:, ::-1].argmax(axis=1)
                is_better = best > best_gains[batch]
                best_gains[batch[is_better]], pos[batch[is_better]] = (
                    best[is_better],
                    latest[is_better],
                )
            end, size = begin, 6 * size
        return pos

    def _add_directly(
        self, selected: np.ndarray, sample_weights: np.ndarray, histogram: np.ndarray
    ) -> None:
        cells = histogram.reshape(-1)
        n_inputs = self.n_inputs
        cell_idx = self._inputs[self.starts[selected]].astype(np.intp)
        cell_idx *= 2 * n_inputs
        cell_idx += np.arange(n_inputs)
        terms = sample_weights * self.residuals[selected] / _histogram_unit(histogram)
        for stat_cells, values in ((cells, terms), (cells[n_inputs:], sample_weights)):
            np.add.at(
                stat_cells,
                cell_idx.ravel(),
                values.astype(cells.dtype).repeat(n_inputs),
            )

    def _gather(self, starts: np.ndarray, terms: np.ndarray, out: np.ndarray) -> None:
        width, by_lag = self.bins.shape[1], self._by_lag
        by_lag.fill(0)
        use_pairs = len(starts) >= MANY_SAMPLES and self.n_lags % 2 == 0
        accumulate = self._add_pairs_of_lags if use_pairs else self._add_lags
        step = _PAIRS_AT_ONCE if use_pairs else _SAMPLES_AT_ONCE
        for offset in range(0, len(starts), step):
            accumulate(
                starts[offset : offset + step],
                terms[offset : offset + step].repeat(width),
            )
        out[:] = by_lag.reshape(-1, NUM_BINS).T

    def _add_lags(self, starts: np.ndarray, terms: np.ndarray) -> None:
        feature_offsets = np.tile(NUM_BINS * np.arange(self.bins.shape[1]), len(starts))
        rows = self.bins.take(starts + np.arange(self.n_lags)[:, None], axis=0)
        for bins, totals in zip(rows, self._by_lag):
            totals += np.bincount(bins.ravel() + feature_offsets, terms, len(totals))

    def _add_pairs_of_lags(self, starts: np.ndarray, terms: np.ndarray) -> None:
        """Accumulate two lags at once as the marginals of a joint histogram, halving the additions."""
        ones = np.ones(NUM_BINS)
        for lag in range(0, self.n_lags, 2):
            cells = self._joint_cells[lag:].take(starts, axis=0).ravel()
            joint = np.bincount(cells, terms, NUM_BINS * self._by_lag.shape[1])
            self._by_lag[lag] += (ones @ joint.reshape(-1, NUM_BINS, NUM_BINS)).ravel()
            self._by_lag[lag + 1] += joint.reshape(-1, NUM_BINS) @ ones

    @cached_property
    def _inputs(self) -> np.ndarray:
        """A view whose row ``s`` holds the inputs of the sample that starts at row ``s``."""
        return sliding_window_view(self.bins.ravel(), self.n_inputs)[
            :: self.bins.shape[1]
        ]

    @cached_property
    def _joint_cells(self) -> np.ndarray:
        """For each row and feature, the joint histogram index of its bin and the next row's bin.

        Non-overlapping samples need many rows each, so this is built in place to avoid a temporary.
        """
        n_cells = NUM_BINS**2 * self.bins.shape[1]
        cells = self.bins[1:].astype(np.min_scalar_type(n_cells))
        cells *= NUM_BINS
        cells += self.bins[:-1]
        cells += np.arange(0, n_cells, NUM_BINS**2, dtype=cells.dtype)
        return cells

    @cached_property
    def _by_lag(self) -> np.ndarray:
        return np.empty((self.n_lags, NUM_BINS * self.bins.shape[1]))

    @cached_property
    def _wide(self) -> np.ndarray:
        return np.empty((NUM_BINS, 2, self.n_inputs))


class HistogramCache:
    """Builds a shard's histograms by applying a delta to the most similar cached histogram.

    Trees grown on the same residuals mostly form identical or nearly identical nodes. Only the
    samples in which such nodes differ have to be read, and the result is still exact.
    """

    def __init__(self, shard: Shard):
        self.shard = shard
        self._known = deque(maxlen=HISTOGRAM_CACHE_SIZE)

    def histogram(
        self, selected: np.ndarray, weights: np.ndarray, out: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the same result as ``Shard.histogram``. Weights must be between 0 and 127."""
        if len(selected) < MANY_SAMPLES:
            return self.shard.histogram(selected, weights, out)
        key = np.zeros(len(weights), np.int8)
        key[selected] = weights[selected]
        distances = [
            np.count_nonzero(key != cached_key) for cached_key, _ in self._known
        ]
        if (min_distance := min(distances, default=len(selected))) < len(selected):
            cached_key, cached_hist = self._known[distances.index(min_distance)]
            out = self.shard.histogram(
                np.flatnonzero(key != cached_key), key - cached_key, out
            )
            out += cached_hist
        else:
            out = self.shard.histogram(selected, weights, out)
        if min_distance > len(selected) / 4:
            self._known.append((key, out.copy()))
        return out

    def narrow_histogram(
        self, selected: np.ndarray, weights: np.ndarray, out: np.ndarray | None = None
    ) -> np.ndarray:
        """Build a fixed-point histogram directly, as caching it would cost more than it saves."""
        return self.shard.narrow_histogram(selected, weights, out)


class PartHistograms:
    """Builds a bootstrap's node histograms from those of a few fixed partitions of the shard.

    The trees of a forest partition their samples similarly, so a node consists mostly of whole
    leaves of any one tree. With those leaves as partitions, only the differing samples are read.
    """

    def __init__(
        self,
        shard: Shard,
        partition_ids: np.ndarray,
        weights: np.ndarray,
        known: Sequence[np.ndarray],
    ):
        self.shard = shard
        self.parts = partition_ids
        self._known = known
        self._sizes = np.bincount(partition_ids, weights > 0, len(known))

    @classmethod
    def of_each(
        cls, shard: Shard, partition_ids: np.ndarray, weight_matrix: np.ndarray
    ) -> list[Self]:
        """Build one instance per weight row in a single pass. Partition ids are zero-based."""
        partitions = (
            np.flatnonzero(partition_ids == i) for i in range(partition_ids.max() + 1)
        )
        partition_hists = [
            shard.histograms(weight_matrix, selected) for selected in partitions
        ]
        return [
            cls(shard, partition_ids, weights, hists)
            for weights, *hists in zip(weight_matrix, *partition_hists)
        ]

    def histogram(
        self, selected: np.ndarray, weights: np.ndarray, out: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the same result as ``Shard.histogram``. The weights must be this bootstrap's."""
        overlap = np.bincount(self.parts[selected], minlength=len(self._known))
        is_reused = 2 * overlap - self._sizes > _ADDITION_COST
        if not is_reused.any():
            return self.shard.histogram(selected, weights, out)
        weight_delta = -weights * is_reused[self.parts]
        weight_delta[selected] += weights[selected]
        out = self.shard.histogram(np.flatnonzero(weight_delta != 0), weight_delta, out)
        for partition_hist in compress(self._known, is_reused):
            out += partition_hist
        return out

    def narrow_histogram(
        self, selected: np.ndarray, weights: np.ndarray, out: np.ndarray | None = None
    ) -> np.ndarray:
        """Build an int32 fixed-point histogram. The samples must satisfy ``Shard.is_light``."""
        if len(selected) < MANY_SAMPLES:
            return self.shard.narrow_histogram(selected, weights, out)
        return to_fixed_point(self.histogram(selected, weights), out)


def is_fixed_point(histogram: np.ndarray) -> bool:
    """Return whether a histogram stores its sums as integer multiples of ``QUANTUM``."""
    return histogram.dtype == np.int32


def to_fixed_point(histogram: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Convert a histogram to int32 fixed point. Its samples must satisfy ``Shard.is_light``."""
    out = np.empty(histogram.shape, np.int32) if out is None else out
    np.multiply(histogram[:, 0], 1 / QUANTUM, out=out[:, 0], casting="unsafe")
    out[:, 1] = histogram[:, 1]
    return out


def best_split(
    histogram: np.ndarray, allowed: np.ndarray, min_leaf_samples: int
) -> Split:
    """Find the split among the ``allowed`` inputs that reduces the squared error most.

    Ties are broken in favour of the most recent input. The gain is 0 if no split is possible.
    """
    total, count = histogram[:, :, 0].sum(axis=0).tolist()
    prefix_sums = np.zeros((_BINS_AT_ONCE, *histogram.shape[1:]), histogram.dtype)
    left = np.empty((2, _BINS_AT_ONCE, len(allowed)), np.float32)
    running_sum = prefix_sums[-1]
    input_gains = np.zeros(len(allowed), np.float32)
    for bin_batch in histogram.reshape(-1, *prefix_sums.shape):
        for cells, prefix_sum in zip(bin_batch, prefix_sums):
            running_sum = np.add(running_sum, cells, prefix_sum)
        left[:] = prefix_sums.swapaxes(0, 1)
        gains = _split_gains(*left, total, count, min_leaf_samples)
        np.maximum(input_gains, gains.max(axis=0), out=input_gains)
    pos = _last_argmax(input_gains, allowed)
    sums, counts = (
        histogram[:, :, pos].cumsum(axis=0) * (_histogram_unit(histogram), 1.0)
    ).T
    threshold = _split_gains(sums, counts, sums[-1], count, min_leaf_samples).argmax()
    score = input_gains[pos] * allowed[pos]
    return _build_split(
        score, pos, threshold, sums[threshold], counts[threshold], sums[-1], counts[-1]
    )


def _histogram_unit(histogram: np.ndarray) -> float:
    return QUANTUM if is_fixed_point(histogram) else 1.0


def _subset_masks(inputs: np.ndarray) -> np.ndarray:
    """For each node, sample and input, return the bitmask of samples at or below that value."""
    n, mask_bytes = inputs.shape[1], []
    for offset in range(0, n, 8):
        mask_bytes.append(bits := np.zeros(inputs.shape, np.uint8))
        for i in reversed(range(offset, min(offset + 8, n))):
            bits += bits
            bits += (inputs[:, i, None] <= inputs).view(np.uint8)
    return mask_bytes[0] if n <= 8 else mask_bytes[1] * np.uint16(256) + mask_bytes[0]


def _split_gains(
    sums: np.ndarray,
    counts: np.ndarray,
    total: ArrayLike,
    count: ArrayLike,
    min_leaf_samples: int,
) -> np.ndarray:
    """Score splits in float32 from left ``sums`` and ``counts``, overwriting those if float32."""
    scores = sums.astype(np.float32, copy=False)
    counts = counts.astype(np.float32, copy=False)
    scratch = counts * np.float32(total / (count + (count == 0)))
    scores -= scratch
    scores *= scores
    np.subtract(np.float32(count), counts, out=scratch)
    counts *= scratch
    if min_leaf_samples > 1:
        min_product = min_leaf_samples * np.maximum(
            count - min_leaf_samples, min_leaf_samples
        )
        scores *= counts >= np.float32(min_product)
    # np.maximum is several times faster on two arrays than on an array and a scalar.
    scratch.fill(1)
    scores /= np.maximum(counts, scratch, out=counts)
    return scores


def _last_argmax(gains: np.ndarray, allowed: np.ndarray) -> int:
    return len(gains) - 1 - int((gains * allowed)[::-1].argmax())


def _build_split(
    rank: float,
    pos: int,
    limit: int,
    left_sum: float,
    n_left: float,
    total: float,
    count: float,
) -> Split:
    n_right, gain = count - n_left, 0.0
    if rank > 0 and n_left and n_right:
        gain = (left_sum * count - total * n_left) ** 2 / (n_left * n_right * count)
    child_stats = map(float, (left_sum, n_left, total - left_sum, n_right))
    return Split(float(gain), pos, int(limit), *child_stats)
