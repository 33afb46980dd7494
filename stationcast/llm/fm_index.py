"""An FM-index over integer sequences, with matching statistics computed by backward search.

The index stores neither the texts nor their suffix array. It holds their Burrows-Wheeler transform
in a bit-packed wavelet tree, plus two compact arrays in range-minimum trees: the longest common
prefix (LCP) array, to shorten a match (Ohlebusch, Gog and Kügel, 2010), and the owner ranks,
to find its smallest owner. Queries are vectorised and advance in lockstep.
"""

import numpy as np

# Branching factor of a range-minimum tree: the number of values per block minimum.
BLOCK_SIZE = 8

_BLOCK_OFFSETS = np.arange(BLOCK_SIZE)[:, None]
_LOW_BIT_MASKS = np.array([2**bit - 1 for bit in range(32)])


class WaveletTree:
    """Rank queries on a sequence, with each level's nodes concatenated (a wavelet matrix)."""

    def __init__(self, symbols: np.ndarray):
        self.n_bits = int(symbols.max()).bit_length()
        self._levels = []
        for bit in range(self.n_bits):
            is_set = (symbols >> bit & 1).astype(bool)
            padded = np.append(is_set, np.zeros(32 - len(is_set) % 32, bool))
            bits = np.packbits(padded, bitorder="little").view("<u4").astype(np.int64)
            ones = np.bitwise_count(bits).astype(np.int64)
            # Each word has 32 data bits in its low half and all earlier words' popcount above them.
            self._levels.append(
                ((ones.cumsum() - ones) << 32 | bits, len(symbols) - ones.sum())
            )
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])

    def sorted_position(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the count of smaller symbols, plus equal ones before each end."""
        for bit, (words, n_zeros) in enumerate(self._levels):
            word = words.take(ends >> 5)
            ones = (word >> 32) + np.bitwise_count(
                word & _LOW_BIT_MASKS.take(ends & 31)
            )
            zeros = ends - ones
            ends = zeros + (ones + n_zeros - zeros & -(symbols >> bit & 1))
        return ends


class RangeMinTree:
    """A tree of block minima over non-negative integers, stored in the smallest dtype that fits."""

    def __init__(self, values: np.ndarray):
        self.values = values.astype(np.min_scalar_type(values.max()))
        if len(values) > BLOCK_SIZE:
            self._blocks = RangeMinTree(
                np.minimum.reduceat(values, range(0, len(values), BLOCK_SIZE))
            )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each range ``[start, end)``. Ranges must be non-empty."""
        minima = np.minimum(self.values[starts], self.values[ends - 1])
        wide = np.flatnonzero(ends - starts > 2)
        first, last = starts[wide], ends[wide] - 1
        edge_indices = np.minimum(first + _BLOCK_OFFSETS, last), np.maximum(
            last - _BLOCK_OFFSETS, first
        )
        minima[wide] = self.values.take(np.vstack(edge_indices)).min(axis=0)
        if (multi_block := np.flatnonzero(last - first >= 2 * BLOCK_SIZE)).size:
            inner_minima = self._blocks.between(
                first[multi_block] // BLOCK_SIZE + 1, last[multi_block] // BLOCK_SIZE
            )
            minima[wide[multi_block]] = np.minimum(
                minima[wide[multi_block]], inner_minima
            )
        return minima

    def nearest_below(
        self, starts: np.ndarray, bounds: np.ndarray, step: int
    ) -> np.ndarray:
        """Return the index of the nearest value below each bound, searching from each start.

        ``step`` is the search direction, 1 or -1. Such a value must exist.
        """
        indices, is_found = self._scan(starts, bounds, step)
        if (pending := np.flatnonzero(~is_found)).size:
            blocks = self._blocks.nearest_below(
                starts[pending] // BLOCK_SIZE + step, bounds[pending], step
            )
            scan_starts = blocks * BLOCK_SIZE + (BLOCK_SIZE - 1) * (step < 0)
            indices[pending], _ = self._scan(scan_starts, bounds[pending], step)
        return indices

    def _scan(
        self, starts: np.ndarray, bounds: np.ndarray, step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        is_below = (
            self.values.take(starts + step * _BLOCK_OFFSETS, mode="clip") < bounds
        )
        return starts + step * is_below.argmax(axis=0), is_below.any(axis=0)


class FMIndex:
    """An FM-index of the texts concatenated in ``symbols``. All symbols must be positive.

    Each text has a length and an integer owner. The index takes about eight bytes per symbol, and
    a few dozen during construction.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, owners: np.ndarray):
        text = np.insert(symbols.astype(np.int32), lengths.cumsum(), 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._shared = RangeMinTree(np.append(lcp, 0))
        self._owners, owner_ranks = np.unique(owners, return_inverse=True)
        self._first_owner = RangeMinTree(
            np.repeat(owner_ranks, lengths + 1)[suffix_array]
        )

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, before: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match that starts at each position of each query.

        Only texts whose owner is less than the query's ``before`` value are considered.
        """
        statistics = np.zeros(len(symbols), np.int32)
        ends = lengths.cumsum()
        owner_limit = self._owners.searchsorted(before)
        zeros = np.zeros_like(ends)
        initial_high = np.full_like(ends, self._size)
        state = np.stack(
            [ends - 1, ends - lengths, owner_limit, zeros, zeros, initial_high]
        )
        while (state := state[:, state[0] >= state[1]]).size:
            pos, _, owner_limit, match_len, low, high = state
            symbol = symbols[pos].astype(np.int64)
            new_low, new_high = self._transform.sorted_position(symbol, state[4:])
            extends = (new_low < new_high) & (symbol >> self._transform.n_bits == 0)
            extends[extends] = (
                self._first_owner.between(new_low[extends], new_high[extends])
                < owner_limit[extends]
            )

            retry = np.flatnonzero(~extends & (match_len > 0))
            match_len[retry], low[retry], high[retry] = self._shortened(
                low[retry], high[retry]
            )

            low[extends], high[extends] = new_low[extends], new_high[extends]
            match_len += extends
            statistics[pos] = match_len
            pos -= 1
            pos[retry] += 1
        return statistics

    def _shortened(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the length and interval of each match's longest prefix with more occurrences."""
        length = np.maximum(self._shared.values[low], self._shared.values[high])
        parent_low = np.zeros_like(low)
        parent_high = np.full_like(high, self._size)
        nonzero = np.flatnonzero(length)
        parent_low[nonzero] = self._shared.nearest_below(
            low[nonzero], length[nonzero], -1
        )
        parent_high[nonzero] = self._shared.nearest_below(
            high[nonzero], length[nonzero], 1
        )
        return length, parent_low, parent_high


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and the longest common prefix (LCP) array by prefix doubling.

    Each 0 terminates a text and is treated as a unique symbol, so the number of rounds depends on
    the length of the longest text, not on the number of texts.
    """
    n_texts = np.count_nonzero(text == 0)
    ranks = [np.where(text == 0, (text == 0).cumsum(), text + n_texts).astype(np.int32)]
    while len(ranks) == 1 or ranks[-1].max() < len(text):
        rank_pairs = ranks[-1].astype(np.int64) << 32 | np.roll(
            ranks[-1], -(1 << len(ranks) - 1)
        )
        suffix_array = rank_pairs.argsort()
        ranks.append(np.empty_like(text))
        ranks[-1][suffix_array] = (
            np.diff(rank_pairs[suffix_array], prepend=0) > 0
        ).cumsum()
    lcp = np.zeros(len(text), np.int32)
    for level in reversed(range(len(ranks) - 1)):
        rank = ranks[level]
        lcp[1:] += (
            rank[suffix_array[1:] + lcp[1:]] == rank[suffix_array[:-1] + lcp[1:]]
        ) << level
    return suffix_array, lcp
