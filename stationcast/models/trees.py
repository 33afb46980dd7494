"""A single regression tree over sliding windows, with row and feature subsampling.

During training, a tree is a mapping from node paths, such as ``"LRL"``, to the best split at each
node. Any task can add entries, and ``Tree.of`` converts the mapping to arrays for prediction.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from heapq import heappop, heappush
from typing import NamedTuple, Self

import numpy as np

from stationcast.models.histograms import (
    NUM_BINS,
    FEW_SAMPLES,
    QUANTUM,
    PartHistograms,
    HistogramCache,
    Shard,
    Split,
    best_split,
    is_fixed_point,
    to_fixed_point,
)

# Leaves have ``left == 0``. A right child is stored at index ``left + 1``.
NODE_DTYPE = np.dtype(
    [(name, "i4") for name in ("pos", "bin", "left", "depth")]
    + [(name, "f8") for name in ("value", "gain")]
)
ROOT = 0


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for gradient boosting if ``learning_rate`` is set, else for a random forest.

    ``sample_share`` and ``input_share`` are the row and feature fractions, resampled for each tree.

    Boosting searches the splits of ``wave`` rounds at once; with 1, the rounds run sequentially.

    A forest skips bootstrapping for nodes with more than ``trunk_samples`` samples, as resampling
    would barely change their splits. Its trees therefore share their top levels (Gieseke and Igel,
    2018), unless ``trunk_samples`` is infinite.
    """

    n_trees: int
    max_depth: int | None = None
    max_leaves: int | None = None
    learning_rate: float | None = None
    sample_share: float = 1.0
    input_share: float = 1.0
    min_leaf_samples: int = 1
    seed: int = 42
    wave: int = 1
    trunk_samples: float = 100_000

    def __post_init__(self) -> None:
        if self.max_depth is None and self.max_leaves is None:
            raise ValueError("Limit the trees by max_depth or max_leaves")

    @property
    def is_forest(self) -> bool:
        return self.learning_rate is None

    @property
    def most_leaves(self) -> int:
        return self.max_leaves or 2**self.max_depth

    def draws_from(self, node_weight: float) -> bool:
        """Return whether a node of this size uses per-tree sample weights."""
        return (
            node_weight <= self.trunk_samples
            if self.is_forest
            else self.sample_share < 1
        )

    def sample_weights(self, tree_id: int, ids: np.ndarray) -> np.ndarray:
        """Return 0/1 subsampling weights for boosting, or Poisson bootstrap counts for a forest.

        Poisson counts approximate bootstrap resampling on a large table.
        """
        draws = self._uniform(tree_id, ids)
        fraction = self.sample_share
        if not self.is_forest:
            return (draws < fraction).astype(int)
        poisson_pmf = np.cumprod([np.exp(-fraction), *fraction / np.arange(1, 10)])
        return np.searchsorted(poisson_pmf.cumsum(), draws)

    def allowed_inputs(self, tree_id: int, n_inputs: int) -> np.ndarray:
        """Return a random mask of the features that a tree may split on."""
        return self._uniform(tree_id, np.arange(n_inputs)) < self.input_share

    def _uniform(self, tree_id: int, ids: np.ndarray) -> np.ndarray:
        """Hash ids into [0, 1), so a tree's sampling is deterministic across tasks and retries."""
        offset, *factors = np.random.SeedSequence([self.seed, tree_id]).generate_state(
            3, np.uint64
        )
        hashes = ids.astype(np.uint64) + offset
        for factor in factors:
            hashes = (hashes ^ (hashes >> np.uint64(31))) * (factor | np.uint64(1))
        return (hashes >> np.uint64(11)) * 2.0**-53


class OpenLeaf(NamedTuple):
    """A leaf awaiting split search, shared by the trees whose ids are in ``numbers``.

    ``tests`` holds ``pos * NUM_BINS + bin`` for each split along ``path``. ``weight`` is the
    approximate sample count, capped at the parent's weight.
    """

    numbers: Sequence[int]
    path: str
    tests: Sequence[int]
    weight: float

    def children(self, split: Split) -> Iterator["OpenLeaf"]:
        """Yield the left and right child leaves produced by ``split``."""
        conditions = (*self.tests, int(split.pos * NUM_BINS + split.bin))
        for side, weight in (("L", split.left_count), ("R", split.right_count)):
            yield OpenLeaf(
                self.numbers, self.path + side, conditions, min(weight, self.weight)
            )


@dataclass(frozen=True)
class Tree:
    """A regression tree that predicts from binned features."""

    nodes: np.ndarray = field(default_factory=lambda: np.zeros(1, NODE_DTYPE))

    @classmethod
    def of(cls, splits: Mapping[str, Split], settings: TreeSettings) -> Self:
        """Build a tree from a mapping of node paths to splits."""
        root = splits[""]
        mean = (root.left_sum + root.right_sum) / max(
            root.left_count + root.right_count, 1
        )
        nodes = [(0, 0, 0, 0, mean, 0.0)]
        index_by_path = {"": ROOT}
        for path in resolve_split_paths(splits, settings)[0]:
            split, idx = splits[path], index_by_path[path]
            nodes[idx] = (
                split.pos,
                split.bin,
                len(nodes),
                len(path),
                nodes[idx][4],
                split.gain,
            )
            for side, (total, count) in (("L", split[3:5]), ("R", split[5:7])):
                index_by_path[path + side] = len(nodes)
                nodes.append((0, 0, 0, len(path) + 1, total / count, 0.0))
        return cls(np.array(nodes, NODE_DTYPE))

    def leaves(self, bins: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the leaf index of each sample."""
        is_leaf = self.nodes["left"] == 0
        left = np.where(is_leaf, np.arange(len(is_leaf)), self.nodes["left"])
        thresholds = np.where(is_leaf, NUM_BINS, self.nodes["bin"]).astype(np.uint8)
        flat = bins.ravel()
        offsets = starts * bins.shape[1]
        positions = self.nodes["pos"].copy()
        idx = np.full(len(starts), ROOT)
        for _ in range(self.nodes["depth"].max()):
            idx = left.take(idx) + (
                flat.take(offsets + positions.take(idx)) > thresholds.take(idx)
            )
        return idx

    def predict(self, bins: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the leaf value of each sample."""
        return self.nodes["value"][self.leaves(bins, starts)]

    def with_values(self, values: np.ndarray) -> Self:
        """Return a copy with the same splits and new node values."""
        nodes = self.nodes.copy()
        nodes["value"] = values
        return type(self)(nodes)


def iter_splits_best_first(
    splits: Mapping[str, Split], settings: TreeSettings, root_path: str = ""
) -> Iterator[tuple[str, bool]]:
    """Yield the path of each node to split, and whether its children may be split further.

    The leaf with the highest gain is split first, regardless of depth, until the leaf limit is
    reached. A child is considered only if its split is in ``splits`` when the generator resumes.
    """
    heap, new_paths = [], [root_path]
    for n_leaves in range(2, settings.most_leaves + 1):
        for path in new_paths:
            if path in splits and splits[path].gain > QUANTUM:
                heappush(heap, (-splits[path].gain, path))
        if not heap:
            return
        _, path = heappop(heap)
        can_expand = (
            n_leaves < settings.most_leaves and len(path) + 1 != settings.max_depth
        )
        yield path, can_expand
        new_paths = [path + "L", path + "R"] if can_expand else []


def resolve_split_paths(
    splits: Mapping[str, Split], settings: TreeSettings, root_path: str = ""
) -> tuple[list[str], list[str]]:
    """Return the paths of the selected splits and the paths still pending a split search.

    The tree is final once no paths are pending. Until then, a new split may replace a selected one.
    """
    order = list(iter_splits_best_first(splits, settings, root_path))
    reached = [
        root_path,
        *(path + side for path, can_expand in order if can_expand for side in "LR"),
    ]
    return [path for path, _ in order], [path for path in reached if path not in splits]


def grow(
    shard: Shard,
    settings: TreeSettings,
    tree_id: int,
    root_path: str = "",
    min_gain: float = 0.0,
    root_histogram: np.ndarray | None = None,
    cache: HistogramCache | PartHistograms | None = None,
) -> dict[str, Split]:
    """Find all splits of the subtree at ``root_path``, from a shard holding all its samples.

    Only the smaller child's histogram is built; its sibling's is derived by subtraction. With
    ``max_leaves`` set, the tree grows best-first until no remaining split reaches ``min_gain``.
    Otherwise the order does not matter, so it grows depth-first to hold the fewest histograms in
    memory. In that case, small nodes are deferred to the end and searched in batches of equal size.

    ``root_histogram`` is the histogram at ``root_path`` and may be overwritten. Other histograms
    are derived from ``cache``, if given.
    """
    source = cache or shard
    weights = settings.sample_weights(tree_id, shard.ids)
    constraints = (
        settings.allowed_inputs(tree_id, shard.n_inputs),
        settings.min_leaf_samples,
    )
    splits = {}
    pending = {}
    small_nodes = defaultdict(dict)
    buffer_pool = {True: [], False: []}

    def acquire_buffer(fixed_point: bool) -> np.ndarray | None:
        return buffer_pool[fixed_point].pop() if buffer_pool[fixed_point] else None

    def build_histogram(samples: np.ndarray, fixed_point: bool = False) -> np.ndarray:
        histogram_fn = source.narrow_histogram if fixed_point else source.histogram
        return histogram_fn(samples, weights, acquire_buffer(fixed_point))

    def release_buffer(histogram: np.ndarray | None) -> None:
        if histogram is not None:
            buffer_pool[is_fixed_point(histogram)].append(histogram)

    def find_split(
        path: str, samples: np.ndarray, histogram: np.ndarray | None
    ) -> None:
        if len(samples) > FEW_SAMPLES:
            if not is_fixed_point(histogram) and shard.is_light(samples, weights):
                release_buffer(histogram)
                histogram = to_fixed_point(histogram, acquire_buffer(fixed_point=True))
            splits[path], pending[path] = best_split(histogram, *constraints), (
                samples,
                histogram,
            )
            return
        release_buffer(histogram)
        if settings.max_leaves or path == root_path:
            [splits[path]] = shard.split_few(samples[None], weights, *constraints)
            pending[path] = samples, None
        else:
            small_nodes[len(samples)][path] = samples

    def can_split_children(path: str) -> bool:
        return splits[path].gain > QUANTUM and len(path) + 1 != settings.max_depth

    def expand_node(path: str) -> None:
        split, (samples, histogram) = splits[path], pending.pop(path)
        if can_split_children(path):
            goes_right = shard.goes_right(samples, split.pos, split.bin)
            children = [
                (path + "L", samples[~goes_right]),
                (path + "R", samples[goes_right]),
            ]
            smaller, larger = sorted(children, key=lambda child: len(child[1]))
            smaller_histogram = None
            if len(smaller[1]) > FEW_SAMPLES:
                smaller_histogram = build_histogram(
                    smaller[1], is_fixed_point(histogram)
                )
                histogram -= smaller_histogram
            elif len(larger[1]) > FEW_SAMPLES:
                shard.take_out(smaller[1], weights, histogram)
            find_split(*larger, histogram)
            find_split(*smaller, smaller_histogram)
        else:
            release_buffer(histogram)

    def find_splits_batched(nodes: Mapping[str, Sequence[int]]) -> None:
        samples = np.array(list(nodes.values()))
        best_splits = shard.split_few(samples, weights, *constraints)
        splits.update(zip(nodes, best_splits))
        conditions = np.array([(split.pos, split.bin) for split in best_splits])
        goes_right = shard.goes_right(samples, conditions[:, :1], conditions[:, 1:])
        left_first = np.take_along_axis(
            samples, goes_right.argsort(stable=True), axis=1
        ).tolist()
        for path, node_samples, n_left in zip(
            nodes, left_first, (~goes_right).sum(axis=1).tolist()
        ):
            if can_split_children(path):
                small_nodes[n_left][path + "L"] = node_samples[:n_left]
                small_nodes[len(node_samples) - n_left][path + "R"] = node_samples[
                    n_left:
                ]

    in_bag = np.flatnonzero(weights)
    find_split(
        root_path,
        in_bag,
        build_histogram(in_bag) if root_histogram is None else root_histogram,
    )
    if settings.max_leaves:
        for path, can_expand in iter_splits_best_first(splits, settings, root_path):
            if splits[path].gain < min_gain:
                break
            if can_expand:
                expand_node(path)
    else:
        while pending:
            expand_node(next(reversed(pending)))
        for size in range(FEW_SAMPLES, 1, -1):
            if small_nodes[size]:
                find_splits_batched(small_nodes[size])
    return splits


def sum_tree_predictions(
    trees: Sequence[Tree], bins: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Sum the predictions of ``trees``, returning zeros if there are none."""
    return sum((tree.predict(bins, starts) for tree in trees), np.zeros(len(starts)))
