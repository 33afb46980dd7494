"""Tests for batched and staged boosting, best-first trees, validation curves and forest shuffles."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from stationcast.models.histograms import NUM_BINS, MANY_SAMPLES, Shard, quantise
from stationcast.models.trees import Tree, TreeSettings, grow
from stationcast.operators.samples import SampleSpan
from stationcast.operators.splits import TEST, VALIDATION
from tests.support import table, generate_weather_rows

SETTINGS = TreeSettings(
    n_trees=7,
    max_leaves=5,
    learning_rate=0.2,
    sample_share=0.8,
    input_share=0.7,
    wave=3,
)
ROWS = [
    *generate_weather_rows("WARM", 500, 0, level=30),
    *generate_weather_rows("COLD", 200, 1000, level=-5),
]
SPAN = SampleSpan(past=4, future=2)


def nodes(trees):
    return [tree.nodes.tolist() for tree in trees]


def test_max_leaves_allows_unbalanced_tree():
    bins = np.arange(NUM_BINS, dtype=np.uint8).repeat(20)[:, None]
    labels = np.where(
        bins[:, 0] < 16, -4000.0 + bins[:, 0] / 64, 4.0 ** (bins[:, 0] - 26.0)
    )
    indices = np.arange(len(bins))
    settings = TreeSettings(1, max_leaves=6, learning_rate=1.0)
    tree = Tree.of(
        grow(Shard(bins, indices, indices, labels, 1), settings, 0), settings
    )
    assert sorted(tree.nodes["depth"][tree.nodes["left"] == 0]) == [1, 2, 3, 4, 5, 5]


def test_paired_lag_histogram_matches_unpaired_histogram():
    rng = np.random.default_rng(0)
    n = 2 * MANY_SAMPLES - 2
    bins = rng.integers(NUM_BINS, size=(n + 3, 5), dtype=np.uint8)
    indices = np.arange(n)
    shard = Shard(bins, indices, indices, quantise(rng.normal(size=n)), 4)
    weights = rng.integers(1, 4, size=n)
    partial_histograms = (
        shard.histogram(half, weights) for half in np.split(indices, 2)
    )
    assert (shard.histogram(indices, weights) == sum(partial_histograms)).all()
