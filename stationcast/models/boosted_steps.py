"""A nonlinear multi-step forecaster: gradient-boosted trees with a categorical station feature.

The trees are trained incrementally on windows, with early stopping on the validation loss, then
saved and applied as an MLlib model. MLlib's own training would materialize a feature vector for
every step of every window, cannot resume a fit, and stops at the first round without improvement.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, islice
from typing import Self

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.models.gbt_files import save_gbt
from stationcast.models.stages import EarlyStopping
from stationcast.models.step_rows import (
    StepWindows,
    input_names,
    step_rows,
    step_strips,
)
from stationcast.models.step_trees import (
    BLOCK_SCHEMA,
    Block,
    Blocks,
    Cells,
    StepTree,
    centred,
)
from stationcast.models.tasks import Batches, rebatch
from stationcast.models.trees import TreeSettings
from stationcast.models.window_set import SQUARED, WindowSet
from stationcast.operators.scaling import encode_static, build_category_index
from stationcast.workspace import cached, materialize, compute_task_count

MIN_TASK_WINDOWS = 15_000
MAX_TASK_WINDOWS = 1_000_000
# Residuals are re-cached after this many rounds. In between, every pass applies the newer trees.
ROUNDS_PER_CACHE = 5
# Send blocks to Python one at a time: building large Arrow batches costs more than aggregating them.
PASS_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


@dataclass(frozen=True)
class StationCategories:
    """Category index of the training stations. Unseen stations share one extra category."""

    codes: DataFrame

    @classmethod
    def of(cls, training: WindowSet) -> Self:
        """Index the stations that have training windows."""
        return cls(materialize(build_category_index(training.strips, "station")))

    @cached_property
    def unknown(self) -> int:
        """The category assigned to unseen stations."""
        return self.codes.count()

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the ``category`` and ``is_known`` columns."""
        index = F.col("station_index")
        columns = {
            "category": F.nvl(index, F.lit(self.unknown)),
            "is_known": index.isNotNull(),
        }
        return (
            encode_static(df, self.codes, "station")
            .withColumns(columns)
            .drop("station_index")
        )

    def with_features(self, df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Add the MLlib feature vector, marking the station as nominal for categorical splits."""
        values = F.concat(
            F.array("category", "step"), F.col("inputs").cast("array<int>")
        )
        attributes = {
            "nominal": [{"idx": 0, "name": "station", "num_vals": self.unknown + 1}],
            "numeric": [
                {"idx": i, "name": name} for i, name in enumerate(["step", *names], 1)
            ],
        }
        metadata = {"ml_attr": {"attrs": attributes, "num_attrs": len(names) + 2}}
        return df.select(
            "*", array_to_vector(values).alias("features", metadata=metadata)
        )


@dataclass(frozen=True)
class StepModel:
    """Boosted trees that forecast every step of one target, with their station category index."""

    target: str
    trees: GBTRegressionModel
    categories: StationCategories

    def forecast(self, windows: WindowSet) -> DataFrame:
        """Return one forecast row per window and step, in the target's original units."""
        df = self.categories.attach(step_rows(windows, self.target))
        df = self.categories.with_features(df, input_names(windows.roles, self.target))
        return self.trees.transform(df).select(
            "station",
            "origin_idx",
            F.lit(self.target).alias("target"),
            "step",
            "is_known",
            "y_true",
            "y_last",
            (F.col("y_last") + F.col("prediction")).alias("y_pred"),
            F.lit(self.trees.getNumTrees).alias("n_trees"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, target: str) -> Self:
        """Load the model that ``StepFit.save`` wrote for a target."""
        trees = GBTRegressionModel.read().session(spark).load(f"{path}/trees")
        return cls(
            target, trees, StationCategories(spark.read.parquet(f"{path}/categories"))
        )


@dataclass(frozen=True)
class StepFit:
    """The trees up to the stage selected by early stopping, and each stage's validation loss."""

    trees: Sequence[StepTree]
    cells: Cells
    categories: StationCategories
    losses: list[float]
    kept_stage: int

    def save(self, path: str) -> None:
        """Write the trees and the category index to a new directory."""
        index_df = self.categories.codes
        save_gbt(index_df.sparkSession, self.trees, self.cells, f"{path}/trees")
        index_df.write.parquet(f"{path}/categories")


@dataclass(frozen=True)
class BoostedForecaster:
    """Trains gradient-boosted trees with the given hyperparameters.

    The station is masked in ``unknown_share`` of the training windows, so the unknown category
    learns the patterns common to all stations. Its predictions would otherwise be arbitrary.
    """

    rounds_per_stage: int = 1
    learning_rate: float = 0.2
    max_depth: int = 5
    min_leaf_rows: int = 100
    sample_share: float = 0.8
    unknown_share: float = 0.1
    seed: int = 42

    def fit(
        self,
        training: WindowSet,
        validation: WindowSet,
        categories: StationCategories,
        target: str,
        loss: str,
        stopping: EarlyStopping,
        n_fits: int = 1,
    ) -> StepFit:
        """Train on all steps of all training windows. Both window sets must be non-empty.

        Losses are RMSE or MAE, in the target's original units. The cores are divided among the
        ``n_fits`` concurrent fits: a pass is so short that, with one task per core for each fit,
        task startup overhead would dominate.
        """
        per_stage, trees = self.rounds_per_stage, []
        n_rounds = stopping.max_stages * per_stage
        train_blocks = self._blocks(
            training, categories, target, self.unknown_share, n_rounds, n_fits
        )
        val_blocks = self._blocks(validation, categories, target, 0.0, 0, n_fits)

        def evaluate_stages(rounds: Iterator[StepTree]) -> Iterator[tuple[int, float]]:
            """Yield validation losses, batching the stages that must run before training can stop."""
            losses = []
            pending_stages = batched(rounds, per_stage)
            while new_stages := list(
                islice(pending_stages, stopping.still_needed(losses))
            ):
                errors = val_blocks.less(trees).errors_after(
                    new_stages, 2 if loss == SQUARED else 1
                )
                for stage, error in zip(new_stages, errors):
                    trees.extend(stage)
                    losses.append(error)
                    yield len(losses), error

        with closing(self._rounds(train_blocks, loss, n_rounds)) as rounds:
            result = stopping.run(evaluate_stages(rounds))
        best_trees = trees[: result.weights * per_stage]
        return StepFit(
            best_trees, train_blocks.cells, categories, result.losses, result.weights
        )

    def _rounds(
        self, train_blocks: Blocks, loss: str, n_rounds: int
    ) -> Iterator[StepTree]:
        """Fit the first tree to the labels without shrinkage, and the rest to the loss gradient."""
        settings = TreeSettings(
            n_rounds,
            max_depth=self.max_depth,
            learning_rate=self.learning_rate,
            sample_share=self.sample_share,
            min_leaf_samples=self.min_leaf_rows,
            seed=self.seed,
        )
        # Absolute loss takes fixed-size steps, so scale the labels to a magnitude of about 1.
        scale = train_blocks.error(1) or 1.0
        limits = train_blocks.limits()
        trees = []

        def scale_residuals(residuals: np.ndarray) -> np.ndarray:
            return residuals / scale

        def compute_signs(residuals: np.ndarray) -> np.ndarray:
            return 1.0 - 2.0 * (residuals < 0)

        for round_ids in batched(range(n_rounds), ROUNDS_PER_CACHE):
            blocks = train_blocks.less(trees).settled()
            with cached(blocks.table):
                for round_id in round_ids:
                    label_fn = (
                        compute_signs
                        if round_id and loss != SQUARED
                        else scale_residuals
                    )
                    nodes = blocks.less(trees[round_ids[0] :]).grow(
                        label_fn, settings, round_id
                    )
                    weight = scale * (self.learning_rate if round_id else 1.0)
                    trees.append(
                        StepTree([centred(node, limits) for node in nodes], weight)
                    )
                    yield trees[-1]

    def _blocks(
        self,
        windows: WindowSet,
        categories: StationCategories,
        target: str,
        unknown_share: float,
        n_rounds: int,
        n_fits: int,
    ) -> Blocks:
        """Materialize windows as blocks, with the target's change since the origin as residuals."""
        roles = windows.roles
        unknown_code = categories.unknown
        mask_rounds = {
            f"draws_{round_ids[0]}": round_ids
            for round_ids in batched(range(n_rounds), 8)
        }

        def pack_blocks(batches: Batches) -> Batches:
            for strips in rebatch(batches):
                batch = StepWindows(strips, roles, target)
                labels = (
                    np.subtract(batch.y_true, batch.y_last)
                    .reshape(-1, roles.span.future)
                    .T
                )
                if not np.isfinite(labels).all():
                    raise ValueError(f"Every value of {target} must be finite")
                ids = strips["ids"].combine_chunks().flatten().to_numpy()
                codes = strips["category"].to_numpy().repeat(strips["count"].to_numpy())
                masked_codes = np.where(
                    ids % 1000 / 1000 < unknown_share, unknown_code, codes
                )
                masks = [
                    strips[name].combine_chunks().flatten().to_numpy()
                    for name in mask_rounds
                ]
                bits = (
                    np.array(masks)
                    .astype(np.uint8)
                    .reshape(-1, *labels.T.shape)
                    .swapaxes(1, 2)
                )
                yield Block(
                    bits,
                    masked_codes.astype(np.int64),
                    batch.shared,
                    batch.by_step,
                    labels,
                ).to_row()

        origins = F.sequence("first_origin", "last_origin")
        ids = F.transform(
            origins, lambda origin: F.xxhash64(F.lit(self.seed), "station", origin)
        )
        strips = categories.attach(step_strips(windows, target, ids.alias("ids")))
        rows = F.sequence(F.lit(1), F.col("count") * roles.span.future)
        mask_cols = (
            self._draws(rows, round_ids).alias(name)
            for name, round_ids in mask_rounds.items()
        )
        blocks_df = materialize(
            strips.select("*", *mask_cols).mapInArrow(pack_blocks, BLOCK_SCHEMA)
        )
        sizing_args = n_fits * windows.count, MIN_TASK_WINDOWS, MAX_TASK_WINDOWS
        n_tasks = math.ceil(
            compute_task_count(blocks_df.sparkSession, *sizing_args) / n_fits
        )
        cells = Cells(
            unknown_code + 1, roles.span.future, len(input_names(roles, target))
        )
        return Blocks(blocks_df.coalesce(n_tasks), n_tasks, cells)

    def _draws(self, rows: Column, round_ids: Sequence[int]) -> Column:
        """Build a bitmask per strip row, with a bit set for each round that samples the row."""
        is_sampled = (
            F.rand(self.seed + round_id + 1) < self.sample_share
            for round_id in round_ids
        )
        bitmask = sum(flag.cast("int") * 2**i for i, flag in enumerate(is_sampled))
        return F.transform(rows, lambda _: bitmask)
