"""Multi-step models of its own for each of many series that are small enough for a task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.values import is_finite
from stationcast.models.linear import LinearForecaster
from stationcast.models.stages import EarlyStopping
from stationcast.models.tasks import Batches
from stationcast.models.window_set import Roles, TaskWindows, Windows
from stationcast.operators.scaling import standardise_per_series
from stationcast.operators.series import unbounded_window
from stationcast.workspace import compute_task_count

MIN_TASK_ROWS, MAX_TASK_ROWS = 500, 100_000

_MODEL_SCHEMA = "target string, losses array<double>, coefficients array<float>"


@dataclass(frozen=True)
class SeriesModels:
    """How the series that ``key`` tells apart are trained and forecast, each alone."""

    key: str
    roles: Roles
    loss: str
    stopping: EarlyStopping
    forecaster: LinearForecaster

    def pack(
        self, rows: DataFrame, n_rows: int, training_end: Column, validation_end: Column
    ) -> DataFrame:
        """Standardise about ``n_rows`` indexed rows and gather each series into one row.

        The ends are the last ``idx`` of the training rows and of the one validation window, in
        terms of ``series_rows``. Of each target, the last origin's value and all later ones stay.
        """
        roles, idx = self.roles, F.col("idx")
        inputs = list(dict.fromkeys([*roles.past, *roles.future]))
        tasks = compute_task_count(
            rows.sparkSession, n_rows, MIN_TASK_ROWS, MAX_TASK_ROWS
        )
        series = unbounded_window(Window.partitionBy(self.key).orderBy("idx"))
        rows = rows.repartition(tasks, self.key).withColumn(
            "truth", F.struct(*roles.targets)
        )
        entry = F.struct("idx", F.array(*roles.columns).alias("x"), "truth")
        tail = F.slice("entries.truth", -(roles.span.future + 1), roles.span.future + 1)
        return (
            standardise_per_series(rows, inputs, idx <= training_end, series)
            .groupBy(self.key, "series_rows")
            .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
            .select(
                self.key,
                F.flatten("entries.x").alias("x"),
                training_end.alias("training_end"),
                validation_end.alias("validation_end"),
                *(tail[target].alias(target) for target in roles.targets),
            )
        )

    def train(self, packed: DataFrame) -> DataFrame:
        """Give, per series and ``target``, the kept ``coefficients`` and all stages' ``losses``."""
        needed = packed.select(self.key, "x", "training_end", "validation_end")
        schema = f"{packed.select(self.key).schema.toDDL()}, {_MODEL_SCHEMA}"
        return needed.mapInArrow(self._train_each, schema)

    def forecast(self, packed: DataFrame, models: DataFrame) -> DataFrame:
        """Give the lists ``y_true`` and ``y_pred`` of the last window, per series and target.

        Where absurd readings make a forecast overflow, the last known value stands in.
        """
        roles = self.roles
        span = self.roles.span
        predict = self.forecaster.predict

        def of_model(
            x: pa.ListScalar, target: str, coefficients: pa.ListScalar
        ) -> np.ndarray:
            window = self._windows(x, span.rows - 1, span.rows - 1)
            weights = {
                "coefficients": coefficients.values.to_numpy().reshape(-1, span.future)
            }
            return window.restored(predict(weights, window), target)[0]

        @F.arrow_udf("array<double>")
        def predicted(
            x: pa.Array, target: pa.Array, coefficients: pa.Array
        ) -> pa.Array:
            lists = list(map(of_model, x, target.to_pylist(), coefficients))
            return pa.array(lists, pa.list_(pa.float64()))

        n_values = span.rows * len(roles.columns)
        last = packed.withColumn("x", F.slice("x", -n_values, n_values))
        tail = F.coalesce(
            *(F.when(F.col("target") == name, F.col(name)) for name in roles.targets)
        )
        y_pred = F.transform(
            "y_pred", lambda y: F.when(is_finite(y), y).otherwise(tail[0])
        )
        return (
            models.join(last.hint("merge"), self.key)
            .withColumn("y_pred", predicted("x", "target", "coefficients"))
            .withColumns({"y_true": F.slice(tail, 2, span.future), "y_pred": y_pred})
            .select(self.key, "target", "y_true", "y_pred")
        )

    def _train_each(self, batches: Batches) -> Batches:
        for batch in batches:
            for key, x, training_end, validation_end in zip(*batch.columns):
                training = self._windows(
                    x, self.roles.span.rows - 1, training_end.as_py()
                )
                validation = self._windows(
                    x, validation_end.as_py(), validation_end.as_py()
                )
                yield self._train_one(
                    key, TaskWindows(training), TaskWindows(validation)
                )

    def _train_one(
        self, key: pa.Scalar, training: TaskWindows, validation: TaskWindows
    ) -> pa.RecordBatch:
        stages = self.forecaster.stages(training, validation, self.loss)
        fits = [self.stopping.run(of_target) for of_target in stages.values()]
        return pa.record_batch(
            {
                self.key: pa.repeat(key, len(fits)),
                "target": list(stages),
                "losses": [fit.losses for fit in fits],
                "coefficients": [
                    fit.weights["coefficients"].astype("f4").ravel() for fit in fits
                ],
            }
        )

    def _windows(self, x: pa.ListScalar, first_end: int, last_end: int) -> Windows:
        """Cut a packed series into the windows whose last rows lie in a range."""
        rows = x.values.to_numpy().reshape(-1, len(self.roles.columns))
        origins = np.arange(first_end, last_end + 1) - self.roles.span.future
        return Windows(self.roles, rows, origins)
