"""Helpers for applying models to strips inside Spark tasks and aggregating the task results."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.operators.samples import SampleSpan

# Maximum number of partial results merged at each node of the tree aggregation.
FAN_IN = 16
# Maximum number of strips a task unpacks at once, regardless of partition size.
SLICE_ROWS = 32

Batches = Iterator[pa.RecordBatch]


def strip_columns(span: SampleSpan) -> list[Column]:
    """Return the input columns of ``stack_strips``: flat array ``x``, sample offset and count."""
    offset = F.col("first_origin") - F.col("first_idx") - (span.past - 1)
    count = F.col("last_origin") - F.col("first_origin") + 1
    return [F.col("x"), offset.alias("skipped"), count.alias("count")]


def rebatch(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[pa.Table]:
    """Lazily split batches into tables of at most ``SLICE_ROWS`` rows."""
    for table in map(pa.table, batches):
        yield from (
            table.slice(start, SLICE_ROWS) for start in range(0, len(table), SLICE_ROWS)
        )


def stack_strips(strips: pa.Table, n_columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Stack strips into one matrix and return it with the start row of each sample."""
    flat = strips["x"].combine_chunks()
    row_counts = flat.value_lengths().to_numpy() // n_columns
    first_starts = row_counts.cumsum() - row_counts + strips["skipped"].to_numpy()
    rows = flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_columns)
    return rows, concat_ranges(first_starts, strips["count"].to_numpy())


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (counts.cumsum() - counts), counts) + np.arange(
        counts.sum()
    )


def per_strip(
    predict: Callable[[np.ndarray, np.ndarray], np.ndarray],
    span: SampleSpan,
    n_columns: int,
) -> Column:
    """Apply ``predict(rows, starts)`` to strips, returning an array of sample outputs per strip."""

    @F.arrow_udf("array<double>")
    def predict_udf(x: pa.Array, offset: pa.Array, count: pa.Array) -> pa.Array:
        strips = pa.table({"x": x, "skipped": offset, "count": count})
        values = np.concatenate(
            [predict(*stack_strips(batch, n_columns)) for batch in rebatch([strips])]
        )
        ends = np.append(0, count.to_numpy().cumsum()) * values[0].size
        return pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()), values.astype(float).ravel()
        )

    return predict_udf(*strip_columns(span))


def add_up(
    df: DataFrame, n_tasks: int, map_fn: Callable[[pa.Table], np.ndarray]
) -> np.ndarray:
    """Map each slice of the ``n_tasks`` partitions to a vector and return the sum.

    Uses tree aggregation, so that no step receives more than ``FAN_IN`` vectors.
    """

    def aggregate_partition(batches: Batches) -> Batches:
        vectors = map(map_fn, rebatch(batches))
        if (first := next(vectors, None)) is not None:
            yield _vector_to_batch(sum(vectors, first))

    def merge_partials(batches: Batches) -> Batches:
        if batches := list(batches):
            yield _vector_to_batch(sum_vectors(batches, "vector"))

    partials_df = df.mapInArrow(aggregate_partition, "vector binary")
    while n_tasks > FAN_IN:
        n_tasks = math.ceil(n_tasks / FAN_IN)
        tagged_df = partials_df.withColumn("task", F.spark_partition_id())
        partials_df = tagged_df.repartitionById(n_tasks, "task").mapInArrow(
            merge_partials, "vector binary"
        )
    return sum_vectors(partials_df.toArrow().to_batches(), "vector")


def sum_vectors(batches: Iterable[pa.RecordBatch], column: str) -> np.ndarray:
    """Sum the equal-length vectors serialised in a binary column."""
    return sum(
        np.frombuffer(cell.as_py()) for batch in batches for cell in batch[column]
    )


def _vector_to_batch(vector: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"vector": [vector.astype(float).tobytes()]})
