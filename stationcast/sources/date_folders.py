"""I/O for date-partitioned Parquet tables, where one load may touch thousands of partitions."""

import uuid
from collections.abc import Collection, Iterator
from datetime import date
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.sources.folders import get_fs_and_path
from stationcast.sources.page_files import scan_tasks
from stationcast.workspace import defaulting_to

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def append_by_date(df: DataFrame, partition_col: str, base_path: str) -> None:
    """Append rows to their date partitions. ``partition_col`` must not contain nulls."""
    rebalanced_df = df.hint("rebalance", partition_col)
    fs, hadoop_path = get_fs_and_path(df.sparkSession, base_path)
    uri = fs.makeQualified(hadoop_path).toUri()
    if uri.getScheme() == "file":
        _append_to_mounted_dir(
            rebalanced_df.sortWithinPartitions(partition_col),
            partition_col,
            uri.getPath(),
        )
    else:
        rebalanced_df.write.partitionBy(partition_col).parquet(base_path, mode="append")


def read_date_partitions(
    spark: SparkSession,
    base_path: str,
    schema: str,
    partition_col: str,
    dates: Collection[date],
) -> DataFrame:
    """Read the given date partitions, capping listing and scanning at a few tasks per core."""
    partition_paths = (f"{base_path}/{partition_col}={day}" for day in sorted(dates))
    n_tasks = scan_tasks(spark)
    with defaulting_to(spark, {_LISTING_PARALLELISM_KEY: str(n_tasks)}):
        df = (
            spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*partition_paths)
        )
    return df.coalesce(n_tasks)


def _append_to_mounted_dir(
    sorted_df: DataFrame, partition_col: str, base_path: str
) -> None:
    """Write files in the ``partitionBy`` layout to a directory mounted on every executor.

    Without its native library, Hadoop's writer spawns processes for each file and directory, and
    the driver then moves the files sequentially. Here each file is written to a hidden temporary
    path and renamed when complete. A retried task uses the same final name, so retries do not
    produce duplicate rows.
    """
    write_id = uuid.uuid4().hex

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        for day, day_batches in groupby(
            _split_batches_by_value(batches, partition_col), itemgetter(0)
        ):
            target_path = Path(
                base_path,
                f"{partition_col}={day}",
                f"part-{task_context.partitionId()}-{write_id}.parquet",
            )
            temp_path = target_path.with_name(
                f".{target_path.name}.{task_context.taskAttemptId()}"
            )
            target_path.parent.mkdir(parents=True, exist_ok=True)
            _, first_batch = next(day_batches)
            with pq.ParquetWriter(
                temp_path, first_batch.schema, use_dictionary=False
            ) as writer:
                writer.write_batch(first_batch)
                for _, batch in day_batches:
                    writer.write_batch(batch)
            temp_path.replace(target_path)
            yield pa.record_batch({"file": [str(target_path)]})

    output_df = sorted_df.withColumn(partition_col, F.col(partition_col).cast("string"))
    output_df.mapInArrow(write_partition, "file string").write.format("noop").mode(
        "append"
    ).save()


def _split_batches_by_value(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches where ``column`` changes, yielding each run's value and remaining columns."""
    for batch in batches:
        runs = pc.run_end_encode(batch[column])
        data_batch = batch.drop_columns(column)
        bounds = pairwise([0, *runs.run_ends.to_pylist()])
        for value, (start, end) in zip(runs.values.to_pylist(), bounds):
            yield value, data_batch.slice(start, end - start)
