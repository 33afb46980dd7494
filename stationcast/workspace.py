"""Execution helpers for shared checkpoint and output storage, caching and stage parallelism."""

import logging
import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

T = TypeVar("T")


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster must name one, because
    every executor has to see the same files.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="stationcast-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, and log it so that its contents can be found."""
    path = f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    log.info("Storing stages and results in %s", path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def defaulting_to(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` for the config keys that the session has not already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def compute_task_count(
    spark: SparkSession, n_rows: int, min_rows_per_task: int, max_rows_per_task: int
) -> int:
    """Compute a task count that uses all cores evenly, within bounds on the rows per task.

    Adaptive query execution sizes stages by input bytes, which is a poor fit for windowing and
    training: both are compute-heavy on small inputs.
    """
    cores = spark.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / (cores * max_rows_per_task))
    return max(1, min(cores * n_waves, n_rows // min_rows_per_task))


def spread(df: DataFrame, tasks_per_core: float = 0.5) -> DataFrame:
    """Repartition a scan across all cores if it has at most ``tasks_per_core`` tasks per core.

    Use this before expensive text processing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    has_few_partitions = df.rdd.getNumPartitions() <= cores * tasks_per_core
    return df.repartition(cores) if has_few_partitions else df


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent actions concurrently so that short stages do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
