"""Materialize intermediate tables to shared storage so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from stationcast.sources.versions import SnapshotTable
from stationcast.workspace import new_scratch_path

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` to a new directory in shared storage and read it back."""
    return _write_and_read(df, new_scratch_path(df.sparkSession, purpose))


def read_or_build(
    table: SnapshotTable, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Read ``table``, first publishing a version from ``build`` unless the latest has ``label``."""
    if not table.is_current(label):
        writer = build().write.format("parquet").option("compression", "zstd")
        with releasing_shuffles(table.spark):
            table.publish(writer, label)
    return table.read()


class ScratchDir:
    """A temporary directory in shared storage, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._n_tables = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in this directory and read it back."""
        return _write_and_read(df, self.new_path())

    def new_path(self) -> str:
        """Return an unused path in this directory."""
        self._n_tables += 1
        return f"{self._folder}/{self._n_tables}"

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a table that grows with the corpus is not broadcast.

    Spark estimates size from the compressed files, which can be 20x smaller than the in-memory data.
    """
    return df.hint("merge")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each action instead of at garbage collection."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    with releasing_shuffles(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
