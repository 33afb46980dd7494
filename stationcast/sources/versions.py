"""Versioned output folders that are safe against interrupted or retried jobs.

Every write goes to a new numbered subfolder and is committed only once its ``_SUCCESS`` marker
exists. Writes are therefore atomic for readers, and nothing is ever overwritten or deleted. Each
folder supports only one writer at a time.
"""

import hashlib
from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationcast.sources.folders import glob, get_fs_and_path
from stationcast.workspace import cached, run_concurrently

# Each task writes one file per partition. Above this many cores, that creates enough small files
# to justify shuffling by partition first; Spark splits oversized shuffle partitions again.
MAX_WRITERS_WITHOUT_SHUFFLE = 32

_SUCCESS_MARKER = "_SUCCESS"
_PARTITION_COLUMN = "part"


class VersionedFolder:
    """A folder of versions, named ``v<number>`` or ``v<number>-<label>``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def finished(self) -> list[str]:
        """List the paths of the committed versions, oldest first."""
        return [
            marker.removesuffix(f"/{_SUCCESS_MARKER}")
            for marker in self._glob(f"v[0-9]*/{_SUCCESS_MARKER}")
        ]

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        versions = self._newest()
        if not versions:
            raise FileNotFoundError(f"No finished version in {self.path}")
        return versions[-1]

    def holds(self, label: str) -> bool:
        """Return whether a version with this label has been committed."""
        return bool(self._glob(f"v[0-9]*-{label}/{_SUCCESS_MARKER}"))

    def is_current(self, label: str) -> bool:
        """Return whether the latest committed version has this label."""
        return any(path.endswith(f"-{label}") for path in self._newest())

    def publish(self, writer: DataFrameWriter, label: str | None = None) -> str:
        """Write a new version with a configured writer and return its path."""
        path = self._next_path(label)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            path
        )
        return path

    def publish_with(
        self, write_fn: Callable[[str], None], label: str | None = None
    ) -> str:
        """Call ``write_fn`` with a new version's path, then commit all of its writes together."""
        path = self._next_path(label)
        write_fn(path)
        file_system, marker = get_fs_and_path(self.spark, f"{path}/{_SUCCESS_MARKER}")
        file_system.createNewFile(marker)
        return path

    def _newest(self) -> list[str]:
        """List the latest committed version, if any, without checking older versions."""
        for path in reversed(self._glob("v[0-9]*")):
            file_system, marker = get_fs_and_path(
                self.spark, f"{path}/{_SUCCESS_MARKER}"
            )
            if file_system.exists(marker):
                return [path]
        return []

    def _next_path(self, label: str | None) -> str:
        names = [path.rsplit("/", 1)[1] for path in self._glob("v[0-9]*")]
        next_version = (
            max((int(name[1:].split("-")[0]) for name in names), default=0) + 1
        )
        return f"{self.path}/v{next_version:09d}" + (f"-{label}" if label else "")

    def _glob(self, pattern: str) -> list[str]:
        return glob(self.spark, f"{self.path}/{pattern}")


class _ParquetFolder(VersionedFolder):
    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _scan(self, paths: list[str]) -> DataFrame:
        if self.schema is None:
            return self.spark.read.parquet(*paths or [self.latest()])
        if paths:
            return self.spark.read.schema(self.schema).parquet(*paths)
        null_exprs = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in self.schema
        ]
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)


class SnapshotTable(_ParquetFolder):
    """A table where each write is a full snapshot that replaces the previous one."""

    def read(self) -> DataFrame:
        """Read the latest version. If a schema is set, an unwritten table reads as empty."""
        return self._scan(self._newest())

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Write ``df`` as the new snapshot and return it read back from storage."""
        path = self.publish(df.write.format("parquet"), label)
        return self.spark.read.schema(df.schema).parquet(path)

    def read_or_build(self, build_fn: Callable[[], DataFrame], label: str) -> DataFrame:
        """Read the snapshot if its label matches this ``identity`` hash, otherwise rebuild it."""
        return (
            self.read() if self.is_current(label) else self.replace(build_fn(), label)
        )

    def superseded(self) -> list[str]:
        """List the versions that are no longer read, so the caller can clean them up."""
        return self.finished()[:-1]


class AppendTable(_ParquetFolder):
    """An append-only table."""

    def read(self) -> DataFrame:
        """Read the rows of all committed versions."""
        return self._scan(self.finished())

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df``, unless a write with the same label has already been committed."""
        if label is None or not self.holds(label):
            self.publish(df.write.format("parquet"), label)


class PartitionedTable(_ParquetFolder):
    """A table for upserts, where each write replaces only the affected partitions.

    ``partition_expr`` is a low-cardinality integer expression, such as the month, that never
    changes for a row. Rows can be inserted and updated, but a partition cannot be emptied.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_expr: Column,
    ):
        super().__init__(spark, path, schema)
        self._partition = partition_expr

    @property
    def partition(self) -> Column:
        """The expression that computes a row's partition key."""
        return self._partition

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default."""
        partition_paths = self._current()
        selected_keys = (
            partition_paths
            if partitions is None
            else partition_paths.keys() & partitions
        )
        return self._scan([partition_paths[key] for key in selected_keys])

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition keys in ``df``."""
        return {row[0] for row in df.select(self.partition).distinct().collect()}

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Replace the affected partitions with ``merge_fn(existing_df, updates_df)``.

        This is a no-op if a merge with the same label has already been committed.
        """
        if label is not None and self.holds(label):
            return
        if not self.finished():
            self.replace_partitions(merge_fn(self.read(), updates_df), label)
            return
        with cached(updates_df):
            if affected_partitions := self.partitions_of(updates_df):
                self.replace_partitions(
                    merge_fn(self.read(affected_partitions), updates_df), label
                )

    def replace_partitions(self, df: DataFrame, label: str | None = None) -> None:
        """Fully replace each partition present in ``df`` with its rows from ``df``."""
        self._write(df, self.partition, label)

    def superseded(self) -> list[str]:
        """List the partition folders that are no longer read, so the caller can clean them up."""
        return sorted(set(self._partition_folders()) - set(self._current().values()))

    def _write(self, df: DataFrame, partition_expr: Column, label: str | None) -> str:
        df = df.select(*self.schema.names, partition_expr.alias(_PARTITION_COLUMN))
        if self.spark.sparkContext.defaultParallelism > MAX_WRITERS_WITHOUT_SHUFFLE:
            df = df.hint("rebalance", _PARTITION_COLUMN)
        return self.publish(
            df.write.format("parquet").partitionBy(_PARTITION_COLUMN), label
        )

    def _current(self) -> dict[int, str]:
        return {int(path.rsplit("=", 1)[1]): path for path in self._partition_folders()}

    def _partition_folders(self) -> list[str]:
        committed_versions = set(self.finished())
        folders = self._glob(f"v[0-9]*/{_PARTITION_COLUMN}=*")
        return [
            path for path in folders if path.rsplit("/", 1)[0] in committed_versions
        ]


def identity(*inputs_and_settings: object) -> str:
    """Hash a stage's inputs and settings into a label that changes when any of them changes."""
    return hashlib.sha256(repr(inputs_and_settings).encode()).hexdigest()[:16]


def fingerprint_rows(df: DataFrame) -> str:
    """Fingerprint a DataFrame's schema and content, ignoring row order. Requires one full scan."""
    checksum = F.sum(F.xxhash64(*df.columns).cast("decimal(28)"))
    return identity(df.dtypes, *df.agg(F.count("*"), checksum).first())


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Fingerprint files under a path by name, size and modification time, without reading them."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return fingerprint_rows(files_df.drop("content"))


def write_snapshots(
    output_dir: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write independent tables concurrently to ``<output_dir>/<name>`` and read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = {
        name: partial(SnapshotTable(spark, f"{output_dir}/{name}").replace, df)
        for name, df in tables.items()
    }
    return run_concurrently(spark, writes)
