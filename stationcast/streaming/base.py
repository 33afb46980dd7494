"""Base classes and shared configuration for streaming jobs.

These jobs accept arbitrarily late data, so their state cannot be expired by a watermark. It is
kept in Spark's RocksDB state store, where a micro-batch reads and writes only the affected keys,
regardless of the total state size.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stationcast.workspace import defaulting_to

# Default state store settings; values set on the session take precedence.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that writes to tables under ``path`` exactly once, even across restarts.

    ``tables`` names the standard tables that the job takes as input streams, in argument order.
    """

    tables: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.checkpoint = f"{path}/checkpoint"

    def start(self, *streams: DataFrame, **trigger_kwargs) -> StreamingQuery:
        """Start or resume the job, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        writer = self.writer(*streams).option("checkpointLocation", self.checkpoint)
        with defaulting_to(self.spark, STATE_STORE_CONFIG | self.source_settings()):
            return (
                writer.trigger(**trigger_kwargs) if trigger_kwargs else writer
            ).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        with defaulting_to(self.spark, self.source_settings()):
            self.start(*streams, availableNow=True).awaitTermination()
        return self.result()

    def source_settings(self) -> dict[str, str]:
        """Return default settings for reading the sources; session values take precedence."""
        return {}

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer that connects the input streams to the sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result. Safe to call while the job is running."""


class MergingJob(StreamJob):
    """A job whose micro-batches update or depend on previously stored data.

    Spark's checkpoint redelivers an interrupted micro-batch with the same batch ID. Writes are
    labelled with that ID, and tables skip committed labels, which makes retries idempotent.
    """

    output_mode = "append"

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        stream_writer = self.transform(*streams).writeStream.outputMode(
            self.output_mode
        )
        return stream_writer.foreachBatch(
            lambda batch_df, batch_id: self.apply(batch_df, f"batch{batch_id}")
        )

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch. Implementations must be idempotent."""


def replay(batch_df: DataFrame) -> None:
    """Run an already written micro-batch against a no-op sink so that Spark commits its state."""
    batch_df.write.format("noop").mode("append").save()
