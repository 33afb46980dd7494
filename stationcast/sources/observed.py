"""Tables that collect metrics during writes using ``DataFrame.observe``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.types import StructType

from stationcast.sources.tables import create_small_df
from stationcast.sources.versions import SnapshotTable


class ObservedMetrics:
    """Aggregate metrics collected during a plan's single action, without an extra scan.

    Attach them after the plan's last shuffle. Spark counts each task of the final stage once, but
    counts an earlier stage again whenever it is sampled for a sort or rerun after executor loss.
    """

    def __init__(self):
        self._observations, self._fields = [], []

    def take(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Return ``df`` with the named aggregates attached as observed metrics."""
        self._observations.append(Observation())
        self._fields += df.agg(*aggregates).schema.fields
        return df.observe(self._observations[-1], *aggregates)

    def result(self) -> tuple[tuple, str]:
        """Block until the action completes, then return the metric values and their DDL schema."""
        values = {
            name: value
            for observation in self._observations
            for name, value in observation.get.items()
        }
        schema = StructType(self._fields).toNullable()
        return tuple(values[name] for name in schema.names), schema.toDDL()


class ObservedTable(SnapshotTable):
    """A snapshot table whose versions are committed only once their write metrics are saved."""

    def build_once(
        self, build_fn: Callable[[ObservedMetrics], DataFrame], label: str
    ) -> DataFrame:
        """Write the output and metrics of ``build_fn``, unless ``label`` is already current."""

        def write_version(path: str) -> None:
            metrics = ObservedMetrics()
            no_success_marker_options = {
                "mapreduce.fileoutputcommitter.marksuccessfuljobs": False
            }
            build_fn(metrics).write.options(**no_success_marker_options).parquet(path)
            metric_values, schema = metrics.result()
            # Spark skips underscore-prefixed paths when reading the table data.
            create_small_df(self.spark, [metric_values], schema).write.parquet(
                f"{path}/_figures"
            )

        if not self.is_current(label):
            self.publish_with(write_version, label)
        return self.read()

    def figures(self) -> dict[str, object]:
        """Return the write metrics of the latest version."""
        return (
            self.spark.read.parquet(f"{self.latest()}/_figures/*.parquet")
            .first()
            .asDict()
        )
