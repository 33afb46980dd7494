"""Tables for upserts, partitioned by month and station bucket, that add buckets as data grows.

With a fixed bucket count, correcting one station would rewrite a fixed fraction of a month,
regardless of the number of stations. Here it rewrites about ``PARTITION_BYTES``, or the station's
data for that month if that is larger.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Collection
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationcast.functions.clock import month_number
from stationcast.sources.folders import get_fs_and_path
from stationcast.sources.versions import PartitionedTable

# Initial bucket count for a new table.
STATION_BUCKETS = 16
# The bucket count doubles when the average partition size in any month exceeds this threshold.
PARTITION_BYTES = 64 << 20

_BUCKET_MULTIPLIER = 1_000_000
_REBUCKET_LABEL = "buckets"


class StationMonthTable(PartitionedTable):
    """A table whose partition key is the hash bucket of ``station`` followed by a six-digit month.

    ``time`` names the column from which the month is derived. ``buckets`` is the initial bucket
    count; after rebucketing, the persisted count takes precedence.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        time: str,
        buckets: int = STATION_BUCKETS,
        partition_bytes: int = PARTITION_BYTES,
    ):
        if buckets < 1 or partition_bytes < 1:
            raise ValueError("buckets and partition_bytes must be positive")
        super().__init__(spark, path, schema, month_number(F.col(time)))
        self.first_buckets = buckets
        self.partition_bytes = partition_bytes

    @property
    def buckets(self) -> int:
        """The current number of buckets."""
        rebucket_path = self._last_rewrite()
        return (
            int(rebucket_path.rsplit(_REBUCKET_LABEL, 1)[1])
            if rebucket_path
            else self.first_buckets
        )

    @property
    def partition(self) -> Column:
        return self._partition_among(self.buckets)

    def read_buckets_of(self, df: DataFrame) -> DataFrame:
        """Read all months of the buckets that the rows of ``df`` hash to."""
        return self.read(self.months_from(self.partitions_of(df)))

    def months_from(
        self, partitions: Collection[int], n_earlier: int = _BUCKET_MULTIPLIER
    ) -> set[int]:
        """Return each given bucket's stored partition keys from its earliest given month onward.

        Up to ``n_earlier`` preceding stored months are also included for each bucket.
        """
        min_key_by_bucket = {
            key // _BUCKET_MULTIPLIER: key for key in sorted(partitions, reverse=True)
        }
        selected_keys = set()
        for bucket, keys in groupby(
            sorted(self._current()), lambda key: key // _BUCKET_MULTIPLIER
        ):
            if bucket in min_key_by_bucket:
                month_keys = list(keys)
                selected_keys.update(
                    month_keys[
                        max(
                            0,
                            bisect_left(month_keys, min_key_by_bucket[bucket])
                            - n_earlier,
                        ) :
                    ]
                )
        return selected_keys

    def replace_partitions(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the partitions present in ``df``, and rebucket if they exceed the target size.

        The bucket count at least doubles, so the table is rewritten only when a month's size has
        doubled too. If rebucketing is interrupted, the table stays intact with the old buckets.
        """
        version_path = self._write(df, self.partition, label)
        if self._bytes(version_path) > self.partition_bytes:
            required_buckets = self.buckets
            max_month_bytes = self._fullest_month(version_path)
            while required_buckets * self.partition_bytes < max_month_bytes:
                required_buckets *= 2
            self.rebucket(required_buckets)

    def rebucket(self, buckets: int) -> None:
        """Rewrite the table with the given bucket count, if it differs from the current count."""
        if buckets < 1:
            raise ValueError("buckets must be positive")
        if buckets != self.buckets:
            self._write(
                self.read(),
                self._partition_among(buckets),
                f"{_REBUCKET_LABEL}{buckets}",
            )

    def _partition_among(self, buckets: int) -> Column:
        return (
            F.pmod(F.xxhash64("station"), F.lit(buckets)) * _BUCKET_MULTIPLIER
            + super().partition
        )

    def _last_rewrite(self) -> str:
        success_markers = self._glob(f"v[0-9]*-{_REBUCKET_LABEL}[0-9]*/_SUCCESS")
        return success_markers[-1].rsplit("/", 1)[0] if success_markers else ""

    def _current(self) -> dict[int, str]:
        rebucket_path = self._last_rewrite()
        return {
            key: path
            for key, path in super()._current().items()
            if path > rebucket_path
        }

    def _fullest_month(self, version_path: str) -> int:
        """Return the size in bytes, across all buckets, of the largest month a version changed."""
        partition_paths = self._current()
        bytes_by_month = Counter()
        changed_months = {
            key % _BUCKET_MULTIPLIER
            for key, path in partition_paths.items()
            if _belongs_to_version(path, version_path)
        }
        for key, path in partition_paths.items():
            if key % _BUCKET_MULTIPLIER in changed_months:
                bytes_by_month[key % _BUCKET_MULTIPLIER] += self._bytes(path)
        return max(bytes_by_month.values(), default=0)

    def _bytes(self, path: str) -> int:
        fs, hadoop_path = get_fs_and_path(self.spark, path)
        return fs.getContentSummary(hadoop_path).getLength()


def _belongs_to_version(partition_path: str, version_path: str) -> bool:
    """Compare version directory names, since one path may have a URI scheme the other lacks."""
    return partition_path.rsplit("/", 2)[1] == version_path.rsplit("/", 1)[1]
