"""Date-partitioned archive of collected report lines."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions import metar
from stationcast.jobs.collect import find_newer_pages
from stationcast.operators import backfill
from stationcast.operators.backfill import CHUNK_DAYS
from stationcast.sources.date_folders import append_by_date, read_date_partitions
from stationcast.sources.folders import glob
from stationcast.sources.tables import create_small_df
from stationcast.workspace import materialize


class LineArchive:
    """Append-only store of the report lines from each chunk's latest page, partitioned by date.

    Each chunk is one row in its ``chunk_start`` partition. A refetch appends a newer row and
    readers skip the superseded one, so files are never rewritten or deleted. An interrupted load
    leaves only complete chunks, and rerunning it writes the rest. Concurrent writers are not
    supported.
    """

    SCHEMA = (
        "request_id bigint, station string, page_id bigint, fetched_at timestamp_ntz,"
        " lines array<struct<line_no: int, raw_metar: string, datetime: timestamp_ntz>>,"
        " chunk_start date"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def save(self, pages: DataFrame) -> int:
        """Append pages that are newer than their chunk's stored page, and return the count.

        Only the partitions that these pages belong to are read.
        """
        dates = {row[0] for row in pages.select("chunk_start").distinct().collect()}
        newer_pages = find_newer_pages(pages, self._scan(dates & self.dates()))
        if newer_pages.n_rows:
            lines = F.transform(backfill.station_reports_array(), _with_time).alias(
                "lines"
            )
            metadata_cols = "request_id", "station", "page_id", "fetched_at"
            chunks = newer_pages.attach(pages.drop("station")).select(
                *metadata_cols, lines, "chunk_start"
            )
            append_by_date(chunks, "chunk_start", self.path)
        return newer_pages.n_rows

    def dates(self) -> set[date]:
        """Return the ``chunk_start`` partition dates without listing the files inside them."""
        partition_dirs = glob(self.spark, f"{self.path}/chunk_start=*")
        return {
            date.fromisoformat(directory.rsplit("=", 1)[1])
            for directory in partition_dirs
        }

    def chunk(self, request_id: int, chunk_start: date) -> DataFrame:
        """Read all lines of one chunk, including those without a timestamp."""
        chunk_filter = (F.col("request_id") == request_id) & (
            F.col("chunk_start") == chunk_start
        )
        return _latest_lines(
            self._scan({chunk_start} & self.dates()).where(chunk_filter)
        )

    def period(self, start: date, end: date) -> DataFrame:
        """Read the lines dated from ``start`` to ``end``, inclusive.

        Lines dated outside their own chunk are excluded, which allows partition pruning.
        """
        dates = {
            day
            for day in self.dates()
            if day <= end and (start - day).days <= CHUNK_DAYS
        }
        chunk_start = F.col("chunk_start")
        day = F.col("datetime").cast("date")
        chunks = self._scan(dates).where(
            chunk_start.between(_date_literal(start) - CHUNK_DAYS, _date_literal(end))
        )
        is_in_chunk = F.date_diff(day, chunk_start).between(0, CHUNK_DAYS)
        return _latest_lines(chunks).where(
            is_in_chunk & day.between(_date_literal(start), _date_literal(end))
        )

    def coverage(self, requests: DataFrame) -> DataFrame:
        """Summarise the archived lines for each request's station and date range.

        Lines count regardless of which request fetched them. They are pre-aggregated by station
        and day, then joined on station and month to limit the fan-out of the range join.
        """
        start = F.col("start_date")
        end = F.col("end_date")
        day = F.col("day")
        valid_requests = requests.where(start < end)
        min_start, max_end = valid_requests.agg(F.min(start), F.max(end)).first()
        lines = self.period(min_start or date.max, max_end or date.min)
        daily_stats = lines.groupBy(
            "station", F.col("datetime").cast("date").alias("day")
        ).agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("datetime").alias("n_times"),
            F.min("datetime").alias("first_time"),
            F.max("datetime").alias("last_time"),
        )

        partition_dates = self.dates() or {date.min}
        range_start = F.greatest(start, _date_literal(min(partition_dates)))
        range_end = F.least(end, _date_literal(max(partition_dates)) + CHUNK_DAYS)
        months = F.sequence(
            F.trunc(range_start, "month"),
            range_end,
            F.make_ym_interval(months=F.lit(1)),
        )
        matched_days = (
            valid_requests.withColumn(
                "month", F.explode(F.when(range_start <= range_end, months))
            )
            .join(
                daily_stats.withColumn("month", F.trunc(day, "month")),
                ["station", "month"],
            )
            .where(day.between(start, end))
        )
        return (
            matched_days.unionByName(requests, allowMissingColumns=True)
            .groupBy("request_id", "station")
            .agg(
                F.zeroifnull(F.sum("n_lines")).alias("n_lines"),
                F.zeroifnull(F.sum("n_times")).alias("n_times"),
                F.count(day).alias("n_days"),
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
            )
        )

    def _scan(self, dates: Collection[date]) -> DataFrame:
        if not dates:
            return create_small_df(self.spark, [], self.SCHEMA)
        return read_date_partitions(
            self.spark, self.path, self.SCHEMA, "chunk_start", dates
        )


def _date_literal(day: date) -> Column:
    """Build a date literal from a string, because ``lit`` fails on dates before the year 1000."""
    return F.lit(day.isoformat()).cast("date")


def _with_time(line: Column) -> Column:
    time_group = metar.extract_groups(line["raw_metar"])["time_group"]
    return line.withField(
        "datetime", F.transform(F.array(time_group), metar.extract_time)[0]
    )


def _latest_lines(chunks: DataFrame) -> DataFrame:
    # Materialize first: finding outdated rows takes two scans, and each would open every file.
    outdated_pages = backfill.find_outdated_pages(
        materialize(chunks.drop("station", "lines"))
    )
    id_cols = "request_id", "chunk_start", "station", "page_id"
    return outdated_pages.attach(chunks, "left_anti").select(
        *id_cols, F.inline("lines")
    )
