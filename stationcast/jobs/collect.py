"""Restartable job that collects report lines from landed pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.operators import backfill
from stationcast.operators.backfill import CHUNK_KEY
from stationcast.operators.joins import Lookup
from stationcast.operators.loads import split_into_batches
from stationcast.sources.csv_files import csv_writer, read_csv
from stationcast.sources.versions import AppendTable, SnapshotTable, VersionedFolder
from stationcast.workspace import run_concurrently

# An interruption loses at most one batch: this many pages, or 1 / MOST_LOADS of a larger backfill.
PAGES_PER_LOAD, MOST_LOADS = 100_000, 100


class ChunkStore:
    """Append-only store of the report lines from each chunk's latest page.

    Each chunk is one row, so it is replaced as a whole, even by an empty list. Writes append only
    the changed chunks and never rewrite the others; reads filter out superseded rows.
    """

    SCHEMA = (
        "request_id bigint, chunk_start date, station string, page_id bigint,"
        " fetched_at timestamp_ntz, n_reports bigint,"
        " lines array<struct<line_no: int, raw_metar: string>>"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(spark, path, self.SCHEMA)

    def save(self, pages: DataFrame, requests: DataFrame | None = None) -> int:
        """Append the pages that are newer than their chunk's stored page and return their count.

        If ``requests`` is given, only pages of requested chunks are saved, using the request's
        station. Pages are selected by id first, so their bodies go through only one join.
        """
        newer_pages = find_newer_pages(pages, self.table.read(), requests)
        if newer_pages.n_rows:
            chunks = (
                newer_pages.attach(pages.drop("station"))
                .withColumn("lines", backfill.station_reports_array())
                .withColumn("n_reports", F.size("lines").cast("long"))
            )
            self.table.append(chunks.select(*self.table.schema.names))
        return newer_pages.n_rows

    def chunks(self) -> DataFrame:
        """Return the latest row for each chunk, with a ``date_range`` column added."""
        return backfill.add_date_range(backfill.get_latest_pages(self.table.read()))


def find_newer_pages(
    pages: DataFrame, stored: DataFrame, requests: DataFrame | None = None
) -> Lookup:
    """Return ``page_id`` and ``station`` of the pages that supersede their chunk's stored row."""
    id_columns = [*CHUNK_KEY, "fetched_at", "page_id", "station"]
    incoming = backfill.landed(pages).select(
        *id_columns, F.lit(False).alias("is_stored")
    )
    if requests is not None:
        incoming = backfill.filter_requested_pages(requests, incoming)
    stored = stored.select(*id_columns, F.lit(True).alias("is_stored"))
    max_recency = F.max(backfill.page_recency_key("is_stored", "station")).alias("age")
    latest = incoming.unionByName(stored).groupBy(*CHUNK_KEY).agg(max_recency)
    new_ids = latest.where(~F.col("age.is_stored")).select("age.page_id", "age.station")
    return Lookup(new_ids, ["page_id"], has_hot_keys=False)


def collect_reports(
    requests: DataFrame, pages: DataFrame, output: str, loads: int | None = None
) -> DataFrame:
    """Collect the report lines of all requested chunks and return them as read back from CSV.

    Pages are processed in ``loads`` batches, by default derived from the page count. Progress is
    checkpointed to ``<output>/progress`` after each batch, and a rerun skips the saved chunks. The
    lines are written to ``<output>/reports``, and their counts per chunk and request to
    ``<output>/counts``.
    """
    spark = pages.sparkSession
    store = ChunkStore(spark, f"{output}/progress")
    loads = loads or min(pages.count() // PAGES_PER_LOAD + 2, MOST_LOADS)
    for batch in split_into_batches(pages, "page_id", loads):
        store.save(batch, requests)

    chunks = store.chunks()
    lines = chunks.select("request_id", "station", "date_range", F.inline("lines"))
    reports_folder = VersionedFolder(spark, f"{output}/reports")
    counts_table = SnapshotTable(spark, f"{output}/counts")
    write_results = run_concurrently(
        spark,
        {
            "reports": lambda: reports_folder.publish(csv_writer(lines)),
            "counts": lambda: counts_table.replace(
                backfill.chunk_counts(requests, chunks)
            ),
        },
    )
    return read_csv(spark, write_results["reports"], lines.schema)
