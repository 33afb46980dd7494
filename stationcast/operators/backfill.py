"""Plan a backfill in date chunks and extract report lines from the fetched pages."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions import metar
from stationcast.operators.joins import Lookup

# A fetch covers CHUNK_DAYS days, from hour 0 of its first day to LAST_HOUR of its last.
CHUNK_DAYS, LAST_HOUR = 30, 23

CHUNK_KEY = ["request_id", "chunk_start"]


def build_date_chunks(
    requests_df: DataFrame, chunk_days: int = CHUNK_DAYS
) -> DataFrame:
    """Split each request's date range into one chunk per fetch. Adjacent chunks overlap by a day."""
    start = F.col("start_date")
    end = F.col("end_date")
    chunk_starts = F.sequence(
        start, F.date_sub(end, 1), F.make_dt_interval(F.lit(chunk_days))
    )
    chunk_end = F.least(F.date_add("chunk_start", chunk_days), end)
    to_time = chunk_end.cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.lit(LAST_HOUR)
    )
    return (
        requests_df.where(start < end)
        .select("*", F.posexplode(chunk_starts).alias("chunk_no", "chunk_start"))
        .select(
            "request_id",
            "station",
            "chunk_no",
            "chunk_start",
            chunk_end.alias("chunk_end"),
            F.col("chunk_start").cast("timestamp_ntz").alias("from_time"),
            to_time.alias("to_time"),
        )
    )


def find_pending_chunks(requests_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Return the chunks with no successful fetch, with their attempt count and last attempt time."""
    attempts_df = pages_df.groupBy(*CHUNK_KEY).agg(
        F.count("*").alias("n_attempts"),
        F.max("fetched_at").alias("last_attempt"),
        F.count("body").alias("n_landed"),
    )
    return (
        build_date_chunks(requests_df)
        .join(attempts_df, CHUNK_KEY, "left")
        .fillna(0, ["n_attempts", "n_landed"])
        .where(F.col("n_landed") == 0)
        .select(
            "request_id",
            "station",
            "chunk_start",
            "chunk_end",
            "n_attempts",
            "last_attempt",
        )
    )


def filter_requested_pages(requests_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Keep the pages that match a planned chunk, taking ``station`` from the request."""
    chunks_df = build_date_chunks(requests_df).select(*CHUNK_KEY, "station")
    return pages_df.drop("station").join(chunks_df, CHUNK_KEY)


def page_recency_key(*extra_cols: Column | str) -> Column:
    """Build a struct that orders pages by recency, with ``extra_cols`` as trailing fields."""
    return F.struct("fetched_at", "page_id", *extra_cols)


def get_latest_pages(pages_df: DataFrame) -> DataFrame:
    """Deduplicate pages, keeping the latest for each chunk.

    Outdated pages are anti-joined by id alone. There are usually few of them, so the page bodies
    rarely need to be shuffled.
    """
    return find_outdated_pages(pages_df).attach(pages_df, "left_anti")


def find_outdated_pages(pages_df: DataFrame) -> Lookup:
    """Return a lookup of the page ids superseded within their chunk, flagged ``is_outdated``."""
    latest_df = pages_df.groupBy(*CHUNK_KEY).agg(
        F.max(page_recency_key())["page_id"].alias("page_id")
    )
    outdated_df = pages_df.select("page_id").join(latest_df, "page_id", "left_anti")
    return Lookup(
        outdated_df.withColumn("is_outdated", F.lit(True)),
        ["page_id"],
        has_hot_keys=False,
    )


def landed(pages_df: DataFrame) -> DataFrame:
    """Keep the successfully fetched pages: those with a non-null ``body``, even if empty."""
    return pages_df.where(F.isnotnull("body"))


def explode_report_lines(pages_df: DataFrame) -> DataFrame:
    """Explode ``body`` into unmodified ``raw_metar`` lines with a zero-based ``line_no``."""
    lines = F.posexplode(F.split("body", "\n")).alias("line_no", "raw_metar")
    return pages_df.select("*", lines).drop("body")


def extract_station_reports(pages_df: DataFrame) -> DataFrame:
    """Return the lines of each page that are reports for that page's station."""
    return explode_report_lines(pages_df).where(
        metar.is_station_report(F.col("raw_metar"), F.col("station"))
    )


def station_reports_array() -> Column:
    """Return the rows of ``extract_station_reports`` as one array per page."""
    numbered_lines = F.transform(
        F.split("body", "\n"),
        lambda text, i: F.struct(i.alias("line_no"), text.alias("raw_metar")),
    )
    return F.filter(
        numbered_lines,
        lambda line: metar.is_station_report(line["raw_metar"], F.col("station")),
    )


def add_date_range(df: DataFrame) -> DataFrame:
    """Add ``date_range``, the chunk's start date as a string."""
    return df.withColumn("date_range", F.col("chunk_start").cast("string"))


def union_chunks(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union separately collected report lines by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def count_page_reports(pages_df: DataFrame) -> DataFrame:
    """Count the station's reports on each chunk's latest successful page, as ``n_reports``."""
    reports = F.filter(
        F.split("body", "\n"),
        lambda line: metar.is_station_report(line, F.col("station")),
    )
    counts_df = landed(pages_df).withColumn("n_reports", F.size(reports))
    latest_count = F.max(page_recency_key("n_reports"))["n_reports"].alias("n_reports")
    return counts_df.groupBy(*CHUNK_KEY).agg(latest_count)


def chunk_counts(requests_df: DataFrame, collected_df: DataFrame) -> DataFrame:
    """Return ``n_reports`` per planned chunk (0 if not collected), plus a total per request."""
    counts_df = collected_df.select(*CHUNK_KEY, "n_reports")
    chunks_df = build_date_chunks(requests_df).join(counts_df, CHUNK_KEY, "left")
    group_labels = F.array(F.col("date_range"), F.lit("total"))
    exploded_df = add_date_range(chunks_df).withColumn(
        "date_range", F.explode(group_labels)
    )
    default_totals_df = requests_df.withColumn("date_range", F.lit("total"))
    return (
        exploded_df.unionByName(default_totals_df, allowMissingColumns=True)
        .groupBy("request_id", "station", "date_range")
        .agg(F.zeroifnull(F.sum("n_reports")).alias("n_reports"))
    )


def filter_station_reports(lines_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Return each report line once per ``station`` in ``stations_df`` that it contains.

    Comparing every line with every station code would be quadratic. Instead, each line is exploded
    into its few substrings that fit the codes' lengths and character set, which become join keys.
    """
    codes = Lookup(
        stations_df.select("station").where(F.col("station") != "").distinct(),
        ["station"],
    )
    characters = F.explode(F.split("station", "")).alias("character")
    lengths, charset = (
        codes.table.select(F.length("station").alias("length"), characters)
        .agg(F.collect_set("length"), F.collect_set("character"))
        .first()
    )
    char_class = "".join(rf"\x{{{ord(character):x}}}" for character in sorted(charset))
    matches_by_length = [
        F.regexp_extract_all("raw_metar", F.lit(f"(?=([{char_class}]{{{length}}}))"), 1)
        for length in lengths
    ]
    substrings = F.array_distinct(
        F.concat(F.array().cast("array<string>"), *matches_by_length)
    )
    reports_df = lines_df.where(F.col("raw_metar").contains(metar.REPORT_MARKER))
    return codes.attach(
        reports_df.withColumn("station", F.explode(substrings)), "left_semi"
    )
