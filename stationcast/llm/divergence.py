"""Audit the divergence between the term distributions of sources within each language.

Unusually similar sources are often mirrors. A source that is far from all others is often spam,
boilerplate or mislabelled, and its most overused terms indicate which.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.llm.storage import store
from stationcast.llm.term_counts import count_terms
from stationcast.operators.joins import Lookup

# Shares are fixed-point integers (parts per billion), so that all sums are exact.
SCALE = 10**9

# Each task compares two tiles of sources over one block of terms. The block size is approximate.
SOURCES_PER_TILE, TERMS_PER_BLOCK = 128, 2_048

_GROUP = ["lang", "source"]
_PAIRS = "lang string, source string, item string, value long"


@dataclass(frozen=True)
class SourceAudit:
    """Relative frequencies of retained terms per source (``share``) and language (``lang_share``).

    A row with a null term holds the default share for retained terms that its source does not use.
    """

    shares: DataFrame

    def distances(self) -> DataFrame:
        """For each source, rank the other sources (``item``) in its language, farthest first.

        ``value`` is the L1 distance between their shares over all retained terms. Sources and terms
        are partitioned into blocks of bounded size, and each block is compared as a dense matrix.
        """
        tile = F.col("tile")
        other_tile = F.col("other_tile")
        n_blocks = F.greatest(F.ceil(F.col("n_terms") / TERMS_PER_BLOCK), F.lit(1))
        term_block = F.array(F.pmod(F.xxhash64("term"), n_blocks))
        blocks = F.when(F.isnull("term"), F.sequence(F.lit(0), n_blocks - 1)).otherwise(
            term_block
        )
        partial_distances = (
            self.shares.withColumn("block", F.explode(blocks))
            .withColumn("other_tile", F.explode(F.sequence(F.lit(0), "last_tile")))
            .withColumns(
                {"low": F.least(tile, other_tile), "high": F.greatest(tile, other_tile)}
            )
            .select(*_GROUP, "term", "share", "n_terms", "tile", "low", "high", "block")
            .groupBy("lang", "low", "high", "block")
            .applyInArrow(_compare_block, _PAIRS)
        )
        return _with_rank(
            partial_distances.groupBy(*_GROUP, "item").agg(
                F.sum("value").alias("value")
            )
        )

    def overused_terms(self, most: int = 50) -> DataFrame:
        """Rank each source's terms (``item``) by their excess over ``lang_share`` (``value``)."""
        excess = (F.col("share") - F.col("lang_share")).alias("value")
        terms = self.shares.select(*_GROUP, F.col("term").alias("item"), excess)
        return _with_rank(terms.where("item IS NOT NULL AND value > 0")).where(
            F.col("rank") <= most
        )


def audit_sources(
    docs: DataFrame, min_documents: int = 30, smoothing: int = 5
) -> SourceAudit:
    """Count terms once, retaining those in at least ``min_documents`` documents of their language.

    A term's share is its count plus ``smoothing``, divided by the sum of the smoothed counts of all
    retained terms. It is expressed in parts per billion, rounded down, plus one.

    A null ``text``, ``lang`` or ``source`` is treated as an empty string. Texts and terms are never
    truncated. Every row counts as a document, including duplicates, and other columns are ignored.
    A source with no retained terms gets a uniform distribution, and in a language with none, all
    distances are 0. Ties are ranked by the byte order of ``item``. Empty input gives empty output.
    """
    term_window = Window.partitionBy("lang", "term")
    lang_window = Window.partitionBy("lang")
    term_stats = {
        "n_docs": F.sum("n_docs").over(term_window),
        "lang_count": F.sum("count").over(term_window),
        "is_first": F.isnotnull("term")
        & (F.col("source") == F.min("source").over(term_window)),
    }
    is_retained = F.isnull("term") | (F.col("n_docs") >= min_documents)
    counts = store(
        count_terms(docs).withColumns(term_stats).where(is_retained), "term-counts"
    )

    source_aggs = F.sum("count").alias("total"), F.count_if("is_first").alias("n_terms")
    source_index = F.row_number().over(lang_window.orderBy("source")) - 1
    source_stats = (
        counts.groupBy(*_GROUP)
        .agg(*source_aggs)
        .withColumns(
            {
                "n_terms": F.sum("n_terms").over(lang_window),
                "lang_total": F.sum("total").over(lang_window),
                "tile": F.floor(source_index / SOURCES_PER_TILE),
                "last_tile": F.floor(
                    (F.count("*").over(lang_window) - 1) / SOURCES_PER_TILE
                ),
            }
        )
    )

    def smoothed_share(count_col: str, total_col: str) -> Column:
        numerator = (F.col(count_col) + smoothing).cast("decimal(20)") * SCALE
        denominator = F.greatest(
            F.col(total_col) + smoothing * F.col("n_terms"), F.lit(1)
        )
        return F.call_function("div", numerator, denominator.cast("decimal(20)")) + 1

    shares = {
        "share": smoothed_share("count", "total"),
        "lang_share": smoothed_share("lang_count", "lang_total"),
    }
    return SourceAudit(Lookup(source_stats, _GROUP).attach(counts).withColumns(shares))


def _compare_block(rows: pa.Table) -> pa.Table:
    """Compute partial L1 distances between two tiles of sources over one block of terms.

    Block 0 counts every retained term as unused, and each block corrects that for its own terms.
    """
    metadata = rows.slice(0, 1).to_pylist()[0]
    source_rows = rows.filter(rows["term"].is_null())
    term_rows = rows.filter(rows["term"].is_valid())
    sources = source_rows["source"].combine_chunks()
    default_shares = source_rows["share"].to_numpy()
    tiles = source_rows["tile"].to_numpy()
    terms = term_rows["term"].combine_chunks().dictionary_encode()

    shares = np.repeat(default_shares[:, None], len(terms.dictionary), axis=1)
    source_indices = pc.index_in(term_rows["source"], sources).to_numpy()
    shares[source_indices, terms.indices.to_numpy()] = term_rows["share"].to_numpy()
    n_unused = (0 if metadata["block"] else metadata["n_terms"]) - len(terms.dictionary)

    low = np.flatnonzero(tiles == metadata["low"])
    high = np.flatnonzero(tiles == metadata["high"])
    high_shares = shares[high]
    left = low.repeat(len(high))
    right = np.tile(high, len(low))
    distances = np.concatenate(
        [np.abs(high_shares - shares[i]).sum(axis=1) for i in low]
    )
    distances += n_unused * np.abs(default_shares[left] - default_shares[right])
    if metadata["low"] != metadata["high"]:
        left, right, distances = (
            np.append(left, right),
            np.append(right, left),
            np.tile(distances, 2),
        )
    columns = [
        pa.repeat(metadata["lang"], len(left)),
        sources.take(left),
        sources.take(right),
        distances,
    ]
    return pa.table(columns, [*_GROUP, "item", "value"]).filter(left != right)


def _with_rank(rows: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(rank_window))
