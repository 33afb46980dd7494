"""Exact deduplication by tree-merging sorted runs of digests.

Each input partition starts as one run. In every round, runs whose ids differ only in their lowest
bits are shuffled together and merged, as in a binomial reduction, and identical texts collapse into
one entry. Merged runs are partitioned by digest, so the last round is as parallel as the first.
This also handles skew: even a text that makes up a third of the corpus yields one entry per task.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.columns import (
    document_key,
    lower_ascii,
    text_or_empty,
    exclude_documents,
)
from stationcast.llm.salting import join_salted, salt, salt_bit
from stationcast.llm.storage import store

# To guard against digest collisions, the length and an independent checksum must also match.
FINGERPRINT_COLUMNS = ("digest", "n_bytes", "checksum")


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    bits_per_round: int = 2,
) -> DataFrame:
    """Group texts that are identical after ASCII lower-casing, and choose one id to keep per group.

    Returns, for every row, its key ``doc``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    the SHA-256 ``digest`` of the lower-cased text. Each round merges ``2 ** bits_per_round`` runs.

    Null and empty texts form one group. A null id is chosen only if its group has no other id.
    Duplicate rows all count towards ``group_size`` and get the same result. If the chosen id has
    several case variants of the text, only one is kept. Other columns are ignored, and empty input
    gives empty output. Texts of any length are read once and never shuffled.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    digests = store(_compute_digests(docs), "digests").select("*", salt("doc"))

    # Bitwise NOT reverses the sort order, so that the largest id gets the smallest rank.
    rank = F.col("doc_id") if keep == "smallest" else F.bitwise_not("doc_id")
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), rank.alias("rank"), "doc_id", "doc.tag"
    )
    runs = digests.select(
        "run",
        *FINGERPRINT_COLUMNS,
        sort_key.alias("holder"),
        F.lit(1).cast("long").alias("group_size"),
        salt_bit().alias("salts"),
    )
    max_run_id = digests.agg(F.max("run")).first()[0] or 1
    for _ in range(0, max_run_id.bit_length(), bits_per_round):
        runs = _merge_round(runs, bits_per_round)

    is_unique = F.col("holder").isNull()
    return join_salted(
        digests, runs.where("group_size > 1").drop("run"), FINGERPRINT_COLUMNS, "left"
    ).select(
        "doc",
        "doc_id",
        F.when(is_unique, F.col("doc_id"))
        .otherwise(F.col("holder.doc_id"))
        .alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("holder") == sort_key)).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Return exactly one row per group of duplicate texts, with all its columns.

    Ties on id and text are broken by comparing the remaining columns as a string.
    """
    return exclude_documents(docs, find_exact_duplicates(docs, keep).where("not kept"))


def _compute_digests(docs: DataFrame) -> DataFrame:
    normalised = docs.select(
        document_key().alias("doc"),
        "doc_id",
        lower_ascii(text_or_empty()).alias("text"),
    )
    return normalised.select(
        F.spark_partition_id().alias("run"),
        "doc",
        "doc_id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").alias("n_bytes"),
        F.xxhash64("text").alias("checksum"),
    )


def _merge_round(runs: DataFrame, bits: int) -> DataFrame:
    """Merge every ``2 ** bits`` adjacent runs into one.

    Taking the minimum of a struct forces a sort-based aggregate. Both sides of the shuffle sort by
    run and digest and combine adjacent equal keys, spilling to disk if memory runs short.
    """
    return runs.groupBy(
        F.shiftright("run", bits).alias("run"), *FINGERPRINT_COLUMNS
    ).agg(
        F.min("holder").alias("holder"),
        F.sum("group_size").alias("group_size"),
        F.bit_or("salts").alias("salts"),
    )
