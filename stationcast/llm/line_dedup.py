"""Line-level deduplication across documents, for boilerplate like footers and licence notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.columns import (
    WHITESPACE,
    document_key,
    with_document_key,
    let,
    lower_ascii,
    text_or_empty,
)
from stationcast.llm.salting import join_salted, salt, collect_salts
from stationcast.llm.storage import ScratchDir, prevent_broadcast, store


def drop_shared_lines(
    docs: DataFrame,
    min_documents: int = 3,
    min_length: int = 20,
    with_counts: bool = True,
) -> DataFrame:
    """Return every row with lines duplicated across documents removed from ``text``.

    ``with_counts`` adds ``n_lines`` (the line count before removal) and ``n_dropped``.

    Lines are trimmed and ASCII-lowercased for comparison. A line of at least ``min_length``
    characters that appears under at least ``min_documents`` distinct ids is kept only in the rows
    with the largest of those ids. Null ids count as a single document with the lowest priority.

    A null or empty text counts as one empty line and is left unchanged; a text that loses all its
    lines becomes empty. Duplicate rows are counted once but all returned. Other columns pass
    through, and empty input yields empty output. Texts of any length are shuffled only once; all
    other steps operate on hashes.
    """
    with ScratchDir(docs.sparkSession, "lines") as scratch:
        lines = scratch.store(_hash_lines(docs, min_length))
        drop_positions = store(
            _find_positions_to_drop(lines, min_documents), "dropped-lines"
        )

    text_lines = F.split(text_or_empty("row.text"), "\n")
    text = F.when(F.col("positions").isNull(), F.col("row.text")).otherwise(
        let(text_lines, _join_kept_lines)
    )
    count_cols = ("n_lines", "n_dropped") if with_counts else ()
    return (
        with_document_key(docs, *count_cols)
        .join(prevent_broadcast(drop_positions), "doc", "left")
        .select(
            F.col("row").withField("text", text).alias("row"),
            F.size(text_lines).cast("long").alias("n_lines"),
            F.coalesce(F.array_size("positions"), F.lit(0))
            .cast("long")
            .alias("n_dropped"),
        )
        .select("row.*", *count_cols)
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the position and 128-bit hash of each line with at least ``min_length`` characters."""
    return (
        docs.select("doc_id", document_key().alias("doc"), "text")
        .select(
            "doc_id",
            "doc",
            F.posexplode(F.split("text", "\n")).alias("position", "line"),
        )
        .withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
        .where(F.length("line") >= min_length)
        .withColumn(
            "line", F.substring(F.unhex(F.sha2(lower_ascii(F.col("line")), 256)), 1, 16)
        )
    )


def _find_positions_to_drop(lines: DataFrame, min_documents: int) -> DataFrame:
    lines = lines.select("*", salt("doc"))
    shared_lines = (
        lines.groupBy("line", "doc_id")
        .agg(collect_salts())
        .groupBy("line")
        .agg(
            F.count("*").alias("n_documents"),
            F.max("doc_id").alias("keeper"),
            F.bit_or("salts").alias("salts"),
        )
        .where(F.col("n_documents") >= min_documents)
    )
    return (
        join_salted(lines, shared_lines, ["line"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc")
        .agg(F.collect_set("position").alias("positions"))
    )


def _join_kept_lines(lines: Column) -> Column:
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), F.col("positions")
    )
    return F.concat_ws(
        "\n", F.transform(kept_positions, lambda position: lines[position])
    )
