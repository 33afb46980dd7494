"""Column expressions for word splitting, lower-casing and document keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.storage import prevent_broadcast

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Replaces a null doc_id in a document key, so that nulls sort last.
NULL_ID_SENTINEL = 2**63 - 1
KEY_TYPE = "struct<id: bigint, tag: bigint>"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def words(text: Column) -> Column:
    """Split a text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def lower_ascii(text: Column) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` reads it for every element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def document_key() -> Column:
    """Build a non-null document key from the id and a hash of id and text. Keys sort by id.

    The type exactly matches that of a stored key. Otherwise, joining the two would add a cast and
    an extra shuffle.
    """
    doc_id = F.col("doc_id").cast("long")
    content_hash = F.xxhash64(doc_id, F.col("text"))
    return F.struct(F.coalesce(doc_id, F.lit(NULL_ID_SENTINEL)), content_hash).cast(
        KEY_TYPE
    )


def with_document_key(docs: DataFrame, *drop_columns: str) -> DataFrame:
    """Return each row as its key ``doc`` and a struct ``row``, avoiding column name collisions.

    The columns named in ``drop_columns`` are dropped first.
    """
    return docs.drop(*drop_columns).select(
        document_key().alias("doc"), F.struct("*").alias("row")
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate documents by key and drop those listed in the ``doc`` column of ``excluded``.

    Among rows with the same key, keep the one whose other columns sort first when cast to a string.
    """
    tiebreaker = F.col("row").dropFields("text").cast("string")
    deduplicated = (
        with_document_key(docs)
        .groupBy("doc")
        .agg(F.min_by("row", tiebreaker).alias("row"))
    )
    excluded_keys = prevent_broadcast(excluded.select("doc").distinct())
    return deduplicated.join(excluded_keys, "doc", "left_anti").select("row.*")
