"""Audit queries for the corpus operators. Most return one row per document, with texts hashed.

Each query applies one operator, with its production settings, to a whole table in ``data_dir``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm import bpe, language_model, quality, toxicity, url_filter
from stationcast.llm.columns import text_or_empty
from stationcast.llm.divergence import audit_sources
from stationcast.llm.exact_dedup import find_exact_duplicates
from stationcast.llm.line_dedup import drop_shared_lines
from stationcast.llm.mixing import SourceMixture
from stationcast.llm.near_dedup import find_near_duplicates
from stationcast.llm.pii import find_personal_data
from stationcast.llm.pii_patterns import DETECTORS
from stationcast.llm.storage import store
from stationcast.llm.substring_dedup import remove_repeated_passages
from stationcast.sources.tables import read_table_with_inferred_schema

# Assigned round-robin to the sources, sorted by code point.
SOURCE_WEIGHTS = (1, 2, 3)
TOXIC_FROM = 0.3
# URL filter rules as (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its failed rules and whether it is kept."""
    ledger = quality.apply_policy(quality.build_ledger(_read_texts(spark, data_dir)))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (quality.BASE_POLICY.violations(F.col("failures")) != 0).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, including terms that would disclose PII."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in DETECTORS
        ),
        F.sha2(format_spans(filter_spans(*DETECTORS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped from each document for appearing in three or more documents."""
    return drop_shared_lines(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on 75% of ``labels.parquet``."""
    held_out = _is_held_out(2, of=4)
    docs = read_table_with_inferred_schema(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    labels = read_table_with_inferred_schema(spark, data_dir, "labels").where(~held_out)
    model, thresholds = toxicity.fit_calibrated(docs, labels, TOXIC_FROM)
    scored = toxicity.score(docs, model).drop("text")
    return toxicity.flag(scored, thresholds, TOXIC_FROM).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        F.col("threshold").alias("language_threshold"),
        "flagged",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    ledger = SourceMixture(
        read_table_with_inferred_schema(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).ledger()
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return ledger.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 90% of the documents."""
    held_out = _is_held_out(0, of=10)
    docs = _read_texts(spark, data_dir)
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id in its group of exact duplicates."""
    duplicates = find_exact_duplicates(_read_texts(spark, data_dir), keep="largest")
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", digest)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document as 50-word passages seen in earlier documents."""
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into tokens and decode them again."""
    return bpe.decode(bpe.encode(_read_texts(spark, data_dir), packed=True)).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 85%."""
    return find_near_duplicates(_read_texts(spark, data_dir), percent=85).drop("doc")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each source's distances to same-language sources, and its top 50 overused terms."""
    audit = audit_sources(read_table_with_inferred_schema(spark, data_dir, "documents"))
    pairs = audit.distances().withColumn("part", F.lit("pair"))
    terms = audit.overused_terms().withColumn("part", F.lit("term"))
    return pairs.union(terms).select("lang", "source", "part", "item", "value", "rank")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL, defaulting to allow."""
    pages = read_table_with_inferred_schema(spark, data_dir, "pages").select(
        "page_id", "url"
    )
    return url_filter.classify_urls(
        pages, url_filter.create_rule_table(spark, URL_RULES)
    ).drop("url")


def _is_held_out(fold: int, of: int) -> Column:
    """Return whether a document is in the held-out fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_with_inferred_schema(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
