"""URL filtering with host and path allowlists and blocklists of any size.

Testing every URL against every rule would be quadratic. Instead, each URL is expanded into the few
expressions a rule could match, each a host suffix plus a path prefix. These are looked up by a
prefix of their SHA-256 digest, and only the hits are verified against the full digest.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm.columns import lower_ascii, text_or_empty
from stationcast.operators.joins import Lookup
from stationcast.sources.tables import create_small_df

ALLOW, BLOCK = "allow", "block"
RESULT_COLUMNS = ("host", "path", "rule", "verdict")

PREFIX_BYTES = 4

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a small rules DataFrame from ``(verdict, host, path)`` tuples."""
    return create_small_df(
        spark, list(rules), "verdict string, host string, path string"
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A to Z lowercased,
    and includes any port or user info. The path continues up to ``?`` or ``#``. Both are empty if
    the URL is null or has no ``://``. URLs may have any length.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest match takes precedence, with ties going to block rules and then to the longer host. If
    no rule matches, ``rule`` is null and the verdict is ``default``. A rule with a null path
    matches every path, and any verdict other than ``allow`` blocks. Rules without a host are
    ignored, and duplicate rules count once.

    Every input row is returned exactly once, including duplicates. Existing result columns are
    replaced, and other columns pass through. Either input may be empty. URLs that no rule could
    distinguish are evaluated only once.
    """
    rules = _normalise_rules(rules)
    url = text_or_empty("url")
    n_labels = F.size(F.split("host", r"\."))
    rule_sizes = rules.agg(
        F.collect_set(n_labels), F.collect_set(F.length("path"))
    ).first()
    label_counts, path_lengths = (sorted(values) or [0] for values in rule_sizes)

    host = lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host")
    path = F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path")
    site_keys = {
        "site_host": F.substring_index("host", ".", -label_counts[-1]),
        "site_path": F.substring("path", 1, path_lengths[-1]),
    }
    rows = (
        pages.drop(*RESULT_COLUMNS)
        .select(F.struct("*").alias("row"), host, path)
        .withColumns(site_keys)
    )
    expressions = _expand_url_expressions(
        rows.select(*site_keys).distinct(), label_counts, path_lengths
    )
    best_match = F.max("precedence")
    decisions = _match_rules(expressions, rules, prefix_bytes).groupBy(*site_keys)
    decisions = decisions.agg(
        best_match["rule"].alias("rule"), best_match["verdict"].alias("verdict")
    )
    verdict = F.coalesce("verdict", F.lit(default)).alias("verdict")
    return (
        Lookup(decisions, list(site_keys))
        .attach(rows, "left")
        .select("row.*", *RESULT_COLUMNS[:3], verdict)
    )


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, unchanged."""
    classified = classify_urls(
        pages.select("url", F.struct("*").alias("page")), rules, default
    )
    return classified.where(F.col("verdict") == ALLOW).select("page.*")


def count_rule_usage(classified: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the pages decided by each rule. Rules with no pages are stale or shadowed by others."""
    all_rules = _normalise_rules(rules).select(
        F.concat("host", "path").alias("rule"), "verdict", F.lit(0)
    )
    matched = classified.where(F.isnotnull("rule")).select(
        "rule", "verdict", F.lit(1).alias("n")
    )
    return (
        matched.union(all_rules)
        .groupBy("rule", "verdict")
        .agg(F.sum("n").alias("n_pages"))
    )


def _normalise_rules(rules: DataFrame) -> DataFrame:
    verdict = F.when(F.col("verdict") == ALLOW, ALLOW).otherwise(BLOCK).alias("verdict")
    host = lower_ascii(F.col("host")).alias("host")
    path = text_or_empty("path").alias("path")
    return rules.where(F.col("host") != "").select(host, path, verdict)


def _expand_url_expressions(
    sites: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Explode each site into host suffixes and path prefixes of the lengths used by the rules."""

    def host_suffix(n_labels: Column) -> Column:
        return F.call_function(
            "substring_index", F.col("site_host"), F.lit("."), -n_labels
        )

    suffixes = F.transform(F.lit(label_counts), host_suffix)
    prefixes = F.transform(
        F.lit(path_lengths), lambda length: F.left("site_path", length)
    )
    with_suffixes = sites.withColumn("suffix", F.explode(F.array_distinct(suffixes)))
    return with_suffixes.withColumn("prefix", F.explode(F.array_distinct(prefixes)))


def _match_rules(
    expressions: DataFrame, rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Return the expressions that match a rule, with a ``precedence`` column (highest wins)."""

    def digest(host: str, path: str) -> Column:
        return F.unhex(F.sha2(F.concat_ws("?", host, path), 256))

    def digest_prefix(full_digest: Column) -> Column:
        return F.substring(full_digest, 1, prefix_bytes).alias("short")

    strictest_rules = rules.groupBy("host", "path").agg(
        F.max("verdict").alias("verdict")
    )
    rule_index = strictest_rules.select(
        digest_prefix(digest("host", "path")),
        digest("host", "path").alias("digest"),
        F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_length"),
        "verdict",
    )
    expression_digest = digest("suffix", "prefix")
    hits = Lookup(rule_index, ["short"]).attach(
        expressions.select("*", digest_prefix(expression_digest))
    )
    precedence = F.struct(F.length("rule"), "verdict", "host_length", "rule")
    # Use startswith because Spark would turn an equality on the full digest into a join key.
    return hits.where(F.startswith("digest", expression_digest)).withColumn(
        "precedence", precedence
    )
