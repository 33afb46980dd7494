"""Text quality rules, with per-document metrics and failure bitmasks stored in a ledger table.

Metrics are computed once per text. Each rule maps to one bit of ``failures``, and a policy is a
mask over those bits, so evaluating another policy or running rule ablations reads only the ledger.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.columns import (
    WORD_PATTERN,
    document_key,
    with_document_key,
    let,
    text_or_empty,
    words,
)
from stationcast.llm.storage import store
from stationcast.operators.joins import Lookup

REPEAT_WINDOW = 5

# Regex character classes counted in every text, keyed by metric name.
CHARACTER_COUNTS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
}


@dataclass(frozen=True)
class Rule:
    """A predicate on the metrics. Stored ledgers depend on ``bit``, so never reassign it."""

    bit: int
    name: str
    fails: Callable[[Column], Column]


RULES = (
    Rule(0, "too_few_words", lambda m: m.n_words < 10),
    Rule(1, "repeated_passages", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
    Rule(2, "many_symbols", lambda m: 100 * m.n_symbols > 25 * m.n_words),
    Rule(3, "repeated_lines", lambda m: 2 * m.n_dup_lines > m.n_lines),
    Rule(4, "short_words", lambda m: m.word_chars < 2 * m.n_words),
    Rule(5, "long_words", lambda m: m.word_chars > 20 * m.n_words),
    Rule(6, "mostly_capitals", lambda m: 2 * m.n_capitals > m.word_chars),
    Rule(7, "mostly_digits", lambda m: 2 * m.n_digits > m.word_chars),
)


@dataclass(frozen=True)
class Policy:
    """A set of rules that reject documents. Add a new version instead of editing a policy."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        bits = {rule.name: 1 << rule.bit for rule in RULES}
        return sum(bits[name] for name in set(self.rules))

    def violations(self, failures: Column) -> Column:
        """Mask ``failures`` to the rules enforced by this policy."""
        return failures.bitwiseAND(self.mask)


BASE_POLICY = Policy(1, ("too_few_words", "repeated_passages"))
CURRENT_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "short_words",
        "long_words",
        "mostly_capitals",
        "mostly_digits",
    ),
)


def build_ledger(docs: DataFrame) -> DataFrame:
    """Materialize and return ``doc_id``, the metrics and ``failures`` per row, without a shuffle.

    A null or empty text has all-zero metrics and fails only ``too_few_words``. A metric exactly at
    a threshold passes. Rows with null or duplicate ids are preserved, extra columns are ignored,
    and empty input yields an empty ledger. Runtime is O(n log n) in a text's word count.
    """
    return store(docs.select("doc_id", _ledger_columns()), "quality-ledger")


def measure(docs: DataFrame) -> DataFrame:
    """Return the ``build_ledger`` rows plus the document key ``doc``, for the caller to store."""
    return docs.select(document_key().alias("doc"), "doc_id", _ledger_columns())


def filter_by_ledger(
    docs: DataFrame, ledger: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass ``policy``, using a ledger produced by ``measure``.

    Rows that share only an id (including null) are evaluated independently, and duplicates that
    pass are all retained. Texts are shuffled only if the rejected keys are too large to broadcast.
    """
    rejected = (
        ledger.where(policy.violations(F.col("failures")) != 0)
        .select("doc.*")
        .distinct()
    )
    lookup = Lookup(
        rejected, rejected.columns, store=partial(store, purpose="rejected")
    )
    return lookup.attach(
        with_document_key(docs).select("doc.*", "row"), "left_anti"
    ).select("row.*")


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``kept`` and ``policy_version`` to a ledger, overwriting any existing values."""
    passes_policy = policy.violations(F.col("failures")) == 0
    return ledger.withColumns(
        {"kept": passes_policy, "policy_version": F.lit(policy.version)}
    )


def filter_by_policy(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows that pass ``policy``, with all their columns and without a shuffle."""
    return docs.where(
        policy.violations(_build_ledger_entry(text_or_empty()).failures) == 0
    )


def ablations(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Report, per rule, how many documents fail it and the effect of toggling it.

    ``n_decided`` and ``words_decided`` cover the documents that fail this rule and no other rule in
    the policy. Removing the rule from the policy would restore them; adding it would drop them.
    """
    failure_counts = ledger.groupBy("failures").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rules = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(1 << rule.bit).cast("long").alias("flag"),
        )
        for rule in RULES
    ]
    failures, flag = F.col("failures"), F.col("flag")
    fails_rule = failures.bitwiseAND(flag) != 0
    fails_only_rule = failures.bitwiseAND(flag.bitwiseOR(policy.mask)) == flag
    return (
        failure_counts.select("*", F.inline(F.array(*rules)))
        .groupBy("rule", (policy.violations(flag) != 0).alias("in_policy"))
        .agg(
            F.sum(fails_rule.cast("long") * F.col("n_docs")).alias("n_failed"),
            F.sum(fails_only_rule.cast("long") * F.col("n_docs")).alias("n_decided"),
            F.sum(fails_only_rule.cast("long") * F.col("n_words")).alias(
                "words_decided"
            ),
        )
    )


def _ledger_columns() -> Column:
    return F.inline(F.array(_build_ledger_entry(text_or_empty())))


def _build_ledger_entry(text: Column) -> Column:
    """Return a struct of the text's metrics and its ``failures`` bitmask."""

    def with_failures(metrics: Column) -> Column:
        bits = [
            F.shiftleft(rule.fails(metrics).cast("long"), rule.bit) for rule in RULES
        ]
        return metrics.withField("failures", sum(bits))

    return let(
        let(words(text), lambda tokens: _measure_text(text, tokens)), with_failures
    )


def _measure_text(text: Column, tokens: Column) -> Column:
    def compute_metrics(lines: Column) -> Column:
        metrics = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        metrics |= {
            name: F.regexp_count(text, F.lit(p)) for name, p in CHARACTER_COUNTS.items()
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        compute_metrics,
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    N-grams are compared by 64-bit hash, and sorted only for the few texts that contain a duplicate.
    """
    starts = F.sequence(F.lit(1), F.size(tokens) - (REPEAT_WINDOW - 1))
    ngram_hashes = F.transform(
        starts, lambda pos: F.xxhash64(F.slice(tokens, pos, REPEAT_WINDOW))
    )

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                F.get(ordered, i - 1).window, F.get(ordered, i + 1).window
            )

        return F.sort_array(F.filter(ordered, is_duplicate).start)

    def count_covered_words(dup_starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(dup_starts, i - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(dup_starts, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    def count_from_hashes(hashes: Column) -> Column:
        entries = F.arrays_zip(hashes.alias("window"), starts.alias("start"))
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicates,
            let(let(F.sort_array(entries), find_duplicate_starts), count_covered_words),
        )

    return F.coalesce(
        F.when(F.size(tokens) > REPEAT_WINDOW, let(ngram_hashes, count_from_hashes)),
        F.lit(0),
    )
