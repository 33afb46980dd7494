"""Tests for quality filtering: metrics, rule thresholds, policies and ablations."""

import pytest

from stationcast.llm import quality
from stationcast.llm.storage import store
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_df,
    assign_ids,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_tuples

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CLEAN_TEXT = "the quick brown fox jumps over a lazy dog every single day"
FILLER_TEXT = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(40))

# Maps each text to the rules it is expected to fail.
CASES = {
    CLEAN_TEXT: set(),
    None: {"too_few_words"},
    "only nine words stand in this short line here": {"too_few_words"},
    f"aa bb cc dd ee {FILLER_TEXT} aa bb cc dd ee": set(),
    f"aa bb cc dd ee {FILLER_TEXT[7:]} aa bb cc dd ee": {"repeated_passages"},
    CLEAN_TEXT.replace(" ", "## "): {"many_symbols"},
    CLEAN_TEXT.upper(): {"mostly_capitals"},
    CLEAN_TEXT.upper().replace(" ", "## "): {"many_symbols", "mostly_capitals"},
    " ".join("abcdefghijkl"): {"short_words"},
    " ".join(word * 9 for word in CLEAN_TEXT.split()): {"long_words"},
    " ".join(map(str, range(100, 112))): {"mostly_digits"},
    f"menu\nmenu\nmenu\nmenu\n{FILLER_TEXT}": {"repeated_lines"},
}


@pytest.fixture(scope="module")
def ledger(spark):
    return quality.build_ledger(create_df(spark, assign_ids(CASES)))


def test_metrics_match_brute_force_on_edge_cases_nulls_and_duplicates(spark):
    repetitive_texts = [
        generate_text(seed, 200, vocabulary=4).replace("w3 ", "|\n")
        for seed in range(20)
    ]
    rows = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            *repetitive_texts,
            "a a a a a",
            "a a a a a a",
            generate_text(0, 100_000, 20),
        ]
    )
    rows += [rows[3], (3, "another text"), (None, "no id")]
    actual = (
        quality.build_ledger(create_df(spark, rows))
        .select("doc_id", *METRIC_COLUMNS)
        .collect()
    )
    expected = [
        (doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_each_rule_sets_its_own_failure_bit(ledger):
    failed_rules = [
        {rule.name for rule in quality.RULES if failures >> rule.bit & 1}
        for _, failures in collect_sorted_tuples(ledger, "doc_id", "failures")
    ]
    assert failed_rules == list(CASES.values())


def test_policies_are_applied_to_ledger_without_recomputing_metrics(ledger):
    current_df = quality.apply_policy(ledger)
    base_df = quality.apply_policy(current_df, quality.BASE_POLICY)
    assert collect_sorted_tuples(
        current_df.where("kept"), "doc_id", "policy_version"
    ) == [(0, 2), (3, 2)]
    assert collect_sorted_tuples(
        base_df.where("not kept"), "doc_id", "policy_version"
    ) == [(1, 1), (2, 1), (4, 1)]
    assert "regexp" not in get_executed_plan(base_df)


def test_ablations_report_effect_of_toggling_each_rule(ledger):
    policy = quality.Policy(9, ("too_few_words", "many_symbols"))
    report = {
        rule: tuple(stats)
        for rule, *stats in quality.ablations(ledger, policy).collect()
    }
    assert report["too_few_words"] == (True, 2, 2, 9)
    assert report["many_symbols"] == (True, 2, 2, 24)
    assert report["mostly_capitals"] == (False, 2, 1, 12)


def test_filter_preserves_columns_and_avoids_shuffles_and_python_udfs(spark):
    docs = create_df_with_conflicting_columns(
        spark, assign_ids(CASES), "failures", "kept", "n_words"
    )
    filtered_df = quality.filter_by_policy(docs)
    assert collect_sorted_tuples(filtered_df.select("doc_id")) == [(0,), (3,)]
    assert_columns_preserved(filtered_df, "failures", "kept", "n_words")
    assert "Exchange" not in get_executed_plan(
        filtered_df
    ) and "Python" not in get_executed_plan(filtered_df)
    assert quality.build_ledger(docs).where("failures = 0").count() == 2


def test_empty_input_returns_empty_ledger_and_report(spark):
    ledger = quality.build_ledger(create_df(spark, []))
    assert ledger.isEmpty() and quality.ablations(ledger).isEmpty()


def test_filter_by_ledger_matches_filter_by_policy(spark):
    rows = [
        *assign_ids(CASES),
        (0, CLEAN_TEXT),
        (0, "too short"),
        (None, CLEAN_TEXT),
        (None, None),
    ]
    docs = create_df_with_conflicting_columns(spark, rows, "id", "tag", "failures")
    ledger = store(quality.measure(docs), "test")
    for policy in (quality.BASE_POLICY, quality.CURRENT_POLICY):
        actual_df = quality.filter_by_ledger(docs, ledger, policy)
        expected_df = quality.filter_by_policy(docs, policy)
        assert collect_sorted_tuples(
            actual_df, "doc_id", "text"
        ) == collect_sorted_tuples(expected_df, "doc_id", "text")
        assert "regexp" not in get_executed_plan(actual_df)
    assert_columns_preserved(actual_df, "id", "tag", "failures")
