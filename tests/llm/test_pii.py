"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stationcast.llm import pii
from stationcast.llm.pii import DisclosureThresholds, find_personal_data, sanitise
from stationcast.llm.pii_patterns import find_patterns
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    replace_random_words,
    create_df,
    assign_ids,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "0",
    "25",
    "256",
    "é",
    "a@b.c",
    "1.2.3",
    "4111 1111",
]


def find_spans(text):
    return [
        tuple(span)
        for span, _ in find_patterns(pa.array([text], pa.string())).get(0, [])
    ]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_pattern_spans_match_brute_force(text):
    assert find_spans(text) == brute_force.find_pattern_spans(text)


def test_invalid_matches_are_dropped_without_rescanning():
    assert find_spans("🙂 4111-1111-1111-1111, +44 (20) 7946.0000 or 10.0.0.255") == [
        ("ip", 45, 55),
        ("card", 2, 21),
        ("phone", 23, 41),
    ]
    assert find_spans("4111 1111 1111 1112, 256.1.1.1.1, +1 234 567") == []
    assert find_spans("a@b.cc_x@d.ee") == [("email", 0, 6), ("email", 6, 13)]


def test_long_character_runs_are_scanned_in_linear_time():
    assert find_spans(f"{'a' * 500_000} @ {'1' * 200_000} 1.2.3.{'0' * 9_000}") == [
        ("ip", 700_004, 709_010)
    ]


@pytest.fixture(scope="module")
def sanitised(spark):
    def make_unique_words(i):
        return " ".join(f"t{i}x{k}" for k in range(30))

    # 8 of 400 rows contain the email. Quillfeather occurs only in those, Öxnered in two more.
    email_texts = [
        f"{make_unique_words(i)} the Quillfeather, of Öxnered: Q@example.org"
        for i in range(8)
    ]
    town_texts = ["é the Öxnered fair", "a train to Öxnered"]
    # Near duplicates create a spurious association between an unrelated word and an IP address.
    near_duplicates = [
        f"{replace_random_words(generate_text(1, 400), i, 1)} zebra 10.1.2.3"
        for i in range(6)
    ]
    texts = [
        *email_texts,
        *town_texts,
        *near_duplicates,
        "a zebra at the zoo",
        *EDGE_CASE_TEXTS,
    ]
    texts += [f"the {generate_text(i, 30)} of" for i in range(400 - len(texts))]
    return texts, [
        row.text
        for row in sanitise(create_df(spark, assign_ids(texts)))
        .sort("doc_id")
        .collect()
    ]


def test_disclosing_terms_are_removed_or_generalised(sanitised):
    disclosure = 1 + math.log2(8 / 10) / math.log2(400 / 8)
    assert (
        DisclosureThresholds().generalise < disclosure < DisclosureThresholds().remove
    )
    _, result = sanitised
    # 16 of the words unique to this document fall within the email's context window.
    assert result[0].endswith(
        f"t0x13 {'[EMAIL-RELATED] ' * 16}the , of [EMAIL-RELATED]: [EMAIL]"
    )
    assert result[8:10] == ["é the [EMAIL-RELATED] fair", "a train to [EMAIL-RELATED]"]


def test_cooccurrence_in_near_duplicates_does_not_affect_clean_documents(sanitised):
    texts, result = sanitised
    assert result[10].endswith(" [IP-RELATED] [IP]")
    assert result[16:] == texts[16:]


def test_saturated_term_filter_gives_same_output_and_still_skips_common_terms(
    spark, sanitised, monkeypatch
):
    saturated_filter = spark.sparkContext.broadcast(np.full(pii.FILTER_BITS // 64, -1))
    original_harmless = pii._harmless
    harmless_results = []

    def spy_harmless(*tables):
        harmless_results.append(original_harmless(*tables))
        return harmless_results[0]

    monkeypatch.setattr(pii, "_term_filter", lambda terms: saturated_filter)
    monkeypatch.setattr(pii, "_harmless", spy_harmless)
    monkeypatch.setattr(pii, "COMMON_TERMS", 100)
    texts, expected = sanitised
    result_df = sanitise(create_df(spark, assign_ids(texts)))
    assert collect_sorted_tuples(result_df, "doc_id", "text") == assign_ids(expected)

    batch = pa.record_batch({"doc": [0], "text": ["the Quillfeather of w1"]})
    (located_terms,) = pii._locate_terms(saturated_filter, harmless_results[0], [batch])
    assert len(harmless_results[0]) < 100 and located_terms["start"].to_pylist() == [4]


def test_spans_are_computed_per_row_with_nulls_and_duplicates(spark):
    rows = [
        (None, "rare a@b.cd"),
        (1, "rare a@b.cd"),
        (1, "rare a@b.cd"),
        (1, "nothing"),
        (2, None),
    ]
    result_df = find_personal_data(create_df(spark, rows))
    email_spans = [
        ("email", 5, 11, "[EMAIL]"),
        ("generalised", 0, 4, "[EMAIL-RELATED]"),
    ]
    assert collect_sorted_tuples(result_df, "doc_id", "spans") == [
        (None, email_spans),
        (1, []),
        (1, email_spans),
        (1, email_spans),
        (2, []),
    ]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = create_df_with_conflicting_columns(
        spark, [(1, "call +12345678@example.org")], "spans", "terms"
    )
    result_df = sanitise(docs)
    assert collect_sorted_tuples(result_df, "text") == [("call [EMAIL]",)]
    assert_columns_preserved(result_df, "terms")
    assert sanitise(create_df(spark, [])).isEmpty()


def test_long_text_is_scanned_without_truncation(spark):
    result_df = find_personal_data(
        create_df(spark, [(1, "é word " * 500_000 + "a@b.cd")])
    )
    assert collect_sorted_tuples(result_df, "spans") == [
        ([("email", 3_500_000, 3_500_006, "[EMAIL]")],)
    ]


def test_rare_names_are_generalised_and_clean_texts_are_unchanged(spark):
    clean_texts = [f"Write to us at home today, {i} times" for i in range(200)]
    texts = [
        "Write to Zebulon Quillfeather at zq@example.org today",
        "Quillfeather at home: zq@example.org",
        *clean_texts,
    ]
    result_df = sanitise(create_df(spark, assign_ids(texts)))
    assert [text for _, text in collect_sorted_tuples(result_df, "doc_id", "text")] == [
        "Write to [EMAIL-RELATED] [EMAIL-RELATED] at [EMAIL] today",
        "[EMAIL-RELATED] at home: [EMAIL]",
        *clean_texts,
    ]


def expected_disclosure_spans(texts, thresholds, everywhere):
    """Return each text's generalised and removed spans from brute-force co-occurrence counts."""
    terms = [
        [(m[0].lower(), *m.span()) for m in re.finditer("[A-Za-z0-9]+", t)]
        for t in texts
    ]
    entities = [brute_force.find_pattern_spans(text) for text in texts]
    term_counts = Counter()
    entity_counts = Counter()
    pair_counts = Counter()
    window_size = thresholds.context_words
    for text, doc_terms, spans in zip(texts, terms, entities):
        term_counts.update({term for term, _, _ in doc_terms})
        entity_counts.update({(kind, text[start:end]) for kind, start, end in spans})
        context_pairs = set()
        for kind, start, end in spans:
            before = [term for term, _, term_end in doc_terms if term_end <= start][
                -window_size:
            ]
            after = [term for term, term_start, _ in doc_terms if term_start >= end][
                :window_size
            ]
            context_pairs |= {
                (term, (kind, text[start:end])) for term in before + after
            }
        pair_counts.update(context_pairs)

    max_disclosure = dict.fromkeys(term_counts, (0, ""))
    for (term, entity), n in pair_counts.items():
        prior = entity_counts[entity] / len(texts)
        posterior = (n + thresholds.smoothing * prior) / (
            term_counts[term] + thresholds.smoothing
        )
        max_disclosure[term] = max(
            max_disclosure[term], (math.log(posterior / prior, 1 / prior), entity[0])
        )

    def iter_disclosure_spans(doc_terms, spans):
        for term, start, end in doc_terms if spans or everywhere else []:
            disclosure, kind = max_disclosure[term]
            if any(
                span_start < end and start < span_end
                for _, span_start, span_end in spans
            ):
                continue
            if disclosure >= thresholds.remove:
                yield "removed", start, end, ""
            elif disclosure >= thresholds.generalise:
                yield "generalised", start, end, f"[{kind.upper()}-RELATED]"

    return [
        sorted(iter_disclosure_spans(doc_terms, spans))
        for doc_terms, spans in zip(terms, entities)
    ]


def compute_added_spans(spark, texts, thresholds):
    rows = collect_sorted_tuples(
        find_personal_data(create_df(spark, assign_ids(texts)), thresholds),
        "doc_id",
        "spans",
    )
    return [
        [s for s in spans if s[0] in ("generalised", "removed")] for _, spans in rows
    ]


@pytest.mark.parametrize("min_texts", [1, 1_000])
def test_disclosure_spans_match_brute_force(spark, min_texts):
    rng = random.Random(0)
    pii_snippets = [f"Name{i} p{i}@example.org" for i in range(12)] + [
        "Host 10.0.0.1",
        "Name3 10.0.0.2",
    ]
    texts = [
        f"{generate_text(i, 12, 900)} {rng.choice(pii_snippets) if i % 4 == 0 else ''} {generate_text(i + 500, 12, 900)}"
        for i in range(240)
    ]
    thresholds = DisclosureThresholds(0.7, 0.95, min_texts, context_words=6)
    expected = expected_disclosure_spans(texts, thresholds, everywhere=min_texts == 1)
    assert {span[0] for spans in expected for span in spans} == {
        "generalised",
        "removed",
    }
    assert any(expected[1::4]) == (min_texts == 1)
    assert compute_added_spans(spark, texts, thresholds) == expected


def test_thresholds_are_inclusive_and_ties_use_alphabetically_last_kind(spark):
    texts = ["half whole a@b.cd 10.0.0.1", "half", "", ""]
    assert compute_added_spans(
        spark, texts, DisclosureThresholds(0.5, 1.0, smoothing=0.0)
    )[:2] == [
        [("generalised", 0, 4, "[IP-RELATED]"), ("removed", 5, 10, "")],
        [],
    ]
