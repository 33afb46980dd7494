"""Tests for line deduplication against hand-computed results and a brute-force reference."""

import random

from stationcast.llm.line_dedup import drop_shared_lines
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_df,
    assign_ids,
    create_df_with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

FOOTER = "All rights reserved."


def test_shared_line_is_kept_only_in_document_with_largest_id(spark):
    rows = [
        (1, f"first\n {FOOTER.upper()}\r\n\nlast\n{FOOTER}"),
        (2, FOOTER),
        (3, f"{FOOTER}\nown\n{FOOTER}"),
    ]
    assert collect_sorted_tuples(drop_shared_lines(create_df(spark, rows))) == [
        (1, "first\n\nlast", 5, 2),
        (2, "", 1, 1),
        (*rows[2], 3, 0),
    ]


def test_keeps_short_lines_rare_lines_and_non_ascii_case_variants(spark):
    short_line = "é" * 19
    rare_line = "a line that only two documents have"
    texts = [
        f"{short_line}\n{rare_line}\n{rare_line}",
        f"{short_line}\n{rare_line}",
        short_line,
        "É" * 20,
        "é" * 20,
        "é" * 20,
    ]
    rows = assign_ids([*texts, *EDGE_CASE_TEXTS])
    expected = [
        (doc_id, text, (text or "").count("\n") + 1, 0) for doc_id, text in rows
    ]
    assert collect_sorted_tuples(drop_shared_lines(create_df(spark, rows))) == expected


def test_duplicate_and_null_ids_each_count_as_one_document(spark):
    rows = [
        (None, FOOTER),
        (None, f"a\n{FOOTER}"),
        (1, FOOTER),
        (1, FOOTER),
        (1, f"b\n{FOOTER}"),
    ]
    assert (
        collect_sorted_tuples(
            drop_shared_lines(create_df(spark, rows), with_counts=False)
        )
        == rows
    )
    with_third_id_df = drop_shared_lines(
        create_df(spark, [*rows, (2, FOOTER)]), with_counts=False
    )
    assert collect_sorted_tuples(with_third_id_df) == [
        (None, ""),
        (None, "a"),
        (1, ""),
        (1, ""),
        (1, "b"),
        (2, FOOTER),
    ]


def test_handles_high_frequency_line_and_long_document(spark):
    long_text = "\n".join(f"{i}\n{FOOTER}" for i in range(20_000))
    result = collect_sorted_tuples(
        drop_shared_lines(create_df(spark, assign_ids([long_text, *[FOOTER] * 500])))
    )
    assert result[0] == (0, "\n".join(map(str, range(20_000))), 40_000, 20_000)
    assert [text for _, text, *_ in result[1:]] == [""] * 499 + [FOOTER]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = create_df_with_conflicting_columns(
        spark, assign_ids([FOOTER] * 3), "positions", "line", "n_lines"
    )
    result_df = drop_shared_lines(docs)
    assert_columns_preserved(result_df, "positions", "line")
    assert collect_sorted_tuples(result_df, "n_lines", "n_dropped") == [
        (1, 0),
        (1, 1),
        (1, 1),
    ]
    assert drop_shared_lines(create_df(spark, [])).isEmpty()


def test_matches_brute_force_on_random_lines(spark):
    rng = random.Random(0)

    def generate_line():
        content = rng.choice("aAéÉ") + "x" * rng.randint(17, 24)
        return rng.choice(["", " ", "\t"]) + content + rng.choice(["", "\r", "\xa0"])

    rows = assign_ids(
        "\n".join(generate_line() for _ in range(rng.randint(0, 6))) for _ in range(40)
    )
    assert collect_sorted_tuples(drop_shared_lines(create_df(spark, rows))) == [
        *brute_force.remove_shared_lines(rows)
    ]
