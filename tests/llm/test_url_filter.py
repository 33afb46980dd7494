"""Tests for the URL filter. All URLs are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from stationcast.llm.queries import URL_RULES
from stationcast.llm.url_filter import (
    drop_blocked,
    classify_urls,
    create_rule_table,
    count_rule_usage,
)
from stationcast.operators import joins
from tests.llm import brute_force
from tests.llm.corpus import create_df
from tests.support import get_executed_plan, collect_sorted_tuples

SCHEMA = "page_id long, url string"

URL_CASES = {
    "https://WWW.Example.ORG/es/x?y#z": (
        "www.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/123": (
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?next=/es/": ("example.org", "", None, "allow"),
    "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
    "://É..COM/de/\n://b.org/": ("É..com", "/de/\n://b.org/", "com/de/", "block"),
    "example.com/de/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def pages(spark, urls):
    return create_df(spark, list(enumerate(urls)), SCHEMA)


def test_classifies_example_urls_without_python_udfs(spark):
    classified_df = classify_urls(
        pages(spark, URL_CASES), create_rule_table(spark, URL_RULES)
    )
    assert [row[2:] for row in collect_sorted_tuples(classified_df)] == list(
        URL_CASES.values()
    )
    assert not any(
        operator in get_executed_plan(classified_df)
        for operator in ("Python", "NestedLoop", "Cartesian")
    )
    assert collect_sorted_tuples(
        count_rule_usage(classified_df, create_rule_table(spark, URL_RULES)),
        "rule",
        "n_pages",
    ) == [
        *[("com/de/", 1), ("com/fr/", 0), ("example.org/en/1", 1)],
        *[("example.org/es/", 1), ("org/", 2)],
    ]


@pytest.mark.parametrize("broadcast_cells", [0, 10**6])
def test_matches_brute_force_with_prefix_collisions_and_tied_rules(
    spark, monkeypatch, broadcast_cells
):
    monkeypatch.setattr(joins, "BROADCAST_CELLS", broadcast_cells)
    hosts = [
        ".".join(labels) for n in (1, 2, 3, 4) for labels in product("abc", repeat=n)
    ]
    paths = [
        "",
        *("/" + "".join(chars) for n in range(4) for chars in product("x/é", repeat=n)),
    ]
    rng = random.Random(0)
    rules = rng.choices(
        list(product(("allow", "block"), hosts[1:39], paths[:14])), k=300
    )
    urls = [
        f"http://{host}{path}"
        for host, path in rng.choices([*product(hosts, paths)], k=400)
    ]
    urls.append(f"http://{'a.' * 100_000}b/{'x' * 1_000_000}")
    classified_df = classify_urls(
        pages(spark, urls), create_rule_table(spark, rules), prefix_bytes=1
    )
    expected = [brute_force.classify_url(url, rules) for url in urls]
    assert [row[2:] for row in sorted(classified_df.collect())] == expected


def test_handles_null_rule_fields_duplicate_pages_and_conflicting_columns(spark):
    rules = [(None, "BAD.net", None), ("block", None, "/"), ("allow", "bad.net", "/ok")]
    rows = [
        (1, "http://bad.net"),
        (None, "http://bad.net/ok"),
        (None, "http://bad.net/ok"),
    ]
    conflicting_columns = dict.fromkeys(
        ("verdict", "row", "site_host", "page", "a.b"), F.lit("other")
    )
    input_df = create_df(spark, rows, SCHEMA).withColumns(conflicting_columns)
    assert collect_sorted_tuples(
        classify_urls(input_df, create_rule_table(spark, rules)),
        "row",
        "site_host",
        "verdict",
    ) == [("other", "other", verdict) for verdict in ("allow", "allow", "block")]
    allowed_df = drop_blocked(input_df, create_rule_table(spark, rules))
    assert (
        allowed_df.columns == input_df.columns
        and allowed_df.collect() == input_df.collect()[1:]
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        classify_urls(pages(spark, []), create_rule_table(spark, URL_RULES)).collect()
        == []
    )
    unmatched_df = classify_urls(
        pages(spark, ["http://a.org/"]), create_rule_table(spark, []), default="block"
    )
    assert collect_sorted_tuples(unmatched_df, "rule", "verdict") == [(None, "block")]
