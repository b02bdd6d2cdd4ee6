"""Test URL classification and the Bloom filter cascade. All URLs are synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from feedsieve.llm import queries, sql
from feedsieve.llm.bloom_cascade import BloomCascade
from feedsieve.llm.url_filter import classify_urls
from feedsieve.session import create_literal_df
from tests.llm.support import get_physical_plan
from tests.support.compare import assert_matches_sql, assert_same_rows

CASES = [
    (
        "http://Example.NET/en/a?b#c",
        "example.net",
        "/en/a",
        "example.net/en/",
        "allow",
        None,
    ),
    ("http://a.b.example.net/EN/", "a.b.example.net", "/EN/", "net/", "block", None),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block", None),
    ("http://example.net/en", "example.net", "/en", "net/", "block", None),
    ("http://net/", "net", "/", "net/", "block", None),
    ("http://a.net?x=/", "a.net", "", None, "allow", None),
    ("http://a.net:80/", "a.net:80", "/", None, "allow", None),
    ("http://internet/", "internet", "/", None, "allow", None),
    (
        "a://Ü.example.com/de/\n://",
        "Ü.example.com",
        "/de/\n://",
        "example.com/de/",
        "block",
        None,
    ),
    ("http://x.bad.org/fr/1", "x.bad.org", "/fr/1", "org/fr/", "allow", "bad.org"),
    ("http://x.bad.org", "x.bad.org", "", None, "block", "bad.org"),
    ("http://notbad.org/", "notbad.org", "/", None, "allow", None),
    ("file:///net/", "", "/net/", None, "allow", None),
    (
        "http://a.net/" + "x" * 100_000,
        "a.net",
        "/" + "x" * 100_000,
        "net/",
        "block",
        None,
    ),
    ("example.net/de/", "", "", None, "allow", None),
    ("", "", "", None, "allow", None),
    (None, "", "", None, "allow", None),
]


def pages(spark, rows: list):
    pages_df = create_literal_df(spark, rows, "page_id bigint, url string")
    return pages_df.withColumns(
        {name: F.lit("clash") for name in ("host", "keys", "rule", "verdict")}
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, sample_dir), sql.URL_VERDICTS, sample_dir
    )


@pytest.mark.parametrize("keys_per_cascade", [1000, 4])
def test_longest_matching_rule_takes_precedence_over_blocklist(spark, keys_per_cascade):
    ignored_rules_df = spark.sql(
        "VALUES (NULL, '/', 'block'), ('org', '/', NULL), ('NET', '/', 'allow')"
    )
    rules_df = spark.sql(queries.URL_RULES).union(ignored_rules_df)
    blocklist_df = create_literal_df(
        spark, [("Bad.org",), ("bad.org",), ("",), (None,)], "host string"
    )
    cases_with_ids = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    pages_df = pages(spark, [(page_id, case[0]) for page_id, case in cases_with_ids])
    classified_df = classify_urls(pages_df, rules_df, blocklist_df, keys_per_cascade)
    assert_same_rows(
        classified_df, [(page_id, *case[1:]) for page_id, case in cases_with_ids]
    )
    assert not re.search("Join|Exchange|Python|Arrow", get_physical_plan(classified_df))


def test_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(60_000).select(
        "id", F.col("id").cast("string").alias("key")
    )
    is_member = F.col("id") % 20 == 0
    key = F.col("key")
    cascade = BloomCascade.of(
        universe_df.filter(is_member), universe_df.union(universe_df)
    )
    assert len(cascade.levels) >= 3
    assert 8 * sum(len(level.words) for level in cascade.levels) < 3 * 3000
    assert universe_df.filter(cascade.levels[0].passes(key) & ~is_member).count() > 100
    assert universe_df.filter(cascade.contains(key) != is_member).isEmpty()


def test_empty_tables(spark):
    rules_df = spark.sql(queries.URL_RULES)
    assert classify_urls(pages(spark, []), rules_df).isEmpty()
    classified_df = classify_urls(
        pages(spark, [(1, "http://a.net/")]), rules_df.limit(0)
    )
    assert_same_rows(classified_df, [(1, "a.net", "/", None, "allow", None)])
