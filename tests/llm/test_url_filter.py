"""Tests for URL rules and the Bloom filter cascade against brute-force rule matching."""

import re
from itertools import product

import pytest
from pyspark.sql.functions import col

from lakeloom.llm.bloom_cascade import BloomCascade
from lakeloom.llm.queries import URL_RULES, url_verdicts
from lakeloom.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.compare import to_multiset, physical_plan, collect_rows
from tests.llm import plain
from tests.llm.corpora import check_and_collect, read_sample_rows, table

PAGES_SCHEMA = "url string, verdict string"


def test_cascade_membership_is_exact_within_its_universe(spark):
    universe_df = spark.range(60_000).selectExpr("id", "concat('key', id) AS key")
    cascade = BloomCascade.build(
        universe_df.where("id % 20 = 0"), universe_df, max_bytes=8_000
    )
    assert len(cascade.levels) >= 3
    assert (
        universe_df.where(cascade.contains(col("key")) != (col("id") % 20 == 0)).count()
        == 0
    )


@pytest.mark.parametrize("max_cascade_bytes", [1 << 20, 0])
def test_cascade_and_join_both_apply_longest_matching_rule(spark, max_cascade_bytes):
    rules = [
        *URL_RULES,
        ("block", "b.org", "/f"),
        ("block", "example.org", ""),
        ("allow", "example.com", "/de/"),
    ]
    hosts = (
        "net",
        "A.Example.NET",
        "notexample.net",
        "example.com",
        "b.org",
        "example.org",
        "É.net",
        "a.net:80",
        "",
    )
    paths = (
        "",
        "/",
        "/en",
        "/en/x?a=/de/",
        "/EN/",
        "/de/#top",
        "/fr/1",
        "?to=http://a.net/",
        "/fr/" + "x" * 100_000,
    )
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)] + [
        None,
        None,
        "",
        "example.net/en/",
    ]
    invalid_rules = [("block", None, "/"), ("block", "ne", "t"), (None, None, None)]
    pages_df = table(spark, [(url, "replaced") for url in urls], PAGES_SCHEMA)
    actual = check_and_collect(
        apply_url_rules(
            pages_df,
            table(spark, [*rules, *rules, *invalid_rules], RULE_SCHEMA),
            max_cascade_bytes,
        )
    )
    assert to_multiset(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in actual
    ) == to_multiset((url, *plain.url_verdict(url, rules)) for url in urls)


def test_handles_empty_rules_and_empty_pages(spark):
    no_rules_df = apply_url_rules(
        table(spark, [("http://a.net/", None)], PAGES_SCHEMA),
        table(spark, [], RULE_SCHEMA),
    )
    assert collect_rows(no_rules_df, "rule", "verdict") == to_multiset(
        [(None, "allow")]
    )
    assert (
        apply_url_rules(
            table(spark, [], PAGES_SCHEMA), table(spark, URL_RULES, RULE_SCHEMA)
        ).collect()
        == []
    )


def test_sample_verdicts_match_reference_without_python_udf_join_or_shuffle(
    spark, sample_dir
):
    expected = [
        (row["page_id"], *plain.url_verdict(row["url"], URL_RULES))
        for row in read_sample_rows(sample_dir, "pages")
    ]
    verdicts_df = url_verdicts(spark, sample_dir)
    assert collect_rows(verdicts_df) == to_multiset(expected)
    assert not re.search(
        "Python|Pandas|Arrow|Join|Exchange", physical_plan(verdicts_df)
    )
