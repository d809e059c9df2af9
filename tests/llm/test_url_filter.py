"""Tests for URL canonicalization, rules, blocklists and the Bloom filter. URLs and credentials are fake."""

import pytest
from pyspark.sql.functions import col, lit

from stopcast.llm.bloom import BlockedBloomFilter
from stopcast.llm.url_filter import apply_url_rules
from stopcast.llm.urls import canonicalize_url
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_rows_equal

CANONICAL_URLS = {
    "HTTPS://user:pw@WWW.Example.COM.:443/a/./b/../C//?b=2&utm_source=x&a=1#top": (
        "example.com/a/C?a=1&b=2"
    ),
    "http://example.com": "example.com/",
    "http://example.com:8080/../%7euser/%2f%zz%?gclid=1&": "example.com:8080/~user/%2F%zz%",
    "http://É.example?next=http://other.example/": "É.example/?next=http://other.example/",
    "example.com/a": None,
    "file:///a": None,
    None: None,
}

RULES = [
    ("net", "/", "block"),
    ("Example.net", "/en/", "allow"),
    ("tie.example", None, "allow"),
    ("tie.example", "", "block"),
    (None, "/", "block"),
    ("example", "/", None),
]
LISTED_URLS = ["http://bad.example/page?id=1"] * 2 + [
    "http://example.net/en/x",
    "junk",
    None,
]
EXPECTED_VERDICTS = {
    "http://a.b.NET/x": ("a.b.net", "/x", "net/", "block"),
    "http://example.net/en/x": ("example.net", "/en/x", "example.net/en/", "allow"),
    "http://m.example.net/en/?q#f": (
        "m.example.net",
        "/en/",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "http://planet/": ("planet", "/", None, "allow"),
    "http://tie.example": ("tie.example", "", "tie.example", "block"),
    "https://www.bad.example/page/?utm_medium=a&id=1": (
        "www.bad.example",
        "/page/",
        None,
        "block",
    ),
    "http://bad.example/page?id=2": ("bad.example", "/page", None, "allow"),
    "http://a.net/" + "x" * 100_000: ("a.net", "/" + "x" * 100_000, "net/", "block"),
    **dict.fromkeys(["junk", "", None, "://"], ("", "", None, "allow")),
}


def make_urls_df(spark, urls):
    return table(spark, [(url,) for url in urls], "url string")


def make_rules_df(spark, rules):
    return table(spark, rules, "host string, path string, verdict string")


def test_canonicalizes_urls(spark):
    result = make_urls_df(spark, CANONICAL_URLS).select(
        "url", canonicalize_url(col("url"))
    )
    assert_rows_equal(result, CANONICAL_URLS.items())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(spark.range(20_000), "id")
    candidates_df = spark.range(120_000).filter(bloom.may_hold(col("id")))
    assert candidates_df.filter("id < 20000").count() == 20_000
    assert candidates_df.count() < 20_300


@pytest.mark.parametrize(
    "limits", [{}, {"max_filter_bytes": 64, "max_broadcast_bytes": 0}]
)
def test_verdicts_are_exact_even_with_saturated_bloom_filter(spark, limits):
    blocklist = make_urls_df(
        spark, LISTED_URLS + [f"http://filler.example/{n}" for n in range(2000)]
    )
    pages = with_conflicting_columns(
        make_urls_df(spark, [*EXPECTED_VERDICTS] * 2)
    ).withColumn("rule", lit(1))
    result = apply_url_rules(pages, make_rules_df(spark, RULES), blocklist, **limits)
    expected = [(url, *fields, "mine") for url, fields in EXPECTED_VERDICTS.items()] * 2
    assert_rows_equal(
        result.select("url", "host", "path", "rule", "verdict", "key"), expected
    )


def test_empty_tables(spark):
    result = apply_url_rules(
        make_urls_df(spark, EXPECTED_VERDICTS),
        make_rules_df(spark, []),
        make_urls_df(spark, []),
    )
    assert {row.verdict for row in result.collect()} == {"allow"}
    assert (
        apply_url_rules(
            make_urls_df(spark, []),
            make_rules_df(spark, RULES),
            make_urls_df(spark, LISTED_URLS),
        ).collect()
        == []
    )
