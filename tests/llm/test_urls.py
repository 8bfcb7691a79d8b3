import pytest
from pyspark.sql.functions import concat, lit

from tallyhouse.llm.queries import URL_RULES
from tallyhouse.llm.urls import canonicalize_url, apply_url_rules
from tests.llm.support import collect_sorted_by_key, with_conflicting_columns
from tests.support import rows

RULE_SCHEMA = "host string, path string, verdict string"
PAGE_SCHEMA = "page_id long, url string"
# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    "http://A.Example.NET/en/x?q#f": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "http://example.net:8080/": ("example.net:8080", "/", None, "allow"),
    "http://planet/": ("planet", "/", None, "allow"),
    "x://net/\nhttp://org/fr/": ("net", "/\nhttp://org/fr/", "net/", "block"),
    "https://É.example.com/de/": ("É.example.com", "/de/", "example.com/de/", "block"),
    "https://example.com/de": ("example.com", "/de", None, "allow"),
    f"https://{'a.' * 5000}org/fr/": (f"{'a.' * 5000}org", "/fr/", "org/fr/", "allow"),
    "file:///net/": ("", "/net/", None, "allow"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_matching_rule_takes_precedence(spark):
    pages = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(CASES)), PAGE_SCHEMA)
    )
    result = apply_url_rules(
        pages.withColumn("host", lit(1)), spark.createDataFrame(URL_RULES, RULE_SCHEMA)
    )
    assert [row[1:] for row in collect_sorted_by_key(result, "page_id")] == list(
        CASES.values()
    )


def test_handles_ties_edge_case_rules_and_duplicate_rows(spark):
    rules = [
        ("A.test", "/", "allow"),
        ("a.test", "/", "block"),
        ("test", "/xy", "allow"),
    ]
    rules += [(None, "/", "block"), ("b.tes", "t/", "block"), ("b.test", "/", None)]
    rules += [("c.test", None, "block")] * 2
    pages = [(1, "s://a.test/xy")] * 2 + [(None, "s://b.test/"), (None, "s://c.test")]
    result = apply_url_rules(
        spark.createDataFrame(pages, PAGE_SCHEMA),
        spark.createDataFrame(rules, RULE_SCHEMA),
    )
    expected = [(1, "a.test/", "block")] * 2 + [
        (None, "c.test", "block"),
        (None, None, "allow"),
    ]
    assert rows(result, "page_id", "rule", "verdict") == expected


def test_equivalent_urls_have_same_canonical_form(spark):
    variants = [
        "http://a.test/P?x=1&y=2",
        "HTTPS://me@WWW.A.test.:443/P/?y=2&utm_id=z&x=1#top",
    ]
    canonical_df = spark.range(1).select(
        *(canonicalize_url(lit(url)) for url in [*variants, "no host"])
    )
    assert canonical_df.first() == ("a.test/P?x=1&y=2", "a.test/P?x=1&y=2", None)


@pytest.mark.parametrize("bits_per_key", [16, 0])
def test_join_removes_bloom_filter_false_positives(spark, early_salting, bits_per_key):
    pages = spark.range(3000).selectExpr(
        "id page_id", "concat('s://', id % 3, '.test/', id) url"
    )
    blocklist = pages.filter("page_id % 2 = 0").select(
        concat("url", lit("/#top")).alias("url")
    )
    rules = spark.createDataFrame([("0.test", "/", "allow")], RULE_SCHEMA)
    blocked = apply_url_rules(
        pages, rules, blocklist, bits_per_key=bits_per_key
    ).filter("verdict = 'block'")
    assert {row.page_id for row in blocked.collect()} == {
        n for n in range(0, 3000, 2) if n % 3
    }


def test_empty_rules_allow_all_and_empty_input_returns_no_rows(spark):
    pages = spark.createDataFrame([(1, "s://a/b")], PAGE_SCHEMA)
    rules = spark.createDataFrame([], RULE_SCHEMA)
    assert rows(apply_url_rules(pages, rules)) == [(1, "a", "/b", None, "allow")]
    assert apply_url_rules(
        pages.limit(0), spark.createDataFrame(URL_RULES, RULE_SCHEMA)
    ).isEmpty()
