"""Tests for Bloom filter cascade membership and URL filtering rules. All hosts are fictional."""

import pyarrow as pa

from basketweave.llm.bloom_cascade import BloomCascade
from basketweave.llm.url_filter import apply_url_rules
from tests.compare import assert_rows_equal
from tests.llm.corpora import get_physical_plan

RULE_SCHEMA = "verdict string, host string, path string"
PAGE_SCHEMA = "page_id bigint, url string, host string, keys int"


def test_bloom_cascade_membership_is_exact_within_universe(spark):
    keys = [f"key {i} é" for i in range(20_000)]
    universe_df = spark.createDataFrame(pa.table({"name": [*keys, *keys[:50], None]}))
    members_df = spark.createDataFrame(
        pa.table({"name": [*keys[::97], "elsewhere", None]})
    )
    cascade = BloomCascade.build(members_df, universe_df, keys_per_block=80)
    assert len(cascade.levels) > 2 and cascade.levels[0].blocks == 3
    assert cascade.holds(pa.array(keys)).tolist() == [
        i % 97 == 0 for i in range(20_000)
    ]


def test_longest_matching_rule_applies_before_blocklist(spark):
    rules = [
        ("block", "net", "/"),
        ("allow", "Example.net", "/en/"),
        ("allow", "bad.test", "/fine"),
        ("allow", "tie.test", ""),
        ("block", "tie.test", ""),
        ("maybe", "other.test", "/"),
        (None, None, None),
    ]
    long_host = "a." * 5000 + "net"
    cases = [
        (
            "http://A.Example.NET/en/x?y#z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://internet/a://b.net/", "internet", "/a://b.net/", None, "allow"),
        ("://www.bad.test/", "www.bad.test", "/", None, "block"),
        ("x://bad.test/finer", "bad.test", "/finer", "bad.test/fine", "allow"),
        ("x://Änotbad.test/\n", "Änotbad.test", "/\n", None, "allow"),
        ("x://tie.test", "tie.test", "", "tie.test", "block"),
        ("x://other.test/", "other.test", "/", None, "allow"),
        (f"x://{long_host}/", long_host, "/", "net/", "block"),
        ("example.net/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    indexed_cases = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages_df = spark.createDataFrame(
        [(i, case[0], "clash", 1) for i, case in indexed_cases], PAGE_SCHEMA
    )
    blocklist_df = spark.createDataFrame([("bad.test",), (None,), ("",)], "host string")
    verdicts_df = apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULE_SCHEMA), blocklist_df
    )
    assert_rows_equal(verdicts_df, [(i, *case[1:]) for i, case in indexed_cases])
    assert "Join" not in get_physical_plan(
        verdicts_df
    ) and "Exchange" not in get_physical_plan(verdicts_df)


def test_allows_all_urls_when_rules_are_empty(spark):
    pages_df = spark.createDataFrame([(1, "x://a.net/b", None, None)], PAGE_SCHEMA)
    verdicts_df = apply_url_rules(pages_df, spark.createDataFrame([], RULE_SCHEMA))
    assert_rows_equal(verdicts_df, [(1, "a.net", "/b", None, "allow")])
