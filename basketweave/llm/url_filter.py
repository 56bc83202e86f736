"""Allow or block web pages by URL using a Bloom filter cascade.

Each URL yields a few lookup keys that could match a rule or a blocked host. The keys of all pages
form the cascade's universe, so lookups are exact. Pages are evaluated without a shuffle, so hosts
with many pages cause no data skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    expr,
    left,
    lit,
    regexp_extract,
    split,
    transform,
    translate,
)

from basketweave.llm.bloom_cascade import BloomCascade

URL_PARTS = r"://([^/?#]*)([^?#]*)"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Hostname keywords that indicate gambling, adult, pharmaceutical and advertising sites.
SUSPECT_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def split_urls(pages: DataFrame) -> DataFrame:
    """Parse (page_id, url) rows into (page_id, host, path).

    The host follows the first `://` up to `/`, `?` or `#`, with A-Z lowercased; the path continues
    up to `?` or `#`. Both are empty for a URL that is null or has no `://`.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host = translate(
        regexp_extract(url, URL_PARTS, 1), ASCII_UPPERCASE, ASCII_UPPERCASE.lower()
    )
    path = regexp_extract(url, URL_PARTS, 2)
    return pages.select("page_id", host.alias("host"), path.alias("path"))


def suspect_hosts(pages: DataFrame, words: Sequence[str] = SUSPECT_WORDS) -> DataFrame:
    """Build a fallback blocklist of the hosts in `pages` whose name contains one of `words`."""
    is_suspect = arrays_overlap(split("host", "[^a-z]+"), lit(list(words)))
    return split_urls(pages).where(is_suspect).select("host").distinct()


def _page_join_keys(key_specs: list[tuple[str, int, int]]) -> Column:
    """Build a key from a page's host suffix and path prefix per (kind, labels, path length)."""
    kinds, label_counts, path_lengths = (
        lit([spec[k] for spec in key_specs]) for k in range(3)
    )

    def build_key(kind: Column, k: Column) -> Column:
        domain = call_function(
            "substring_index", col("host"), lit("."), -label_counts[k]
        )
        return concat(kind, domain, left("path", path_lengths[k]))

    return transform(kinds, build_key) if key_specs else array().cast("array<string>")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, blocked_hosts: DataFrame | None = None
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict) for every page, including duplicates and nulls.

    `rules` are (verdict, host, path), with verdict `allow` or `block` and a path that is empty or
    starts with `/`; other rows are ignored. A rule matches its host and all subdomains if its path
    is a prefix of the page's. The longest match takes precedence, with ties going to `block`. If no
    rule matches, `rule` is null and the page is allowed unless its host or a parent domain is in
    `blocked_hosts`.
    """
    entries = rules.where(
        "verdict IN ('allow', 'block') AND (path = '' OR path LIKE '/%')"
    )
    entries = entries.selectExpr("verdict || ' ' AS kind", "host", "path")
    if blocked_hosts is not None:
        entries = entries.union(blocked_hosts.selectExpr("'hosts '", "host", "''"))
    entries = entries.where("host != '' AND host NOT LIKE '%/%'")
    entries = entries.withColumn(
        "host", translate("host", ASCII_UPPERCASE, ASCII_UPPERCASE.lower())
    )

    key_specs = entries.selectExpr(
        "kind", "size(split(host, '[.]'))", "length(path)"
    ).distinct()
    keyed = split_urls(pages).withColumn(
        "keys", _page_join_keys(sorted(key_specs.collect()))
    )
    cascade = BloomCascade.build(
        entries.selectExpr("kind || host || path"), keyed.select(explode("keys"))
    )
    matching_rules = "filter(keys, key -> NOT startswith(key, 'hosts '))"
    longest_match = (
        f"array_max(transform({matching_rules}, key -> struct(length(key), key))).key"
    )
    return (
        keyed.withColumn("keys", cascade.listed_among(col("keys")))
        .withColumn("winner", expr(longest_match))
        .selectExpr(
            "page_id",
            "host",
            "path",
            "substring(winner, 7) AS rule",
            "coalesce(left(winner, 5), if(size(keys) > 0, 'block', 'allow')) AS verdict",
        )
    )
