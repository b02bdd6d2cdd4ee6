"""URL allowlist and blocklist filtering using only DataFrame functions.

Each URL is expanded into a few lookup keys: its domain suffixes, with and without path prefixes.
The keys of all pages form the universe of a Bloom filter cascade, which provides exact membership
tests against the lists. Pages are never joined or shuffled, so skew towards a single host adds no
cost.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsieve.llm.bloom_cascade import BloomCascade
from feedsieve.llm.corpus import lower_ascii
from feedsieve.session import materialize

# Hostname keywords that indicate adult content, gambling, drug spam or advertising.
BANNED_HOST_WORDS = "adult porn xxx escort casino poker bets betting pills viagra spam ads adserver warez".split()

# Key format: one of these type prefixes, then a domain, then (for rules) a path prefix.
_ALLOW, _BLOCK, _DOMAIN = "a", "b", "d"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame | None = None,
    keys_per_cascade: int = 1_000_000,
) -> DataFrame:
    """Classify `pages` (page_id, url) by `rules` (host, path, verdict) and `blocked_domains` (host).

    A rule matches pages on its host or any subdomain whose path starts with the rule's path. The
    longest match takes precedence, and ties resolve to block. If no rule matches, a page is blocked
    when it belongs to a blocked domain. Lists larger than `keys_per_cascade` are applied in
    multiple passes to limit the data sent to each task.

    Returns one row per page: page_id, `host` (after the first `://` up to `/`, `?` or `#`, with
    ASCII letters lowercased), `path` (after the host up to `?` or `#`), `rule` (the matched host and
    path, or null), `verdict` (allow or block) and `blocked_domain`. A URL that is null or lacks
    `://` gets an empty host and path, and is allowed. Entries with no host, an unknown verdict or a
    path with no leading slash are ignored; a null or empty rule path matches any path. Duplicate
    list entries have no effect, duplicate pages are preserved, and empty input returns no rows.
    """
    entries = materialize(_build_rule_entries(rules, blocked_domains), "url-lists")
    key_specs = entries.select("mark", "labels", "path_length").distinct().collect()
    df = pages.select("page_id", _host().alias("host"), _url_part(2).alias("path"))
    df = df.withColumn("keys", _lookup_keys(key_specs))
    n_passes = math.ceil(entries.count() / keys_per_cascade)
    for pass_id in range(n_passes):
        df = _drop_unlisted_keys(
            materialize(df, "url-keys"), entries, pass_id, n_passes
        )

    def get_longest_key(*key_types: str) -> Column:
        keys = F.filter("keys", lambda key: F.left(key, F.lit(1)).isin(*key_types))
        by_length = F.transform(
            keys, lambda key: F.struct(F.length(key), key.alias("key"))
        )
        return F.array_max(by_length)["key"]

    df = df.withColumns(
        {"rule": get_longest_key(_ALLOW, _BLOCK), "domain": get_longest_key(_DOMAIN)}
    )
    is_blocked = F.coalesce(
        F.col("rule").startswith(_BLOCK), F.col("domain").isNotNull()
    )
    return df.select(
        *["page_id", "host", "path"],
        F.substr("rule", F.lit(2)).alias("rule"),
        F.when(is_blocked, "block").otherwise("allow").alias("verdict"),
        F.substr("domain", F.lit(2)).alias("blocked_domain"),
    )


def find_suspicious_hosts(
    pages: DataFrame, words: Sequence[str] = BANNED_HOST_WORDS
) -> DataFrame:
    """Build a blocklist of hosts that contain any of `words` as a dot- or hyphen-delimited token."""
    hosts = pages.select(_host().alias("host"))
    return hosts.filter(
        F.arrays_overlap(F.split("host", "[.-]"), F.lit(list(words)))
    ).distinct()


def _url_part(group: int) -> Column:
    return F.coalesce(F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group), F.lit(""))


def _host() -> Column:
    return lower_ascii(_url_part(1))


def _build_rule_entries(
    rules: DataFrame, blocked_domains: DataFrame | None
) -> DataFrame:
    """Return each valid entry's `key`, type (`mark`), DNS label count and `path_length`."""
    path = F.coalesce("path", F.lit(""))
    key_type = F.when(F.col("verdict") == "allow", _ALLOW).when(
        F.col("verdict") == "block", _BLOCK
    )
    entries = rules.select(key_type.alias("mark"), "host", path.alias("path"))
    if blocked_domains is not None:
        entries = entries.union(
            blocked_domains.select(F.lit(_DOMAIN), "host", F.lit(""))
        )
    valid_entries = entries.filter(
        "mark IS NOT NULL AND host <> '' AND left(path, 1) IN ('', '/')"
    )
    return valid_entries.select(
        F.concat("mark", lower_ascii(F.col("host")), "path").alias("key"),
        "mark",
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("path_length"),
    )


def _lookup_keys(key_specs: Sequence[Sequence]) -> Column:
    """Build a page's lookup keys for each (key type, DNS label count, path length) spec."""
    structs = ", ".join(
        f"struct('{key_type}', {labels}, {length})"
        for key_type, labels, length in key_specs
    )
    specs = F.expr(f"array({structs})").cast(
        "array<struct<mark: string, labels: int, path: int>>"
    )

    def build_key(spec: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -spec.labels
        )
        return F.concat(spec.mark, domain, F.left("path", spec.path))

    applicable_specs = F.filter(specs, lambda spec: spec.path <= F.length("path"))
    return F.array_distinct(F.transform(applicable_specs, build_key))


def _drop_unlisted_keys(
    df: DataFrame, entries: DataFrame, pass_id: int, n_passes: int
) -> DataFrame:
    """Drop the `keys` that hash to this pass and are not in `entries`."""

    def in_pass(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), n_passes) == pass_id

    universe = df.select(F.explode("keys").alias("key"))
    cascade = BloomCascade.of(
        *[keys.filter(in_pass(F.col("key"))) for keys in (entries, universe)]
    )
    filtered_keys = F.filter("keys", lambda key: ~in_pass(key) | cascade.contains(key))
    return df.withColumn("keys", filtered_keys)
