"""Reference DuckDB SQL that tests use to compute the expected results of the corpus queries."""

from __future__ import annotations

import string

from feedsieve.llm.url_filter import BANNED_HOST_WORDS


def _lower_ascii(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


_ALPHANUMERIC_WORDS = rf"""
    regexp_extract_all({_lower_ascii("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')
"""

URL_VERDICTS = f"""
WITH rules(domain, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts AS (
    SELECT page_id,
        {_lower_ascii("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), banned AS (
    SELECT DISTINCT host AS domain FROM parts
    WHERE list_has_any(regexp_split_to_array(host, '[.-]'), {BANNED_HOST_WORDS})
), matched AS (
    SELECT *,
        (SELECT arg_max({{'name': domain || prefix, 'verdict': verdict}}, length(domain || prefix))
         FROM rules
         WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)) AS best,
        (SELECT arg_max(domain, length(domain)) FROM banned
         WHERE ends_with('.' || host, '.' || domain)) AS blocked_domain
    FROM parts
)
SELECT page_id, host, path, best.name AS rule,
    coalesce(best.verdict, if(blocked_domain IS NULL, 'allow', 'block')) AS verdict, blocked_domain
FROM matched
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, unnest([words[n:n + 9] FOR n IN range(1, greatest(len(words) - 8, 2))]) AS run
    FROM items WHERE len(words) > 0
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([words[n:n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS run
    FROM texts, (SELECT DISTINCT len(run) AS width FROM windows)
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + len(run))) AS word
    FROM runs JOIN windows USING (run)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
