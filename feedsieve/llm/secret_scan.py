"""Credential detection and redaction using only built-in DataFrame functions.

A trigram index prefilters the candidate documents for each rule's regex. Rules with no required
trigram scan every document. Spans are located and redacted within each row, so the candidate lookup
is the only join.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsieve.functions.logic import bind, with_columns_evaluated_once
from feedsieve.llm import trigrams
from feedsieve.operators.skew import lookup_join


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regex, which must not match the empty string.

    Matches are leftmost and non-overlapping. Those whose capture `group` is shorter than
    `min_length` characters are then discarded. A secret's span covers the full match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# The published formats of widely used keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        # If the next marker is END, match through it regardless of quoting or escaping.
        r"(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
        # Otherwise the key is truncated: match its headers and any partial body.
        r"|(?:(?:\s|\\++[rn])*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+[A-Za-z0-9+/=\r\n\\]*+)",
    ),
    SecretRule("github_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", "xox[a-z]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", "AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe_key", "[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s:/@]{3,}+@"),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return doc_id and secret `spans` (kind, start, end) per row of `documents` (doc_id, text).

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start,
    then by rule, and spans of different kinds may overlap. Pass a precomputed
    `trigrams.build_index` of the documents as `index`; otherwise only the postings the rules need
    are built. Null or empty text has no spans. Duplicate rows and rows with a null id get the spans
    of their own text, and empty input returns no rows.
    """
    kinds = F.lit([rule.kind for rule in rules])
    spans = F.transform(
        "spans",
        lambda x: F.struct(
            kinds[x.rule].alias("kind"), x.start.alias("start"), x.end.alias("end")
        ),
    )
    spans_df = _with_spans(documents.select("doc_id", "text"), rules, index)
    return spans_df.select("row.doc_id", spans.alias("spans"))


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret in `documents` with `placeholder`, merging overlapping spans.

    If `length_column` is given, it is set to the new text length in redacted rows. Rows without
    secrets, including those with null text, are returned unchanged.
    """
    spans = F.col("spans")
    redacted_text = F.when(
        F.size(spans) > 0, _redact_spans(F.col("row.text"), spans, placeholder)
    )
    redacted_df = _with_spans(documents, rules, None).withColumn("new", redacted_text)
    row = F.col("row").withField("text", F.coalesce("new", "row.text"))
    if length_column:
        row = row.withField(
            length_column, F.coalesce(F.length("new"), F.col("row")[length_column])
        )
    return redacted_df.select(row.alias("row")).select("row.*")


def _with_spans(
    documents: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each `row` as a struct with its sorted `spans`, whose `rule` field indexes `rules`."""
    df, conditions = _with_candidates(documents, rules, index)
    text = F.col("row.text")
    min_lengths = F.lit([rule.min_length for rule in rules])
    matches = [
        F.when(cond, _extract_matches(text, rule))
        for cond, rule in zip(conditions, rules)
    ]
    spans_by_rule = F.transform(
        F.array(*matches), lambda x, i: _match_spans(x, i, min_lengths[i])
    )
    spans = F.flatten(F.array_compact(spans_by_rule))
    return with_columns_evaluated_once(df, {"spans": F.sort_array(spans)}).select(
        "row", "spans"
    )


def _with_candidates(
    documents: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> tuple[DataFrame, list[Column]]:
    """Return a DataFrame of `row` structs and one predicate per rule selecting its candidates."""
    block, bit = trigrams.posting_position(F.col("doc_id"))
    df = documents.select(F.struct("*").alias("row"), block, bit)
    queries = {
        f"rule_{i}": trigrams.build_trigram_query(rule.pattern)
        for i, rule in enumerate(rules)
    }
    index_queries = {
        name: query for name, query in queries.items() if query != trigrams.MATCH_ALL
    }
    if index_queries:
        if index is None:
            query_trigrams = set().union(
                *map(trigrams.trigrams_of, index_queries.values())
            )
            index = trigrams.build_index(documents, only=query_trigrams)
        df = lookup_join(
            df, trigrams.search_index(index, index_queries), ["block"], "left"
        )
    return df, [
        (
            F.col(name).bitwiseAND(F.col("bit")) != 0
            if name in index_queries
            else F.lit(True)
        )
        for name in queries
    ]


def _extract_matches(text: Column, rule: SecretRule) -> Column:
    """Return an array of match structs, or null if the pattern does not match.

    Each holds the full match (`whole`), the capture group (`value`) and the text since the previous
    match (`before`). A final entry holds the trailing text.
    """
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
        F.split(text, rule.pattern).alias("before"),
    )
    return F.when(text.rlike(rule.pattern), matches)


def _match_spans(matches: Column, rule_index: Column, min_length: Column) -> Column:
    """Convert `_extract_matches` output to spans, dropping values shorter than `min_length`.

    End offsets are the cumulative lengths of the matches and the text preceding them.
    """

    def build_span(match: Column, end: Column) -> Column:
        start = end - F.length(match.whole)
        span = F.struct(
            start.alias("start"), rule_index.alias("rule"), end.alias("end")
        )
        return F.when(F.length(match.value) >= min_length, span)

    lengths = F.transform(
        matches, lambda match: F.length(match.before) + F.length(match.whole)
    )
    spans = F.zip_with(matches, _prefix_scan(lengths, operator.add), build_span)
    return F.when(matches.isNotNull(), F.array_compact(spans))


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace the sorted `spans` with `placeholder`, merging overlapping or adjacent spans."""

    def replace_spans(characters: Column) -> Column:
        def extract_gap_text(gap: Column) -> Column:
            return F.concat_ws(
                "", F.slice(characters, gap.start + 1, gap.end - gap.start)
            )

        gap_starts = F.array_prepend(_prefix_scan(spans["end"], F.greatest), 0)
        gap_ends = F.array_append(spans["start"], F.size(characters))
        gaps = F.filter(
            F.arrays_zip(gap_starts.alias("start"), gap_ends.alias("end")),
            lambda gap, i: (gap.start < gap.end) | i.isin(0, F.size(spans)),
        )
        return F.concat_ws(placeholder, F.transform(gaps, extract_gap_text))

    return bind(F.split(text, ""), replace_spans)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative `values` (Hillis and Steele, 1986).

    Each pass doubles the stride. Building the result by appending to an array would be quadratic.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc, lambda x, i: combine(x, F.nvl(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(initial: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int"))
        return F.aggregate(exponents, initial, scan_step)

    return bind(values, scan)
