"""A trigram inverted index, searched with Boolean queries compiled from regular expressions.

A text can match `secret|token` only if it contains (sec, ecr, cre and ret) or (tok, oke and ken);
see Cox, "Regular Expression Matching with a Trigram Index" (2012). Posting lists are stored as one
64-bit bitmap per block of 64 document ids, so intersection is a bitwise AND, and the postings of
a trigram found in every document are distributed across all tasks. Matching is case-insensitive.
"""

from __future__ import annotations

import functools
import re
import warnings
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsieve.functions.logic import bind

# Maximum number of literal strings to expand a subpattern into.
_MAX_SPELLINGS = 16
_MAX_CLASS_CHARACTERS = 6
# Syntax that Java and Python parse differently: set operations, nested sets, \v, \0, some flags.
_JAVA_ONLY_SYNTAX = re.compile(r"&&|\[(?:\\.|[^\]\\])*\[|\\[v0]|\(\?[a-z]*[ux]")


@dataclass(frozen=True)
class AllOf:
    """Conjunction (AND) of trigrams and subqueries. Matches every document when empty."""

    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    """Disjunction (OR) of trigrams and subqueries."""

    parts: frozenset[Query]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that contains a match for the Java regex `pattern`.

    Returns MATCH_ALL if no trigram is required or the pattern uses Java-specific syntax.
    """
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="ignore", category=FutureWarning):
            return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def trigrams_of(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def build_index(documents: DataFrame, only: Iterable[str] | None = None) -> DataFrame:
    """Build the postings (`trigram`, `block`, `bitmap`) for `documents` (doc_id, text).

    A full index can be persisted and reused for any pattern. If the queries are known in advance,
    pass their trigrams as `only` to index just those. Rows with the same id map to the same bit,
    and null ids are treated as 0.
    """
    text = F.lower("text")
    if only is None:
        trigrams = F.array_distinct(
            F.regexp_extract_all(text, F.lit(r"(?=(\p{ASCII}{3}))"), 1)
        )
    else:
        terms = F.lit(sorted(only)).cast("array<string>")
        trigrams = bind(
            text, lambda lowered: F.filter(terms, lambda term: lowered.contains(term))
        )
    block, bit = posting_position(F.col("doc_id"))
    postings = documents.select(F.explode(trigrams).alias("trigram"), block, bit)
    return postings.groupBy("trigram", "block").agg(F.bit_or("bit").alias("bitmap"))


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each `block` that has candidates, with a candidate bitmap column per query name."""
    trigrams = sorted(set().union(*map(trigrams_of, queries.values())))
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "bitmap"))).alias(
        "postings"
    )
    blocks = (
        index.filter(F.col("trigram").isin(trigrams)).groupBy("block").agg(postings)
    )

    def evaluate(query: Query) -> Column:
        if isinstance(query, str):
            return F.coalesce(F.try_element_at("postings", F.lit(query)), F.lit(0))
        bitwise_op = "bitwiseAND" if isinstance(query, AllOf) else "bitwiseOR"
        bitmaps = map(evaluate, query.parts)
        return functools.reduce(
            lambda acc, bitmap: getattr(acc, bitwise_op)(bitmap), bitmaps
        )

    hits = blocks.select(
        "block", *[evaluate(query).alias(name) for name, query in queries.items()]
    )
    return hits.filter(F.exists(F.array(*queries), lambda candidates: candidates != 0))


def posting_position(doc_id: Column) -> tuple[Column, Column]:
    """Return a document's `block` and its `bit` mask within that block's bitmaps."""
    long_id = F.coalesce(doc_id.cast("bigint"), F.lit(0))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), long_id.bitwiseAND(63).cast("int")
    )
    return F.shiftright(long_id, 6).alias("block"), bit.alias("bit")


def _analyze_sequence(nodes: Iterable) -> set[str] | Query:
    """Expand a node sequence into a small set of literals, or fall back to a query it implies."""
    clauses, literals = [], {""}
    for part in (_analyze_node(*node) for node in nodes):
        if not isinstance(part, set):
            clauses, literals = [*clauses, _as_query(literals), part], {""}
        elif len(literals) * len(part) > _MAX_SPELLINGS:
            clauses, literals = [*clauses, _as_query(literals)], part
        else:
            literals = {prefix + suffix for prefix in literals for suffix in part}
    return _all_of([*clauses, _as_query(literals)]) if clauses else literals


def _analyze_node(opcode: object, value) -> set[str] | Query:
    match opcode:
        case syntax.LITERAL if value < 128:
            return {chr(value).lower()}
        case syntax.RANGE if value[1] < 128:
            return {chr(code).lower() for code in range(value[0], value[1] + 1)}
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.IN:
            characters = _merge_alternatives(
                [_analyze_node(*member) for member in value]
            )
            if isinstance(characters, set) and len(characters) <= _MAX_CLASS_CHARACTERS:
                return characters
        case syntax.BRANCH:
            return _merge_alternatives(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(value[-1])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            if (min_repeats, max_repeats) == (0, 1):
                return _merge_alternatives([{""}, _analyze_sequence(body)])
            prefix = _analyze_sequence([*body] * min(min_repeats, 3))
            return prefix if min_repeats == max_repeats <= 3 else _as_query(prefix)
    return MATCH_ALL


def _merge_alternatives(branches: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _as_query(part: set[str] | Query) -> Query:
    if not isinstance(part, set):
        return part
    clauses = {
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in part
    }
    return _any_of(
        _all_of(clause)
        for clause in clauses
        if not any(other < clause for other in clauses)
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries) - {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)
