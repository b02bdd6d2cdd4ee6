"""Quality filtering by weighted rule votes. A document need not pass every rule to be kept.

All signals are row-level column expressions, so text is never shuffled and tasks run no Python.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsieve.functions.logic import bind
from feedsieve.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from feedsieve.session import materialize

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was with as on be by this are from
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    le la les de et un une du en est que pour dans qui par sur au avec
    el y los del se las por con no una su para es al
""".split()

# Documents matching this predicate are dropped regardless of the rule votes.
BASE_FAILURE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

_WINDOW_WORDS = 5
_LETTERLESS_WORD = r"\s[^\p{L}\s]++(?!\S)"


@dataclass(frozen=True)
class VotingRule:
    """A rule that votes bad or good when the matching SQL predicate holds, or else abstains."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    VotingRule(
        "symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols < 0.02 * n_words"
    ),
    VotingRule(
        "letters",
        bad="n_non_letters > 0.25 * word_chars",
        good="n_non_letters < 0.1 * word_chars",
    ),
    VotingRule("letterless_words", bad="n_letterless_words > 0.3 * n_words"),
    VotingRule("capitals", bad="n_capitals > 0.4 * word_chars"),
    VotingRule(
        "stop_words",
        bad="n_words >= 20 AND n_stop_words < 0.04 * n_words",
        good="n_stop_words > 0.12 * n_words",
    ),
    VotingRule(
        "word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"
    ),
    VotingRule(
        "sentence_ends",
        bad="n_lines >= 3 AND n_ended_lines < 0.3 * n_lines",
        good="n_ended_lines > 0.8 * n_lines",
    ),
    VotingRule("duplicate_lines", bad="n_dup_lines > 0.3 * n_lines"),
    VotingRule("repeated_phrases", bad="n_repeat_words > 0.15 * n_words"),
    VotingRule("small_vocabulary", bad="n_distinct_words < 2 * sqrt(n_words)"),
)


@dataclass(frozen=True)
class QualityResult:
    """The scored documents and the label model used to weight the votes."""

    rows: DataFrame
    model: LabelModel


def judge_quality(
    documents: DataFrame,
    rules: Sequence[VotingRule] = RULES,
    min_probability: float = 0.5,
) -> QualityResult:
    """Score `documents` (doc_id, text) using the weighted votes of `rules`.

    The result has one row per input row: doc_id, the `with_quality_signals` columns, `votes`,
    `quality_probability`, `base_failed` (see BASE_FAILURE) and `kept`, which requires no base
    failure and a probability of at least `min_probability`. Null text is treated as empty and
    fails. Duplicate rows are counted separately, ids are passed through unchanged, and empty input
    returns no rows.
    """
    return _score_rows(documents.select("doc_id", "text"), rules, min_probability)


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[VotingRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter `documents` to the rows that `judge_quality` marks as kept."""
    nested_df = documents.select(F.struct("*").alias("row"), "text")
    return (
        _score_rows(nested_df, rules, min_probability)
        .rows.filter("kept")
        .select("row.*")
    )


def with_quality_signals(df: DataFrame) -> DataFrame:
    """Replace `text` with counts computed over the full text. Words are split on ASCII whitespace.

    - `n_words`, `n_distinct_words`, `n_stop_words`, `n_letterless_words`;
    - `word_chars` (code points in words) and its subsets `n_non_letters`, `n_capitals` and
      `n_symbols` (any of `#*$%&|<>`);
    - `n_lines` (non-blank), `n_ended_lines` (ending a sentence) and `n_dup_lines` (duplicating an
      earlier line);
    - `n_repeat_words` (words covered by a 5-gram that occurs more than once in the text).
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized_df = df.withColumn("text", F.coalesce(text, F.lit(""))).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(r"\S+"), 0),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")),
        }
    )
    non_letters = F.regexp_replace(text, r"[\p{L}\p{M}\s]+", "")
    signals = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.length(F.regexp_replace("non_letters", "[^#*$%&|<>]+", "")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _words_in_repeated_windows(words),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
        "n_letterless_words": F.regexp_count(
            F.concat(F.lit(" "), text), F.lit(_LETTERLESS_WORD)
        ),
        "n_non_letters": F.length("non_letters"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_ended_lines": F.size(F.filter(lines, _ends_sentence)),
    }
    return tokenized_df.withColumn("non_letters", non_letters).select(
        *df.drop("text").columns,
        *[count.cast("bigint").alias(name) for name, count in signals.items()],
    )


def _score_rows(
    df: DataFrame, rules: Sequence[VotingRule], min_probability: float
) -> QualityResult:
    rule_names = [rule.name for rule in rules]
    if len(set(rule_names)) != len(rule_names):
        raise ValueError("each rule needs a name of its own")
    votes = F.array(*[rule.vote() for rule in rules]).cast("array<int>")
    votes_df = materialize(with_quality_signals(df), "quality-signals").withColumn(
        "votes", votes
    )
    model = fit_label_model(votes_df, rule_names)
    scored_df = votes_df.withColumns(
        {
            "quality_probability": model.posterior(F.col("votes")),
            "base_failed": F.expr(BASE_FAILURE),
        }
    )
    should_keep = ~F.col("base_failed") & (
        F.col("quality_probability") >= min_probability
    )
    return QualityResult(scored_df.withColumn("kept", should_keep), model)


def _ends_sentence(line: Column) -> Column:
    return F.right(F.rtrim(line), F.lit(4)).rlike(r"(?<![.!?])[.!?。][\"'”»)]?\s*$")


def _words_in_repeated_windows(words: Column) -> Column:
    """Count words covered by repeated n-grams, finding candidates by hash and verifying by text."""
    n_ngrams = F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(0))
    ngrams = F.arrays_zip(
        *[F.slice(words, i + 1, n_ngrams) for i in range(_WINDOW_WORDS)]
    )
    # Pack the hash into the high 32 bits and the position into the low 32 bits for a fast sort.
    hashed = F.transform(
        ngrams, lambda ngram, start: F.shiftleft(F.xxhash64(ngram), 32) + start
    )

    def resolve_ngram(candidate: Column) -> Column:
        start = candidate.bitwiseAND(2**32 - 1).cast("int")
        phrase = F.concat_ws(" ", F.slice(words, start + 1, _WINDOW_WORDS))
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        width = F.lit(_WINDOW_WORDS)
        deltas = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), width)
        )
        return F.aggregate(deltas, F.lit(0), lambda total, count: total + count)

    candidates = _find_duplicates(hashed, lambda packed: F.shiftright(packed, 32))
    repeated = _find_duplicates(
        F.transform(candidates, resolve_ngram), lambda x: x["phrase"]
    )
    return bind(F.sort_array(repeated["start"]), count_covered_words)


def _find_duplicates(items: Column, key_func: Callable[[Column], Column]) -> Column:
    """Return all `items` with a duplicate key. `key_func` must return their leading sort key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_key, next_key = (
                key_func(F.get(sorted_items, i + offset)) for offset in (-1, 1)
            )
            return key_func(item).isin(prev_key, next_key)

        return F.filter(sorted_items, is_duplicate)

    return bind(F.sort_array(items), keep_adjacent_duplicates)
