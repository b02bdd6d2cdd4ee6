"""Detect each file's licence from its own notice, or else the nearest licence file on its path.

Notices are compared with templates by cosine similarity of sparse TF-IDF vectors over unigrams and
bigrams. Dot products are computed once per distinct notice by joining with the templates' postings.
IDF is computed over the templates rather than the corpus, so the most common licences in a corpus
are not down-weighted, and a file's match does not depend on other files.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsieve.functions.logic import bind
from feedsieve.llm.license_templates import RIGHTS_RESERVED, SPDX_TAG, TEMPLATES
from feedsieve.operators.skew import lookup_join
from feedsieve.session import create_literal_df, materialize

# Assigned to a licence file or tagged file that matches no template. Overrides ancestor licences.
UNKNOWN = "NOASSERTION"

_LICENSE_FILE = r"(?i)(^|/)((un)?licen[sc]e|copying)([._-][^/]*)?$"
_COMMENT_LINE = r"[ \t]*(?:#|//|/\*|\*|--|;|%)"
_SENTENCE_END = r"""(?<=[.!?…])["'’”»)\]]*+[\s\p{Z}]++|(?<=[。！？])"""
# A sentence may follow a heading that has no full stop, or be wrapped over several lines.
_BOUNDARIES = (
    r"\n",
    r"\n\s*\n",
    rf"\n(?!{_COMMENT_LINE})",
    rf"{_SENTENCE_END}|\n",
    rf"{_SENTENCE_END}|\n\s*\n",
)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.55,
) -> DataFrame:
    """Detect the licences of `files` (doc_id, path, text) using (licence, text) `templates`.

    Every sentence, line, paragraph and comment block, anywhere in a text, is a candidate notice, as
    is the full text of a file named like LICENSE or COPYING. Among a file's notices that reach
    `min_similarity`, the one with the most template evidence is selected. A file without a match
    inherits from the nearest folder on its path that has licence files; multiple licences are
    joined with AND. An SPDX tag must contain every term of its template. A licence file or tagged
    file that matches no template gets NOASSERTION and does not inherit.

    Returns one row per input row: doc_id, path, `license`, `origin` (notice, license_file,
    inherited or none), `similarity` for a direct match, and `license_folder` for an inherited one.
    Paths are split on `/`, and the root is ''. Null text has no notice, and a null path inherits
    nothing. Duplicate rows get the same result, ties go to the first template, and empty input
    returns no rows.
    """
    vocabulary = _build_vocabulary(files.sparkSession, templates)
    may_match = _build_prefilter(vocabulary, min_similarity)
    is_license_file = F.coalesce(F.col("path").rlike(_LICENSE_FILE), F.lit(False))
    df = files.select(
        "doc_id",
        "path",
        _parent_folder(F.col("path")).alias("folder"),
        is_license_file.alias("is_license_file"),
        (is_license_file | F.col("text").contains(SPDX_TAG)).alias("states_license"),
        _extract_notices(F.col("text"), is_license_file, may_match).alias("notices"),
    )
    df = materialize(
        df.withColumn("notices_id", _digest(F.to_json("notices"))), "notices"
    )
    matches = _find_best_matches(df, vocabulary, min_similarity)
    df = lookup_join(df.drop("notices"), matches, ["notices_id"], "left")
    own_license = F.coalesce("license", F.when(F.col("states_license"), UNKNOWN))
    df = materialize(df.withColumn("license", own_license), "own-licenses")

    has_own_license = F.col("license").isNotNull()
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(has_own_license, "notice")
        .when(F.col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    return lookup_join(df, _find_inherited_licenses(df), ["folder"], "left").select(
        "doc_id",
        "path",
        F.coalesce("license", "inherited").alias("license"),
        origin.alias("origin"),
        "similarity",
        F.when(~has_own_license, F.col("ancestor")).alias("license_folder"),
    )


def _build_prefilter(
    vocabulary: DataFrame, min_similarity: float
) -> Callable[[Column], Column]:
    """Build a predicate that holds if a text, or any passage in it, reaches `min_similarity`.

    By the Cauchy-Schwarz inequality, the squared cosine similarity is at most the fraction of the
    template's squared weight covered by the passage's terms. A text contains all the terms of its
    passages, so its bound also applies to them.
    """
    # Map lookups are linear scans, so put short terms, which are the most frequent, first.
    sq_weights = {
        row.term: {
            posting.template.priority: posting.weight**2 for posting in row.postings
        }
        for row in sorted(vocabulary.collect(), key=lambda row: len(row.term))
    }
    weight_map = F.from_json(
        F.lit(json.dumps(sq_weights)), "map<string, map<string, double>>"
    )
    # A similarity just below the threshold may be rounded up to it.
    min_coverage = max(min_similarity - 1e-6, 0) ** 2

    def add_term_weights(acc: Column, term: Column) -> Column:
        zero = F.lit(0.0)
        return F.map_zip_with(
            acc,
            weight_map[term],
            lambda _, a, b: F.coalesce(a, zero) + F.coalesce(b, zero),
        )

    def may_match(text: Column) -> Column:
        terms = F.array_distinct(
            F.filter(_extract_terms(text), lambda t: t.isin(list(sq_weights)))
        )
        coverage = F.aggregate(
            terms, F.create_map().cast("map<string, double>"), add_term_weights
        )
        return F.array_max(F.map_values(coverage)) >= min_coverage

    return may_match


def _extract_notices(
    text: Column, is_license_file: Column, may_match: Callable[[Column], Column]
) -> Column:
    full_text = F.array(F.when(is_license_file, text))
    passages = F.concat(
        full_text, *[F.split(text, boundary) for boundary in _BOUNDARIES]
    )
    return F.when(may_match(text), F.filter(F.array_distinct(passages), may_match))


def _find_best_matches(
    df: DataFrame, vocabulary: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best `license` and its `similarity` for each distinct notice list with a match."""
    notices = df.select("notices_id", F.explode("notices").alias("text"))
    notices = notices.withColumn("id", _digest(F.col("text")))
    nearest = _find_nearest_templates(
        notices.select("id", "text").distinct(), vocabulary
    )
    nearest = nearest.filter(F.col("similarity") >= min_similarity)
    matched = lookup_join(
        notices.select("notices_id", "id").distinct(), nearest, ["id"]
    )
    sort_key = F.struct(F.col("license") != RIGHTS_RESERVED, "evidence", "priority")
    best = matched.groupBy("notices_id").agg(
        F.max_by(F.struct("license", "similarity"), sort_key)
    )
    return best.toDF("notices_id", "best").select("notices_id", "best.*")


def _find_nearest_templates(notices: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Find the template with the highest cosine similarity to each of `notices` (id, text)."""
    # Out-of-vocabulary terms, such as a copyright holder's name, get the minimum IDF.
    terms = _term_frequencies(notices).join(F.broadcast(vocabulary), "term", "left")
    terms = terms.withColumn("weight", F.col("tf") * F.coalesce("idf", F.lit(1.0)))
    postings = terms.select(
        "id", "weight", F.posexplode_outer("postings").alias("n", "posting")
    )
    sums = postings.groupBy("id", "posting.template").agg(
        F.sum(F.col("weight") * F.col("posting.weight")).alias("dot"),
        F.sum(F.when(F.coalesce("n", F.lit(0)) == 0, F.col("weight") ** 2)).alias(
            "squares"
        ),
        F.round(F.sum(F.col("posting.weight") ** 2), 6).alias("covered"),
    )
    # SPDX tags of unrelated licences differ by a single word, so reject partial matches.
    is_eligible = ~F.col("template.is_tag") | (F.col("covered") == 1)
    sort_key = F.when(is_eligible, F.struct(F.round("dot", 9).alias("dot"), "template"))
    nearest = sums.groupBy("id").agg(
        F.max(sort_key).alias("best"), F.sum("squares").alias("size")
    )
    similarity = F.round(F.col("best.dot") / F.sqrt("size"), 6)
    return nearest.select(
        "id",
        "best.template.license",
        "best.template.priority",
        similarity.alias("similarity"),
        (similarity**4 * F.col("best.template.norm")).alias("evidence"),
    )


def _build_vocabulary(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index (term, idf, postings) with weights L2-normalised per template."""
    rows = [(i, *template) for i, template in enumerate(templates)]
    template_df = create_literal_df(spark, rows, "id int, license string, text string")
    # Templates do not grow with the data, so one task computes their weights for broadcasting.
    template_df = template_df.withColumn(
        "is_tag", F.col("text").startswith(SPDX_TAG)
    ).coalesce(1)
    idf = 1 + F.log(len(templates) / F.count("*").over(Window.partitionBy("term")))
    weight = F.col("tf") * F.col("idf")
    norm = F.round(F.sqrt(F.sum(weight**2).over(Window.partitionBy("id"))), 9)
    term_stats = (
        _term_frequencies(template_df).withColumn("idf", idf).withColumn("norm", norm)
    )
    template = F.struct((-F.col("id")).alias("priority"), "license", "norm", "is_tag")
    posting = F.struct(
        template.alias("template"), (weight / F.col("norm")).alias("weight")
    )
    return term_stats.groupBy("term", "idf").agg(
        F.collect_list(posting).alias("postings")
    )


def _extract_terms(text: Column) -> Column:
    """Extract words, version numbers and their bigrams from `text`, keeping duplicates."""

    def add_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda w, i: F.concat(w, F.lit(" "), F.get(words, i + 1))
        )
        return F.concat(words, F.array_compact(bigrams))

    normalized = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return bind(
        F.regexp_extract_all(normalized, F.lit(r"\p{L}+|\d+(?:\.\d+)?"), 0), add_bigrams
    )


def _term_frequencies(df: DataFrame) -> DataFrame:
    """Compute the log-scaled frequency `tf` of each `term` in each row's `text`."""

    def count_terms(terms: Column) -> Column:
        def mark_run_end(term: Column, i: Column) -> Column:
            return F.when(~term.eqNullSafe(F.get(terms, i + 1)), i)

        def compute_tf(ends: Column) -> Column:
            counts = F.transform(
                ends, lambda end, i: end - F.nvl(F.get(ends, i - 1), F.lit(-1))
            )
            return F.zip_with(
                ends, counts, lambda end, k: F.struct(terms[end], 1 + F.log(k))
            )

        return bind(F.array_compact(F.transform(terms, mark_run_end)), compute_tf)

    # Count terms within each row, as run lengths of a sorted array, to avoid a shuffle.
    frequencies = bind(F.sort_array(_extract_terms(F.col("text"))), count_terms)
    return df.select("*", F.inline(frequencies).alias("term", "tf")).drop("text")


def _find_inherited_licenses(df: DataFrame) -> DataFrame:
    """Find each folder's nearest `ancestor` with licence files and the `inherited` licence."""
    declared = df.filter("is_license_file").groupBy(F.col("folder").alias("ancestor"))
    declared = declared.agg(
        F.array_join(F.sort_array(F.collect_set("license")), " AND ").alias("inherited")
    )
    depths = F.sequence(F.lit(0), F.size(F.split("folder", "/")))
    ancestors = df.select("folder").distinct().withColumn("depth", F.explode(depths))
    ancestors = ancestors.withColumn(
        "ancestor", F.expr("substring_index(folder, '/', depth)")
    )
    deepest = F.max(F.struct("depth", "ancestor", "inherited")).alias("nearest")
    nearest = (
        lookup_join(ancestors, declared, ["ancestor"]).groupBy("folder").agg(deepest)
    )
    return nearest.select("folder", "nearest.ancestor", "nearest.inherited")


def _parent_folder(path: Column) -> Column:
    """Return the parent directory of `path`, without leading, trailing or repeated slashes."""
    parts = F.array_remove(F.split(path, "/"), "")
    return F.array_join(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), "/")


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))
