"""Exact similarity joins that avoid all-pairs comparison."""

from __future__ import annotations

import functools
import os
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsieve.operators.skew import (
    SkewedGroups,
    block_join,
    lookup_join,
    scan_in_order,
)
from feedsieve.session import materialize

# Spark's Levenshtein distance takes quadratic time, so longer strings use `_bounded_levenshtein`.
_SHORT_TEXT = 1000
# Row threshold for a hot segment, and the maximum number of segmentation rounds. Strings that
# still share a hot segment after the last round are compared pairwise across many tasks.
_CROWD, _MAX_CUTS = 64, 6


def text_id(text: Column) -> Column:
    """Return a 128-bit digest to use as a fixed-size key for a string in shuffles."""
    return F.unhex(F.md5(text))


def find_one_edit_edges(texts: DataFrame) -> DataFrame:
    """Return edges between `text_id`s that connect all distinct strings at edit distance 1.

    Each string is indexed by itself and by each of its single-character deletion variants. Strings
    with the same variant and position differ by a substitution, and are linked to the smallest ID
    in the group rather than pairwise. The size of such a group is bounded by the alphabet size.
    """
    # Append a null sentinel, whose deletion variant is the original string.
    characters = F.array_append(F.split("text", ""), None)
    variants = texts.toDF("text").withColumn("id", text_id(F.col("text")))
    variants = variants.select(
        "id", F.posexplode(characters).alias("position", "character")
    )
    hashed = variants.withColumn("rest", F.struct(_deletion_hash(0), _deletion_hash(1)))
    original_id = F.when(F.isnull("character"), F.col("id"))
    neighbours = hashed.withColumn(
        "shorter", F.min(original_id).over(Window.partitionBy("rest"))
    )
    substitution_id = F.min("id").over(Window.partitionBy("rest", "position"))
    edges = neighbours.withColumn("replaced", substitution_id).select(
        "id", F.explode(F.array("shorter", "replaced")).alias("other")
    )
    return edges.filter("id <> other")


def _deletion_hash(seed: int) -> Column:
    """Return a 64-bit hash of the string with the current row's character deleted.

    A string's hash is the XOR of its (position, character) hashes (Zobrist hashing), with the
    characters after the deleted one shifted left by one. This takes time linear in its length.
    """

    def running_xor(index: Column, sort_order: Column) -> Column:
        char_hash = F.when(
            F.isnotnull("character"), F.xxhash64(F.lit(seed), index, "character")
        )
        preceding = (
            Window.partitionBy("id")
            .orderBy(sort_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.bit_xor(char_hash).over(preceding))

    position = F.col("position")
    return running_xor(position, position.asc()).bitwiseXOR(
        running_xor(position - 1, position.desc())
    )


def near_texts(
    texts: DataFrame, known: DataFrame, max_edits: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return all (`text`, `known`) pairs with a Levenshtein `distance` of at most `max_edits`.

    `within` lists the blocking columns: only rows that match on them are compared, and they are
    included in the result.
    """
    is_short = F.length("text") <= _SHORT_TEXT
    pairs = find_candidate_pairs(texts, known, max_edits, within)
    distance = F.when(is_short, F.levenshtein("text", "known", max_edits))
    pairs = pairs.withColumn("distance", distance)
    pairs = materialize(
        pairs.filter(~F.col("distance").eqNullSafe(-1)).distinct(), "near-texts"
    )
    bounded_distance = _bounded_levenshtein(F.col("text"), F.col("known"), max_edits)
    long_pairs = pairs.filter(F.isnull("distance")).withColumn(
        "distance", bounded_distance
    )
    return pairs.union(long_pairs).filter(F.col("distance") <= max_edits)


def find_candidate_pairs(
    texts: DataFrame, known: DataFrame, max_edits: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return a superset of the `near_texts` pairs, possibly with duplicates.

    Each known string is split into `max_edits` + 1 segments, at least one of which must appear
    unchanged near its original position in any match (Li et al., "Pass-Join", 2011). An equi-join
    on a fixed number of substrings per string, regardless of length, thus finds all candidates.

    A hot segment, such as a common first word, would pair all strings that share it. Removing the
    matched segment keeps two matching strings within the edit threshold, so their remainders are
    segmented again until the segments are selective enough.
    """
    blocking_key = F.xxhash64(F.lit(0), *within).alias("piece")
    texts = texts.select(
        *within, "text", blocking_key, F.col("text").alias("rest")
    ).distinct()
    known = known.select("known", blocking_key, F.col("known").alias("rest")).distinct()
    candidates = []
    for rounds_left in reversed(range(_MAX_CUTS)):
        texts, known = _explode_segments(
            texts, _probes(max_edits), max_edits
        ), _explode_segments(known, None, max_edits)
        hot_segments = materialize(
            _find_hot_segments(texts, known, max_edits), "crowded-pieces"
        )
        if not rounds_left or hot_segments.isEmpty():
            break
        texts, known = (
            materialize(lookup_join(rows, hot_segments, ["piece"], "left"), "pieces")
            for rows in (texts, known)
        )
        cold_sides = [rows.filter(F.isnull("crowded")) for rows in (texts, known)]
        candidates.append(block_join(*cold_sides, "piece"))
        texts, known = (
            rows.filter("crowded").drop("crowded").distinct() for rows in (texts, known)
        )
    candidates.append(block_join(texts, known, "piece"))
    return functools.reduce(
        DataFrame.union, [df.select(*within, "text", "known") for df in candidates]
    )


def _probes(max_edits: int) -> list[list[int]]:
    """List the feasible [length difference, segment index, position shift] combinations.

    The length difference is the input string's length minus the known string's.
    """
    return [
        [length_diff, segment, shift]
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _explode_segments(
    rows: DataFrame, probes: list[list[int]] | None, max_edits: int
) -> DataFrame:
    """Emit one row per probe, removing its segment from `rest` and hashing it into `piece`.

    Without `probes`, use the string's own unshifted segments.
    """
    probes = probes or [[0, segment, 0] for segment in range(max_edits + 1)]
    length_diff, segment, shift = (F.col("probe")[index] for index in range(3))
    length = F.length("rest") - length_diff
    num_segments = max_edits + 1
    start, end = (
        (length * n / num_segments).cast("int") + shift for n in (segment, segment + 1)
    )
    segment_hash = F.xxhash64(
        "piece", length, segment, F.substring("rest", start + 1, end - start)
    )
    remainder = F.concat(F.left("rest", start), F.substr("rest", end + 1))
    exploded = rows.withColumn("probe", F.explode(F.lit(probes))).filter(
        (length >= 0) & (start >= 0)
    )
    return exploded.withColumns({"piece": segment_hash, "rest": remainder}).drop(
        "probe"
    )


def _find_hot_segments(texts: DataFrame, known: DataFrame, max_edits: int) -> DataFrame:
    """Return segments that are frequent on both sides and leave enough text to segment again."""
    sides = known.filter(F.length("rest") > max_edits).select(
        "piece", F.lit(True).alias("is_known")
    )
    sides = sides.union(texts.select("piece", F.lit(False)))
    min_count = F.least(F.count_if("is_known"), F.count_if(~F.col("is_known")))
    return (
        sides.groupBy("piece")
        .agg((min_count > _CROWD).alias("crowded"))
        .filter("crowded")
    )


def _bounded_levenshtein(text: Column, known: Column, max_edits: int) -> Column:
    """Compute the Levenshtein distance up to `max_edits` in linear time.

    For larger distances, the result is only guaranteed to exceed `max_edits`.
    """

    def edit_distance(left: str, right: str, remaining_edits: int) -> int:
        prefix_length = len(os.path.commonprefix([left, right]))
        left = left[prefix_length:]
        right = right[prefix_length:]
        if not (left and right and remaining_edits):
            return max(len(left), len(right))
        suffix_pairs = [(left[1:], right[1:]), (left[1:], right), (left, right[1:])]
        return 1 + min(
            edit_distance(*suffixes, remaining_edits - 1) for suffixes in suffix_pairs
        )

    @F.arrow_udf("int")
    def distances(texts: pa.Array, known_texts: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), known_texts.to_pylist())
        return pa.array(
            [edit_distance(left, right, max_edits) for left, right in pairs], pa.int32()
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for the filter.
    return distances.asNondeterministic()(text, known)


def find_overlapping_sets(members: DataFrame) -> DataFrame:
    """Return pairs of sets that share at least half the items of the smaller set.

    `members` has a set ID and an item per row. The result has `small` and `large`, each a struct of
    size and id, and the number of `shared` items.

    Identical sets are deduplicated before comparison and expanded back to their IDs in the result.
    """
    members = materialize(members.toDF("id", "item").distinct(), "members")
    digest = [
        F.bit_xor(F.xxhash64(F.lit(n), "item")).alias(f"hash_{n}") for n in range(2)
    ]
    fingerprint = F.struct(F.count("*").alias("size"), *digest).alias("content")
    sets = materialize(members.groupBy("id").agg(fingerprint), "sets")
    distinct_sets = sets.groupBy("content").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    distinct_sets = materialize(distinct_sets, "distinct-sets")
    identical_pairs = distinct_sets.filter("copies > 1").selectExpr(
        "content", "content", "content.size"
    )
    pairs = _find_distinct_set_overlaps(
        lookup_join(members, distinct_sets, ["id"])
    ).union(identical_pairs)

    def select_set_ids(side: str) -> DataFrame:
        return sets.select("content", F.struct("content.size", "id")).toDF(
            side, f"{side}_set"
        )

    pairs = block_join(select_set_ids("one"), materialize(pairs, "set-pairs"), "one")
    pairs = block_join(
        materialize(pairs, "half-expanded-pairs"), select_set_ids("other"), "other"
    )
    return pairs.filter("one <> other OR one_set < other_set").select(
        F.least("one_set", "other_set").alias("small"),
        F.greatest("one_set", "other_set").alias("large"),
        "shared",
    )


def _find_distinct_set_overlaps(members: DataFrame) -> DataFrame:
    """Return overlapping pairs (`one`, `other`, `shared`) of distinct sets, keyed by `content`.

    A set that must share k items can skip probing its k - 1 most frequent ones, since any match
    also contains one of the others (prefix filtering). A very frequent item therefore generates no
    candidates by itself; it is only counted when a candidate pair is verified.
    """
    rarity = (
        members.groupBy("item")
        .agg((-F.count("*")).alias("rarity"))
        .filter("rarity < -1")
    )
    shared_items = materialize(lookup_join(members, rarity, ["item"]), "shareable")
    ranked = scan_in_order(
        shared_items,
        SkewedGroups.of(shared_items, "id"),
        ["rarity", "item"],
        sum_before={"commoner": F.lit(1)},
    )
    probes = ranked.filter(2 * (F.col("commoner") + 1) >= F.col("content.size"))

    def select_side(rows: DataFrame, alias: str) -> DataFrame:
        return rows.select("item", F.col("content").alias(alias))

    left = select_side(shared_items, "one")
    right = select_side(shared_items, "other")
    candidates = block_join(right, select_side(probes, "one"), "item").filter(
        "one < other"
    )
    candidates = materialize(
        candidates.select("one", "other").distinct(), "candidate-sets"
    )
    return (
        block_join(candidates, left, "one")
        .join(right, ["other", "item"], "left_semi")
        .groupBy("one", "other")
        .agg(F.count("*").alias("shared"))
        .filter(2 * F.col("shared") >= F.col("one.size"))
    )
