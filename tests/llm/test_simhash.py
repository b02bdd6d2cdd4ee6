"""Test SimHash near-duplicate clustering against a brute-force, all-pairs Python reference."""

from __future__ import annotations

import itertools
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from feedsieve.llm import queries, simhash
from feedsieve.session import create_literal_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_prose,
)
from tests.support.compare import assert_same_rows


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        format(xxhash.xxh64_intdigest(shingle, 42), "064b") for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    clusters = {value: {value} for value in fingerprints}
    for left, right in itertools.combinations(clusters, 2):
        if (left ^ right).bit_count() <= 2:
            clusters.update(
                dict.fromkeys(merged := clusters[left] | clusters[right], merged)
            )
    docs_with_id = [
        (doc_id, value)
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (i for i, other in docs_with_id if other in clusters[value]),
                default=None,
            ),
        )
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return edge cases, many exact duplicates, and a chain of texts each shifted by a few words."""
    words = generate_prose(1, 1500).split()
    chain = [(200 - n, " ".join(words[4 * n : 4 * n + 1200])) for n in range(60)]
    return (
        EDGE_CASE_ROWS
        + chain
        + [
            (n, generate_prose(2).upper() if n % 2 else generate_prose(2))
            for n in range(40)
        ]
    )


def test_query_matches_brute_force(spark, sample_dir, sample_rows):
    expected = [
        (doc_id, f"{value:016x}", cluster_id)
        for doc_id, value, cluster_id in reference_clusters(sample_rows)
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)


def test_clusters_edge_cases_duplicates_and_transitive_matches(
    spark, rows, large_scale_plans
):
    expected = [
        (doc_id, signed(value), cluster_id)
        for doc_id, value, cluster_id in reference_clusters(rows)
    ]
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 10
    assert_same_rows(
        simhash.find_near_duplicate_groups(documents(spark, rows)), expected
    )


def test_keeps_one_complete_row_per_cluster(spark, both_plans):
    rows = [
        (3, generate_prose(1)),
        (2, generate_prose(1)),
        (2, generate_prose(1)),
        (None, generate_prose(1)),
        (5, None),
        (4, ""),
    ]
    docs_df = documents(
        spark,
        [*rows, *rows[:2] * 10, (2, generate_prose(2)), (None, generate_prose(3))],
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [
        (2, generate_prose(1)),
        (4, ""),
        (2, generate_prose(2)),
        (None, generate_prose(3)),
    ]
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)


def test_texts_are_shuffled_once_without_broadcast_joins(spark, large_scale_plans):
    rows = [(n, generate_prose(n // 2)) for n in range(6)]
    deduped_df = simhash.drop_near_duplicates(documents(spark, rows))
    plan = get_physical_plan(deduped_df)
    assert plan.count("Exchange hashpartitioning") == 2 and "Window" not in plan
    assert_same_rows(deduped_df.select("doc_id", "text"), rows[::2])


@pytest.mark.parametrize("radius", [2, 5])
def test_finds_each_pair_once_with_small_tiles_and_many_shards(spark, radius):
    rng = random.Random(radius)
    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(5))]
    fingerprints = {
        center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for center in centers * 60
    }
    fingerprints_df = create_literal_df(
        spark, [(signed(value),) for value in fingerprints], "fingerprint bigint"
    )
    pairs = simhash.near_fingerprints(fingerprints_df, radius, tile_size=4).collect()
    expected = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= radius
    ]
    assert_same_rows(
        map(sorted, pairs), [sorted(map(signed, pair)) for pair in expected]
    )


def test_skewed_shard_is_split_into_bounded_tiles_and_pruned_by_popcount(spark):
    skewed_df = spark.range(20_000).toDF("fingerprint")
    tiles_df = simhash._build_tiles(skewed_df, [-1 << 40], tile_size=128)
    assert tiles_df.agg(F.max(F.size("tile"))).first()[0] < 2 * 128
    popcount_diff = F.bit_count(F.col("tile")[0]) - F.bit_count(F.col("lower_tile")[0])
    assert_same_rows(
        simhash._candidate_tile_pairs(tiles_df, 2).select(popcount_diff).distinct(),
        [(0,), (1,), (2,)],
    )


def test_empty_table(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
