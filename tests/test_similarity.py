"""Tests for fuzzy name matching and connected components against brute-force references."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedsieve.operators import similarity
from feedsieve.operators.components import connected_components
from feedsieve.repair import names
from feedsieve.session import create_literal_df
from tests.support import plain
from tests.support.awkward import LOCATIONS, PARTNERS, generate_edge_case_tables
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows, settings, staged_row, write_tables


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        current = [row]
        for column, right_char in enumerate(right):
            substitution_cost = previous[column] + (left_char != right_char)
            current.append(
                min(substitution_cost, previous[column + 1] + 1, current[-1] + 1)
            )
        previous = current
    return previous[-1]


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


@pytest.fixture(scope="module")
def names_dir(tmp_path_factory) -> str:
    """Write edge-case names plus random names from a small alphabet, so most have near matches."""
    rng = random.Random(5)

    def generate_name() -> str:
        return "".join(rng.choices("abAB é📦İ", k=rng.randint(1, 7)))

    staged_rows = generate_edge_case_tables()["staged_invoices"]
    staged_rows += [staged_row(1000 + i, cust_name=generate_name()) for i in range(350)]
    partners = PARTNERS + [(100, generate_name(), None) for _ in range(60)]
    staged_rows += [
        staged_row(2000 + i, warehouse_loc=generate_name()) for i in range(200)
    ]
    return write_tables(
        tmp_path_factory.mktemp("names"),
        staged_invoices=staged_rows,
        partner_master=partners,
        location_master=LOCATIONS + [(i % 3, generate_name()) for i in range(60)],
    )


def spellings(data_dir: str) -> Counter:
    rows = read_rows(data_dir, "staged_invoices")
    return Counter(row["cust_name"] for row in rows if row["cust_name"])


def reference_name_suggestion(name: str, master_names: set[str]) -> tuple:
    distances = {
        candidate: edit_distance(name.lower(), candidate.lower())
        for candidate in master_names
    }
    min_distance = min(distances.values(), default=3)
    nearest = [
        candidate for candidate in master_names if distances[candidate] == min_distance
    ]
    return (
        (min(nearest), min_distance, len(nearest))
        if min_distance <= 2
        else (None, None, 0)
    )


@pytest.mark.parametrize("short_text", [similarity._SHORT_TEXT, 0])
def test_nearest_master_name_is_suggested(spark, names_dir, monkeypatch, short_text):
    monkeypatch.setattr(similarity, "_SHORT_TEXT", short_text)
    master_names = {
        row["distributor_name"] for row in read_rows(names_dir, "partner_master")
    } - {None, ""}
    expected = [
        (name, row_count, *reference_name_suggestion(name, master_names))
        for name, row_count in spellings(names_dir).items()
        if name not in master_names
    ]
    assert_same_rows(names.suggest_distributor_names(spark, names_dir), expected)


def test_resplitting_frequent_segments_finds_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_CROWD", 2)
    monkeypatch.setattr(similarity, "_MAX_CUTS", 3)
    rng = random.Random(9)
    prefixes = ["depot ", "depo ", ""]
    texts, known_texts = (
        {
            rng.choice(prefixes) + "".join(rng.choices("abc", k=k % 8))
            for k in range(150)
        }
        for _ in range(2)
    )
    dfs = create_literal_df(spark, zip(texts), "text string"), create_literal_df(
        spark, zip(known_texts), "known string"
    )
    pairs = [
        (*pair, edit_distance(*pair)) for pair in itertools.product(texts, known_texts)
    ]
    assert_same_rows(
        similarity.near_texts(*dfs, 2), [pair for pair in pairs if pair[2] <= 2]
    )


def test_common_prefix_does_not_pair_all_names(spark):
    """With only one split, these names would produce 4 million candidates on one blocking key."""
    texts_df, known_df = (
        spark.range(2000).selectExpr(
            f"'distributor ' || left(md5('{side}' || id), 9) AS {side}"
        )
        for side in ("text", "known")
    )
    assert similarity.find_candidate_pairs(texts_df, known_df, 2).count() < 400_000


def test_duplicate_sets_are_compared_once_and_expanded_across_partitions(spark):
    duplicates_df = spark.range(2000).selectExpr("id", "explode(sequence(1, 20))")
    half_overlap_df = spark.range(11, 31).selectExpr("-1", "id")
    pairs_df = similarity.find_overlapping_sets(duplicates_df.union(half_overlap_df))
    partition_counts = (
        pairs_df.groupBy(F.spark_partition_id(), "shared").count().collect()
    )
    for overlap_size, count in {20: 2000 * 1999 // 2, 10: 2000}.items():
        assert (
            sum(row["count"] for row in partition_counts if row.shared == overlap_size)
            == count
        )
    assert max(row["count"] for row in partition_counts) < 2000 * 1999 // 2 / 3


def test_nearest_warehouse_of_the_same_partner_is_suggested(spark, names_dir):
    allowed = {tuple(row.values()) for row in read_rows(names_dir, "location_master")}
    rows = read_rows(names_dir, "staged_invoices")
    location_counts = Counter(
        (plain.integer(row["partner_code"]), row["warehouse_loc"]) for row in rows
    )
    expected = [
        (
            code,
            location,
            row_count,
            *reference_name_suggestion(
                location, {loc for c, loc in allowed if c == code and loc}
            ),
        )
        for (code, location), row_count in location_counts.items()
        if code is not None and location and (code, location) not in allowed
    ]
    assert_same_rows(names.suggest_warehouse_names(spark, names_dir), expected)


def test_spellings_within_one_edit_are_grouped_transitively(spark, names_dir):
    counts = spellings(names_dir)
    pairs = itertools.combinations(counts, 2)
    groups = find_connected_components(
        counts, (p for p in pairs if edit_distance(*map(str.lower, p)) <= 1)
    )
    expected = [
        (
            name,
            counts[name],
            min(group, key=lambda variant: (-counts[variant], variant)),
            len(group),
        )
        for name, group in groups.items()
    ]
    assert_same_rows(names.distributor_spelling_groups(spark, names_dir), expected)


def test_long_names_are_compared_without_truncation(spark, tmp_path):
    name = "Acme" * 50_000
    variants = [
        name,
        name[:-1],
        name[:123_456] + "x" + name[123_457:],
        name[:-2] + "xyz",
    ]
    rows = [staged_row(row_id, cust_name=text) for row_id, text in enumerate(variants)]
    data_dir = write_tables(
        tmp_path, staged_invoices=rows, partner_master=[(1, name, None)]
    )

    groups_df = names.distributor_spelling_groups(spark, data_dir)
    assert_same_rows(
        groups_df.select("cust_name", "group_size"), zip(variants, [3, 3, 3, 1])
    )
    suggestions_df = names.suggest_distributor_names(spark, data_dir)
    assert_same_rows(
        suggestions_df.select("cust_name", "edit_distance"),
        zip(variants[1:], [1, 1, None]),
    )


def test_connected_components_handles_chains_and_hubs_across_partitions(spark):
    rng = random.Random(7)
    edges = [
        *itertools.pairwise(rng.sample(range(400), 400)),
        *itertools.pairwise(range(1000, 1200)),
        *((9999, spoke) for spoke in range(2000, 2300)),
        *((rng.randrange(3000, 3400), rng.randrange(3400, 3600)) for _ in range(300)),
    ]
    expected = find_connected_components(itertools.chain(*edges), edges)
    edges_df = spark.createDataFrame(
        [*edges, *edges[:50], (-1, -1)], "one long, other long"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        components_df = connected_components(edges_df)
    assert_same_rows(
        components_df, [(node, min(component)) for node, component in expected.items()]
    )


def test_connected_components_handles_batches_smaller_than_a_partition(
    spark, monkeypatch
):
    monkeypatch.setattr("feedsieve.operators.components._CONTRACTED_BYTES", 1)
    rng = random.Random(8)
    edges = [(rng.randrange(150), rng.randrange(150, 300)) for _ in range(200)]
    expected = find_connected_components(itertools.chain(*edges), edges)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 25}):
        components_df = connected_components(
            create_literal_df(spark, edges, "one long, other long")
        )
    assert_same_rows(
        components_df, [(node, min(component)) for node, component in expected.items()]
    )


def test_item_common_to_all_sets_does_not_generate_pairs_alone(spark):
    """Joining the sets on the common item would produce 800 million candidate pairs."""
    sets_df = spark.range(40_000).selectExpr(
        "id", "explode(array(-1, 2 * id, 2 * id + 1))"
    )
    overlap_df = spark.createDataFrame(
        [(-5, -1), (-5, 0), (-5, -7), (-5, -8)], sets_df.schema
    )
    pairs_df = similarity.find_overlapping_sets(sets_df.union(overlap_df))
    assert_same_rows(pairs_df.select("small.id", "large.id", "shared"), [(0, -5, 2)])
