"""Test benchmark decontamination against SQL and a brute-force Python reference."""

from __future__ import annotations

import math
import random
import re

import pytest

from feedsieve.llm import decontamination, queries, sql
from feedsieve.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_contamination,
)
from feedsieve.session import create_literal_df
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_prose
from tests.support.compare import assert_matches_sql, assert_same_rows


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def window_matches(window: list, candidate: list, settings: MatchSettings) -> bool:
    width = min(settings.shingle_words, len(window))
    shingle_matches = [
        window[n : n + width] == candidate[n : n + width]
        for n in range(len(window) - width + 1)
    ]
    return sum(shingle_matches) >= math.ceil(
        settings.containment * len(shingle_matches)
    )


def reference_contamination(
    doc_id: int | None, text: str | None, items: list, settings: MatchSettings
) -> tuple:
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item, size = tokenize_words(item), settings.window_words
        for window in (
            item[n : n + size] for n in range(max(len(item) - size + 1, bool(item)))
        ):
            for start in range(len(words) - len(window) + 1):
                candidate = words[start : start + len(window)]
                if (
                    window == candidate
                    or settings.containment < 1
                    and window_matches(window, candidate, settings)
                ):
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        sorted(matched_positions),
        sorted(matched_item_ids - {None}),
    )


def assert_matches_brute_force(
    spark, rows: list, items: list, settings: MatchSettings
) -> None:
    expected = [reference_contamination(*row, items, settings) for row in rows]
    assert 0 < sum(bool(row[2]) for row in expected) < len(rows)
    benchmark_df = create_literal_df(spark, items, "item_id bigint, text string")
    assert_same_rows(
        find_contamination(documents(spark, rows), benchmark_df, settings), expected
    )


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert_matches_sql(result_df, sql.BENCHMARK_CONTAMINATION, sample_dir)


def test_handles_edge_cases_short_items_and_frequent_passage(spark, large_scale_plans):
    item = generate_prose(1, 14).split()
    items = [
        (2, " ".join(item)),
        (10, " ".join(item[2:])),
        (10, " ".join(item[2:])),
        (3, "ONE!"),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (None, "📦📦 門\u00a0x\u2028y"),
        (6, generate_prose(907, 11)),
        (7, "ünï"),
    ]
    rows = [
        (n, f"{generate_prose(n, n)} {'_'.join(item).upper()} end")
        for n in range(20, 50)
    ]
    rows += [
        (1, " ".join(item[:9])),
        (2, " ".join(item[9:])),
        (3, " ".join(item[3:13] * 2)),
    ]
    assert_matches_brute_force(spark, rows + EDGE_CASE_ROWS, items, MatchSettings())


@pytest.mark.parametrize(
    "matching", [MatchSettings(6, 2), MatchSettings(9, 2, containment=0.7)]
)
def test_dense_overlaps_match_brute_force_even_with_saturated_filter(
    spark, monkeypatch, matching
):
    if matching.containment == 1:
        monkeypatch.setattr(decontamination, "_MAX_CELLS", 1)
    rng = random.Random(4)

    def make_rows(
        count: int, min_words: int, max_words: int, alphabet: str
    ) -> list[tuple]:
        return [
            (n, " ".join(rng.choices(alphabet, k=rng.randint(min_words, max_words))))
            for n in range(count)
        ]

    assert_matches_brute_force(
        spark, make_rows(80, 0, 60, "aabbccd"), make_rows(12, 4, 16, "abc"), matching
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = documents(
        spark,
        [
            (1, generate_prose(1)),
            (1, generate_prose(2)),
            (None, generate_prose(1)),
            (3, None),
            (3, None),
        ],
    )
    benchmark_df = create_literal_df(
        spark, [("a", generate_prose(1))], "item_id string, text string"
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [(1, generate_prose(2)), (3, None), (3, None)],
    )


def test_empty_tables(spark):
    benchmark_df = create_literal_df(spark, [(1, "a b")], "item_id bigint, text string")
    assert find_contamination(documents(spark, []), benchmark_df).isEmpty()
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), benchmark_df.limit(0)
    )
    assert_same_rows(result_df, [(1, 2, [], [])])
