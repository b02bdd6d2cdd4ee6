"""Profiling of staged data: column statistics, frequent malformed values and audit sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.functions.logic import any_of
from feedsieve.functions.values import is_malformed, find_malformed_cells
from feedsieve.operators.skew import SkewedGroups, lookup_join, scan_in_order
from feedsieve.operators.validation import check_rows
from feedsieve.schema import FIELDS, TYPED_FIELDS
from feedsieve.session import materialize
from feedsieve.sources.tables import read_masters, read_staged


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile completeness, type errors, cardinality and maximum length per feed and field.

    Values are pre-aggregated, so each distinct string is parsed once regardless of its frequency.
    """
    cells = read_staged(spark, data_dir).unpivot(
        "feed_no", list(FIELDS), "field_name", "text"
    )
    text = F.col("text")
    malformed = any_of(
        (F.col("field_name") == f) & is_malformed(f, text) for f in TYPED_FIELDS
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    value_counts = cells.groupBy("feed_no", "field_name", "text").count()
    return value_counts.groupBy("feed_no", "field_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(text.isNull()).alias("null_count"),
        count_rows_where(text == "").alias("empty_count"),
        count_rows_where(malformed).alias("malformed_count"),
        F.count_if(text != "").alias("distinct_count"),
        F.max(F.length(text)).alias("max_length"),
    )


def frequent_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all malformed values causing over 1% of a field's type errors, and none below 0.5%.

    Each task keeps one frequent-items sketch per field, so the long tail of rare values is never
    shuffled. With 10,000 counters the count error is under 0.04% of the total, so a 0.75%
    threshold satisfies both bounds.
    """
    cells = find_malformed_cells(read_staged(spark, data_dir), TYPED_FIELDS)
    top_k = F.call_function(
        "approx_top_k", cells.original_text, F.lit(200), F.lit(10_000)
    )
    sketches = cells.groupBy("field_name").agg(
        top_k.alias("commonest"), F.count("*").alias("malformed_total")
    )
    value_counts = F.inline("commonest").alias("bad_text", "approx_count")
    candidates = sketches.select("field_name", value_counts, "malformed_total")
    return candidates.filter(F.col("approx_count") >= F.col("malformed_total") * 0.0075)


def audit_sample(
    spark: SparkSession, data_dir: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible stratified sample of ceil(n / `one_in`) rows per feed and validity.

    Rows with the lowest seeded hash of `row_id` are selected. If a stratum has enough hashes in
    the lowest 2 / `one_in` of the hash range, only those rows are sorted. Otherwise, as can happen
    in small strata, the whole stratum is sorted.
    """
    keys = ["feed_no", "is_valid"]
    row_hash = F.xxhash64(F.lit(seed), "row_id").alias("ticket")
    rows = check_rows(read_staged(spark, data_dir), read_masters(spark, data_dir))
    rows = materialize(rows.select(*keys, "row_id"), "strata").select("*", row_hash)
    below_cutoff = F.col("ticket") / 2.0**64 + 0.5 < 2 / one_in
    sizes = rows.groupBy(keys).agg(
        F.count("*").alias("stratum_rows"),
        F.count_if(below_cutoff).alias("low_tickets"),
    )
    quota = F.ceil(F.col("stratum_rows") / one_in)
    candidates = lookup_join(rows, sizes, keys).filter(
        below_cutoff | (F.col("low_tickets") < quota)
    )
    groups = SkewedGroups.of(candidates, *keys)
    ranked = scan_in_order(
        candidates, groups, ["ticket", "row_id"], sum_before={"ahead": F.lit(1)}
    )
    sample_rank = (F.col("ahead") + 1).alias("draw_no")
    return ranked.filter(F.col("ahead") < quota).select(
        *keys, sample_rank, "row_id", "stratum_rows"
    )
