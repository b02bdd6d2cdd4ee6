"""Persisted HyperLogLog sketches and Bloom filters to query invoice numbers without a rescan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.functions.values import month_start, filter_well_formed_rows
from feedsieve.operators.bloom import build_filter, with_membership
from feedsieve.sinks.tables import Warehouse
from feedsieve.sources.tables import read_staged, read_table

# 2^14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
_HLL_PRECISION = 14


def invoice_sketches(staged: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of invoice numbers per feed and month."""
    rows = filter_well_formed_rows(staged, "invoice_no")
    return rows.groupBy("feed_no", month_start("landed_at").alias("month")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("invoice_no", _HLL_PRECISION).alias("sketch"),
    )


def combine_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct invoices per feed and month, with 'ALL' subtotals."""
    labelled = sketches.withColumns(
        {
            "feed": F.col("feed_no").cast("string"),
            "landing_month": F.date_format("month", "yyyy-MM"),
        }
    )
    estimates = labelled.cube("feed", "landing_month").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_invoices"),
    )
    return estimates.fillna("ALL")


def approx_distinct_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a sketch per feed and month, then estimate distinct invoices from those sketches."""
    sketches = invoice_sketches(read_staged(spark, data_dir))
    stored = Warehouse(spark, output_dir).table("invoice_sketches").replace(sketches)
    return combine_sketches(stored)


def screen_invoice_numbers(staged: DataFrame, posted_filter: DataFrame) -> DataFrame:
    """Flag staged invoice numbers that may already be posted, using only the Bloom filter."""
    rows = filter_well_formed_rows(staged, "invoice_no")
    invoice_counts = rows.groupBy("invoice_no").agg(F.count("*").alias("row_count"))
    return with_membership(invoice_counts, "invoice_no", posted_filter, "maybe_posted")


def posted_invoice_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a Bloom filter of posted invoice numbers and check staged invoices against it."""
    bloom_filter = build_filter(
        read_table(spark, data_dir, "posted_invoices"), "invoice_no"
    )
    stored = Warehouse(spark, output_dir).table("posted_filter").replace(bloom_filter)
    return screen_invoice_numbers(read_staged(spark, data_dir), stored)
