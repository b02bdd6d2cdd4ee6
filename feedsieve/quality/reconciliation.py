"""Row count reconciliation to verify that no rows are lost loading the final and error tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.operators.staging import Layouts, stage_raw_rows
from feedsieve.operators.validation import check_rows, deduplicate_invoices
from feedsieve.schema import FEED_LAYOUTS, FIELDS
from feedsieve.session import create_literal_df, materialize
from feedsieve.sources.tables import Masters, read_masters, read_staged, read_table


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged, final, error and dropped duplicate rows per feed and overall ('ALL')."""
    counts = _count_outcomes(
        read_staged(spark, data_dir), read_masters(spark, data_dir), "feed_no"
    )
    scopes = F.explode(F.array(F.col("feed_no").cast("string"), F.lit("ALL")))
    default_scope = create_literal_df(spark, [("ALL",)], "scope string")
    return _aggregate_totals(
        "scope", default_scope, counts.withColumn("scope", scopes).drop("feed_no")
    )


def delivery_receipts(
    spark: SparkSession, data_dir: str, layouts: Layouts = FEED_LAYOUTS
) -> DataFrame:
    """Count each delivery's records by outcome: quarantined, final, error or dropped duplicate."""
    mapped = stage_raw_rows(read_table(spark, data_dir, "raw_feed_rows"), layouts)
    mapped = materialize(
        mapped.select("row_id", "delivery_id", *FIELDS, "set_aside"), "mapped"
    )
    received = mapped.groupBy("delivery_id").agg(
        F.count("*").alias("record_count"), F.count("set_aside").alias("set_aside_rows")
    )
    staged = mapped.filter(F.isnull("set_aside"))
    masters = read_masters(spark, data_dir)
    return _aggregate_totals(
        "delivery_id", received, _count_outcomes(staged, masters, "delivery_id")
    )


def _count_outcomes(staged: DataFrame, masters: Masters, key: str) -> DataFrame:
    """Return partial staged, final and error counts per `key`. Deduplication spans all keys."""
    deduplicated = check_rows(deduplicate_invoices(staged), masters)
    outcome_counts = deduplicated.groupBy(key).agg(
        F.count_if("is_valid").alias("final_rows"),
        F.count_if(~F.col("is_valid")).alias("error_rows"),
    )
    staged_counts = staged.groupBy(key).agg(F.count("*").alias("staged_rows"))
    return staged_counts.unionByName(outcome_counts, allowMissingColumns=True)


def _aggregate_totals(
    key: str, base_rows: DataFrame, outcome_counts: DataFrame
) -> DataFrame:
    counts = base_rows.unionByName(outcome_counts, allowMissingColumns=True)
    sums = [
        F.zeroifnull(F.sum(name)).alias(name) for name in counts.columns if name != key
    ]
    totals = counts.groupBy(key).agg(*sums)
    return totals.withColumn(
        "dropped_rows", F.expr("staged_rows - final_rows - error_rows")
    )
