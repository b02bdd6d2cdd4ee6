"""Control totals and checks on the posted invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsieve.functions.values import month_start, decimal_sum
from feedsieve.operators.skew import SkewedGroups, scan_in_order
from feedsieve.quality.totals import narrow_total_to_bigint
from feedsieve.sources.tables import read_table


def invoice_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals by month, partner and warehouse, labeling rolled-up dimensions 'ALL'.

    Subtotals are computed from the finest-grain totals, so each invoice is aggregated once.
    """
    posted = read_table(spark, data_dir, "posted_invoices")
    grouped = posted.groupBy(
        month_start("invoice_dt").alias("month"), "partner_code", "warehouse_loc"
    )
    dimensions = {
        "invoice_month": F.date_format("month", "yyyy-MM"),
        "partner": F.col("partner_code").cast("string"),
        "warehouse": F.col("warehouse_loc"),
    }
    measures = ["invoice_count", "total_qty", "total_amount"]
    depth = (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth")
    return (
        grouped.agg(*_invoice_aggregates())
        .withColumns(dimensions)
        .rollup(*dimensions)
        .agg(depth, *[F.sum(name).alias(name) for name in measures])
        .select("depth", *dimensions, *measures)
        .fillna("ALL")
    )


def top_distributors_by_location(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Return the top distributors by total quantity for each warehouse."""
    posted = read_table(spark, data_dir, "posted_invoices")
    rank_window = Window.partitionBy("warehouse_loc").orderBy(
        F.desc("total_qty"), "cust_name"
    )
    ranked = (
        posted.groupBy("warehouse_loc", "cust_name")
        .agg(*_invoice_aggregates())
        .withColumn("rank_no", F.row_number().over(rank_window))
    )
    top_distributors = ranked.filter(F.col("rank_no") <= top).select(
        "warehouse_loc",
        "rank_no",
        "cust_name",
        "invoice_count",
        "total_qty",
        "total_amount",
    )
    return narrow_total_to_bigint(top_distributors, "total_qty")


def suspected_double_billing(
    spark: SparkSession, data_dir: str, max_days: int = 3
) -> DataFrame:
    """Find invoices that duplicate a partner, warehouse, quantity and price within `max_days`."""
    posted = read_table(spark, data_dir, "posted_invoices")
    groups = SkewedGroups.of(
        posted, "partner_code", "warehouse_loc", "qty", "price_amt"
    )
    order_by = ["invoice_dt", "invoice_no"]
    lagged = scan_in_order(
        posted, groups, order_by, last_before={"previous": F.struct(*order_by)}
    )
    return lagged.select(
        "invoice_no",
        F.col("previous.invoice_no").alias("previous_invoice_no"),
        "partner_code",
        "price_amt",
        F.datediff(F.to_date("invoice_dt"), F.to_date("previous.invoice_dt")).alias(
            "days_apart"
        ),
    ).filter(F.col("days_apart") <= max_days)


def _invoice_aggregates() -> list[Column]:
    return [
        F.count("*").alias("invoice_count"),
        decimal_sum("qty").alias("total_qty"),
        F.sum("price_amt").alias("total_amount"),
    ]
