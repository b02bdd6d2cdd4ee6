"""Expose the staging, final and error tables as Spark SQL views with fixed names."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.functions.values import parse_integer, decimal_sum
from feedsieve.operators.validation import LoadOptions
from feedsieve.plans.combine import STAGING_TABLE
from feedsieve.plans.load import ERROR_TABLE, FINAL_TABLE, load_invoices
from feedsieve.plans.merge import merge_batch
from feedsieve.schema import CLOSING_TIME
from feedsieve.sinks.tables import Warehouse
from feedsieve.sources.tables import read_masters, read_table

SQL_VIEW_TABLES = {
    "stg_customer": STAGING_TABLE,
    "final_customer": FINAL_TABLE,
    "error_table": ERROR_TABLE,
}


def register_sql_views(warehouse: Warehouse) -> None:
    """Register the views in SQL_VIEW_TABLES. They reflect this session's writes automatically.

    Other sessions must call this whenever they need to refresh from the output directory.
    """
    for view_name, table in SQL_VIEW_TABLES.items():
        warehouse.table(table).show_as(view_name)


def query_tables_by_name(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return control totals for the three views: initially, after a merge and after a load."""
    warehouse = Warehouse(spark, output_dir)
    masters = read_masters(spark, data_dir)
    inputs = {
        STAGING_TABLE: "staged_invoices",
        FINAL_TABLE: "posted_invoices",
        ERROR_TABLE: "rejected_invoices",
    }
    register_sql_views(warehouse)
    warehouse.replace_together(
        {t: read_table(spark, data_dir, name) for t, name in inputs.items()}
    )
    initial_totals = _compute_control_totals(spark, state_no=1)
    merge_batch(spark.table("stg_customer"), masters, warehouse)
    merged_totals = _compute_control_totals(spark, state_no=2)
    load_invoices(
        spark.table("stg_customer"), masters, warehouse, LoadOptions(CLOSING_TIME)
    )
    return initial_totals.union(merged_totals).union(
        _compute_control_totals(spark, state_no=3)
    )


def _compute_control_totals(spark: SparkSession, state_no: int) -> DataFrame:
    """Aggregate each view's current version. Versions are immutable, so lazy evaluation is safe."""
    invoice_no, qty = (
        parse_integer(F.col(field).cast("string")) for field in ("invoice_no", "qty")
    )
    totals = [
        spark.table(view_name).agg(
            F.lit(state_no).alias("state_no"),
            F.lit(view_name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(invoice_no).alias("invoice_count"),
            F.zeroifnull(decimal_sum(qty)).alias("total_qty"),
        )
        for view_name in SQL_VIEW_TABLES
    ]
    return functools.reduce(DataFrame.union, totals)
