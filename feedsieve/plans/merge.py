"""Incrementally upsert new batches and reprocessed rejects into the final table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.functions.values import parsed
from feedsieve.operators.skew import lookup_join
from feedsieve.operators.validation import (
    check_rows,
    first_row_per_group,
    deduplicate_invoices,
    typed_fields,
)
from feedsieve.plans.load import FINAL_TABLE
from feedsieve.schema import FIELDS
from feedsieve.sinks.tables import StoredTable, Warehouse
from feedsieve.sources.tables import Masters, read_masters, read_staged, read_table

log = logging.getLogger(__name__)

_INVOICE_KEY = ["invoice_no"]


def merge_batch(staged: DataFrame, masters: Masters, warehouse: Warehouse) -> DataFrame:
    """Upsert a batch's valid invoices and return the final table with a `merge_action` column.

    New invoice numbers are 'inserted'. Existing invoices are 'updated' if the incoming row differs
    and is not older. All others are 'kept'. Only the changes are written, in a single commit.
    """
    final_table = warehouse.table(FINAL_TABLE)
    existing = final_table.read().select(*FIELDS)
    posted = existing.select("invoice_no", F.struct(*FIELDS).alias("posted"))
    valid = check_rows(deduplicate_invoices(staged), masters).filter("is_valid")
    is_update = (F.col("invoice_dt") >= F.col("posted.invoice_dt")) & (
        F.struct(*FIELDS) != F.col("posted")
    )
    action = (
        F.when(F.isnull("posted"), "inserted")
        .when(is_update, "updated")
        .alias("merge_action")
    )
    joined = valid.select(*typed_fields()).join(posted, _INVOICE_KEY, "left")
    changes = warehouse.table("last_merge").replace(
        joined.select(*FIELDS, action).filter(F.isnotnull("merge_action"))
    )
    _upsert_invoices(final_table, changes)

    counts = {"inserted": 0, "updated": 0} | dict(
        changes.groupBy("merge_action").count().collect()
    )
    log.info(
        "merged invoices: %s", counts | {"kept": existing.count() - counts["updated"]}
    )
    unchanged = existing.join(changes, _INVOICE_KEY, "left_anti").withColumn(
        "merge_action", F.lit("kept")
    )
    return changes.unionByName(unchanged)


def post_resolved_rejects(
    rejects: DataFrame, masters: Masters, warehouse: Warehouse
) -> DataFrame:
    """Post rejected invoices that are valid against the current master data and not yet posted.

    Returns those invoices and overwrites `open_rejects` with the remaining error rows. Released
    invoice numbers are recorded before posting, so rerunning after a failure at any point
    produces the same tables.
    """
    final_table = warehouse.table(FINAL_TABLE)
    release_history = warehouse.table("released_numbers")
    valid = (
        check_rows(rejects, masters)
        .filter("is_valid")
        .select(*typed_fields(), "rejected_at")
    )
    order_columns = ["invoice_dt", "rejected_at", *FIELDS[2:]]
    latest = first_row_per_group(
        valid, _INVOICE_KEY, [F.desc(name) for name in order_columns]
    )
    released = warehouse.table("last_release").replace(
        latest.join(final_table.read(), _INVOICE_KEY, "left_anti")
    )
    release_history.merge(
        released.select(F.col("invoice_no").alias("number")), ["number"]
    )
    _upsert_invoices(final_table, released)

    keyed_rejects = rejects.withColumn("number", parsed("invoice_no"))
    open_rejects = lookup_join(
        keyed_rejects, release_history.read(), ["number"], "left_anti"
    )
    warehouse.table("open_rejects").replace(open_rejects.drop("number"))
    return released


def _upsert_invoices(final_table: StoredTable, invoices: DataFrame) -> None:
    """Upsert by invoice number. Any lineage columns in the table are null in the upserted rows."""
    rows = (
        final_table.read()
        .limit(0)
        .unionByName(invoices.select(*FIELDS), allowMissingColumns=True)
    )
    final_table.merge(rows, _INVOICE_KEY)


def upsert_final_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the staged batch into a stored copy of the posted invoices."""
    warehouse = _init_warehouse_with_posted_invoices(spark, data_dir, output_dir)
    return merge_batch(
        read_staged(spark, data_dir), read_masters(spark, data_dir), warehouse
    )


def reprocess_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Revalidate earlier rejects and add the valid ones to a stored copy of the posted invoices."""
    warehouse = _init_warehouse_with_posted_invoices(spark, data_dir, output_dir)
    rejects = read_table(spark, data_dir, "rejected_invoices")
    return post_resolved_rejects(rejects, read_masters(spark, data_dir), warehouse)


def _init_warehouse_with_posted_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, output_dir)
    final_table = warehouse.table(FINAL_TABLE)
    if not final_table.exists():
        final_table.replace(read_table(spark, data_dir, "posted_invoices"))
    return warehouse
