"""Audit deduplication by invoice number: dropped rows, amendments, collisions and reissues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsieve.functions.logic import all_of
from feedsieve.functions.text import is_blank
from feedsieve.functions.values import filter_well_formed_rows
from feedsieve.operators.components import connected_components
from feedsieve.operators.skew import SkewedGroups, lookup_join, scan_in_order
from feedsieve.operators.validation import (
    check_rows,
    first_row_per_group,
    invoice_key,
    with_typed_values,
)
from feedsieve.schema import FIELDS, TYPED_FIELDS
from feedsieve.session import materialize
from feedsieve.sources.tables import read_masters, read_staged

# Keep the row that sorts highest per key. The raw fields only break ties on a duplicate row_id.
_DEDUP_ORDER_COLUMNS = ("invoice_dt_c", "row_id", *FIELDS)


def superseded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows dropped by deduplication, each with the surviving row's ID and the reason.

    `lost_valid` flags valid rows superseded by an invalid one. The staged strings are shuffled
    once, and rows with a unique key are never validated.
    """
    masters = read_masters(spark, data_dir)
    rows = with_typed_values(read_staged(spark, data_dir), ["invoice_no", "invoice_dt"])
    rows = rows.select(invoice_key().alias("invoice_key"), *_DEDUP_ORDER_COLUMNS)
    versions = materialize(_compare_with_survivor(rows), "versions")
    # Wrap the key in a struct for a null-safe join, so null keys also match their survivor.
    versions = versions.withColumn("key", F.struct("invoice_key"))
    survivors = check_rows(
        versions.filter("row_id = survivor_row_id AND reason = 'copy'"), masters
    )
    invalid_survivors = (
        survivors.filter("NOT is_valid")
        .select("key", F.lit(True).alias("faulty"))
        .distinct()
    )
    dropped = check_rows(versions.filter("row_id <> survivor_row_id"), masters)
    return lookup_join(dropped, invalid_survivors, ["key"], "left").select(
        "row_id",
        "key.invoice_key",
        "survivor_row_id",
        "reason",
        (F.col("is_valid") & F.isnotnull("faulty")).alias("lost_valid"),
    )


def _compare_with_survivor(rows: DataFrame) -> DataFrame:
    """Return rows with duplicate keys, adding `survivor_row_id` and the `reason` they are dropped.

    A survivor counts as a 'copy' of itself. Hot keys are salted and their survivor is replicated
    to every salt bucket, so it appears multiple times in the result.
    """
    groups = SkewedGroups.of(rows, "invoice_key")
    order = [F.desc(name) for name in _DEDUP_ORDER_COLUMNS]
    window = Window.partitionBy(*groups.keys)
    if groups.shares:
        hot_key_survivors = first_row_per_group(
            rows.filter(groups.is_hot), groups.keys, order
        )
        all_salts = F.explode(F.sequence(F.lit(0), groups.parts - 1))
        salted = rows.withColumn("_part", groups.part_of(F.col("row_id")))
        rows = salted.unionByName(hot_key_survivors.withColumn("_part", all_salts))
        window = Window.partitionBy(*groups.keys, "_part")
    unbounded_window = window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    survivor = {
        name: F.first(name).over(unbounded_window) for name in _DEDUP_ORDER_COLUMNS
    }
    reason = (
        F.when(
            all_of(F.col(field).eqNullSafe(survivor[field]) for field in FIELDS), "copy"
        )
        .when(F.col("invoice_dt_c").eqNullSafe(survivor["invoice_dt_c"]), "tie")
        .when(F.isnull("invoice_dt_c"), "undated")
        .otherwise("older")
    )
    compared = rows.select(
        "*",
        survivor["row_id"].alias("survivor_row_id"),
        reason.alias("reason"),
        F.count("*").over(unbounded_window).alias("versions"),
    )
    return compared.filter("versions > 1").drop("versions", "_part")


def invoice_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change log of raw field values between consecutive deliveries of each invoice."""
    versions = filter_well_formed_rows(read_staged(spark, data_dir), "invoice_no")
    tracked_fields = [field for field in FIELDS if field != "invoice_no"]
    history = scan_in_order(
        versions,
        SkewedGroups.of(versions, "invoice_no"),
        ["landed_at", "row_id"],
        sum_before={"earlier_versions": F.lit(1)},
        last_before={"previous": F.struct("row_id", *tracked_fields)},
    )
    changes = [
        F.struct(
            F.lit(field).alias("field_name"),
            F.col("previous")[field].alias("old_text"),
            F.col(field).alias("new_text"),
        )
        for field in tracked_fields
    ]
    return (
        history.filter("earlier_versions > 0")
        .select("*", F.inline(F.array(*changes)))
        .filter(~F.col("old_text").eqNullSafe(F.col("new_text")))
        .select(
            "row_id",
            "field_name",
            "invoice_no",
            (F.col("earlier_versions") + 1).alias("version_no"),
            F.col("previous.row_id").alias("previous_row_id"),
            "old_text",
            "new_text",
        )
    )


def invoice_number_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice numbers shared by partners, where deduplication drops an unrelated invoice."""
    rows = filter_well_formed_rows(
        read_staged(spark, data_dir), "invoice_no", "partner_code"
    )
    invoice_stats = rows.groupBy("invoice_no").agg(
        F.sort_array(F.collect_set("partner_code")).alias("partner_codes"),
        F.count("*").alias("row_count"),
        F.size(F.collect_set("feed_no")).cast("bigint").alias("feed_count"),
    )
    return invoice_stats.filter(F.size("partner_codes") > 1)


def reissued_invoice_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group invoice numbers for the same sale, transitively across reissues and date changes.

    Numbers are linked if they have rows that match on partner, date, warehouse, quantity and
    price. Each links only to the sale's lowest number, so edges never outnumber rows.
    """
    sale_key = ["partner_code", "invoice_dt", "warehouse_loc", "qty", "price_amt"]
    with_location = read_staged(spark, data_dir).filter(~is_blank("warehouse_loc"))
    rows = filter_well_formed_rows(with_location, *TYPED_FIELDS).select(
        *sale_key, "invoice_no"
    )
    invoice_no_ranges = rows.groupBy(sale_key).agg(
        F.min("invoice_no").alias("first_no"), F.max("invoice_no").alias("last_no")
    )
    reissues = lookup_join(
        rows, invoice_no_ranges.filter("first_no < last_no"), sale_key
    )
    components = connected_components(reissues.select("invoice_no", "first_no"))
    component_sizes = components.groupBy("root").agg(F.count("*").alias("group_size"))
    return lookup_join(components, component_sizes, ["root"]).select(
        F.col("node").alias("invoice_no"),
        F.col("root").alias("group_invoice_no"),
        "group_size",
    )
