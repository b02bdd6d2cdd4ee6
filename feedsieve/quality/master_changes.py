"""Impact analysis of master data changes on staged and posted invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.operators.validation import check_rows, with_membership_flag
from feedsieve.session import materialize
from feedsieve.sources.landing import read_master_files
from feedsieve.sources.master_editions import (
    LOCATIONS,
    PARTNERS,
    MasterFormat,
    get_accepted_versions,
)
from feedsieve.sources.tables import Masters, read_masters, read_staged, read_table


def compare_validation_results(
    staged: DataFrame, current: Masters, proposed: Masters
) -> DataFrame:
    """Count staged rows whose validity changes under `proposed`, by code, name and location.

    `effect` is 'released' (now valid) or 'rejected' (now invalid). `cause` identifies the master
    lookup that changed: 'name', 'place' or 'both'.
    """
    check_result = F.struct("is_valid", "name_listed", "place_listed")
    before = check_rows(staged, current).withColumn("before", check_result)
    after = check_rows(before.drop("name_listed", "place_listed"), proposed)
    cause = (
        F.when(F.col("name_listed") == F.col("before.name_listed"), "place")
        .when(F.col("place_listed") == F.col("before.place_listed"), "name")
        .otherwise("both")
    )
    return (
        after.filter("is_valid <> before.is_valid")
        .groupBy(
            F.col("partner_code_c").alias("partner_code"),
            "cust_name",
            "warehouse_loc",
            F.when(F.col("is_valid"), "released").otherwise("rejected").alias("effect"),
            cause.alias("cause"),
        )
        .agg(F.count("*").alias("row_count"))
    )


def master_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how loading the latest master versions would change the validity of staged rows."""
    files = read_master_files(spark, data_dir)
    current = read_masters(spark, data_dir)
    proposed = Masters(
        _preview_master_load(PARTNERS, files, current.partners),
        _preview_master_load(LOCATIONS, files, current.locations),
    )
    return compare_validation_results(read_staged(spark, data_dir), current, proposed)


def _preview_master_load(
    master: MasterFormat, files: DataFrame, current: DataFrame
) -> DataFrame:
    """Return the latest accepted master version, or `current` if there is none, as a load would."""
    rows = materialize(master.rows(files), master.table)
    [latest_id] = get_accepted_versions(rows).select(F.max("file_id")).first()
    return (
        current
        if latest_id is None
        else master.entries(rows, latest_id).drop("file_id")
    )


def orphaned_posted_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posted invoices whose name or warehouse is no longer in the master data."""
    masters = read_masters(spark, data_dir)
    code, name, location = map(F.col, ["partner_code", "cust_name", "warehouse_loc"])
    grouped = read_table(spark, data_dir, "posted_invoices").groupBy(
        code, name, location
    )
    totals = grouped.agg(
        F.count("*").alias("invoice_count"),
        F.sum("price_amt").alias("total_amount"),
        F.max("invoice_dt").alias("last_invoice_dt"),
    )
    names = masters.partners.select("distributor_name")
    totals = with_membership_flag(totals, "name_listed", [name], names)
    totals = with_membership_flag(
        totals, "place_listed", [code, location], masters.locations
    )
    return totals.filter("NOT (name_listed AND place_listed)")
