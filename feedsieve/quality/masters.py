"""Reports for data stewards on master data quality and the referential integrity of staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsieve.functions.text import fold_case, is_blank
from feedsieve.functions.values import month_start, parsed, filter_well_formed_rows
from feedsieve.operators.routing import REPORT_NAMES, normalized_mode
from feedsieve.operators.skew import lookup_join
from feedsieve.operators.validation import with_membership_flag, with_typed_values
from feedsieve.session import materialize
from feedsieve.sources.landing import read_master_files
from feedsieve.sources.master_editions import (
    LOCATIONS,
    PARTNERS,
    get_accepted_versions,
    audit_master_versions,
)
from feedsieve.sources.tables import read_masters, read_staged, read_table


def master_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each master file version can be loaded and, if not, where it first fails."""
    files = read_master_files(spark, data_dir)
    rows = LOCATIONS.rows(files).unionByName(
        PARTNERS.rows(files), allowMissingColumns=True
    )
    return audit_master_versions(rows).drop("landed_at", "reason")


def master_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List master data issues that duplicate, misroute or wrongly reject rows, with row counts."""
    masters = read_masters(spark, data_dir)
    partners = masters.partners.select("*", normalized_mode()).groupBy("partner_code")
    partners = partners.agg(
        (F.count("*") > 1).alias("repeated_code"),
        (F.min("distributor_name") != F.max("distributor_name")).alias("several_names"),
        (F.min("mode") != F.max("mode")).alias("several_modes"),
        F.every(~F.col("mode").isin(*REPORT_NAMES)).alias("undeliverable"),
    )
    locations = masters.locations.groupBy("partner_code").agg(
        F.some(~is_blank("location_name")).alias("has_place")
    )
    is_partner = F.isnotnull("repeated_code")
    issues = (
        partners.join(locations, "partner_code", "full")
        .withColumn("no_location", is_partner & ~F.col("has_place").eqNullSafe(True))
        .withColumn("no_partner", ~is_partner)
        .drop("has_place")
        .unpivot("partner_code", None, "issue", "applies")
        .filter(F.col("applies") & F.isnotnull("partner_code"))
    )
    by_partner = read_staged(spark, data_dir).groupBy(
        parsed("partner_code").alias("partner_code")
    )
    return issues.join(by_partner.count(), "partner_code", "left").select(
        "partner_code", "issue", F.zeroifnull("count").alias("staged_rows")
    )


def unknown_distributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged distributor names missing from the master. `case_only` flags case mismatches."""
    partners = read_table(spark, data_dir, "partner_master")
    known = partners.select(F.col("distributor_name").alias("cust_name"))
    staged = read_staged(spark, data_dir).filter(F.isnotnull("cust_name"))
    unknown = (
        lookup_join(staged, known.distinct(), ["cust_name"], "left_anti")
        .groupBy("cust_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(parsed("partner_code")).alias("partner_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    name_key = fold_case("cust_name")
    return with_membership_flag(
        unknown, "case_only", [name_key], known.select(name_key)
    )


def unlisted_partner_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged (partner, warehouse) pairs missing from the master, with the likely cause."""
    allowed = read_table(spark, data_dir, "location_master").toDF(
        "partner_code", "warehouse_loc"
    )
    code = F.col("partner_code")
    loc = F.col("warehouse_loc")
    pairs = (
        with_typed_values(read_staged(spark, data_dir), ["partner_code"])
        .groupBy(F.col("partner_code_c").alias("partner_code"), loc)
        .agg(F.count("*").alias("row_count"))
        .filter(code.isNotNull() & loc.isNotNull())
    )
    lookup_keys = {
        "pair_known": [code, loc],
        "code_known": [code],
        "folded_pair_known": [code, fold_case(loc)],
        "place_known": [loc],
    }
    for flag, key in lookup_keys.items():
        pairs = with_membership_flag(pairs, flag, key, allowed.select(*key))
    cause = (
        F.when(~F.col("code_known"), "unknown_partner")
        .when(F.col("folded_pair_known"), "case_only")
        .when(~F.col("place_known"), "unknown_place")
        .otherwise("not_allowed")
    )
    return pairs.filter(~F.col("pair_known")).select(
        code, loc, "row_count", cause.alias("cause")
    )


def name_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose name and code both exist in the partner master, but never as a pair."""
    code = F.col("partner_code")
    name = F.col("cust_name")
    master = (
        read_table(spark, data_dir, "partner_master")
        .select(code, F.col("distributor_name").alias("cust_name"))
        .filter(code.isNotNull() & ~is_blank(name))
    )
    codes = master.groupBy(name).agg(
        F.sort_array(F.collect_set(code)).alias("expected_codes")
    )
    rows = filter_well_formed_rows(read_staged(spark, data_dir), "partner_code")
    joined = lookup_join(rows, codes, ["cust_name"])
    mismatched = joined.filter(~F.array_contains("expected_codes", code))
    result = lookup_join(
        mismatched, master.select(code).distinct(), ["partner_code"], "left_semi"
    )
    return result.select("row_id", code, name, "expected_codes")


def locations_as_of_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each row's warehouse against the master as of landing time and the latest master."""
    entries = materialize(
        LOCATIONS.rows(read_master_files(spark, data_dir)), "locations"
    )
    versions = materialize(get_accepted_versions(entries), "editions")
    allowed = entries.select("file_id", *LOCATIONS.columns)
    staged = read_staged(spark, data_dir).filter(~is_blank("warehouse_loc"))
    rows = _with_effective_version(
        filter_well_formed_rows(staged, "partner_code"), versions
    )
    location_key = [F.col("partner_code"), F.col("warehouse_loc")]
    as_of_id = F.col("edition_file_id")
    latest_id = versions.select(F.max("file_id")).scalar()
    rows = with_membership_flag(
        rows, "allowed_then", [as_of_id, *location_key], allowed
    )
    rows = with_membership_flag(
        rows, "allowed_now", [latest_id, *location_key], allowed
    )
    allowed_at_landing = F.when(as_of_id.isNotNull(), F.col("allowed_then")).alias(
        "allowed_then"
    )
    return rows.select("row_id", as_of_id, allowed_at_landing, "allowed_now")


def _with_effective_version(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Add `edition_file_id`, the highest master file ID as of each row's landing time.

    Each version's validity interval is exploded into the months it overlaps, turning the as-of
    join into an equi-join with few candidates per row. Rows that land after the last version's
    month are clamped to that month. The window is a single partition with one row per version.
    """
    version_window = Window.partitionBy("file_name").orderBy("landed_at", "file_id")
    intervals = versions.select(
        F.max("file_id").over(version_window).alias("edition_file_id"),
        F.col("landed_at").alias("starts"),
        F.lead("landed_at").over(version_window).alias("ends"),
    )
    months = F.sequence(
        month_start("starts"),
        month_start(F.coalesce("ends", "starts")),
        F.expr("INTERVAL 1 MONTH"),
    )
    last_month = versions.select(F.max(month_start("landed_at"))).scalar()
    landed_at = F.col("landed_at")
    in_interval = (landed_at >= F.col("starts")) & (
        F.isnull("ends") | (landed_at < F.col("ends"))
    )
    return rows.withColumn(
        "row_month", F.least(month_start(landed_at), last_month)
    ).join(
        intervals.withColumn("month", F.explode(months)),
        (F.col("row_month") == F.col("month")) & in_interval,
        "left",
    )
