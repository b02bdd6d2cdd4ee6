"""Data quality reports on overwritten, duplicate, late and missing deliveries."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsieve.functions.values import (
    month_start,
    seconds_between,
    filter_well_formed_rows,
)
from feedsieve.operators.quantiles import cumulative_counts, percentiles
from feedsieve.operators.similarity import find_overlapping_sets
from feedsieve.operators.skew import SkewedGroups, lookup_join
from feedsieve.operators.staging import (
    feed_no_for_table,
    stage_raw_tables,
    with_role_cells,
)
from feedsieve.operators.validation import first_row_per_group, with_typed_values
from feedsieve.plans.ingest import with_latest_file_flag
from feedsieve.schema import CLOSING_TIME, FIELDS
from feedsieve.session import materialize
from feedsieve.sources.deliveries import (
    DELIVERY_ID,
    union_deliveries,
    extract_clean_records,
    read_deliveries,
)
from feedsieve.sources.landing import read_dropped_files, read_mailbox
from feedsieve.sources.tables import read_staged, read_table

LATE_AFTER_DAYS = 30


def raw_table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw table's source delivery and the number of files and records it replaced."""
    deliveries = union_deliveries(
        read_mailbox(spark, data_dir), read_dropped_files(spark, data_dir)
    )
    loaded_files = read_deliveries(deliveries, CLOSING_TIME).files.filter(
        F.col("status") == "loaded"
    )
    table_stats = loaded_files.groupBy("table_name").agg(
        F.max(F.struct(*DELIVERY_ID, "file_name", "record_count")).alias("last"),
        F.count("*").alias("files"),
        F.sum("record_count").alias("records"),
    )
    return table_stats.select(
        "table_name",
        feed_no_for_table(F.col("table_name")).alias("feed_no"),
        *[
            f"last.{name}"
            for name in ("source", "source_id", "file_name", "record_count")
        ],
        (F.col("files") - 1).alias("replaced_files"),
        (F.col("records") - F.col("last.record_count")).alias("replaced_records"),
    )


def overwritten_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices lost when a later file with the same table name overwrote their source file.

    A well-formed invoice number is lost if no current file in any feed contains it. Returns the
    latest record for each lost invoice, along with its source file.
    """
    deliveries = union_deliveries(
        read_mailbox(spark, data_dir), read_dropped_files(spark, data_dir)
    )
    records = extract_clean_records(
        with_latest_file_flag(read_deliveries(deliveries, CLOSING_TIME)), "stands"
    )
    staged = stage_raw_tables(records).filter(F.isnull("set_aside"))
    invoices = with_typed_values(
        filter_well_formed_rows(staged, "invoice_no"), ["invoice_dt"]
    )
    order_columns = ["stands", "invoice_dt_c", *DELIVERY_ID, "record_no"]
    deduplicated = first_row_per_group(
        invoices, ["invoice_no"], [F.desc(name) for name in order_columns]
    )
    return deduplicated.filter("NOT stands").select(
        *FIELDS, *DELIVERY_ID, "table_name", "record_no"
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SFTP files that are byte-identical to an earlier upload. Only digests are shuffled."""
    files = read_table(spark, data_dir, "sftp_files").filter(F.length("content") > 0)
    uploads = files.select(
        F.unhex(F.sha2("content", 256)).alias("digest"),
        F.length("content").cast("bigint").alias("size_bytes"),
        F.struct("landed_at", "file_id", "file_name").alias("upload"),
    )
    uploads = materialize(uploads, "digests")
    originals = uploads.groupBy("digest").agg(
        F.min("upload").alias("original"), F.count("*").alias("copies")
    )
    upload = F.col("upload")
    original = F.col("original")
    duplicates = lookup_join(uploads, originals.filter("copies > 1"), ["digest"])
    return duplicates.filter(upload.file_id != original.file_id).select(
        upload.file_id.alias("file_id"),
        original.file_id.alias("original_file_id"),
        "size_bytes",
        upload.file_name.eqNullSafe(original.file_name).alias("same_name"),
        seconds_between(original.landed_at, upload.landed_at).alias("delay_seconds"),
    )


def overlapping_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of deliveries that share at least half of the smaller delivery's invoices."""
    records = with_role_cells(
        read_table(spark, data_dir, "raw_feed_rows"), ["invoice_no"]
    )
    invoices = filter_well_formed_rows(records, "invoice_no").select(
        "delivery_id", "invoice_no"
    )
    sides = [F.struct(f"{side}.id", f"{side}.size") for side in ("small", "large")]
    first = F.least(*sides)
    second = F.greatest(*sides)
    return find_overlapping_sets(invoices).select(
        first["id"].alias("delivery_a"),
        second["id"].alias("delivery_b"),
        first["size"].alias("invoices_a"),
        second["size"].alias("invoices_b"),
        F.col("shared").alias("shared_invoices"),
    )


def missing_deliveries(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 7, 1),
    last_day: date = date(2024, 12, 31),
    min_silent_days: int = 7,
) -> DataFrame:
    """Find delivery gaps within a date range for each distributor in the partner master.

    Sentinel dates just before and after the range let leading and trailing gaps be detected like
    any other. Each partner's window partition holds at most one row per day.
    """
    partner_master = read_table(spark, data_dir, "partner_master")
    partners = partner_master.select("partner_code").dropna().distinct()
    staged = read_staged(spark, data_dir).withColumn("day", F.to_date("landed_at"))
    in_period = staged.filter(staged.day.between(first_day, last_day))
    delivery_days = filter_well_formed_rows(in_period, "partner_code").select(
        "partner_code", "day"
    )
    partner_window = Window.partitionBy("partner_code").orderBy("day")
    sentinel_dates = F.lit(
        [first_day - timedelta(days=1), last_day + timedelta(days=1)]
    )
    days = (
        delivery_days.distinct()
        .join(partners, "partner_code")
        .unionByName(partners.withColumn("day", F.explode(sentinel_dates)))
        .withColumn("next_day", F.lead("day").over(partner_window))
    )
    gaps = days.select(
        "partner_code",
        F.date_add("day", 1).alias("silent_from"),
        F.date_sub("next_day", 1).alias("silent_to"),
        (F.datediff("next_day", "day") - 1).alias("silent_days"),
        (F.col("next_day") > last_day).alias("ongoing"),
    )
    return gaps.filter(F.col("silent_days") >= min_silent_days)


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag in days from invoice date to arrival, by feed and landing month."""
    lags = filter_well_formed_rows(read_staged(spark, data_dir), "invoice_dt").select(
        "feed_no",
        month_start("landed_at").alias("landing_month"),
        F.datediff(F.to_date("landed_at"), F.to_date("invoice_dt")).alias("lag"),
    )
    # Lags are whole days, so their cardinality is bounded and no skew handling is needed.
    groups = SkewedGroups(("feed_no", "landing_month"))
    lag, count = F.col("lag"), F.col("count")
    return (
        cumulative_counts(lags.groupBy(*groups.keys, lag).count(), groups, "lag")
        .groupBy(*groups.keys)
        .agg(
            F.sum(count).alias("row_count"),
            *percentiles("lag", {"median_lag": 50, "p95_lag": 95}),
            F.sum(F.when(lag > LATE_AFTER_DAYS, count).otherwise(0)).alias("late_rows"),
            F.sum(F.when(lag < 0, count).otherwise(0)).alias("early_rows"),
        )
    )
