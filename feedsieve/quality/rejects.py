"""Error report previews and resolution tracking for rejected rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.functions.values import timestamp_literal, filter_well_formed_rows
from feedsieve.operators import routing
from feedsieve.operators.skew import lookup_join
from feedsieve.operators.validation import check_rows, with_typed_values
from feedsieve.schema import CLOSING_TIME
from feedsieve.session import materialize
from feedsieve.sinks.workbook import column_widths
from feedsieve.sources.tables import read_masters, read_staged, read_table


def mode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error rows and partners behind each mode of communication, and how it is handled."""
    return routing.summarize_modes(_load_routed_errors(spark, data_dir))


def undeliverable_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error count and up to five rows for each mode without automatic delivery."""
    return routing.preview_undeliverable(_load_routed_errors(spark, data_dir))


def report_column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the width of each column in the emailed error report."""
    report = routing.select_report_rows(_load_routed_errors(spark, data_dir), "EMAIL")
    widths_by_name = F.map_from_arrays(
        F.lit(report.columns), column_widths(report.columns)
    )
    columns = report.select(widths_by_name.alias("widths")).select(
        F.posexplode("widths").alias("column_no", "column_name", "width")
    )
    return columns.withColumn("column_no", F.col("column_no") + 1)


def reject_resolution(
    spark: SparkSession, data_dir: str, run_time: datetime = CLOSING_TIME
) -> DataFrame:
    """Report the resubmission status and days open of each rejected, unposted invoice."""
    join_keys = ["invoice_no_c"]
    rejects = filter_well_formed_rows(
        read_table(spark, data_dir, "rejected_invoices"), "invoice_no"
    )
    stats = rejects.groupBy("invoice_no").agg(
        F.count_distinct("rejected_at").alias("times_rejected"),
        F.min("rejected_at").alias("first_rejected_at"),
        F.max("rejected_at").alias("last_rejected_at"),
    )
    unposted = stats.join(
        read_table(spark, data_dir, "posted_invoices"), "invoice_no", "left_anti"
    )
    stats = materialize(
        unposted.withColumnRenamed("invoice_no", "invoice_no_c"), "cases"
    )

    staged = with_typed_values(
        read_staged(spark, data_dir).filter("invoice_no <> ''"), ["invoice_no"]
    )
    resubmitted = lookup_join(staged, stats, join_keys).filter(
        "landed_at > last_rejected_at"
    )
    fixed_at = F.min(F.when(F.col("is_valid"), F.col("landed_at")))
    status = F.when(fixed_at.isNull(), "resent_invalid").otherwise("fixed")
    outcomes = (
        check_rows(resubmitted, read_masters(spark, data_dir))
        .groupBy(join_keys)
        .agg(status.alias("status"), fixed_at.alias("fixed_at"))
    )
    end_date = F.to_date(F.coalesce("fixed_at", timestamp_literal(run_time)))
    return stats.join(outcomes, join_keys, "left").select(
        F.col("invoice_no_c").alias("invoice_no"),
        "times_rejected",
        "first_rejected_at",
        F.coalesce("status", F.lit("open")).alias("status"),
        "fixed_at",
        F.datediff(end_date, F.to_date("first_rejected_at")).alias("age_days"),
    )


def _load_routed_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    rejects = read_table(spark, data_dir, "rejected_invoices")
    return routing.route_errors(rejects, read_table(spark, data_dir, "partner_master"))
