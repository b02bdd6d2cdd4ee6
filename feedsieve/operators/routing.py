"""Routing error rows by their distributor's mode of communication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsieve.functions.text import strip
from feedsieve.operators.skew import salted_join
from feedsieve.operators.validation import with_typed_values
from feedsieve.schema import ERROR_COLUMNS

UNKNOWN_MODE = "UNKNOWN"

# Delivery method for each known mode, and file names for the modes that get a report.
HANDLING_BY_MODE = {"EMAIL": "mail", "SFTP": "upload", "API": "api_needed"}
REPORT_NAMES = {"EMAIL": "error_report.xlsx", "SFTP": "error_batch.txt"}

REPORT_COLUMNS = (*ERROR_COLUMNS, "mode_of_communication")
REPORT_HEADER = (*ERROR_COLUMNS, "mode of communication")


def normalized_mode() -> Column:
    """Strip and uppercase the partner master's mode, so that 'Email' and 'EMAIL ' match."""
    return F.coalesce(
        F.upper(strip("mode_of_communication")), F.lit(UNKNOWN_MODE)
    ).alias("mode")


def handling() -> Column:
    return F.coalesce(_lookup_by_mode(HANDLING_BY_MODE), F.lit("unknown_mode")).alias(
        "handling"
    )


def report_name() -> Column:
    return _lookup_by_mode(REPORT_NAMES).alias("report_name")


def route_errors(errors: DataFrame, partners: DataFrame) -> DataFrame:
    """Add the normalized `mode` and its raw value from the partner master to the error rows.

    Each row is emitted once per matching master row, or once as UNKNOWN if there is no match.
    Spark broadcasts a small master; with a large one, hot partner codes, including null, are salted.
    """
    modes = partners.select(
        F.col("partner_code").alias("partner_code_c"),
        "mode_of_communication",
        normalized_mode(),
    )
    routed = salted_join(
        with_typed_values(errors, ["partner_code"]), modes, ["partner_code_c"], "left"
    )
    return routed.fillna(UNKNOWN_MODE, "mode")


def select_report_rows(routed: DataFrame, mode: str) -> DataFrame:
    """Return the rows for one mode, with columns renamed to match the report header."""
    return (
        routed.filter(F.col("mode") == mode)
        .select(*REPORT_COLUMNS)
        .toDF(*REPORT_HEADER)
    )


def summarize_modes(routed: DataFrame) -> DataFrame:
    """Return the row count, distinct partner count and delivery method for each mode."""
    counts = routed.groupBy("mode").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("partner_code_c").alias("partner_count"),
    )
    return counts.select("*", handling())


def preview_undeliverable(routed: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first `limit` rows and the total row count for each mode without a report.

    Rows are ordered lexicographically.
    """
    undeliverable = routed.filter(report_name().isNull())
    preview_no = F.row_number().over(Window.partitionBy("mode").orderBy(*ERROR_COLUMNS))
    previews = undeliverable.withColumn("preview_no", preview_no).filter(
        F.col("preview_no") <= limit
    )
    counts = undeliverable.groupBy("mode").agg(F.count("*").alias("mode_rows"))
    return previews.join(counts, "mode").select(
        "mode", "preview_no", "mode_rows", *ERROR_COLUMNS
    )


def _lookup_by_mode(mapping: dict[str, str]) -> Column:
    return F.coalesce(
        *[F.when(F.col("mode") == mode, value) for mode, value in mapping.items()]
    )
