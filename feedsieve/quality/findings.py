"""Row-level validation results and summary metrics for staged data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsieve.functions.logic import any_of
from feedsieve.operators.rules import (
    ERROR,
    FINDING_SEPARATOR,
    WARNING,
    Rule,
    find_rule_violations,
)
from feedsieve.operators.validation import (
    LoadOptions,
    batch_warnings,
    check_rows,
    deduplicate_invoices,
    mean_columns,
    validate,
    with_membership_flag,
    with_typed_values,
)
from feedsieve.schema import CLOSING_TIME, MEASURES, TYPED_FIELDS
from feedsieve.sources.tables import read_masters, read_staged, read_table

STALE_AFTER_DAYS = 90


def type_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's numeric and date fields. Malformed values become null and never raise."""
    typed_cols = [f"{field}_c" for field in TYPED_FIELDS]
    return with_typed_values(read_staged(spark, data_dir)).select("row_id", *typed_cols)


def batch_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean quantity and price used by range warnings, with their non-null counts."""
    avg_qty, avg_price = mean_columns()
    return with_typed_values(read_staged(spark, data_dir), MEASURES).select(
        F.count("qty_c").alias("qty_count"),
        avg_qty,
        F.count("price_amt_c").alias("price_count"),
        avg_price,
    )


def validate_rows(
    spark: SparkSession, data_dir: str, run_time: datetime = CLOSING_TIME
) -> DataFrame:
    """Run null, type, range and master data checks and return one message per staged row."""
    staged = read_staged(spark, data_dir)
    masters = read_masters(spark, data_dir)
    return validate(staged, masters, LoadOptions(run_time)).select(
        "row_id", "error_message"
    )


def rule_counts_by_feed(
    spark: SparkSession, data_dir: str, run_time: datetime = CLOSING_TIME
) -> DataFrame:
    """Count rows per feed and finding, and the rows where that finding is the only error.

    Rows are pre-aggregated by full message, so only the few distinct messages need to be split.
    """
    staged = read_staged(spark, data_dir)
    masters = read_masters(spark, data_dir)
    grouped = validate(staged, masters, LoadOptions(run_time)).groupBy(
        "feed_no", "error_message"
    )
    findings = (
        grouped.count()
        .withColumn("feed_rows", F.sum("count").over(Window.partitionBy("feed_no")))
        .withColumn(
            "finding", F.explode(F.split("error_message", rf"\Q{FINDING_SEPARATOR}\E"))
        )
        .filter(F.col("finding") != "")
    )
    error_count = F.regexp_count("error_message", F.lit(f"{ERROR}:"))
    is_only_error = F.col("finding").startswith(f"{ERROR}:") & (error_count == 1)
    return findings.groupBy("feed_no", "finding").agg(
        F.sum("count").alias("row_count"),
        (F.sum("count") / F.max("feed_rows")).alias("feed_share"),
        F.sum(F.when(is_only_error, F.col("count")).otherwise(0)).alias(
            "sole_error_rows"
        ),
    )


def accepted_with_warnings(
    spark: SparkSession, data_dir: str, run_time: datetime = CLOSING_TIME
) -> DataFrame:
    """Return accepted invoices that have warnings. The final table does not store warnings."""
    staged = read_staged(spark, data_dir)
    masters = read_masters(spark, data_dir)
    warnings = batch_warnings(staged, run_time)
    flags = {"future_date": "invoice_dt", "high_price": "price_amt", "high_qty": "qty"}
    accepted = check_rows(deduplicate_invoices(staged), masters).filter("is_valid")
    return accepted.select(
        F.col("invoice_no_c").alias("invoice_no"),
        "row_id",
        F.col("partner_code_c").alias("partner_code"),
        *[
            warnings[field].condition.eqNullSafe(True).alias(flag)
            for flag, field in flags.items()
        ],
    ).filter(any_of(map(F.col, flags)))


def plausibility_rules() -> list[Rule]:
    """Return extra rules. They skip blank and malformed values, which the standard rules cover."""

    def make_rule(name: str, severity: str, field: str, condition: Column) -> Rule:
        return Rule(
            name, severity, (F.col(field) != "") & F.isnotnull(f"{field}_c") & condition
        )

    age_days = F.datediff(F.to_date("landed_at"), F.to_date("invoice_dt_c"))
    return [
        make_rule("qty_not_positive", ERROR, "qty", F.col("qty_c") <= 0),
        make_rule("price_negative", ERROR, "price_amt", F.col("price_amt_c") < 0),
        make_rule(
            "partner_not_in_master", ERROR, "partner_code", ~F.col("code_listed")
        ),
        make_rule("stale_invoice", WARNING, "invoice_dt", age_days > STALE_AFTER_DAYS),
    ]


def custom_rule_checks(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Return one finding per staged row and violated rule, using `plausibility_rules` by default.

    Conditions can use raw columns, typed columns and `code_listed` (partner code is in the master).
    """
    codes = read_table(spark, data_dir, "partner_master").select("partner_code")
    rows = with_typed_values(read_staged(spark, data_dir))
    rows = with_membership_flag(rows, "code_listed", [F.col("partner_code_c")], codes)
    return find_rule_violations(
        rows, plausibility_rules() if rules is None else rules, "row_id"
    )
