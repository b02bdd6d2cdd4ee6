"""Backfill multiple nightly runs in one batch.

The run date is part of every grouping key, so six months take the same few Spark jobs as one day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.functions.logic import any_of
from feedsieve.operators.rules import (
    build_error_message,
    range_warnings,
    standard_rules,
)
from feedsieve.operators.skew import SkewedGroups, lookup_join, repartition_for_write
from feedsieve.operators.validation import (
    check_rows,
    deduplicate_invoices,
    mean_columns,
    typed_fields,
    with_typed_values,
)
from feedsieve.schema import ERROR_COLUMNS, MEASURES
from feedsieve.session import cached, materialize
from feedsieve.sinks.tables import Warehouse
from feedsieve.sources.tables import Masters, read_masters, read_staged

_DAY_KEYS = ["run_date"]


def backfill_days(
    staged_df: DataFrame,
    masters: Masters,
    warehouse: Warehouse,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Process each landing date from `start_date` to `end_date` and return counts for all dates.

    Means and deduplication are per date, with the following midnight as the run time. Only the
    backfilled partitions of `daily_final` and `daily_errors` are overwritten.
    """
    run_date = F.col("run_date")
    in_range = run_date.between(start_date or run_date, end_date or run_date)
    df = staged_df.withColumn("run_date", F.to_date("landed_at")).filter(in_range)
    daily_aggs = [
        F.count("*").alias("staged_rows"),
        F.struct(*mean_columns()).alias("means"),
    ]
    stats_df = materialize(
        with_typed_values(df, MEASURES).groupBy(_DAY_KEYS).agg(*daily_aggs), "days"
    )

    runs_table = warehouse.table("daily_runs")
    dates_df = stats_df.select(_DAY_KEYS)
    if runs_table.exists():
        dates_df = dates_df.union(runs_table.read().filter(in_range).select(_DAY_KEYS))

    warnings = range_warnings(
        F.date_add(run_date, 1).cast("timestamp_ntz"), F.col("means")
    )
    deduped_df = lookup_join(
        deduplicate_invoices(df, within=_DAY_KEYS), stats_df, _DAY_KEYS
    )
    deduped_df = repartition_for_write(
        deduped_df, SkewedGroups.of(df, *_DAY_KEYS), F.col("row_id")
    )
    with cached(check_rows(deduped_df, masters)) as checked_df:
        is_valid = F.col("is_valid")
        errors_df = checked_df.filter(~is_valid).withColumn(
            "error_message", build_error_message(standard_rules(warnings))
        )
        outputs = {
            "daily_final": checked_df.filter(is_valid).select(
                *_DAY_KEYS, "row_id", *typed_fields()
            ),
            "daily_errors": errors_df.select(*_DAY_KEYS, "row_id", *ERROR_COLUMNS),
        }
        for name, output_df in outputs.items():
            warehouse.table(name).merge(
                output_df, _DAY_KEYS, removed=dates_df, partition_by=_DAY_KEYS
            )
        has_warning = any_of(rule.condition for rule in warnings.values())
        counts_df = checked_df.groupBy(*_DAY_KEYS, "staged_rows").agg(
            F.count_if(is_valid).alias("final_rows"),
            F.count_if(~is_valid).alias("error_rows"),
            (F.col("staged_rows") - F.count("*")).alias("dropped_rows"),
            F.count_if(is_valid & has_warning).alias("warned_rows"),
            F.first("means.avg_qty").alias("avg_qty"),
            F.first("means.avg_price").alias("avg_price"),
        )
        runs_table.merge(counts_df, _DAY_KEYS, removed=dates_df)
    return runs_table.read()


def backfill_daily_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the nightly run for every landing date and return the daily counts and means."""
    staged_df = read_staged(spark, data_dir)
    masters = read_masters(spark, data_dir)
    return backfill_days(staged_df, masters, Warehouse(spark, output_dir))
