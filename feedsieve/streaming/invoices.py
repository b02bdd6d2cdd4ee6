"""Validate and deduplicate invoices as they are staged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedsieve.operators.rules import build_error_message, standard_rules
from feedsieve.operators.validation import (
    check_rows,
    invoice_key,
    split_by_validity,
    with_typed_values,
)
from feedsieve.schema import FIELDS
from feedsieve.sinks.tables import Warehouse
from feedsieve.sources.tables import Masters, read_masters, stream_staged
from feedsieve.streaming.runner import start_stream

ACCEPTED_TABLE = "accepted_rows"
REJECTED_TABLE = "rejected_rows"
LIVE_FINAL_TABLE = "live_final"
LIVE_ERROR_TABLE = "live_errors"
DISTINCT_TABLE = "distinct_records"


def start_validate_split(
    staged_df: DataFrame,
    masters: Masters,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each row to the accepted table with typed values, or the rejected table with errors.

    Warnings are skipped because they compare against means computed over a full batch.
    """

    def split_and_append(batch_df: DataFrame, batch_id: int) -> None:
        with split_by_validity(batch_df, "row_id") as (accepted_df, rejected_df):
            warehouse.table(ACCEPTED_TABLE).append(accepted_df, batch_id)
            warehouse.table(REJECTED_TABLE).append(rejected_df, batch_id)

    return start_stream(
        _validate_rows(staged_df, masters),
        split_and_append,
        warehouse,
        "validate_split",
        trigger_interval,
    )


def start_latest_invoice(
    staged_df: DataFrame,
    masters: Masters,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each invoice's latest row into the live final or error table; delete it from the other.

    The latest row is a running maximum, so it is independent of arrival order, and partial
    aggregation reduces a hot invoice key to one row per task before the shuffle.
    """
    merge_key = ["invoice_key"]
    latest_df = (
        with_typed_values(staged_df, ["invoice_no", "invoice_dt"])
        .groupBy(invoice_key().alias("invoice_key"))
        .agg(
            F.count("*").alias("version_count"),
            F.max(F.struct("invoice_dt_c", "row_id", *FIELDS)).alias("survivor"),
        )
        .select(*merge_key, "version_count", "survivor.*")
    )

    def upsert_invoices(updates_df: DataFrame, batch_id: int) -> None:
        with split_by_validity(updates_df, *merge_key, "row_id", "version_count") as (
            valid_df,
            invalid_df,
        ):
            changes_by_table = {
                LIVE_FINAL_TABLE: (valid_df, invalid_df),
                LIVE_ERROR_TABLE: (invalid_df, valid_df),
            }
            for table_name, (upserts_df, other_df) in changes_by_table.items():
                deletes_df = other_df.filter("version_count > 1")
                warehouse.table(table_name).merge(
                    upserts_df, merge_key, removed=deletes_df, batch_id=batch_id
                )

    return start_stream(
        _validate_rows(latest_df, masters),
        upsert_invoices,
        warehouse,
        "latest_invoice",
        trigger_interval,
    )


def start_deduplication(
    staged_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Deduplicate the stream, appending each record in the micro-batch where it first appears.

    `dropDuplicates` would shuffle every duplicate of a record to one task. An aggregate shuffles
    only one copy per task. A record is new if its min and max batch timestamps are equal.
    """
    grouped = staged_df.withColumn("batch_time", F.current_timestamp()).groupBy(*FIELDS)
    flagged_df = grouped.agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    new_records_df = flagged_df.filter("is_new").select(*FIELDS)
    append_batch = warehouse.table(DISTINCT_TABLE).append
    return start_stream(
        new_records_df, append_batch, warehouse, "drop_resends", trigger_interval
    )


def _validate_rows(df: DataFrame, masters: Masters) -> DataFrame:
    return check_rows(df, masters).withColumn(
        "error_message", build_error_message(standard_rules())
    )


def stream_validate_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the staged rows through validation and return each row's outcome and errors."""
    staged_df = stream_staged(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    start_validate_split(
        staged_df, read_masters(spark, data_dir), warehouse
    ).awaitTermination()
    accepted_df, rejected_df = (
        warehouse.table(name).read() for name in (ACCEPTED_TABLE, REJECTED_TABLE)
    )
    return rejected_df.select(
        "row_id", F.lit("rejected").alias("outcome"), "error_message"
    ).union(accepted_df.select("row_id", F.lit("accepted"), F.lit("")))


def stream_latest_invoice(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the staged rows into the live tables and return each invoice's current outcome."""
    staged_df = stream_staged(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    start_latest_invoice(
        staged_df, read_masters(spark, data_dir), warehouse
    ).awaitTermination()

    def read_with_outcome(table_name: str, outcome: str) -> DataFrame:
        df = warehouse.table(table_name).read()
        labelled_df = df.withColumn("outcome", F.lit(outcome))
        return labelled_df.select("row_id", "invoice_key", "outcome", "version_count")

    return read_with_outcome(LIVE_FINAL_TABLE, "final").union(
        read_with_outcome(LIVE_ERROR_TABLE, "error")
    )


def stream_drop_resends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the staged rows and return the deduplicated records."""
    staged_df = stream_staged(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    start_deduplication(staged_df, warehouse).awaitTermination()
    return warehouse.table(DISTINCT_TABLE).read()
