"""Ingest email attachments and drop folder files into cleaned, string-typed raw tables.

There is one raw table per file name, so their number grows with the deliveries. They are therefore
stored in a single physical table keyed by `table_name`, where each row holds its own column names.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedsieve.operators.skew import lookup_join
from feedsieve.schema import CLOSING_TIME
from feedsieve.session import run_concurrently
from feedsieve.sinks.tables import Warehouse
from feedsieve.sources.deliveries import (
    DELIVERY_ID,
    STATUSES,
    ParsedDeliveries,
    union_deliveries,
    extract_clean_records,
    deliveries_from_files,
    deliveries_from_mail,
    read_deliveries,
)
from feedsieve.sources.landing import read_dropped_files, read_mailbox

log = logging.getLogger(__name__)

RAW_TABLES = "raw"
AUDIT_TABLE = "intake_audit"
QUARANTINE_TABLE = "quarantined_files"
AUDIT_COLUMNS = (*DELIVERY_ID, "file_name", "status", "table_name", "record_count")


def select_audit_columns(files_df: DataFrame) -> DataFrame:
    return files_df.select(*AUDIT_COLUMNS, "reason")


def with_latest_file_flag(
    parsed: ParsedDeliveries, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return the loaded chunks, with `stands` set for those from each table's latest loaded file.

    Files in `existing_df`, the stored raw tables, are also considered if given. The lookup holds
    only table names that occur more than once, which avoids shuffling the records.
    """
    is_loaded = F.col("status") == "loaded"
    delivery_id = F.struct(*DELIVERY_ID)
    files_df = parsed.files.filter(is_loaded).select("table_name", *DELIVERY_ID)
    if existing_df is not None:
        files_df = files_df.union(
            existing_df.filter("record_no = 1").select(files_df.columns)
        )
    latest_df = files_df.groupBy("table_name").agg(
        F.max(delivery_id).alias("last"), F.count("*").alias("n")
    )
    joined_df = lookup_join(
        parsed.pieces.filter(is_loaded),
        latest_df.filter("n > 1"),
        ["table_name"],
        "left",
    )
    return joined_df.withColumn(
        "stands", F.isnull("last") | (F.col("last") == delivery_id)
    )


def write_audit(
    parsed: ParsedDeliveries, warehouse: Warehouse, incremental: bool = False
) -> DataFrame:
    """Write the audit and quarantine tables, log the status counts and return the audit table.

    The tables are upserted if `incremental` and overwritten otherwise.
    """
    metrics, status = Observation(), F.col("status")
    status_counts = [F.count_if(status == name).alias(name) for name in STATUSES]
    audit_df = select_audit_columns(parsed.files).observe(metrics, *status_counts)
    tables = {AUDIT_TABLE: audit_df, QUARANTINE_TABLE: parsed.failed}
    if incremental:
        for name, df in tables.items():
            warehouse.table(name).merge(df, DELIVERY_ID)
    else:
        warehouse.replace_together(tables)
    log.info("files by status: %s", metrics.get)
    return warehouse.table(AUDIT_TABLE).read()


def ingest(
    deliveries: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    incremental: bool = False,
) -> DataFrame:
    """Load the deliveries and return all raw tables.

    A valid file overwrites the table named after it, and all tables change in one commit. Any other
    file is recorded in the audit and leaves the existing table unchanged. If `incremental`,
    `deliveries` holds only new deliveries: a stored file with a higher ID takes precedence, and
    audit rows are upserted.
    """
    raw_table = warehouse.table(RAW_TABLES)
    parsed = read_deliveries(deliveries, run_time)
    existing_df = raw_table.read() if incremental and raw_table.exists() else None

    def store_records() -> None:
        raw_table.merge(
            extract_clean_records(
                with_latest_file_flag(parsed, existing_df).filter("stands")
            ),
            ["table_name"],
        )

    def store_audit() -> None:
        write_audit(parsed, warehouse, incremental)

    run_concurrently(warehouse.spark, store_records, store_audit)
    return raw_table.read()


def ingest_mail_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the invoice email attachments and return the raw table records."""
    emails_df = read_mailbox(spark, data_dir)
    raw_df = ingest(
        deliveries_from_mail(emails_df), Warehouse(spark, output_dir), CLOSING_TIME
    )
    return _select_raw_records(raw_df, "mail_id")


def ingest_sftp_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the files in the drop folder and return the raw table records."""
    files_df = read_dropped_files(spark, data_dir)
    raw_df = ingest(
        deliveries_from_files(files_df), Warehouse(spark, output_dir), CLOSING_TIME
    )
    return _select_raw_records(raw_df, "file_id")


def file_intake_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit every email and SFTP file, quarantining any that are unreadable or too long."""
    deliveries = union_deliveries(
        read_mailbox(spark, data_dir), read_dropped_files(spark, data_dir)
    )
    parsed = read_deliveries(deliveries, CLOSING_TIME)
    return write_audit(parsed, Warehouse(spark, output_dir)).select(*AUDIT_COLUMNS)


def _select_raw_records(raw_df: DataFrame, id_col: str) -> DataFrame:
    source_id = F.col("source_id").alias(id_col)
    return raw_df.select("table_name", "record_no", source_id, "column_names", "cells")
