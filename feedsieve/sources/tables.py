"""Read the input tables from Parquet files or folders with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedsieve.schema import FIELDS

_TEXT_FIELDS_SCHEMA = ", ".join(f"{field} string" for field in FIELDS)
_FILES_SCHEMA = (
    "file_id bigint, landed_at timestamp_ntz, file_name string, content binary"
)

SCHEMAS = {
    "staged_invoices": f"row_id bigint, feed_no int, landed_at timestamp_ntz, {_TEXT_FIELDS_SCHEMA}",
    "raw_feed_rows": (
        "row_id bigint, delivery_id bigint, feed_no int, header array<string>, cells array<string>"
    ),
    "sftp_files": _FILES_SCHEMA,
    "mail_messages": "mail_id bigint, landed_at timestamp_ntz, content binary",
    "posted_invoices": (
        "invoice_no bigint, invoice_dt timestamp_ntz, cust_name string, warehouse_loc string, "
        "qty bigint, price_amt double, partner_code bigint"
    ),
    "rejected_invoices": f"{_TEXT_FIELDS_SCHEMA}, error_message string, rejected_at timestamp_ntz",
    "audit_labels": "row_id bigint, miskeyed int",
    "partner_master": "partner_code bigint, distributor_name string, mode_of_communication string",
    "location_master": "partner_code bigint, location_name string",
    "master_files": _FILES_SCHEMA,
}


@dataclass(frozen=True)
class Masters:
    """Distributors and their allowed warehouses. Both tables may contain duplicates or nulls."""

    partners: DataFrame
    locations: DataFrame


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` from `data_dir`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_invoices")


def read_masters(spark: SparkSession, data_dir: str) -> Masters:
    return Masters(
        read_table(spark, data_dir, "partner_master"),
        read_table(spark, data_dir, "location_master"),
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` from `data_dir` as a stream."""
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "staged_invoices")


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_bytes_per_batch: int = 256 << 30
) -> DataFrame:
    """Stream the existing and new files of a Parquet table in size-limited micro-batches."""
    # The stream reader accepts a single file only as a glob, so wrap the name in braces.
    folder, slash, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    return reader.parquet(f"{folder}{slash}{{{name}}}")
