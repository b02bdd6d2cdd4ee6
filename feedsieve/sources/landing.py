"""Read landed files as rows of file_id, landed_at, file_name and content.

A landing zone is a folder of individual files with arbitrary names. If there are too many files to
list, they can be packed into a Parquet table with those columns, named `*.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.functions.file_names import is_delimited
from feedsieve.operators.skew import with_row_numbers
from feedsieve.session import materialize, on_all_cores
from feedsieve.sources.folders import list_folder, with_content
from feedsieve.sources.large_files import large_file_bytes
from feedsieve.sources.tables import SCHEMAS, table_path


def is_parquet_path(path: str) -> bool:
    return str(path).rstrip("/").endswith(".parquet")


def read_files(spark: SparkSession, path: str, leave_large: bool = False) -> DataFrame:
    """Read the files in a landing zone, ignoring subfolders.

    With `leave_large`, large delimited files in a folder are referenced by `left_at`, not read.
    """
    if is_parquet_path(path):
        return on_all_cores(
            spark.read.schema(SCHEMAS["sftp_files"]).parquet(str(path)), "file_id"
        )
    listing = materialize(list_folder(spark, str(path)), "listing")
    return read_listed_files(
        materialize(assign_file_ids(listing), "numbered-listing"), leave_large
    )


def read_mail(spark: SparkSession, path: str) -> DataFrame:
    """Read landed emails, one RFC 822 message per file, as mail_id, landed_at and content."""
    if is_parquet_path(path):
        emails = spark.read.schema(SCHEMAS["mail_messages"]).parquet(str(path))
        return on_all_cores(emails, "mail_id")
    files = read_files(spark, path)
    return files.select(F.col("file_id").alias("mail_id"), "landed_at", "content")


def read_dropped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_files(spark, table_path(data_dir, "sftp_files"))


def read_mailbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_mail(spark, table_path(data_dir, "mail_messages"))


def read_master_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_files(spark, table_path(data_dir, "master_files"))


def assign_file_ids(listing: DataFrame, after_id: int = 0) -> DataFrame:
    """Add `file_id` to rows of `list_folder`, numbering them by modification time, then name."""
    numbered = with_row_numbers(listing, ["modified", "file_name", "url"], "file_id")
    return numbered.withColumn("file_id", F.col("file_id") + after_id)


def read_listed_files(listing: DataFrame, leave_large: bool) -> DataFrame:
    """Read the files in a numbered listing. Deferred files get their url and size in `left_at`."""
    is_large = F.col("size") > large_file_bytes(listing.sparkSession)
    is_deferred = is_large & is_delimited(F.col("file_name")) & F.lit(leave_large)
    files = listing.select(
        "file_id",
        F.timestamp_micros("modified").cast("timestamp_ntz").alias("landed_at"),
        "file_name",
        F.when(is_deferred, F.struct("url", "size")).alias("left_at"),
        F.when(~is_deferred, F.col("url")).alias("url"),
    )
    return with_content(files)
