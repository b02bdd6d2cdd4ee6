"""Fetch new emails and drop folder files from remote servers into the landing tables.

Files are stored as rows of a Parquet table, which avoids relisting millions of files. That table
is also the only record of what has been fetched, so there is no separate state to keep in sync,
and an interrupted run resumes with the missing files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.paths import HadoopPath
from feedsieve.session import create_literal_df, run_concurrently
from feedsieve.sinks.tables import Warehouse
from feedsieve.sources.deliveries import EMAIL, SFTP
from feedsieve.sources.landing import is_parquet_path
from feedsieve.sources.remote import FETCHED_SCHEMA, ExportRemote, Remote
from feedsieve.sources.tables import read_table, table_path

log = logging.getLogger(__name__)


def fetch_files(spark: SparkSession, remote: Remote, path: str) -> DataFrame:
    """Append new remote files to the Parquet landing table at `path` and return the full table."""
    return _fetch_new_files(spark, remote, path, "file_id")


def fetch_mail(spark: SparkSession, remote: Remote, path: str) -> DataFrame:
    """Like `fetch_files`, but for emails, which are keyed by mail_id."""
    return _fetch_new_files(spark, remote, path, "mail_id")


def _fetch_new_files(
    spark: SparkSession, remote: Remote, path: str, id_col: str
) -> DataFrame:
    if not is_parquet_path(path):
        raise ValueError(
            f"fetched files land in a packed table, named *.parquet, not in {path}"
        )
    schema = f"{id_col} bigint, {FETCHED_SCHEMA}"
    if not HadoopPath(spark, path).exists():
        create_literal_df(spark, [], schema).write.parquet(path)
    landed_df = spark.read.schema(schema).parquet(path)
    for files_df in remote.new_files(landed_df.withColumnRenamed(id_col, "file_id")):
        batch_df = files_df.withColumnRenamed("file_id", id_col).select(
            landed_df.columns
        )
        batch_df.write.parquet(path, mode="append")
        log.info("added a portion of new files to %s", path)
    return spark.read.schema(schema).parquet(path)


def fetch_remote_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fetch a gateway's exported emails and files, and return a manifest of all landed data."""
    landing_dir = f"{Warehouse(spark, output_dir).root}/landing"
    messages_df = read_table(spark, data_dir, "mail_messages").withColumnRenamed(
        "mail_id", "file_id"
    )
    mailbox = ExportRemote(
        messages_df.withColumn("file_name", F.lit(None).cast("string"))
    )
    drop_folder = ExportRemote(read_table(spark, data_dir, "sftp_files"))
    emails_df, files_df = run_concurrently(
        spark,
        lambda: fetch_mail(spark, mailbox, table_path(landing_dir, "mail_messages")),
        lambda: fetch_files(spark, drop_folder, table_path(landing_dir, "sftp_files")),
    )
    return _build_manifest(emails_df, EMAIL, "mail_id").union(
        _build_manifest(files_df, SFTP, "file_id")
    )


def _build_manifest(landed_df: DataFrame, source: str, id_col: str) -> DataFrame:
    return landed_df.select(
        F.lit(source).alias("source"),
        F.col(id_col).alias("source_id"),
        "landed_at",
        "file_name",
        F.length("content").cast("bigint").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )
