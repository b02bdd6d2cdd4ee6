"""Archive raw deliveries so that any cell can be traced to its source file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.batches import few_files_at_a_time
from feedsieve.functions.delimited import read_delimited
from feedsieve.functions.file_names import (
    is_delimited,
    is_workbook,
    file_name_or_default,
)
from feedsieve.schema import CLOSING_TIME
from feedsieve.sinks.tables import Warehouse
from feedsieve.sources.deliveries import (
    deliveries_from_files,
    explode_records,
    pad_cells,
    read_deliveries,
)
from feedsieve.sources.landing import read_dropped_files, read_mailbox
from feedsieve.sources.mail import extract_attachments
from feedsieve.sources.workbook import read_sheet


def archive_records(
    files_df: DataFrame, sheet_expr: Column, warehouse: Warehouse, name: str
) -> DataFrame:
    """Overwrite the table `name` with the files' raw cells, as parsed by `sheet_expr`.

    The header is record 0, a file's records are padded to the same width, and empty cells are null.
    Unreadable files go to `<name>_quarantine` with a reason; large ones are split into ordered
    blocks.
    """
    parsed = read_deliveries(deliveries_from_files(files_df), CLOSING_TIME, sheet_expr)
    file_id = F.col("source_id").alias("file_id")
    cells = F.transform(
        pad_cells(F.col("record"), F.col("width")), lambda c: F.when(c != "", c)
    )
    records_df = explode_records(parsed.pieces).select(
        file_id, "record_no", cells.alias("cells")
    )
    unreadable_df = parsed.failed.filter("status = 'unreadable'")
    quarantine_df = unreadable_df.select(
        file_id, "file_name", "block", "content", "reason"
    )
    archive_df, _ = warehouse.replace_together(
        {name: records_df, f"{name}_quarantine": quarantine_df}
    )
    return archive_df


def parse_delimited_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive every CSV and TXT file in the drop folder as records and cells."""
    file_name = file_name_or_default(F.col("file_name"), CLOSING_TIME)
    files_df = read_dropped_files(spark, data_dir).filter(is_delimited(file_name))
    warehouse = Warehouse(spark, output_dir)
    return archive_records(
        files_df, read_delimited(F.col("content")), warehouse, "delimited_archive"
    )


def parse_workbook_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the first sheet of every workbook in the drop folder as records and cells."""
    files_df = read_dropped_files(spark, data_dir).filter(
        is_workbook(F.col("file_name"))
    )
    warehouse = Warehouse(spark, output_dir)
    return archive_records(
        files_df, read_sheet(F.col("content")), warehouse, "workbook_archive"
    )


def extract_mail_attachments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store all invoice email attachments and return their names, sizes and checksums.

    Attachments are keyed by email and position, so files with the same name do not collide.
    """
    attachments_df = extract_attachments(read_mailbox(spark, data_dir)).withColumns(
        {
            "file_name": file_name_or_default(F.col("file_name"), CLOSING_TIME),
            "size_bytes": F.length("content").cast("bigint"),
            "sha256": F.sha2("content", 256),
        }
    )
    with few_files_at_a_time(spark):
        stored_df = (
            Warehouse(spark, output_dir).table("attachments").replace(attachments_df)
        )
    return stored_df.drop("content")
