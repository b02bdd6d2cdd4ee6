"""Parse delivered files into records and assign a validation status to each file.

A delivery is one row: source, source_id, attachment_no, file_name and content. Each is parsed by
the task that scanned it, and errors are recorded per row, so one bad file cannot fail the others.
Large delimited files are parsed in chunks instead; those in a folder are referenced by `left_at`.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsieve.batches import few_files_at_a_time
from feedsieve.functions.delimited import read_delimited
from feedsieve.functions.file_names import (
    is_delimited,
    is_workbook,
    file_name_or_default,
    table_name,
)
from feedsieve.functions.headers import column_names, first_occurrence_positions
from feedsieve.functions.logic import with_columns_evaluated_once
from feedsieve.functions.text import clean_cell, strip
from feedsieve.operators.skew import lookup_join
from feedsieve.schema import RAW_CELL_WIDTH
from feedsieve.session import materialize
from feedsieve.sources import large_files
from feedsieve.sources.mail import extract_attachments
from feedsieve.sources.workbook import read_sheet

EMAIL, SFTP = "EMAIL", "SFTP"

# Unique key of a delivery. Sorting by it gives the load order: email first, then SFTP files.
DELIVERY_ID = ("source", "source_id", "attachment_no")

_FILE_COLUMNS = (*DELIVERY_ID, "file_name")
_VALIDATION_COLUMNS = ("status", "reason", "table_name", "column_names", "record_count")
_CHUNK_COLUMNS = (
    *DELIVERY_ID,
    "status",
    "table_name",
    "column_names",
    "kept",
    "rows",
    "width",
)
_QUARANTINE_COLUMNS = (*_FILE_COLUMNS, "status", "reason", "block", "content")

# In ascending precedence: a file takes the highest-ranked status among its chunks.
STATUSES = ["unsupported", "empty", "loaded", "too_long", "unreadable"]


@dataclass(frozen=True)
class ParsedDeliveries:
    """The result of parsing and validating deliveries."""

    #: One row per delivery, with its `status` (unsupported, unreadable, empty, too_long or loaded)
    #: and the `reason`. A loaded file has `table_name`, `column_names` and `record_count`.
    files: DataFrame
    #: Chunks of the readable files. A chunk's `rows` are the header and consecutive records, and
    #: `records_before` is null for a file's first chunk. A small file is a single chunk.
    pieces: DataFrame
    #: Raw bytes of the unreadable and too_long files. Concatenating `content` in `block` order
    #: reproduces each file exactly. A small file is a single block.
    failed: DataFrame


def deliveries_from_files(files: DataFrame) -> DataFrame:
    """Convert drop folder files (file_id, file_name, content) to the delivery schema."""
    return files.select(
        F.lit(SFTP).alias("source"),
        F.col("file_id").alias("source_id"),
        F.lit(0).alias("attachment_no"),
        "file_name",
        "content",
        F.col("left_at") if "left_at" in files.columns else _null_file_reference(),
    )


def deliveries_from_mail(emails: DataFrame) -> DataFrame:
    """Extract the attachments of invoice emails (mail_id, content) as deliveries."""
    return extract_attachments(emails).select(
        F.lit(EMAIL).alias("source"),
        F.col("mail_id").alias("source_id"),
        "attachment_no",
        "file_name",
        "content",
        _null_file_reference(),
    )


def union_deliveries(emails: DataFrame, files: DataFrame) -> DataFrame:
    """Union invoice email attachments with drop folder files."""
    return deliveries_from_mail(emails).unionByName(deliveries_from_files(files))


def pad_cells(cells: Column, width: Column) -> Column:
    """Truncate or null-pad `cells` to `width` elements."""
    padding = F.array_repeat(F.lit(None).cast("string"), width - F.size(cells))
    return F.when(F.size(cells) == width, cells).otherwise(
        F.concat(F.slice(cells, F.lit(1), width), padding)
    )


def should_quarantine() -> Column:
    """Return whether to quarantine the row's file. Unsupported and empty files are only skipped."""
    return F.col("status").isin("unreadable", "too_long")


def read_deliveries(
    deliveries: DataFrame, run_time: datetime, sheet: Column | None = None
) -> ParsedDeliveries:
    """Parse and validate each delivery once. `sheet` overrides the extension-based parser."""
    sheet = _read_sheet_by_extension() if sheet is None else sheet
    file_name = F.col("file_name")
    content = F.col("content")
    size_threshold = large_files.large_file_bytes(deliveries.sparkSession)
    deliveries = deliveries.withColumn(
        "file_name", file_name_or_default(file_name, run_time)
    ).withColumn(
        "is_large",
        F.isnotnull("left_at")
        | is_delimited(file_name) & (F.length(content) > size_threshold),
    )
    without_large_content = deliveries.withColumn(
        "content", F.when(~F.col("is_large"), content)
    )
    with few_files_at_a_time(deliveries.sparkSession):
        validated = materialize(
            _parse_and_validate_files(without_large_content, sheet, "cannot be opened"),
            "deliveries",
        )
    small_files = validated.filter("NOT is_large")
    files = small_files.select(*_FILE_COLUMNS, *_VALIDATION_COLUMNS)
    failed = (
        small_files.filter(should_quarantine())
        .withColumn("block", F.lit(0).cast("bigint"))
        .select(*_QUARANTINE_COLUMNS)
    )
    first_chunk_offset = F.lit(None).cast("bigint").alias("records_before")
    chunks = small_files.filter(F.isnotnull("rows")).select(
        *_CHUNK_COLUMNS, first_chunk_offset
    )

    block_dfs = _blocks(deliveries.filter("is_large"), validated.filter("is_large"))
    if not block_dfs:
        return ParsedDeliveries(files, chunks, failed)
    with few_files_at_a_time(deliveries.sparkSession):
        materialized_blocks = materialize(
            functools.reduce(DataFrame.unionByName, block_dfs), "blocks"
        )
    large = _read_blocks(materialized_blocks)
    return ParsedDeliveries(
        files.union(large.files), chunks.union(large.pieces), failed.union(large.failed)
    )


def explode_records(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per `record`, with its `record_no` in the file (header is 0)."""
    rows = chunks.select("*", F.posexplode("rows").alias("place", "record"))
    record_no = F.zeroifnull("records_before") + F.col("place")
    return rows.filter("place > 0 OR records_before IS NULL").withColumn(
        "record_no", record_no
    )


def extract_clean_records(chunks: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the records of loaded files with cells cleaned and duplicate columns dropped."""
    record, width = F.col("record"), F.col("width")
    can_skip_projection = (F.size("kept") == width) & (F.size(record) == width)
    projected = F.when(can_skip_projection, record).otherwise(
        F.transform("kept", lambda i: F.get(record, i))
    )
    records = explode_records(chunks).filter("record_no > 0")
    cells = F.transform(projected, clean_cell).alias("cells")
    return records.select(
        "table_name", "record_no", *DELIVERY_ID, "column_names", cells, *extra_columns
    )


def _null_file_reference() -> Column:
    return F.lit(None).cast("struct<url string, size bigint>").alias("left_at")


def _read_sheet_by_extension() -> Column:
    file_name = F.col("file_name")
    content = F.col("content")
    workbook = read_sheet(F.when(is_workbook(file_name), content))
    return F.when(is_delimited(file_name), read_delimited(content)).otherwise(workbook)


def _parse_and_validate_files(
    deliveries: DataFrame, sheet: Column, null_content_reason: str
) -> DataFrame:
    """Add the validation and chunk columns to files small enough to parse in one task."""
    file_name, rows, kept_positions, status = map(
        F.col, ["file_name", "rows", "kept", "status"]
    )
    files = with_columns_evaluated_once(
        deliveries.withColumn("sheet", sheet), {"sheet": F.col("sheet")}
    )
    width = F.array_max(F.transform("sheet.rows", lambda row: F.size(row)))
    file_error = F.when(F.isnull("content"), null_content_reason).otherwise(
        F.col("sheet.fault")
    )
    files = files.withColumns(
        {"rows": F.col("sheet.rows"), "fault": file_error, "width": width}
    )
    header = pad_cells(F.get(rows, 0), F.col("width"))
    files = with_columns_evaluated_once(
        files.drop("sheet"), {"names": column_names(header)}
    )
    files = with_columns_evaluated_once(
        files, {"kept": first_occurrence_positions(F.col("names"))}
    )
    files = with_columns_evaluated_once(
        files, {"status": _file_status(file_name, rows, kept_positions)}
    )
    loaded_columns = {
        "table_name": table_name(file_name),
        "record_count": (F.size(rows) - 1).cast("bigint"),
        "column_names": F.transform(
            kept_positions, lambda position: F.get("names", position)
        ),
        "kept": kept_positions,
    }
    return files.select(
        *deliveries.drop("content").columns,
        status,
        _status_reason(status).alias("reason"),
        *[
            F.when(status == "loaded", value).alias(name)
            for name, value in loaded_columns.items()
        ],
        F.when(should_quarantine(), F.col("content")).alias("content"),
        F.when(F.isnull("fault"), rows).alias("rows"),
        "width",
    )


def _blocks(deliveries: DataFrame, listing: DataFrame) -> list[DataFrame]:
    """Split large deliveries into blocks, rescanning only the sources present in `listing`."""
    block_dfs = []
    for source, in_folder in (
        listing.select("source", F.isnotnull("left_at")).distinct().collect()
    ):
        source_filter = (F.col("source") == source) & (
            F.isnotnull("left_at") == in_folder
        )
        if in_folder:
            block_dfs.append(
                large_files.read_blocks_from_urls(
                    listing.filter(source_filter), _FILE_COLUMNS
                )
            )
        else:
            block_dfs.append(
                large_files.split_content_into_blocks(
                    deliveries.filter(source_filter), _FILE_COLUMNS
                )
            )
    return block_dfs


def _read_blocks(blocks: DataFrame) -> ParsedDeliveries:
    """Validate each chunk as a standalone file, then give each file its worst chunk status."""
    standalone_files = large_files.blocks_to_standalone_files(blocks, _FILE_COLUMNS)
    chunks = _parse_and_validate_files(
        standalone_files, read_delimited(F.col("content")), "not UTF-8"
    )
    chunks = materialize(chunks.withColumn("records", F.size("rows") - 1), "pieces")
    status_rank = F.array_position(F.lit(STATUSES), F.col("status"))
    worst_result = F.max_by(
        F.struct(*_VALIDATION_COLUMNS), F.struct(status_rank, "reason")
    )
    total_records = F.when(worst_result["status"] == "loaded", F.sum("record_count"))
    results = chunks.groupBy(*_FILE_COLUMNS).agg(
        worst_result.withField("record_count", total_records).alias("verdict")
    )
    files = materialize(results.select(*_FILE_COLUMNS, "verdict.*"), "verdicts")

    chunk_key = [*DELIVERY_ID, "block"]
    block_window = Window.partitionBy(*DELIVERY_ID).orderBy("block")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(
        *chunk_key, F.sum("records").over(preceding_window).alias("records_before")
    )
    readable_files = files.filter("status <> 'unreadable'")
    chunks = lookup_join(
        chunks.drop(*_VALIDATION_COLUMNS), readable_files, _FILE_COLUMNS
    )
    chunks = lookup_join(chunks, offsets, chunk_key).select(
        *_CHUNK_COLUMNS, "records_before"
    )
    failed = lookup_join(
        blocks, files.filter(should_quarantine()), _FILE_COLUMNS
    ).select(*_QUARANTINE_COLUMNS)
    return ParsedDeliveries(files, chunks, failed)


def _file_status(file_name: Column, rows: Column, kept_positions: Column) -> Column:
    def has_oversized_cell(cells: Column) -> Column:
        may_exceed_limit = F.octet_length(F.concat_ws("", cells)) > RAW_CELL_WIDTH
        return may_exceed_limit & F.exists(
            kept_positions, lambda i: F.length(strip(F.get(cells, i))) > RAW_CELL_WIDTH
        )

    return (
        F.when(~is_delimited(file_name) & ~is_workbook(file_name), "unsupported")
        .when(F.isnotnull("fault"), "unreadable")
        .when(F.size(rows) < 2, "empty")
        .when(
            F.exists(F.slice(rows, F.lit(2), F.size(rows)), has_oversized_cell),
            "too_long",
        )
        .otherwise("loaded")
    )


def _status_reason(status: Column) -> Column:
    return (
        F.when(status == "unsupported", "not a .csv, .txt or .xlsx file")
        .when(status == "empty", "no records")
        .when(status == "too_long", f"a cell is over {RAW_CELL_WIDTH} characters")
        .otherwise(F.col("fault"))
    )
