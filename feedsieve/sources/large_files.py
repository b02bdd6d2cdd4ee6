"""Split delimited files that are too large for one task into independently parseable chunks.

A file is first split into blocks at line breaks. A quoted line break does not end a record, so some
blocks start mid-record. Each block's final quote state is computed for both possible initial states
(inside and outside quotes). A window over these transitions, one small row per megabyte, resolves
the actual initial state. The few records that span blocks are then reassembled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsieve.functions.delimited import decode_utf8, first_record, quotes_are_closed
from feedsieve.functions.logic import with_columns_evaluated_once
from feedsieve.operators.skew import lookup_join
from feedsieve.session import materialize, get_shuffle_partitions
from feedsieve.sources.folders import read_line_blocks

LARGE_FILE_BYTES_SETTING = "spark.feedsieve.largeFileBytes"
DEFAULT_LARGE_FILE_BYTES = 8 << 20

# Maps every byte to a character, so a file can be split before its encoding is validated.
_BYTE_PRESERVING_ENCODING = "ISO-8859-1"


def large_file_bytes(spark: SparkSession) -> int:
    """Return the size threshold above which a delimited file is split across tasks."""
    return int(spark.conf.get(LARGE_FILE_BYTES_SETTING, str(DEFAULT_LARGE_FILE_BYTES)))


def split_content_into_blocks(files: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Split the `content` of each file, identified by `file_key`, into line-aligned blocks.

    Concatenating `content` in `block` order reproduces the file byte for byte.
    """
    block_pattern = F.lit(rf"(?s)(.{{1,{_get_block_size_bytes(files)}}}+[^\n]*+\n?)")
    block_texts = F.regexp_extract_all(
        F.decode("content", _BYTE_PRESERVING_ENCODING), block_pattern
    )
    blocks = files.select(*file_key, F.posexplode(block_texts).alias("block", "text"))
    return blocks.repartition(get_shuffle_partitions(files), *file_key, "block").select(
        *file_key,
        F.col("block").cast("bigint"),
        F.encode("text", _BYTE_PRESERVING_ENCODING).alias("content"),
    )


def read_blocks_from_urls(files: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Like `split_content_into_blocks`, but read files of any size from their `left_at` URL."""
    return read_line_blocks(
        files.select(*file_key, "left_at.*"), _get_block_size_bytes(files)
    )


def blocks_to_standalone_files(blocks: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Convert each materialized block to a file: the header, then the records that start in it.

    `content` is null if the block is not valid UTF-8.
    """
    raw_text = F.try_validate_utf8(F.col("content").cast("string"))
    text = F.when(F.col("block") == 0, decode_utf8(F.col("content"))).otherwise(
        raw_text
    )
    aligned = _align_to_record_boundaries(
        with_columns_evaluated_once(blocks, {"text": text}).drop("content"), file_key
    )
    record = F.nullif(first_record(F.col("text")), F.lit(""))
    header_candidate = F.when(
        record.isNotNull(), F.struct("block", record.alias("text"))
    )
    headers = aligned.groupBy(*file_key).agg(F.min(header_candidate).alias("header"))
    header = F.when(
        F.col("block") != F.col("header.block"), F.col("header.text")
    ).otherwise("")
    content = F.concat(F.lit("\n"), header, "text").cast("binary").alias("content")
    return lookup_join(aligned, headers, file_key, "left").select(
        *file_key, "block", content
    )


def _get_block_size_bytes(files: DataFrame) -> int:
    return max(1, large_file_bytes(files.sparkSession) // 8)


def _align_to_record_boundaries(
    blocks: DataFrame, file_key: Sequence[str]
) -> DataFrame:
    """Move the continuation of each split record to the block where the record starts.

    Records may be any length. Files with an unclosed quote are not realigned: the block with that
    quote fails validation for the file, and the text after it is never collected into one task.
    """
    block_key = [*file_key, "block"]
    blocks = lookup_join(
        blocks,
        materialize(_find_split_records(blocks, file_key), "cuts"),
        block_key,
        "left",
    )
    fragment = F.struct("block", F.left("text", "rest_length").alias("text"))
    continuations = (
        blocks.filter("NOT is_left_open")
        .groupBy(*file_key, "begun_in")
        .agg(
            F.array_join(F.sort_array(F.collect_list(fragment))["text"], "").alias(
                "rest"
            )
        )
        .withColumnRenamed("begun_in", "block")
    )
    remaining_text = F.coalesce(F.substr("text", F.col("rest_length") + 1), "text")
    text = F.concat(remaining_text, F.coalesce("rest", F.lit(""))).alias("text")
    return lookup_join(blocks, continuations, block_key, "left").select(
        *block_key, text
    )


def _find_split_records(blocks: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Find the blocks that start inside a quoted field.

    Their first `rest_length` characters continue a record that started in block `begun_in`.
    `is_left_open` is true if the file's last block ends inside quotes.
    """
    quote_prefixed_text = F.concat(F.lit('"'), "text")
    transitions = blocks.select(
        *file_key,
        "block",
        F.length("text").alias("length"),
        (~quotes_are_closed(F.col("text"))).alias("opens"),
        (~quotes_are_closed(quote_prefixed_text)).alias("stays_open"),
        (F.nullifzero(F.length(first_record(quote_prefixed_text))) - 1).alias(
            "record_end"
        ),
    )
    block_window = Window.partitionBy(*file_key).orderBy("block")
    file_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    toggle_count = F.col("swaps")
    # A block with the same outcome from both quote states resets it; later ones keep or toggle it.
    base_state = F.last(
        F.when(opens == stays_open, opens.cast("int") - toggle_count), ignorenulls=True
    )
    has_boundary = ~F.col("begins_inside") | F.isnotnull("record_end")
    start_block = F.lag(
        F.last(F.when(has_boundary, F.col("block")), ignorenulls=True).over(
            block_window
        )
    )
    return (
        transitions.withColumn(
            "swaps", F.count_if(opens & ~stays_open).over(block_window)
        )
        .withColumn(
            "ends_inside",
            (F.zeroifnull(base_state.over(block_window)) + toggle_count) % 2 == 1,
        )
        .withColumn(
            "begins_inside", F.lag("ends_inside", default=False).over(block_window)
        )
        .withColumn("begun_in", start_block.over(block_window))
        .withColumn("is_left_open", F.last("ends_inside").over(file_window))
        .filter("begins_inside")
        .withColumn("rest_length", F.coalesce("record_end", "length"))
        .select(*file_key, "block", "begun_in", "rest_length", "is_left_open")
    )
