"""List a folder and read its files on the executors.

Spark's file sources skip empty files and names starting with `_` or `.`, fail on names with a
colon, and hold the whole listing in one process. Senders control the file names, so tasks access
the file system directly: a folder mounted on all executors, or any store that PyArrow supports.
"""

from __future__ import annotations

import contextlib
import io
import itertools
import os
import re
import sys
from collections.abc import Callable, Iterator
from typing import BinaryIO
from urllib.parse import quote, unquote_to_bytes, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedsieve.paths import HadoopPath
from feedsieve.session import get_shuffle_partitions

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 << 20


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the files directly in `folder`: url, file_name, size and `modified` (microseconds).

    Directory listing is sequential, so a single task streams the entries.
    """
    if not HadoopPath(spark, folder).exists():
        raise FileNotFoundError(f"there is no folder {folder}")
    url = HadoopPath(spark, folder).url().rstrip("/")

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            (f"{url}/{quote(name)}", name.decode(errors="replace"), *stats)
            for name, *stats in _iter_folder_entries(url)
        )
        while batch := list(itertools.islice(files, _ENTRIES_PER_BATCH)):
            yield pa.record_batch(
                list(zip(*batch)), names=["url", "file_name", "size", "modified"]
            )

    schema = "url string, file_name string, size bigint, modified bigint"
    return spark.range(1, numPartitions=1).mapInArrow(list_files, schema)


def with_content(files: DataFrame) -> DataFrame:
    """Replace `url` by the file's `content`: null without a url, or if the file cannot be opened.

    Only the names are dealt out to the tasks, so no content is ever shuffled.
    """
    repartitioned = files.repartition(get_shuffle_partitions(files), "file_name")
    return _map_file_reader(repartitioned, lambda file, _: file.read())


def read_line_blocks(files: DataFrame, block_bytes: int) -> DataFrame:
    """Replace `url` and `size` with one row per line-aligned `block` and its `content`.

    A block holds the lines that start in its byte range, so blocks can be read independently.
    """

    def read_block(file: BinaryIO, row: dict) -> bytes:
        start = row["block"] * block_bytes
        end = (row["block"] + 1) * block_bytes
        if start:
            file.seek(start - 1)
            if not file.readline(block_bytes).endswith(b"\n"):
                return b""
        lines = file.read(end - file.tell())
        return lines if lines.endswith(b"\n") else lines + file.readline()

    block_numbers = F.sequence(F.lit(0), F.floor((F.col("size") - 1) / block_bytes))
    blocks = files.withColumn("block", F.explode(block_numbers)).drop("size")
    repartitioned = blocks.repartition(get_shuffle_partitions(files), "url", "block")
    return _map_file_reader(repartitioned, read_block).filter(
        "content IS NULL OR length(content) > 0"
    )


def resolve_arrow_filesystem(url: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a URL, accepting Hadoop's s3a/s3n schemes."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", url))


def _map_file_reader(
    files: DataFrame, read_fn: Callable[[BinaryIO, dict], bytes]
) -> DataFrame:
    def read_content(row: dict) -> bytes | None:
        try:
            with _open_file(row["url"]) as file:
                return read_fn(file, row)
        except (FileNotFoundError, PermissionError):
            return None

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for count, row in enumerate(batch.to_pylist(), start=1):
                contents.append(row["url"] and read_content(row))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _BYTES_PER_BATCH or count == len(batch):
                    rows = batch.slice(
                        count - len(contents), len(contents)
                    ).drop_columns("url")
                    yield rows.append_column("content", pa.array(contents, pa.binary()))
                    contents, buffered_bytes = [], 0

    schema = StructType(list(files.drop("url").schema)).add("content", "binary")
    return files.mapInArrow(read_batches, schema)


def _iter_folder_entries(url: str) -> Iterator[tuple[bytes, int, int]]:
    if path := _mounted_path(url):
        with os.scandir(path) as entries:
            for entry in filter(os.DirEntry.is_file, entries):
                # A sender may rename an upload at any time; it is then picked up by its new name.
                with contextlib.suppress(FileNotFoundError):
                    yield entry.name, entry.stat().st_size, entry.stat().st_mtime_ns // 1000
    else:
        filesystem, folder = resolve_arrow_filesystem(url)
        for info in filesystem.get_file_info(FileSelector(folder)):
            if info.is_file:
                yield info.base_name.encode(), info.size, (info.mtime_ns or 0) // 1000


def _open_file(url: str) -> BinaryIO:
    if path := _mounted_path(url):
        return open(path, "rb")
    filesystem, file_path = resolve_arrow_filesystem(url)
    return io.BufferedReader(filesystem.open_input_file(file_path), 1 << 16)


def _mounted_path(url: str) -> bytes | None:
    """Return the path of a `file:` URL, else None. Uses bytes, as names may not be decodable."""
    return unquote_to_bytes(urlsplit(url).path) if url.startswith("file:") else None
