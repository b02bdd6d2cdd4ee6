"""Incrementally fetch remote files that are not yet in a landing table."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.operators.skew import with_row_numbers
from feedsieve.servers import Inbox
from feedsieve.session import materialize

# The columns of a Parquet landing table, plus each file's version in the remote source.
FETCHED_SCHEMA = (
    "landed_at timestamp_ntz, file_name string, content binary, version bigint"
)

_ENTRY_KEY = ["version", "file_name"]
_ENTRIES_PER_BATCH = 10_000


class Remote(Protocol):
    def new_files(self, landed: DataFrame) -> Iterator[DataFrame]:
        """Yield the files missing from `landed`, oldest first, in batches to write one at a time.

        Each batch has a file_id and the columns in `FETCHED_SCHEMA`.
        """


@dataclass(frozen=True)
class ServerRemote:
    """A mailbox or an SFTP folder, read by at most `connections` concurrent tasks.

    A file that is removed before download is skipped. Any other error fails the task, which
    Spark retries.
    """

    server: Inbox
    connections: int = 4
    files_per_portion: int = 50_000

    def new_files(self, landed: DataFrame) -> Iterator[DataFrame]:
        [max_file_id] = landed.select(F.zeroifnull(F.max("file_id"))).first()
        listing = materialize(self._listing(landed.sparkSession), "listing")
        pending = with_row_numbers(
            listing.join(landed, _ENTRY_KEY, "left_anti"), _ENTRY_KEY, "place"
        )
        pending = materialize(pending, "pending").withColumn(
            "file_id", F.col("place") + max_file_id
        )
        for offset in range(0, pending.count(), self.files_per_portion):
            batch = pending.filter(
                F.col("place").between(offset + 1, offset + self.files_per_portion)
            )
            yield self._downloaded(batch.select("file_id", *_ENTRY_KEY))

    def _listing(self, spark: SparkSession) -> DataFrame:
        """Stream the listing from a single task, since a server lists a folder in one session."""
        server = self.server

        def list_entries(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entries = server.entries()
            while batch := list(itertools.islice(entries, _ENTRIES_PER_BATCH)):
                yield pa.record_batch(list(zip(*batch)), names=["file_name", "version"])

        single_partition = spark.range(1, numPartitions=1)
        return single_partition.mapInArrow(
            list_entries, "file_name string, version bigint"
        )

    def _downloaded(self, entries: DataFrame) -> DataFrame:
        server = self.server

        def download_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with server.downloads() as download:
                for entry in (
                    batch.slice(i, 1) for batch in batches for i in range(len(batch))
                ):
                    try:
                        content = download(entry["file_name"][0].as_py())
                    except FileNotFoundError:
                        continue
                    yield entry.append_column(
                        "content", pa.array([content], pa.binary())
                    )

        files = entries.repartition(self.connections, "file_id").mapInArrow(
            download_batches,
            "file_id bigint, version bigint, file_name string, content binary",
        )
        return files.withColumn("landed_at", F.localtimestamp())


@dataclass(frozen=True)
class ExportRemote:
    """The export table of an email or file transfer gateway, with one row per received file.

    `files` has file_id, landed_at, file_name and content; the source file IDs are preserved.
    """

    files: DataFrame

    def new_files(self, landed: DataFrame) -> Iterator[DataFrame]:
        """Yield the missing files, comparing IDs first to avoid reading older files' content."""
        missing_ids = self.files.select("file_id").join(landed, "file_id", "left_anti")
        [min_missing_id] = missing_ids.select(F.min("file_id")).first()
        if min_missing_id is not None:
            is_recent = F.col("file_id") >= min_missing_id
            files = self.files.filter(is_recent).join(
                landed.filter(is_recent), "file_id", "left_anti"
            )
            yield files.withColumn("version", F.col("file_id"))
