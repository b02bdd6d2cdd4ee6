"""Send the generated error reports and log each file's delivery status.

A report is a directory of size-limited files, which are sent from Spark tasks. A failure is
recorded in the delivery log and does not block other files or modes. A retry sends only undelivered
files. Delivery is at-least-once: a task that fails partway may send a file twice. The file's name
is stable, and the receiver sees it as the file name, Message-ID or idempotency key.
"""

from __future__ import annotations

import contextlib
import functools
import logging
from collections.abc import Iterator, Mapping
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.operators.routing import REPORT_HEADER
from feedsieve.paths import HadoopPath
from feedsieve.plans.reports import (
    API_OUTGOING,
    MAIL_OUTBOX,
    SFTP_OUTGOING,
    write_mode_reports,
)
from feedsieve.schema import CLOSING_TIME
from feedsieve.servers import PickupFolder, Transport
from feedsieve.session import create_literal_df
from feedsieve.sinks.tables import Warehouse
from feedsieve.sources.tables import read_table

log = logging.getLogger(__name__)

DELIVERY_LOG = "report_deliveries"

# Report name and file name pattern for each delivery mode.
_REPORT_OUTPUTS_BY_MODE = {
    "EMAIL": (MAIL_OUTBOX, "error_report-%s.eml"),
    "SFTP": (SFTP_OUTGOING, "error_batch-%s.txt"),
    "API": (API_OUTGOING, "errors-%s.jsonl"),
}
_HEADER_ONLY = f"{','.join(REPORT_HEADER)}\n".encode()


class ReportDeliveryError(Exception):
    """Raised when one or more report files could not be sent."""


def deliver_reports(
    warehouse: Warehouse, transports: Mapping[str, Transport], connections: int = 4
) -> DataFrame:
    """Send the current report for each mode in `transports` and return its delivery log rows.

    `status` is 'sent' or 'failed', and `fault` holds the error message. `connections` limits the
    number of concurrent connections per server.
    """
    if not transports or not transports.keys() <= _REPORT_OUTPUTS_BY_MODE.keys():
        raise ValueError(
            f"name a transport for one or more of {list(_REPORT_OUTPUTS_BY_MODE)}"
        )
    delivery_log = warehouse.table(DELIVERY_LOG)
    report_paths = {
        mode: warehouse.report(_REPORT_OUTPUTS_BY_MODE[mode][0]).current_path()
        for mode in transports
    }
    attempt_dfs = []
    for mode, path in report_paths.items():
        files_df = _read_report_files(
            warehouse.spark, path, _REPORT_OUTPUTS_BY_MODE[mode][1]
        )
        if delivery_log.exists():
            sent_df = delivery_log.read().filter(
                (F.col("report") == path) & F.isnull("fault")
            )
            files_df = files_df.join(sent_df, "parcel", "left_anti")
        results_df = _send_files(files_df.coalesce(connections), transports[mode])
        attempt_dfs.append(
            results_df.withColumns({"mode": F.lit(mode), "report": F.lit(path)})
        )
    status = F.when(F.isnull("fault"), "sent").otherwise("failed").alias("status")
    attempted_df = functools.reduce(DataFrame.union, attempt_dfs)
    delivery_log.merge(
        attempted_df.select("mode", "parcel", "size_bytes", status, "fault", "report"),
        ["parcel"],
    )

    current_df = (
        delivery_log.read()
        .filter(F.col("report").isin(*report_paths.values()))
        .drop("report")
    )
    totals_df = current_df.groupBy("mode").agg(
        F.count("*"), F.count("fault"), F.min("fault")
    )
    for mode, file_count, failed_count, sample_error in totals_df.collect():
        log.info(
            "mode %s: %d of %d files sent", mode, file_count - failed_count, file_count
        )
        if failed_count:
            log.error(
                "mode %s: %d files failed, one of them with %s",
                mode,
                failed_count,
                sample_error,
            )
    return current_df


def deliver_or_raise(warehouse: Warehouse, transports: Mapping[str, Transport]) -> None:
    """Try to send every report file, then raise `ReportDeliveryError` if any failed."""
    failed_count = (
        deliver_reports(warehouse, transports).filter("status = 'failed'").count()
    )
    if failed_count:
        raise ReportDeliveryError(
            f"{failed_count} files were not sent; see the table {DELIVERY_LOG}"
        )


def _read_report_files(
    spark: SparkSession, report_path: str, name_pattern: str
) -> DataFrame:
    if not HadoopPath(spark, report_path).exists():
        return create_literal_df(spark, [], "parcel string, content binary")
    files_df = spark.read.format("binaryFile").load(
        report_path, recursiveFileLookup=True
    )
    file_name = F.format_string(name_pattern, F.md5("path")).alias("parcel")
    return files_df.filter(F.col("content") != F.lit(_HEADER_ONLY)).select(
        file_name, "content"
    )


def _send_files(files_df: DataFrame, transport: Transport) -> DataFrame:
    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connection, send = contextlib.ExitStack(), None
        for batch in batches:
            sizes, errors = [], []
            for name, content in zip(
                batch["parcel"].to_pylist(), batch["content"].to_pylist()
            ):
                error = None
                try:
                    send = send or connection.enter_context(transport.uploads())
                    send(name, content)
                except Exception as exc:
                    # The connection may be broken, so reconnect for the next file.
                    error, send = f"{type(exc).__name__}: {exc}", None
                    with contextlib.suppress(Exception):
                        connection.close()
                sizes.append(len(content))
                errors.append(error)
            columns = [
                batch["parcel"],
                pa.array(sizes, pa.int64()),
                pa.array(errors, pa.utf8()),
            ]
            yield pa.record_batch(columns, names=["parcel", "size_bytes", "fault"])
        # Ignore errors on close, or Spark would retry the task and resend every file.
        with contextlib.suppress(Exception):
            connection.close()

    return files_df.mapInArrow(
        send_partition, "parcel string, size_bytes bigint, fault string"
    )


def deliver_error_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transports: Mapping[str, Transport] | None = None,
    run_time: datetime = CLOSING_TIME,
) -> DataFrame:
    """Write and send the error reports, and return each file's delivery status.

    Without `transports`, nothing leaves the cluster: files go to `pickup/<mode>` in the output
    directory. A rerun with the same `run_time` and rows sends only undelivered files.
    """
    warehouse = Warehouse(spark, output_dir)
    rejected_df = read_table(spark, data_dir, "rejected_invoices")
    write_mode_reports(
        rejected_df, read_table(spark, data_dir, "partner_master"), warehouse, run_time
    )
    if transports is not None:
        return deliver_reports(warehouse, transports)
    pickup_url = HadoopPath(spark, f"{warehouse.root}/pickup").url()
    folders = {
        mode: PickupFolder(f"{pickup_url}/{mode}") for mode in _REPORT_OUTPUTS_BY_MODE
    }
    return deliver_reports(
        warehouse, folders, connections=spark.sparkContext.defaultParallelism
    )
