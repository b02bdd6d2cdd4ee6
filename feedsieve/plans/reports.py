"""Write the error reports: one per mode of communication, or one per distributor."""

from __future__ import annotations

import functools
import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedsieve.functions.values import parsed, decimal_sum
from feedsieve.operators import routing
from feedsieve.operators.skew import SkewedGroups, repartition_for_write
from feedsieve.operators.validation import (
    invoice_key,
    with_membership_flag,
    with_typed_values,
)
from feedsieve.schema import CLOSING_TIME, ERROR_COLUMNS
from feedsieve.session import run_concurrently
from feedsieve.sinks.delimited import write_delimited, read_written_records
from feedsieve.sinks.tables import Warehouse
from feedsieve.sinks.workbook import Envelope, write_workbook_mails
from feedsieve.sources.mail import extract_attachments
from feedsieve.sources.tables import read_table
from feedsieve.sources.workbook import read_sheet

log = logging.getLogger(__name__)

MAIL_OUTBOX = "outbox"
SFTP_OUTGOING = "outgoing"
API_OUTGOING = "api_requests"
ROUTED_TABLE = "routed_errors"
ROWS_PER_REQUEST = 10_000
REPORT_SHEET = "Errors"
UNASSIGNED = "unassigned"


def write_mail_report(
    routed: DataFrame,
    warehouse: Warehouse,
    label: str | None = None,
    envelope: Envelope = Envelope(),
) -> int:
    """Overwrite the outbox with emails containing the EMAIL rows and return the row count."""
    rows = routing.select_report_rows(routed, "EMAIL")
    file_name = routing.REPORT_NAMES["EMAIL"]
    with warehouse.report(MAIL_OUTBOX).new_version(label) as outbox_dir:
        return write_workbook_mails(rows, outbox_dir, file_name, REPORT_SHEET, envelope)


def write_sftp_batch(
    routed: DataFrame, warehouse: Warehouse, label: str | None = None
) -> str:
    """Overwrite the outgoing batch with the SFTP rows and return its directory of part files."""
    with warehouse.report(SFTP_OUTGOING).new_version(label) as outgoing_dir:
        batch_dir = f"{outgoing_dir}/{routing.REPORT_NAMES['SFTP']}"
        write_delimited(routing.select_report_rows(routed, "SFTP"), batch_dir)
    return batch_dir


def write_api_batch(
    routed: DataFrame, warehouse: Warehouse, label: str | None = None
) -> None:
    """Overwrite the API batch with the API rows, as one JSON Lines file per request body."""
    rows = routed.filter(F.col("mode") == "API").select(*ERROR_COLUMNS)
    with warehouse.report(API_OUTGOING).new_version(label) as outgoing_dir:
        writer = rows.write.options(
            maxRecordsPerFile=ROWS_PER_REQUEST, ignoreNullFields=False
        )
        writer.json(outgoing_dir)


def write_mode_reports(
    errors: DataFrame,
    partners: DataFrame,
    warehouse: Warehouse,
    run_time: datetime = CLOSING_TIME,
    envelope: Envelope = Envelope(),
) -> DataFrame:
    """Route the error rows, overwrite each mode's report and return the routed rows.

    A report already written for the same `run_time` and rows is skipped, so its files keep their
    names and are not resent. Each mode runs to completion even if another fails; the failure is
    raised at the end.
    """
    writers = {
        "EMAIL": (MAIL_OUTBOX, functools.partial(write_mail_report, envelope=envelope)),
        "SFTP": (SFTP_OUTGOING, write_sftp_batch),
        "API": (API_OUTGOING, write_api_batch),
    }
    row_hash = F.xxhash64(F.to_json(F.struct(*routing.REPORT_COLUMNS)))
    checksums = Observation()
    checksum_exprs = [
        decimal_sum(F.when(F.col("mode") == mode, row_hash)).alias(mode)
        for mode in writers
    ]
    routed = routing.route_errors(errors, partners).select("*", routing.handling())
    routed = warehouse.table(ROUTED_TABLE).replace(
        routed.observe(checksums, *checksum_exprs), ["handling"]
    )
    labels = {
        mode: f"{run_time.isoformat()} {checksum}"
        for mode, checksum in checksums.get.items()
    }
    labels["EMAIL"] += f" {envelope}"
    pending_writes = [
        functools.partial(write, routed, warehouse, labels[mode])
        for mode, (report, write) in writers.items()
        if not warehouse.report(report).has_label(labels[mode])
    ]
    run_concurrently(
        warehouse.spark, *pending_writes, lambda: _log_mode_summary(routed)
    )
    return routed


def _log_mode_summary(routed: DataFrame) -> None:
    """Log up to six lines per mode. Modes come from the master data, so the output is bounded."""
    if not log.isEnabledFor(logging.INFO):
        return
    for mode, row_count in sorted(routed.groupBy("mode").count().collect()):
        log.info("mode %r: %d error rows", mode, row_count)
    for row in routing.preview_undeliverable(routed).collect():
        log.info("no automatic delivery: %s", row.asDict())


def write_partner_reports(
    rejects: DataFrame, partners: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the reports of rejected rows, partitioned by distributor, and return the manifest.

    Unknown partner codes go to 'unassigned'. The partitions and manifest are committed together.
    """
    partner_code = parsed("partner_code")
    rows = with_membership_flag(
        rejects, "known", [partner_code], partners.select("partner_code")
    ).select(
        F.when(F.col("known"), partner_code.cast("string"))
        .otherwise(UNASSIGNED)
        .alias("report"),
        *rejects.columns,
    )
    manifest = _build_manifest(rows, partners)
    repartitioned = repartition_for_write(
        rows, SkewedGroups.of(rows, "report"), F.struct(*rejects.columns)
    )
    with warehouse.report("partner_reports").new_version() as report_dir:
        run_concurrently(
            warehouse.spark,
            lambda: manifest.write.parquet(f"{report_dir}/manifest"),
            lambda: write_delimited(
                repartitioned, f"{report_dir}/rows", partition_by=["report"]
            ),
        )
    return warehouse.spark.read.schema(manifest.schema).parquet(
        f"{report_dir}/manifest"
    )


def _build_manifest(rows: DataFrame, partners: DataFrame) -> DataFrame:
    totals = (
        with_typed_values(rows, ["invoice_no"])
        .groupBy("report")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(invoice_key()).alias("invoice_count"),
            F.min("rejected_at").alias("first_rejected_at"),
            F.max("rejected_at").alias("last_rejected_at"),
        )
    )
    modes = partners.groupBy(F.col("partner_code").cast("string").alias("report")).agg(
        F.sort_array(F.collect_set(routing.normalized_mode())).alias("modes")
    )
    unassigned_modes = F.lit([routing.UNKNOWN_MODE])
    manifest = totals.join(modes, "report", "left")
    return manifest.withColumn("modes", F.coalesce("modes", unassigned_modes))


def route_error_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one report per mode and return each error row with its mode and report name."""
    routed = write_mode_reports(
        *_read_report_inputs(spark, data_dir), Warehouse(spark, output_dir)
    )
    return routed.select("mode", routing.report_name(), *ERROR_COLUMNS)


def email_error_workbook(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the Excel error report to the outbox and return the rows read back from the emails."""
    routed = routing.route_errors(*_read_report_inputs(spark, data_dir))
    warehouse = Warehouse(spark, output_dir)
    if not write_mail_report(routed, warehouse):
        return routed.select(*routing.REPORT_COLUMNS).limit(0)
    outbox = spark.read.format("binaryFile").load(
        warehouse.report(MAIL_OUTBOX).current_path()
    )
    workbooks = extract_attachments(
        outbox.withColumnRenamed("path", "mail_id"), Envelope.subject
    )
    sheets = workbooks.select(read_sheet(F.col("content"), REPORT_SHEET).alias("sheet"))
    records = sheets.select(F.posexplode("sheet.rows")).filter(F.col("pos") > 0)
    return records.select(
        [F.get("col", i).alias(n) for i, n in enumerate(routing.REPORT_COLUMNS)]
    )


def sftp_error_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the CSV batch for SFTP and return its records exactly as written."""
    routed = routing.route_errors(*_read_report_inputs(spark, data_dir))
    return read_written_records(
        spark, write_sftp_batch(routed, Warehouse(spark, output_dir))
    )


def partner_error_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a separate report of each distributor's rejected rows and return the manifest."""
    return write_partner_reports(
        *_read_report_inputs(spark, data_dir), Warehouse(spark, output_dir)
    )


def _read_report_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    rejects = read_table(spark, data_dir, "rejected_invoices")
    return rejects, read_table(spark, data_dir, "partner_master")
