"""Python worker memory tests for many files and large files. All emails and rows are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from feedsieve.batches import BATCH_BYTES_SETTING, few_files_at_a_time
from feedsieve.plans.archive import extract_mail_attachments
from feedsieve.plans.reports import email_error_workbook
from feedsieve.quality.deliveries import raw_table_catalog
from feedsieve.sources.large_files import LARGE_FILE_BYTES_SETTING
from feedsieve.sources.mail import extract_attachments
from feedsieve.sources.workbook import read_sheet
from tests.support.compare import assert_same_rows
from tests.support.files import mail, workbook
from tests.support.memory import measure_worker_memory_growth
from tests.support.tables import (
    LANDED_AT,
    SMALL_MASTER_TABLES,
    make_rejected_row,
    settings,
    write_tables,
)


def test_attachment_extraction_does_not_buffer_all_attachments(spark):
    message = bytes(mail("Invoice", ("a.csv", b"1,2\n" * 25_000)))
    mail_count = 400

    def run_extraction(count: int) -> None:
        ids_df = spark.range(count, numPartitions=1).toDF("mail_id")
        attachments_df = extract_attachments(
            ids_df.withColumn("content", F.lit(message))
        )
        sizes_df = attachments_df.select("mail_id", F.length("content"))
        assert_same_rows(sizes_df, [(mail_id, 100_000) for mail_id in range(count)])

    assert measure_worker_memory_growth(
        spark, run_extraction, mail_count
    ) < 1.75 * mail_count * len(message)


def test_large_report_email_avoids_excessive_copies(spark, tmp_path):
    rng = random.Random(3)
    messages = [rng.randbytes(400).hex() for _ in range(40_000)]

    def build_report(count: int) -> None:
        rows = [
            make_rejected_row(error_message=message) for message in messages[:count]
        ]
        data_dir = write_tables(
            tmp_path / str(count), rejected_invoices=rows, **SMALL_MASTER_TABLES
        )
        records = (
            email_error_workbook(spark, data_dir).select("error_message").collect()
        )
        assert sorted(message for (message,) in records) == sorted(messages[:count])

    assert measure_worker_memory_growth(spark, build_report, len(messages)) < 5 * sum(
        map(len, messages)
    )


def test_large_sheet_cells_are_not_retained_as_python_objects(spark):
    row_xml = "<row>" + "<c><v>1234</v></c>" * 10 + "</row>"
    row_count = 80_000

    def parse_sheet(count: int) -> None:
        sheet = read_sheet(F.lit(workbook(Sheet=row_xml * count)))
        rows_df = spark.range(1, numPartitions=1).select(sheet["rows"].alias("rows"))
        counts_df = rows_df.select(F.explode("rows")).groupBy("col").count()
        assert_same_rows(counts_df, [(["1234"] * 10, count)])

    bytes_per_cell = measure_worker_memory_growth(spark, parse_sheet, row_count) / (
        10 * row_count
    )
    assert bytes_per_cell < 40


def test_workbook_parsing_does_not_buffer_all_sheets(spark, tmp_path):
    content = workbook(Sheet=[["note"], *[["x" * 500]] * 500])
    file_count = 200

    def build_catalog(count: int) -> None:
        files = [(file_id, LANDED_AT, "a.xlsx", content) for file_id in range(count)]
        catalog_df = raw_table_catalog(
            spark, write_tables(tmp_path / str(count), sftp_files=files)
        )
        counts_df = catalog_df.select("source_id", "record_count", "replaced_records")
        assert_same_rows(counts_df, [(count - 1, 500, (count - 1) * 500)])

    assert (
        measure_worker_memory_growth(spark, build_catalog, file_count)
        < file_count * 500 * 500 / 2
    )


@pytest.fixture
def in_one_task(monkeypatch):
    """Skip repartitioning small tables so one task gets many files, as with a large table."""
    monkeypatch.setattr(
        "feedsieve.sources.landing.on_all_cores", lambda df, unique_column: df
    )


@pytest.mark.parametrize(
    "large_file_bytes", [1 << 20, 1 << 16], ids=["whole", "in_pieces"]
)
def test_python_worker_receives_emails_in_small_batches(
    spark, tmp_path, in_one_task, large_file_bytes
):
    content = b"note\n" + (b"x" * 499 + b"\n") * 200
    message = bytes(mail("Invoice", ("a.csv", content)))
    mail_count = 400

    def build_catalog(count: int) -> None:
        emails = [(mail_id, LANDED_AT, message) for mail_id in range(count)]
        catalog_df = raw_table_catalog(
            spark, write_tables(tmp_path / str(count), mail_messages=emails)
        )
        counts_df = catalog_df.select("source_id", "record_count", "replaced_records")
        assert_same_rows(counts_df, [(count - 1, 200, (count - 1) * 200)])

    with settings(spark, {LARGE_FILE_BYTES_SETTING: large_file_bytes}):
        assert (
            measure_worker_memory_growth(spark, build_catalog, mail_count)
            < mail_count * len(message) / 2
        )


def test_python_worker_receives_workbooks_in_small_batches(
    spark, tmp_path, in_one_task
):
    rng = random.Random(5)
    notes = [[rng.randbytes(250).hex()] for _ in range(400)]
    content = workbook(Sheet=[["note"], *notes])
    file_count = 400

    def build_catalog(count: int) -> None:
        files = [(file_id, LANDED_AT, "a.xlsx", content) for file_id in range(count)]
        catalog_df = raw_table_catalog(
            spark, write_tables(tmp_path / str(count), sftp_files=files)
        )
        counts_df = catalog_df.select("source_id", "record_count", "replaced_records")
        assert_same_rows(counts_df, [(count - 1, 400, (count - 1) * 400)])

    assert (
        measure_worker_memory_growth(spark, build_catalog, file_count)
        < file_count * len(content) / 2
    )


def test_python_worker_receives_archived_emails_in_small_batches(
    spark, tmp_path, in_one_task
):
    message = bytes(mail("Invoice", ("a.csv", b"1,2\n" * 25_000)))
    mail_count = 400

    def archive_attachments(count: int) -> None:
        emails = [(mail_id, LANDED_AT, message) for mail_id in range(count)]
        data_dir = write_tables(tmp_path / str(count), mail_messages=emails)
        sizes_df = extract_mail_attachments(spark, data_dir).select(
            "mail_id", "size_bytes"
        )
        assert_same_rows(sizes_df, [(mail_id, 100_000) for mail_id in range(count)])

    assert (
        measure_worker_memory_growth(spark, archive_attachments, mail_count)
        < mail_count * len(message) / 2
    )


def test_batch_size_is_reset_after_job_failure(spark):
    with pytest.raises(OSError, match="disk full"), few_files_at_a_time(spark):
        assert spark.conf.get(BATCH_BYTES_SETTING, None) is not None
        raise OSError("disk full")
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None


def test_session_batch_size_is_not_overridden(spark):
    with settings(spark, {BATCH_BYTES_SETTING: "8m"}):
        with few_files_at_a_time(spark):
            assert spark.conf.get(BATCH_BYTES_SETTING) == "8m"
        assert spark.conf.get(BATCH_BYTES_SETTING) == "8m"
