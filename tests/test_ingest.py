"""File ingestion tests, checked against a pure-Python reference implementation."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from feedsieve.plans import archive, ingest
from feedsieve.plans.masters import load_partner_master
from feedsieve.quality.deliveries import raw_table_catalog
from feedsieve.schema import CLOSING_TIME
from feedsieve.sources.deliveries import (
    union_deliveries,
    deliveries_from_files,
    read_deliveries,
)
from feedsieve.sources.landing import read_files, read_mail
from feedsieve.sources.master_editions import PARTNER_HEADER
from feedsieve.streaming.files import start_file_ingest, stream_file_ingest
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.files import build_corrupt_workbook, mail, workbook
from tests.support.tables import LANDED_AT, read_rows, write_tables


@pytest.mark.parametrize(
    ("job", "table", "extensions", "read"),
    [
        (
            archive.parse_delimited_files,
            "delimited",
            (".csv", ".txt"),
            plain.delimited_rows,
        ),
        (archive.parse_workbook_files, "workbook", ".xlsx", plain.sheet_rows),
    ],
    ids=["delimited", "workbook"],
)
def test_files_are_archived_or_quarantined(
    spark, data_dir, warehouse, job, table, extensions, read
):
    rows_by_file = {
        file["file_id"]: read(file["content"])
        for file in read_rows(data_dir, "sftp_files")
        if (file["file_name"] or plain.DEFAULT_FILE_NAME).lower().endswith(extensions)
    }
    expected = [
        record
        for file in rows_by_file.items()
        for record in plain.build_archive_rows(*file)
    ]
    assert_same_rows(job(spark, data_dir, warehouse.root), expected)

    quarantined = warehouse.table(f"{table}_archive_quarantine").read().collect()
    assert (
        {file.file_id for file in quarantined}
        == {i for i in rows_by_file if rows_by_file[i] is None}
        != set()
    )
    assert all(file.reason and file.content is not None for file in quarantined)


def test_attachments_are_extracted_and_stored(spark, data_dir, warehouse):
    attachments = [
        (message["mail_id"], attachment_no, name, content)
        for message in read_rows(data_dir, "mail_messages")
        for attachment_no, (name, content) in enumerate(
            plain.attachments(message["content"]), start=1
        )
    ]
    assert_same_rows(
        archive.extract_mail_attachments(spark, data_dir, warehouse.root),
        [
            (*key, len(content), hashlib.sha256(content).hexdigest())
            for *key, content in attachments
        ],
    )
    stored_df = warehouse.table("attachments").read()
    assert_same_rows(stored_df.drop("size_bytes", "sha256"), attachments)


@pytest.mark.parametrize(
    ("job", "deliveries"),
    [
        (ingest.ingest_mail_feeds, plain.mailed),
        (ingest.ingest_sftp_feeds, plain.dropped),
    ],
)
def test_keeps_latest_loaded_file_per_table(spark, data_dir, job, deliveries):
    expected = [
        (table_name, record_no, file.source_id, file.column_names, cells)
        for table_name, (*_, file) in plain.group_loads_by_table(
            deliveries(data_dir)
        ).items()
        for record_no, cells in enumerate(file.records, start=1)
    ]
    assert_same_rows(job(spark, data_dir), expected)


def test_audit_includes_every_file(spark, data_dir, warehouse):
    files = plain.mailed(data_dir) + plain.dropped(data_dir)
    expected = [
        [getattr(file, column) for column in ingest.AUDIT_COLUMNS] for file in files
    ]
    assert_same_rows(
        ingest.file_intake_audit(spark, data_dir, warehouse.root), expected
    )
    assert len({file.status for file in files}) == 5
    assert_same_rows(
        warehouse.table(ingest.QUARANTINE_TABLE)
        .read()
        .drop("reason", "block", "content"),
        [row[:5] for row in expected if row[4] in ("unreadable", "too_long")],
    )


def test_catalog_counts_overwritten_files_and_records(spark, data_dir):
    loads_by_table = plain.group_loads_by_table(
        plain.mailed(data_dir) + plain.dropped(data_dir)
    )
    expected = [
        (
            name,
            latest.feed_no,
            latest.source,
            latest.source_id,
            latest.file_name,
            latest.record_count,
        )
        + (len(overwritten), sum(file.record_count for file in overwritten))
        for name, (*overwritten, latest) in loads_by_table.items()
    ]
    assert_same_rows(raw_table_catalog(spark, data_dir), expected)


def test_streaming_ingest_matches_reference_tables(spark, data_dir):
    expected = [
        (
            name,
            files[-1].source_id,
            len(files),
            files[-1].column_names,
            files[-1].record_count,
        )
        for name, files in plain.group_loads_by_table(plain.dropped(data_dir)).items()
    ]
    assert_same_rows(stream_file_ingest(spark, data_dir), expected)


def test_landing_dir_is_read_non_recursively_in_arrival_order(spark, tmp_path):
    landing_dir = tmp_path / "drop folder"
    (landing_dir / "day=1").mkdir(parents=True)
    names = ["z+1 50%.csv", "empty.txt", "a.csv", "day=1/archived.csv"]
    for mtime_offset, name in enumerate(names):
        (landing_dir / name).write_bytes(b"" if name == "empty.txt" else name.encode())
        os.utime(landing_dir / name, (1_700_000_000 + mtime_offset,) * 2)

    files = read_files(spark, str(landing_dir)).orderBy("file_id").collect()

    assert [file.file_id for file in files] == [1, 2, 3]
    assert [file.file_name for file in files if file.content] == [
        "z+1 50%.csv",
        "a.csv",
    ]
    assert {file.file_name: file.content for file in files}["empty.txt"] == b""


@pytest.mark.parametrize("streamed", [False, True])
def test_files_with_unusual_names_are_loaded_and_audited(
    spark, tmp_path, warehouse, streamed
):
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    table_by_file = {
        "_b.csv": "raw__b",
        ".c.csv": "raw_",
        "a_10:30.csv": "raw_a_10_30",
        "*#.csv": "raw__",
    }
    for name in [*table_by_file, os.fsdecode(b"caf\xe9.csv")]:
        (landing_dir / name).write_bytes(b"x\n1")
    (landing_dir / "empty.csv").touch()
    table_by_file["caf\ufffd.csv"] = "raw_caf_"

    if streamed:
        start_file_ingest(str(landing_dir), warehouse, CLOSING_TIME).awaitTermination()
    else:
        ingest.ingest(
            deliveries_from_files(read_files(spark, str(landing_dir))),
            warehouse,
            CLOSING_TIME,
        )

    audit_df = (
        warehouse.table(ingest.AUDIT_TABLE).read().select("file_name", "table_name")
    )
    assert_same_rows(audit_df, [*table_by_file.items(), ("empty.csv", None)])
    assert_same_rows(
        warehouse.table("raw").read().select("table_name"), zip(table_by_file.values())
    )


def test_content_is_not_shuffled_and_missing_file_is_isolated(
    spark, tmp_path, large_scale_plans
):
    for name in "a.csv", "gone.xlsx":
        (tmp_path / name).write_bytes(b"x\n1")
    files_df = read_files(spark, str(tmp_path), leave_large=True)
    plan = files_df._jdf.queryExecution().executedPlan().toString()
    assert "content" in plan and "content" not in plan[plan.index("Exchange") :]

    (tmp_path / "gone.xlsx").unlink()
    status_df = read_deliveries(deliveries_from_files(files_df), CLOSING_TIME).files
    expected = [("loaded", None), ("unreadable", "cannot be opened")]
    assert_same_rows(status_df.select("status", "reason"), expected)


def test_corrupt_email_or_workbook_does_not_fail_the_batch(spark, tmp_path, warehouse):
    # Synthetic test data, deliberately corrupted.
    malformed_email = b"Subject: =?utf-8?q?hello\x0cthere?=\r\n\r\nbody"
    malformed_invoice = b"Subject: Invoice =?utf-8?q?a\x0cb?= =?\0?q?c?=\r\n"
    malformed_invoice += bytes(
        mail(None, ("a.csv", b"x\n1"), ("b.xlsx", build_corrupt_workbook()))
    )
    partners = workbook(
        Data=[list(PARTNER_HEADER.values()), [1, "a_xFFFF_b_xD83D__xDCE6__xD800_"]]
    )
    data_dir = write_tables(
        tmp_path / "input",
        mail_messages=[
            (1, LANDED_AT, malformed_email),
            (2, LANDED_AT, malformed_invoice),
        ],
        sftp_files=[
            (1, LANDED_AT, "c.xlsx", build_corrupt_workbook()),
            (2, LANDED_AT, "d.csv", b"x\n1"),
        ],
        master_files=[
            (file_id, LANDED_AT, "partner_data.xlsx", content)
            for file_id, content in enumerate([partners, build_corrupt_workbook()])
        ],
    )
    assert_same_rows(
        ingest.file_intake_audit(spark, data_dir, warehouse.root).select(
            "file_name", "status"
        ),
        [(name, "loaded") for name in ("a.csv", "d.csv")]
        + [(name, "unreadable") for name in ("b.xlsx", "c.xlsx")],
    )
    assert_same_rows(
        load_partner_master(spark, data_dir), [(0, 1, "a\uffffb📦_xD800_", None)]
    )


def test_empty_landing_dirs_load_no_rows(spark, tmp_path, warehouse):
    (tmp_path / "empty").mkdir()
    empty_dir = str(tmp_path / "empty")
    deliveries_df = union_deliveries(
        read_mail(spark, empty_dir), read_files(spark, empty_dir, leave_large=True)
    )
    assert ingest.ingest(deliveries_df, warehouse, CLOSING_TIME).isEmpty()


def test_landing_dir_emails_and_files_are_tagged_with_source(
    spark, tmp_path, warehouse
):
    for subdir in "mail", "drop":
        (tmp_path / subdir).mkdir()
    message = mail("Invoice", ("a.csv", b"x\nmailed"), ("b.csv", b"x\nmailed"))
    (tmp_path / "mail" / "1.eml").write_bytes(bytes(message))
    (tmp_path / "drop" / "b.txt").write_bytes(b"x\ndropped")

    source_dfs = read_mail(spark, str(tmp_path / "mail")), read_files(
        spark, str(tmp_path / "drop")
    )
    raw_df = ingest.ingest(union_deliveries(*source_dfs), warehouse, CLOSING_TIME)

    assert_same_rows(
        raw_df.select("table_name", "source", "cells"),
        [("raw_a", "EMAIL", ["mailed"]), ("raw_b", "SFTP", ["dropped"])],
    )


def test_later_run_overwrites_only_tables_with_valid_files(spark, warehouse):
    def run_ingest(*files: tuple[str, bytes], content=F.col("content")):
        rows = [(file_id, *file) for file_id, file in enumerate(files)]
        files_df = spark.createDataFrame(
            rows, "file_id long, file_name string, content binary"
        )
        deliveries_df = deliveries_from_files(files_df.withColumn("content", content))
        return ingest.ingest(deliveries_df, warehouse, CLOSING_TIME).select(
            "table_name", "cells"
        )

    run_ingest(("a.csv", b"x\n1\n2"), ("b.csv", b"x\n3"), ("c.csv", b"x\n4"))
    second_batch = [("a.txt", b"y,z\n5"), ("b.csv", b'x\n"open')]
    expected = [("raw_a", ["5", None]), ("raw_b", ["3"]), ("raw_c", ["4"])]
    assert_same_rows(run_ingest(*second_batch), expected)

    with pytest.raises(Exception, match="lost"):
        run_ingest(("c.csv", b"x\n6"), content=F.raise_error("lost").cast("binary"))
    assert_same_rows(run_ingest(*second_batch), expected)
