"""Tests for fetching deliveries and sending reports, using local directories as fake servers."""

from __future__ import annotations

import contextlib
import hashlib
import os
import sys
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException

from feedsieve.plans import deliver, fetch, sql
from feedsieve.servers import PickupFolder
from feedsieve.sources.landing import read_files
from feedsieve.sources.remote import ServerRemote
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    SMALL_MASTER_TABLES,
    make_rejected_row,
    write_part,
    write_tables,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class FlakyFolderInbox:
    """Fake inbox that lists a missing file and resets the connection on the `breaks_at` file."""

    folder: Path
    breaks_at: str | None = None

    def entries(self):
        yield "vanished.csv", 0
        yield from (
            (file.name, int(file.stat().st_mtime)) for file in self.folder.iterdir()
        )

    def downloads(self):
        def download(name: str) -> bytes:
            if name == self.breaks_at:
                raise ConnectionResetError(name)
            return (self.folder / name).read_bytes()

        return contextlib.nullcontext(download)


class UnreachableInbox:
    def uploads(self):
        raise ConnectionRefusedError("nobody listens")


def test_fetch_resumes_and_downloads_each_file_version_once(spark, tmp_path):
    server_dir = tmp_path / "server"
    landing_path = str(tmp_path / "files.parquet")
    server_dir.mkdir()

    def upload(name: str, content: bytes, mtime: int) -> None:
        (server_dir / name).write_bytes(content)
        os.utime(server_dir / name, (mtime, mtime))

    def fetch_all(fail_on: str) -> None:
        remote = ServerRemote(
            FlakyFolderInbox(server_dir, fail_on), connections=2, files_per_portion=3
        )
        fetch.fetch_files(spark, remote, landing_path)

    for mtime, name in enumerate(["c.csv", "a.csv", "b.csv"], start=1):
        upload(name, b"old", mtime)
    with pytest.raises(PythonException, match="ConnectionResetError"):
        fetch_all(fail_on="b.csv")
    assert read_files(spark, landing_path).count() == 2

    upload("a.csv", b"new", 4)
    fetch_all(fail_on="c.csv")
    landed_files = read_files(spark, landing_path).orderBy("file_id").collect()
    assert len({file.file_id for file in landed_files}) == 4
    assert [file.file_name for file in landed_files] == [
        "c.csv",
        "a.csv",
        "b.csv",
        "a.csv",
    ]
    assert [file.content for file in landed_files] == [b"old", b"old", b"old", b"new"]


def test_fetch_lands_export_unchanged_and_exactly_once(spark, tmp_path, warehouse):
    tables = generate_edge_case_tables()
    files = tables["sftp_files"]
    emails = tables["mail_messages"]
    data_dir = write_tables(
        tmp_path / "input", sftp_files=files[::2], mail_messages=emails
    )
    fetch.fetch_remote_deliveries(spark, data_dir, warehouse.root)
    write_part(data_dir, "sftp_files", files[1::2])

    deliveries = [("SFTP", *file) for file in files] + [
        ("EMAIL", *m[:2], None, m[2]) for m in emails
    ]
    assert_same_rows(
        fetch.fetch_remote_deliveries(spark, data_dir, warehouse.root),
        [
            (*metadata, len(content), hashlib.sha256(content).hexdigest())
            for *metadata, content in deliveries
        ],
    )


def test_delivery_failure_is_isolated_and_only_failed_report_is_retried(
    spark, tmp_path, warehouse
):
    rows = [make_rejected_row(partner_code=code) for code in "123"]
    data_dir = write_tables(
        tmp_path / "input", rejected_invoices=rows, **SMALL_MASTER_TABLES
    )
    reachable = PickupFolder(str(tmp_path / "received"))
    unreachable = UnreachableInbox()
    transports = {"EMAIL": reachable, "SFTP": unreachable, "API": reachable}

    first_attempt_df = deliver.deliver_error_reports(
        spark, data_dir, warehouse.root, transports
    )
    assert_same_rows(
        first_attempt_df.select("mode", "fault"),
        [
            ("EMAIL", None),
            ("API", None),
            ("SFTP", "ConnectionRefusedError: nobody listens"),
        ],
    )
    with pytest.raises(deliver.ReportDeliveryError):
        deliver.deliver_or_raise(warehouse, transports)

    retry_df = deliver.deliver_reports(
        warehouse, {"EMAIL": unreachable, "SFTP": reachable, "API": unreachable}
    )
    assert_same_rows(
        retry_df.select("parcel", "size_bytes", "status"),
        [
            (file.name, file.stat().st_size, "sent")
            for file in (tmp_path / "received").iterdir()
        ],
    )


def test_report_delivery_to_pickup_folders_is_idempotent(spark, sample_dir, warehouse):
    for _ in range(2):
        deliveries_df = deliver.deliver_error_reports(spark, sample_dir, warehouse.root)
    files = list(Path(warehouse.root).glob("pickup/*/*"))
    assert sorted(file.parent.name for file in files) == ["API", "EMAIL", "SFTP"]
    assert_same_rows(
        deliveries_df.select("mode", "parcel"), [file.parts[-2:] for file in files]
    )
    report_contents = {
        file.read_bytes() for file in Path(warehouse.root).glob("reports/**/part-*")
    }
    assert {file.read_bytes() for file in files} <= report_contents
