"""Chunked reads of delimited files, checked against a Python reference that reads whole files."""

from __future__ import annotations

import collections
import csv
import io
import random

import pytest

from feedsieve.plans import archive, ingest
from feedsieve.schema import CLOSING_TIME
from feedsieve.sources import folders, large_files
from feedsieve.sources.deliveries import (
    deliveries_from_files,
    explode_records,
    read_deliveries,
)
from feedsieve.sources.landing import read_dropped_files, read_files
from feedsieve.streaming.files import start_file_ingest
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.files import mail
from tests.support.tables import LANDED_AT, settings, write_tables


@pytest.fixture(autouse=True)
def tiny_pieces(spark):
    """Lower the large-file threshold so that small files are split after almost every line."""
    overrides = {
        large_files.LARGE_FILE_BYTES_SETTING: 12,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 2,
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="module")
def contents() -> dict[str, bytes]:
    """Generate synthetic CSVs with many quotes and line breaks, some deliberately corrupted."""
    rng = random.Random(11)

    def generate_text(length: int) -> str:
        return "".join(
            rng.choices(['"', '""', ",", "\n", "\r\n", " ", "a", "é", "📦"], k=length)
        )

    def generate_valid_csv() -> str:
        buffer = io.StringIO()
        rows = [
            [generate_text(rng.randrange(7)) for _ in range(3)]
            for _ in range(rng.randrange(1, 12))
        ]
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n", "\n \n"])
        ).writerows(rows)
        prefix = rng.choice(["", chr(0xFEFF), "\n\t\n \n\n"])
        return prefix + buffer.getvalue().removesuffix(rng.choice(["", "\n"]))

    texts = [generate_valid_csv() for _ in range(30)]
    texts += ["a,b,c,d,e\n" + generate_text(30) for _ in range(40)]
    texts += [
        "\n" * 20,
        "only,a,long,header",
        'x\n1\n"' + "long\n" * 120 + '"\n2',
        "x\n1",
    ]
    files = [text.encode() for text in texts] + [b'x,y\n1,2\n3,"4\n\xe9\n5"\n6,7\n']
    return {f"f{index} [50%]+{{a}}.csv": content for index, content in enumerate(files)}


@pytest.fixture(scope="module")
def packed_dir(contents, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("packed"),
        sftp_files=[
            (file_id, LANDED_AT, *file) for file_id, file in enumerate(contents.items())
        ],
        mail_messages=[
            (1, LANDED_AT, bytes(mail("Invoice", ("m.txt", b'x,y\n"1\n2",3\n4,5\n6'))))
        ],
    )


@pytest.fixture
def folder(contents, tmp_path) -> str:
    (tmp_path / "drop").mkdir()
    for name, content in contents.items():
        (tmp_path / "drop" / name).write_bytes(content)
    return str(tmp_path / "drop")


def assert_ingested(
    warehouse, files: list[plain.Delivery], contents: dict[str, bytes]
) -> None:
    assert {file.status for file in files} == {
        "loaded",
        "empty",
        "too_long",
        "unreadable",
    }
    assert_same_rows(
        warehouse.table(ingest.AUDIT_TABLE)
        .read()
        .select("file_name", "status", "record_count"),
        [(file.file_name, file.status, file.record_count) for file in files],
    )
    raw_df = warehouse.table(ingest.RAW_TABLES).read()
    assert_same_rows(
        raw_df.select("table_name", "record_no", "column_names", "cells"),
        [
            (file.table_name, record_no, file.column_names, cells)
            for file in files
            for record_no, cells in enumerate(file.records or [], start=1)
        ],
    )
    reassembled = collections.defaultdict(bytes)
    for block in (
        warehouse.table(ingest.QUARANTINE_TABLE).read().orderBy("block").collect()
    ):
        reassembled[block.file_name] += block.content
    failed_names = [
        file.file_name for file in files if file.status in ("unreadable", "too_long")
    ]
    assert reassembled == {name: contents[name] for name in failed_names}


def test_sftp_table_files_are_ingested_in_chunks(
    spark, contents, packed_dir, warehouse
):
    ingest.ingest_sftp_feeds(spark, packed_dir, warehouse.root)
    assert_ingested(warehouse, plain.dropped(packed_dir), contents)


def test_attachments_are_ingested_in_chunks(spark, packed_dir):
    records_df = ingest.ingest_mail_feeds(spark, packed_dir).select(
        "record_no", "cells"
    )
    assert_same_rows(
        records_df, [(1, ["1\n2", "3"]), (2, ["4", "5"]), (3, ["6", None])]
    )


def test_archive_has_one_header_per_chunked_file(
    spark, contents, packed_dir, large_scale_plans
):
    expected = [
        record
        for file_id, content in enumerate(contents.values())
        for record in plain.build_archive_rows(file_id, plain.delimited_rows(content))
    ]
    assert_same_rows(archive.parse_delimited_files(spark, packed_dir), expected)


def test_landing_dir_files_are_ingested_in_chunks(
    spark, contents, folder, packed_dir, warehouse
):
    files_df = read_files(spark, folder, leave_large=True)
    assert files_df.filter("length(content) > 12").isEmpty()
    ingest.ingest(deliveries_from_files(files_df), warehouse, CLOSING_TIME)
    assert_ingested(warehouse, plain.dropped(packed_dir), contents)


def test_streamed_files_are_ingested_in_chunks(contents, folder, packed_dir, warehouse):
    start_file_ingest(folder, warehouse, CLOSING_TIME).awaitTermination()
    assert_ingested(warehouse, plain.dropped(packed_dir), contents)
    assert (
        not warehouse.table(ingest.QUARANTINE_TABLE)
        .read()
        .filter("block > 0")
        .isEmpty()
    )


def test_remote_storage_read_preserves_record_order(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(folders, "_mounted_path", {}.get)
    (tmp_path / "drop").mkdir()
    records = "".join(f'{record_no},"line\nbreak"\n' for record_no in range(1, 5001))
    (tmp_path / "drop" / "_a 10:30%.csv").write_text("number,note\n" + records)
    overrides = {
        large_files.LARGE_FILE_BYTES_SETTING: 10_007,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 100,
    }
    with settings(spark, overrides):
        files_df = read_files(spark, str(tmp_path / "drop"), leave_large=True)
        raw_df = ingest.ingest(deliveries_from_files(files_df), warehouse, CLOSING_TIME)
    expected = [
        (record_no, [str(record_no), "line\nbreak"]) for record_no in range(1, 5001)
    ]
    assert_same_rows(raw_df.select("record_no", "cells"), expected)


def test_unclosed_quote_does_not_create_oversized_chunk(spark, tmp_path):
    # Synthetic test data, deliberately corrupted.
    content = b'x,y\n1,"stray\n' + b"2,3\n" * 500
    data_dir = write_tables(tmp_path, sftp_files=[(1, LANDED_AT, "a.csv", content)])
    files_df = read_dropped_files(spark, data_dir)
    parsed = read_deliveries(deliveries_from_files(files_df), CLOSING_TIME)
    assert_same_rows(parsed.files.select("reason"), [("a quote is left open",)])
    assert parsed.pieces.isEmpty()
    blocks_df = large_files.split_content_into_blocks(files_df, ["file_id"])
    assert (
        large_files.blocks_to_standalone_files(blocks_df, ["file_id"])
        .filter("length(content) > 20")
        .isEmpty()
    )


def test_70_mb_quoted_record_is_read_intact(spark, tmp_path):
    content = b'x,y\n1,"' + (b"a" * 99 + b"\n") * 700_000 + b'"\n2,3\n'
    data_dir = write_tables(tmp_path, sftp_files=[(1, LANDED_AT, "a.csv", content)])
    with settings(spark, {large_files.LARGE_FILE_BYTES_SETTING: 8 << 20}):
        files_df = read_dropped_files(spark, data_dir)
        parsed = read_deliveries(deliveries_from_files(files_df), CLOSING_TIME)
    assert_same_rows(parsed.files.select("status"), [("too_long",)])
    lengths_df = explode_records(parsed.pieces).selectExpr(
        "record_no", "length(record[1])"
    )
    assert_same_rows(lengths_df, [(0, 1), (1, 70_000_000), (2, 1)])
