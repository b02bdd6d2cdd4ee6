"""Tests for named raw tables, overwritten invoices and the incremental change feed."""

from __future__ import annotations

from datetime import datetime

import pytest

from feedsieve.plans import change_feed, raw_tables
from feedsieve.quality.deliveries import overwritten_invoices
from feedsieve.schema import FEED_LAYOUTS, FIELDS, TYPED_FIELDS
from feedsieve.sources.master_editions import PARTNER_HEADER
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.files import mail, workbook
from tests.support.tables import LANDED_AT, write_tables


def build_feed_file(*invoices: tuple) -> bytes:
    """Build a feed 1 CSV file from (invoice number, day of June, quantity) tuples."""
    records = [
        f"{no},2024-06-{day:02},Acme,North,{qty},2.5,1" for no, day, qty in invoices
    ]
    return "\n".join([",".join(FIELDS), *records]).encode()


def test_feed_tables_contain_cells_of_latest_files(spark, data_dir):
    loads_by_table = plain.group_loads_by_table(
        plain.mailed(data_dir) + plain.dropped(data_dir)
    )
    expected = [
        (file.feed_no, table, record_no, name, cell)
        for table, (*_, file) in loads_by_table.items()
        for record_no, cells in enumerate(file.records if file.feed_no else [], start=1)
        for name, cell in dict(
            zip(map(str.lower, file.column_names[::-1]), cells[::-1])
        ).items()
        if cell is not None
    ]
    assert_same_rows(raw_tables.raw_tables_by_name(spark, data_dir), expected)


def test_raw_tables_are_read_with_source_columns(spark, tmp_path, warehouse):
    files = {
        "notes.csv": b"z,A,a,`b.c`, ,\n1,2,3,4,5,6",
        "customer1.csv": b"X,x,table name\n1,2,3",
        "customer1_b.csv": b"y,x\n4, ",
        "customer10.csv": b"w\n5",
    }
    rows = [(file_id, LANDED_AT, *file) for file_id, file in enumerate(files.items())]
    data_dir = write_tables(tmp_path / "input", sftp_files=rows)
    raw_tables.raw_tables_by_name(spark, data_dir, warehouse.root)

    notes_df = raw_tables.read_raw_table(warehouse, "raw_notes")
    assert notes_df.columns == ["z", "A", "a", "`b.c`", "", "Unnamed:_5"]
    assert_same_rows(notes_df, ["123456"])
    feed_df = raw_tables.read_feed_tables(warehouse)[1]
    assert feed_df.columns == [*raw_tables.LINEAGE_COLUMNS, "table_name", "x", "y"]
    expected = [
        ("raw_customer1", 1, "3", "1", None),
        ("raw_customer1_b", 1, None, "", "4"),
    ]
    assert_same_rows(feed_df, expected)
    with pytest.raises(LookupError):
        raw_tables.read_raw_table(warehouse, "raw_Notes")


def test_invoice_is_overwritten_only_if_missing_from_all_latest_files(spark, tmp_path):
    invalid_invoices = [("x", 9, 10), (5, 9, "1" * 101)]
    attachment = build_feed_file(
        (1, 9, 10), (2, 9, 10), (3, 9, 10), (4, 8, 10), *invalid_invoices
    )
    sftp_files = [
        (
            "customer1.csv",
            build_feed_file((1, 8, 20), ("04", 8, 20), (4, 8, "many"), (4, 99, 20)),
        ),
        ("customer1.txt", build_feed_file(("002", 1, 30))),
        ("customer1_b.csv", build_feed_file((3, 1, "many"))),
        ("customer1.csv", b'"deliberately corrupted'),
    ]
    data_dir = write_tables(
        tmp_path,
        mail_messages=[
            (7, LANDED_AT, bytes(mail("Invoice", ("customer1.csv", attachment))))
        ],
        sftp_files=[
            (file_id, LANDED_AT, *file) for file_id, file in enumerate(sftp_files)
        ],
    )
    assert_same_rows(
        overwritten_invoices(spark, data_dir).drop(
            "cust_name", "warehouse_loc", "table_name"
        ),
        [
            (1, "2024-06-09", "10", "2.5", "1", "EMAIL", 7, 1, 1),
            (4, "2024-06-08", "many", "2.5", "1", "SFTP", 0, 0, 3),
        ],
    )


def test_overwritten_invoices_appear_only_in_replaced_files(spark, sample_dir):
    layouts = {layout.feed_no: layout for layout in FEED_LAYOUTS}

    def get_invoice_numbers(file: plain.Delivery) -> set[int]:
        if not file.feed_no:
            return set()
        columns = [name.lower() for name in file.column_names]
        required_columns = [name.lower() for name in layouts[file.feed_no].columns]
        records = [
            dict(zip(FIELDS, (cells[columns.index(name)] for name in required_columns)))
            for cells in (file.records if {*required_columns} <= {*columns} else [])
        ]
        staged_rows = [
            row
            for row in records
            if all(len(row[f] or "") <= 100 for f in TYPED_FIELDS)
        ]
        return {plain.integer(row["invoice_no"]) for row in staged_rows} - {None}

    table_loads = plain.group_loads_by_table(
        plain.mailed(sample_dir) + plain.dropped(sample_dir)
    ).values()
    overwritten = set().union(
        *[get_invoice_numbers(file) for files in table_loads for file in files[:-1]]
    )
    overwritten = overwritten.difference(
        *[get_invoice_numbers(files[-1]) for files in table_loads]
    )
    assert overwritten
    assert_same_rows(
        overwritten_invoices(spark, sample_dir).select("invoice_no"), zip(overwritten)
    )


def test_changes_are_published_exactly_once_after_restart(
    spark, tmp_path, warehouse, monkeypatch
):
    july, october, december = (datetime(2024, month, 2) for month in (7, 10, 12))
    partner_workbook = workbook(
        Data=[list(PARTNER_HEADER.values()), [1, "Acme", "Email"]]
    )
    data_dir = write_tables(
        tmp_path / "input",
        master_files=[
            (1, july, "partner_data.xlsx", partner_workbook),
            (2, july, "location.csv", b"code,place\r\n1,North\r\n"),
        ],
        sftp_files=[
            (
                2,
                july,
                "customer1.csv",
                build_feed_file((1, 1, 10), (2, 1, 10), (3, 1, 10)),
            ),
            (3, october, "customer1.csv", build_feed_file((1, 1, "010"), (2, 1, 20))),
            (1, december, "customer1.csv", build_feed_file((9, 1, 10))),
            (
                4,
                december,
                "customer1_b.csv",
                build_feed_file((1, 2, "many"), (3, 1, 30)),
            ),
        ],
    )
    cutoffs = [july, *change_feed.CUTOFFS]
    load_staging = change_feed.load_staging
    ingest = change_feed.ingest
    loads = []
    ingested_ids = []

    def load_and_fail_once(*args) -> None:
        loads.append(load_staging(*args))
        if len(loads) == 2:
            raise OSError("the machine is gone")

    def ingest_spy(deliveries, *args, **kwargs) -> None:
        ingested_ids.append(sorted(row.source_id for row in deliveries.collect()))
        ingest(deliveries, *args, **kwargs)

    monkeypatch.setattr(change_feed, "load_staging", load_and_fail_once)
    monkeypatch.setattr(change_feed, "ingest", ingest_spy)
    with pytest.raises(OSError):
        change_feed.nightly_change_feed(spark, data_dir, warehouse.root, cutoffs)
    changes_df = change_feed.nightly_change_feed(
        spark, data_dir, warehouse.root, cutoffs
    )

    assert ingested_ids == [[2], [3], [], [1, 4]]
    assert_same_rows(
        changes_df.select("run_no", "change_type", "invoice_no", "qty"),
        [
            *[(2, "inserted", invoice_no, 10) for invoice_no in (1, 2, 3)],
            *[(3, "updated", 2, 20), (3, "deleted", 3, 10)],
            *[(4, "deleted", 1, 10), (4, "inserted", 3, 30)],
        ],
    )
    final_df = warehouse.table("final").read().select(*FIELDS)
    assert_same_rows(change_feed.replay_changes(changes_df), final_df)
