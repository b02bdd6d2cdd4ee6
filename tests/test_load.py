"""Staging, validation rule, load, merge and backfill tests using rows with known outcomes."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from feedsieve.operators.rules import Rule
from feedsieve.operators.validation import LoadOptions, deduplicate_invoices
from feedsieve.plans import backfill, combine, merge
from feedsieve.quality.findings import batch_averages, custom_rule_checks, validate_rows
from feedsieve.schema import FeedLayout
from feedsieve.sinks.tables import StoredTable
from feedsieve.sources.tables import read_masters, read_staged
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    SMALL_MASTER_TABLES,
    make_rejected_row,
    staged_row,
    write_tables,
)

CUSTOM_LAYOUTS = [
    FeedLayout(40, "raw_n", tuple("ndcwqpk")),
    FeedLayout(41, "raw_m", tuple("NDCWQPK")),
]


@pytest.fixture
def tables(tmp_path_factory):
    return lambda **rows: write_tables(
        tmp_path_factory.mktemp("input"), **SMALL_MASTER_TABLES | rows
    )


def posted_row(number: int, qty: int = 10, day: int = 30) -> tuple:
    return number, datetime(2024, 6, day), "Acme", "North", qty, 25.5, 1


def test_layouts_are_configurable_and_nonconforming_rows_are_quarantined(
    spark, tables, warehouse
):
    raw_rows = [
        (1, 1, 40, list("KPQWCDNx"), ["1", "2.5", " 3 ", "NA", "Acme"]),
        (2, 2, 40, list("ndcwqp"), list("123456")),
        (3, 3, 41, list("ndcwqpk"), ["1" * 101]),
        (4, 4, 1, list("ndcwqpk"), list("1234567")),
    ]
    data_dir = tables(raw_feed_rows=raw_rows)
    staged_df = combine.combine_feeds(spark, data_dir, warehouse.root, CUSTOM_LAYOUTS)
    assert_same_rows(staged_df, [(1, 40, None, None, "Acme", None, "3", "2.5", "1")])
    assert_same_rows(
        warehouse.table(combine.SET_ASIDE_TABLE).read().select("reason", "cells"),
        [
            ("no column for partner_code", list("123456")),
            ("invoice_no is over 100 characters", ["1" * 101]),
            ("the feed has no layout", list("1234567")),
        ],
    )


def test_strict_staging_failure_leaves_table_unchanged(spark, tables, warehouse):
    def stage_feeds(*feeds: tuple[int, str]):
        rows = [
            (i, i, feed_no, list(header), ["7"])
            for i, (feed_no, header) in enumerate(feeds)
        ]
        data_dir = tables(raw_feed_rows=rows)
        return combine.combine_feeds(
            spark, data_dir, warehouse.root, CUSTOM_LAYOUTS, strict=True
        )

    unknown_feed = (99, "x")
    staged_rows = stage_feeds((40, "ndcwqpk"), (41, "ndcwqpk"), unknown_feed).collect()
    assert_same_rows(
        warehouse.table(combine.SET_ASIDE_TABLE).read().select("feed_no"), [(99,)]
    )
    with pytest.raises(combine.IncompleteStagingError, match="^feed 41 is missing$"):
        stage_feeds((40, "ndcwqpk"))
    with pytest.raises(
        combine.IncompleteStagingError, match="^1 records: no column for qty$"
    ):
        stage_feeds((40, "ndcwqpk"), (41, "ndcwpk"))
    assert_same_rows(warehouse.table(combine.STAGING_TABLE).read(), staged_rows)


def test_rules_emit_expected_messages_in_order(spark, tables):
    cases = [
        ({}, ""),
        ({"invoice_no": ""}, "error: null invoice number"),
        ({"invoice_no": "A1"}, "error: datatype mismatch - invoice number"),
        ({"invoice_dt": None}, "error: null invoice date"),
        ({"invoice_dt": "17-05-2024"}, "error: datatype mismatch - invoice date"),
        ({"invoice_dt": "2024-08-01"}, ""),
        ({"invoice_dt": "2024-08-01 00:00:01"}, "warning: future invoice date"),
        ({"cust_name": None}, "error: null customer name"),
        (
            {"cust_name": ""},
            "error: null customer name | error: distributor not in master",
        ),
        ({"cust_name": "acme"}, "error: distributor not in master"),
        ({"warehouse_loc": None}, "error: null warehouse location"),
        ({"warehouse_loc": "South"}, "error: partner-location mismatch"),
        (
            {"partner_code": ""},
            "error: null partner code | error: partner-location mismatch",
        ),
        ({"partner_code": "P1"}, "error: datatype mismatch - partner code"),
        ({"price_amt": None, "qty": None}, "error: null price | error: null quantity"),
        ({"price_amt": "$5"}, "error: datatype mismatch - price"),
        ({"qty": "10.0"}, "error: datatype mismatch - quantity"),
        ({"price_amt": "26"}, "warning: price out of range"),
        ({"qty": "11"}, "warning: quantity out of range"),
    ]
    data_dir = tables(
        staged_invoices=[staged_row(i, **case[0]) for i, case in enumerate(cases)]
    )
    messages_df = validate_rows(spark, data_dir, run_time=datetime(2024, 8, 1))
    assert_same_rows(messages_df, enumerate(message for _, message in cases))


def test_price_sum_overflow_does_not_affect_mean_or_warnings(spark, tables):
    prices = ["1e308", "1e308", "25.5", "25.5"]
    data_dir = tables(
        staged_invoices=[staged_row(i, price_amt=p) for i, p in enumerate(prices)]
    )
    assert batch_averages(spark, data_dir).first().avg_price == 5e307
    warnings_df = validate_rows(spark, data_dir).filter(
        "error_message = 'warning: price out of range'"
    )
    assert_same_rows(warnings_df.select("row_id"), [(0,), (1,)])


def test_invoices_can_be_deduplicated_per_partner(spark, tables):
    rows = [
        staged_row(i, invoice_no="7", partner_code=c)
        for i, c in enumerate(["1", "2", "01"])
    ]
    staged_df = read_staged(spark, tables(staged_invoices=rows))
    deduplicated_df = deduplicate_invoices(
        staged_df, LoadOptions(numbers_per_partner=True)
    )
    assert_same_rows(deduplicated_df.select("row_id"), [(1,), (2,)])


def test_rule_rejects_unknown_severity(spark):
    with pytest.raises(ValueError, match="severity"):
        Rule("odd", "notice", F.lit(True))


def test_upsert_is_idempotent(spark, tables, warehouse):
    data_dir = tables(
        posted_invoices=[posted_row(number) for number in (1, 2, 3, 4)],
        staged_invoices=[
            staged_row(1, qty="11"),
            staged_row(2, qty="11", invoice_dt="2024-06-29"),
            staged_row(3, qty="many"),
            staged_row(4),
            staged_row(5),
        ],
    )
    merged_rows = [posted_row(1, qty=11), *map(posted_row, (2, 3, 4, 5))]
    for actions in ["updated", "kept", "kept", "kept", "inserted"], ["kept"] * 5:
        expected = [(*row, action) for row, action in zip(merged_rows, actions)]
        assert_same_rows(
            merge.upsert_final_table(spark, data_dir, warehouse.root), expected
        )


def test_reprocessing_rejects_is_idempotent_after_a_crash(
    spark, tables, warehouse, monkeypatch
):
    rejects = [make_rejected_row(invoice_no=number) for number in ("1", "2", "02")]
    rejects += [
        make_rejected_row(invoice_no=number, qty="many") for number in ("2", "3")
    ]
    data_dir = tables(posted_invoices=[posted_row(1, qty=9)], rejected_invoices=rejects)
    original_replace = StoredTable.replace

    def fail_on_last_write(table, df):
        if table.root.endswith("open_rejects"):
            raise OSError("the machine is gone")
        return original_replace(table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoredTable, "replace", fail_on_last_write)
        merge.reprocess_rejects(spark, data_dir, warehouse.root)

    assert merge.reprocess_rejects(spark, data_dir, warehouse.root).isEmpty()
    assert_same_rows(
        warehouse.table("final").read(), [posted_row(1, qty=9), posted_row(2)]
    )
    assert_same_rows(
        warehouse.table("open_rejects").read().select("invoice_no"), ["1", "3"]
    )


def test_backfill_overwrites_only_the_requested_date_range(spark, tables, warehouse):
    def run_backfill(days: list[int], qty: str, *date_range: date):
        rows = [
            staged_row(day, landed_at=datetime(2024, 7, day), qty=qty) for day in days
        ]
        data_dir = tables(staged_invoices=rows)
        staged_df = read_staged(spark, data_dir)
        masters = read_masters(spark, data_dir)
        return backfill.backfill_days(staged_df, masters, warehouse, *date_range)

    run_backfill([1, 2, 3, 4], "10")
    runs_df = run_backfill([1, 2, 4], "many", date(2024, 7, 2), date(2024, 7, 3))

    counts_df = runs_df.select(F.day("run_date"), "final_rows", "error_rows")
    assert_same_rows(counts_df, [(1, 1, 0), (2, 0, 1), (4, 1, 0)])
    assert_same_rows(
        warehouse.table("daily_final").read().select("row_id"), [(1,), (4,)]
    )
    assert_same_rows(warehouse.table("daily_errors").read().select("row_id"), [(2,)])
