"""Test each report on small edge-case inputs against manually calculated expected results."""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from feedsieve.plans import named_tables
from feedsieve.quality import (
    deliveries,
    duplicates,
    findings,
    master_changes,
    masters,
    posted,
    profiles,
    ranges,
    raw_feeds,
    reconciliation,
    rejects,
    trends,
)
from feedsieve.repair import blanks, columns, values, versions
from feedsieve.schema import FIELDS
from feedsieve.sources.tables import SCHEMAS
from feedsieve.streaming import corrections, invoices, monitoring, outbox
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    LANDED_AT,
    SMALL_MASTER_TABLES,
    VALID_FIELDS,
    make_rejected_row,
    write_tables,
)
from tests.support.tables import staged_row as row

DAY = timedelta(days=1)
SECOND = timedelta(seconds=1)
JULY_FIRST = date(2024, 7, 1)
VALID_VALUES = tuple(VALID_FIELDS.values())
STRING_FIELDS_DDL = ", ".join(f"{field} string" for field in FIELDS)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        query, expected_schema: str, expected_rows: list[tuple], **tables: list
    ) -> None:
        result_df = query(spark, write_tables(tmp_path, **SMALL_MASTER_TABLES | tables))
        assert (
            result_df.schema.simpleString()
            == StructType.fromDDL(expected_schema).simpleString()
        )
        assert_same_rows(result_df, expected_rows)

    return assert_query_result


def make_posted_row(
    invoice_no: int, day=1, cust_name="Acme", place="North", qty=10, price=2.5, code=1
) -> tuple:
    return (
        invoice_no,
        datetime(2024, 6, day, 23 - day % 24),
        cust_name,
        place,
        qty,
        price,
        code,
    )


def make_raw_row(row_id: int, delivery_id: int = 1, **overrides: str) -> tuple:
    """Build a raw row for feed 1 from the seven valid fields; `overrides` replaces or adds cells."""
    record = VALID_FIELDS | overrides
    return row_id, delivery_id, 1, list(record), list(record.values())


def test_resent_files(check):
    files = [(1, LANDED_AT + 1.9 * SECOND, "a", b"xy"), (2, LANDED_AT, None, b"xy")]
    files += [
        (3, LANDED_AT, None, b"xy"),
        (4, LANDED_AT, "e", b""),
        (5, LANDED_AT, "e", b""),
    ]
    check(
        deliveries.resent_files,
        "file_id long, original_file_id long, size_bytes long, same_name boolean, "
        "delay_seconds long",
        [(1, 2, 2, False, 1), (3, 2, 2, True, 0)],
        sftp_files=files,
    )


def test_overlapping_deliveries(check):
    invoices_by_delivery = {
        9: ["1", "01", "2"],
        5: ["2", "3", "4"],
        7: ["4", "5", "6", "x"],
        8: ["6", "5", "4"],
    }
    records = [
        (delivery_id, number)
        for delivery_id, numbers in invoices_by_delivery.items()
        for number in numbers
    ]
    check(
        deliveries.overlapping_deliveries,
        "delivery_a long, delivery_b long, invoices_a long, invoices_b long, shared_invoices long",
        [(5, 9, 3, 2, 1), (7, 8, 3, 3, 3)],
        raw_feed_rows=[
            make_raw_row(i, d, invoice_no=number)
            for i, (d, number) in enumerate(records)
        ],
    )


def test_missing_deliveries(check):
    end_date = date(2024, 12, 31)
    check(
        deliveries.missing_deliveries,
        "partner_code long, silent_from date, silent_to date, silent_days int, ongoing boolean",
        [
            (1, date(2024, 7, 8), date(2024, 7, 14), 7, False),
            (1, date(2024, 7, 16), end_date, 169, True),
            *[(code, JULY_FIRST, end_date, 184, True) for code in (2, 3)],
        ],
        staged_invoices=[
            row(days, landed_at=LANDED_AT + days * DAY) for days in (-3, 6, 14, 184)
        ],
    )


def test_arrival_lag(check):
    dates = ["2024-07-02", "2024-06-30 23:59:59", "06-01-2024", "2024-05-31", ""]
    check(
        deliveries.arrival_lag,
        "feed_no int, landing_month date, row_count long, median_lag int, p95_lag int, "
        "late_rows long, early_rows long",
        [(1, JULY_FIRST, 4, 1, 31, 1, 1)],
        staged_invoices=[row(i, invoice_dt=text) for i, text in enumerate(dates)],
    )


def test_run_reconciliation(check):
    check(
        reconciliation.run_reconciliation,
        "scope string, staged_rows long, final_rows long, error_rows long, dropped_rows long",
        [("1", 2, 1, 0, 1), ("2", 1, 0, 1, 0), ("ALL", 3, 1, 1, 1)],
        staged_invoices=[
            row(1),
            row(2),
            row(3, invoice_no="01", feed_no=2, qty="many"),
        ],
    )


def test_delivery_receipts(check):
    check(
        reconciliation.delivery_receipts,
        "delivery_id long, record_count long, set_aside_rows long, staged_rows long, "
        "final_rows long, error_rows long, dropped_rows long",
        [(1, 2, 1, 1, 0, 0, 1), (2, 2, 0, 2, 1, 1, 0)],
        raw_feed_rows=[
            *[make_raw_row(1), make_raw_row(2, qty="1" * 101)],
            *[make_raw_row(3, 2), make_raw_row(4, 2, invoice_no="x")],
        ],
    )


def test_superseded_rows(check):
    duplicate_key = {"invoice_no": "7"}
    staged = [
        row(1, **duplicate_key, qty="many"),
        row(2, **duplicate_key),
        row(3, **duplicate_key, invoice_dt="?"),
    ]
    staged += [
        row(4, invoice_no="07", invoice_dt=""),
        row(5, **duplicate_key, qty="many"),
    ]
    staged += [row(6, invoice_no=None), row(7, invoice_no=None)]
    check(
        duplicates.superseded_rows,
        "row_id long, invoice_key string, survivor_row_id long, reason string, lost_valid boolean",
        [
            *[
                (1, "7", 5, "copy", False),
                (2, "7", 5, "tie", True),
                (3, "7", 5, "undated", False),
            ],
            *[(4, "7", 5, "older", False), (6, None, 7, "copy", False)],
        ],
        staged_invoices=staged,
    )


@pytest.mark.parametrize("hot_keys", [False, True])
def test_superseded_rows_with_nulls_and_duplicate_ids(check, request, hot_keys):
    if hot_keys:
        request.getfixturevalue("large_scale_plans")
    # Synthetic invalid rows. Rows with the same row_id as the survivor are excluded from the report.
    null_fields = dict.fromkeys(FIELDS)
    duplicate_key = {"invoice_no": "7"}
    staged = [row(n, **null_fields) for n in (1, 1, 2, 3, 3)]
    staged += [row(n, **duplicate_key) for n in (4, 4, 6, None)]
    staged += [row(n, **duplicate_key, qty="x") for n in (5, 6, 6)]
    staged += [row(8), row(8), row(9, invoice_no="0"), row(10, invoice_no="")]
    check(
        duplicates.superseded_rows,
        "row_id long, invoice_key string, survivor_row_id long, reason string, lost_valid boolean",
        [
            *[(n, None, 3, "copy", False) for n in (1, 1, 2)],
            *[(4, "7", 6, "tie", True)] * 2,
            *[(5, "7", 6, "copy", False), (9, "0", 10, "tie", True)],
        ],
        staged_invoices=staged,
    )


def test_superseded_rows_with_empty_batch(spark, tmp_path):
    assert duplicates.superseded_rows(
        spark, write_tables(tmp_path, **SMALL_MASTER_TABLES)
    ).isEmpty()


def test_invoice_amendments(check):
    first_version = row(3, invoice_no="01", landed_at=LANDED_AT - DAY)
    check(
        duplicates.invoice_amendments,
        "row_id long, field_name string, invoice_no long, version_no long, previous_row_id long, "
        "old_text string, new_text string",
        [(2, "qty", 1, 3, 1, "10", "010"), (2, "cust_name", 1, 3, 1, "Acme", None)],
        staged_invoices=[
            first_version,
            row(1),
            row(2, invoice_no="1", qty="010", cust_name=None),
        ],
    )


def test_invoice_number_collisions(check):
    records = [("7", "10", 1), ("07", "9", 2), ("7", "9", 2), ("7", "", 3)]
    records += [("8", "1", 1), ("8", "01", 2)]
    check(
        duplicates.invoice_number_collisions,
        "invoice_no long, partner_codes array<long>, row_count long, feed_count long",
        [(7, [9, 10], 3, 2)],
        staged_invoices=[
            row(i, invoice_no=number, partner_code=code, feed_no=feed)
            for i, (number, code, feed) in enumerate(records)
        ],
    )


def test_reissued_invoice_groups(check):
    staged = [
        row(3),
        row(2, price_amt="25.50"),
        row(4, invoice_no="2", qty="11"),
        row(1, qty="11"),
    ]
    staged += [
        row(5, warehouse_loc="north"),
        row(6, warehouse_loc=""),
        row(7, warehouse_loc=""),
    ]
    check(
        duplicates.reissued_invoice_groups,
        "invoice_no long, group_invoice_no long, group_size long",
        [(1, 1, 3), (2, 1, 3), (3, 1, 3)],
        staged_invoices=staged,
    )


def test_type_staged_rows(check):
    raw_values = [
        ("007", "11-09-2024", "+5", "1.5E+03", " 1 "),
        ("12.0", "17-05-2024", "1e3", "inf", None),
    ]
    cast_columns = ["invoice_no", "invoice_dt", "qty", "price_amt", "partner_code"]
    check(
        findings.type_staged_rows,
        "row_id long, invoice_no_c long, invoice_dt_c timestamp_ntz, qty_c long, "
        "price_amt_c double, partner_code_c long",
        [
            (0, 7, datetime(2024, 11, 9), 5, 1500.0, 1),
            (1, None, None, None, None, None),
            (2, 0, datetime(1900, 1, 1), 0, 0.0, 0),
        ],
        staged_invoices=[
            row(i, **dict(zip(cast_columns, cells)))
            for i, cells in enumerate([*raw_values, [""] * 5])
        ],
    )


def test_batch_averages(check):
    cells = [("-5", "1"), ("", ""), ("x", "5"), (None, None)]
    check(
        findings.batch_averages,
        "qty_count long, avg_qty long, price_count long, avg_price double",
        [(2, -2, 3, 2.0)],
        staged_invoices=[
            row(i, qty=qty, price_amt=price) for i, (qty, price) in enumerate(cells)
        ],
    )


def test_rule_counts_by_feed(check):
    null_price_and_qty = {"price_amt": None, "qty": None}
    check(
        findings.rule_counts_by_feed,
        "feed_no int, finding string, row_count long, feed_share double, sole_error_rows long",
        [
            (1, "error: null price", 2, 2 / 3, 1),
            (1, "error: null quantity", 1, 1 / 3, 0),
            (1, "warning: quantity out of range", 1, 1 / 3, 0),
        ],
        staged_invoices=[
            row(1),
            row(2, price_amt=None, qty="11"),
            row(3, **null_price_and_qty),
        ],
    )


def test_accepted_with_warnings(check):
    staged = [row(1, invoice_dt="2025-01-01"), row(2, invoice_dt="2025-01-01 00:00:01")]
    staged += [row(3, qty="11"), row(4, qty="11", cust_name=None)]
    check(
        findings.accepted_with_warnings,
        "invoice_no long, row_id long, partner_code long, future_date boolean, "
        "high_price boolean, high_qty boolean",
        [(2, 2, 1, True, False, False), (3, 3, 1, False, False, True)],
        staged_invoices=staged,
    )


def test_master_integrity_report(check):
    issues = [
        "repeated_code",
        "several_names",
        "several_modes",
        "undeliverable",
        "no_location",
    ]
    check(
        masters.master_integrity_report,
        "partner_code long, issue string, staged_rows long",
        [
            (1, "repeated_code", 1),
            *[(2, issue, 0) for issue in issues],
            (3, "no_partner", 0),
        ],
        partner_master=[
            (1, "A", "Email"),
            (1, None, " EMAIL"),
            (2, "B", "API"),
            (2, "C", None),
        ],
        location_master=[(1, "North"), (2, ""), (3, "East"), (None, "West")],
        staged_invoices=[row(1, partner_code="01")],
    )


def test_unknown_distributors(check):
    staged = [
        row(1, cust_name="ACME "),
        row(2, cust_name=""),
        row(3, cust_name=None),
        row(4),
    ]
    staged.append(row(5, cust_name="ACME ", partner_code="", landed_at=LANDED_AT + DAY))
    check(
        masters.unknown_distributors,
        "cust_name string, row_count long, partner_count long, first_landed_at timestamp_ntz, "
        "last_landed_at timestamp_ntz, case_only boolean",
        [
            ("ACME ", 2, 1, LANDED_AT, LANDED_AT + DAY, True),
            ("", 1, 1, LANDED_AT, LANDED_AT, False),
        ],
        staged_invoices=staged,
    )


def test_unlisted_partner_locations(check):
    pairs = [("", "North"), ("1", "NORTH "), ("1", ""), ("1", None)]
    pairs += [("1", "South"), ("01", "South")]
    check(
        masters.unlisted_partner_locations,
        "partner_code long, warehouse_loc string, row_count long, cause string",
        [
            *[(0, "North", 1, "unknown_partner"), (1, "NORTH ", 1, "case_only")],
            *[(1, "", 1, "unknown_place"), (1, "South", 2, "not_allowed")],
        ],
        staged_invoices=[
            row(i, partner_code=code, warehouse_loc=loc)
            for i, (code, loc) in enumerate(pairs)
        ],
    )


def test_name_code_conflicts(check):
    check(
        masters.name_code_conflicts,
        "row_id long, partner_code long, cust_name string, expected_codes array<long>",
        [(2, 2, "Acme", [1, 3])],
        partner_master=[
            (3, "Acme", None),
            (1, "Acme", None),
            (2, "Bolt", None),
            (4, "", None),
        ],
        staged_invoices=[row(code, partner_code=str(code)) for code in range(1, 6)],
    )


def test_orphaned_posted_invoices(check):
    check(
        master_changes.orphaned_posted_invoices,
        "partner_code long, cust_name string, warehouse_loc string, invoice_count long, "
        "total_amount double, last_invoice_dt timestamp_ntz, name_listed boolean, "
        "place_listed boolean",
        [(1, "Acme", "South", 2, 5.0, datetime(2024, 6, 3, 20), True, False)],
        posted_invoices=[
            make_posted_row(1),
            *[make_posted_row(n, day=n, place="South") for n in (2, 3)],
        ],
    )


def test_invoice_totals_rollup(check):
    totals = 2, Decimal(2**63), 5.0
    check(
        posted.invoice_totals_rollup,
        "depth int, invoice_month string, partner string, warehouse string, invoice_count long, "
        "total_qty decimal(38, 0), total_amount double",
        [
            *[(3, "2024-06", "1", loc, 1, Decimal(2**62), 2.5) for loc in "NS"],
            (2, "2024-06", "1", "ALL", *totals),
            (1, "2024-06", "ALL", "ALL", *totals),
            (0, "ALL", "ALL", "ALL", *totals),
        ],
        posted_invoices=[
            make_posted_row(n, place=loc, qty=2**62) for n, loc in enumerate("NS")
        ],
    )


def test_top_distributors_warns_on_int64_overflow(check, caplog):
    sales = [("a", 5), ("Z", 5), ("c", 2**62), ("c", 2**62), ("d", 4)]
    with caplog.at_level(logging.WARNING, "feedsieve"):
        check(
            posted.top_distributors_by_location,
            "warehouse_loc string, rank_no int, cust_name string, invoice_count long, "
            "total_qty long, total_amount double",
            [
                ("N", 1, "c", 2, None, 5.0),
                ("N", 2, "Z", 1, 5, 2.5),
                ("N", 3, "a", 1, 5, 2.5),
            ],
            posted_invoices=[
                make_posted_row(n, 1, name, "N", q) for n, (name, q) in enumerate(sales)
            ],
        )
    assert "exceeds 64 bits in 1 rows" in caplog.text and str(2**63) in caplog.text


def test_suspected_double_billing(check):
    day_by_invoice = {2: 1, 1: 4, 3: 4, 4: 8}
    different_qty_row = make_posted_row(5, qty=9)
    check(
        posted.suspected_double_billing,
        "invoice_no long, previous_invoice_no long, partner_code long, price_amt double, "
        "days_apart int",
        [(1, 2, 1, 2.5, 3), (3, 1, 1, 2.5, 0)],
        posted_invoices=[
            make_posted_row(n, d, str(n)) for n, d in day_by_invoice.items()
        ]
        + [different_qty_row],
    )


def test_column_profile(check):
    quantities = ["7", "07", "", "many", None]
    staged = [row(i, qty=qty, cust_name=None) for i, qty in enumerate(quantities)]
    constant_field_lengths = {
        "invoice_dt": 10,
        "warehouse_loc": 5,
        "price_amt": 4,
        "partner_code": 1,
    }
    check(
        profiles.column_profile,
        "feed_no int, field_name string, row_count long, null_count long, empty_count long, "
        "malformed_count long, distinct_count long, max_length int",
        [
            *[
                (1, "invoice_no", 5, 0, 0, 0, 5, 1),
                (1, "cust_name", 5, 5, 0, 0, 0, None),
            ],
            (1, "qty", 5, 1, 1, 1, 3, 4),
            *[
                (1, field, 5, 0, 0, 0, 1, length)
                for field, length in constant_field_lengths.items()
            ],
        ],
        staged_invoices=staged,
    )


def test_robust_outliers(check):
    quantities = [3, 4, *[10] * 8, *[12] * 8, 18, 19]
    undersized_group = [
        row(100 + i, qty=str(q), partner_code="2") for i, q in enumerate(quantities[1:])
    ]
    check(
        ranges.robust_outliers,
        "row_id long, field_name string, partner_code long, field_value double, "
        "q1 double, q3 double",
        [(0, "qty", 1, 3.0, 10.0, 12.0), (19, "qty", 1, 19.0, 10.0, 12.0)],
        staged_invoices=[row(i, qty=str(qty)) for i, qty in enumerate(quantities)]
        + undersized_group,
    )


def test_price_drift(check):
    baseline_rows = [
        make_posted_row(n, price=1.0 + n % 2, code=1 + n // 30) for n in range(59)
    ]
    check(
        ranges.price_drift,
        "partner_code long, old_count long, new_count long, ks_distance double",
        [(1, 30, 40, 0.25)],
        posted_invoices=baseline_rows,
        staged_invoices=[
            row(n, price_amt="2" if n % 4 else "1", partner_code=str(1 + n // 40))
            for n in range(80)
        ],
    )


def test_normalize_headers(check):
    header = ["a", "a", " a", "b c", ""]
    expected_names = ["a", "a.1", "a", "b_c", "Unnamed:_4"]
    check(
        raw_feeds.normalize_headers,
        "feed_no int, cell_no int, column_name string, kept boolean, row_count long, "
        "delivery_count long",
        [
            (1, cell_no, name, cell_no != 2, 2, 1)
            for cell_no, name in enumerate(expected_names)
        ],
        raw_feed_rows=[(1, 1, 1, header, []), (2, 1, 1, header, []), (3, 2, 1, [], [])],
    )


def test_clean_cells(check):
    check(
        raw_feeds.clean_cells,
        "row_id long, cells array<string>, null_cells int, stripped_cells int",
        [(1, [None, None, "NA", "na", "", "a b", None], 3, 3), (2, ["x"], 0, 0)],
        raw_feed_rows=[
            (1, 1, 1, list("abcdefg"), ["NA", "", " NA ", "na", " ", "\ta b "]),
            (2, 1, 1, ["a"], ["x", "beyond"]),
        ],
    )


def test_length_violations(check):
    cells = {"invoice_no": " " + "1" * 100, "cust_name": "n" * 500}
    cells |= {"qty": "📦" * 101, "x": "x" * 501}
    check(
        raw_feeds.length_violations,
        "row_id long, cell_no int, column_name string, cell_length int, max_length int",
        [(1, 4, "qty", 101, 100), (1, 7, "x", 501, 500)],
        raw_feed_rows=[make_raw_row(1, **cells), (2, 1, 99, ["qty"], ["1" * 101])],
    )


def test_schema_drift(check):
    header = [" BRAND", "Units", *[field for field in FIELDS if field != "qty"]]
    check(
        raw_feeds.schema_drift,
        "delivery_id long, feed_no int, drift string, column_name string, blocks_staging boolean, "
        "row_count long",
        [
            (5, 1, "added", "units", False, 2),
            (5, 1, "missing", "qty", True, 2),
            (5, 1, "missing", "transport_mode", False, 2),
        ],
        raw_feed_rows=[
            (1, 5, 1, header, []),
            (2, 5, 1, header, []),
            (3, 6, 99, header, []),
        ],
    )


def test_brand_transport_mix(check):
    records = [
        make_raw_row(1, brand="zen ", transport_mode="Air"),
        make_raw_row(2, brand="Zen", qty="x"),
    ]
    records += [
        make_raw_row(3, brand="ZEN", transport_mode="air"),
        (4, 1, 5, ["brand"], ["Zen"]),
    ]
    check(
        raw_feeds.brand_transport_mix,
        "brand string, transport string, row_count long, total_qty long, brand_share double",
        [("ZEN", "AIR", 2, 20, 2 / 3), ("ZEN", "UNKNOWN", 1, 0, 1 / 3)],
        raw_feed_rows=records,
    )


def test_mode_summary(check):
    check(
        rejects.mode_summary,
        "mode string, row_count long, partner_count long, handling string",
        [
            ("EMAIL", 4, 1, "mail"),
            ("", 1, 1, "unknown_mode"),
            ("UNKNOWN", 2, 1, "unknown_mode"),
        ],
        partner_master=[(1, "A", "Email"), (1, "A", "EMAIL "), (0, "B", " ")],
        rejected_invoices=[
            make_rejected_row(partner_code=code) for code in ("1", "01", "", "9", "x")
        ],
    )


def test_undeliverable_preview(check):
    fields = (*VALID_VALUES[:-1], "3", "error: null price")
    check(
        rejects.undeliverable_preview,
        f"mode string, preview_no int, mode_rows long, {STRING_FIELDS_DDL}, error_message string",
        [("API", preview_no, 6, *fields) for preview_no in range(1, 6)],
        rejected_invoices=[make_rejected_row(partner_code=code) for code in "12333333"],
    )


def test_report_column_widths(check):
    column_names = [*FIELDS, "error_message", "mode of communication"]
    check(
        rejects.report_column_widths,
        "column_no int, column_name string, width int",
        list(zip(range(1, 10), column_names, [12, 12, 11, 15, 6, 11, 14, 19, 23])),
        rejected_invoices=[
            make_rejected_row(qty="1\n 📦"),
            make_rejected_row(qty="x" * 50, partner_code="2"),
        ],
    )


def test_reject_resolution(check):
    rejected = [
        make_rejected_row(invoice_no=number)
        for number in ("1", "01", "2", "3", "4", "x")
    ]
    rejected.append(make_rejected_row(invoice_no="1", rejected_at=LANDED_AT + DAY))
    staged = [
        row(1, landed_at=LANDED_AT + DAY),
        row(5, invoice_no="1", landed_at=LANDED_AT + 2 * DAY),
    ]
    staged += [row(2, qty="many", landed_at=LANDED_AT + SECOND), row(3)]
    check(
        rejects.reject_resolution,
        "invoice_no long, times_rejected long, first_rejected_at timestamp_ntz, status string, "
        "fixed_at timestamp_ntz, age_days int",
        [
            (1, 2, LANDED_AT, "fixed", LANDED_AT + 2 * DAY, 2),
            (2, 1, LANDED_AT, "resent_invalid", None, 184),
            (3, 1, LANDED_AT, "open", None, 184),
        ],
        rejected_invoices=rejected,
        staged_invoices=staged,
        posted_invoices=[make_posted_row(4)],
    )


def test_partner_scorecard(check):
    staged = [
        row(1),
        row(2, invoice_no="01"),
        row(3, partner_code="2"),
        row(4, partner_code="9"),
    ]
    check(
        trends.partner_scorecard,
        "partner_code long, landing_month date, distributor_name string, row_count long, "
        "invoice_count long, invalid_rows long, invalid_share double, fault_rank int",
        [
            (1, JULY_FIRST, "Acme", 2, 1, 0, 0.0, 3),
            (2, JULY_FIRST, "Bolt", 1, 1, 1, 1.0, 1),
            (9, JULY_FIRST, None, 1, 1, 1, 1.0, 1),
        ],
        staged_invoices=[*staged, row(5, partner_code="")],
    )


def test_error_rate_spikes(check):
    invalid_counts_by_day = {0: 1, 14: 3, 15: 6, 30: 10}
    baselines = [None, 0.1, 0.3, None]
    check(
        trends.error_rate_spikes,
        "feed_no int, landing_date date, row_count long, invalid_rows long, baseline_share double, "
        "is_spike boolean",
        [
            (1, JULY_FIRST + days * DAY, 10, invalid_count, baseline, days == 15)
            for (days, invalid_count), baseline in zip(
                invalid_counts_by_day.items(), baselines
            )
        ],
        staged_invoices=[
            row(
                10 * days + n,
                landed_at=LANDED_AT + days * DAY,
                qty="x" if n < invalid_count else "1",
            )
            for days, invalid_count in invalid_counts_by_day.items()
            for n in range(10)
        ],
    )


def test_repair_numeric_text(check):
    quantities = {"12.0": "12", "12.5": None, "1,000 pcs": "1000", "3,00": "3"}
    prices = {"$1,234.50": "1234.50", "€ 2,5": "2.5", "1,2345": None, "$$1": None}
    check(
        values.repair_numeric_text,
        "row_id long, field_name string, original_text string, repaired_text string",
        [(i, "qty", *pair) for i, pair in enumerate(quantities.items())]
        + [(i, "price_amt", *pair) for i, pair in enumerate(prices.items())],
        staged_invoices=[
            row(i, qty=qty, price_amt=price)
            for i, (qty, price) in enumerate(zip(quantities, prices))
        ],
    )


def test_repair_day_first_dates(check):
    partner_dates = [("1", "17-05-2024")] * 3 + [
        ("1", "05-17-2024"),
        ("1", "05-05-2024"),
    ]
    partner_dates += [("2", "03-04-2024"), ("3", "12-31-2024"), ("1", "2024-05-17")]
    check(
        values.repair_day_first_dates,
        "row_id long, date_order string, repaired_date date, effect string",
        [
            *[(i, "dmy", date(2024, 5, 17), "recovered") for i in range(3)],
            *[(3, "dmy", None, "unreadable"), (4, "dmy", date(2024, 5, 5), "same")],
            *[
                (5, "dmy", date(2024, 4, 3), "swapped"),
                (6, "mdy", date(2024, 12, 31), "same"),
            ],
        ],
        staged_invoices=[
            row(i, partner_code=code, invoice_dt=dt)
            for i, (code, dt) in enumerate(partner_dates)
        ],
    )


def test_consolidate_invoice_versions(check):
    staged = [
        row(1, price_amt="?"),
        row(2, invoice_no="01", qty="", price_amt="", cust_name="X"),
    ]
    check(
        versions.consolidate_invoice_versions,
        f"{SCHEMAS['posted_invoices']}, version_count long, donor_rows int",
        [
            (1, datetime(2024, 6, 30), "X", "North", 10, None, 1, 2, 2),
            (1, datetime(2024, 6, 30), "Acme", "North", 10, 25.5, 2, 1, 1),
        ],
        staged_invoices=[*staged, row(3, invoice_no="1", partner_code="2")],
    )


def test_suggest_column_renames(check):
    header = ["Units", "note", *[field for field in FIELDS if field != "qty"]]
    check(
        columns.suggest_column_renames,
        "feed_no int, field_name string, column_name string, row_count long, fit_share double",
        [(1, "qty", "units", 2, 1.0), (1, "qty", "note", 2, 0.5)],
        raw_feed_rows=[
            (1, 1, 1, header, [" 5", "late"]),
            (2, 1, 1, header, ["6", "7"]),
            make_raw_row(3, x="1"),
        ],
    )


def test_fill_blanks_from_masters(check):
    check(
        blanks.fill_blanks_from_masters,
        "row_id long, field_name string, filled_text string",
        [(1, "cust_name", "Acme"), (2, "partner_code", "1")],
        location_master=[(1, "North"), (1, "South")],
        staged_invoices=[
            row(1, cust_name="", warehouse_loc=None),
            row(2, partner_code=None),
        ],
    )


def test_query_tables_by_name(check):
    totals = {
        "stg_customer": [(4, 3, 2**63 + 9)] * 3,
        "final_customer": [(2, 2, 12), (3, 3, 2**63 + 16), (2, 2, 2**63 + 9)],
        "error_table": [(0, 0, 0), (0, 0, 0), (2, 1, 0)],
    }
    staged = [
        row(1),
        row(2, qty=str(2**63 - 1)),
        row(3, qty=""),
        row(4, invoice_no="", qty="x"),
    ]
    check(
        named_tables.query_tables_by_name,
        "state_no int, table_name string, row_count long, invoice_count long, "
        "total_qty decimal(38, 0)",
        [
            (state_no, table_name, row_count, invoice_count, Decimal(qty))
            for table_name, states in totals.items()
            for state_no, (row_count, invoice_count, qty) in enumerate(states, start=1)
        ],
        staged_invoices=staged,
        posted_invoices=[make_posted_row(1, qty=5), make_posted_row(9, qty=7)],
    )


def test_stream_correction_match(check):
    one_week_later = LANDED_AT + 7 * DAY
    staged = [row(1, qty="x"), row(2, qty="x"), row(3, invoice_no="1")]
    staged += [row(i, invoice_no="1", landed_at=one_week_later) for i in (5, 4)]
    check(
        corrections.stream_correction_match,
        "row_id long, invoice_no long, partner_code long, correction_row_id long, "
        "wait_seconds long",
        [(1, 1, 1, 4, 604_800), (2, 2, 1, None, None)],
        staged_invoices=[
            *staged,
            row(6, invoice_no="2", landed_at=one_week_later + SECOND),
        ],
    )


def test_stream_validate_split(check):
    check(
        invoices.stream_validate_split,
        "row_id long, outcome string, error_message string",
        [
            (1, "accepted", ""),
            (2, "accepted", ""),
            (3, "rejected", "error: null price"),
        ],
        staged_invoices=[
            row(1),
            row(2, invoice_no="1"),
            row(3, price_amt="", qty="999"),
        ],
    )


def test_stream_drop_resends(check):
    invoice_numbers = ["7", "007", None, ""]
    check(
        invoices.stream_drop_resends,
        STRING_FIELDS_DDL,
        [(number, *VALID_VALUES[1:]) for number in invoice_numbers],
        staged_invoices=[
            row(i, invoice_no=number, feed_no=i)
            for i, number in enumerate(invoice_numbers * 2)
        ],
    )


def test_stream_error_rates(check):
    metrics_by_offset = {
        -4: (1, 1, 1.0),
        -3: (2, 1, 0.5),
        -2: (2, 1, 0.5),
        -1: (2, 1, 0.5),
        0: (1, 0, 0.0),
    }
    check(
        monitoring.stream_error_rates,
        "feed_no int, window_start timestamp_ntz, row_count long, invalid_rows long, "
        "invalid_share double",
        [
            (1, LANDED_AT + offset * DAY / 4, *metrics)
            for offset, metrics in metrics_by_offset.items()
        ],
        staged_invoices=[row(1), row(2, landed_at=LANDED_AT - SECOND, qty="x")],
    )


def test_stream_error_outbox(check):
    midnight_row = make_rejected_row(rejected_at=datetime(2024, 7, 2))
    check(
        outbox.stream_error_outbox,
        "mode string, report_date date, row_count long",
        [
            ("EMAIL", JULY_FIRST, 2),
            ("EMAIL", JULY_FIRST + DAY, 2),
            ("", JULY_FIRST, 1),
            ("UNKNOWN", JULY_FIRST, 1),
        ],
        partner_master=[(1, "A", "Email"), (1, "A", "Email"), (2, "B", " ")],
        rejected_invoices=[
            midnight_row,
            *[make_rejected_row(partner_code=code) for code in "129"],
        ],
    )
