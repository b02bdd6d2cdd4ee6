"""Tests for the impact of row repairs and master data updates on validation results."""

from __future__ import annotations

from collections import Counter

from feedsieve.operators.sql import CHECKED_CTE
from feedsieve.quality.master_changes import master_change_impact
from feedsieve.repair.rows import recoverable_rows
from feedsieve.schema import FIELDS
from tests.support import plain
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import (
    LANDED_AT,
    SMALL_MASTER_TABLES,
    read_rows,
    staged_row,
    write_tables,
)


def verdicts(data_dir: str) -> list[tuple]:
    _, rows = run_sql(
        f"""WITH {CHECKED_CTE}
        SELECT is_valid, name_listed, place_listed, partner_code_c, cust_name, warehouse_loc
        FROM checked ORDER BY row_id""",
        data_dir,
    )
    return rows


def test_master_change_impact_matches_validation_diff(spark, data_dir, tmp_path):
    latest_masters_dir = write_tables(
        tmp_path,
        staged_invoices=read_rows(data_dir, "staged_invoices"),
        partner_master=plain.get_accepted_versions(data_dir, "partner_data.xlsx")[
            -1
        ].rows,
        location_master=plain.get_accepted_versions(data_dir, "location.csv")[-1].rows,
    )
    changes = Counter()
    for before, after in zip(verdicts(data_dir), verdicts(latest_masters_dir)):
        if before[0] != after[0]:
            causes = {
                (True, False): "name",
                (False, True): "place",
                (True, True): "both",
            }
            cause = causes[before[1] != after[1], before[2] != after[2]]
            changes[(*after[3:], "released" if after[0] else "rejected", cause)] += 1
    assert changes
    assert_same_rows(
        master_change_impact(spark, data_dir), [(*k, n) for k, n in changes.items()]
    )


def test_master_without_accepted_version_is_unchanged(spark, tmp_path):
    bolt_row = staged_row(2, cust_name="Bolt", warehouse_loc="South", partner_code="2")
    master_files = [(1, LANDED_AT, "location.csv", b"code,place\r\n1,North\r\n")]
    tables = {
        "staged_invoices": [staged_row(1), bolt_row],
        "master_files": master_files,
    }
    impact_df = master_change_impact(
        spark, write_tables(tmp_path, **tables, **SMALL_MASTER_TABLES)
    )
    assert_same_rows(impact_df, [(2, "Bolt", "South", "rejected", "place", 1)])


def test_recovers_only_rows_that_are_valid_after_repair(spark, tmp_path):
    repairable_cases = {
        1: ({"invoice_dt": "17-05-2024"}, {"invoice_dt": "2024-05-17"}),
        2: ({"cust_name": "ACMEE", "qty": "12.0"}, {"cust_name": "Acme", "qty": "12"}),
        3: (
            {"invoice_dt": "03-04-2024", "price_amt": "$1,234.50"},
            {"price_amt": "1234.50"},
        ),
        4: ({"warehouse_loc": "norht"}, {"warehouse_loc": "North"}),
        5: ({"cust_name": None}, {"cust_name": "Acme"}),
        6: ({"partner_code": ""}, {"partner_code": "1"}),
    }
    excluded_cases = [
        {},
        {"qty": "12.5"},
        {"cust_name": "Bork"},
        {"qty": "1 pcs", "warehouse_loc": "Mars"},
    ]
    rows = [
        staged_row(row_id, **overrides)
        for row_id, (overrides, _) in repairable_cases.items()
    ]
    rows += [
        staged_row(row_id, **overrides)
        for row_id, overrides in enumerate(excluded_cases, start=10)
    ]
    partners = [*SMALL_MASTER_TABLES["partner_master"], (4, "York", "")]
    masters = SMALL_MASTER_TABLES | {"partner_master": partners}
    expected = [
        (
            row_id,
            *map(staged_row(row_id, **overrides | repairs).get, FIELDS),
            list(repairs),
        )
        for row_id, (overrides, repairs) in repairable_cases.items()
    ]
    data_dir = write_tables(tmp_path, staged_invoices=rows, **masters)
    assert_same_rows(recoverable_rows(spark, data_dir), expected)


def test_recovered_rows_are_valid_and_differ_only_in_repaired_fields(
    spark, data_dir, tmp_path
):
    staged_by_id = {
        row["row_id"]: row for row in read_rows(data_dir, "staged_invoices")
    }
    recovered_rows = [
        row.asDict() for row in recoverable_rows(spark, data_dir).collect()
    ]
    for row in recovered_rows:
        changed_fields = [
            field
            for field in FIELDS
            if row[field] != staged_by_id[row["row_id"]][field]
        ]
        assert row["repaired_fields"] == changed_fields != []
    masters = {name: read_rows(data_dir, name) for name in SMALL_MASTER_TABLES}
    validation_results = verdicts(
        write_tables(tmp_path, staged_invoices=recovered_rows, **masters)
    )
    assert {is_valid for is_valid, *_ in validation_results} == {True}
