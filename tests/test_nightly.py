from __future__ import annotations

from pathlib import Path

import pytest

from feedsieve.operators.sql import TEXT_FIELDS, VALIDATED_CTE
from feedsieve.plans import nightly
from feedsieve.schema import FEED_LAYOUTS, FIELDS, TYPED_FIELDS
from tests.support import plain
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import LANDED_AT, read_rows, write_tables


def reference_staged_records(data_dir: str) -> dict[tuple[str, int], dict]:
    """Return the seven fields of each stageable record, keyed by (table name, record number)."""
    layouts = {layout.feed_no: layout for layout in FEED_LAYOUTS}
    loads_by_table = plain.group_loads_by_table(
        plain.mailed(data_dir) + plain.dropped(data_dir)
    )
    staged_records = {}
    for table_name, (*_, file) in sorted(loads_by_table.items()):
        header = [name.lower() for name in file.column_names]
        required = (
            [name.lower() for name in layouts[file.feed_no].columns]
            if file.feed_no
            else None
        )
        for record_no, cells in enumerate(
            file.records if required and {*required} <= {*header} else [], 1
        ):
            fields = {
                field: cells[header.index(name)]
                for field, name in zip(FIELDS, required)
            }
            if all(len(fields[field] or "") <= 100 for field in TYPED_FIELDS):
                staged_records[table_name, record_no] = fields
    return staged_records


def compute_expected_outcomes(data_dir: str, tmp_dir: Path) -> list[tuple]:
    """Compute expected results by parsing files in Python and validating staged rows in DuckDB."""
    staged_records = reference_staged_records(data_dir)
    staging_dir = write_tables(
        tmp_dir,
        staged_invoices=[
            (i, 1, LANDED_AT, *row.values())
            for i, row in enumerate(staged_records.values())
        ],
        partner_master=plain.get_accepted_versions(data_dir, "partner_data.xlsx")[
            -1
        ].rows,
        location_master=plain.get_accepted_versions(data_dir, "location.csv")[-1].rows,
    )
    _, deduplicated_rows = run_sql(
        f"""WITH {VALIDATED_CTE}
        SELECT row_id, if(is_valid, 'final', 'error'), {TEXT_FIELDS},
            if(is_valid, NULL, error_message)
        FROM validated WHERE survives""",
        staging_dir,
    )
    record_keys = list(staged_records)
    return [(*record_keys[row_id], *values) for row_id, *values in deduplicated_rows]


def test_full_run(spark, sample_dir, tmp_path):
    assert_same_rows(
        nightly.full_run(spark, sample_dir),
        compute_expected_outcomes(sample_dir, tmp_path),
    )


def test_failed_stage_aborts_run_and_rerun_completes(
    spark, awkward_dir, tmp_path, warehouse, monkeypatch
):
    def raise_storage_error(*args, **kwargs):
        raise OSError("storage is down")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(nightly, "load_invoices", raise_storage_error)
        nightly.full_run(spark, awkward_dir, warehouse.root)
    assert (
        warehouse.table("staging").exists() and not warehouse.report("outbox").exists()
    )

    expected = compute_expected_outcomes(awkward_dir, tmp_path / "staged")
    assert_same_rows(nightly.full_run(spark, awkward_dir, warehouse.root), expected)
    assert warehouse.table("staging").read().count() == len(
        reference_staged_records(awkward_dir)
    )
    assert warehouse.report("outbox").exists() and warehouse.report("outgoing").exists()


def test_no_feed_is_loaded_without_both_master_tables(
    spark, awkward_dir, tmp_path, warehouse
):
    master_files = read_rows(awkward_dir, "master_files")
    non_location_files = [
        file for file in master_files if file["file_name"] != "location.csv"
    ]
    sftp_files = read_rows(awkward_dir, "sftp_files")
    data_dir = write_tables(
        tmp_path / "input", master_files=non_location_files, sftp_files=sftp_files
    )

    result_df = nightly.full_run(spark, data_dir, warehouse.root)

    assert result_df.columns == [
        "table_name",
        "record_no",
        "outcome",
        *FIELDS,
        "error_message",
    ]
    assert result_df.isEmpty() and not warehouse.table("raw").exists()
