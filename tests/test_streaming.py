"""Tests for streaming queries with out-of-order input and mid-batch failures."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from feedsieve.schema import CLOSING_TIME
from feedsieve.sinks.tables import StoredTable
from feedsieve.sources.tables import stream_staged
from feedsieve.streaming import corrections, files, invoices, monitoring, outbox, sql
from tests.support import plain
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.tables import (
    LANDED_AT,
    SMALL_MASTER_TABLES,
    staged_row,
    write_part,
    write_tables,
)


@pytest.fixture
def run_in_pieces(spark, tmp_path, warehouse, monkeypatch):
    """Stream a table in three shuffled chunks, failing the second run after its first commit."""
    merge = StoredTable.merge

    def merge_and_fail(*args, **kwargs):
        merge(*args, **kwargs)
        raise OSError("the machine is gone")

    def run(query, table: str):
        tables = generate_edge_case_tables()
        rows = random.Random(3).sample(tables[table], len(tables[table]))
        data_dir = write_tables(tmp_path / "input", **tables | {table: rows[0::3]})
        query(spark, data_dir, warehouse.root)

        write_part(data_dir, table, rows[1::3])
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(StoredTable, "merge", merge_and_fail)
            query(spark, data_dir, warehouse.root)

        write_part(data_dir, table, rows[2::3])
        return query(spark, data_dir, warehouse.root), data_dir

    return run


STREAMING_JOBS = {
    invoices.stream_validate_split: ("staged_invoices", sql.STREAM_VALIDATE_SPLIT),
    invoices.stream_latest_invoice: ("staged_invoices", sql.STREAM_LATEST_INVOICE),
    invoices.stream_drop_resends: ("staged_invoices", sql.STREAM_DROP_RESENDS),
    monitoring.stream_error_rates: ("staged_invoices", sql.STREAM_ERROR_RATES),
    monitoring.stream_delivery_sessions: (
        "staged_invoices",
        sql.STREAM_DELIVERY_SESSIONS,
    ),
    corrections.stream_correction_match: (
        "staged_invoices",
        sql.STREAM_CORRECTION_MATCH,
    ),
    outbox.stream_error_outbox: ("rejected_invoices", sql.STREAM_ERROR_OUTBOX),
}


@pytest.mark.parametrize("query", STREAMING_JOBS)
def test_result_is_independent_of_order_batching_and_restarts(run_in_pieces, query):
    table, reference_sql = STREAMING_JOBS[query]
    result_df, data_dir = run_in_pieces(query, table)
    assert_matches_sql(result_df, reference_sql, data_dir)


def test_ingest_keeps_highest_file_id_regardless_of_arrival_order(
    run_in_pieces, warehouse
):
    result_df, data_dir = run_in_pieces(files.stream_file_ingest, "sftp_files")
    sftp_files = plain.dropped(data_dir)
    expected = [
        (
            name,
            loads[-1].source_id,
            len(loads),
            loads[-1].column_names,
            loads[-1].record_count,
        )
        for name, loads in plain.group_loads_by_table(sftp_files).items()
    ]
    assert_same_rows(result_df, expected)
    assert_same_rows(
        warehouse.table("quarantined_files").read().select("source_id"),
        [
            (file.source_id,)
            for file in sftp_files
            if file.status in ("unreadable", "too_long")
        ],
    )


def test_ingests_files_from_watched_directory(tmp_path, warehouse):
    landing_dir = tmp_path / "drop"
    (landing_dir / "old").mkdir(parents=True)
    batches = [
        {"a.csv": b"x\n1\n2", "b.csv": b"x\n3", "old/c.csv": b"x\n4"},
        {},
        {"a.v2.csv": b"x\n5", "b.txt": b"x\n6,7", "d.csv": b"x\n8"},
        {"d.csv": b"x\n90"},
    ]
    for batch in batches:
        for name, content in batch.items():
            (landing_dir / name).write_bytes(content)
        files.start_file_ingest(
            str(landing_dir), warehouse, CLOSING_TIME
        ).awaitTermination()

    raw_df = warehouse.table("raw").read().select("table_name", "cells")
    assert_same_rows(raw_df, [("raw_a", ["5"]), ("raw_b", ["3"]), ("raw_d", ["90"])])
    assert warehouse.table("intake_audit").read().count() == 6


def test_micro_batch_prunes_history_to_nearby_date_partitions(
    spark, tmp_path, warehouse
):
    rows = [
        staged_row(day, landed_at=LANDED_AT + timedelta(days=day)) for day in (0, 30)
    ]
    data_dir = write_tables(
        tmp_path / "input", staged_invoices=rows, **SMALL_MASTER_TABLES
    )
    corrections.stream_correction_match(spark, data_dir, warehouse.root)
    [old_partition_file] = Path(warehouse.root).glob(
        "tables/*/*/landing_date=2024-07-01/part-*"
    )
    old_partition_file.write_bytes(b"deliberately corrupted, so that reading it fails")

    invalid_row = staged_row(
        1, invoice_no="30", qty="many", landed_at=LANDED_AT + timedelta(days=29)
    )
    write_part(data_dir, "staged_invoices", [invalid_row])
    matches_df = corrections.stream_correction_match(spark, data_dir, warehouse.root)
    assert_same_rows(matches_df, [(1, 30, 1, 30, 86_400)])


def test_invoice_moves_between_final_and_error_tables(spark, tmp_path, warehouse):
    data_dir = write_tables(tmp_path / "input", **SMALL_MASTER_TABLES)
    versions = [
        (staged_row(1, invoice_no="7"), (1, "7", "final", 1)),
        (staged_row(2, invoice_no="007", qty="many"), (2, "7", "error", 2)),
        (staged_row(3, invoice_no="7", invoice_dt="2020-01-01"), (2, "7", "error", 3)),
        (staged_row(4, invoice_no="+7"), (4, "7", "final", 4)),
    ]
    for row, expected in versions:
        write_part(data_dir, "staged_invoices", [row])
        latest_df = invoices.stream_latest_invoice(spark, data_dir, warehouse.root)
        assert_same_rows(latest_df, [expected])


def test_late_row_merges_two_sessions(spark, tmp_path, warehouse):
    half_hour = timedelta(minutes=30)
    rows = [
        staged_row(step, landed_at=LANDED_AT + step * half_hour) for step in (0, 2, 1)
    ]
    data_dir = write_tables(
        tmp_path / "input", staged_invoices=rows[:2], **SMALL_MASTER_TABLES
    )
    assert (
        monitoring.stream_delivery_sessions(spark, data_dir, warehouse.root).count()
        == 2
    )

    write_part(data_dir, "staged_invoices", rows[2:])
    sessions_df = monitoring.stream_delivery_sessions(spark, data_dir, warehouse.root)
    assert_same_rows(sessions_df, [(1, LANDED_AT, LANDED_AT + 2 * half_hour, 3, 0)])


def test_running_stream_processes_new_rows_and_preserves_spark_conf(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(tmp_path / "input", staged_invoices=[staged_row(1)])
    original_conf = spark.conf.getAll
    stream = invoices.start_deduplication(
        stream_staged(spark, data_dir), warehouse, "1 second"
    )
    try:
        stream.processAllAvailable()
        write_part(data_dir, "staged_invoices", [staged_row(1), staged_row(2)])
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert warehouse.table(invoices.DISTINCT_TABLE).read().count() == 2
    assert spark.conf.getAll == original_conf
