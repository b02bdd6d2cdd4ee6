"""Tests for atomic table writes and for scratch tables in the shared directory."""

from __future__ import annotations

import itertools
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from feedsieve.paths import HadoopPath
from feedsieve.session import (
    create_literal_df,
    materialize,
    run_concurrently,
    scratch_scope,
)
from feedsieve.sinks import tables
from tests.support.compare import assert_same_rows


@pytest.fixture
def frame(spark):
    return lambda *rows: create_literal_df(spark, rows, "key string, value int")


def test_replace_together_is_atomic_on_write_failure(warehouse, frame):
    warehouse.replace_together({"one": frame(("a", 1)), "two": frame(("b", 2))})
    failing_df = (
        warehouse.table("two")
        .read()
        .withColumn("value", F.raise_error("lost").cast("int"))
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace_together({"one": frame(("c", 3)), "two": failing_df})
    assert_same_rows(warehouse.table("one").read(), [("a", 1)])
    assert_same_rows(warehouse.table("two").read(), [("b", 2)])
    assert_same_rows(warehouse.table("two").replace(frame(("d", 4))), [("d", 4)])


@pytest.mark.parametrize("files_written", [0, 1, 2])
def test_replace_together_is_atomic_on_commit_failure(
    warehouse, frame, monkeypatch, files_written
):
    def replace_both(value: int) -> None:
        warehouse.replace_together(
            {name: frame((name, value)) for name in ("one", "two")}
        )

    def read_values() -> list[int]:
        return [warehouse.table(name).read().first().value for name in ("one", "two")]

    def write_or_fail(path: HadoopPath, text: str) -> None:
        if next(call_counter) == files_written:
            raise OSError("the machine is gone")
        write_text(path, text)

    replace_both(1)
    call_counter = itertools.count()
    write_text = HadoopPath.write_text
    monkeypatch.setattr(HadoopPath, "write_text", write_or_fail)
    with pytest.raises(OSError):
        replace_both(2)
    assert read_values() == [1, 1]
    replace_both(3)
    assert read_values() == [3, 3]


def test_repeated_appends_stay_within_max_live_versions(warehouse, frame):
    table = warehouse.table("t")
    for batch_id in range(50):
        table.append(frame(("a", batch_id)), batch_id)
        assert len(table.last_commit()["live"]) <= tables.MAX_LIVE_VERSIONS
    assert_same_rows(table.read(), [("a", batch_id) for batch_id in range(50)])


def test_compacted_deltas_override_large_base_version(
    spark, warehouse, frame, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LIVE_VERSIONS", 2)
    table = warehouse.table("t")
    table.merge(
        spark.range(20_000).selectExpr("string(id) AS key", "0 AS value"), ["key"]
    )
    table.merge(frame(("1", 1), ("2", 1)), ["key"], removed=frame(("3", 0), ("4", 0)))
    table.merge(frame(("1", 2), ("3", 2)), ["key"], removed=frame(("2", 0)))
    assert table.last_commit()["live"] == [1, 4]
    assert_same_rows(
        table.read().filter("int(key) < 5"), [("0", 0), ("1", 2), ("3", 2)]
    )


def test_sql_view_reflects_every_write_and_works_in_new_session(
    spark, warehouse, frame
):
    warehouse.table("t").show_as("named")
    table = tables.Warehouse(spark, warehouse.root).table("t")
    table.replace(frame(("a", 1), ("b", 2)))
    table.merge(frame(("a", 3)), ["key"])
    assert_same_rows(spark.sql("SELECT * FROM named"), [("a", 3), ("b", 2)])
    warehouse.replace_together({"t": frame(("c", 4))})
    new_session = spark.newSession()
    tables.Warehouse(new_session, warehouse.root).table("t").show_as("named")
    for session in spark, new_session:
        assert_same_rows(session.sql("SELECT * FROM named"), [("c", 4)])


def test_merge_upserts_and_deletes_all_rows_for_a_key(spark, warehouse, frame):
    table = warehouse.table("t")
    table.merge(frame(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)), ["key"])
    table.merge(frame(("a", 6), (None, 7)), ["key"], removed=frame(("b", 0)))
    table.merge(frame(("a", 8), ("a", 8)), ["key"])
    expected = [("a", 8), ("a", 8), ("c", 4), (None, 7)]
    assert_same_rows(table.read(), expected)
    with pytest.raises(ValueError, match="another key"):
        table.merge(frame(), ["value"])

    table.compact()
    assert_same_rows(spark.read.parquet(table.current_path()), expected)


def test_batch_replay_is_idempotent_even_after_compaction(warehouse, frame):
    table = warehouse.table("t")
    for batch_id in 0, 1, 1:
        table.append(frame(("a", batch_id)), batch_id, partition_by=["key"])
    table.compact()
    table.append(frame(("a", 1)), 1, partition_by=["key"])
    assert_same_rows(table.read(), [("a", 0), ("a", 1)])


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("t").read()


def test_scope_removes_only_its_own_scratch_tables(spark, frame):
    def create_scratch_file() -> Path:
        return Path(urlparse(materialize(frame(("a", 1)), "test").inputFiles()[0]).path)

    outer_file = create_scratch_file()
    with scratch_scope():
        scoped_files = [
            create_scratch_file(),
            *run_concurrently(spark, create_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert outer_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_file.exists() and not any(file.exists() for file in scoped_files)


def test_non_scratch_directory_is_not_removed(spark, tmp_path):
    HadoopPath(spark, str(tmp_path)).remove_early()
    assert tmp_path.exists()
