"""Tests for physical plans and for skew handling when one key holds a third of the rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from feedsieve.operators import skew
from feedsieve.operators.routing import route_errors
from feedsieve.operators.staging import stage_raw_rows
from feedsieve.operators.validation import LoadOptions, validate_deduplicated
from feedsieve.quality import duplicates
from feedsieve.quality.findings import batch_averages
from feedsieve.session import materialize
from feedsieve.sources.tables import read_masters, read_staged, read_table
from tests.support.compare import assert_same_rows
from tests.support.tables import SMALL_MASTER_TABLES, settings, staged_row, write_tables

NUM_ROWS = 30_000


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the rows have key 0, with auto broadcast disabled."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        skew.HOT_KEY_ROWS_SETTING: 1000,
    }
    with settings(spark, spark_conf):
        yield spark.range(NUM_ROWS, numPartitions=8).selectExpr(
            "id", "if(id % 3 = 0, 0, id % 500) key"
        )


def get_max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(F.spark_partition_id()).count().select(F.max("count")).first()[0]


def test_load_shuffles_once_after_partial_window_group_limit(
    spark, sample_dir, plan_of
):
    staged_df = read_staged(spark, sample_dir)
    masters = read_masters(spark, sample_dir)
    plan = plan_of(validate_deduplicated(staged_df, masters, LoadOptions()))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
    assert [key for key in shuffle_keys if not key.startswith("_key")] == [
        "invoice_no_c"
    ]
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert plan.count("BroadcastHashJoin") == 2
    assert not re.search("Python|NestedLoop|Cartesian", plan)


def test_staging_is_one_scan_without_a_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(stage_raw_rows(read_table(spark, sample_dir, "raw_feed_rows")))
    assert plan.count("FileScan") == 1 and not re.search("Exchange|Python", plan)


def test_batch_averages_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(batch_averages(spark, sample_dir))
    assert "ReadSchema: struct<qty:string,price_amt:string>" in plan


def test_superseded_rows_shuffles_staged_data_once(
    spark, sample_dir, plan_of, monkeypatch
):
    plans, write_parquet = [], DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs) -> None:
        plans.append(plan_of(writer._df))
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plans.append(plan_of(duplicates.superseded_rows(spark, sample_dir)))
    staged_plans = [plan for plan in plans if "staged_invoices" in plan]
    assert [plan.count("Exchange") for plan in staged_plans] == [1]


def test_superseded_rows_distributes_hot_key(spark, skewed, tmp_path, monkeypatch):
    null_key_rows = [staged_row(n, invoice_no=None) for n in range(NUM_ROWS // 3)]
    staged_rows = [*null_key_rows, *map(staged_row, range(NUM_ROWS // 3, NUM_ROWS))]
    data_dir = write_tables(
        tmp_path, **SMALL_MASTER_TABLES, staged_invoices=staged_rows
    )
    max_partition_sizes = []

    def materialize_spy(df: DataFrame, label: str) -> DataFrame:
        max_partition_sizes.append(get_max_partition_rows(df))
        return materialize(df, label)

    monkeypatch.setattr(duplicates, "materialize", materialize_spy)
    last_row_id = len(null_key_rows) - 1
    expected = [(n, None, last_row_id, "copy", False) for n in range(last_row_id)]
    assert_same_rows(duplicates.superseded_rows(spark, data_dir), expected)
    assert max(max_partition_sizes) < len(null_key_rows) / 2


def test_only_keys_above_per_task_threshold_are_hot(skewed):
    assert list(skew.SkewedGroups.of(skewed, "key").shares.values()) == [3]
    assert not skew.SkewedGroups.of(
        skewed.withColumn("key", F.col("id") % 20), "key"
    ).shares
    assert not skew.SkewedGroups.of(skewed.filter("id < 300"), "key").shares


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_distributes_hot_key(spark, skewed, how):
    first_key = 1 if how == "left_anti" else 0
    lookup_df = spark.range(first_key, 400).selectExpr("id AS key", "-id AS found")
    joined_df = skew.lookup_join(skewed, lookup_df, ["key"], how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert get_max_partition_rows(joined_df) < NUM_ROWS / 6


def test_lookup_join_accepts_struct_keys_with_different_nullability(spark, skewed):
    lookup_df = materialize(spark.range(1).select(F.struct("id").alias("key")), "test")
    df = skewed.select(F.struct(F.col("id")).alias("key"))
    assert skew.lookup_join(df, lookup_df, ["key"], "left_anti").count() == NUM_ROWS - 1


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_with_multiple_matches(spark, skewed, how):
    right_df = spark.range(402).selectExpr("int(id % 400) AS key", "id % 2 AS found")
    salted_df = skew.salted_join(skewed, right_df, ["key"], how)
    unsalted_df = skewed.join(right_df, "key", how)
    assert_same_rows(salted_df, unsalted_df)
    assert get_max_partition_rows(salted_df) < get_max_partition_rows(unsalted_df) / 2


@pytest.mark.parametrize(
    ("hot_code", "its_modes"), [("'0'", ["EMAIL", "SFTP"]), ("NULL", ["UNKNOWN"])]
)
def test_routing_distributes_hot_or_null_partner_code(
    spark, skewed, hot_code, its_modes
):
    errors_df = skewed.selectExpr(
        "id", f"if(id % 3 = 0, {hot_code}, string(key + 1)) partner_code"
    )
    partners_df = spark.range(-1, 501).selectExpr(
        "greatest(id, 0) AS partner_code",
        "CASE id WHEN -1 THEN 'Email' WHEN 0 THEN 'sftp ' ELSE 'API' END AS mode_of_communication",
    )
    routed_df = route_errors(errors_df, partners_df)
    expected = [
        ("API", 2 * NUM_ROWS // 3),
        *[(mode, NUM_ROWS // 3) for mode in its_modes],
    ]
    assert_same_rows(routed_df.groupBy("mode").count(), expected)
    assert get_max_partition_rows(routed_df) < len(its_modes) * NUM_ROWS / 5


@pytest.mark.parametrize("hot_side", [0, 1])
def test_block_join_distributes_hot_key_on_either_side(spark, skewed, hot_side):
    small_df = spark.range(1000).selectExpr("id AS other", "id % 500 AS key")
    sides = [skewed, small_df] if hot_side == 0 else [small_df, skewed]
    joined_df = skew.block_join(*sides, "key")
    assert_same_rows(joined_df, sides[0].join(sides[1], "key"))
    assert get_max_partition_rows(joined_df) < 2 * NUM_ROWS / 4


def test_ordered_scan_distributes_hot_key(skewed):
    def scan(groups: skew.SkewedGroups) -> DataFrame:
        return skew.scan_in_order(
            skewed,
            groups,
            ["id"],
            sum_before={"position": F.lit(1)},
            last_before={"rare": F.when(F.col("id") % 9000 == 3, F.col("id"))},
            sum_of_group={"total": F.col("id")},
        )

    sliced_df = scan(skew.SkewedGroups.of(skewed, "key"))
    single_window_df = scan(skew.SkewedGroups(("key",)))
    assert_same_rows(sliced_df, single_window_df)
    assert (
        get_max_partition_rows(single_window_df.filter("position >= 0")) >= NUM_ROWS / 3
    )
    assert get_max_partition_rows(sliced_df.filter("position >= 0")) < NUM_ROWS / 5


def test_repartition_for_write_splits_only_large_output_partitions(skewed):
    repartitioned_df = skew.repartition_for_write(
        skewed, skew.SkewedGroups.of(skewed, "key"), F.col("id")
    )
    task_counts_df = (
        repartitioned_df.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    assert [row.key for row in task_counts_df.filter("count > 1").collect()] == [0]
    assert get_max_partition_rows(repartitioned_df) < NUM_ROWS / 4


def test_repartition_for_write_distributes_duplicate_rows(skewed):
    repartitioned_df = skew.repartition_for_write(
        skewed, skew.SkewedGroups.of(skewed, "key"), F.col("key")
    )
    assert get_max_partition_rows(repartitioned_df) < NUM_ROWS / 3
