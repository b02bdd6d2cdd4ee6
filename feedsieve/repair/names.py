"""Case-insensitive fuzzy matching of names and warehouses against master data or each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsieve.functions.values import filter_well_formed_rows
from feedsieve.operators.components import connected_components
from feedsieve.operators.similarity import near_texts, find_one_edit_edges, text_id
from feedsieve.operators.skew import lookup_join
from feedsieve.session import materialize
from feedsieve.sources.tables import read_staged, read_table


def suggest_names(
    staged_df: DataFrame, partners_df: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each unmatched staged name with the nearest master name within `max_edits`.

    Ties resolve to the name that sorts first, and `tied_names` counts the names at that distance.
    """
    master_df = (
        partners_df.select(F.col("distributor_name").alias("name"))
        .filter("name <> ''")
        .distinct()
    )
    unmatched_df = _spellings(staged_df).join(
        master_df, F.col("cust_name") == F.col("name"), "left_anti"
    )
    unmatched_df = materialize(
        unmatched_df.withColumn("text", F.lower("cust_name")), "unknown-names"
    )
    master_df = master_df.withColumn("known", F.lower("name"))
    matches_df = near_texts(unmatched_df, master_df, max_edits)
    return _with_nearest_match(
        unmatched_df, matches_df.join(master_df, "known"), ["text"]
    )


def suggest_places(
    staged_df: DataFrame, locations_df: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Like `suggest_names`, for (partner code, warehouse) pairs missing from the location master.

    Only the partner's own warehouses are candidates.
    """
    key_cols = ["partner_code", "warehouse_loc"]
    allowed_df = locations_df.filter("location_name <> ''").toDF(*key_cols).distinct()
    well_formed_df = filter_well_formed_rows(
        staged_df.filter("warehouse_loc <> ''"), "partner_code"
    )
    counts_df = well_formed_df.groupBy(key_cols).agg(F.count("*").alias("row_count"))
    unmatched_df = counts_df.join(allowed_df, key_cols, "left_anti").withColumn(
        "text", F.lower("warehouse_loc")
    )
    unmatched_df = materialize(unmatched_df, "unknown-places")
    master_df = allowed_df.toDF("partner_code", "name").withColumn(
        "known", F.lower("name")
    )
    matches_df = near_texts(unmatched_df, master_df, max_edits, within=["partner_code"])
    candidates_df = matches_df.join(master_df, ["partner_code", "known"])
    return _with_nearest_match(unmatched_df, candidates_df, ["partner_code", "text"])


def suggest_distributor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master name that each misspelt distributor name most likely means."""
    partners_df = read_table(spark, data_dir, "partner_master")
    return suggest_names(read_staged(spark, data_dir), partners_df)


def suggest_warehouse_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the best match among the partner's allowed warehouses for each misspelt warehouse."""
    locations_df = read_table(spark, data_dir, "location_master")
    return suggest_places(read_staged(spark, data_dir), locations_df)


def distributor_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an alias list without master data by clustering spellings connected by single edits.

    The most frequent spelling in each cluster is its canonical name.
    """
    spellings_df = materialize(_spellings(read_staged(spark, data_dir)), "spellings")
    lowercase_name = F.lower("cust_name")
    components_df = connected_components(
        find_one_edit_edges(spellings_df.select(lowercase_name).distinct())
    )
    members_df = lookup_join(
        spellings_df.withColumn("node", text_id(lowercase_name)),
        components_df,
        ["node"],
        "left",
    ).withColumn("root", F.coalesce("root", "node"))
    frequency_order = F.struct(-F.col("row_count"), "cust_name")
    groups_df = members_df.groupBy("root").agg(
        F.min_by("cust_name", frequency_order).alias("canonical_name"),
        F.count("*").alias("group_size"),
    )
    return lookup_join(members_df, groups_df, ["root"]).select(
        "cust_name", "row_count", "canonical_name", "group_size"
    )


def _with_nearest_match(
    unmatched_df: DataFrame, candidates_df: DataFrame, key_cols: list[str]
) -> DataFrame:
    nearest_df = (
        candidates_df.withColumn(
            "edit_distance", F.min("distance").over(Window.partitionBy(key_cols))
        )
        .filter("distance = edit_distance")
        .groupBy(*key_cols, "edit_distance")
        .agg(
            F.min("name").alias("suggested_name"),
            F.count("*").cast("int").alias("tied_names"),
        )
    )
    return (
        lookup_join(unmatched_df, nearest_df, key_cols, "left")
        .select(
            *unmatched_df.drop("text").columns,
            "suggested_name",
            "edit_distance",
            "tied_names",
        )
        .fillna(0, "tied_names")
    )


def _spellings(staged_df: DataFrame) -> DataFrame:
    return (
        staged_df.filter("cust_name <> ''")
        .groupBy("cust_name")
        .agg(F.count("*").alias("row_count"))
    )
