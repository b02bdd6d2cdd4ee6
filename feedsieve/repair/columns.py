"""Detect columns renamed by a sender so that the feed layout can be updated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.functions.headers import position_of
from feedsieve.functions.logic import any_of, with_columns_evaluated_once
from feedsieve.functions.text import clean_cell
from feedsieve.functions.values import PARSERS, parse_integer
from feedsieve.operators.staging import (
    Layouts,
    expected_column_names,
    folded_names,
    has_layout,
    with_positions,
)
from feedsieve.operators.validation import with_membership_flag
from feedsieve.schema import FEED_LAYOUTS, FIELDS
from feedsieve.sources.tables import Masters, read_masters, read_table


def suggest_column_renames(
    spark: SparkSession, data_dir: str, layouts: Layouts = FEED_LAYOUTS
) -> DataFrame:
    """Score each unknown column as a candidate for each field missing from its header.

    `row_count` counts the feed's rows that lack the field and have the column. `fit_share` is the
    fraction of those whose value is valid for the field: names, warehouses and partner codes must
    exist in the master data, and other fields must be well-formed.
    """
    candidates_df = _candidate_cells(
        read_table(spark, data_dir, "raw_feed_rows"), layouts
    )
    field, text = F.col("field_name"), F.col("text")
    lookup_value = F.when(
        field == "partner_code", parse_integer(text).cast("string")
    ).otherwise(text)
    master_values_df = _get_master_values(read_masters(spark, data_dir))
    is_well_formed = any_of(
        (field == name) & parse(text).isNotNull()
        for name, parse in PARSERS.items()
        if name != "partner_code"
    )
    fit_share = F.count_if(F.col("listed") | is_well_formed) / F.count("*")
    return (
        with_membership_flag(
            candidates_df, "listed", [field, lookup_value], master_values_df
        )
        .groupBy("feed_no", field, "column_name")
        .agg(F.count("*").alias("row_count"), fit_share.alias("fit_share"))
    )


def _candidate_cells(raw_df: DataFrame, layouts: Layouts) -> DataFrame:
    """Return the cleaned `text` of each unknown column, once per field missing from the row."""
    is_missing = {field: F.isnull(f"{field}_at") for field in FIELDS}
    missing_fields = F.array_compact(
        F.array(*[F.when(is_missing[field], field) for field in FIELDS])
    )
    positions_df = with_positions(raw_df.filter(has_layout(layouts)), FIELDS, layouts)
    incomplete_df = positions_df.filter(any_of(is_missing.values()))
    cell = F.get("cells", position_of(F.col("names"), F.col("column_name")))
    return (
        with_columns_evaluated_once(
            incomplete_df, {"names": folded_names(F.col("header"))}
        )
        .withColumn(
            "column_name",
            F.explode(F.array_except("names", expected_column_names(layouts))),
        )
        .withColumn("text", clean_cell(cell))
        .select(
            "feed_no",
            F.explode(missing_fields).alias("field_name"),
            "column_name",
            "text",
        )
    )


def _get_master_values(masters: Masters) -> DataFrame:
    names_df = masters.partners.select(F.lit("cust_name"), "distributor_name")
    codes_df = masters.partners.select(
        F.lit("partner_code"), F.col("partner_code").cast("string")
    )
    locations_df = masters.locations.select(F.lit("warehouse_loc"), "location_name")
    return names_df.union(codes_df).union(locations_df)
