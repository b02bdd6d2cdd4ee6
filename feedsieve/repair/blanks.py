"""Impute blank names, partner codes and warehouses from unambiguous master data matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.functions.logic import any_of, with_columns_evaluated_once
from feedsieve.functions.text import is_blank
from feedsieve.functions.values import parsed
from feedsieve.operators.skew import lookup_join
from feedsieve.sources.tables import Masters, read_masters, read_staged

IMPUTED_FIELDS = ("cust_name", "warehouse_loc", "partner_code")


def with_imputed_values(df: DataFrame, masters: Masters) -> DataFrame:
    """Add a `filled` struct with the imputed value for each of the `IMPUTED_FIELDS`.

    Names and warehouses are looked up by well-formed partner code, and codes by name. A struct
    field is null if the row already has a value or the lookup has no unique match.
    """
    partners_df = masters.partners.filter(
        "partner_code IS NOT NULL AND distributor_name <> ''"
    ).select(
        F.col("partner_code").alias("_code"),
        F.col("partner_code").cast("string"),
        F.col("distributor_name").alias("cust_name"),
    )
    locations_df = masters.locations.filter("location_name <> ''").toDF(
        "_code", "warehouse_loc"
    )
    lookups = {
        "cust_name": (partners_df, "_code"),
        "warehouse_loc": (locations_df, "_code"),
        "partner_code": (partners_df, "cust_name"),
    }
    joined_df = with_columns_evaluated_once(df, {"_code": parsed("partner_code")})
    for field, (lookup_df, join_key) in lookups.items():
        unique_value = F.when(F.min(field) == F.max(field), F.min(field)).alias(
            f"_only_{field}"
        )
        joined_df = lookup_join(
            joined_df, lookup_df.groupBy(join_key).agg(unique_value), [join_key], "left"
        )
    imputed_cols = [
        F.when(is_blank(field), F.col(f"_only_{field}")).alias(field)
        for field in lookups
    ]
    return joined_df.select(*df.columns, F.struct(*imputed_cols).alias("filled"))


def fill_blanks_from_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed values for blank names, warehouses and codes with a unique master match."""
    incomplete_df = read_staged(spark, data_dir).filter(
        any_of(map(is_blank, IMPUTED_FIELDS))
    )
    imputed_df = with_imputed_values(
        incomplete_df, read_masters(spark, data_dir)
    ).select("row_id", "filled.*")
    return imputed_df.unpivot("row_id", None, "field_name", "filled_text").dropna()
