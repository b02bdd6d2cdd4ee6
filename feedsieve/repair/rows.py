"""Apply all repairs to find rejected rows that can be fixed without going back to the sender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.functions.values import parse_date
from feedsieve.operators.skew import lookup_join
from feedsieve.operators.validation import check_rows
from feedsieve.repair.blanks import with_imputed_values
from feedsieve.repair.names import suggest_names, suggest_places
from feedsieve.repair.values import repaired_number, with_date_order
from feedsieve.schema import FIELDS, MEASURES
from feedsieve.session import materialize, run_concurrently
from feedsieve.sources.tables import Masters, read_masters, read_staged


def recover_rows(staged_df: DataFrame, masters: Masters) -> DataFrame:
    """Return invalid rows that are valid after repair, with their new text and `repaired_fields`.

    Only invalid fields change. Numbers are stripped of formatting, and dates are parsed day-first
    if the sender uses that order. Misspelt names and warehouses take the nearest master value
    unless there is a tie. Blank names, warehouses and codes are imputed from a unique master match.
    """
    checked_df = check_rows(with_date_order(staged_df), masters)
    invalid_df = materialize(checked_df.filter("NOT is_valid"), "faulty-rows")
    invalid_df = with_imputed_values(
        _with_spelling_corrections(invalid_df, masters), masters
    )

    dmy_date = F.to_date(parse_date(F.col("invoice_dt"), day_first=True)).cast("string")
    repairs = {
        "invoice_dt": F.when(
            F.isnull("invoice_dt_c") & (F.col("date_order") == "dmy"), dmy_date
        ),
        "cust_name": F.coalesce("meant_name", "filled.cust_name"),
        "warehouse_loc": F.coalesce("meant_place", "filled.warehouse_loc"),
        **{
            f: F.when(F.isnull(f"{f}_c"), repaired_number(f, F.col(f)))
            for f in MEASURES
        },
        "partner_code": F.col("filled.partner_code"),
    }
    repaired_fields = [
        F.when(text.isNotNull(), field) for field, text in repairs.items()
    ]
    repaired_df = invalid_df.select(
        "row_id",
        *[
            F.coalesce(repairs.get(field, field), field).alias(field)
            for field in FIELDS
        ],
        F.array_compact(F.array(*repaired_fields)).alias("repaired_fields"),
    )
    repaired_df = materialize(repaired_df, "repaired-rows")
    return (
        check_rows(repaired_df, masters).filter("is_valid").select(repaired_df.columns)
    )


def _with_spelling_corrections(checked_df: DataFrame, masters: Masters) -> DataFrame:
    """Add `meant_name` and `meant_place` where a misspelling has a unique nearest match."""

    def materialize_unambiguous(suggestions_df: DataFrame, *key_cols: str) -> DataFrame:
        unambiguous_df = suggestions_df.filter("tied_names = 1").select(
            *key_cols, "suggested_name"
        )
        return materialize(unambiguous_df, "suggestions")

    location_keys = ["partner_code", "warehouse_loc"]
    names_df, locations_df = run_concurrently(
        checked_df.sparkSession,
        lambda: materialize_unambiguous(
            suggest_names(checked_df, masters.partners), "cust_name"
        ),
        lambda: materialize_unambiguous(
            suggest_places(checked_df, masters.locations), *location_keys
        ),
    )
    joined_df = lookup_join(
        checked_df, names_df.toDF("cust_name", "meant_name"), ["cust_name"], "left"
    )
    join_keys = ["partner_code_c", "warehouse_loc"]
    return lookup_join(
        joined_df, locations_df.toDF(*join_keys, "meant_place"), join_keys, "left"
    )


def recoverable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid staged rows that pass validation after date, number and name repairs."""
    return recover_rows(read_staged(spark, data_dir), read_masters(spark, data_dir))
