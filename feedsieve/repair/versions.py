"""Merge partially invalid versions of each invoice into a single record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.functions.values import with_parsed_fields
from feedsieve.schema import FIELDS, TYPED_FIELDS
from feedsieve.sources.tables import read_staged


def consolidate_invoice_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded usable value of each field, per invoice and partner.

    `donor_rows` counts the distinct rows that supplied a value. A field that is blank or malformed
    in every version is null.
    """
    key_cols = ["invoice_no", "partner_code"]
    string_fields = [field for field in FIELDS if field not in TYPED_FIELDS]
    parsed_df = with_parsed_fields(read_staged(spark, data_dir), *TYPED_FIELDS).replace(
        "", None, string_fields
    )
    non_null_row_ids = {
        f: F.when(F.isnotnull(f), F.col("row_id")) for f in FIELDS if f not in key_cols
    }
    source_row_ids = F.array_compact(
        F.array(*[F.max(row_id) for row_id in non_null_row_ids.values()])
    )
    return (
        parsed_df.dropna(subset=key_cols)
        .groupBy(key_cols)
        .agg(
            *[
                F.max_by(field, row_id).alias(field)
                for field, row_id in non_null_row_ids.items()
            ],
            F.count("*").alias("version_count"),
            F.size(F.array_distinct(source_row_ids)).alias("donor_rows"),
        )
        .select(*FIELDS, "version_count", "donor_rows")
    )
