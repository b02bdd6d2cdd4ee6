"""Repair dates and numbers that fail validation only because of their format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.functions.logic import bind, with_columns_evaluated_once
from feedsieve.functions.values import (
    PARSERS,
    find_malformed_cells,
    parse_date,
    typed_value,
)
from feedsieve.operators.skew import lookup_join
from feedsieve.schema import MEASURES
from feedsieve.sources.tables import read_staged


def repaired_number(field: str, text: Column) -> Column:
    """Strip the currency symbol and unit from a quantity or price and normalize its separators.

    Return null if the result is still malformed.
    """

    def normalize_separators(stripped: Column) -> Column:
        has_thousands = stripped.rlike(r"^[+-]?\d{1,3}(?:,\d{3})++(?:\.\d+)?\z")
        has_decimal_comma = stripped.rlike(r"^[+-]?\d++,\d\d?\z")
        number = (
            F.when(has_thousands, F.translate(stripped, ",", ""))
            .when(has_decimal_comma, F.translate(stripped, ",", "."))
            .otherwise(stripped)
        )
        return F.regexp_replace(number, r"\.0++\z", "") if field == "qty" else number

    normalized = bind(
        F.regexp_replace(text, r"^[$€] *| pcs\z", ""), normalize_separators
    )
    return bind(
        normalized, lambda number: F.when(PARSERS[field](number).isNotNull(), number)
    )


def repair_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each malformed quantity or price with its repair, e.g. '1234.50' for '$1,234.50'."""
    field_name = F.col("field_name")
    text = F.col("original_text")
    repairs = [
        F.when(field_name == field, repaired_number(field, text)) for field in MEASURES
    ]
    malformed_df = find_malformed_cells(
        read_staged(spark, data_dir), MEASURES, "row_id"
    )
    return malformed_df.withColumn("repaired_text", F.coalesce(*repairs))


def with_date_order(staged_df: DataFrame) -> DataFrame:
    """Add `date_order` ('dmy' or 'mdy'), the sender's inferred format for year-last dates.

    A sender is a partner within a feed. Its order is a majority vote over dates that parse in only
    one order, and ties fall back to the feed-level vote. Senders with no year-last dates get null.
    """
    # A struct makes the join key null-safe, so rows without a partner code join as one sender.
    keyed_df = staged_df.withColumn(
        "sender", F.struct("feed_no", typed_value("partner_code").alias("code"))
    )
    vote = F.isnotnull("dmy").cast("int") - F.isnotnull("mdy").cast("int")
    sender_votes_df = (
        _parse_dmy_and_mdy(keyed_df)
        .groupBy("feed_no", "sender")
        .agg(F.sum(vote).alias("own_votes"))
    )
    feed_votes_df = sender_votes_df.groupBy("feed_no").agg(
        F.sum("own_votes").alias("feed_votes")
    )
    net_votes = F.coalesce(F.nullifzero("own_votes"), "feed_votes")
    date_orders_df = lookup_join(sender_votes_df, feed_votes_df, ["feed_no"]).select(
        "sender", F.when(net_votes > 0, "dmy").otherwise("mdy").alias("date_order")
    )
    return lookup_join(keyed_df, date_orders_df, ["sender"], "left").drop("sender")


def repair_day_first_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each year-last date in its sender's inferred order and classify the effect."""
    parsed_df = _parse_dmy_and_mdy(with_date_order(read_staged(spark, data_dir)))
    repaired = F.when(F.col("date_order") == "dmy", F.col("dmy")).otherwise(
        F.col("mdy")
    )
    effect = (
        F.when(repaired.isNull(), "unreadable")
        .when(F.isnull("mdy"), "recovered")
        .when(repaired != F.col("mdy"), "swapped")
        .otherwise("same")
    )
    return parsed_df.select(
        "row_id",
        "date_order",
        F.to_date(repaired).alias("repaired_date"),
        effect.alias("effect"),
    )


def _parse_dmy_and_mdy(df: DataFrame) -> DataFrame:
    text = F.col("invoice_dt")
    parsed_dates = {"dmy": parse_date(text, day_first=True), "mdy": parse_date(text)}
    return with_columns_evaluated_once(
        df.filter(text.rlike(r"^\d\d-\d\d-\d{4}\z")), parsed_dates
    )
