"""Impute missing invoice amounts as quantity times an estimated unit price.

The estimate uses hierarchical shrinkage: it starts at the global median and blends in the medians
by feed, customer name, partner, and partner and warehouse in turn, giving more weight to groups
with more training rows. Medians are robust to prices that are off by 10x, and an unseen partner
falls back to the coarser estimate.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.functions.values import with_parsed_fields
from feedsieve.learning.common import HOLDOUT_FROM, quantize_log, is_holdout
from feedsieve.operators.skew import lookup_join
from feedsieve.session import materialize
from feedsieve.sinks.tables import Warehouse
from feedsieve.sources.tables import read_staged

log = logging.getLogger(__name__)

# Levels from coarse to fine: (grouping keys, weight of the coarser estimate as a pseudo-count).
_LEVELS = (
    (["feed_no"], 5.0),
    (["cust_name"], 0.5),
    (["partner_code"], 0.2),
    (["partner_code", "warehouse_loc"], 3.0),
)
_MAX_EXPONENT = 700.0


def assign_split_roles(staged_df: DataFrame, holdout_from: datetime) -> DataFrame:
    """Return parsed rows with positive quantity, tagged 'train', 'holdout', 'impute' or 'ignore'."""
    role = (
        F.when(F.isnull("price_amt"), "impute")
        .when(F.col("price_amt") <= 0, "ignore")
        .when(is_holdout(holdout_from), "holdout")
        .otherwise("train")
    )
    parsed_df = with_parsed_fields(staged_df, "partner_code", "qty", "price_amt")
    return parsed_df.filter("qty > 0").withColumn("role", role)


def with_predicted_price(df: DataFrame) -> DataFrame:
    """Add `predicted_price`, fitted on the 'train' rows only; null if there are none."""
    log_unit_price = quantize_log(F.log("price_amt") - F.log("qty")).alias("unit_price")
    all_keys = dict.fromkeys(key for keys, _ in _LEVELS for key in keys)
    histogram = df.filter("role = 'train'").groupBy(*all_keys, log_unit_price).count()
    histogram = materialize(histogram, "unit-prices")
    median = F.percentile("unit_price", 0.5, F.col("count"))

    estimate = histogram.select(median).scalar()
    for level, (keys, pseudo_count) in enumerate(_LEVELS):
        weight = F.sum("count") / (F.sum("count") + pseudo_count)
        level_stats = histogram.groupBy(keys).agg(
            weight.alias(f"weight_{level}"), (weight * median).alias(f"share_{level}")
        )
        df = lookup_join(df, level_stats, keys, "left")
        prior_weight = 1 - F.zeroifnull(f"weight_{level}")
        estimate = estimate * prior_weight + F.zeroifnull(f"share_{level}")
    log_price = estimate + F.log("qty")
    clamped_log_price = F.signum(log_price) * F.least(
        F.abs(log_price), F.lit(_MAX_EXPONENT)
    )
    return df.withColumn("predicted_price", F.exp(clamped_log_price))


def impute_missing_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_from: datetime = HOLDOUT_FROM,
) -> DataFrame:
    """Predict the price of every row with a positive quantity, and log the holdout error."""
    scored_df = with_predicted_price(
        assign_split_roles(read_staged(spark, data_dir), holdout_from)
    )
    error = F.when(
        F.col("role") == "holdout", F.abs(F.expr("predicted_price / price_amt") - 1)
    )
    estimates = scored_df.select(
        "row_id", "role", "predicted_price", error.alias("holdout_error")
    )
    estimates = Warehouse(spark, output_dir).table("price_estimates").replace(estimates)
    [median_error] = estimates.select(F.percentile_approx("holdout_error", 0.5)).first()
    log.info("median relative error on the holdout rows: %s", median_error)
    return estimates.drop("holdout_error")
