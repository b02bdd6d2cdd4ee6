"""Error rate trends by distributor and by feed."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsieve.functions.values import month_start
from feedsieve.operators.skew import lookup_join
from feedsieve.operators.validation import check_rows, validity_counts
from feedsieve.session import materialize
from feedsieve.sources.tables import read_masters, read_staged

BASELINE_DAYS = 14
SPIKE_MIN_ROWS = 10
SPIKE_MARGIN = Fraction(1, 5)


def partner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume and error counts per distributor, ranked by invalid row count.

    Ranks are computed over each month's few distinct error counts to avoid sorting all partners.
    """
    masters = read_masters(spark, data_dir)
    checked_df = check_rows(
        read_staged(spark, data_dir).filter("partner_code <> ''"), masters
    )
    row_count, invalid_rows = validity_counts()
    invoice_count = F.count_distinct(
        F.when(F.col("invoice_no") != "", F.col("invoice_no_c"))
    )
    scores_df = (
        checked_df.filter(F.isnotnull("partner_code_c"))
        .groupBy(
            F.col("partner_code_c").alias("partner_code"),
            month_start("landed_at").alias("landing_month"),
        )
        .agg(row_count, invoice_count.alias("invoice_count"), invalid_rows)
    )
    scores_df = materialize(scores_df, "scores")
    rank_keys = ["landing_month", "invalid_rows"]
    rank_window = Window.partitionBy("landing_month").orderBy(F.desc("invalid_rows"))
    rank = (F.sum("count").over(rank_window) - F.col("count") + 1).cast("int")
    ranks_df = (
        scores_df.groupBy(rank_keys)
        .count()
        .select(*rank_keys, rank.alias("fault_rank"))
    )
    names_df = masters.partners.groupBy("partner_code").agg(
        F.min("distributor_name").alias("distributor_name")
    )
    return (
        lookup_join(scores_df, ranks_df, rank_keys)
        .join(names_df, "partner_code", "left")
        .select(
            "partner_code",
            "landing_month",
            "distributor_name",
            "row_count",
            "invoice_count",
            "invalid_rows",
            (F.col("invalid_rows") / F.col("row_count")).alias("invalid_share"),
            "fault_rank",
        )
    )


def error_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid rows per feed and day, and flag error rate spikes above a rolling baseline."""
    checked_df = check_rows(read_staged(spark, data_dir), read_masters(spark, data_dir))
    daily_groups = checked_df.groupBy(
        "feed_no", F.to_date("landed_at").alias("landing_date")
    )
    baseline_window = (
        Window.partitionBy("feed_no")
        .orderBy(F.unix_date("landing_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    baseline_rows = F.sum("row_count").over(baseline_window)
    baseline_invalid = F.sum("invalid_rows").over(baseline_window)
    # Cross-multiply as decimals to compare the two error rates exactly and without overflow.
    daily_rows, daily_invalid = (
        F.col(c).cast("decimal(18,0)") for c in ("row_count", "invalid_rows")
    )
    excess = (
        daily_invalid * baseline_rows - daily_rows * baseline_invalid
    ) * SPIKE_MARGIN.denominator
    exceeds_margin = excess > daily_rows * baseline_rows * SPIKE_MARGIN.numerator
    return daily_groups.agg(*validity_counts()).withColumns(
        {
            "baseline_share": baseline_invalid / baseline_rows,
            "is_spike": (daily_rows >= SPIKE_MIN_ROWS)
            & exceeds_margin.eqNullSafe(True),
        }
    )
