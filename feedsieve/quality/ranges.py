"""Range limits and outlier checks that are more precise than a comparison with the global mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.functions.values import parsed, filter_well_formed_rows
from feedsieve.operators.clipping import clip_outliers
from feedsieve.operators.quantiles import cumulative_counts, percentiles
from feedsieve.operators.skew import SkewedGroups, lookup_join, scan_in_order
from feedsieve.schema import MEASURES
from feedsieve.session import materialize
from feedsieve.sources.tables import read_staged, read_table

REPORTED_PERCENTILES = (1, 25, 50, 75, 95, 99)
MIN_VALUES_FOR_QUARTILES = 20
MIN_PRICES_FOR_DRIFT = 30


def measure_values(rows: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot well-formed quantities and prices into `id_cols`, field_name and field_value."""
    measures = [
        F.struct(
            F.lit(f).alias("field_name"), parsed(f).cast("double").alias("field_value")
        )
        for f in MEASURES
    ]
    return rows.select(*id_cols, F.inline(F.array(*measures))).filter(
        F.isnotnull("field_value")
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantity and price percentiles per feed, within 1/10,000 relative rank error."""
    fractions = [percent / 100 for percent in REPORTED_PERCENTILES]
    sketches = (
        measure_values(read_staged(spark, data_dir), "feed_no")
        .groupBy("feed_no", "field_name")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("field_value", fractions, 10_000).alias("values"),
        )
    )
    percentile_map = F.map_from_arrays(F.lit(list(REPORTED_PERCENTILES)), "values")
    return sketches.select(
        "*", F.explode(percentile_map).alias("pct", "approx_value")
    ).select("feed_no", "field_name", "pct", "value_count", "approx_value")


def clipped_range_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and upper limit per feed and measure after iterative 3-sigma clipping."""
    values = materialize(
        measure_values(read_staged(spark, data_dir), "feed_no"), "values"
    )
    return clip_outliers(values, ["feed_no", "field_name"], "field_value")


def robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quantities and prices more than 3 * IQR below Q1 or above Q3 for their partner."""
    rows = filter_well_formed_rows(read_staged(spark, data_dir), "partner_code")
    values = measure_values(rows, "row_id", "partner_code")
    group_cols = ["partner_code", "field_name"]
    counts = materialize(
        values.groupBy(*group_cols, "field_value").count(), "value-counts"
    )
    quartiles = (
        cumulative_counts(counts, SkewedGroups.of(counts, *group_cols), "field_value")
        .filter(F.col("total") >= MIN_VALUES_FOR_QUARTILES)
        .groupBy(group_cols)
        .agg(*percentiles("field_value", {"q1": 25, "q3": 75}))
    )
    q1 = F.col("q1")
    q3 = F.col("q3")
    value = F.col("field_value")
    is_outlier = (value > q3 + 3 * (q3 - q1)) | (value < q1 - 3 * (q3 - q1))
    outliers = lookup_join(values, quartiles, group_cols).filter(is_outlier)
    return outliers.select("row_id", "field_name", "partner_code", value, q1, q3)


def price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each partner's exact Kolmogorov-Smirnov distance between posted and staged prices."""
    cols = ["partner_code", "price_amt"]
    posted = read_table(spark, data_dir, "posted_invoices").select(*cols, F.lit(False))
    staged = filter_well_formed_rows(read_staged(spark, data_dir), *cols).select(
        *cols, F.lit(True)
    )
    grouped = posted.union(staged).toDF(*cols, "new").groupBy(cols)
    counts = grouped.agg(
        F.count_if(~F.col("new")).alias("old"), F.count_if("new").alias("new")
    )
    price_counts = materialize(counts, "price-counts")
    posted_freq = F.col("old")
    staged_freq = F.col("new")
    cumulative = scan_in_order(
        price_counts,
        SkewedGroups.of(price_counts, "partner_code"),
        ["price_amt"],
        sum_before={"old_below": posted_freq, "new_below": staged_freq},
        sum_of_group={"old_count": posted_freq, "new_count": staged_freq},
    )
    posted_cdf = (F.col("old_below") + posted_freq) / F.col("old_count")
    staged_cdf = (F.col("new_below") + staged_freq) / F.col("new_count")
    return (
        cumulative.filter(F.least("old_count", "new_count") >= MIN_PRICES_FOR_DRIFT)
        .groupBy("partner_code", "old_count", "new_count")
        .agg(F.max(F.abs(posted_cdf - staged_cdf)).alias("ks_distance"))
    )
