"""Cluster distributors by their data quality errors so each can receive targeted guidance."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.functions.logic import any_of
from feedsieve.functions.text import is_blank
from feedsieve.operators.validation import check_rows
from feedsieve.schema import FIELDS, TYPED_FIELDS
from feedsieve.session import materialize
from feedsieve.sources.tables import Masters, read_masters, read_staged

log = logging.getLogger(__name__)

SHARES = ("blank_share", "malformed_share", "name_share", "place_share")
MIN_ROWS = 20


def fault_shares(staged_df: DataFrame, masters: Masters) -> DataFrame:
    """Compute the fraction of rows with each error type, for each partner with enough rows."""
    error_flags = [
        any_of(map(is_blank, FIELDS)),
        any_of(F.isnotnull(field) & F.isnull(f"{field}_c") for field in TYPED_FIELDS),
        ~is_blank("cust_name") & ~F.col("name_listed"),
        ~is_blank("warehouse_loc") & ~F.col("place_listed"),
    ]
    error_rates = [
        F.avg(flag.cast("int")).alias(name) for name, flag in zip(SHARES, error_flags)
    ]
    return (
        check_rows(staged_df.filter("partner_code <> ''"), masters)
        .groupBy(F.col("partner_code_c").alias("partner_code"))
        .agg(F.count("*").alias("rows"), *error_rates)
        .filter(F.isnotnull("partner_code") & (F.col("rows") >= MIN_ROWS))
        .drop("rows")
    )


def cluster_partner_faults(
    spark: SparkSession, data_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster partners by error rates with k-means, and log each cluster's size and mean rates."""
    partners = fault_shares(read_staged(spark, data_dir), read_masters(spark, data_dir))
    partners = materialize(partners, "fault-shares")
    profile = F.struct(*SHARES)
    [profiles_differ] = partners.select(F.min(profile) < F.max(profile)).first()
    if not profiles_differ:
        return partners.withColumn("cluster_no", F.lit(0))
    features_df = partners.withColumn("features", array_to_vector(F.array(*SHARES)))
    kmeans = KMeans(k=num_clusters, maxIter=100, seed=1, predictionCol="cluster_no")
    clustered_df = kmeans.fit(features_df).transform(features_df).drop("features")
    mean_rates = [F.avg(name).alias(name) for name in SHARES]
    summaries = clustered_df.groupBy("cluster_no").agg(
        F.count("*").alias("size"), *mean_rates
    )
    for cluster in summaries.collect():
        log.info("fault cluster: %s", cluster.asDict())
    return clustered_df
