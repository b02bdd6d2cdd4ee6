"""Combine the records of all feeds into the staging table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedsieve.operators.staging import Layouts, has_layout, stage_raw_rows
from feedsieve.schema import FEED_LAYOUTS, FIELDS
from feedsieve.sinks.tables import Warehouse
from feedsieve.sources.tables import read_table

log = logging.getLogger(__name__)

STAGING_TABLE = "staging"
SET_ASIDE_TABLE = "set_aside"


class IncompleteStagingError(Exception):
    """Raised in strict mode when a feed is missing or a record cannot be staged."""


def write_staging(
    records_df: DataFrame,
    warehouse: Warehouse,
    *,
    lineage: Sequence[str],
    as_sent: Sequence[str],
    layouts: Layouts = FEED_LAYOUTS,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the staging table with the mapped records and return it.

    In the same pass, records that cannot be staged go to the `set_aside` table with a rejection
    reason and their raw `as_sent` columns. Both tables keep the `lineage` columns.

    If `strict`, a rejected record from a known feed, or a feed with no records, fails the load and
    leaves the staging table unchanged. Records that match no feed never fail the load.
    """
    is_rejected = F.isnotnull("reason")
    is_known_feed = has_layout(layouts)
    metrics = Observation()
    routed_df = records_df.withColumnRenamed("set_aside", "reason").select(
        *[*lineage, "feed_no", *FIELDS, "reason"],
        *[F.when(is_rejected, F.col(name)).alias(name) for name in as_sent],
        F.when(is_rejected, SET_ASIDE_TABLE).otherwise(STAGING_TABLE).alias("table"),
    )
    feeds = F.collect_set(F.when(is_known_feed, F.col("feed_no"))).alias("feeds")
    staging_draft, rejected_draft = warehouse.draft_split(
        routed_df.observe(metrics, F.count("reason").alias("set_aside"), feeds),
        {
            STAGING_TABLE: [*lineage, "feed_no", *FIELDS],
            SET_ASIDE_TABLE: [*lineage, "feed_no", "reason", *as_sent],
        },
    )
    missing_feeds = sorted(
        {feed.feed_no for feed in layouts}.difference(metrics.get["feeds"])
    )
    log.info(
        "%d records are set aside; missing feeds: %s",
        metrics.get["set_aside"],
        missing_feeds,
    )
    if strict:
        counts_df = (
            rejected_draft.read().filter(is_known_feed).groupBy("reason").count()
        )
        errors = [
            f"{count} records: {reason}"
            for reason, count in sorted(counts_df.collect())
        ]
        if errors := errors + [
            f"feed {feed_no} is missing" for feed_no in missing_feeds
        ]:
            warehouse.commit([rejected_draft])
            raise IncompleteStagingError("; ".join(errors))
    return warehouse.commit([staging_draft, rejected_draft])[0]


def combine_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layouts: Layouts = FEED_LAYOUTS,
    strict: bool = False,
) -> DataFrame:
    """Map the raw rows of all feeds to the seven invoice fields and return the staging table."""
    return write_staging(
        stage_raw_rows(read_table(spark, data_dir, "raw_feed_rows"), layouts),
        Warehouse(spark, output_dir),
        lineage=["row_id"],
        as_sent=["delivery_id", "header", "cells"],
        layouts=layouts,
        strict=strict,
    )
