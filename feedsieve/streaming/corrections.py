"""Match each invalid row with its correction from the same partner.

A stream-stream outer join would need a watermark, and would pair every invalid version of an
invoice with every valid one. Instead, each micro-batch rescans the versions of the affected
invoices, newest first, forward-filling the nearest valid row.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedsieve.functions.values import EMPTY_DATE, seconds_between, timestamp_literal
from feedsieve.operators.skew import SkewedGroups, lookup_join, scan_in_order
from feedsieve.operators.validation import check_rows
from feedsieve.session import materialize
from feedsieve.sinks.tables import Warehouse
from feedsieve.sources.tables import Masters, read_masters, stream_staged
from feedsieve.streaming.runner import start_stream

CORRECTIONS_TABLE = "corrections"
VERSIONS_TABLE = "invoice_versions"
CORRECTION_PERIOD = timedelta(days=7)

_INVOICE_KEY = ["invoice_no", "partner_code"]


def start_correction_match(
    staged_df: DataFrame,
    masters: Masters,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts invalid rows, each with its correction once one arrives."""
    corrections_table = warehouse.table(CORRECTIONS_TABLE)
    history_table = warehouse.table(VERSIONS_TABLE)
    versions_df = check_rows(
        staged_df.filter("invoice_no <> '' AND partner_code <> ''"), masters
    ).select(
        "row_id",
        *[F.col(f"{field}_c").alias(field) for field in _INVOICE_KEY],
        "landed_at",
        F.to_date("landed_at").alias("landing_date"),
        "is_valid",
    )

    def upsert_matches(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df, "versions")
        if history_table.exists() and not batch_df.isEmpty():
            matches_df = _recompute_affected_matches(batch_df, history_table.read())
        else:
            matches_df = match_corrections(batch_df)
        corrections_table.merge(
            matches_df.drop("landing_date"), ["row_id"], batch_id=batch_id
        )
        history_table.append(
            batch_df.hint("rebalance", "landing_date"), batch_id, ["landing_date"]
        )

    keyed_df = versions_df.dropna(subset=_INVOICE_KEY)
    return start_stream(
        keyed_df, upsert_matches, warehouse, CORRECTIONS_TABLE, trigger_interval
    )


def match_corrections(versions_df: DataFrame) -> DataFrame:
    """Match each invalid version to the next valid one that landed within `CORRECTION_PERIOD`."""
    # Invalid rows sort first on timestamp ties, so they match only strictly later rows.
    sort_keys = {
        "age": timestamp_literal(EMPTY_DATE) - F.col("landed_at"),
        "is_valid": F.col("is_valid"),
        "reversed_id": F.bitwise_not("row_id"),
    }
    scanned_df = scan_in_order(
        versions_df.withColumns(sort_keys),
        SkewedGroups.of(versions_df, *_INVOICE_KEY),
        list(sort_keys),
        last_before={
            "next_valid": F.when(F.col("is_valid"), F.struct("row_id", "landed_at"))
        },
    )
    landed_at = F.col("landed_at")
    next_valid = F.col("next_valid")
    correction = F.when(
        next_valid.landed_at - landed_at <= F.lit(CORRECTION_PERIOD), next_valid
    )
    return scanned_df.filter("NOT is_valid").select(
        "row_id",
        *_INVOICE_KEY,
        correction.row_id.alias("correction_row_id"),
        seconds_between(landed_at, correction.landed_at).alias("wait_seconds"),
        "landing_date",
    )


def _recompute_affected_matches(
    batch_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Recompute the matches a batch can affect, pruning the history to nearby date partitions."""
    landing_date = F.col("landing_date")
    min_date, max_date = batch_df.select(
        F.min(landing_date), F.max(landing_date)
    ).first()
    pruned_df = history_df.filter(
        landing_date.between(min_date - CORRECTION_PERIOD, max_date + CORRECTION_PERIOD)
    )
    related_df = lookup_join(
        pruned_df, batch_df.select(_INVOICE_KEY).distinct(), _INVOICE_KEY, "left_semi"
    )
    return match_corrections(batch_df.unionByName(related_df)).filter(
        landing_date <= max_date
    )


def stream_correction_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the staged rows and return each invalid row with its correction (null if none)."""
    staged_df = stream_staged(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    start_correction_match(
        staged_df, read_masters(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.table(CORRECTIONS_TABLE).read()
