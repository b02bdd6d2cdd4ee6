"""Monitor incoming rows: error rates per feed and upload sessions per partner."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedsieve.functions.values import timestamp_literal
from feedsieve.operators.validation import check_rows, validity_counts
from feedsieve.session import materialize
from feedsieve.sinks.tables import Warehouse
from feedsieve.sources.tables import Masters, read_masters, stream_staged
from feedsieve.streaming.runner import start_stream

RATES_TABLE = "error_rates"
SESSIONS_TABLE = "delivery_sessions"
SESSION_GAP = "30 minutes"


def start_error_rates(
    staged_df: DataFrame,
    masters: Masters,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of each feed's error rate over 24-hour windows sliding every 6 hours."""
    window_counts_df = (
        check_rows(staged_df, masters)
        .groupBy("feed_no", F.window("landed_at", "24 hours", "6 hours"))
        .agg(*validity_counts())
    )
    rates_df = window_counts_df.select(
        "feed_no",
        F.col("window.start").alias("window_start"),
        "row_count",
        "invalid_rows",
        (F.col("invalid_rows") / F.col("row_count")).alias("invalid_share"),
    )

    def upsert_rates(updates_df: DataFrame, batch_id: int) -> None:
        warehouse.table(RATES_TABLE).merge(
            updates_df, ["feed_no", "window_start"], batch_id=batch_id
        )

    return start_stream(
        rates_df, upsert_rates, warehouse, RATES_TABLE, trigger_interval
    )


def start_delivery_sessions(
    staged_df: DataFrame,
    masters: Masters,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of each partner's sessions: consecutive rows at most `SESSION_GAP` apart.

    Spark's session windows either need a watermark or emit all sessions in every batch. Instead,
    each batch is pre-aggregated to one span per partner and half hour, which bounds the row count
    even for a hot key. The spans are then merged with adjacent stored sessions and replace them.
    """
    sessions_table = warehouse.table(SESSIONS_TABLE)
    merge_key = ["partner_code", "first_landed_at"]
    validated_df = check_rows(staged_df.filter("partner_code <> ''"), masters).select(
        F.col("partner_code_c").alias("partner_code"), "landed_at", "is_valid"
    )

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        spans_df = batch_df.groupBy(
            "partner_code", F.window("landed_at", SESSION_GAP)
        ).agg(
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            *validity_counts(),
        )
        spans_df = materialize(spans_df.drop("window"), "spans")
        candidates_df = (
            _find_candidate_sessions(sessions_table.read(), spans_df)
            if sessions_table.exists()
            else spans_df.limit(0)
        )
        merged_df = _merge_spans_into_sessions(spans_df.unionByName(candidates_df))
        sessions_table.merge(
            merged_df, merge_key, removed=candidates_df, batch_id=batch_id
        )

    keyed_df = validated_df.dropna(subset="partner_code")
    return start_stream(
        keyed_df, upsert_sessions, warehouse, SESSIONS_TABLE, trigger_interval
    )


def _find_candidate_sessions(sessions_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Return stored sessions that may merge with the spans. Files of older sessions are skipped."""
    gap = F.expr(f"INTERVAL {SESSION_GAP}")
    bounds_df = spans_df.groupBy("partner_code").agg(
        (F.min("first_landed_at") - gap).alias("reach_from"),
        (F.max("last_landed_at") + gap).alias("reach_to"),
    )
    [lower_bound] = bounds_df.select(F.min("reach_from")).first()
    return (
        sessions_df.filter(
            F.col("last_landed_at") >= timestamp_literal(lower_bound or datetime.max)
        )
        .join(bounds_df, "partner_code")
        .filter("last_landed_at >= reach_from AND first_landed_at <= reach_to")
        .select(*sessions_df.columns)
    )


def _merge_spans_into_sessions(spans_df: DataFrame) -> DataFrame:
    window = Window.partitionBy("partner_code").orderBy(
        "first_landed_at", "last_landed_at"
    )
    prev_max_end = F.max("last_landed_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("first_landed_at") > prev_max_end + F.expr(
        f"INTERVAL {SESSION_GAP}"
    )
    return (
        spans_df.withColumn("starts", is_new_session)
        .withColumn("session_no", F.count_if("starts").over(window))
        .groupBy("partner_code", "session_no")
        .agg(
            F.min("first_landed_at").alias("first_landed_at"),
            F.max("last_landed_at").alias("last_landed_at"),
            F.sum("row_count").alias("row_count"),
            F.sum("invalid_rows").alias("invalid_rows"),
        )
        .drop("session_no")
    )


def stream_error_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the staged rows and return each feed's error rate over sliding 24-hour windows."""
    staged_df = stream_staged(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    start_error_rates(
        staged_df, read_masters(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.table(RATES_TABLE).read()


def stream_delivery_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the staged rows and return each partner's upload sessions, one per receipt."""
    staged_df = stream_staged(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    start_delivery_sessions(
        staged_df, read_masters(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.table(SESSIONS_TABLE).read()
