"""Route new error rows to an outbox partitioned by date and mode, so none is reported twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedsieve.operators.routing import route_errors
from feedsieve.operators.skew import SkewedGroups, repartition_for_write
from feedsieve.sinks.tables import Warehouse
from feedsieve.sources.tables import read_table, stream_table
from feedsieve.streaming.runner import start_stream

OUTBOX_TABLE = "error_outbox"

_PARTITION_COLUMNS = ["report_date", "outbox"]


def start_error_outbox(
    rejected_df: DataFrame,
    partners_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the error rows to the partitions `report_date=<day>/outbox=<mode>`.

    A mode that is not a safe directory name, such as '', uses its hash as the partition value.
    The `mode` column keeps the original value.
    """
    mode = F.col("mode")
    outbox = F.when(mode.rlike(r"^[A-Z]{1,40}\z"), mode).otherwise(F.md5(mode))
    routed_df = route_errors(rejected_df, partners_df).select(
        outbox.alias("outbox"),
        F.to_date("rejected_at").alias("report_date"),
        mode,
        *rejected_df.columns,
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        repartitioned_df = repartition_for_write(
            batch_df,
            SkewedGroups.of(batch_df, *_PARTITION_COLUMNS),
            F.struct(*rejected_df.columns),
        )
        warehouse.table(OUTBOX_TABLE).append(
            repartitioned_df, batch_id, partition_by=_PARTITION_COLUMNS
        )

    return start_stream(
        routed_df, append_batch, warehouse, OUTBOX_TABLE, trigger_interval
    )


def stream_error_outbox(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the rejected rows into the outboxes and return row counts by mode and report date."""
    warehouse = Warehouse(spark, output_dir)
    rejected_df = stream_table(spark, data_dir, "rejected_invoices")
    partners_df = read_table(spark, data_dir, "partner_master")
    start_error_outbox(rejected_df, partners_df, warehouse).awaitTermination()
    rows_by_outbox = warehouse.table(OUTBOX_TABLE).read().groupBy("mode", "report_date")
    return rows_by_outbox.agg(F.count("*").alias("row_count"))
