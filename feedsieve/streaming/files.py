"""Ingest files as they land, refreshing each raw table from its latest valid file."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedsieve.operators.skew import lookup_join
from feedsieve.plans.ingest import (
    AUDIT_TABLE,
    QUARANTINE_TABLE,
    RAW_TABLES,
    select_audit_columns,
)
from feedsieve.schema import CLOSING_TIME
from feedsieve.session import materialize, on_all_cores, run_concurrently
from feedsieve.sinks.tables import Warehouse
from feedsieve.sources.deliveries import (
    extract_clean_records,
    deliveries_from_files,
    read_deliveries,
)
from feedsieve.sources.folders import list_folder
from feedsieve.sources.landing import (
    assign_file_ids,
    is_parquet_path,
    read_listed_files,
)
from feedsieve.sources.tables import SCHEMAS, stream_parquet, table_path
from feedsieve.streaming.runner import start_stream

CATALOG_TABLE = "raw_catalog"
PICKED_UP_TABLE = "picked_up_files"

_CATALOG_KEY = ["table_name"]


def start_file_ingest(
    landing_path: str,
    warehouse: Warehouse,
    run_time: datetime,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Watch a landing path. A valid file overwrites its raw table unless that has a higher file_id.

    Invalid files are quarantined. The catalog, which tracks each table's current file, is
    committed last, so a replayed batch selects the same files as the first attempt.
    """
    catalog_table = warehouse.table(CATALOG_TABLE)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_parquet_path(landing_path):
            landed_df = on_all_cores(batch_df, "file_id")
        else:
            listing_df = _discover_new_files(landing_path, warehouse, batch_id)
            if listing_df.isEmpty():
                return
            landed_df = read_listed_files(listing_df, leave_large=True)
        parsed = read_deliveries(deliveries_from_files(landed_df), run_time)
        files_df = parsed.files
        catalog_df = catalog_table.read() if catalog_table.exists() else None
        entries_df = materialize(
            _build_catalog_entries(files_df, catalog_df), "catalog"
        )
        latest_ids_df = entries_df.select(F.col("file_id").alias("source_id"))
        records_df = extract_clean_records(
            lookup_join(parsed.pieces, latest_ids_df, ["source_id"], "left_semi")
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: warehouse.table(RAW_TABLES).merge(
                records_df, _CATALOG_KEY, batch_id=batch_id
            ),
            lambda: warehouse.table(QUARANTINE_TABLE).append(parsed.failed, batch_id),
            lambda: warehouse.table(AUDIT_TABLE).append(
                select_audit_columns(files_df), batch_id
            ),
        )
        catalog_table.merge(entries_df, _CATALOG_KEY, batch_id=batch_id)

    if is_parquet_path(landing_path):
        source_df = stream_parquet(
            warehouse.spark, str(landing_path), SCHEMAS["sftp_files"]
        )
    else:
        # Spark's file source skips some file names, so use a rate source just to trigger polling.
        source_df = warehouse.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
    return start_stream(
        source_df, ingest_batch, warehouse, "file_ingest", trigger_interval
    )


def _discover_new_files(
    landing_path: str, warehouse: Warehouse, batch_id: int
) -> DataFrame:
    """Return new or re-uploaded files, with IDs higher than those of all earlier batches.

    The listing is persisted before the files are read, so a replayed batch gets the same files.
    """
    seen_files_table = warehouse.table(PICKED_UP_TABLE)
    if not seen_files_table.has_applied(batch_id):
        new_files_df = list_folder(warehouse.spark, landing_path)
        if seen_files_table.exists():
            new_files_df = new_files_df.join(
                seen_files_table.read(), new_files_df.columns, "left_anti"
            )
        if (new_files_df := materialize(new_files_df, "listing")).isEmpty():
            return new_files_df
        seen_files_table.append(
            assign_file_ids(new_files_df, after_id=batch_id << 32), batch_id
        )
    return seen_files_table.read().filter(F.col("file_id") > batch_id << 32)


def _build_catalog_entries(
    files_df: DataFrame, catalog_df: DataFrame | None
) -> DataFrame:
    """Build the updated catalog row for each table that has a loaded file in `files_df`."""
    entries_df = files_df.filter(F.col("status") == "loaded").select(
        "table_name",
        F.col("source_id").alias("file_id"),
        F.lit(1).alias("loaded_files"),
        "column_names",
    )
    if catalog_df is not None:
        entries_df = entries_df.unionByName(
            catalog_df.join(entries_df.select(_CATALOG_KEY).distinct(), _CATALOG_KEY)
        )
    return entries_df.groupBy(_CATALOG_KEY).agg(
        F.max("file_id").alias("file_id"),
        F.sum("loaded_files").alias("loaded_files"),
        F.max_by("column_names", "file_id").alias("column_names"),
    )


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the landed files and return each raw table's source file, columns and record count."""
    warehouse = Warehouse(spark, output_dir)
    landing_path = table_path(data_dir, "sftp_files")
    start_file_ingest(landing_path, warehouse, CLOSING_TIME).awaitTermination()
    records_by_table = warehouse.table(RAW_TABLES).read().groupBy(_CATALOG_KEY)
    counts_df = records_by_table.agg(F.count("*").alias("record_count"))
    return warehouse.table(CATALOG_TABLE).read().join(counts_df, _CATALOG_KEY)
