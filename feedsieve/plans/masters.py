"""Load each master table atomically from its source files and maintain the partner history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from feedsieve.session import cached, run_concurrently
from feedsieve.sinks.tables import Warehouse
from feedsieve.sources.landing import read_master_files
from feedsieve.sources.master_editions import (
    LOCATIONS,
    PARTNERS,
    MasterFormat,
    get_accepted_versions,
    audit_master_versions,
)
from feedsieve.sources.tables import Masters

log = logging.getLogger(__name__)


class NoAcceptedVersionError(Exception):
    """Raised when every version of a master file was rejected, or none was delivered."""


def load_master(
    master: MasterFormat, files_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite a master table with its latest accepted version and return the table.

    Each version's status and any rejection reason are written to `<table>_editions`. If no version
    is accepted, the master table is left unchanged and `NoAcceptedVersionError` is raised.
    """
    with cached(master.rows(files_df)) as df:
        is_accepted = F.col("status") == "accepted"
        metrics = Observation()
        versions_df = audit_master_versions(df).observe(
            metrics,
            F.max(F.when(is_accepted, F.col("file_id"))).alias("newest"),
            F.count_if(~is_accepted).alias("refused"),
        )
        warehouse.table(f"{master.table}_editions").replace(versions_df)
        latest_file_id = metrics.get["newest"]
        rejected_count = metrics.get["refused"]
        if rejected_count:
            log.warning(
                "%d refused editions are listed in %s_editions",
                rejected_count,
                master.table,
            )
        if latest_file_id is None:
            raise NoAcceptedVersionError(master.file_name)
        return warehouse.table(master.table).replace(master.entries(df, latest_file_id))


def load_masters(files_df: DataFrame, warehouse: Warehouse) -> None:
    """Load the partner and location master tables concurrently."""
    run_concurrently(
        warehouse.spark,
        lambda: load_master(PARTNERS, files_df, warehouse),
        lambda: load_master(LOCATIONS, files_df, warehouse),
    )


def read_stored_masters(warehouse: Warehouse) -> Masters:
    """Read the most recently loaded master tables."""
    tables = (
        warehouse.table(m.table).read().select(*m.columns)
        for m in (PARTNERS, LOCATIONS)
    )
    return Masters(*tables)


def record_partner_history(files_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the accepted partner master versions and rebuild the SCD Type 2 history table.

    Versions are keyed by file_id, so they can arrive out of order or more than once.
    """
    versions_table = warehouse.table("partner_editions")
    entries_table = warehouse.table("partner_entries")
    with cached(PARTNERS.rows(files_df)) as df:
        accepted_df = get_accepted_versions(df)
        entries_df = df.filter(F.isnotnull("partner_code")).join(
            accepted_df, "file_id", "left_semi"
        )
        entries_table.merge(
            entries_df.select("file_id", *PARTNERS.columns).distinct(), ["file_id"]
        )
        versions_table.merge(accepted_df, ["file_id"])
    history_df = _build_validity_periods(entries_table.read(), versions_table.read())
    return warehouse.table("partner_history").replace(history_df)


def _build_validity_periods(entries_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return one row per entry and range of consecutive versions (gaps and islands).

    Each window partition holds at most one row per version.
    """
    version_window = Window.partitionBy("file_name").orderBy("file_id")
    versions_df = versions_df.withColumns(
        {
            "edition_no": F.row_number().over(version_window),
            "replaced_at": F.lead("landed_at").over(version_window),
        }
    )
    entry_window = Window.partitionBy(*PARTNERS.columns).orderBy("edition_no")
    island_id = F.col("edition_no") - F.row_number().over(entry_window)
    return (
        entries_df.join(versions_df, "file_id")
        .withColumn("editions_missed", island_id)
        .groupBy(*PARTNERS.columns, "editions_missed")
        .agg(
            F.min("file_id").alias("from_file_id"),
            F.min_by("landed_at", "file_id").alias("valid_from"),
            F.max_by("replaced_at", "file_id").alias("valid_to"),
        )
        .drop("editions_missed")
    )


def load_partner_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load distributors from the latest valid workbook, or return no rows if there is none."""
    return _load_or_empty(PARTNERS, spark, data_dir, output_dir)


def load_location_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load allowed locations from the latest valid flat file, or return no rows if none exists."""
    return _load_or_empty(LOCATIONS, spark, data_dir, output_dir)


def partner_master_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the validity periods of each (code, name, mode) entry in the partner master."""
    return record_partner_history(
        read_master_files(spark, data_dir), Warehouse(spark, output_dir)
    )


def _load_or_empty(
    master: MasterFormat, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    files_df = read_master_files(spark, data_dir)
    try:
        return load_master(master, files_df, Warehouse(spark, output_dir))
    except NoAcceptedVersionError:
        log.error("no edition of %s was accepted", master.file_name)
        return master.rows(files_df).select("file_id", *master.columns).limit(0)
