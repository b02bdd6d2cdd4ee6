"""Ingest new deliveries incrementally and publish a change data feed for the final table.

Every step is idempotent, and a run's changes are committed last, under its run number. An
interrupted run can therefore be restarted, and a completed run is skipped.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.functions.values import timestamp_literal
from feedsieve.operators.skew import lookup_join
from feedsieve.operators.validation import first_row_per_group
from feedsieve.plans.ingest import ingest
from feedsieve.plans.load import FINAL_TABLE
from feedsieve.plans.masters import NoAcceptedVersionError, load_masters
from feedsieve.plans.nightly import (
    combine_raw_tables,
    load_staging,
    build_settings_from_data_dir,
)
from feedsieve.schema import FIELDS
from feedsieve.session import create_literal_df, materialize, scratch_scope
from feedsieve.settings import Settings
from feedsieve.sinks.tables import StoredTable, Warehouse
from feedsieve.sources.deliveries import EMAIL, SFTP, union_deliveries
from feedsieve.sources.landing import is_parquet_path, read_files, read_mail
from feedsieve.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

CHANGES_TABLE = "final_changes"
TAKEN_TABLE = "taken_deliveries"
CUTOFFS = (datetime(2024, 9, 1), datetime(2024, 11, 1), None)


def run_increment(
    spark: SparkSession,
    settings: Settings,
    run_no: int,
    cut_off: datetime | None = None,
) -> None:
    """Load data that landed before `cut_off` and append the resulting changes to CHANGES_TABLE.

    Run numbers must increase. Emails and files must be in Parquet landing tables, which have
    stable IDs.
    """
    if not (
        is_parquet_path(settings.mail_place) and is_parquet_path(settings.drop_place)
    ):
        raise ValueError("incremental runs need packed landing places, named *.parquet")
    warehouse = Warehouse(spark, settings.output_dir)
    changes_table = warehouse.table(CHANGES_TABLE)
    if changes_table.has_applied(run_no):
        return
    before_cutoff = (
        F.col("landed_at") < timestamp_literal(cut_off) if cut_off else F.lit(True)
    )
    empty_df = create_literal_df(spark, [], SCHEMAS["posted_invoices"])
    with scratch_scope():
        try:
            load_masters(
                read_files(spark, settings.master_place).filter(before_cutoff),
                warehouse,
            )
        except NoAcceptedVersionError as exc:
            log.error(
                "run %d loads nothing: no edition of %s was accepted", run_no, exc
            )
            final_df = empty_df
        else:
            emails_df = read_mail(spark, settings.mail_place).filter(before_cutoff)
            files_df = read_files(spark, settings.drop_place).filter(before_cutoff)
            _ingest_new_files(emails_df, files_df, warehouse, settings.load.run_time)
            combine_raw_tables(warehouse, settings)
            load_staging(warehouse, settings)
            final_df = warehouse.table(FINAL_TABLE).read()
        published_df = (
            replay_changes(changes_table.read()) if changes_table.exists() else empty_df
        )
        changes_df = compare_invoices(published_df, final_df).select(
            F.lit(run_no).alias("run_no"), "*"
        )
        changes_table.append(changes_df, batch_id=run_no, partition_by=["run_no"])


def replay_changes(changes_df: DataFrame) -> DataFrame:
    """Rebuild the snapshot that a consumer has after applying `changes_df` in run order."""
    latest_df = first_row_per_group(changes_df, ["invoice_no"], [F.desc("run_no")])
    return latest_df.filter("change_type <> 'deleted'").select(*FIELDS)


def compare_invoices(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return changed invoices with their `change_type` and new values (old values for deletes)."""
    old_df, new_df = (
        df.select("invoice_no", F.struct(*FIELDS).alias(side))
        for side, df in (("old", old_df), ("new", new_df))
    )
    change_type = F.when(F.isnull("old"), "inserted").when(F.isnull("new"), "deleted")
    diff_df = old_df.join(new_df, "invoice_no", "full").filter("NOT old <=> new")
    return diff_df.select(
        change_type.otherwise("updated").alias("change_type"),
        F.coalesce("new", "old").alias("row"),
    ).select("change_type", "row.*")


def nightly_change_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_offs: Sequence[datetime | None] = CUTOFFS,
) -> DataFrame:
    """Run one incremental load per cutoff and return each run's inserts, updates and deletes."""
    warehouse = Warehouse(spark, output_dir)
    for run_no, cut_off in enumerate(cut_offs, start=1):
        run_increment(
            spark, build_settings_from_data_dir(data_dir, warehouse), run_no, cut_off
        )
    return warehouse.table(CHANGES_TABLE).read()


def _ingest_new_files(
    emails_df: DataFrame, files_df: DataFrame, warehouse: Warehouse, run_time: datetime
) -> None:
    """Ingest unprocessed deliveries. Only IDs are compared, so no file is parsed again."""
    processed_table = warehouse.table(TAKEN_TABLE)
    sources = {EMAIL: (emails_df, "mail_id"), SFTP: (files_df, "file_id")}
    new_ids_df = materialize(
        _filter_unprocessed(sources, processed_table), "new-deliveries"
    )
    min_ids = dict(new_ids_df.groupBy("source").agg(F.min("source_id")).collect())

    def get_new_rows(source: str) -> DataFrame:
        df, id_col = sources[source]
        ids_df = new_ids_df.filter(F.col("source") == source).select(
            F.col("source_id").alias(id_col)
        )
        recent_df = df.filter(F.col(id_col) >= min_ids.get(source))
        return lookup_join(recent_df, ids_df, [id_col], "left_semi")

    ingest(
        union_deliveries(get_new_rows(EMAIL), get_new_rows(SFTP)),
        warehouse,
        run_time,
        incremental=True,
    )
    processed_table.append(new_ids_df)


def _filter_unprocessed(
    sources: dict[str, tuple[DataFrame, str]], processed_table: StoredTable
) -> DataFrame:
    email_ids_df, sftp_ids_df = (
        df.select(F.lit(source).alias("source"), F.col(id_col).alias("source_id"))
        for source, (df, id_col) in sources.items()
    )
    ids_df = email_ids_df.union(sftp_ids_df)
    return (
        ids_df.join(processed_table.read(), ids_df.columns, "left_anti")
        if processed_table.exists()
        else ids_df
    )
