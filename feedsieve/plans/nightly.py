"""The nightly pipeline: master data, ingestion, staging, validation and reports, in that order."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.operators.staging import stage_raw_tables
from feedsieve.operators.validation import LoadOptions
from feedsieve.paths import HadoopPath
from feedsieve.plans.combine import STAGING_TABLE, write_staging
from feedsieve.plans.deliver import deliver_or_raise
from feedsieve.plans.fetch import fetch_files, fetch_mail
from feedsieve.plans.ingest import RAW_TABLES, ingest
from feedsieve.plans.load import ERROR_TABLE, FINAL_TABLE, load_invoices
from feedsieve.plans.masters import (
    NoAcceptedVersionError,
    load_masters,
    read_stored_masters,
)
from feedsieve.plans.publish import publish
from feedsieve.plans.reports import write_mode_reports
from feedsieve.schema import CLOSING_TIME, ERROR_COLUMNS
from feedsieve.session import create_literal_df, scratch_scope
from feedsieve.settings import Settings
from feedsieve.sinks.tables import VersionedFolder, Warehouse
from feedsieve.sources.deliveries import union_deliveries
from feedsieve.sources.landing import read_files, read_mail
from feedsieve.sources.remote import ServerRemote
from feedsieve.sources.tables import table_path

log = logging.getLogger(__name__)

_RECORD_KEY = ["table_name", "record_no"]
# Less than a day, so a prolonged server outage does not block the next night's load.
_RESUME_WINDOW = timedelta(hours=20)


def run_nightly(
    spark: SparkSession, settings: Settings, resume: bool | None = None
) -> None:
    """Process files from the three landing zones into the final table and the error reports.

    Fetch, publish and deliver run only if their servers are configured. A failed stage raises
    and aborts the run. Each stage reads stored tables and commits complete ones, so rerunning
    after a failure neither loses nor duplicates rows or reports:

    - A run that failed before loading has sent nothing. It restarts and picks up corrected input.
    - A run that failed later the same night resumes its remaining stages at its original run time.

    Set `resume` to override this behavior.
    """
    warehouse = Warehouse(spark, settings.output_dir)
    runs = warehouse.runs("nightly")
    if resume is None:
        resume = runs.exists() and _stopped_after_load(runs, settings.load.run_time)
    if not (resume and runs.exists()):
        with runs.new_version() as run_dir:
            HadoopPath(spark, f"{run_dir}/run_time").write_text(
                settings.load.run_time.isoformat()
            )
    run_dir = runs.current_path()
    settings = settings.at(_read_run_time(runs))
    for name, stage in _STAGES.items():
        success_marker = HadoopPath(spark, f"{run_dir}/{name}.finished")
        if not success_marker.exists():
            log.info("stage: %s", name)
            with scratch_scope():
                stage(warehouse, settings)
            success_marker.write_text("")


def _read_run_time(runs: VersionedFolder) -> datetime:
    iso_timestamp = HadoopPath(
        runs.spark, f"{runs.current_path()}/run_time"
    ).read_text()
    return datetime.fromisoformat(iso_timestamp)


def _stopped_after_load(runs: VersionedFolder, now: datetime) -> bool:
    loaded, delivered = (
        HadoopPath(runs.spark, f"{runs.current_path()}/{stage}.finished").exists()
        for stage in ("load", "deliver")
    )
    return loaded and not delivered and abs(now - _read_run_time(runs)) < _RESUME_WINDOW


def _run_masters_step(warehouse: Warehouse, settings: Settings) -> None:
    load_masters(read_files(warehouse.spark, settings.master_place), warehouse)


def _run_fetch_step(warehouse: Warehouse, settings: Settings) -> None:
    if settings.mailbox:
        fetch_mail(warehouse.spark, ServerRemote(settings.mailbox), settings.mail_place)
    if settings.drop_server:
        fetch_files(
            warehouse.spark, ServerRemote(settings.drop_server), settings.drop_place
        )


def _run_ingest_step(warehouse: Warehouse, settings: Settings) -> None:
    emails = read_mail(warehouse.spark, settings.mail_place)
    files = read_files(warehouse.spark, settings.drop_place, leave_large=True)
    ingest(union_deliveries(emails, files), warehouse, settings.load.run_time)


def combine_raw_tables(warehouse: Warehouse, settings: Settings) -> None:
    """Overwrite the staging table with the records from the stored raw tables."""
    write_staging(
        stage_raw_tables(warehouse.table(RAW_TABLES).read(), settings.feeds),
        warehouse,
        lineage=_RECORD_KEY,
        as_sent=["column_names", "cells"],
        layouts=settings.feeds,
        strict=settings.strict,
    )


def load_staging(warehouse: Warehouse, settings: Settings) -> None:
    """Rebuild the final and error tables from the stored staging table and master data."""
    staged = warehouse.table(STAGING_TABLE).read()
    load_invoices(
        staged,
        read_stored_masters(warehouse),
        warehouse,
        settings.load,
        load_order=_RECORD_KEY,
    )


def _run_report_step(warehouse: Warehouse, settings: Settings) -> None:
    errors = warehouse.table(ERROR_TABLE).read()
    partners = read_stored_masters(warehouse).partners
    write_mode_reports(
        errors, partners, warehouse, settings.load.run_time, settings.envelope
    )


def _run_publish_step(warehouse: Warehouse, settings: Settings) -> None:
    if settings.database:
        publish(warehouse, settings.database)


def _run_deliver_step(warehouse: Warehouse, settings: Settings) -> None:
    if settings.transports:
        deliver_or_raise(warehouse, settings.transports)


_STAGES = {
    "masters": _run_masters_step,
    "fetch": _run_fetch_step,
    "ingest": _run_ingest_step,
    "combine": combine_raw_tables,
    "load": load_staging,
    "report": _run_report_step,
    "publish": _run_publish_step,
    "deliver": _run_deliver_step,
}


def build_settings_from_data_dir(data_dir: str, warehouse: Warehouse) -> Settings:
    """Build settings for a run at CLOSING_TIME, using the tables in `data_dir` as landing zones."""
    return Settings(
        master_place=table_path(data_dir, "master_files"),
        mail_place=table_path(data_dir, "mail_messages"),
        drop_place=table_path(data_dir, "sftp_files"),
        output_dir=warehouse.root,
        load=LoadOptions(CLOSING_TIME),
    )


def full_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the nightly pipeline and return each deduplicated invoice as strings with its outcome.

    If a master table has no accepted version, the run aborts and the result is empty.
    """
    warehouse = Warehouse(spark, output_dir)
    settings = build_settings_from_data_dir(data_dir, warehouse)
    try:
        run_nightly(
            spark, replace(settings, load=replace(settings.load, keep_text=True))
        )
    except NoAcceptedVersionError as exc:
        log.error("the run stopped: no edition of %s was accepted", exc)
        string_columns_ddl = ", ".join(
            f"{name} string" for name in ("outcome", *ERROR_COLUMNS)
        )
        return create_literal_df(
            spark, [], f"table_name string, record_no bigint, {string_columns_ddl}"
        )
    final, errors = (
        warehouse.table(name).read() for name in (FINAL_TABLE, ERROR_TABLE)
    )
    return errors.select(
        *_RECORD_KEY, F.lit("error").alias("outcome"), *ERROR_COLUMNS
    ).unionByName(
        final.select(*_RECORD_KEY, F.lit("final").alias("outcome"), "staged_text.*"),
        allowMissingColumns=True,
    )
