"""Compare every query that can be expressed in SQL against its reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from feedsieve.plans import backfill, combine, merge, reports
from feedsieve.plans import sql as plans_sql
from feedsieve.quality import (
    deliveries,
    duplicates,
    findings,
    master_changes,
    masters,
    posted,
    profiles,
    ranges,
    raw_feeds,
    reconciliation,
    rejects,
    trends,
)
from feedsieve.quality import sql as quality_sql
from feedsieve.repair import blanks, columns, values, versions
from feedsieve.repair import sql as repair_sql
from feedsieve.streaming import corrections, invoices, monitoring, outbox
from feedsieve.streaming import sql as streaming_sql
from tests.support.compare import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    backfill.backfill_daily_runs: plans_sql.BACKFILL_DAILY_RUNS,
    combine.combine_feeds: plans_sql.COMBINE_FEEDS,
    merge.upsert_final_table: plans_sql.UPSERT_FINAL_TABLE,
    merge.reprocess_rejects: plans_sql.REPROCESS_REJECTS,
    reports.route_error_reports: plans_sql.ROUTE_ERROR_REPORTS,
    reports.email_error_workbook: plans_sql.EMAIL_ERROR_WORKBOOK,
    reports.sftp_error_batch: plans_sql.SFTP_ERROR_BATCH,
    reports.partner_error_reports: plans_sql.PARTNER_ERROR_REPORTS,
    deliveries.resent_files: quality_sql.RESENT_FILES,
    deliveries.overlapping_deliveries: quality_sql.OVERLAPPING_DELIVERIES,
    deliveries.missing_deliveries: quality_sql.MISSING_DELIVERIES,
    deliveries.arrival_lag: quality_sql.ARRIVAL_LAG,
    reconciliation.run_reconciliation: quality_sql.RUN_RECONCILIATION,
    reconciliation.delivery_receipts: quality_sql.DELIVERY_RECEIPTS,
    duplicates.superseded_rows: quality_sql.SUPERSEDED_ROWS,
    duplicates.invoice_amendments: quality_sql.INVOICE_AMENDMENTS,
    duplicates.invoice_number_collisions: quality_sql.INVOICE_NUMBER_COLLISIONS,
    duplicates.reissued_invoice_groups: quality_sql.REISSUED_INVOICE_GROUPS,
    findings.type_staged_rows: quality_sql.TYPE_STAGED_ROWS,
    findings.batch_averages: quality_sql.BATCH_AVERAGES,
    findings.validate_rows: quality_sql.VALIDATE_ROWS,
    findings.rule_counts_by_feed: quality_sql.RULE_COUNTS_BY_FEED,
    findings.accepted_with_warnings: quality_sql.ACCEPTED_WITH_WARNINGS,
    findings.custom_rule_checks: quality_sql.CUSTOM_RULE_CHECKS,
    masters.master_integrity_report: quality_sql.MASTER_INTEGRITY_REPORT,
    masters.unknown_distributors: quality_sql.UNKNOWN_DISTRIBUTORS,
    masters.unlisted_partner_locations: quality_sql.UNLISTED_PARTNER_LOCATIONS,
    masters.name_code_conflicts: quality_sql.NAME_CODE_CONFLICTS,
    master_changes.orphaned_posted_invoices: quality_sql.ORPHANED_POSTED_INVOICES,
    posted.invoice_totals_rollup: quality_sql.INVOICE_TOTALS_ROLLUP,
    posted.top_distributors_by_location: quality_sql.TOP_DISTRIBUTORS_BY_LOCATION,
    posted.suspected_double_billing: quality_sql.SUSPECTED_DOUBLE_BILLING,
    profiles.column_profile: quality_sql.COLUMN_PROFILE,
    ranges.robust_outliers: quality_sql.ROBUST_OUTLIERS,
    ranges.price_drift: quality_sql.PRICE_DRIFT,
    raw_feeds.normalize_headers: quality_sql.NORMALIZE_HEADERS,
    raw_feeds.clean_cells: quality_sql.CLEAN_CELLS,
    raw_feeds.length_violations: quality_sql.LENGTH_VIOLATIONS,
    raw_feeds.schema_drift: quality_sql.SCHEMA_DRIFT,
    raw_feeds.brand_transport_mix: quality_sql.BRAND_TRANSPORT_MIX,
    rejects.mode_summary: quality_sql.MODE_SUMMARY,
    rejects.undeliverable_preview: quality_sql.UNDELIVERABLE_PREVIEW,
    rejects.report_column_widths: quality_sql.REPORT_COLUMN_WIDTHS,
    rejects.reject_resolution: quality_sql.REJECT_RESOLUTION,
    trends.partner_scorecard: quality_sql.PARTNER_SCORECARD,
    trends.error_rate_spikes: quality_sql.ERROR_RATE_SPIKES,
    values.repair_numeric_text: repair_sql.REPAIR_NUMERIC_TEXT,
    values.repair_day_first_dates: repair_sql.REPAIR_DAY_FIRST_DATES,
    versions.consolidate_invoice_versions: repair_sql.CONSOLIDATE_INVOICE_VERSIONS,
    columns.suggest_column_renames: repair_sql.SUGGEST_COLUMN_RENAMES,
    blanks.fill_blanks_from_masters: repair_sql.FILL_BLANKS_FROM_MASTERS,
    corrections.stream_correction_match: streaming_sql.STREAM_CORRECTION_MATCH,
    invoices.stream_validate_split: streaming_sql.STREAM_VALIDATE_SPLIT,
    invoices.stream_latest_invoice: streaming_sql.STREAM_LATEST_INVOICE,
    invoices.stream_drop_resends: streaming_sql.STREAM_DROP_RESENDS,
    monitoring.stream_error_rates: streaming_sql.STREAM_ERROR_RATES,
    monitoring.stream_delivery_sessions: streaming_sql.STREAM_DELIVERY_SESSIONS,
    outbox.stream_error_outbox: streaming_sql.STREAM_ERROR_OUTBOX,
}

# Queries with a join or window that handles skewed keys separately.
SKEW_AWARE_JOBS = [
    backfill.backfill_daily_runs,
    raw_feeds.brand_transport_mix,
    duplicates.invoice_amendments,
    masters.name_code_conflicts,
    deliveries.overlapping_deliveries,
    reports.partner_error_reports,
    trends.partner_scorecard,
    ranges.price_drift,
    duplicates.reissued_invoice_groups,
    rejects.reject_resolution,
    values.repair_day_first_dates,
    deliveries.resent_files,
    ranges.robust_outliers,
    corrections.stream_correction_match,
    duplicates.superseded_rows,
    posted.suspected_double_billing,
    masters.unknown_distributors,
    findings.validate_rows,
]


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_JOB)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL_BY_JOB[query], data_dir)


@pytest.mark.parametrize("query", SKEW_AWARE_JOBS)
def test_skew_handling_matches_reference_sql(
    spark, awkward_dir, large_scale_plans, query
):
    assert_matches_sql(
        query(spark, awkward_dir), REFERENCE_SQL_BY_JOB[query], awkward_dir
    )
