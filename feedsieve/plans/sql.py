"""DuckDB reference queries that the tests use to verify the batch jobs' output."""

from __future__ import annotations

from feedsieve.functions.sql import date, normalize_text_sql
from feedsieve.operators.sql import (
    ALL_WELL_FORMED,
    CHECKED_CTE,
    COMBINED_CTE,
    LATEST_FIRST,
    MEANS_SQL,
    MODE_SQL,
    REJECTS_CTE,
    ROUTED_CTE,
    TEXT_FIELDS,
    TYPED_CTE,
    TYPED_COLUMNS,
    VALIDATED_CTE,
    check_rows_sql,
)

COMBINE_FEEDS = f"""
WITH {COMBINED_CTE}
SELECT row_id, feed_no, {TEXT_FIELDS} FROM combined
"""

TRANSFORM_LOAD_FINAL = f"""
WITH {VALIDATED_CTE}
SELECT {TYPED_COLUMNS} FROM validated WHERE survives AND is_valid
"""

TRANSFORM_LOAD_ERRORS = f"""
WITH {VALIDATED_CTE}
SELECT row_id, {TEXT_FIELDS}, error_message FROM validated WHERE survives AND NOT is_valid
"""

TRANSFORM_LOAD_WITH_OPTIONS = f"""
WITH {TYPED_CTE},
redated AS (
    SELECT * EXCLUDE (invoice_dt_p, invoice_dt_c),
        if(feed_no = 9, {date("invoice_dt", "%d-%m-%Y")}, typed.invoice_dt_p) AS reading,
        reading AS invoice_dt_p,
        if(invoice_dt = '', typed.invoice_dt_c, reading) AS invoice_dt_c
    FROM typed
),
survivors AS (
    FROM redated WHERE coalesce(invoice_no, '') = ''
    UNION ALL
    FROM redated WHERE invoice_no <> ''
    QUALIFY row_number() OVER (PARTITION BY invoice_key ORDER BY {LATEST_FIRST}) = 1
)
SELECT row_id,
    if(
        {ALL_WELL_FORMED} AND cust_name <> '' AND warehouse_loc <> ''
        AND {normalize_text_sql("cust_name")} IN (SELECT {normalize_text_sql("distributor_name")} FROM partner_master)
        AND EXISTS (
            FROM location_master m WHERE m.partner_code = partner_code_c
                AND {normalize_text_sql("location_name")} = {normalize_text_sql("warehouse_loc")}
        ),
        'final', 'error'
    ) AS outcome,
    invoice_dt_c
FROM survivors
"""

UPSERT_FINAL_TABLE = f"""
WITH {VALIDATED_CTE},
accepted AS (SELECT {TYPED_COLUMNS} FROM validated WHERE survives AND is_valid),
changes AS (
    SELECT fresh.*, if(p.invoice_no IS NULL, 'inserted', 'updated') AS merge_action
    FROM (FROM accepted EXCEPT FROM posted_invoices) fresh
    LEFT JOIN posted_invoices p ON p.invoice_no = fresh.invoice_no
    WHERE p.invoice_no IS NULL OR fresh.invoice_dt >= p.invoice_dt
)
FROM changes
UNION ALL
SELECT *, 'kept' FROM posted_invoices ANTI JOIN changes USING (invoice_no)
"""

REPROCESS_REJECTS = f"""
WITH {REJECTS_CTE},
passing AS (SELECT {TYPED_COLUMNS}, rejected_at FROM ({check_rows_sql("rejects")}) WHERE is_valid)
FROM passing ANTI JOIN posted_invoices USING (invoice_no)
QUALIFY row_number() OVER (
    PARTITION BY invoice_no
    ORDER BY (invoice_dt, rejected_at, cust_name, warehouse_loc, qty, price_amt, partner_code) DESC
) = 1
"""

BACKFILL_DAILY_RUNS = f"""
WITH {CHECKED_CTE},
daily AS (
    SELECT *, landed_at::DATE AS run_date,
        row_number() OVER (PARTITION BY run_date, invoice_key ORDER BY {LATEST_FIRST}) = 1
            AS survives
    FROM checked
),
means AS (SELECT run_date, {MEANS_SQL} FROM daily GROUP BY run_date)
SELECT run_date,
    count(*) AS staged_rows,
    count(*) FILTER (survives AND is_valid) AS final_rows,
    count(*) FILTER (survives AND NOT is_valid) AS error_rows,
    count(*) FILTER (NOT survives) AS dropped_rows,
    count(*) FILTER (
        survives AND is_valid
        AND (invoice_dt_c > run_date + INTERVAL 1 DAY OR qty_c > avg_qty OR price_amt_c > avg_price)
    ) AS warned_rows,
    avg_qty,
    avg_price
FROM daily JOIN means USING (run_date)
GROUP BY run_date, avg_qty, avg_price
"""

ROUTE_ERROR_REPORTS = f"""
WITH {ROUTED_CTE}
SELECT mode,
    CASE mode WHEN 'EMAIL' THEN 'error_report.xlsx' WHEN 'SFTP' THEN 'error_batch.txt' END
        AS report_name,
    {TEXT_FIELDS},
    error_message
FROM routed
"""

EMAIL_ERROR_WORKBOOK = rf"""
WITH {ROUTED_CTE},
report AS (
    SELECT {TEXT_FIELDS}, error_message, mode_of_communication FROM routed WHERE mode = 'EMAIL'
)
SELECT nullif(regexp_replace(COLUMNS(*), '[\x00-\x08\x0b\x0c\x0e-\x1f]', '', 'g'), '') FROM report
"""

SFTP_ERROR_BATCH = rf"""
WITH {ROUTED_CTE}
SELECT array_to_string(
    [
        if(regexp_matches(f, '[,"\r\n]'), '"' || replace(f, '"', '""') || '"', coalesce(f, ''))
        FOR f IN [{TEXT_FIELDS}, error_message, mode_of_communication]
    ],
    ','
) AS record_text
FROM routed
WHERE mode = 'SFTP'
"""

PARTNER_ERROR_REPORTS = f"""
WITH {REJECTS_CTE},
partners AS (
    SELECT partner_code AS code, list_sort(list(DISTINCT {MODE_SQL})) AS modes
    FROM partner_master GROUP BY code
)
SELECT coalesce(code::VARCHAR, 'unassigned') AS report,
    count(*) AS row_count,
    count(DISTINCT invoice_key) AS invoice_count,
    min(rejected_at) AS first_rejected_at,
    max(rejected_at) AS last_rejected_at,
    coalesce(any_value(modes), ['UNKNOWN']) AS modes
FROM rejects LEFT JOIN partners ON code = partner_code_p
GROUP BY code
"""
