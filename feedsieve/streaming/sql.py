"""DuckDB reference queries for tests: each stream's expected output after all input has arrived."""

from __future__ import annotations

from feedsieve.operators.sql import CHECKED_CTE, ROUTED_CTE, TEXT_FIELDS, VALIDATED_CTE

STREAM_VALIDATE_SPLIT = f"""
WITH {VALIDATED_CTE}
SELECT row_id, if(is_valid, 'accepted', 'rejected') AS outcome,
    coalesce(string_agg(finding, ' | ' ORDER BY place) FILTER (finding LIKE 'error:%'), '')
        AS error_message
FROM checked LEFT JOIN findings USING (row_id)
GROUP BY row_id, is_valid
"""

STREAM_LATEST_INVOICE = f"""
WITH {VALIDATED_CTE}
SELECT row_id, invoice_key, if(is_valid, 'final', 'error') AS outcome,
    count(*) OVER (PARTITION BY invoice_key) AS version_count
FROM validated
QUALIFY survives
"""

STREAM_DROP_RESENDS = f"SELECT DISTINCT {TEXT_FIELDS} FROM staged_invoices"

STREAM_ERROR_RATES = f"""
WITH {CHECKED_CTE},
windows AS (
    SELECT *,
        time_bucket(INTERVAL 6 HOUR, landed_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM checked
)
SELECT feed_no, window_start, count(*) AS row_count, count(*) FILTER (NOT is_valid) AS invalid_rows,
    invalid_rows / row_count AS invalid_share
FROM windows
GROUP BY feed_no, window_start
"""

STREAM_DELIVERY_SESSIONS = f"""
WITH {CHECKED_CTE},
paused AS (
    SELECT *,
        landed_at - lag(landed_at) OVER (PARTITION BY partner_code_p ORDER BY landed_at) AS pause
    FROM checked WHERE partner_code_p NOTNULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
        OVER (PARTITION BY partner_code_p ORDER BY landed_at) AS session_no
    FROM paused
)
SELECT partner_code_p AS partner_code,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
    count(*) AS row_count, count(*) FILTER (NOT is_valid) AS invalid_rows
FROM numbered
GROUP BY partner_code_p, session_no
"""

STREAM_CORRECTION_MATCH = f"""
WITH {CHECKED_CTE}
SELECT faulty.row_id, faulty.invoice_no_p AS invoice_no, faulty.partner_code_p AS partner_code,
    sound.row_id AS correction_row_id,
    date_sub('second', faulty.landed_at, sound.landed_at) AS wait_seconds
FROM checked faulty LEFT JOIN checked sound
    ON sound.is_valid
    AND sound.invoice_no_p = faulty.invoice_no_p AND sound.partner_code_p = faulty.partner_code_p
    AND sound.landed_at > faulty.landed_at
    AND sound.landed_at <= faulty.landed_at + INTERVAL 168 HOUR
WHERE NOT faulty.is_valid AND faulty.invoice_no_p NOTNULL AND faulty.partner_code_p NOTNULL
QUALIFY row_number() OVER (PARTITION BY faulty.row_id ORDER BY sound.landed_at, sound.row_id) = 1
"""

STREAM_ERROR_OUTBOX = f"""
WITH {ROUTED_CTE}
SELECT mode, rejected_at::DATE AS report_date, count(*) AS row_count FROM routed GROUP BY ALL
"""
