"""What the quality reports return, stated in DuckDB's SQL. The tests compare them with it."""

from __future__ import annotations

from feedsieve.functions.sql import normalize_text_sql, integer
from feedsieve.operators.sql import (
    ALL_WELL_FORMED,
    CHECKED_CTE,
    COMBINED_CTE,
    LATEST_FIRST,
    MEANS_SQL,
    MEASURE_VALUES_CTE,
    MODE_SQL,
    RAW_CELLS_CTE,
    REJECTS_CTE,
    ROUTED_CTE,
    TEXT_FIELDS,
    TYPED_CTE,
    VALIDATED_CTE,
    check_rows_sql,
    typed,
)
from feedsieve.schema import ERROR_COLUMNS, FIELDS, TYPED_FIELDS

_LANDING_MONTH = "date_trunc('month', landed_at)::DATE AS landing_month"

TYPE_STAGED_ROWS = f"""
WITH {TYPED_CTE}
SELECT row_id, invoice_no_c, invoice_dt_c, qty_c, price_amt_c, partner_code_c FROM typed
"""

BATCH_AVERAGES = f"""
WITH {TYPED_CTE}
SELECT qty_count, avg_qty, price_count, avg_price
FROM (SELECT count(qty_c) AS qty_count, count(price_amt_c) AS price_count, {MEANS_SQL} FROM typed)
"""

VALIDATE_ROWS = f"WITH {VALIDATED_CTE} SELECT row_id, error_message FROM validated"

RULE_COUNTS_BY_FEED = f"""
WITH {VALIDATED_CTE},
sized AS (SELECT row_id, feed_no, count(*) OVER (PARTITION BY feed_no) AS feed_rows FROM typed),
counted AS (
    SELECT *, finding LIKE 'error:%' AS is_error,
        count(*) FILTER (finding LIKE 'error:%') OVER (PARTITION BY row_id) AS errors
    FROM findings JOIN sized USING (row_id)
)
SELECT feed_no, finding, count(*) AS row_count, count(*) / max(feed_rows) AS feed_share,
    count(*) FILTER (is_error AND errors = 1) AS sole_error_rows
FROM counted
GROUP BY feed_no, finding
"""

ACCEPTED_WITH_WARNINGS = f"""
WITH {VALIDATED_CTE}
SELECT invoice_no_c AS invoice_no, row_id, partner_code_c AS partner_code,
    future_date, high_price, high_qty
FROM validated
WHERE survives AND is_valid AND (future_date OR high_price OR high_qty)
"""

CUSTOM_RULE_CHECKS = f"""
WITH {TYPED_CTE}
SELECT row_id, 'qty_not_positive' AS rule_name, 'error' AS severity FROM typed WHERE qty_p <= 0
UNION ALL
SELECT row_id, 'price_negative', 'error' FROM typed WHERE price_amt_p < 0
UNION ALL
SELECT row_id, 'partner_not_in_master', 'error'
FROM typed ANTI JOIN partner_master m ON m.partner_code = partner_code_p
WHERE partner_code_p NOTNULL
UNION ALL
SELECT row_id, 'stale_invoice', 'warning' FROM typed WHERE landed_at::DATE - invoice_dt_p::DATE > 90
"""

RUN_RECONCILIATION = f"""
WITH {VALIDATED_CTE}
SELECT coalesce(feed_no::VARCHAR, 'ALL') AS scope,
    count(*) AS staged_rows,
    count(*) FILTER (survives AND is_valid) AS final_rows,
    count(*) FILTER (survives AND NOT is_valid) AS error_rows,
    count(*) FILTER (NOT survives) AS dropped_rows
FROM validated
GROUP BY ROLLUP (feed_no)
"""

DELIVERY_RECEIPTS = f"""
WITH {COMBINED_CTE},
typed AS ({typed("combined")}),
fates AS (
    SELECT row_id, is_valid,
        row_number() OVER (PARTITION BY invoice_key ORDER BY {LATEST_FIRST}) = 1 AS survives
    FROM ({check_rows_sql("typed")})
)
SELECT delivery_id,
    count(*) AS record_count,
    count(*) FILTER (survives ISNULL) AS set_aside_rows,
    count(survives) AS staged_rows,
    count(*) FILTER (survives AND is_valid) AS final_rows,
    count(*) FILTER (survives AND NOT is_valid) AS error_rows,
    count(*) FILTER (NOT survives) AS dropped_rows
FROM raw_feed_rows LEFT JOIN fates USING (row_id)
GROUP BY delivery_id
"""

SUPERSEDED_ROWS = f"""
WITH {VALIDATED_CTE},
versions AS (SELECT *, [{TEXT_FIELDS}] AS texts FROM validated)
SELECT lost.row_id, lost.invoice_key, won.row_id AS survivor_row_id,
    CASE
        WHEN lost.texts IS NOT DISTINCT FROM won.texts THEN 'copy'
        WHEN lost.invoice_dt_c IS NOT DISTINCT FROM won.invoice_dt_c THEN 'tie'
        WHEN lost.invoice_dt_c IS NULL THEN 'undated'
        ELSE 'older'
    END AS reason,
    lost.is_valid AND NOT won.is_valid AS lost_valid
FROM versions lost JOIN versions won ON lost.invoice_key IS NOT DISTINCT FROM won.invoice_key
WHERE won.survives AND NOT lost.survives
"""

INVOICE_AMENDMENTS = f"""
WITH {TYPED_CTE},
versions AS (
    SELECT row_id, invoice_no_p, [{", ".join(FIELDS[1:])}] AS texts,
        row_number() OVER history AS version_no,
        lag(row_id) OVER history AS previous_row_id,
        lag(texts) OVER history AS previous_texts
    FROM typed
    WHERE invoice_no_p NOTNULL
    WINDOW history AS (PARTITION BY invoice_no_p ORDER BY landed_at, row_id)
)
FROM (
    SELECT row_id, unnest({list(FIELDS[1:])}) AS field_name, invoice_no_p AS invoice_no,
        version_no, previous_row_id,
        unnest(previous_texts) AS old_text, unnest(texts) AS new_text
    FROM versions
    WHERE version_no > 1
)
WHERE old_text IS DISTINCT FROM new_text
"""

INVOICE_NUMBER_COLLISIONS = f"""
WITH {TYPED_CTE}
SELECT invoice_no_p AS invoice_no, list_sort(list(DISTINCT partner_code_p)) AS partner_codes,
    count(*) AS row_count, count(DISTINCT feed_no) AS feed_count
FROM typed
WHERE invoice_no_p NOTNULL AND partner_code_p NOTNULL
GROUP BY invoice_no_p
HAVING count(DISTINCT partner_code_p) > 1
"""

REISSUED_INVOICE_GROUPS = f"""
WITH RECURSIVE {TYPED_CTE},
sales AS (
    SELECT DISTINCT invoice_no_p AS number,
        (partner_code_p, invoice_dt_p, qty_p, price_amt_p, warehouse_loc) AS sale
    FROM typed
    WHERE {ALL_WELL_FORMED} AND warehouse_loc <> ''
),
links AS MATERIALIZED (
    SELECT DISTINCT a.number, b.number AS other
    FROM sales a JOIN sales b ON a.sale = b.sale AND a.number <> b.number
),
reached AS (
    FROM links
    UNION
    SELECT reached.number, links.other FROM reached JOIN links ON reached.other = links.number
)
SELECT number AS invoice_no, min(other) AS group_invoice_no, count(*) AS group_size
FROM reached
GROUP BY number
"""

NORMALIZE_HEADERS = f"""
WITH {RAW_CELLS_CTE}
SELECT feed_no, cell_no, column_name, kept,
    count(*) AS row_count, count(DISTINCT delivery_id) AS delivery_count
FROM raw_cells
GROUP BY ALL
"""

CLEAN_CELLS = f"""
WITH {RAW_CELLS_CTE}
SELECT row_id,
    coalesce(list(cell ORDER BY cell_no) FILTER (cell_no NOTNULL), []) AS cells,
    (count(cell_no) - count(cell))::INT AS null_cells,
    (count(*) FILTER (cell <> as_sent))::INT AS stripped_cells
FROM raw_feed_rows LEFT JOIN raw_cells USING (row_id)
GROUP BY row_id
"""

LENGTH_VIOLATIONS = f"""
WITH {RAW_CELLS_CTE}
SELECT row_id, cell_no, column_name, length(cell)::INT AS cell_length,
    if(role IN {TYPED_FIELDS}, 100, 500) AS max_length
FROM raw_cells
WHERE kept AND cell_length > max_length
"""

SCHEMA_DRIFT = f"""
WITH {RAW_CELLS_CTE},
agreed AS (
    SELECT row_id, delivery_id, layouts.* FROM raw_feed_rows JOIN layouts USING (feed_no)
),
drifts AS (
    SELECT row_id, delivery_id, feed_no, 'missing' AS drift, folded_name, is_field
    FROM agreed ANTI JOIN raw_cells USING (row_id, folded_name)
    UNION
    SELECT row_id, delivery_id, feed_no, 'added', folded_name, false
    FROM raw_cells ANTI JOIN agreed USING (row_id, folded_name)
    WHERE feed_no IN (SELECT feed_no FROM layouts)
)
SELECT delivery_id, feed_no, drift, folded_name AS column_name, is_field AS blocks_staging,
    count(*) AS row_count
FROM drifts
GROUP BY ALL
"""

BRAND_TRANSPORT_MIX = f"""
WITH {RAW_CELLS_CTE},
records AS (
    SELECT coalesce(upper(max(cell) FILTER (role = 'brand' AND cell <> '')), 'UNKNOWN') AS brand,
        coalesce(upper(max(cell) FILTER (role = 'transport' AND cell <> '')), 'UNKNOWN')
            AS transport,
        max({integer("cell")}) FILTER (role = 'qty') AS qty
    FROM raw_feed_rows r LEFT JOIN raw_cells USING (row_id)
    WHERE r.feed_no BETWEEN 1 AND 4
    GROUP BY row_id
)
SELECT brand, transport, count(*) AS row_count,
    try_cast(coalesce(sum(qty), 0) AS BIGINT) AS total_qty,
    count(*) / sum(count(*)) OVER (PARTITION BY brand) AS brand_share
FROM records
GROUP BY brand, transport
"""

RESENT_FILES = """
SELECT file_id,
    first(file_id) OVER copies AS original_file_id,
    octet_length(content) AS size_bytes,
    file_name IS NOT DISTINCT FROM first(file_name) OVER copies AS same_name,
    date_sub('second', first(landed_at) OVER copies, landed_at) AS delay_seconds
FROM sftp_files
WHERE size_bytes > 0
WINDOW copies AS (PARTITION BY content ORDER BY landed_at, file_id)
QUALIFY file_id <> original_file_id
"""

OVERLAPPING_DELIVERIES = f"""
WITH {RAW_CELLS_CTE},
numbers AS (
    SELECT DISTINCT delivery_id, {integer("cell")} AS number
    FROM raw_cells WHERE role = 'invoice_no' AND number NOTNULL
),
sized AS (SELECT *, count(*) OVER (PARTITION BY delivery_id) AS invoices FROM numbers)
SELECT a.delivery_id AS delivery_a, b.delivery_id AS delivery_b,
    a.invoices AS invoices_a, b.invoices AS invoices_b, count(*) AS shared_invoices
FROM sized a JOIN sized b ON a.number = b.number AND a.delivery_id < b.delivery_id
GROUP BY ALL
HAVING 2 * shared_invoices >= least(invoices_a, invoices_b)
"""

MISSING_DELIVERIES = f"""
WITH {TYPED_CTE},
calendar AS (
    SELECT DISTINCT partner_code AS code, DATE '2024-07-01' + unnest(range(184))::INT AS day
    FROM partner_master WHERE partner_code NOTNULL
),
silent AS (
    SELECT *, day - (row_number() OVER (PARTITION BY code ORDER BY day))::INT AS stretch
    FROM calendar ANTI JOIN typed ON partner_code_p = code AND landed_at::DATE = day
)
SELECT code AS partner_code, min(day) AS silent_from, max(day) AS silent_to,
    count(*)::INT AS silent_days, max(day) = DATE '2024-12-31' AS ongoing
FROM silent
GROUP BY code, stretch
HAVING count(*) >= 7
"""

ARRIVAL_LAG = f"""
WITH {TYPED_CTE},
lags AS (
    SELECT feed_no, {_LANDING_MONTH}, (landed_at::DATE - invoice_dt_p::DATE)::INT AS days
    FROM typed WHERE invoice_dt_p NOTNULL
)
SELECT feed_no, landing_month, count(*) AS row_count,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_lag,
    list(days ORDER BY days)[(95 * count(*) + 99) // 100] AS p95_lag,
    count(*) FILTER (days > 30) AS late_rows,
    count(*) FILTER (days < 0) AS early_rows
FROM lags
GROUP BY feed_no, landing_month
"""

MASTER_INTEGRITY_REPORT = f"""
WITH {TYPED_CTE},
partners AS (SELECT partner_code AS code, distributor_name, {MODE_SQL} AS mode FROM partner_master),
issues(code, issue) AS (
    SELECT code, 'repeated_code' FROM partners GROUP BY code HAVING count(*) > 1
    UNION SELECT code, 'several_names' FROM partners
        GROUP BY code HAVING count(DISTINCT distributor_name) > 1
    UNION SELECT code, 'several_modes' FROM partners GROUP BY code HAVING count(DISTINCT mode) > 1
    UNION SELECT code, 'undeliverable' FROM partners
        GROUP BY code HAVING NOT bool_or(mode IN ('EMAIL', 'SFTP'))
    UNION SELECT code, 'no_location'
        FROM partners ANTI JOIN location_master ON partner_code = code AND location_name <> ''
    UNION SELECT partner_code, 'no_partner'
        FROM location_master ANTI JOIN partners ON partner_code = code
)
SELECT code AS partner_code, issue, count(row_id) AS staged_rows
FROM issues LEFT JOIN typed ON partner_code_p = code
WHERE code NOTNULL
GROUP BY code, issue
"""

UNKNOWN_DISTRIBUTORS = f"""
WITH {CHECKED_CTE}
SELECT cust_name, count(*) AS row_count, count(DISTINCT partner_code_p) AS partner_count,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
    EXISTS (
        FROM partner_master WHERE {normalize_text_sql("distributor_name")} = {normalize_text_sql("cust_name")}
    ) AS case_only
FROM checked
WHERE cust_name NOTNULL AND NOT name_listed
GROUP BY cust_name
"""

UNLISTED_PARTNER_LOCATIONS = f"""
WITH {CHECKED_CTE},
allowed(code, place) AS (FROM location_master)
SELECT partner_code_c AS partner_code, warehouse_loc, count(*) AS row_count,
    CASE
        WHEN NOT EXISTS (FROM allowed WHERE code = partner_code_c) THEN 'unknown_partner'
        WHEN EXISTS (
            FROM allowed
            WHERE code = partner_code_c AND {normalize_text_sql("place")} = {normalize_text_sql("warehouse_loc")}
        ) THEN 'case_only'
        WHEN NOT EXISTS (FROM allowed WHERE place = warehouse_loc) THEN 'unknown_place'
        ELSE 'not_allowed'
    END AS cause
FROM checked
WHERE partner_code_c NOTNULL AND warehouse_loc NOTNULL AND NOT place_listed
GROUP BY partner_code_c, warehouse_loc
"""

NAME_CODE_CONFLICTS = f"""
WITH {TYPED_CTE},
pairs AS (
    SELECT DISTINCT partner_code AS code, distributor_name AS name
    FROM partner_master WHERE code NOTNULL AND name <> ''
)
SELECT row_id, partner_code_p AS partner_code, cust_name, list(code ORDER BY code) AS expected_codes
FROM typed JOIN pairs ON name = cust_name
WHERE partner_code_p IN (SELECT code FROM pairs)
GROUP BY row_id, partner_code_p, cust_name
HAVING NOT bool_or(code = partner_code_p)
"""

PARTNER_SCORECARD = f"""
WITH {CHECKED_CTE},
scores AS (
    SELECT partner_code_p AS code, {_LANDING_MONTH}, count(*) AS row_count,
        count(DISTINCT invoice_no_p) AS invoice_count,
        count(*) FILTER (NOT is_valid) AS invalid_rows
    FROM checked WHERE partner_code_p NOTNULL GROUP BY ALL
)
SELECT code AS partner_code, landing_month,
    (SELECT min(m.distributor_name) FROM partner_master m WHERE m.partner_code = code)
        AS distributor_name,
    row_count, invoice_count, invalid_rows, invalid_rows / row_count AS invalid_share,
    (rank() OVER (PARTITION BY landing_month ORDER BY invalid_rows DESC))::INT AS fault_rank
FROM scores
"""

ERROR_RATE_SPIKES = f"""
WITH {CHECKED_CTE},
days AS (
    SELECT feed_no, landed_at::DATE AS landing_date, count(*) AS row_count,
        count(*) FILTER (NOT is_valid) AS invalid_rows
    FROM checked GROUP BY ALL
),
based AS (
    SELECT d.*, sum(b.row_count) AS base_rows, sum(b.invalid_rows) AS base_invalid
    FROM days d LEFT JOIN days b
        ON b.feed_no = d.feed_no AND d.landing_date - b.landing_date BETWEEN 1 AND 14
    GROUP BY ALL
)
SELECT feed_no, landing_date, row_count, invalid_rows, base_invalid / base_rows AS baseline_share,
    row_count >= 10 AND base_rows NOTNULL
        AND 5 * invalid_rows * base_rows > row_count * (5 * base_invalid + base_rows) AS is_spike
FROM based
"""

COLUMN_PROFILE = f"""
WITH {TYPED_CTE},
cells AS (
    SELECT feed_no, unnest({list(FIELDS)}) AS field_name, unnest([{TEXT_FIELDS}]) AS text,
        unnest([{", ".join(f"{f}_p ISNULL" if f in TYPED_FIELDS else "false" for f in FIELDS)}])
            AS unreadable
    FROM typed
)
SELECT feed_no, field_name, count(*) AS row_count,
    count(*) FILTER (text IS NULL) AS null_count,
    count(*) FILTER (text = '') AS empty_count,
    count(*) FILTER (text <> '' AND unreadable) AS malformed_count,
    count(DISTINCT nullif(text, '')) AS distinct_count,
    max(length(text))::INT AS max_length
FROM cells
GROUP BY ALL
"""

ROBUST_OUTLIERS = f"""
WITH {MEASURE_VALUES_CTE},
quartiles AS (
    SELECT partner_code, field_name,
        list(field_value ORDER BY field_value)[(count(*) + 3) // 4] AS q1,
        list(field_value ORDER BY field_value)[(3 * count(*) + 3) // 4] AS q3
    FROM measure_values GROUP BY partner_code, field_name HAVING count(*) >= 20
)
SELECT row_id, field_name, partner_code, field_value, q1, q3
FROM measure_values JOIN quartiles USING (partner_code, field_name)
WHERE field_value NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
"""

PRICE_DRIFT = f"""
WITH {TYPED_CTE},
prices(partner_code, price, is_new) AS (
    SELECT partner_code, price_amt, false FROM posted_invoices
    UNION ALL
    SELECT partner_code_p, price_amt_p, true FROM typed WHERE price_amt_p NOTNULL
),
curves AS (
    SELECT partner_code,
        count(*) FILTER (NOT is_new) OVER (PARTITION BY partner_code) AS old_count,
        count(*) FILTER (is_new) OVER (PARTITION BY partner_code) AS new_count,
        count(*) FILTER (NOT is_new) OVER rising / old_count AS old_share,
        count(*) FILTER (is_new) OVER rising / new_count AS new_share
    FROM prices
    WINDOW rising AS (PARTITION BY partner_code ORDER BY price)
)
SELECT partner_code, old_count, new_count, max(abs(old_share - new_share)) AS ks_distance
FROM curves
WHERE old_count >= 30 AND new_count >= 30
GROUP BY ALL
"""

INVOICE_TOTALS_ROLLUP = """
SELECT (3 - grouping(month) - grouping(partner_code) - grouping(warehouse_loc))::INT AS depth,
    coalesce(month, 'ALL') AS invoice_month,
    coalesce(partner_code::VARCHAR, 'ALL') AS partner,
    coalesce(warehouse_loc, 'ALL') AS warehouse,
    count(*) AS invoice_count, sum(qty)::DECIMAL(38, 0) AS total_qty,
    fsum(price_amt) AS total_amount
FROM (SELECT *, strftime(invoice_dt, '%Y-%m') AS month FROM posted_invoices)
GROUP BY ROLLUP (month, partner_code, warehouse_loc)
HAVING count(*) > 0
"""

TOP_DISTRIBUTORS_BY_LOCATION = """
SELECT warehouse_loc,
    (row_number() OVER (PARTITION BY warehouse_loc ORDER BY sum(qty) DESC, cust_name))::INT
        AS rank_no,
    cust_name, count(*) AS invoice_count, try_cast(sum(qty) AS BIGINT) AS total_qty,
    fsum(price_amt) AS total_amount
FROM posted_invoices
GROUP BY warehouse_loc, cust_name
QUALIFY rank_no <= 3
"""

SUSPECTED_DOUBLE_BILLING = """
SELECT invoice_no, lag(invoice_no) OVER alike AS previous_invoice_no, partner_code, price_amt,
    (invoice_dt::DATE - lag(invoice_dt::DATE) OVER alike)::INT AS days_apart
FROM posted_invoices
WINDOW alike AS (
    PARTITION BY partner_code, warehouse_loc, qty, price_amt ORDER BY invoice_dt, invoice_no
)
QUALIFY days_apart <= 3
"""

MODE_SUMMARY = f"""
WITH {ROUTED_CTE}
SELECT mode, count(*) AS row_count, count(DISTINCT partner_code_c) AS partner_count,
    CASE mode WHEN 'EMAIL' THEN 'mail' WHEN 'SFTP' THEN 'upload' WHEN 'API' THEN 'api_needed'
        ELSE 'unknown_mode' END AS handling
FROM routed
GROUP BY mode
"""

UNDELIVERABLE_PREVIEW = f"""
WITH {ROUTED_CTE}
SELECT mode,
    (row_number() OVER (
        PARTITION BY mode ORDER BY {", ".join(f"{name} NULLS FIRST" for name in ERROR_COLUMNS)}
    ))::INT AS preview_no,
    count(*) OVER (PARTITION BY mode) AS mode_rows,
    {TEXT_FIELDS},
    error_message
FROM routed
WHERE mode NOT IN ('EMAIL', 'SFTP')
QUALIFY preview_no <= 5
"""

REPORT_COLUMN_WIDTHS = f"""
WITH {ROUTED_CTE},
names AS (
    SELECT unnest(range(1, 10))::INT AS column_no,
        unnest({[*ERROR_COLUMNS, "mode of communication"]}) AS column_name
),
cells AS (
    SELECT unnest(range(1, 10)) AS column_no,
        unnest([{TEXT_FIELDS}, error_message, mode_of_communication]) AS text
    FROM routed WHERE mode = 'EMAIL'
)
SELECT names.column_no, column_name,
    (2 + greatest(length(column_name), max(length(text))))::INT AS width
FROM names LEFT JOIN cells USING (column_no)
GROUP BY names.column_no, column_name
"""

REJECT_RESOLUTION = f"""
WITH {CHECKED_CTE}, {REJECTS_CTE},
cases AS (
    SELECT invoice_no_p AS number, count(DISTINCT rejected_at) AS times_rejected,
        min(rejected_at) AS first_rejected_at, max(rejected_at) AS last_rejected_at
    FROM rejects ANTI JOIN posted_invoices p ON p.invoice_no = invoice_no_p
    WHERE invoice_no_p NOTNULL
    GROUP BY invoice_no_p
),
outcomes AS (
    SELECT number AS invoice_no, times_rejected, first_rejected_at,
        CASE bool_or(is_valid) WHEN true THEN 'fixed' WHEN false THEN 'resent_invalid'
            ELSE 'open' END AS status,
        min(landed_at) FILTER (is_valid) AS fixed_at
    FROM cases LEFT JOIN checked ON invoice_no_p = number AND landed_at > last_rejected_at
    GROUP BY number, times_rejected, first_rejected_at
)
SELECT *, (coalesce(fixed_at::DATE, DATE '2025-01-01') - first_rejected_at::DATE)::INT AS age_days
FROM outcomes
"""

ORPHANED_POSTED_INVOICES = """
FROM (
    SELECT partner_code, cust_name, warehouse_loc, count(*) AS invoice_count,
        fsum(price_amt) AS total_amount, max(invoice_dt) AS last_invoice_dt,
        EXISTS (FROM partner_master WHERE distributor_name = cust_name) AS name_listed,
        EXISTS (
            FROM location_master m
            WHERE m.partner_code = p.partner_code AND location_name = warehouse_loc
        ) AS place_listed
    FROM posted_invoices p
    GROUP BY partner_code, cust_name, warehouse_loc
)
WHERE NOT name_listed OR NOT place_listed
"""
