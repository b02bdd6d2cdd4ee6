"""What the repairs return, stated in DuckDB's SQL. The tests compare them with it."""

from __future__ import annotations

from feedsieve.functions.sql import date, integer, price
from feedsieve.operators.sql import RAW_CELLS_CTE, TYPED_CTE

REPAIR_NUMERIC_TEXT = f"""
WITH {TYPED_CTE},
malformed(row_id, field_name, original_text) AS (
    SELECT row_id, 'qty', qty FROM typed WHERE qty <> '' AND qty_p ISNULL
    UNION ALL
    SELECT row_id, 'price_amt', price_amt FROM typed WHERE price_amt <> '' AND price_amt_p ISNULL
),
rewritten AS (
    SELECT *,
        regexp_replace(regexp_replace(original_text, '^[$€] *', ''), ' pcs$', '') AS bare,
        CASE
            WHEN regexp_full_match(bare, '[+-]?[0-9]{{1,3}}(,[0-9]{{3}})+([.][0-9]+)?')
                THEN replace(bare, ',', '')
            WHEN regexp_full_match(bare, '[+-]?[0-9]+,[0-9][0-9]?') THEN replace(bare, ',', '.')
            ELSE bare
        END AS plain,
        if(field_name = 'qty', regexp_replace(plain, '[.]0+$', ''), plain) AS text
    FROM malformed
)
SELECT row_id, field_name, original_text,
    CASE WHEN if(field_name = 'qty', {integer("text")}, {price("text")}) NOTNULL THEN text END
        AS repaired_text
FROM rewritten
"""

REPAIR_DAY_FIRST_DATES = f"""
WITH {TYPED_CTE},
readings AS (
    SELECT *, ({date("invoice_dt", "%d-%m-%Y")})::DATE AS dmy, invoice_dt_p::DATE AS mdy,
        (dmy NOTNULL AND mdy ISNULL)::INT - (mdy NOTNULL AND dmy ISNULL)::INT AS vote
    FROM typed
    WHERE regexp_full_match(invoice_dt, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
)
SELECT row_id,
    if(
        coalesce(
            nullif(sum(vote) OVER (PARTITION BY feed_no, partner_code_c), 0),
            sum(vote) OVER (PARTITION BY feed_no)
        ) > 0,
        'dmy', 'mdy'
    ) AS date_order,
    if(date_order = 'dmy', dmy, mdy) AS repaired_date,
    CASE WHEN repaired_date ISNULL THEN 'unreadable' WHEN mdy ISNULL THEN 'recovered'
        WHEN mdy <> repaired_date THEN 'swapped' ELSE 'same' END AS effect
FROM readings
"""

CONSOLIDATE_INVOICE_VERSIONS = f"""
WITH {TYPED_CTE}
SELECT invoice_no_p AS invoice_no,
    arg_max(invoice_dt_p, row_id) AS invoice_dt,
    arg_max(nullif(cust_name, ''), row_id) AS cust_name,
    arg_max(nullif(warehouse_loc, ''), row_id) AS warehouse_loc,
    arg_max(qty_p, row_id) AS qty,
    arg_max(price_amt_p, row_id) AS price_amt,
    partner_code_p AS partner_code,
    count(*) AS version_count,
    list_unique([
        max(row_id) FILTER (invoice_dt_p NOTNULL),
        max(row_id) FILTER (typed.cust_name <> ''),
        max(row_id) FILTER (typed.warehouse_loc <> ''),
        max(row_id) FILTER (qty_p NOTNULL),
        max(row_id) FILTER (price_amt_p NOTNULL)
    ])::INT AS donor_rows
FROM typed
WHERE invoice_no_p NOTNULL AND partner_code_p NOTNULL
GROUP BY invoice_no_p, partner_code_p
"""

FILL_BLANKS_FROM_MASTERS = f"""
WITH {TYPED_CTE},
possible(row_id, field_name, text) AS (
    SELECT row_id, 'cust_name', distributor_name
    FROM typed JOIN partner_master m ON m.partner_code = partner_code_p
    WHERE coalesce(cust_name, '') = ''
    UNION
    SELECT row_id, 'warehouse_loc', location_name
    FROM typed JOIN location_master m ON m.partner_code = partner_code_p
    WHERE coalesce(warehouse_loc, '') = ''
    UNION
    SELECT row_id, 'partner_code', m.partner_code::VARCHAR
    FROM typed JOIN partner_master m ON distributor_name = cust_name AND cust_name <> ''
    WHERE coalesce(typed.partner_code, '') = ''
)
SELECT row_id, field_name, min(text) AS filled_text
FROM possible
WHERE text <> ''
GROUP BY row_id, field_name
HAVING count(*) = 1
"""

SUGGEST_COLUMN_RENAMES = f"""
WITH {RAW_CELLS_CTE},
lacking AS (
    SELECT row_id, role AS field_name FROM raw_feed_rows JOIN layouts USING (feed_no) WHERE is_field
    EXCEPT SELECT row_id, role FROM raw_cells
),
candidates AS (
    SELECT feed_no, field_name, folded_name AS column_name,
        CASE field_name
            WHEN 'invoice_dt' THEN {date("cell")} NOTNULL
            WHEN 'price_amt' THEN {price("cell")} NOTNULL
            WHEN 'cust_name' THEN cell IN (SELECT distributor_name FROM partner_master)
            WHEN 'warehouse_loc' THEN cell IN (SELECT location_name FROM location_master)
            WHEN 'partner_code' THEN {integer("cell")} IN (SELECT partner_code FROM partner_master)
            ELSE {integer("cell")} NOTNULL
        END AS fits
    FROM raw_cells JOIN lacking USING (row_id)
    WHERE first_in_any_case AND role ISNULL
)
SELECT feed_no, field_name, column_name,
    count(*) AS row_count, count(*) FILTER (fits) / count(*) AS fit_share
FROM candidates
GROUP BY ALL
"""
