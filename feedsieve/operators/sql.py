"""DuckDB equivalents of the shared operators, written as common table expressions.

For each numeric and date field, `<field>_p` is the parsed value of a well-formed string, and
`<field>_c` is the typed value, which also treats '' as zero.
"""

from __future__ import annotations

from feedsieve.functions.sql import clean_cell_sql, date, integer, price, strip_sql
from feedsieve.schema import FEED_LAYOUTS, FIELDS, TYPED_FIELDS

TEXT_FIELDS = ", ".join(FIELDS)
TYPED_COLUMNS = ", ".join(f"{f}_c AS {f}" if f in TYPED_FIELDS else f for f in FIELDS)
ALL_WELL_FORMED = " AND ".join(f"{field}_p IS NOT NULL" for field in TYPED_FIELDS)
LATEST_FIRST = "invoice_dt_c DESC NULLS LAST, row_id DESC"
MODE_SQL = f"coalesce(upper({strip_sql('mode_of_communication')}), 'UNKNOWN')"


def typed(table: str) -> str:
    return f"""
    SELECT *,
        {integer("invoice_no")} AS invoice_no_p,
        {date("invoice_dt")} AS invoice_dt_p,
        {integer("qty")} AS qty_p,
        {price("price_amt")} AS price_amt_p,
        {integer("partner_code")} AS partner_code_p,
        if(invoice_no = '', 0, invoice_no_p) AS invoice_no_c,
        if(invoice_dt = '', TIMESTAMP '1900-01-01', invoice_dt_p) AS invoice_dt_c,
        if(qty = '', 0, qty_p) AS qty_c,
        if(price_amt = '', 0, price_amt_p) AS price_amt_c,
        if(partner_code = '', 0, partner_code_p) AS partner_code_c,
        coalesce(invoice_no_c::VARCHAR, invoice_no) AS invoice_key
    FROM {table}"""


def check_rows_sql(typed_table: str) -> str:
    return f"""
    SELECT *,
        name_listed AND place_listed AND cust_name <> '' AND warehouse_loc <> ''
            AND {ALL_WELL_FORMED} AS is_valid
    FROM (
        SELECT *,
            EXISTS (FROM partner_master WHERE distributor_name = cust_name) AS name_listed,
            EXISTS (
                FROM location_master m
                WHERE m.partner_code = partner_code_c AND location_name = warehouse_loc
            ) AS place_listed
        FROM {typed_table}
    )"""


TYPED_CTE = f"typed AS MATERIALIZED ({typed('staged_invoices')})"
CHECKED_CTE = f"{TYPED_CTE}, checked AS MATERIALIZED ({check_rows_sql('typed')})"

MEANS_SQL = """(sum(qty_c) // nullif(count(qty_c), 0))::BIGINT AS avg_qty,
    favg(price_amt_c) AS avg_price"""

VALIDATED_CTE = f"""{CHECKED_CTE},
means AS (SELECT {MEANS_SQL} FROM typed),
flagged AS (
    SELECT *,
        coalesce(invoice_dt_p > TIMESTAMP '2025-01-01', false) AS future_date,
        coalesce(price_amt_p > (SELECT avg_price FROM means), false) AS high_price,
        coalesce(qty_p > (SELECT avg_qty FROM means), false) AS high_qty,
        row_number() OVER (PARTITION BY invoice_key ORDER BY {LATEST_FIRST}) = 1 AS survives
    FROM checked
),
cells(row_id, place, label, text, readable, warning) AS (
    SELECT row_id, 1, 'invoice number', invoice_no, invoice_no_p NOTNULL, NULL FROM flagged
    UNION ALL SELECT row_id, 2, 'invoice date', invoice_dt, invoice_dt_p NOTNULL,
        if(future_date, 'future invoice date', NULL) FROM flagged
    UNION ALL SELECT row_id, 3, 'customer name', cust_name, true, NULL FROM flagged
    UNION ALL SELECT row_id, 4, 'warehouse location', warehouse_loc, true, NULL FROM flagged
    UNION ALL SELECT row_id, 5, 'partner code', partner_code, partner_code_p NOTNULL, NULL
        FROM flagged
    UNION ALL SELECT row_id, 6, 'price', price_amt, price_amt_p NOTNULL,
        if(high_price, 'price out of range', NULL) FROM flagged
    UNION ALL SELECT row_id, 7, 'quantity', qty, qty_p NOTNULL,
        if(high_qty, 'quantity out of range', NULL) FROM flagged
),
findings(row_id, place, finding) AS (
    SELECT row_id, place, 'error: null ' || label FROM cells WHERE coalesce(text, '') = ''
    UNION ALL SELECT row_id, place, 'error: datatype mismatch - ' || label
        FROM cells WHERE text <> '' AND NOT readable
    UNION ALL SELECT row_id, place, 'warning: ' || warning FROM cells WHERE warning NOTNULL
    UNION ALL SELECT row_id, 8, 'error: distributor not in master'
        FROM flagged WHERE cust_name NOTNULL AND NOT name_listed
    UNION ALL SELECT row_id, 9, 'error: partner-location mismatch'
        FROM flagged WHERE partner_code_c NOTNULL AND warehouse_loc NOTNULL AND NOT place_listed
),
messages AS (
    SELECT row_id, string_agg(finding, ' | ' ORDER BY place) AS text FROM findings GROUP BY 1
),
validated AS (
    SELECT flagged.*, coalesce(text, '') AS error_message
    FROM flagged LEFT JOIN messages USING (row_id)
)"""

MEASURE_VALUES_CTE = f"""{TYPED_CTE},
measure_values AS (
    UNPIVOT (
        SELECT row_id, feed_no, partner_code_p AS partner_code,
            qty_p::DOUBLE AS qty, price_amt_p AS price_amt
        FROM typed
    ) ON qty, price_amt INTO NAME field_name VALUE field_value
)"""

REJECTS_CTE = f"rejects AS MATERIALIZED ({typed('rejected_invoices')})"

ROUTED_CTE = f"""{REJECTS_CTE},
routed AS (
    SELECT rejects.*, mode_of_communication, {MODE_SQL} AS mode
    FROM rejects LEFT JOIN partner_master m ON m.partner_code = partner_code_c
)"""

_LAYOUT_ROWS = ", ".join(
    f"({feed.feed_no}, '{role}', '{name.lower()}', {role in FIELDS})"
    for feed in FEED_LAYOUTS
    for role, name in feed.roles.items()
)

RAW_CELLS_CTE = f"""
layouts(feed_no, role, folded_name, is_field) AS (VALUES {_LAYOUT_ROWS}),
labelled AS (
    SELECT row_id, delivery_id, feed_no, cell_no::INT AS cell_no, cells[cell_no + 1] AS as_sent,
        coalesce(nullif(header[cell_no + 1], ''), 'Unnamed: ' || cell_no) AS label
    FROM (SELECT *, unnest(range(len(header))) AS cell_no FROM raw_feed_rows)
),
numbered AS (
    SELECT *, nullif(row_number() OVER (PARTITION BY row_id, label ORDER BY cell_no) - 1, 0) AS k
    FROM labelled
),
named AS (
    SELECT *, {clean_cell_sql("as_sent")} AS cell,
        replace({strip_sql("concat_ws('.', label, k)")}, ' ', '_') AS column_name
    FROM numbered
),
ranked AS (
    SELECT *, lower(column_name) AS folded_name,
        cell_no = min(cell_no) OVER (PARTITION BY row_id, column_name) AS kept,
        cell_no = min(cell_no) OVER (PARTITION BY row_id, lower(column_name)) AS first_in_any_case
    FROM named
),
raw_cells AS MATERIALIZED (
    SELECT ranked.*, if(first_in_any_case, role, NULL) AS role
    FROM ranked LEFT JOIN layouts USING (feed_no, folded_name)
)"""

COMBINED_CTE = f"""{RAW_CELLS_CTE},
combined AS (
    SELECT row_id, delivery_id, feed_no,
        {", ".join(f"max(cell) FILTER (role = '{field}') AS {field}" for field in FIELDS)}
    FROM raw_cells
    WHERE role IN {FIELDS}
        AND coalesce(length(cell), 0) <= if(role IN ('cust_name', 'warehouse_loc'), 1000, 100)
    GROUP BY row_id, delivery_id, feed_no
    HAVING count(*) = 7
)"""
