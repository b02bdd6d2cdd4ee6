"""Helpers for building small input tables in tests."""

from __future__ import annotations

import contextlib
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feedsieve.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.utf8(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.utf8()),
}

LANDED_AT = datetime(2024, 7, 1, 12)
VALID_FIELDS = {
    "invoice_no": "1",
    "invoice_dt": "2024-06-30",
    "cust_name": "Acme",
    "warehouse_loc": "North",
    "qty": "10",
    "price_amt": "25.5",
    "partner_code": "1",
}
SMALL_MASTER_TABLES = {
    "partner_master": [(1, "Acme", "Email"), (2, "Bolt", " sftp"), (3, "Cork", "API")],
    "location_master": [(1, "North"), (2, "South"), (3, "East")],
}


def staged_row(row_id: int, **changes) -> dict:
    """Build a staged row that is valid against `SMALL_MASTER_TABLES`, then apply `changes`."""
    defaults = {"row_id": row_id, "feed_no": 1, "landed_at": LANDED_AT, **VALID_FIELDS}
    return defaults | {"invoice_no": str(row_id)} | changes


def make_rejected_row(**changes) -> dict:
    return (
        VALID_FIELDS
        | {"error_message": "error: null price", "rejected_at": LANDED_AT}
        | changes
    )


def to_arrow_table(table_name: str, rows: list) -> pa.Table:
    column_types = dict(column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in column_types.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_part(folder: Path, table_name: str, rows: list) -> None:
    """Append rows, given as tuples or dicts, to a table as a new Parquet part file."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    pq.write_table(to_arrow_table(table_name, rows), table_dir / "_draft")
    (table_dir / "_draft").rename(part_path)


def write_tables(folder: Path, **tables: list) -> str:
    """Write all input tables, leaving unspecified tables empty."""
    for table_name in SCHEMAS:
        write_part(folder, table_name, tables.get(table_name, []))
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@contextlib.contextmanager
def settings(spark, values: dict):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
