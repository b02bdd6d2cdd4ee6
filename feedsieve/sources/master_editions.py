"""Parse and validate partner and location master versions. One bad row rejects a whole version."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsieve.functions.headers import position_of
from feedsieve.functions.logic import any_of, with_columns_evaluated_once
from feedsieve.functions.values import parse_integer
from feedsieve.sources.workbook import read_sheet

# Master file limits: codes are unsigned 32-bit integers, and widths are in characters.
MAX_PARTNER_CODE = 4_294_967_295
LOCATION_FIELD_WIDTH = 50
PARTNER_CELL_WIDTH = 255

# Sheet name in the partner workbook, and the mapping from master column to header text.
PARTNER_SHEET = "Data"
PARTNER_HEADER = {
    "partner_code": "partner code",
    "distributor_name": "distributor name",
    "mode_of_communication": "mode of communication",
}


@dataclass(frozen=True)
class MasterFormat:
    """The file name, target table, columns and row parser of a master dataset."""

    file_name: str
    table: str
    columns: tuple[str, ...]
    split: Callable[[DataFrame], DataFrame]

    def rows(self, master_files: DataFrame) -> DataFrame:
        """Parse all versions into rows with a `row_no` and, for invalid rows, a `row_fault`.

        An empty or unreadable version yields a single row with a null `row_no`, so that it still
        appears in the audit; `fault` gives the reason it is unreadable.
        """
        rows = self.split(master_files.filter(F.col("file_name") == self.file_name))
        version_columns = ["file_id", "landed_at", "file_name", "fault"]
        return rows.select(*version_columns, "row_no", "row_fault", *self.columns)

    def entries(self, rows: DataFrame, file_id: int | Column) -> DataFrame:
        """Return the master records of the version identified by `file_id`."""
        version_filter = (F.col("file_id") == file_id) & F.isnotnull("row_no")
        return rows.filter(version_filter).select("file_id", *self.columns)


def audit_master_versions(rows: DataFrame) -> DataFrame:
    """Return each version's status (accepted, bad_rows or unreadable), counts and first error."""
    is_readable = F.isnull("fault")
    bad_row_no = F.when(F.isnotnull("row_fault"), F.col("row_no"))
    status = F.when(~is_readable, "unreadable").when(
        F.count(bad_row_no) > 0, "bad_rows"
    )
    return (
        rows.groupBy("file_id", "landed_at", "file_name", "fault")
        .agg(
            status.otherwise("accepted").alias("status"),
            F.when(is_readable, F.count("row_no")).alias("row_count"),
            F.when(is_readable, F.count(bad_row_no)).alias("bad_rows"),
            F.min(bad_row_no).alias("first_bad_row"),
            F.coalesce("fault", F.min_by("row_fault", bad_row_no)).alias("reason"),
        )
        .drop("fault")
    )


def get_accepted_versions(rows: DataFrame) -> DataFrame:
    """Return the file_id, landed_at and file_name of the versions that passed validation."""
    accepted = audit_master_versions(rows).filter(F.col("status") == "accepted")
    return accepted.select("file_id", "landed_at", "file_name")


def _parse_location_rows(editions: DataFrame) -> DataFrame:
    lines = F.col("lines")
    header = F.get("lines", 0)
    line = F.col("record")
    editions = with_columns_evaluated_once(
        editions, {"lines": F.split(_decode_windows_1252("content"), "\r\n")}
    )
    file_error = (
        F.when(lines.isNull(), "not Windows-1252")
        .when(header.contains("\n"), "lines do not end in CRLF")
        .when(~header.contains(","), "no header of two columns")
    )
    rows = _explode_with_row_numbers(
        editions, file_error, F.array_remove(_skip_header(lines), "")
    )
    fields = F.split(line, ",", 2)
    code = F.get(fields, 0)
    location_name = F.get(fields, 1)
    row_error = F.when(location_name.isNull(), "no comma").otherwise(
        _row_error_reason(code, [code, location_name], LOCATION_FIELD_WIDTH)
    )
    return rows.withColumns(
        {
            "partner_code": parse_integer(code),
            "location_name": location_name,
            "row_fault": row_error,
        }
    )


def _parse_partner_rows(editions: DataFrame) -> DataFrame:
    editions = editions.withColumn("sheet", read_sheet(F.col("content"), PARTNER_SHEET))
    header = F.get("sheet.rows", 0)
    editions = with_columns_evaluated_once(
        editions,
        {
            f"{name}_at": position_of(header, F.lit(title))
            for name, title in PARTNER_HEADER.items()
        },
    )
    missing_column_errors = [
        F.when(F.isnull(f"{n}_at"), f"no column {t!r}")
        for n, t in PARTNER_HEADER.items()
    ]
    file_error = F.coalesce(F.col("sheet.fault"), *missing_column_errors)
    rows = _explode_with_row_numbers(
        editions, file_error, _skip_header(F.col("sheet.rows"))
    )
    cells = {name: F.get("record", F.col(f"{name}_at")) for name in PARTNER_HEADER}
    code = cells["partner_code"]
    row_error = _row_error_reason(code, list(cells.values()), PARTNER_CELL_WIDTH)
    return rows.withColumns(
        cells | {"partner_code": parse_integer(code), "row_fault": row_error}
    )


def _skip_header(rows: Column) -> Column:
    return F.slice(rows, F.lit(2), F.size(rows))


def _explode_with_row_numbers(
    editions: DataFrame, file_error: Column, records: Column
) -> DataFrame:
    exploded = F.posexplode_outer(F.when(F.isnull("fault"), records)).alias(
        "row_no", "record"
    )
    rows = editions.withColumn("fault", file_error).select("*", exploded)
    return rows.withColumn("row_no", F.col("row_no").cast("bigint") + 1)


def _row_error_reason(code: Column, fields: list[Column], max_length: int) -> Column:
    in_range = parse_integer(code).between(0, MAX_PARTNER_CODE).eqNullSafe(True)
    return F.when(
        any_of(F.length(field) > max_length for field in fields),
        f"a field is over {max_length} characters",
    ).when(
        code.isNotNull() & ~in_range,
        f"the code is no integer from 0 to {MAX_PARTNER_CODE}",
    )


def _decode_windows_1252(column_name: str) -> Column:
    """Decode a binary column as Windows-1252, returning null if any byte is undefined.

    Spark does not support this code page. It matches Latin-1 except for bytes 0x80 to 0x9F.
    """
    char_map = {
        chr(byte): bytes([byte]).decode("cp1252", "ignore")
        for byte in range(0x80, 0xA0)
    }
    translations = {
        latin1_char: cp1252_char
        for latin1_char, cp1252_char in char_map.items()
        if cp1252_char
    }
    undefined_chars = "".join(
        latin1_char for latin1_char in char_map if latin1_char not in translations
    )
    text = F.decode(column_name, "ISO-8859-1")
    translated = F.translate(
        text, "".join(translations), "".join(translations.values())
    )
    return F.when(~text.rlike(f"[{undefined_chars}]"), translated)


LOCATIONS = MasterFormat(
    "location.csv",
    "location_master",
    ("partner_code", "location_name"),
    _parse_location_rows,
)
PARTNERS = MasterFormat(
    "partner_data.xlsx", "partner_master", tuple(PARTNER_HEADER), _parse_partner_rows
)
