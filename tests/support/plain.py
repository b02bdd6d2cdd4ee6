"""Simple, unoptimized Python reference parsers that share no code with the library."""

from __future__ import annotations

import email
import email.policy
import io
import re
import zipfile
from dataclasses import dataclass
from datetime import datetime, timedelta
from xml.dom import minidom

from pandas.io.parsers.readers import STR_NA_VALUES

from tests.support.tables import read_rows

DEFAULT_FILE_NAME = "unknown_20250101000000.csv"


def delimited_rows(content: bytes) -> list[list[str]] | None:
    """Parse a CSV header and records character by character. Return None if unreadable."""
    try:
        text = content.decode("utf-8-sig") + "\n"
    except UnicodeDecodeError:
        return None
    rows, row, state, line_start = [], [""], "start", 0
    for offset, char in enumerate(text):
        if state == "quoted":
            row[-1] += char.strip('"')
            state = "closed" if char == '"' else state
        elif char == '"' and state != "bare":
            row[-1] += '"' * (state == "closed")
            state = "quoted"
        elif char == ",":
            row, state = [*row, ""], "start"
        elif char == "\n":
            if text[line_start:offset].removesuffix("\r").strip(" \t"):
                rows.append(row)
            row, state, line_start = [""], "start", offset + 1
        elif text[offset : offset + 2] != "\r\n":
            row[-1] += char
            state = "bare"
    if state == "quoted" or not rows or any(len(row) > len(rows[0]) for row in rows):
        return None
    return rows


def sheet_rows(
    content: bytes, name: str | None = None
) -> list[list[str | None]] | None:
    """Read a sheet from a simple test workbook, assuming style 1 is the only date style."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def find_elements(part: str, tag: str) -> list:
        if f"xl/{part}" not in archive.namelist():
            return []
        return minidom.parse(archive.open(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node) -> str:
        return (
            node.data
            if node.nodeType == node.TEXT_NODE
            else "".join(map(get_text, node.childNodes))
        )

    sheets = [
        s
        for s in find_elements("workbook.xml", "sheet")
        if name in (None, s.getAttribute("name"))
    ]
    if not sheets:
        return None
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    [rel] = [
        rel
        for rel in relationships
        if rel.getAttribute("Id") == sheets[0].getAttribute("r:id")
    ]
    shared_strings = [
        get_text(item) for item in find_elements("sharedStrings.xml", "si")
    ]
    cells = {}
    for cell in find_elements(rel.getAttribute("Target"), "c"):
        value = get_text(cell)
        cell_type = cell.getAttribute("t")
        address = cell.getAttribute("r")
        if cell_type == "s":
            value = shared_strings[int(value)]
        elif cell.getAttribute("s") == "1":
            value = str(
                datetime(1899, 12, 30) + timedelta(seconds=round(float(value) * 86400))
            )
        elif not cell_type:
            value = (
                f"{float(value):.0f}" if float(value) % 1 == 0 else str(float(value))
            )
        if value:
            cells[int(address[1:]) - 1, ord(address[0]) - ord("A")] = value
    num_rows, num_columns = (
        max((coords[axis] + 1 for coords in cells), default=0) for axis in (0, 1)
    )
    return [
        [cells.get((row, column)) for column in range(num_columns)]
        for row in range(num_rows)
    ]


def build_archive_rows(file_id: int, rows: list[list] | None) -> list[tuple]:
    return [
        (
            file_id,
            row_number,
            [cell or None for cell in row] + [None] * (len(rows[0]) - len(row)),
        )
        for row_number, row in enumerate(rows or [])
    ]


def column_names(header: list[str | None]) -> list[str]:
    labels = [cell or f"Unnamed: {position}" for position, cell in enumerate(header)]
    prior_counts = [
        labels[:position].count(label) for position, label in enumerate(labels)
    ]
    suffixed_labels = [
        f"{label}.{count}" if count else label
        for label, count in zip(labels, prior_counts)
    ]
    return [label.strip().replace(" ", "_") for label in suffixed_labels]


def attachments(content: bytes) -> list[tuple[str, bytes]]:
    message = email.message_from_bytes(content, policy=email.policy.default)
    return [
        (part.get_filename() or DEFAULT_FILE_NAME, part.get_payload(decode=True))
        for part in message.walk()
        if "invoice" in message.get("Subject", "").lower()
        if part.is_attachment() and not part.is_multipart()
    ]


@dataclass
class Delivery:
    source: str
    source_id: int
    attachment_no: int
    file_name: str
    status: str = "loaded"
    table_name: str | None = None
    column_names: list[str] | None = None
    records: list[list] | None = None

    @property
    def record_count(self) -> int | None:
        return self.records and len(self.records)

    @property
    def feed_no(self) -> int | None:
        match = re.fullmatch(r"raw_customer(10|[1-9])(_.*)?", self.table_name)
        return match and int(match[1])


def _parse_delivery(delivery_key: tuple, name: str, content: bytes) -> Delivery:
    readers = {"csv": delimited_rows, "txt": delimited_rows, "xlsx": sheet_rows}
    extension = name.lower().rpartition(".")[2]
    if extension not in readers:
        return Delivery(*delivery_key, name, "unsupported")
    rows = readers[extension](content)
    if rows is None or len(rows) < 2:
        return Delivery(*delivery_key, name, "unreadable" if rows is None else "empty")
    columns = column_names(rows[0])
    column_indexes = {name: columns.index(name) for name in columns}
    cells = [
        [dict(enumerate(row)).get(index) or "" for index in column_indexes.values()]
        for row in rows[1:]
    ]
    records = [
        [None if cell in STR_NA_VALUES else cell.strip() for cell in row]
        for row in cells
    ]
    if any(len(cell or "") > 500 for record in records for cell in record):
        return Delivery(*delivery_key, name, "too_long")
    table_name = "raw_" + "_".join(re.split(r"\W+", name.partition(".")[0]))
    return Delivery(
        *delivery_key, name, "loaded", table_name, list(column_indexes), records
    )


def mailed(data_dir: str) -> list[Delivery]:
    return [
        _parse_delivery(("EMAIL", message["mail_id"], attachment_no), *attachment)
        for message in sorted(
            read_rows(data_dir, "mail_messages"), key=lambda row: row["mail_id"]
        )
        for attachment_no, attachment in enumerate(
            attachments(message["content"]), start=1
        )
    ]


def dropped(data_dir: str) -> list[Delivery]:
    return [
        _parse_delivery(
            ("SFTP", file["file_id"], 0),
            file["file_name"] or DEFAULT_FILE_NAME,
            file["content"],
        )
        for file in sorted(
            read_rows(data_dir, "sftp_files"), key=lambda row: row["file_id"]
        )
    ]


def group_loads_by_table(deliveries: list[Delivery]) -> dict[str, list[Delivery]]:
    loads_by_table = {}
    for delivery in deliveries:
        if delivery.status == "loaded":
            loads_by_table.setdefault(delivery.table_name, []).append(delivery)
    return loads_by_table


def integer(text: str | None) -> int | None:
    if re.fullmatch(r" *[+-]?[0-9]+ *", text or "") and -(2**63) <= int(text) < 2**63:
        return int(text)
    return None


@dataclass
class MasterVersion:
    file_id: int
    landed_at: datetime
    rows: list[tuple] | None
    bad_rows: list[int]


def editions(data_dir: str, file_name: str) -> list[MasterVersion]:
    """Return a master file's versions ordered by file ID. `rows` is None for unreadable versions."""
    parse_rows, max_length = (
        (_parse_location_rows, 50)
        if file_name == "location.csv"
        else (_parse_partner_rows, 255)
    )
    versions = []
    for file in sorted(
        read_rows(data_dir, "master_files"), key=lambda row: row["file_id"]
    ):
        if file["file_name"] == file_name:
            raw_rows = parse_rows(file["content"])
            bad_rows = [
                row_number
                for row_number, row in enumerate(raw_rows or [], start=1)
                if len(row) < 2
                or _is_invalid_code(row[0])
                or any(len(cell or "") > max_length for cell in row)
            ]
            rows = raw_rows and [
                (integer(code), *other_fields) for code, *other_fields in raw_rows
            ]
            versions.append(
                MasterVersion(file["file_id"], file["landed_at"], rows, bad_rows)
            )
    return versions


def get_accepted_versions(data_dir: str, file_name: str) -> list[MasterVersion]:
    return [
        v
        for v in editions(data_dir, file_name)
        if v.rows is not None and not v.bad_rows
    ]


def _is_invalid_code(text: str | None) -> bool:
    return text is not None and (
        integer(text) is None or not 0 <= integer(text) < 2**32
    )


def _parse_location_rows(content: bytes) -> list[list[str]] | None:
    lines = content.decode("cp1252").split("\r\n")
    return [line.split(",", 1) for line in lines[1:] if line] if content else None


def _parse_partner_rows(content: bytes) -> list[list[str]] | None:
    rows = sheet_rows(content, "Data")
    required_columns = ["partner code", "distributor name", "mode of communication"]
    if not rows or not set(required_columns) <= set(rows[0]):
        return None
    return [
        [row[rows[0].index(column)] for column in required_columns] for row in rows[1:]
    ]
