"""Read one sheet of an .xlsx workbook as rows of strings.

Spark has no reader for zipped XML, so this step runs in Python, one workbook at a time inside
Arrow batches. It only extracts cell values: Spark handles column naming, cleaning and validation.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from array import array
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsieve.batches import convert_each_file

# Serialize this module with the task closure, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERAL = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
# Any UTF-16 code unit may be escaped. Unpaired surrogates are not valid text and stay escaped.
_ESCAPED_CHARACTER = re.compile(
    r"_x(?i:(D[89AB][0-9A-F]{2}))__x(?i:(D[C-F][0-9A-F]{2}))_|_x(?i:(?!D[89A-F])([0-9A-F]{4}))_"
)
SHEET_ROWS, SHEET_COLUMNS = 1_048_576, 16_384
_SHEET_TYPE = pa.struct({"rows": pa.list_(pa.list_(pa.utf8())), "fault": pa.utf8()})


def read_sheet(content: Column, sheet_name: str | None = None) -> Column:
    """Parse the named sheet (by default the first) into a struct of `rows` and `fault`.

    `rows` runs from sheet row 1 to the last non-empty row, and each row to its last non-empty
    cell. If the workbook is corrupt or lacks the sheet, `rows` is null and `fault` holds the error.
    """

    @F.arrow_udf("rows array<array<string>>, fault string")
    def parse_sheets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return convert_each_file(
            batches, lambda content: _try_parse_sheet(content, sheet_name)
        )

    # Prevents the optimizer from parsing a workbook again to evaluate a filter on the result.
    return parse_sheets.asNondeterministic()(content)


def _try_parse_sheet(content: pa.Buffer | None, sheet_name: str | None) -> pa.Array:
    if content is None:
        return pa.array([{}], _SHEET_TYPE)
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            rows = _rows_to_arrow(_Workbook(archive).rows(sheet_name))
    except Exception as exc:
        # Catch broadly: each codec raises its own exception types, and all affect only this file.
        error_message = f"unreadable workbook: {exc}".encode(errors="replace").decode()
        return pa.array([{"fault": error_message}], _SHEET_TYPE)
    sheet = pa.ListArray.from_arrays([0, len(rows)], rows)
    return pa.StructArray.from_arrays(
        [sheet, pa.nulls(1, pa.utf8())], fields=list(_SHEET_TYPE)
    )


def _rows_to_arrow(numbered_rows: Iterator[tuple[int, list[str]]]) -> pa.Array:
    """Build an Arrow array of rows positioned by sheet row number, with null for empty cells.

    Writes directly to Arrow buffers, since cells use several times more memory as Python objects.
    """
    data = bytearray()
    cell_offsets = array("i", [0])
    row_offsets = array("i", [0])
    row_numbers = []
    for row_no, cells in numbered_rows:
        for cell in cells:
            data += cell.encode()
            cell_offsets.append(len(data))
        row_offsets.append(len(cell_offsets) - 1)
        row_numbers.append(row_no)
    offsets = np.asarray(cell_offsets)
    validity = np.packbits(offsets[1:] > offsets[:-1], bitorder="little")
    values = pa.StringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data, validity))
    )
    rows = pa.ListArray.from_arrays(np.asarray(row_offsets), values)
    if len(rows) <= SHEET_ROWS and all(
        row_no == i for i, row_no in enumerate(row_numbers, start=1)
    ):
        return rows
    indices = _to_dense_list(
        {row_no: i for i, row_no in enumerate(row_numbers)}, len(rows), SHEET_ROWS
    )
    return pa.concat_arrays([rows, pa.array([[]], rows.type)]).take(
        pa.array(indices, pa.int32())
    )


class _Workbook:
    """Reads cells from an open workbook as text, resolving shared strings and date styles."""

    def __init__(self, archive: zipfile.ZipFile) -> None:
        self.archive = archive
        [main_part] = [
            part
            for _, rel_type, part in self._links("")
            if rel_type == "officeDocument"
        ]
        root = self._xml(main_part)
        self.namespace = root.tag.removesuffix("workbook")
        relationships = list(self._links(main_part))
        part_by_id = {rel_id: part for rel_id, _, part in relationships}
        part_by_type = {rel_type: part for _, rel_type, part in relationships}
        self.sheets = {
            sheet.get("name"): part_by_id[rel_id]
            for sheet in root.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }
        self.strings = [
            self._string(item) for item in self._xml(part_by_type.get("sharedStrings"))
        ]
        self.date_styles = _find_date_styles(self._xml(part_by_type.get("styles")))
        self.from_1904 = any(
            options.get("date1904") in ("1", "true")
            for options in root.iterfind("{*}workbookPr")
        )

    def rows(self, sheet_name: str | None) -> Iterator[tuple[int, list[str]]]:
        """Yield the row number and cells of each non-empty row, in file order."""
        sheet_name = sheet_name or next(iter(self.sheets), "")
        if sheet_name not in self.sheets:
            raise LookupError(f"it has no sheet {sheet_name!r}")
        row_no = 0
        row_tag = self.namespace + "row"
        data_tag = self.namespace + "sheetData"
        sheet_file = self.archive.open(self.sheets[sheet_name])
        sheet_data = Element("absent")
        for event, element in ElementTree.iterparse(sheet_file, ("start", "end")):
            if event == "start":
                if element.tag == data_tag:
                    sheet_data = element
            elif element.tag == row_tag:
                row_no = int(element.get("r", row_no + 1))
                if cells := self._cells(element):
                    yield row_no, cells
                element.clear()
                sheet_data.clear()

    def _cells(self, row: Element) -> list[str]:
        text_by_column, column_no = {}, 0
        for cell in row:
            column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
            if text := self._text(cell):
                text_by_column[column_no] = text
        return _to_dense_list(text_by_column, "", SHEET_COLUMNS)

    def _text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(self.namespace + "v")
        if cell_type == "inlineStr":
            return "".join(map(self._string, cell.findall(self.namespace + "is")))
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "s":
            return self.strings[int(raw_value)]
        if cell_type == "str":
            return raw_value
        if cell_type == "b":
            return str(raw_value in ("1", "true"))
        if cell_type == "d":
            return (
                datetime.fromisoformat(raw_value)
                .replace(tzinfo=None)
                .isoformat(" ", "seconds")
            )
        if cell.get("s", "0") in self.date_styles:
            return _format_serial_date(float(raw_value), self.from_1904)
        return _format_number(raw_value)

    def _string(self, item: Element) -> str:
        runs = [item, *item.findall(self.namespace + "r")]
        text = "".join(run.findtext(self.namespace + "t", "") for run in runs)
        return _ESCAPED_CHARACTER.sub(_decode_escape, text)

    def _xml(self, part: str | None) -> Element:
        return (
            ElementTree.fromstring(self.archive.read(part))
            if part
            else Element("absent")
        )

    def _links(self, part: str) -> Iterator[tuple[str, str, str]]:
        """Yield the ID, type and target path of each relationship of `part`."""
        folder, name = posixpath.split(part)
        for rel in self._xml(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(posixpath.join(folder, rel.attrib["Target"]))
            yield rel.attrib["Id"], posixpath.basename(
                rel.attrib["Type"]
            ), target.lstrip("/")


def _decode_escape(escape: re.Match) -> str:
    return bytes.fromhex("".join(escape.groups(""))).decode("utf-16-be")


def _to_dense_list(
    values_by_position: dict, fill_value: object, max_length: int
) -> list:
    length = max(values_by_position, default=0)
    if length > max_length:
        raise ValueError("a cell lies outside the sheet")
    return [
        values_by_position.get(position, fill_value)
        for position in range(1, length + 1)
    ]


def _parse_column_number(cell_address: str) -> int:
    number = 0
    for letter in cell_address.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _find_date_styles(styles: Element) -> set[str]:
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        symbols = _FORMAT_LITERAL.sub("", custom_format.get("formatCode", "")).lower()
        is_date_format[int(custom_format.attrib["numFmtId"])] = not set(
            "dmyhs"
        ).isdisjoint(symbols)
    return {
        str(index)
        for index, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }


def _format_serial_date(serial: float, use_1904_epoch: bool) -> str | None:
    # The 1900 date system includes a nonexistent 29 February 1900, so earlier dates are off by one.
    epoch = datetime(1899, 12, 31 if 0 < serial < 60 else 30)
    try:
        elapsed = timedelta(seconds=round(serial * 86_400))
        return (
            (datetime(1904, 1, 1) if use_1904_epoch else epoch) + elapsed
        ).isoformat(" ")
    except OverflowError:
        return None


def _format_number(raw_value: str) -> str:
    if raw_value.lstrip("-").isdigit():
        return str(int(raw_value))
    number = float(raw_value)
    return str(int(number)) if number.is_integer() else repr(number)
