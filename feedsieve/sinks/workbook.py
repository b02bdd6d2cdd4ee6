"""Write DataFrames of strings as .xlsx workbooks, each attached to an outgoing email.

Spark computes the column widths, renders the rows as worksheet XML and repartitions them. Each
task only has to zip one workbook of bounded size.
"""

from __future__ import annotations

import base64
import io
import itertools
import math
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from email.message import EmailMessage
from xml.sax.saxutils import quoteattr

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsieve.batches import convert_each_file, to_single_value_array
from feedsieve.sources.workbook import SHEET_ROWS

# Static XML parts of a single-sheet workbook (ECMA-376).
_SCHEMAS = "http://schemas.openxmlformats.org"
_MEDIA_TYPE = "vnd.openxmlformats-officedocument.spreadsheetml"
_CONTENT_TYPES = f"""<Types xmlns="{_SCHEMAS}/package/2006/content-types">
<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
<Override PartName="/xl/workbook.xml" ContentType="application/{_MEDIA_TYPE}.sheet.main+xml"/>
<Override PartName="/xl/worksheets/sheet1.xml"
 ContentType="application/{_MEDIA_TYPE}.worksheet+xml"/>
</Types>"""
_RELATIONSHIP = f"""<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">
<Relationship Id="rId1" Type="{_SCHEMAS}/officeDocument/2006/relationships/%s" Target="%s"/>
</Relationships>"""
_WORKBOOK_XML = f"""<workbook xmlns="{_SCHEMAS}/spreadsheetml/2006/main"
 xmlns:r="{_SCHEMAS}/officeDocument/2006/relationships">
<sheets><sheet name=%s sheetId="1" r:id="rId1"/></sheets></workbook>"""
_SHEET_START = (
    f'<worksheet xmlns="{_SCHEMAS}/spreadsheetml/2006/main"><cols>%s</cols><sheetData>'
)
_SHEET_END = "</sheetData></worksheet>"

# Replaced with the row number when the row is written to a sheet. Never occurs in escaped text.
_ROW_NO_PLACEHOLDER = "\0"


@dataclass(frozen=True)
class Envelope:
    """The headers and body of a report email, and the row limit for its attachment."""

    sender: str = "invoices@localhost"
    recipient: str = "distributors@localhost"
    subject: str = "Error Report"
    body: str = (
        "The attached invoice rows were rejected. Please correct and resend them."
    )
    #: Defaults to the worksheet limit. An email is about 10 MB per 100,000 rows.
    rows_per_workbook: int = SHEET_ROWS - 1

    def __post_init__(self) -> None:
        if not 0 < self.rows_per_workbook < SHEET_ROWS:
            raise ValueError(
                f"a sheet holds 1 to {SHEET_ROWS - 1} records below its header"
            )


def column_widths(names: list[str]) -> Column:
    """Return an aggregate of each column's width: its longest value or header length, plus 2."""
    return F.array(
        *[F.greatest(F.max(F.length(name)), F.lit(len(name))) + 2 for name in names]
    )


def write_workbook_mails(
    df: DataFrame, outbox_dir: str, file_name: str, sheet_name: str, envelope: Envelope
) -> int:
    """Write one email file per workbook to a new `outbox_dir` and return the row count.

    If `df` is empty, no email is written and the directory is not created.
    """
    header_xml = _build_row_xml([F.lit(name) for name in df.columns])
    row_count, widths, header = df.select(
        F.count("*"), column_widths(df.columns), header_xml
    ).first()
    if row_count:
        xml_df = df.select(
            _build_row_xml([F.col(name) for name in df.columns]).alias("xml")
        )
        partitioned = xml_df.repartition(
            math.ceil(row_count / envelope.rows_per_workbook)
        )
        prefix = _build_sheet_start(widths) + header.replace(_ROW_NO_PLACEHOLDER, "1")
        workbooks_df = _build_workbooks(
            partitioned, sheet_name, prefix, envelope.rows_per_workbook
        )
        emails_df = workbooks_df.select(
            _build_mail(F.col("content"), file_name, envelope)
        )
        emails_df.write.option("maxRecordsPerFile", 1).text(outbox_dir)
    return row_count


def _build_row_xml(values: list[Column]) -> Column:
    def build_cell_xml(prefix: Column, value: Column) -> Column:
        return F.concat(prefix, _escape_xml(value), F.lit("</t></is></c>"))

    cell_prefixes = [
        f'<c r="{_column_letters(col_no)}{_ROW_NO_PLACEHOLDER}" t="inlineStr"><is><t xml:space="preserve">'
        for col_no in range(1, len(values) + 1)
    ]
    cells = F.zip_with(F.lit(cell_prefixes), F.array(*values), build_cell_xml)
    return F.concat_ws(
        "", F.lit(f'<row r="{_ROW_NO_PLACEHOLDER}">'), cells, F.lit("</row>")
    )


def _column_letters(col_no: int) -> str:
    quotient, remainder = divmod(col_no - 1, 26)
    return (_column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)


def _escape_xml(text: Column) -> Column:
    """Escape text so that it round-trips, dropping the control characters that XML forbids."""
    escaped = F.regexp_replace(text, r"[\x00-\x08\x0B\x0C\x0E-\x1F]", "")
    escaped = F.regexp_replace(escaped, r"_(?=x\p{XDigit}{4})", "_x005F_")
    entities = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
    for char, entity in (
        entities | {chr(0xFFFE): "_xFFFE_", chr(0xFFFF): "_xFFFF_"}
    ).items():
        escaped = F.replace(escaped, F.lit(char), F.lit(entity))
    return F.when(text.rlike(r"[\x00-\x1F_&<>\x{FFFE}\x{FFFF}]"), escaped).otherwise(
        text
    )


def _build_sheet_start(widths: list[int]) -> str:
    return _SHEET_START % "".join(
        f'<col min="{col_no}" max="{col_no}" width="{width}" customWidth="1"/>'
        for col_no, width in enumerate(widths, start=1)
    )


def _build_workbooks(
    xml_df: DataFrame, sheet_name: str, prefix: str, max_rows: int
) -> DataFrame:
    static_parts = {
        "[Content_Types].xml": _CONTENT_TYPES,
        "_rels/.rels": _RELATIONSHIP % ("officeDocument", "xl/workbook.xml"),
        "xl/workbook.xml": _WORKBOOK_XML % quoteattr(sheet_name),
        "xl/_rels/workbook.xml.rels": _RELATIONSHIP
        % ("worksheet", "worksheets/sheet1.xml"),
    }
    marker = _ROW_NO_PLACEHOLDER.encode()

    def build_xlsx(rows: Iterator[bytes]) -> bytes:
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=4
        ) as archive:
            for name, xml in static_parts.items():
                archive.writestr(zipfile.ZipInfo(name), xml)
            with io.BufferedWriter(
                archive.open("xl/worksheets/sheet1.xml", "w"), 1 << 20
            ) as sheet:
                sheet.write(prefix.encode())
                sheet.writelines(
                    row.replace(marker, b"%d" % n) for n, row in enumerate(rows, 2)
                )
                sheet.write(_SHEET_END.encode())
        return buffer.getvalue()

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in batch["xml"].cast(pa.binary()).to_pylist()
        )
        for first_row in rows:
            chunk = itertools.chain([first_row], itertools.islice(rows, max_rows - 1))
            yield pa.record_batch(
                {"content": to_single_value_array(build_xlsx(chunk), pa.binary())}
            )

    return xml_df.mapInArrow(serialize_partition, "content binary")


def _build_mail(workbook: Column, file_name: str, envelope: Envelope) -> Column:
    prefix, suffix = _build_mail_prefix_and_suffix(file_name, envelope)

    def build_message(content: pa.Buffer) -> pa.Array:
        buffer = io.BytesIO()
        buffer.write(prefix)
        base64.encode(pa.BufferReader(content), buffer)
        buffer.write(suffix)
        return to_single_value_array(buffer.getvalue(), pa.utf8())

    @F.arrow_udf("string")
    def mail_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return convert_each_file(batches, build_message)

    return mail_text(workbook)


def _build_mail_prefix_and_suffix(
    file_name: str, envelope: Envelope
) -> tuple[bytes, bytes]:
    """Return the MIME message bytes before and after the attachment payload.

    The workbook is inserted separately because the `email` package would copy it many times.
    """
    message, placeholder = EmailMessage(), b"workbook"
    headers = {
        "From": envelope.sender,
        "To": envelope.recipient,
        "Subject": envelope.subject,
    }
    for name, value in headers.items():
        message[name] = value
    message.set_content(envelope.body)
    message.add_attachment(
        placeholder, "application", f"{_MEDIA_TYPE}.sheet", filename=file_name
    )
    prefix, _, suffix = (
        message.as_string().encode().rpartition(base64.encodebytes(placeholder))
    )
    return prefix, suffix
