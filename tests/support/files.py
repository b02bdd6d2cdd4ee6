"""Builders for test workbooks and emails. All names, addresses and contents are synthetic."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime, timedelta
from email.message import EmailMessage
from email.policy import SMTP
from xml.sax.saxutils import escape

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Style 1 is a built-in date, 2 a custom date, and 3 a number with a 'd' in its quoted unit.
_STYLES_XML = f"""<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts>
<numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/>
<numFmt numFmtId="165" formatCode="[Red]0.00&quot; dozen&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


def workbook(
    *, shared_strings: str = "", options: str = "", **sheets: list | str
) -> bytes:
    """Build an XLSX file from named sheets, each given as rows of values or as raw row XML."""
    relationships = [("styles", "styles.xml"), ("sharedStrings", "sharedStrings.xml")]
    relationships += [("worksheet", f"worksheets/{name}.xml") for name in sheets]
    sheet_entries = "".join(
        f'<sheet name="{name}" r:id="rId{i}"/>' for i, name in enumerate(sheets, 2)
    )
    parts = {
        "_rels/.rels": _build_relationships_xml(
            [("officeDocument", "/xl/workbook.xml")]
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(relationships),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_OFFICE_RELS_NS}">{options}<sheets>{sheet_entries}</sheets>'
            "</workbook>"
        ),
        "xl/styles.xml": _STYLES_XML,
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    for name, rows in sheets.items():
        xml = (
            rows
            if isinstance(rows, str)
            else "".join(map(_build_row_xml, range(1, len(rows) + 1), rows))
        )
        sheet_xml = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{xml}</sheetData></worksheet>'
        parts[f"xl/worksheets/{name}.xml"] = sheet_xml
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def build_corrupt_workbook() -> bytes:
    """Build a well-formed ZIP archive whose first member has deliberately corrupted LZMA data."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(zipfile.ZipInfo("_rels/.rels"), _STYLES_XML, zipfile.ZIP_LZMA)
    return buffer.getvalue()[:50] + b"\xff" * 20 + buffer.getvalue()[70:]


def mail(
    subject: str | None,
    *attachments: tuple[str | None, bytes],
    forwarded=None,
    inline=(),
):
    """Build an email with the given attachments. Serialize it with `bytes(mail(...))`."""
    message = EmailMessage(policy=SMTP)
    message["From"] = "billing@sender.example"
    if subject is not None:
        message["Subject"] = subject
    message.set_content("Please find our invoice list.")
    for disposition, files in ("attachment", attachments), ("inline", inline):
        for name, content in files:
            message.add_attachment(
                content,
                "application",
                "octet-stream",
                filename=name,
                disposition=disposition,
            )
    if forwarded is not None:
        message.add_attachment(forwarded)
    return message


def _build_relationships_xml(relationships: list[tuple[str, str]]) -> str:
    entries = "".join(
        f'<Relationship Id="rId{number}" Type="{_OFFICE_RELS_NS}/{rel_type}" Target="{target}"/>'
        for number, (rel_type, target) in enumerate(relationships)
    )
    return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{entries}</Relationships>'


def _build_row_xml(number: int, values: list) -> str:
    cells = (
        _build_cell_xml(f"{chr(ord('A') + i)}{number}", value)
        for i, value in enumerate(values)
    )
    return f'<row r="{number}">{"".join(cells)}</row>'


def _build_cell_xml(address: str, value: object) -> str:
    if value is None:
        return ""
    if isinstance(value, str):
        text = escape(value, {"\r": "&#13;"})
        return f'<c r="{address}" t="inlineStr"><is><t>{text}</t></is></c>'
    if isinstance(value, datetime):
        serial_date = (value - datetime(1899, 12, 30)) / timedelta(days=1)
        return f'<c r="{address}" s="1"><v>{serial_date}</v></c>'
    return f'<c r="{address}"><v>{value}</v></c>'
