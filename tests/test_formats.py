"""Test parsing of workbooks and emails as other programs format them. All data is synthetic."""

from __future__ import annotations

import io
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from feedsieve.session import create_literal_df
from feedsieve.sources.mail import extract_attachments
from feedsieve.sources.workbook import read_sheet
from tests.support.compare import assert_same_rows
from tests.support.files import mail, workbook

# Maps a cell's XML attributes and content to its expected parsed text.
CELL_CASES = {
    't="s"><v>1</v>': "rich text",
    't="s"><v>0</v>': " a\rb_x000D_ ",
    't="inlineStr"><is><t>NA</t></is>': "NA",
    "><v>12.0</v>": "12",
    "><v>12.50</v>": "12.5",
    "><v>1.2E3</v>": "1200",
    "><v>0.30000000000000004</v>": "0.30000000000000004",
    "><v>9007199254740993</v>": "9007199254740993",
    's="1"><v>45474</v>': "2024-07-01 00:00:00",
    's="2"><v>45474.5</v>': "2024-07-01 12:00:00",
    's="3"><v>45474</v>': "45474",
    't="d"><v>2024-07-01T08:30:00</v>': "2024-07-01 08:30:00",
    't="e"><f>1/0</f><v>#DIV/0!</v>': None,
    "><f>1+1</f><v>2</v>": "2",
    't="str"><f>A1</f><v>text</v>': "text",
    't="b"><v>1</v>': "True",
    't="b"><v>0</v>': "False",
}
SHARED_STRINGS = (
    "<si><t> a_x000D_b_x005F_x000D_ </t></si>"
    "<si><r><t>rich </t></r><r><t>text</t></r><rPh><t>reading aid</t></rPh></si>"
)

RAW_MIME_EMAIL = b"""Subject: =?utf-8?q?IN?=
 =?utf-8?b?Vk9JQ0U=?= list
Content-Type: multipart/mixed; boundary=cut

--cut
Content-Disposition: ATTACHMENT; filename*0*=utf-8''S%C3%BC; filename*1=d.csv
Content-Transfer-Encoding: quoted-printable

a=3D=
b
--cut
Content-Type: text/csv; name="=?iso-8859-1?q?caf=E9?=.csv"
Content-Disposition: attachment

plain

--cut
Content-Disposition: inline; filename=logo.csv

not an attachment
--cut--
""".replace(b"\n", b"\r\n")


@pytest.fixture
def files(spark):
    return lambda *contents: create_literal_df(
        spark, enumerate(contents), "mail_id int, content binary"
    )


@pytest.fixture
def sheets(files):
    def parse_sheets(*contents: bytes) -> list:
        rows = (
            files(*contents).select("mail_id", read_sheet(F.col("content"))).collect()
        )
        return [sheet for _, sheet in sorted(rows)]

    return parse_sheets


def damaged(rng: random.Random, content: bytes) -> bytes:
    """Corrupt `content` by replacing a few bytes at a random offset."""
    start = rng.randrange(len(content))
    noise = bytes(rng.choices(b'\x00\xff\r\n "<>=?*-9Az', k=rng.randrange(4)))
    return content[:start] + noise + content[start + rng.randrange(4) :]


def with_damaged_part(rng: random.Random, content: bytes) -> bytes:
    source_archive = zipfile.ZipFile(io.BytesIO(content))
    buffer = io.BytesIO()
    part_to_corrupt = rng.choice(source_archive.namelist())
    with zipfile.ZipFile(buffer, "w") as archive:
        for name in source_archive.namelist():
            part = source_archive.read(name)
            archive.writestr(
                name, damaged(rng, part) if name == part_to_corrupt else part
            )
    return buffer.getvalue()


def build_workbook_with_all_cell_types() -> bytes:
    row = "".join(f"<c {cell}</c>" for cell in CELL_CASES)
    return workbook(shared_strings=SHARED_STRINGS, Sheet=f"<row>{row}</row>")


def test_parses_all_cell_types_as_text(sheets):
    assert sheets(build_workbook_with_all_cell_types())[0].rows == [
        list(CELL_CASES.values())
    ]


def test_preserves_gaps_and_drops_trailing_empty_rows(sheets):
    rows = '<row r="2"><c r="AB2"><v>1</v></c><c r="AC2" s="1"/></row><row r="9"><c r="A9"/></row>'
    assert sheets(workbook(Sheet=rows))[0].rows == [[], [None] * 27 + ["1"]]


def test_supports_1904_date_system(sheets):
    options = '<workbookPr date1904="1"/>'
    rows = '<row><c s="1"><v>1</v></c></row>'
    assert sheets(workbook(options=options, Sheet=rows))[0].rows == [
        ["1904-01-02 00:00:00"]
    ]


def test_corrupt_workbooks_do_not_fail_job(sheets):
    rng = random.Random(6)
    valid_workbook = build_workbook_with_all_cell_types()
    parsed_sheets = sheets(
        *(
            corrupt(rng, valid_workbook)
            for corrupt in (damaged, with_damaged_part) * 1000
        )
    )
    assert all((sheet.rows is None) != (sheet.fault is None) for sheet in parsed_sheets)
    assert any(sheet.fault for sheet in parsed_sheets)


def test_decodes_subjects_file_names_and_payloads(files):
    expected = [(0, 1, "Süd.csv", b"a=b"), (0, 2, "café.csv", b"plain\r\n")]
    assert_same_rows(extract_attachments(files(RAW_MIME_EMAIL)), expected)


def test_corrupt_emails_do_not_fail_job(files):
    rng = random.Random(8)
    nested_email = bytes(
        mail("Invoice", ("é.csv", b"x"), forwarded=mail("Old", ("a.csv", b"y")))
    )
    corrupt_emails = [
        damaged(rng, valid_email)
        for valid_email in (RAW_MIME_EMAIL, nested_email) * 1500
    ]
    assert extract_attachments(files(*corrupt_emails)).count() > len(corrupt_emails)
