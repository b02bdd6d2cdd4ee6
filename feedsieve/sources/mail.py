"""Extract attachments from invoice emails.

Python only parses the MIME messages, in Arrow batches; Spark filters and numbers the parts.
"""

from __future__ import annotations

import binascii
import contextlib
import re
import sys
from collections.abc import Iterator
from email.errors import MessageError
from email.header import decode_header
from email.message import Message
from email.parser import BytesFeedParser
from email.policy import Compat32

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsieve.batches import convert_each_file
from feedsieve.schema import SUBJECT_KEYWORD

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENCODED_WORD = r"=\?[^?\s]+\?[bBqQ]\?[^?]*\?="
_ENCODED_WORDS = re.compile(rf"{_ENCODED_WORD}(?:\s*{_ENCODED_WORD})*")
_PARSER_CHUNK_BYTES = 8192


def extract_attachments(
    emails: DataFrame, subject_keyword: str = SUBJECT_KEYWORD
) -> DataFrame:
    """Return one row per attachment of emails whose top-level subject contains `subject_keyword`.

    Matching is case-insensitive. Attachments are leaf parts with an attachment disposition at any
    depth, including in forwarded messages. Unparseable messages produce no rows.

    Columns: mail_id, attachment_no (1-based, in message order), file_name, content.
    """
    parsed = emails.select(
        "mail_id", _parse_mail_column(F.col("content")).alias("mail")
    )
    matched = parsed.filter(F.lower("mail.subject").contains(subject_keyword.lower()))
    return matched.select("mail_id", F.posexplode("mail.attachments")).select(
        "mail_id",
        (F.col("pos") + 1).alias("attachment_no"),
        "col.file_name",
        "col.content",
    )


def _parse_mail_column(content: Column) -> Column:
    @F.arrow_udf(
        "subject string, attachments array<struct<file_name string, content binary>>"
    )
    def mail_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        attachment_type = pa.struct({"file_name": pa.utf8(), "content": pa.binary()})
        mail_type = pa.struct(
            {"subject": pa.utf8(), "attachments": pa.list_(attachment_type)}
        )
        return convert_each_file(
            batches, lambda content: pa.array([_extract_mail_parts(content)], mail_type)
        )

    # Mark as nondeterministic so the optimizer does not re-parse messages for the subject filter.
    return mail_parts.asNondeterministic()(content)


class _PlainHeaderPolicy(Compat32):
    """Returns header values as unfolded text, reading raw 8-bit bytes as UTF-8."""

    def header_fetch_parse(self, name: str, value: str) -> str:
        unfolded = value.replace("\r", "").replace("\n", "").strip()
        return unfolded.encode("utf-8", "surrogateescape").decode("utf-8", "replace")


def _extract_mail_parts(content: pa.Buffer | None) -> dict:
    try:
        message = _parse_message(content)
        leaf_parts = (part for part in message.walk() if not part.is_multipart())
        return {
            "subject": _decode_header_text(message.get("Subject", "")),
            "attachments": [
                (_decode_header_text(part.get_filename("")), _decode_payload(part))
                for part in leaf_parts
                if part.get_content_disposition() == "attachment"
            ],
        }
    except Exception:
        # A parse error affects only this message and must not fail the rest of the batch.
        return {}


def _parse_message(content: pa.Buffer) -> Message:
    """Parse a message incrementally; feeding it all at once takes five times its size in memory."""
    parser = BytesFeedParser(policy=_PlainHeaderPolicy())
    reader = pa.BufferReader(content)
    while chunk := reader.read(_PARSER_CHUNK_BYTES):
        parser.feed(chunk)
    return parser.close()


def _decode_payload(part: Message) -> bytes:
    """Decode a payload. Base64 uses the lenient decoder, with its extra copies, only if invalid."""
    if part.get("Content-Transfer-Encoding", "").lower() == "base64":
        with contextlib.suppress(TypeError, ValueError):
            return binascii.a2b_base64(part.get_payload())
    return part.get_payload(decode=True) or b""


def _normalize_charset(charset: str | None) -> str:
    """Strip the language tag. Text between encoded words has no charset and defaults to UTF-8."""
    return (charset or "utf-8").partition("*")[0]


def _decode_header_text(header_text: str) -> str:
    """Decode RFC 2047 encoded words, leaving undecodable ones unchanged."""

    def decode_match(match: re.Match) -> str:
        try:
            return "".join(
                (
                    raw
                    if isinstance(raw, str)
                    else raw.decode(_normalize_charset(charset), "replace")
                )
                for raw, charset in decode_header(match[0])
            )
        except (MessageError, LookupError, ValueError):
            return match[0]

    return (
        _ENCODED_WORDS.sub(decode_match, header_text)
        .encode("utf-8", "replace")
        .decode()
    )
