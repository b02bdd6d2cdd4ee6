"""Clients for downloading input files and delivering reports.

Each client is a lightweight connection config that Spark serializes to its tasks; a task opens one
connection and reuses it for all of its files. Secrets are referenced by environment variable name
and read by the connecting process, so they never appear in a query plan, closure or log.
"""

from __future__ import annotations

import contextlib
import email
import email.policy
import imaplib
import io
import os
import smtplib
import ssl
import stat
import sys
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

from pyarrow.fs import FileSystem
from pyspark import cloudpickle

from feedsieve.schema import SUBJECT_KEYWORD

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIMEOUT_SECONDS = 120

Download = Callable[[str], bytes]
Send = Callable[[str, bytes], object]


class Inbox(Protocol):
    """A remote source of files to ingest."""

    def entries(self) -> Iterator[tuple[str, int]]:
        """Yield each file's name and version. The version increases when the content changes."""

    def downloads(self) -> contextlib.AbstractContextManager[Download]:
        """Connect and yield a function that downloads a file's content by name."""


class Transport(Protocol):
    """A delivery channel for reports."""

    def uploads(self) -> contextlib.AbstractContextManager[Send]:
        """Connect and yield a `send(name, content)` function that raises on failure."""


@dataclass(frozen=True)
class Account:
    """Server credentials. `password_variable` names the password's environment variable."""

    host: str
    user: str
    password_variable: str

    @property
    def password(self) -> str:
        return os.environ[self.password_variable]


@dataclass(frozen=True)
class ImapMailbox(Account):
    """Reads invoice emails from an IMAP folder without marking them as read."""

    folder: str = "INBOX"
    port: int = 993

    def entries(self) -> Iterator[tuple[str, int]]:
        with self._connect() as imap:
            _, [uid_validity] = imap.response("UIDVALIDITY")
            [uids] = _unwrap_imap_response(
                imap.uid("SEARCH", "SUBJECT", f'"{SUBJECT_KEYWORD}"')
            )
            for uid in uids.split():
                yield f"{int(uid):010d}", int(uid_validity)

    @contextlib.contextmanager
    def downloads(self) -> Iterator[Download]:
        def download(name: str) -> bytes:
            for part in _unwrap_imap_response(
                imap.uid("FETCH", str(int(name)), "(BODY.PEEK[])")
            ):
                if isinstance(part, tuple):
                    return part[1]
            raise FileNotFoundError(name)

        with self._connect() as imap:
            yield download

    @contextlib.contextmanager
    def _connect(self) -> Iterator[imaplib.IMAP4]:
        options = {
            "ssl_context": ssl.create_default_context(),
            "timeout": TIMEOUT_SECONDS,
        }
        with imaplib.IMAP4_SSL(self.host, self.port, **options) as imap:
            imap.login(self.user, self.password)
            _unwrap_imap_response(imap.select(f'"{self.folder}"', readonly=True))
            yield imap


def _unwrap_imap_response(response: tuple[str, list]) -> list:
    status, data = response
    if status != "OK":
        raise imaplib.IMAP4.error(f"the mail server answered {status}: {data}")
    return data


@dataclass(frozen=True)
class SftpFolder(Account):
    """An SFTP directory (non-recursive). Requires paramiko and a known_hosts entry for the host."""

    folder: str = "."
    port: int = 22

    def entries(self) -> Iterator[tuple[str, int]]:
        with self._connect() as sftp:
            for entry in sftp.listdir_iter(self.folder):
                if stat.S_ISREG(entry.st_mode):
                    yield entry.filename, entry.st_mtime

    @contextlib.contextmanager
    def downloads(self) -> Iterator[Download]:
        def download(name: str) -> bytes:
            buffer = io.BytesIO()
            sftp.getfo(f"{self.folder}/{name}", buffer)
            return buffer.getvalue()

        with self._connect() as sftp:
            yield download

    @contextlib.contextmanager
    def uploads(self) -> Iterator[Send]:
        def send(name: str, content: bytes) -> None:
            temp_path = f"{self.folder}/.{name}.part"
            sftp.putfo(io.BytesIO(content), temp_path)
            sftp.posix_rename(temp_path, f"{self.folder}/{name}")

        with self._connect() as sftp:
            yield send

    @contextlib.contextmanager
    def _connect(self) -> Iterator:
        try:
            import paramiko
        except ImportError as exc:
            raise ImportError("SFTP needs paramiko: install feedsieve[sftp]") from exc
        with paramiko.SSHClient() as client:
            client.load_system_host_keys()
            client.connect(
                self.host, self.port, self.user, self.password, timeout=TIMEOUT_SECONDS
            )
            with client.open_sftp() as sftp:
                yield sftp


@dataclass(frozen=True)
class SmtpRelay(Account):
    """Sends prebuilt emails over TLS to the recipients in their headers."""

    port: int = 587

    @contextlib.contextmanager
    def uploads(self) -> Iterator[Send]:
        def send(name: str, content: bytes) -> None:
            message = email.message_from_bytes(content, policy=email.policy.SMTP)
            message["Message-ID"] = f"<{name}@{self.host}>"
            smtp.send_message(message)

        with smtplib.SMTP(self.host, self.port, timeout=TIMEOUT_SECONDS) as smtp:
            smtp.starttls(context=ssl.create_default_context())
            smtp.login(self.user, self.password)
            yield send


@dataclass(frozen=True)
class HttpEndpoint:
    """POSTs each JSON Lines file, using the bearer token from `token_variable` if configured."""

    url: str
    token_variable: str | None = None

    @contextlib.contextmanager
    def uploads(self) -> Iterator[Send]:
        def send(name: str, content: bytes) -> None:
            headers = {"Content-Type": "application/x-ndjson", "Idempotency-Key": name}
            request = urllib.request.Request(self.url, content, headers)
            if self.token_variable:
                token = os.environ[self.token_variable]
                request.add_unredirected_header("Authorization", f"Bearer {token}")
            with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as response:
                # urllib drops the body on redirect, so nothing is delivered even on success.
                if response.url != self.url:
                    raise OSError(f"the endpoint has moved to {response.url}")

        yield send


@dataclass(frozen=True)
class PickupFolder:
    """A directory shared by all executors, from which a gateway or partner collects files."""

    url: str

    @contextlib.contextmanager
    def uploads(self) -> Iterator[Send]:
        def send(name: str, content: bytes) -> None:
            temp_path = f"{folder}/.{name}.part"
            with fs.open_output_stream(temp_path) as stream:
                stream.write(content)
            fs.move(temp_path, f"{folder}/{name}")

        fs, folder = FileSystem.from_uri(self.url)
        fs.create_dir(folder)
        yield send
