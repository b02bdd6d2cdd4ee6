"""The settings of an installation, read from a TOML file such as `examples/nightly.toml`."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from pathlib import Path

from feedsieve.operators.validation import LoadOptions
from feedsieve.schema import FEED_LAYOUTS, FeedLayout
from feedsieve.servers import (
    HttpEndpoint,
    ImapMailbox,
    PickupFolder,
    SftpFolder,
    SmtpRelay,
    Transport,
)
from feedsieve.sinks.database import Database
from feedsieve.sinks.workbook import Envelope

TRANSPORTS = {
    "smtp": SmtpRelay,
    "sftp": SftpFolder,
    "http": HttpEndpoint,
    "folder": PickupFolder,
}


@dataclass(frozen=True)
class Settings:
    """Input and output paths, validation options and server connections for a nightly run.

    Each `*_place` is a directory of files or a Parquet table of files. All servers are optional.
    """

    master_place: str
    mail_place: str
    drop_place: str
    output_dir: str
    #: Fail instead of quarantining records if a feed is missing or a record cannot be staged.
    strict: bool = False
    load: LoadOptions = field(default_factory=LoadOptions)
    feeds: Sequence[FeedLayout] = FEED_LAYOUTS
    envelope: Envelope = Envelope()
    mailbox: ImapMailbox | None = None
    drop_server: SftpFolder | None = None
    database: Database | None = None
    #: The report transport for each delivery mode (EMAIL, SFTP, API).
    transports: Mapping[str, Transport] = field(default_factory=dict)

    def at(self, run_time: datetime) -> Settings:
        """Return a copy of these settings with the given run time."""
        return replace(self, load=replace(self.load, run_time=run_time))

    @classmethod
    def read(cls, path: str | Path) -> Settings:
        """Load settings from a TOML file. Unknown keys raise, so typos are not silently ignored."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        for name, parser in _SECTION_PARSERS.items():
            if name in config:
                config[name] = parser(**config[name])
        if "feeds" in config:
            config["feeds"] = [FeedLayout(**feed) for feed in config["feeds"]]
        config["transports"] = {
            mode: _create_transport(**section)
            for mode, section in config.get("transports", {}).items()
        }
        return cls(**config)


def _parse_load_options(**entries: object) -> LoadOptions:
    # TOML keys are always strings, so cast them to integer feed numbers.
    date_formats = {
        int(feed_no): fmts for feed_no, fmts in entries.pop("date_forms", {}).items()
    }
    return LoadOptions(date_forms=date_formats, **entries)


_SECTION_PARSERS = {
    "load": _parse_load_options,
    "envelope": Envelope,
    "mailbox": ImapMailbox,
    "drop_server": SftpFolder,
    "database": Database,
}


def _create_transport(kind: str, **options: object) -> Transport:
    if kind not in TRANSPORTS:
        raise ValueError(
            f"a transport's kind is one of {list(TRANSPORTS)}, not {kind!r}"
        )
    return TRANSPORTS[kind](**options)
