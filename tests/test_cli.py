from __future__ import annotations

import functools
import re
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from feedsieve import cli
from feedsieve.plans import nightly
from feedsieve.plans.deliver import ReportDeliveryError
from feedsieve.servers import HttpEndpoint, SftpFolder, SmtpRelay
from feedsieve.settings import Settings
from tests.support.compare import assert_same_rows
from tests.support.files import mail, workbook

PROJECT_ROOT = Path(__file__).parents[1]


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "_spark", lambda: spark)


@pytest.fixture
def installation(tmp_path, warehouse) -> str:
    """Create three landing directories and return the path to their settings file.

    The input data contains one valid row and two invalid rows.
    """
    partners = [["partner code", "distributor name", "mode of communication"]]
    partners += [[1, "Acme", "Email"], [2, "Bolt", "SFTP"]]
    sheet = [list("ndcwqpk"), [3, datetime(2024, 5, 1), "Bolt", "North", 1, 2.5, 2]]
    files = {
        "masters/partner_data.xlsx": workbook(Data=partners),
        "masters/location.csv": b"code,place\r\n1,North\r\n",
        "mail/1.eml": bytes(mail("Invoice", ("own_2.xlsx", workbook(Sheet=sheet)))),
        "drop/own.csv": b"n,d,c,w,q,p,k\n1,17-05-2024,Acme,North,1,2.5,1\n2,,Acme,North,1,2.5,1\n",
        "drop/notes.txt": b"note\nof no feed\n",
        "nightly.toml": f"""
            strict = true
            master_place = "{tmp_path}/masters"
            mail_place = "{tmp_path}/mail"
            drop_place = "{tmp_path}/drop"
            output_dir = "{warehouse.root}"
            load.day_first_feeds = [1]
            feeds = [{{feed_no = 1, table = "raw_own", columns = {list("ndcwqpk")}}}]
            transports.EMAIL = {{kind = "folder", url = "{tmp_path}/mailed"}}
            transports.SFTP = {{kind = "folder", url = "{tmp_path}/uploaded"}}
        """.encode(),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    return str(tmp_path / "nightly.toml")


def test_rerun_skips_completed_stages_and_sent_reports(
    installation, tmp_path, warehouse, monkeypatch, capsys
):
    blocking_file = tmp_path / "uploaded"
    blocking_file.touch()
    with pytest.raises(ReportDeliveryError):
        cli.main(["nightly", installation, "--run-time", "2024-04-01"])
    blocking_file.unlink()

    monkeypatch.delattr(nightly, "ingest")
    cli.main(["nightly", installation, "--run-time", "2024-04-01 09:00"])
    cli.main(["nightly", installation, "--resume"])
    cli.main(["sql", warehouse.root, "SELECT cust_name || '!' FROM final_customer"])
    assert "Acme!" in capsys.readouterr().out

    assert [
        len(list((tmp_path / name).iterdir())) for name in ("mailed", "uploaded")
    ] == [1, 1]
    final_df = warehouse.table("final").read()
    errors_df = warehouse.table("errors").read()
    assert_same_rows(
        final_df.select("invoice_no", "invoice_dt"), [(1, datetime(2024, 5, 17))]
    )
    assert_same_rows(
        errors_df.select("invoice_no", "error_message"),
        [
            ("2", "error: null invoice date"),
            ("3", "warning: future invoice date | error: partner-location mismatch"),
        ],
    )


@pytest.mark.parametrize(
    ("failing", "hours_later", "repeated"),
    [
        ("deliver", 1, "deliver"),
        ("deliver", 24, "ingest load deliver"),
        ("load", 1, "ingest load deliver"),
    ],
)
def test_resumes_only_same_night_runs_with_completed_load(
    installation, monkeypatch, failing, hours_later, repeated
):
    completed_stages, pending_failures = [], {failing}

    def run_fake_stage(name: str, *args) -> None:
        if name in pending_failures:
            raise OSError(pending_failures.pop())
        completed_stages.append(name)

    stages = {
        name: functools.partial(run_fake_stage, name)
        for name in ("ingest", "load", "deliver")
    }
    monkeypatch.setattr(nightly, "_STAGES", stages)
    start = datetime(2024, 4, 1)
    with pytest.raises(OSError):
        cli.main(["nightly", installation, "--run-time", str(start)])
    completed_stages.clear()
    cli.main(
        [
            "nightly",
            installation,
            "--run-time",
            str(start + timedelta(hours=hours_later)),
        ]
    )
    assert completed_stages == repeated.split()


def test_example_settings_can_be_read():
    settings = Settings.read(PROJECT_ROOT / "examples" / "nightly.toml")
    transport_types = {
        mode: type(transport) for mode, transport in settings.transports.items()
    }
    assert transport_types == {
        "EMAIL": SmtpRelay,
        "SFTP": SftpFolder,
        "API": HttpEndpoint,
    }


def test_rejects_unknown_setting(installation, capsys):
    Path(installation).write_text(Path(installation).read_text() + "\nstrikt = true")
    with pytest.raises(SystemExit):
        cli.main(["nightly", installation])
    assert "strikt" in capsys.readouterr().err


def test_query_prints_and_writes_result(sample_dir, warehouse, capsys):
    cli.main(["query", "mode_summary", sample_dir, "--output-dir", warehouse.root])
    assert "api_needed" in capsys.readouterr().out
    assert not warehouse.table("mode_summary").read().isEmpty()


def test_versions_become_obsolete_only_after_compaction(spark, warehouse, capsys):
    for _ in range(2):
        warehouse.table("numbers").append(spark.range(1))
    cli.main(["obsolete", warehouse.root])
    assert not capsys.readouterr().out

    cli.main(["compact", warehouse.root, "numbers"])
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 2
    cli.main(["obsolete", warehouse.root])
    assert re.findall(r"numbers/version=0*(\d)", capsys.readouterr().out) == ["1", "2"]


def test_all_listed_queries_are_documented(capsys):
    cli.main(["list"])
    listed_queries = re.findall(r"^(\w+): \w", capsys.readouterr().out, re.MULTILINE)
    guide = (PROJECT_ROOT / "docs" / "queries.md").read_text()
    documented_queries = re.findall(r"^\| `(\w+)`", guide, re.MULTILINE)
    assert (
        sorted(listed_queries)
        == sorted(documented_queries)
        == sorted(cli.find_queries())
    )
