"""Ingest, validate and report on distributor invoice feeds."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedsieve import learning, plans, quality, repair, streaming
from feedsieve.plans.named_tables import register_sql_views
from feedsieve.plans.nightly import run_nightly
from feedsieve.session import session_builder
from feedsieve.settings import Settings
from feedsieve.sinks.tables import Warehouse


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover jobs and reports: public functions with the signature (spark, data_dir, ...)."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, quality, repair, learning, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedsieve").setLevel(logging.INFO)
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedsieve", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, run: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser

    nightly = add_command("nightly", _nightly)
    nightly.add_argument(
        "settings", type=_settings, help="the TOML file of the installation"
    )
    nightly.add_argument("--run-time", type=datetime.fromisoformat, help="default: now")
    nightly.add_argument(
        "--resume",
        action=argparse.BooleanOptionalAction,
        help="go on with the last run; default: if it stopped tonight, after its load",
    )

    query = add_command("query", _query)
    query.add_argument("name", help="one of those that `list` shows")
    query.add_argument("data_dir", help="the folder of input tables")
    query.add_argument(
        "--output-dir", help="where the job's tables and its result are stored"
    )

    add_command("list", _list)

    sql = add_command("sql", _sql)
    sql.add_argument("output_dir")
    sql.add_argument("statement")

    compact = add_command("compact", _compact)
    compact.add_argument("output_dir")
    compact.add_argument("table")

    add_command("obsolete", _obsolete).add_argument("output_dir")
    return parser


def _settings(path: str) -> Settings:
    try:
        return Settings.read(path)
    except (OSError, TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _spark() -> SparkSession:
    return session_builder().getOrCreate()


def _nightly(options: argparse.Namespace) -> None:
    """Load the masters and deliveries, validate them and report the errors."""
    settings = (
        options.settings.at(options.run_time) if options.run_time else options.settings
    )
    run_nightly(_spark(), settings, options.resume)


def _query(options: argparse.Namespace) -> None:
    """Run one job or report over a folder of tables, and show its first rows."""
    query = find_queries().get(options.name)
    if query is None:
        raise SystemExit(
            f"there is no query {options.name!r}; `feedsieve list` shows them all"
        )
    spark, output_dir = _spark(), options.output_dir
    writes_tables = "output_dir" in inspect.signature(query).parameters
    result = query(
        spark, options.data_dir, **({"output_dir": output_dir} if writes_tables else {})
    )
    if output_dir:
        result = Warehouse(spark, output_dir).table(options.name).replace(result)
    result.show(truncate=60)


def _sql(options: argparse.Namespace) -> None:
    """Run Spark SQL over stg_customer, final_customer and error_table, and show its first rows."""
    register_sql_views(Warehouse(_spark(), options.output_dir))
    _spark().sql(options.statement).show(truncate=60)


def _list(options: argparse.Namespace) -> None:
    """Show the jobs and reports that `query` runs."""
    for name, query in find_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _compact(options: argparse.Namespace) -> None:
    """Rewrite a merged or appended table as one plain Parquet folder, and print its path."""
    table = Warehouse(_spark(), options.output_dir).table(options.table)
    table.compact()
    print(table.current_path())


def _obsolete(options: argparse.Namespace) -> None:
    """Print the old versions that may be removed once no running job reads them."""
    for path in Warehouse(_spark(), options.output_dir).obsolete_paths():
        print(path)
