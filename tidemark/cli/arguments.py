"""Command-line argument definitions and parsers."""

import re
from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from typing import Any

from tidemark import __version__
from tidemark.cli import commands
from tidemark.jobs.retention import RETENTION_DAYS
from tidemark.plans.catalogue import QUERIES
from tidemark.schedule import validate_interval
from tidemark.sources.database import MAX_CONNECTIONS
from tidemark.sources.versions import GRACE_PERIOD
from tidemark.sql import STATEMENTS

UNITS = {"s": "seconds", "m": "minutes", "h": "hours"}
LOCATIONS = {
    "--data": "folder that holds the input tables as NAME.parquet",
    "--store": "folder of the balance store",
    "--legacy": "location of the table in the first layout",
    "--output": "folder to write to",
}


def interval(text: str) -> timedelta:
    """Parse a clock-aligned interval such as ``30s``, ``5m`` or ``12h``."""
    match = re.fullmatch(r"([0-9]+)([smh])", text)
    if not match:
        raise ArgumentTypeError(f"{text!r} is not like 30s, 5m or 12h")
    try:
        return validate_interval(timedelta(**{UNITS[match[2]]: int(match[1])}))
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def number(text: str) -> int | Decimal:
    """Parse an integer or an exact decimal."""
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        raise ArgumentTypeError(f"{text!r} is not a number")
    return Decimal(text) if "." in text else int(text)


def key_value_parser(
    parse_value: Callable[[str], Any],
) -> Callable[[str], tuple[str, Any]]:
    """Return a parser for ``NAME=VALUE`` arguments."""

    def parameter(text: str) -> tuple[str, Any]:
        name, value = text.split("=", 1)
        return name, parse_value(value)

    return parameter


def build_parser() -> ArgumentParser:
    """Build the top-level parser, which sets ``command`` to the handler to run."""
    parser = ArgumentParser(
        prog="tidemark", description="Analytics for token-balance snapshots."
    )
    parser.add_argument(
        "--version", action="version", version=f"%(prog)s {__version__}"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_read_commands(subparsers.add_parser)
    _add_ingestion_commands(subparsers.add_parser)
    _add_maintenance_commands(subparsers.add_parser)
    return parser


def _add_read_commands(add_parser: Callable[..., ArgumentParser]) -> None:
    query = _add_command(add_parser, "query", commands.query, "--data")
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:25} {plan.__doc__}" for name, plan in QUERIES.items()
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    for option in ("--wallet", "--symbol"):
        query.add_argument(option)
    for option in ("--days", "--weeks", "--hours", "--limit"):
        query.add_argument(option, type=int)
    query.add_argument(
        "--now", type=instant, help="the clock; the current time by default"
    )
    query.add_argument(
        "--start", type=instant, help="where an audit of the feed begins"
    )
    query.add_argument("--output", help="where a query that writes keeps its tables")
    query.add_argument(
        "--every", type=interval, help="keep a stream running at this interval"
    )
    _add_period(query)
    _add_schedule(query)
    _add_destination(query)

    sql = _add_command(add_parser, "sql", commands.sql, "--store")
    sql.add_argument("statement", help=f"its text, or one of {', '.join(STATEMENTS)}")
    bind_kwargs = {
        "action": "append",
        "dest": "parameters",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    for kind, parse_value in {"text": str, "number": number, "time": instant}.items():
        sql.add_argument(
            f"--{kind}",
            type=key_value_parser(parse_value),
            help=f"bind :NAME to a {kind}",
            **bind_kwargs,
        )
    _add_destination(sql)

    history = _add_command(add_parser, "history", commands.history, "--store")
    history.add_argument("wallet")
    history.add_argument("--token")
    _add_period(history)
    _add_destination(history)

    publish = _add_command(
        add_parser, "publish", commands.publish, "--store", "--output"
    )
    publish.add_argument(
        "--buckets", type=int, help="into how many the closes are divided"
    )


def _add_ingestion_commands(add_parser: Callable[..., ArgumentParser]) -> None:
    _add_command(
        add_parser, "import-config", commands.import_config, "--data"
    ).add_argument("file")
    _add_command(add_parser, "validate-config", commands.validate_config, "--data")

    run = _add_command(add_parser, "run", commands.run, "--data")
    run.add_argument(
        "--connections", type=int, help="how many calls may be under way at once"
    )
    run.add_argument(
        "--wait", action="store_true", help="poll only from the next slot on"
    )
    _add_schedule(run)

    ingest = _add_command(add_parser, "ingest", commands.ingest, "--data", "--store")
    ingest.add_argument("--stream", action="store_true", help="take up only new files")
    ingest.add_argument(
        "--every", type=interval, help="keep streaming at this interval"
    )

    _add_database(
        _add_command(add_parser, "import-database", commands.import_database, "--store")
    )
    export = _add_command(
        add_parser, "export-database", commands.export_database, "--store"
    )
    export.add_argument(
        "--batches", metavar="PATH", help="write these; rejects go to the store"
    )
    export.add_argument("--balance-as-text", action="store_true")
    _add_period(export)
    _add_database(export)


def _add_maintenance_commands(add_parser: Callable[..., ArgumentParser]) -> None:
    migrate = add_parser(
        "migrate", help="Move a store between layouts, or show its layout."
    )
    add_step = migrate.add_subparsers(required=True, metavar="STEP").add_parser
    _add_command(add_step, "up", commands.migrate_up, "--legacy", "--store")
    _add_command(add_step, "down", commands.migrate_down, "--store", "--legacy")
    _add_command(add_step, "merge", commands.migrate_merge, "--legacy", "--store")
    _add_command(add_step, "status", commands.migrate_status, "--store")

    for name, handler in (
        ("purge", commands.purge),
        ("downsample", commands.downsample),
    ):
        retention = _add_command(add_parser, name, handler, "--store")
        retention.add_argument("--days", type=int, default=RETENTION_DAYS)
        retention.add_argument("--now", type=instant)
    _add_command(add_parser, "repair-decimals", commands.repair_decimals, "--store")
    _add_command(add_parser, "compact", commands.compact, "--store")
    index = _add_command(add_parser, "index", commands.index, "--store", "--output")
    index.add_argument(
        "--load", default="history", help="a name, which is loaded only once"
    )
    _add_period(index)
    obsolete = _add_command(add_parser, "obsolete", commands.obsolete)
    obsolete.add_argument("table")
    obsolete.add_argument(
        "--hours", type=float, default=GRACE_PERIOD / timedelta(hours=1)
    )


def _add_command(
    add_parser: Callable[..., ArgumentParser],
    name: str,
    handler: Callable,
    *path_options: str,
) -> ArgumentParser:
    parser = add_parser(name, help=handler.__doc__, description=handler.__doc__)
    parser.set_defaults(command=handler)
    for option in path_options:
        parser.add_argument(
            option, required=True, metavar="PATH", help=LOCATIONS[option]
        )
    return parser


def _add_schedule(parser: ArgumentParser) -> None:
    parser.add_argument("--interval", type=interval, help="time between polling runs")
    parser.add_argument(
        "--zone", default="UTC", help="time zone that the runs are aligned to"
    )


def _add_period(parser: ArgumentParser) -> None:
    parser.add_argument("--since", type=instant, help="the first instant that counts")
    parser.add_argument(
        "--until", type=instant, help="the first instant that no longer counts"
    )


def _add_database(parser: ArgumentParser) -> None:
    parser.add_argument("--url", help="JDBC address; DATABASE_URL by default")
    parser.add_argument("--table", default="token_balances")
    parser.add_argument("--connections", type=int, default=MAX_CONNECTIONS)


def _add_destination(parser: ArgumentParser) -> None:
    destination = parser.add_mutually_exclusive_group()
    destination.add_argument(
        "--json", metavar="PATH", help="write all rows as JSON Lines"
    )
    destination.add_argument(
        "--parquet", metavar="PATH", help="write all rows as Parquet"
    )
    destination.add_argument(
        "--show", metavar="N", type=int, default=20, help="print N rows"
    )
