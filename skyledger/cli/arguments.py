"""CLI argument definitions. Each command's help text comes from its function's docstring."""

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable

from skyledger.cli import commands
from skyledger.functions.clock import DEFAULT_ZONE
from skyledger.plans.build import MODEL_NAMES
from skyledger.plans.load import DEFAULT_SOURCE
from skyledger.plans.relational import RAW_TABLE

_URL_HELP = "a JDBC URL; login: ${user}, ${password}".format_map(
    commands.DATABASE_VARIABLES
)


def make_parser() -> ArgumentParser:
    """Build the argument parser for all commands."""
    parser = ArgumentParser(
        prog="skyledger", description="A layered weather warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in (*option_groups, _add_spark_args):
            add_options(subparser)
        return subparser

    run = add_command(
        "run",
        commands.run,
        _add_warehouse_args,
        _add_response_args,
        _add_follow_changes_arg,
    )
    run.add_argument(
        "--retries", type=int, default=2, help="per failed step (default: 2)"
    )
    run.add_argument("--retry-delay", type=float, default=300, metavar="SECONDS")

    add_command("ingest", commands.ingest, _add_warehouse_args, _add_response_args)
    add_command("extract", commands.extract, _add_warehouse_args, _add_response_args)

    transform = add_command("transform", commands.transform, _add_warehouse_args)
    source_group = transform.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--delivery", help="a delivery's name, as extract prints it"
    )
    source_group.add_argument(
        "--documents", metavar="FOLDER", help="saved one-document JSON files"
    )
    transform.add_argument(
        "--strict", action="store_true", help="fail on any missing field"
    )

    load = add_command(
        "load",
        commands.load,
        _add_warehouse_args,
        _add_raw_database_args,
        _add_source_name_arg,
    )
    load.add_argument("--handoff", metavar="PATH", help="default: all that are waiting")

    build = add_command(
        "build",
        commands.build,
        _add_warehouse_args,
        _add_raw_database_args,
        _add_follow_changes_arg,
    )
    build.add_argument("--select", nargs="+", choices=MODEL_NAMES, default=MODEL_NAMES)
    build.add_argument(
        "--full-refresh", action="store_true", help="rebuild from the raw table"
    )
    build.add_argument(
        "--no-fallback", action="store_true", help="fail on an outdated table"
    )

    test = add_command("test", commands.test, _add_warehouse_args)
    test.add_argument(
        "--store-failures", action="store_true", help="quarantine what fails"
    )

    stream = add_command(
        "stream", commands.stream, _add_warehouse_args, _add_follow_changes_arg
    )
    stream.add_argument(
        "job", nargs="?", choices=commands.STREAM_NAMES, default="recurring_ingest"
    )
    stream.add_argument(
        "--feed", metavar="FOLDER", help="Parquet rows for live_daily_city"
    )
    stream.add_argument("--every", type=float, default=300, metavar="SECONDS")
    stream.add_argument(
        "--until-drained", action="store_true", help="stop when nothing is left"
    )
    stream.add_argument("--files-per-batch", type=int, metavar="N")

    import_raw = add_command(
        "import", commands.import_raw, _add_warehouse_args, _add_raw_database_args
    )
    import_raw.add_argument("path", nargs="?", help="Parquet raw rows")
    backfill = add_command(
        "backfill",
        commands.backfill,
        _add_warehouse_args,
        _add_source_name_arg,
        _add_follow_changes_arg,
    )
    backfill.add_argument("path", help="Parquet payloads")
    add_command("replay", commands.replay, _add_warehouse_args)
    add_command("compact", commands.compact, _add_warehouse_args)

    publish = add_command("publish", commands.publish, _add_warehouse_args)
    publish.add_argument("url", help=_URL_HELP)
    publish.add_argument(
        "--relation", default="mart.mart_weather_daily_city", metavar="LAYER.NAME"
    )
    publish.add_argument(
        "--key", nargs="+", metavar="COLUMN", help="keep the table equal by these"
    )
    publish.add_argument(
        "--table", help="in the database (default: the relation's name)"
    )
    publish.add_argument("--connections", type=int, default=4)

    add_command("describe", commands.describe, _add_warehouse_args, _add_output_args)
    add_command("status", commands.status, _add_warehouse_args)
    add_command(
        "sql", commands.sql, _add_warehouse_args, _add_output_args
    ).add_argument("statement")

    query = add_command("query", commands.query, _add_output_args)
    query.add_argument(
        "name", choices=commands.QUERIES, metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir", help="a folder of exported tables")
    return parser


def _add_spark_args(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("Spark")
    group.add_argument(
        "--master", help="default: that of spark-submit, or all local cores"
    )
    group.add_argument(
        "--conf",
        type=_parse_conf_entry,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )


def _add_warehouse_args(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("warehouse")
    group.add_argument(
        "--warehouse", required=True, metavar="FOLDER", help="its root folder"
    )
    group.add_argument(
        "--zone", default=DEFAULT_ZONE, help="for local time (default: %(default)s)"
    )
    group.add_argument(
        "--prefix", default="", help="put before the names of its databases"
    )


def _add_raw_database_args(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("a raw table in a database")
    group.add_argument("--database", dest="url", metavar="URL", help=_URL_HELP)
    group.add_argument("--table", default=RAW_TABLE, help="default: %(default)s")
    group.add_argument("--connections", type=int, default=4)


def _add_response_args(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("responses")
    source_group = group.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--place", action="append", metavar="TEXT", help="poll this place"
    )
    source_group.add_argument(
        "--locations", metavar="PATH", help="poll a Parquet list of locations"
    )
    source_group.add_argument(
        "--responses", metavar="PATH", help="take Parquet responses; poll nothing"
    )
    group.add_argument(
        "--endpoint", metavar="URL", help=f"its key is ${commands.API_KEY_VARIABLE}"
    )


def _add_follow_changes_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--follow-changes",
        action="store_true",
        help="pass late rows and corrections to the marts",
    )


def _add_source_name_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source-name", default=DEFAULT_SOURCE, help="recorded with new keys"
    )


def _add_output_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--out", metavar="PATH", help="write all rows to this new Parquet table"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="else print N rows"
    )


def _parse_conf_entry(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value
