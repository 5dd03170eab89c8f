"""Argument parser for the CLI and its subcommands."""

import datetime as dt
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable

from visitloom.cli import commands
from visitloom.sources.folders import check_name

_DATE = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="visitloom",
        description="Clickstream session analytics on Spark.",
        epilog="A LOCATION is a Parquet path, catalog:NAME or db:NAME; db:NAME:COLUMN divides the read along a numeric"
        " column. Actions and users can also be read from kept:FOLDER, the output of load-actions or merge-profiles.",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--hive",
        action="store_true",
        help="resolve catalog: names in the shared metastore",
    )
    parser.add_argument(
        "--database",
        metavar="FILE",
        help="JSON with the url and JDBC options for db: locations",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *input_options: str, output: bool = False
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=commands.summary(handler), description=commands.summary(handler)
        )
        subparser.set_defaults(run=handler)
        if input_options:
            subparser.add_argument(
                "--data",
                metavar="FOLDER",
                help="the dataset folder that holds the input tables",
            )
        for option in input_options:
            subparser.add_argument(
                f"--{option}",
                metavar="LOCATION",
                help=f"read the {option} from here instead",
            )
        if output:
            subparser.add_argument(
                "--output",
                required=True,
                metavar="FOLDER",
                help="where the job keeps its tables",
            )
        return subparser

    _add_statistics(add_command)
    _add_table_maintenance(add_command)
    _add_exploration(add_command)
    return parser


def _add_statistics(add_command: Callable[..., ArgumentParser]) -> None:
    task = add_command("task", commands.task, "actions", "users", "tasks")
    task.add_argument("task_id", type=int)
    task.add_argument("--results", required=True, metavar="LOCATION")

    queue = add_command("queue", commands.queue, "actions", "users", "tasks")
    queue.add_argument("--results", required=True, metavar="LOCATION")
    queue.add_argument(
        "--rejected",
        required=True,
        metavar="LOCATION",
        help="the side table for invalid tasks",
    )
    queue.add_argument(
        "--progress",
        metavar="LOCATION",
        help="this run's own record; give it again to finish the run",
    )

    nightly = add_command("nightly", commands.nightly, "actions", "users", output=True)
    nightly.add_argument(
        "--as-of", help="compute the day before this one (default: today)", **_DATE
    )

    backfill = add_command(
        "backfill", commands.backfill, "actions", "users", output=True
    )
    backfill.add_argument("--start", default=dt.date.min, **_DATE)
    backfill.add_argument("--end", default=dt.date.max, **_DATE)
    backfill.add_argument(
        "--recompute",
        action="store_true",
        help="replace stored days instead of skipping them",
    )


def _add_table_maintenance(add_command: Callable[..., ArgumentParser]) -> None:
    load = add_command("load-actions", commands.load_actions, "actions", output=True)
    load.add_argument(
        "--delivery",
        required=True,
        type=check_name,
        help="the name to file undated rows under",
    )

    add_command("load-feed", commands.load_feed, "feed", output=True)
    add_command(
        "merge-profiles", commands.merge_profiles, "users", "changes", output=True
    )

    sessions = add_command(
        "merge-sessions", commands.merge_sessions, "actions", output=True
    )
    sessions.add_argument(
        "--through", help="the last complete day (default: yesterday)", **_DATE
    )

    add_command("store-log", commands.store_log, "actions", "users", output=True)
    add_command("restate", commands.restate, "feed", output=True)
    add_command("erase", commands.erase, "changes", output=True)
    add_command("retire", commands.retire, output=True).add_argument(
        "--cutoff", required=True, **_DATE
    )
    add_command("superseded", commands.superseded, output=True)

    stream = add_command(
        "stream", commands.stream, "actions", "feed", "users", "tasks", output=True
    )
    stream.add_argument("job", choices=commands.STREAM_JOBS)
    stream.add_argument("--task-id", type=int, help="the task of the counters job")
    stream.add_argument(
        "--every", help='keep running with a batch so often, such as "1 minute"'
    )


def _add_exploration(add_command: Callable[..., ArgumentParser]) -> None:
    export = add_command(
        "export", commands.export, "actions", "users", "tasks", output=True
    )
    export.add_argument("task_id", type=int)

    add_command("list", commands.list_queries)
    query = add_command("query", commands.query)
    query.add_argument("name")
    query.add_argument("folder")
    sql = add_command("sql", commands.sql, "actions", "users")
    sql.add_argument("statement")
    for subparser in (query, sql):
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            type=_parse_assignment,
            metavar="NAME=VALUE",
        )
        subparser.add_argument(
            "--save",
            metavar="LOCATION",
            help="append the result here instead of showing it",
        )
        subparser.add_argument("--show", type=int, default=20, metavar="ROWS")

    demo = add_command("demo", commands.demo)
    demo.add_argument("folder")


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value
