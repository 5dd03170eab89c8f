"""CLI command handlers. The first line of each handler's docstring is used as its help text."""

import datetime as dt
import inspect
import typing
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from visitloom.cli.inputs import INPUT_OPTIONS, Inputs, UsageError
from visitloom.jobs.action_table import ActionTable
from visitloom.jobs.daily_stat import DailyStatTable
from visitloom.jobs.erasure import erase_closed_accounts
from visitloom.jobs.exports import export_task_actions, superseded_exports
from visitloom.jobs.feed_table import FeedTable
from visitloom.jobs.profile_table import ProfileTable
from visitloom.jobs.restatement import RestatedCounters
from visitloom.jobs.retention import retire_sessions
from visitloom.jobs.session_stat import RESULTS, run_queue, run_task
from visitloom.jobs.session_table import SessionTable
from visitloom.jobs.stored_log import StoredLog
from visitloom.plans.lineage import make_unique_path
from visitloom.registry import discover_queries
from visitloom.sources import dataset
from visitloom.sources.folders import Folder
from visitloom.sources.upserts import UpsertStore
from visitloom.streaming.base import stream_files
from visitloom.streaming.blocklist import ClickBlocklist
from visitloom.streaming.ingest import FeedIngest
from visitloom.streaming.payments import OrderPaymentMatches
from visitloom.streaming.sessions import LiveSessions, LiveTaskCounters
from visitloom.streaming.traffic import CategoryTrend, HourlyCityTraffic

DEMO_QUERIES = ("session_aggr_stat", "top_categories", "purchase_funnel")

STREAM_JOBS = {
    "feed": lambda inputs, path: FeedIngest(inputs.spark, path),
    "sessions": lambda inputs, path: LiveSessions(inputs.spark, path),
    "counters": lambda inputs, path: LiveTaskCounters(
        inputs.spark, path, inputs.read("users"), inputs.task()
    ),
    "city-traffic": lambda inputs, path: HourlyCityTraffic(
        inputs.spark, path, inputs.read("users")
    ),
    "category-trend": lambda inputs, path: CategoryTrend(inputs.spark, path),
    "blocklist": lambda inputs, path: ClickBlocklist(inputs.spark, path),
    "payments": lambda inputs, path: OrderPaymentMatches(inputs.spark, path),
}

_CONVERTERS = {
    str: str,
    int: int,
    dt.date: dt.date.fromisoformat,
    dt.datetime: dt.datetime.fromisoformat,
    Sequence[str]: lambda text: text.split(","),
}


def task(args: Namespace, inputs: Inputs) -> None:
    """Append one task's session statistics to the result table."""
    selected_task = inputs.task()
    results_table = inputs.table(args.results).with_columns(RESULTS.names)
    stats_df = run_task(
        inputs.read("actions"), inputs.read("users"), selected_task, results_table
    )
    print(f"task {selected_task.task_id}: {stats_df.first().session_count} sessions")


def queue(args: Namespace, inputs: Inputs) -> None:
    """Append statistics for all valid tasks, skipping those already written by this run."""
    input_dfs = inputs.read("actions"), inputs.read("users"), inputs.read("tasks")
    results_table = inputs.table(args.results).with_columns(RESULTS.names)
    progress_location = args.progress or make_unique_path(inputs.spark, "queue-run")
    print(f"if this run is stopped, finish it with --progress {progress_location}")
    run_queue(
        *input_dfs,
        results_table,
        inputs.table(args.rejected),
        inputs.table(progress_location),
    )


def nightly(args: Namespace, inputs: Inputs) -> None:
    """Compute and write yesterday's session statistics."""
    DailyStatTable(inputs.spark, args.output).run_nightly(
        inputs.read("actions"), inputs.read("users"), args.as_of
    )


def backfill(args: Namespace, inputs: Inputs) -> None:
    """Backfill daily session statistics for a date range."""
    table = DailyStatTable(inputs.spark, args.output)
    table.backfill(
        inputs.read("actions"),
        inputs.read("users"),
        args.start,
        args.end,
        args.recompute,
    )


def load_actions(args: Namespace, inputs: Inputs) -> None:
    """Load complete days of raw actions into the typed action table."""
    ActionTable(inputs.spark, args.output).load(inputs.read("actions"), args.delivery)


def load_feed(args: Namespace, inputs: Inputs) -> None:
    """Incrementally load new feed messages."""
    FeedTable(inputs.spark, args.output).load(inputs.read("feed"))


def merge_profiles(args: Namespace, inputs: Inputs) -> None:
    """Merge profile changes into the profile table, creating it if it does not exist."""
    table = ProfileTable(inputs.spark, args.output)
    if not table.exists():
        table.create(inputs.read("users"))
    table.merge(inputs.read("changes"))


def merge_sessions(args: Namespace, inputs: Inputs) -> None:
    """Merge complete, unprocessed days into the session table."""
    end_date = args.through or dt.date.today() - dt.timedelta(days=1)
    SessionTable(inputs.spark, args.output).catch_up(inputs.read("actions"), end_date)


def store_log(args: Namespace, inputs: Inputs) -> None:
    """Copy raw actions and profiles into a stored log that supports restatement, erasure and archival."""
    StoredLog(inputs.spark, args.output).create(
        inputs.read("actions"), inputs.read("users")
    )


def restate(args: Namespace, inputs: Inputs) -> None:
    """Add feed messages to a stored log and restate the daily counters for the affected dates."""
    RestatedCounters(StoredLog(inputs.spark, args.output)).add(inputs.read("feed"))


def erase(args: Namespace, inputs: Inputs) -> None:
    """Erase closed accounts from a stored log and list the superseded folders, which must be deleted manually."""
    _print_folders(
        erase_closed_accounts(
            StoredLog(inputs.spark, args.output), inputs.read("changes")
        )
    )


def retire(args: Namespace, inputs: Inputs) -> None:
    """Archive a stored log's sessions that ended before the cutoff and list the superseded folders."""
    _print_folders(retire_sessions(StoredLog(inputs.spark, args.output), args.cutoff))


def superseded(args: Namespace, inputs: Inputs) -> None:
    """List superseded output folders that are safe to delete while the job and its readers are idle."""
    _print_folders(UpsertStore(inputs.spark, args.output).superseded())
    _print_folders(ActionTable(inputs.spark, args.output).superseded())
    _print_folders(superseded_exports(inputs.spark, args.output))


def export(args: Namespace, inputs: Inputs) -> None:
    """Export the actions of sessions that match a task's filters."""
    export_task_actions(
        inputs.read("actions"), inputs.read("users"), inputs.task(), args.output
    )


def stream(args: Namespace, inputs: Inputs) -> None:
    """Run a streaming job that reads new Parquet files from a folder."""
    option = "feed" if args.job == "feed" else "actions"
    source_df = stream_files(
        inputs.spark, inputs.location(option), dataset.SCHEMAS[INPUT_OPTIONS[option]]
    )
    STREAM_JOBS[args.job](inputs, args.output).start(
        source_df, args.every
    ).awaitTermination()


def sql(args: Namespace, inputs: Inputs) -> None:
    """Run a SQL statement over user_visit_action and user_info, binding its :name parameters."""
    for option in ("actions", "users"):
        inputs.read(option).createOrReplaceTempView(INPUT_OPTIONS[option])
    _save_or_show(inputs.spark.sql(args.statement, args=dict(args.set)), args, inputs)


def list_queries(args: Namespace, inputs: Inputs) -> None:
    """List the built-in queries."""
    for name, query_fn in discover_queries().items():
        print(f"{name:30} {summary(query_fn)}")


def query(args: Namespace, inputs: Inputs) -> None:
    """Run a built-in query on a dataset folder."""
    query_fn = discover_queries().get(args.name)
    if query_fn is None:
        raise UsageError(f"there is no query {args.name}; see the list command")
    params = {
        name: _convert_parameter(query_fn, name, raw_value)
        for name, raw_value in args.set
    }
    _save_or_show(query_fn(inputs.spark, args.folder, **params), args, inputs)


def demo(args: Namespace, inputs: Inputs) -> None:
    """Show the session statistics, top categories and purchase funnel for a dataset folder."""
    for name in DEMO_QUERIES:
        query_fn = discover_queries()[name]
        print(f"{name}: {summary(query_fn)}")
        query_fn(inputs.spark, args.folder).show(truncate=False)


def summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _print_folders(folders: Sequence[Folder]) -> None:
    for folder in folders:
        print(folder.path)


def _convert_parameter(query_fn: Callable, name: str, raw_value: str) -> object:
    """Convert a command-line value to the query parameter's annotated type."""
    annotation = typing.get_type_hints(query_fn).get(name)
    converter = next(
        (
            _CONVERTERS[tp]
            for tp in (annotation, *typing.get_args(annotation))
            if tp in _CONVERTERS
        ),
        None,
    )
    if converter is None or name == "folder":
        raise UsageError(
            f"{query_fn.__name__} has no parameter {name} that can be set here"
        )
    try:
        return converter(raw_value)
    except ValueError as error:
        raise UsageError(f"{name}: {error}") from error


def _save_or_show(df: DataFrame, args: Namespace, inputs: Inputs) -> None:
    if args.save:
        inputs.table(args.save).append(df)
    else:
        df.show(args.show, truncate=False)
