"""Test helpers for building small tables and comparing results."""

import json
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitloom.schemas import RAW_ACTIONS_SCHEMA, TASKS_SCHEMA, USERS_SCHEMA
from visitloom.sources.dataset import SCHEMAS, table_path
from visitloom.sql import with_shared_ctes


def make_action(
    session_id: str | None = "s", time: str | None = "2024-03-01 10:00:00", **overrides
) -> dict:
    """Build a raw action for user 1 with its date derived from `time`, then apply `overrides`."""
    return {
        "date": time and time[:10],
        "user_id": 1,
        "session_id": session_id,
        "action_time": time,
    } | overrides


def task(
    task_id: int,
    start: str = "2024-03-01",
    end: str = "2024-03-31",
    **parameters: object,
) -> dict:
    """Build a task row whose JSON request wraps each parameter in an array."""
    request = {
        key: [value]
        for key, value in {"startDate": start, "endDate": end, **parameters}.items()
    }
    return {"task_id": task_id, "task_param": json.dumps(request)}


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from the rows, filling missing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_actions_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, rows, RAW_ACTIONS_SCHEMA)


def make_users_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, rows, USERS_SCHEMA)


def make_tasks_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, rows, TASKS_SCHEMA)


def add_file(dataset_dir: Path | str, table: str, rows: Sequence[Mapping]) -> None:
    """Append one Parquet file to a table in the dataset directory."""
    path = Path(table_path(str(dataset_dir), table))
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, SCHEMAS[table]),
        path / f"part-{len(list(path.iterdir()))}.parquet",
    )


def write_dataset(
    dataset_dir: Path, tables: Mapping[str, Sequence[Mapping]], files: int = 1
) -> str:
    """Write a dataset directory and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        for file_index in range(files):
            add_file(dataset_dir, table, tables.get(table, [])[file_index::files])
    return str(dataset_dir)


def run_sql(dataset_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in the dataset directory."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(table_path(dataset_dir, table))
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(dataset_dir: str, query: str) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its sorted rows."""
    return collect_sorted_rows(run_sql(dataset_dir, with_shared_ctes(query)))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted deterministically with nulls last."""
    if isinstance(result, DataFrame):
        return sort_rows(map(tuple, result.collect()))
    return sort_rows(zip(*(column.to_pylist() for column in result.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-12
) -> None:
    """Assert that both lists have the same rows in the same order, comparing floats with a relative tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            (
                pytest.approx(value, rel=tolerance, abs=0)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def inject_failure(monkeypatch, target_class: type, method: str, at_call: int) -> None:
    """Simulate a job interruption by failing a storage method on call number `at_call` (1-based)."""
    original = getattr(target_class, method)
    call_counter = count(1)

    def fail_on_nth_call(*args):
        if next(call_counter) == at_call:
            raise InterruptedError
        return original(*args)

    monkeypatch.setattr(target_class, method, fail_on_nth_call)


class Scan(NamedTuple):
    description: str
    columns: list[str]
    files: int


@contextmanager
def recorded_scans(spark: SparkSession) -> Iterator[list[Scan]]:
    """Record the Parquet scans run in the block using Spark's SQL metrics. The yielded list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    scans = []
    as_list = getattr(spark._jvm, "scala.jdk.javaapi.CollectionConverters").asJava

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    first_execution_id = get_last_execution_id() + 1
    yield scans
    for execution_id in range(first_execution_id, get_last_execution_id() + 1):
        metric_values = dict(
            re.findall(
                r"(\d+) -> ([^|]*)",
                status_store.executionMetrics(execution_id).mkString("|"),
            )
        )
        for node in as_list(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan parquet"):
                metrics = {
                    metric.name(): metric_values.get(str(metric.accumulatorId()))
                    for metric in as_list(node.metrics())
                }
                if metrics["number of output rows"] is not None:
                    columns = re.findall(r"(\w+)#\d+", node.desc().partition("]")[0])
                    scans.append(
                        Scan(
                            node.desc(),
                            columns,
                            int(metrics["number of files read"] or 0),
                        )
                    )
