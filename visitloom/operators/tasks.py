"""Parsing and validation of analysis tasks, which analysts submit as JSON requests.

A request is an object whose values are arrays. Only the first element of each array is used, and lists are
comma-separated within that element::

    {"startDate": ["2024-03-01"], "endDate": ["2024-03-07"], "cities": ["Oslo,Bergen"]}
"""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from visitloom.functions.strict_json import parse_object
from visitloom.functions.text import null_if_empty, parse_integer, tokens
from visitloom.functions.times import parse_date
from visitloom.operators.filters import Filters
from visitloom.schemas import build_schema

# Mappings from output column names to JSON request keys.
DATE_KEYS = {"start_date": "startDate", "end_date": "endDate"}
AGE_KEYS = {"start_age": "startAge", "end_age": "endAge"}
LIST_KEYS = {
    "professionals": "professionals",
    "cities": "cities",
    "sex": "sex",
    "keywords": "keywords",
    "category_ids": "categoryIds",
    "target_page_flow": "targetPageFlow",
}
REQUEST_KEYS = DATE_KEYS | AGE_KEYS | LIST_KEYS


class TaskError(ValueError):
    """Raised when the requested task is missing, unknown or invalid."""


@dataclass(frozen=True)
class Task:
    """A validated request with an inclusive date range, filters and an optional page flow."""

    task_id: int
    start_date: dt.date
    end_date: dt.date
    filters: Filters = Filters()
    page_flow: Sequence[str] = ()

    @classmethod
    def from_row(cls, row: Row) -> "Task":
        """Create a task from a row returned by `parse_tasks`."""
        if row.problem:
            raise TaskError(f"task {row.task_id} is not valid: {row.problem}")
        list_params = {column: tuple(row[column] or ()) for column in LIST_KEYS}
        page_flow = list_params.pop("target_page_flow")
        return cls(
            row.task_id,
            row.start_date,
            row.end_date,
            Filters(row.start_age, row.end_age, **list_params),
            page_flow,
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Prepend a `task_id` column containing this task's id."""
        return df.select(F.lit(self.task_id).cast("bigint").alias("task_id"), "*")


def parse_tasks(tasks_df: DataFrame) -> DataFrame:
    """Parse each task into its id, validation error (`problem`) and typed parameters.

    A parameter is null if it is absent or the task is invalid.
    """
    schema = build_schema(
        **dict.fromkeys(REQUEST_KEYS.values(), ArrayType(StringType()))
    )
    requests_df = tasks_df.select(
        "task_id",
        parse_object(F.col("task_param"), schema, single_quotes=True).alias("request"),
    )
    raw_params_df = requests_df.withColumns(
        {
            column: null_if_empty(F.get(f"request.{key}", 0))
            for column, key in REQUEST_KEYS.items()
        }
    )

    typed_columns = (
        {column: parse_date(F.col(column)) for column in DATE_KEYS}
        | {column: parse_integer(F.col(column)) for column in AGE_KEYS}
        | {column: F.nullif(tokens(column), F.array()) for column in LIST_KEYS}
    )
    is_valid = F.col("problem").isNull()
    parameters = (
        F.when(is_valid, value).alias(column) for column, value in typed_columns.items()
    )
    return raw_params_df.withColumn(
        "problem", get_task_or_default(typed_columns)
    ).select("task_id", "problem", *parameters)


def find_task(tasks_df: DataFrame, task_id: int) -> Task:
    """Return the task with the given id, or raise `TaskError` if it is unknown or invalid."""
    row = parse_tasks(tasks_df.filter(F.col("task_id") == task_id)).first()
    if row is None:
        raise TaskError(f"there is no task {task_id}")
    return Task.from_row(row)


def get_task(tasks_df: DataFrame, task_id: int | None) -> Task:
    """Return the task with the given id, or the valid task with the smallest id if `task_id` is None."""
    if task_id is not None:
        return find_task(tasks_df, task_id)
    row = parse_tasks(tasks_df).orderBy(F.col("problem").isNotNull(), "task_id").first()
    if row is None or row.problem:
        raise TaskError("there is no valid task")
    return Task.from_row(row)


def get_task_or_default(typed_columns: dict[str, Column]) -> Column:
    error = F.when(
        F.col("request").isNull(), "task_param is not a JSON object of arrays"
    )
    for column, key in DATE_KEYS.items():
        error = error.when(
            typed_columns[column].isNull(), f"{key} is missing or not a valid date"
        )
    for column, key in AGE_KEYS.items():
        error = error.when(
            F.col(column).isNotNull() & typed_columns[column].isNull(),
            f"{key} is not an integer",
        )
    return error
