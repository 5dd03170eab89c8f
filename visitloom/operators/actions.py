"""Parse, clean and filter the action log.

The log is either raw, with dates, times and id lists as strings, or typed, as written by the action loader. Analyses
accept both and start from `parse_actions`.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from visitloom.functions.text import comma_joined, id_list, null_if_empty
from visitloom.functions.times import (
    HOUR,
    floor_to,
    hour_key,
    parse_date,
    parse_time,
    to_seconds,
)
from visitloom.plans.hot_keys import split_hot_keys
from visitloom.schemas import ID_LIST_COLUMNS

_PARSERS = {"date": parse_date, "action_time": parse_time} | dict.fromkeys(
    ID_LIST_COLUMNS, id_list
)

# For ranges up to this many days, matching date strings against an IN list is cheaper than parsing them.
_MAX_LISTED_DAYS = 400


def get_typed_column(actions: DataFrame, name: str) -> Column:
    """Return a date, time or id list column in its typed form, parsing it if it is stored as a string."""
    return (
        _PARSERS[name](F.col(name)) if _is_string_column(actions, name) else F.col(name)
    )


def parse_actions(actions: DataFrame) -> DataFrame:
    """Parse dates and times (null if invalid), convert id lists to arrays and replace empty strings with null."""
    cleaned = {name: null_if_empty(name) for name in ("session_id", "search_keyword")}
    return actions.withColumns(
        cleaned | {name: get_typed_column(actions, name) for name in _PARSERS}
    )


def get_session_actions(actions: DataFrame) -> DataFrame:
    """Return the parsed actions that have a non-empty session id."""
    return parse_actions(actions.filter("session_id != ''"))


def with_epoch_seconds(parsed_actions: DataFrame) -> DataFrame:
    """Add `second`, the action time in whole epoch seconds, or null if the time is invalid."""
    return parsed_actions.withColumn(
        "second", _prevent_inlining(to_seconds(F.col("action_time")))
    )


def filter_valid_times(parsed_actions: DataFrame) -> DataFrame:
    """Keep actions with a valid time and add the `second` column."""
    return with_epoch_seconds(parsed_actions).filter("second IS NOT NULL")


def filter_valid_dates(parsed_actions: DataFrame) -> DataFrame:
    """Keep actions with a valid date."""
    return parsed_actions.withColumn("date", _prevent_inlining(F.col("date"))).filter(
        "date IS NOT NULL"
    )


def has_ids(column: str) -> Column:
    """Check whether an id array is non-empty, which identifies an action as an order or a payment."""
    return F.size(column) > 0


def clean_text(actions: DataFrame, lists_as_arrays: bool = False) -> DataFrame:
    """Replace empty strings in a raw log with null and drop invalid tokens from its id lists.

    The lists remain comma-separated strings (null when no id is left) unless `lists_as_arrays` is set.
    """
    text_cols = {
        name: null_if_empty(name)
        for name in ("date", "session_id", "action_time", "search_keyword")
    }
    list_cols = {
        name: (
            id_list(name)
            if lists_as_arrays
            else null_if_empty(comma_joined(id_list(name)))
        )
        for name in ID_LIST_COLUMNS
    }
    return actions.withColumns(text_cols | list_cols)


def normalize_times(actions: DataFrame) -> DataFrame:
    """Parse each raw action's date and time and add `time_text`, a zero-padded string that sorts chronologically."""
    parsed_actions = actions.select(
        "session_id",
        "user_id",
        "page_id",
        F.col("action_time").alias("raw_time"),
        get_typed_column(actions, "date").alias("date"),
        get_typed_column(actions, "action_time").alias("action_time"),
    )
    return parsed_actions.withColumn("time_text", F.col("action_time").cast("string"))


def filter_by_date_range(actions: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Keep actions with a valid date in the inclusive range, leaving their columns unchanged."""
    # Valid date strings also sort chronologically, so filter on the stored column to allow predicate pushdown.
    in_range = F.expr(
        f"date BETWEEN {_to_date_literal(actions, start)} AND {_to_date_literal(actions, end)}"
    )
    num_days = (end - start).days + 1
    if _is_string_column(actions, "date") and num_days <= _MAX_LISTED_DAYS:
        return filter_by_dates(
            actions.filter(in_range),
            [start + dt.timedelta(days=offset) for offset in range(num_days)],
        )
    return actions.filter(in_range & get_typed_column(actions, "date").isNotNull())


def filter_by_dates(actions: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Keep actions whose date is in `days`, leaving their columns unchanged."""
    return actions.filter(
        f"date IN ({', '.join(_to_date_literal(actions, day) for day in days)})"
        if days
        else "false"
    )


def cast_validated_dates(actions: DataFrame) -> DataFrame:
    """Cast `date` to the date type without revalidating it, for actions already filtered by date."""
    return actions.withColumn("date", F.col("date").try_cast("date"))


def filter_today_and_yesterday(
    actions: DataFrame, as_of: dt.date | None = None
) -> DataFrame:
    """Keep actions dated `as_of` (default: today) or the day before, and prepend a `relative_day` label column."""
    today = as_of or dt.date.today()
    relative_day = F.when(F.col("date") == today.isoformat(), "today").otherwise(
        "yesterday"
    )
    return filter_by_date_range(actions, today - dt.timedelta(days=1), today).select(
        relative_day.alias("relative_day"), "*"
    )


def prefilter_by_time_range(
    actions: DataFrame, start: dt.datetime | None, end: dt.datetime | None
) -> DataFrame:
    """Return a superset of the actions from `start` to `end`, filtering the stored column to allow predicate pushdown.

    A valid time string begins with its zero-padded date and a space, so it sorts between that date and date + "!".
    """

    def build_bound(time: dt.datetime, suffix: str) -> Column:
        is_string = _is_string_column(actions, "action_time")
        return (
            F.lit(f"{time.date()}{suffix}")
            if is_string
            else F.lit(time.isoformat()).cast("timestamp_ntz")
        )

    if start is not None:
        actions = actions.filter(F.col("action_time") >= build_bound(start, ""))
    return (
        actions
        if end is None
        else actions.filter(F.col("action_time") <= build_bound(end, "!"))
    )


def filter_by_time_range(
    actions: DataFrame,
    after: dt.datetime | None = None,
    before: dt.datetime | None = None,
) -> DataFrame:
    """Keep actions with a valid time strictly between optional wall-clock bounds, leaving their columns unchanged."""
    actions = prefilter_by_time_range(actions, after, before)
    time = F.col("_time")
    filtered = actions.withColumn(
        "_time", _prevent_inlining(get_typed_column(actions, "action_time"))
    ).filter(time.isNotNull())
    if after is not None:
        filtered = filtered.filter(
            time > F.lit(after.isoformat()).cast("timestamp_ntz")
        )
    if before is not None:
        filtered = filtered.filter(
            time < F.lit(before.isoformat()).cast("timestamp_ntz")
        )
    return filtered.drop("_time")


def count_by_hour(actions: DataFrame) -> DataFrame:
    """Count actions and distinct sessions per clock hour. Actions without a valid time fall under a null hour."""
    hour = floor_to(F.col("second"), HOUR).alias("hour")
    hourly_counts = (
        with_epoch_seconds(parse_actions(actions))
        .groupBy(hour)
        .agg(
            F.count("*").alias("actions"),
            F.count_distinct("session_id").alias("sessions"),
        )
    )
    return hourly_counts.select(
        hour_key(F.col("hour")).alias("date_hour"), "actions", "sessions"
    )


def without_copies(actions: DataFrame) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as `copies`.

    Duplicates share a session id, so it is used as the shuffle key. This co-locates a session's rows, which improves
    compression in the shuffle and in output tables. Only rows of hot sessions are partitioned by all columns.
    """

    def count_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))

    return split_hot_keys(
        actions, "session_id", actions, count_duplicates, count_duplicates
    )


def get_first_rows(df: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` rows, sorted by all columns from left to right with nulls last."""
    return df.orderBy(*(F.asc_nulls_last(name) for name in df.columns)).limit(limit)


def list_distinct_dates(actions: DataFrame) -> list[dt.date]:
    """Return the distinct valid dates in the log in ascending order."""
    days = (
        actions.select("date")
        .distinct()
        .select(get_typed_column(actions, "date").alias("date"))
    )
    return sorted(day for (day,) in filter_valid_dates(days).collect())


def _is_string_column(actions: DataFrame, name: str) -> bool:
    return isinstance(actions.schema[name].dataType, StringType)


def _to_date_literal(actions: DataFrame, day: dt.date) -> str:
    """Format `day` as a SQL literal matching the type of the `date` column."""
    return f"'{day}'" if _is_string_column(actions, "date") else f"DATE '{day}'"


def _prevent_inlining(column: Column) -> Column:
    """Wrap `column` in a no-op generator so that Spark does not inline its expression into every filter on it."""
    return F.explode(F.array(column))
