"""Batch evaluation of analysis tasks in a single pass over the log.

Each task in a batch is assigned one bit of a 64-bit mask. The `tasks` column holds the bitmask of the tasks a row
applies to, so shuffles are the same size as for one task. Masks are expanded to task ids only after the last aggregation.
"""

import datetime as dt
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitloom.operators import stats
from visitloom.operators.actions import filter_by_date_range, cast_validated_dates
from visitloom.operators.filters import ACTIVITY_FILTERS, FILTER_NAMES, PROFILE_FILTERS
from visitloom.operators.sessions import (
    merge_partial_sessions,
    count_profiles,
    aggregate_sessions,
)
from visitloom.operators.tasks import Task, parse_tasks
from visitloom.plans.joins import skew_join

MAX_BATCH_SIZE = 63

# Above this many conditions, the generated method is too large for the JVM to compile. It is then several times
# faster to evaluate them one by one inside a higher-order function.
_MAX_COMPILED_CONDITIONS = 24


@dataclass(frozen=True)
class TaskBatch:
    """A batch of up to 63 tasks. The task at index n is assigned bit n."""

    tasks: tuple[Task, ...]

    def __post_init__(self):
        if len(self.tasks) > MAX_BATCH_SIZE:
            raise ValueError(f"a batch holds at most {MAX_BATCH_SIZE} tasks")

    def mask(self, get_condition: Callable[[Task], str | None]) -> Column:
        """Build the bitmask of tasks whose condition is true or absent. Identical conditions are evaluated once."""
        masks_by_condition = self._bits_by(lambda task: get_condition(task) or "true")
        terms = [
            f"IF({condition}, {mask}L, 0L)"
            for condition, mask in masks_by_condition.items()
        ]
        if len(terms) > _MAX_COMPILED_CONDITIONS:
            return F.expr(
                f"aggregate(array({', '.join(terms)}), 0L, (mask, bits) -> mask | bits)"
            )
        return F.expr(" | ".join(terms) or "0L")

    def covering_date(self) -> Column:
        """Build the bitmask of tasks whose date range contains the row's typed `date`."""
        return self.mask(
            lambda task: f"date BETWEEN DATE '{task.start_date}' AND DATE '{task.end_date}'"
        )

    def within_reach(self, actions_df: DataFrame) -> DataFrame:
        """Filter actions to the batch's overall date range (earliest start to latest end) and cast `date`."""
        min_date = min((task.start_date for task in self.tasks), default=dt.date.max)
        max_date = max((task.end_date for task in self.tasks), default=dt.date.min)
        return cast_validated_dates(
            filter_by_date_range(actions_df, min_date, max_date)
        )

    def split_by_range(self, df: DataFrame, is_partial: Column) -> DataFrame:
        """Explode partial session rows by distinct date range, so rows with the same mask form the same session.

        A session has partial rows when its dates are not all covered by the same tasks. Any other session is
        identical for all of its tasks and is left unchanged.
        """
        range_masks = self._bits_by(
            lambda task: (task.start_date, task.end_date)
        ).values()
        split_masks = F.expr(
            f"array({', '.join(f'tasks & {mask}L' for mask in range_masks)})"
        )
        masks = F.when(is_partial, split_masks).otherwise(F.array("tasks"))
        return df.withColumn("tasks", F.explode(masks)).filter("tasks != 0")

    def per_task(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per task in its bitmask, adding the task's `bit` and `task_id`."""
        task_ids = F.expr(
            f"CAST(array({', '.join(f'{task.task_id}L' for task in self.tasks)}) AS ARRAY<BIGINT>)"
        )
        exploded_df = df.select("*", F.posexplode(task_ids).alias("bit", "task_id"))
        return exploded_df.filter("getbit(tasks, bit) = 1").drop("tasks")

    def for_every_task(self, df: DataFrame) -> DataFrame:
        """Apply `per_task` with a null placeholder row for each task, so aggregations include every task."""
        placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
            self.mask(lambda task: None).alias("tasks")
        )
        return self.per_task(df.unionByName(placeholder_df, allowMissingColumns=True))

    def _bits_by(self, key_func: Callable[[Task], object]) -> dict[object, int]:
        masks = defaultdict(int)
        for index, task in enumerate(self.tasks):
            masks[key_func(task)] |= 1 << index
        return masks


def iter_task_batches(
    tasks_df: DataFrame, batch_size: int = MAX_BATCH_SIZE
) -> Iterator[TaskBatch]:
    """Yield valid tasks in id order, fetching one batch at a time. Yield one empty batch if there are none."""
    remaining_df = parsed_df = parse_tasks(tasks_df)
    while True:
        rows = remaining_df.orderBy(F.col("problem").isNotNull(), "task_id").take(
            batch_size + 1
        )
        valid_tasks = [Task.from_row(row) for row in rows if not row.problem]
        yield TaskBatch(tuple(valid_tasks[:batch_size]))
        if len(valid_tasks) <= batch_size:
            return
        remaining_df = parsed_df.filter(
            F.col("task_id") >= valid_tasks[batch_size].task_id
        )


def map_batches(
    batches: Iterable[TaskBatch], process_batch: Callable[[TaskBatch], DataFrame]
) -> DataFrame:
    """Apply `process_batch` to each batch and union the results."""
    return reduce(DataFrame.unionByName, map(process_batch, batches))


def passes_column(filter_name: str) -> str:
    """Return the `get_candidate_sessions` column name for the bitmask of tasks for which a row passes this filter."""
    return f"passes_{filter_name}"


def get_candidate_sessions(
    actions_df: DataFrame, users_df: DataFrame, batch: TaskBatch
) -> DataFrame:
    """Build the sessions for the batch's tasks and join them to user profiles, without applying any filters.

    Each row represents `profile_rows` session-profile pairs. It has a `tasks` bitmask of the tasks the session
    belongs to, plus one bitmask per filter.
    """
    actions_df = batch.within_reach(actions_df)
    activity_masks = {
        passes_column(name): batch.mask(
            lambda task, name=name: task.filters.on_action()[name]
        )
        for name in ACTIVITY_FILTERS
    }
    profile_masks = (
        batch.mask(lambda task, name=name: task.filters.on_profile()[name]).alias(
            passes_column(name)
        )
        for name in PROFILE_FILTERS
    )

    tagged_df = actions_df.withColumn("tasks", batch.covering_date())
    partial_df = aggregate_sessions(
        tagged_df,
        *(F.bit_or(mask).alias(column) for column, mask in activity_masks.items()),
        per=["tasks"],
    )
    partial_df = partial_df.withColumn(
        "is_cut", F.count("*").over(Window.partitionBy("session_id")) > 1
    )
    partial_df = batch.split_by_range(partial_df, F.col("is_cut"))
    sessions_df = merge_partial_sessions(
        partial_df,
        *(F.bit_or(column).alias(column) for column in activity_masks),
        per=["tasks"],
    )
    sessions_df = sessions_df.select(
        "user_id", "visit_length", "step_length", "tasks", *activity_masks
    )
    return skew_join(
        sessions_df,
        count_profiles(users_df, *profile_masks),
        "user_id",
        traffic=actions_df,
    )


def get_selected_sessions(
    actions_df: DataFrame, users_df: DataFrame, batch: TaskBatch
) -> DataFrame:
    """Return the candidate sessions selected by at least one task, with the `tasks` bitmask limited to those tasks."""
    selected_mask = F.expr(" & ".join(["tasks", *map(passes_column, FILTER_NAMES)]))
    return (
        get_candidate_sessions(actions_df, users_df, batch)
        .withColumn("tasks", selected_mask)
        .filter("tasks != 0")
    )


def compute_batch_statistics(
    actions_df: DataFrame, users_df: DataFrame, batch: TaskBatch
) -> DataFrame:
    """Return one row per task in the batch, equivalent to running `compute_task_statistics` on each."""
    counts_df = stats.count_by_bucket(
        get_selected_sessions(actions_df, users_df, batch), "tasks", "profile_rows"
    )
    counts_df = counts_df.withColumn(
        "sessions", F.col("sessions") * F.col("profile_rows")
    )
    return stats.compute_ratios(
        stats.counters(batch.for_every_task(counts_df), "task_id")
    )
