"""Reports that compare tasks in the queue."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.operators.filters import FILTER_NAMES
from visitloom.operators.queue import (
    TaskBatch,
    get_candidate_sessions,
    map_batches,
    passes_column,
    get_selected_sessions,
    iter_task_batches,
)
from visitloom.plans.lineage import materialize


def compute_filter_attrition(
    actions: DataFrame, users: DataFrame, batch: TaskBatch
) -> DataFrame:
    """Count the session-profile pairs that pass each filter of each task, individually and cumulatively."""
    filter_masks = [passes_column(name) for name in FILTER_NAMES]
    cumulative_masks = list(
        accumulate(filter_masks, lambda acc, mask: f"{acc} & {mask}")
    )
    mask_counts = (
        get_candidate_sessions(actions, users, batch)
        .groupBy("tasks", *filter_masks)
        .agg(F.sum("profile_rows").alias("pairs"))
    )

    filter_stages = (
        F.struct(
            F.lit(index + 1).alias("position"),
            F.lit(name).alias("filter_name"),
            batch.mask(
                lambda task, name=name: str(task.filters.is_present(name))
            ).alias("present"),
            F.col(filter_masks[index]).alias("alone"),
            F.expr(cumulative_masks[index]).alias("so_far"),
        )
        for index, name in enumerate(FILTER_NAMES)
    )
    return (
        batch.for_every_task(mask_counts)
        .select("task_id", "bit", "pairs", F.inline(F.array(*filter_stages)))
        .groupBy(
            "task_id",
            "position",
            "filter_name",
            F.expr("getbit(present, bit) = 1").alias("active"),
        )
        .agg(
            F.expr("coalesce(sum(pairs), 0) AS candidates"),
            F.expr("coalesce(sum(pairs * getbit(alone, bit)), 0) AS passed_alone"),
            F.expr("coalesce(sum(pairs * getbit(so_far, bit)), 0) AS passed_so_far"),
        )
    )


def compute_audience_overlap(
    actions: DataFrame, users: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Compute the audience overlap (Jaccard similarity) of each pair of valid tasks that share at least one user.

    Users are counted by their set of matching tasks, so task pairs are generated once per distinct set, not per user.
    """

    def get_memberships(batch: TaskBatch) -> DataFrame:
        user_task_masks = (
            get_selected_sessions(actions, users, batch)
            .groupBy("user_id")
            .agg(F.bit_or("tasks").alias("tasks"))
        )
        return batch.per_task(user_task_masks).select("user_id", "task_id")

    task_sets = materialize(
        map_batches(iter_task_batches(tasks), get_memberships)
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("task_id")).alias("task_ids"))
        .groupBy("task_ids")
        .agg(F.count("*").alias("users"))
    )
    exploded_tasks = task_sets.withColumn("task_a", F.explode("task_ids"))
    audience_sizes = exploded_tasks.groupBy("task_a").agg(
        F.sum("users").alias("users_a")
    )
    overlaps = (
        exploded_tasks.withColumn("task_b", F.explode("task_ids"))
        .filter("task_a < task_b")
        .groupBy("task_a", "task_b")
        .agg(F.sum("users").alias("shared_users"))
    )
    jaccard = F.expr("shared_users / (users_a + users_b - shared_users)").alias(
        "jaccard"
    )
    overlaps_with_sizes = overlaps.join(audience_sizes, "task_a").join(
        audience_sizes.toDF("task_b", "users_b"), "task_b"
    )
    return overlaps_with_sizes.select(
        "task_a", "task_b", "users_a", "users_b", "shared_users", jaccard
    )
