"""Action sequences and lag columns within a session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.operators.actions import get_session_actions, filter_valid_times
from visitloom.plans.ordering import Summary, with_lag_columns


def steps(actions_df: DataFrame, column: str, *extra_columns: str) -> DataFrame:
    """Select typed `session_id`, `second`, `column` and `extra_columns` where the first three are non-null."""
    non_null_df = get_session_actions(actions_df).filter(F.col(column).isNotNull())
    return filter_valid_times(non_null_df).select(
        "session_id", "second", column, *extra_columns
    )


def with_previous_steps(
    actions_df: DataFrame,
    column: str,
    depth: int = 1,
    among: DataFrame | None = None,
    agg_func: Summary | None = None,
) -> DataFrame:
    """Add lag columns for the previous `depth` steps in each session, ordered by time and then value.

    The lag columns are `<column>_back<n>` and `second_back<n>`, and are null where no such step exists. Each row
    represents `copies` steps, and `is_last` indicates that one of them is the session's final step.

    `among` is a subset of the log's `steps` to use instead. Any extra columns in it become additional partition keys.
    `agg_func` aggregates each session's steps within their existing partitions; see `with_lag_columns`.
    """
    among = steps(actions_df, column) if among is None else among
    extra_keys = [
        name for name in among.columns if name not in ("session_id", "second", column)
    ]
    partition_keys = ["session_id", *extra_keys]
    return with_lag_columns(
        among,
        partition_keys,
        ["second", column],
        [column, "second"],
        actions_df,
        depth,
        agg_func,
    )
