"""Groups of accounts that are connected through shared sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.plans.components import find_connected_components
from visitloom.plans.joins import skew_join
from visitloom.plans.lineage import materialize


def find_linked_accounts(actions: DataFrame) -> DataFrame:
    """Return each user's group id (the group's minimum user id) and size. An unlinked user is a group of one."""
    session_users = actions.filter("user_id IS NOT NULL").select(
        "session_id", "user_id"
    )
    shared_sessions = materialize(
        session_users.filter("session_id != ''")
        .groupBy("session_id")
        .agg(F.min("user_id").alias("low"), F.max("user_id").alias("greatest"))
        .filter("low < greatest")
        .drop("greatest")
    )
    # Link users only to their session's minimum user id, which connects them without generating all pairs.
    edges = skew_join(session_users, shared_sessions, "session_id").selectExpr(
        "user_id AS high", "low"
    )
    components = find_connected_components(edges)

    users = (
        session_users.select("user_id")
        .distinct()
        .join(components.toDF("user_id", "root"), "user_id", "left")
    )
    user_groups = users.select(
        "user_id", F.coalesce("root", "user_id").alias("group_id")
    )
    non_roots = components.select(F.col("low").alias("group_id"))
    with_counts = skew_join(
        user_groups,
        non_roots.groupBy("group_id").count(),
        "group_id",
        "left",
        traffic=non_roots,
    )
    return with_counts.selectExpr(
        "user_id", "group_id", "1 + coalesce(count, 0) AS group_size"
    )
