"""Salted equi-joins for skewed keys, and size-checked broadcast hints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.plans.hot_keys import hot_keys, null_safe_isin, get_num_salt_buckets


def skew_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    traffic: DataFrame | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join on `key` and any `also_on` columns, salting hot values of `key` to spread them across tasks.

    Uses a regular join if either side is within Spark's broadcast threshold. Otherwise, fact rows with a hot key are
    distributed across salt buckets, and only the lookup rows for those keys are replicated to every bucket.

    Hot keys are detected from `traffic`, which defaults to `fact_df`. If `fact_df` is expensive to compute, pass its
    source table instead: only the `key` column is read.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"copied lookup rows would show in a {how} join")
    join_keys = [key, *also_on]
    traffic = fact_df if traffic is None else traffic
    hot_values = (
        []
        if _is_broadcastable(lookup_df) or _is_broadcastable(traffic)
        else hot_keys(traffic, key)
    )
    if not hot_values:
        return fact_df.join(lookup_df, join_keys, how)

    is_hot = null_safe_isin(key, hot_values)
    num_buckets = get_num_salt_buckets(fact_df.sparkSession)
    # Derive the salt from the source partition id, which reads no columns and is stable across task retries.
    fact_salt = F.when(is_hot, F.pmod(F.spark_partition_id(), num_buckets)).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_buckets - 1).otherwise(0))
    )
    salt_column = get_unique_column_name("_lane", fact_df, lookup_df)
    return (
        fact_df.withColumn(salt_column, fact_salt)
        .join(
            lookup_df.withColumn(salt_column, lookup_salts),
            [*join_keys, salt_column],
            how,
        )
        .drop(salt_column)
    )


def broadcast_if_small(
    materialized_df: DataFrame, max_rows: int = 1_000_000
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it has at most `max_rows` rows.

    The DataFrame should have only a few fixed-width columns. Broadcasting avoids shuffling the other side of the
    join. Above the limit, the join shuffles as usual.
    """
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


def get_unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def _is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's own size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )
