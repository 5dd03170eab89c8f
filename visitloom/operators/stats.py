"""Session counts, ratios and histograms by bucket."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from visitloom.functions.buckets import SCALES, BucketScale, rounded_share
from visitloom.operators.sessions import count_profiles
from visitloom.schemas import build_schema

BUCKET_COLUMNS = tuple(scale.column for scale in SCALES)

# Maps each of the sixteen counter columns to its label.
COUNTER_LABELS = {"session_count": "session_count"} | {
    f"{scale.measure}_{label}": label for scale in SCALES for label in scale.labels
}
BUCKET_COUNTERS = tuple(COUNTER_LABELS)[1:]

RATIOS_SCHEMA = build_schema(
    session_count=LongType(),
    **{f"{counter}_ratio": DoubleType() for counter in BUCKET_COUNTERS},
)


def count_by_bucket(sessions_df: DataFrame, *keys: str) -> DataFrame:
    """Count `sessions` by `keys`, visit length bucket and step length bucket."""
    return sessions_df.groupBy(*keys, *(scale.bucket() for scale in SCALES)).agg(
        F.count("*").alias("sessions")
    )


def count_session_profiles_by_bucket(
    sessions_df: DataFrame, users_df: DataFrame, *keys: str
) -> DataFrame:
    """Count sessions by bucket, weighting each by its user's row count in `users_df`.

    Both sides are pre-aggregated, so even the most active user contributes only one row per bucket pair to the join.
    """
    joined_df = count_by_bucket(sessions_df, *keys, "user_id").join(
        count_profiles(users_df), "user_id"
    )
    return joined_df.select(
        *keys,
        *BUCKET_COLUMNS,
        (F.col("sessions") * F.col("profile_rows")).alias("sessions"),
    )


def counters(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Compute `session_count` and one counter per bucket, grouped by `keys`. Without keys, return exactly one row."""
    bucket_aggs = (
        F.expr(
            f"coalesce(sum(IF({scale.column} = {index}, sessions, 0)), 0) AS {scale.measure}_{label}"
        )
        for scale in SCALES
        for index, label in enumerate(scale.labels)
    )
    return counts_df.groupBy(*keys).agg(
        F.expr("coalesce(sum(sessions), 0) AS session_count"), *bucket_aggs
    )


def compute_ratios(counters_df: DataFrame) -> DataFrame:
    """Replace each bucket counter with its ratio to `session_count`, rounded to two decimals (null if no sessions)."""
    ratios = (
        rounded_share(counter, "session_count").alias(f"{counter}_ratio")
        for counter in BUCKET_COUNTERS
    )
    return counters_df.select(*_get_non_bucket_columns(counters_df), *ratios)


def build_histogram(
    counters_df: DataFrame, scales: Sequence[BucketScale] = SCALES
) -> DataFrame:
    """Unpivot bucket counters into rows of `measure`, `bucket` and `sessions`, followed by the remaining columns."""
    bucket_structs = ", ".join(
        f"struct('{scale.measure}' AS measure, '{label}' AS bucket, {scale.measure}_{label} AS sessions)"
        for scale in scales
        for label in scale.labels
    )
    return counters_df.selectExpr(
        f"inline(array({bucket_structs}))", *_get_non_bucket_columns(counters_df)
    )


def _get_non_bucket_columns(counters_df: DataFrame) -> list[str]:
    return [name for name in counters_df.columns if name not in BUCKET_COUNTERS]
