"""Exploratory statistics on session lengths, bucket ratios and frequent search keywords."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.operators import stats
from visitloom.operators.sessions import aggregate_sessions, join_profiles

# Maximum rank error of a quantile, as a fraction of the group size.
_QUANTILE_RELATIVE_ERROR = 1 / 2000


def estimate_visit_length_quantiles(
    actions: DataFrame, users: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate visit length percentiles per city. A session is counted once per matching user profile row."""
    lengths = (
        aggregate_sessions(actions)
        .filter("start_time IS NOT NULL")
        .select("user_id", "visit_length")
    )
    quantiles = F.percentile_approx(
        "visit_length",
        [percentile / 100 for percentile in percentiles],
        int(1 / _QUANTILE_RELATIVE_ERROR),
    )
    by_city = join_profiles(lengths, users, actions).groupBy("city")
    return by_city.agg(
        F.count("*").alias("sessions"),
        *(
            quantiles[index].alias(f"length_p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def find_frequent_keywords(actions: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the keywords that account for at least `min_share` of all searches.

    Counts are partially aggregated in each task and merged by keyword, which distributes the work and keeps them exact.
    """
    by_keyword = actions.filter("search_keyword != ''").groupBy(
        F.col("search_keyword").alias("keyword")
    )
    counts = by_keyword.agg(F.count("*").alias("searches"))
    with_total = counts.withColumn(
        "total_searches", counts.agg(F.sum("searches")).scalar()
    )
    return with_total.filter(F.col("searches") / F.col("total_searches") >= min_share)


def estimate_session_ratios(
    actions: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate each bucket's unrounded ratio by sampling a `fraction` of the sessions.

    Sampling by a hash of the session ID happens before the shuffle, keeps sessions intact and is deterministic.
    """
    normalized_hash = F.pmod(F.xxhash64(F.lit(seed), "session_id"), 2**32) / 2**32
    bucket_counts = stats.counters(
        stats.count_by_bucket(
            aggregate_sessions(actions.filter(normalized_hash < fraction))
        )
    )
    return stats.build_histogram(bucket_counts).selectExpr(
        "bucket",
        "session_count AS sampled_sessions",
        "try_divide(sessions, session_count) AS ratio",
    )
