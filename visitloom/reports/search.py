"""Reports on search keywords."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitloom.functions.text import null_if_empty
from visitloom.functions.times import MINUTE
from visitloom.operators.actions import (
    filter_valid_dates,
    get_session_actions,
    filter_valid_times,
)
from visitloom.operators.trails import with_previous_steps
from visitloom.plans.ordering import with_following_min
from visitloom.plans.ranking import top_k_per_group


def compute_keyword_click_through(actions: DataFrame) -> DataFrame:
    """Compute the click-through rate of each trimmed, lowercased keyword.

    A search counts as clicked if a product click follows it no later than the session's next search.
    """
    searches_and_clicks = actions.filter(
        "trim(search_keyword) != '' OR click_product_id IS NOT NULL"
    )
    # Encode clicks as even numbers and searches as odd, so a click sorts before a search in the same second.
    events = filter_valid_times(get_session_actions(searches_and_clicks)).select(
        "session_id",
        "second",
        null_if_empty(F.lower(F.trim("search_keyword"))).alias("keyword"),
        F.expr("2 * second + int(click_product_id IS NULL)").alias("next_event"),
    )
    keyword_stats = (
        with_following_min(
            events, ["session_id"], "second", "next_event", actions, strict=True
        )
        .filter("keyword IS NOT NULL")
        .groupBy("keyword")
        .agg(
            F.sum("copies").alias("searches"),
            F.expr("sum(IF(next_event % 2 = 0, copies, 0))").alias("clicked_searches"),
            F.count_distinct("session_id").alias("sessions"),
        )
    )
    return keyword_stats.withColumn(
        "click_rate", F.col("clicked_searches") / F.col("searches")
    )


def find_keyword_reformulations(
    actions: DataFrame, max_gap_seconds: int = 5 * MINUTE, min_sessions: int = 2
) -> DataFrame:
    """Find pairs of different keywords searched consecutively in a session, at most `max_gap_seconds` apart.

    `narrows` is true if the second keyword contains the first.
    """
    return (
        with_previous_steps(actions, "search_keyword")
        .withColumnsRenamed(
            {"search_keyword_back1": "from_keyword", "search_keyword": "to_keyword"}
        )
        .filter(
            f"from_keyword != to_keyword AND second - second_back1 <= {max_gap_seconds:d}"
        )
        .groupBy("from_keyword", "to_keyword")
        .agg(
            F.count_distinct("session_id").alias("sessions"),
            F.count("*").alias("occurrences"),
        )
        .filter(F.col("sessions") >= min_sessions)
        .withColumn("narrows", F.contains("to_keyword", "from_keyword"))
    )


def find_trending_keywords(
    actions: DataFrame, prior_days: int = 7, k: int = 10
) -> DataFrame:
    """Return each day's top `k` keywords by increase in session count over their trailing `prior_days` average."""
    daily_counts = (
        filter_valid_dates(get_session_actions(actions.filter("search_keyword != ''")))
        .groupBy("date", F.col("search_keyword").alias("keyword"))
        .agg(F.count_distinct("session_id").alias("sessions"))
    )
    lookback_window = (
        Window.partitionBy("keyword")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-prior_days, -1)
    )
    trending = (
        daily_counts.withColumn(
            "prior_sessions",
            F.coalesce(F.sum("sessions").over(lookback_window), F.lit(0)),
        )
        .withColumn("surplus", prior_days * F.col("sessions") - F.col("prior_sessions"))
        .filter("surplus > 0")
    )
    top_keywords = top_k_per_group(
        trending, ["date"], [F.desc("surplus"), "keyword"], k
    )
    return top_keywords.select(
        "date", "rank", "keyword", "sessions", "prior_sessions", "surplus"
    )
