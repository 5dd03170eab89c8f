"""Co-occurrence of categories and products clicked in the same session.

A long-running session can cover most of the catalogue, so the few largest (oversized) sessions are excluded from pair
generation. Instead, each item has a bitmask of the oversized sessions that contain it (the `giants` column), and the
number of bits two items share is added to their pair count. The results are exact.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.plans.hot_keys import small_shuffles
from visitloom.plans.joins import skew_join
from visitloom.plans.lineage import materialize
from visitloom.plans.pairs import (
    TILE_SIZE,
    generate_basket_pairs,
    estimate_pairing_rows,
    find_large_baskets,
)
from visitloom.plans.ranking import top_k_per_group
from visitloom.plans.splits import small_splits

_MAX_OVERSIZED_SESSIONS = 8


class _CoClicks(NamedTuple):
    members: DataFrame
    items: DataFrame
    # The (session, item) rows and the large sessions, both excluding oversized sessions.
    ordinary: DataFrame
    wide: DataFrame


def category_affinity(
    actions: DataFrame, min_shared: int = 5, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the category pairs clicked together in at least `min_shared` sessions, with their lift."""
    # With fewer than `min_shared` oversized sessions, every qualifying pair also occurs in a regular session.
    co_clicks = _count_co_clicks(
        actions,
        "click_category_id",
        min_shared,
        min(min_shared - 1, _MAX_OVERSIZED_SESSIONS),
        tile_size,
    )
    total_sessions = co_clicks.members.agg(F.count_distinct("session_id")).scalar()
    lift = (
        F.col("shared_sessions")
        / F.col("sessions_a")
        * total_sessions
        / F.col("sessions_b")
    )
    pairs = _count_co_click_pairs(co_clicks, min_shared).withColumnsRenamed(
        {"item_a": "category_a", "item_b": "category_b"}
    )
    return pairs.select(
        "category_a",
        "category_b",
        "shared_sessions",
        "sessions_a",
        "sessions_b",
        lift.alias("lift"),
    )


def also_clicked(
    actions: DataFrame, k: int = 5, min_shared: int = 2, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each product's top `k` co-clicked products by shared sessions, requiring at least `min_shared`."""
    spark = actions.sparkSession
    rank_order = [F.desc("shared_sessions"), "other"]
    both_directions = "stack(2, item_a, item_b, item_b, item_a) AS (item, other)"
    with small_splits(spark):
        co_clicks = _count_co_clicks(
            actions, "click_product_id", min_shared, _MAX_OVERSIZED_SESSIONS, tile_size
        )
        # Most product pairs are rare, so a task keeps nearly every pair in memory, even when its input is small.
        with small_shuffles(
            spark, estimate_pairing_rows(co_clicks.ordinary, ["session_id"])
        ):
            pair_counts = _count_co_click_pairs(co_clicks, min_shared).selectExpr(
                both_directions, "shared_sessions"
            )
            top_pairs = materialize(
                top_k_per_group(pair_counts, ["item"], rank_order, k).drop("rank")
            )
    candidates = (
        top_pairs.unionByName(
            _rank_oversized_session_pairs(co_clicks.items, k, min_shared)
        )
        .groupBy("item", "other")
        .agg(F.max("shared_sessions").alias("shared_sessions"))
    )
    session_counts = co_clicks.items.select("item", "sessions")
    ranked_pairs = top_k_per_group(candidates, ["item"], rank_order, k).join(
        session_counts, "item"
    )
    return skew_join(
        ranked_pairs, session_counts.toDF("other", "other_sessions"), "other"
    ).selectExpr(
        "item AS product_id",
        "rank",
        "other AS other_product_id",
        "shared_sessions",
        "shared_sessions / sqrt(double(sessions) * other_sessions) AS cosine",
    )


def _count_co_clicks(
    actions: DataFrame, column: str, min_shared: int, max_oversized: int, tile_size: int
) -> _CoClicks:
    """Count sessions per item and separate oversized sessions from those used for pair generation."""
    clicks = actions.filter(f"session_id != '' AND {column} IS NOT NULL")
    session_items = materialize(
        clicks.select("session_id", F.col(column).alias("item")).distinct()
    )
    large_sessions = find_large_baskets(session_items, ["session_id"], tile_size)

    oversized_bit = F.lit(0)
    for position, session in enumerate(
        large_sessions.orderBy(F.desc("size"), "session_id").take(max_oversized)
    ):
        oversized_bit = F.when(
            F.col("session_id") == session.session_id, 1 << position
        ).otherwise(oversized_bit)

    items = session_items.groupBy("item").agg(
        F.count("*").alias("sessions"), F.bit_or(oversized_bit).alias("giants")
    )
    items = materialize(items.filter(F.col("sessions") >= min_shared))
    return _CoClicks(
        session_items,
        items,
        session_items.filter(oversized_bit == 0),
        large_sessions.filter(oversized_bit == 0),
    )


def _count_co_click_pairs(co_clicks: _CoClicks, min_shared: int) -> DataFrame:
    """Count all shared sessions for the pairs that co-occur in at least one non-oversized session."""
    frequent_item_clicks = skew_join(
        co_clicks.ordinary, co_clicks.items.select("item"), "item", "left_semi"
    )
    return (
        generate_basket_pairs(frequent_item_clicks, ["session_id"], co_clicks.wide)
        .groupBy("item_a", "item_b")
        .count()
        .join(co_clicks.items.toDF("item_a", "sessions_a", "giants_a"), "item_a")
        .join(co_clicks.items.toDF("item_b", "sessions_b", "giants_b"), "item_b")
        .withColumn("shared_sessions", F.expr("count + bit_count(giants_a & giants_b)"))
        .filter(F.col("shared_sessions") >= min_shared)
    )


def _rank_oversized_session_pairs(
    items: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Return each item's top co-clicked items, counting only oversized sessions.

    No other item that co-occurs only in oversized sessions can reach its top k. Items with the same bitmask differ only
    by id, so for each possible bitmask it is enough to rank the k + 1 smallest item ids from every bitmask group.
    """
    items = items.filter(F.bit_count("giants") >= min_shared).select("item", "giants")
    representatives = top_k_per_group(items, ["giants"], ["item"], k + 1).selectExpr(
        "item AS other", "giants AS other_giants"
    )
    candidates = (
        representatives.withColumn(
            "giants",
            F.explode(F.sequence(F.lit(1), F.lit(2**_MAX_OVERSIZED_SESSIONS - 1))),
        )
        .withColumn(
            "shared_sessions", F.expr("bigint(bit_count(giants & other_giants))")
        )
        .filter(F.col("shared_sessions") >= min_shared)
    )
    top_items = top_k_per_group(
        candidates, ["giants"], [F.desc("shared_sessions"), "other"], k + 1
    )
    # Safe to broadcast: at most (k + 1) * 2**8 rows, regardless of input size.
    return (
        items.join(F.broadcast(top_items), "giants")
        .filter("item != other")
        .select("item", "other", "shared_sessions")
    )
