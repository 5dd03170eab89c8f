"""Graph algorithms over transitions between consecutively clicked products."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitloom.operators.trails import steps, with_previous_steps
from visitloom.plans.joins import skew_join
from visitloom.plans.lineage import materialize, staging

# The iterations between two checkpoints run as one job and reuse a single shuffle of the edges.
_CHECKPOINT_INTERVAL = 6


def build_click_edges(actions: DataFrame) -> DataFrame:
    """Build edges weighted by how often `target` was clicked immediately after `source` within a session.

    Every clicked product also gets a self-loop of `weight` 0. This keeps isolated products in the graph and lets a
    product receive its own state along with its neighbours'.
    """
    self_loop_and_incoming = "stack(2, click_product_id, 0, nullif(click_product_id_back1, click_product_id), 1)"
    return (
        with_previous_steps(actions, "click_product_id")
        .selectExpr(
            "click_product_id AS target",
            f"{self_loop_and_incoming} AS (source, weight)",
        )
        .filter("source IS NOT NULL")
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, weighted by the sum of the two directed weights."""
    both_directions = edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", "weight"
    )
    return both_directions.groupBy("source", "target").agg(
        F.sum("weight").alias("weight")
    )


def send_messages(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Send each `product_id`'s state along its outgoing edges. In the result, `product_id` is the receiver."""
    senders = state.withColumnRenamed("product_id", "source").hint("shuffle_hash")
    return edges.join(senders, "source").withColumnRenamed("target", "product_id")


def compute_pagerank(
    actions: DataFrame, damping: float = 0.85, tolerance: float = 9e-4
) -> DataFrame:
    """Compute each product's weighted in-degree and weighted PageRank, within the relative `tolerance` of the limit.

    The unnormalised ranks solve `rank = 1 + inflow(rank)`, so dangling nodes need no special handling. If `base`,
    defined as `rank - inflow(rank)`, lies between two positive bounds for all products, then every rank lies between
    the same multiples of its limit. This gives the convergence criterion.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    share = F.zeroifnull(
        F.try_divide(
            damping * F.col("weight"),
            F.sum("weight").over(Window.partitionBy("source")),
        )
    )
    agg_exprs = (
        F.expr("1 + sum(share * rank) AS rank"),
        F.expr("sum(IF(source = product_id, rank, -share * rank)) AS base"),
        F.expr("sum(weight) AS in_weight"),
    )

    with staging(actions.sparkSession) as stage:
        edges = stage(build_click_edges(actions).withColumn("share", share))
        state = edges.filter("source = target").selectExpr(
            "source AS product_id", "1D AS rank"
        )
        while True:
            for _ in range(_CHECKPOINT_INTERVAL):
                state = (
                    send_messages(state, edges).groupBy("product_id").agg(*agg_exprs)
                )
            state = stage(state)
            min_base, mean_base, max_base, total_rank = state.agg(
                F.min("base"), F.avg("base"), F.max("base"), F.sum("rank")
            ).first()
            if total_rank is None or max_base <= min_base * (1 + tolerance):
                score = F.col("rank") / (total_rank or 1.0)
                return materialize(
                    state.select("product_id", "in_weight", score.alias("score"))
                )
            # Rescale to speed up convergence, since most of the remaining error is in the overall scale.
            state = state.select(
                "product_id", (1 + (F.col("rank") - 1) / mean_base).alias("rank")
            )


def compute_click_distances(actions: DataFrame) -> DataFrame:
    """Run a breadth-first search from the product clicked in the most sessions.

    Return each product's hop count and its smallest predecessor id on a shortest path. Both are null for unreachable
    products.
    """
    edges = materialize(build_click_edges(actions).drop("weight"))
    clicks = steps(actions, "click_product_id").withColumnRenamed(
        "click_product_id", "product_id"
    )
    popularity = clicks.groupBy("product_id").agg(
        F.count_distinct("session_id").alias("sessions")
    )
    origin = popularity.orderBy(F.desc("sessions"), "product_id").limit(1)

    with staging(actions.sparkSession) as stage:
        visited = frontier = stage(origin.selectExpr("product_id", "0 AS distance"))
        for level in count(1):
            outgoing_edges = edges.join(
                frontier.selectExpr("product_id AS source"), "source", "left_semi"
            )
            neighbours = outgoing_edges.selectExpr(
                "target AS product_id", f"{level} AS distance"
            ).distinct()
            frontier = stage(neighbours.join(visited, "product_id", "left_anti"))
            if frontier.isEmpty():
                break
            visited = (
                visited.union(frontier)
                if level % _CHECKPOINT_INTERVAL
                else stage(visited.union(frontier))
            )
        visited = materialize(visited)

    # Among a visited product and its in-neighbours, the one nearest the origin is its shortest-path predecessor.
    shortest_paths = (
        send_messages(visited, edges)
        .groupBy("product_id")
        .agg(
            F.expr("min(distance) FILTER (WHERE source = product_id) AS distance"),
            F.expr(
                "nullif(min_by(source, (distance, source)), product_id) AS via_product_id"
            ),
        )
    )
    return (
        edges.filter("source = target")
        .selectExpr("source AS product_id")
        .join(shortest_paths, "product_id", "left")
    )


def detect_communities(actions: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each product's community and its size, using synchronous label propagation.

    Each neighbour votes for its label with its edge weight, and a product votes for its own label with its maximum
    edge weight. Ties go to the smallest label.
    """
    max_weight = F.max("weight").over(Window.partitionBy("source"))
    vote_weight = F.when(F.col("source") == F.col("target"), max_weight).otherwise(
        F.col("weight")
    )
    edges = materialize(
        to_undirected(build_click_edges(actions)).withColumn("weight", vote_weight)
    )

    labels = edges.filter("source = target").selectExpr(
        "source AS product_id", "source AS community_id"
    )
    for iteration in range(1, iterations + 1):
        votes = (
            send_messages(labels, edges)
            .groupBy("product_id", "community_id")
            .agg(F.sum("weight").alias("votes"))
        )
        labels = votes.groupBy("product_id").agg(
            F.expr("min_by(community_id, (-votes, community_id)) AS community_id")
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            labels = materialize(labels)

    sizes = labels.groupBy("community_id").agg(F.count("*").alias("community_size"))
    return skew_join(labels, sizes, "community_id").select(
        "product_id", "community_id", "community_size"
    )
