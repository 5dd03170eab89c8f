"""Connected components for graphs of any size.

Uses the alternating algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge
count never increases, and the number of iterations grows only logarithmically with the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.plans.joins import skew_join
from visitloom.plans.lineage import reduce_partitions, materialize, staging


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges from `high` to `low` ids, map each node to its component's minimum id, omitting self-loops."""
    with staging(edges_df.sparkSession) as stage:
        edges_df = stage(_deduplicate_edges(edges_df))
        while not _is_star_forest(edges_df):
            edges_df = stage(_deduplicate_edges(_large_star(edges_df)))
            edges_df = stage(_deduplicate_edges(_small_star(edges_df)))
        return materialize(edges_df)


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum id in its neighbourhood."""
    min_ids_df = edges_df.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return skew_join(edges_df, min_ids_df, "low", "left").selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum id among them."""
    min_ids_df = edges_df.groupBy("high").agg(F.min("low").alias("smallest"))
    return skew_join(edges_df, min_ids_df, "high").selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller id has no other edges."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (id, is_high)"
    )
    return (
        endpoints_df.groupBy("id")
        .agg(F.expr("bool_or(is_high) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return reduce_partitions(
        edges_df.filter("high != low").select("high", "low").distinct()
    )
