"""Verify candidate blocks against the full shingle sets, in bounded-size tiles, without materializing candidate pairs.

Sets within a tile are compared pairwise, and only the edges that span each resulting cluster are kept. Most blocks fit
in one tile. Larger blocks are hash-partitioned into tiles with the pivot replicated to each, which connects
near-duplicates in linear time. Sets not connected to the pivot through any block (`is_stray`) may still match across
tiles. An exact similarity bound prunes whole groups of them, and the rest are compared with every tile of their block,
so connectivity within the block is preserved.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitloom.llm.shingles import cluster_by_jaccard
from visitloom.plans.components import find_connected_components
from visitloom.plans.hot_keys import get_shuffle_partitions
from visitloom.plans.joins import skew_join
from visitloom.plans.lineage import Stage, reduce_partitions

# Tile capacity is measured in sets. Every this many shingles count as one additional set.
_SHINGLES_PER_SET = 2048
_COMPARISON_SCHEMA = "pivot long, key long, high long, low long, is_stray boolean, is_better_pivot boolean"


def find_verified_edges(
    blocks: DataFrame,
    shingle_sets: DataFrame,
    percent: int,
    tile_sets: int,
    stage: Stage,
) -> DataFrame:
    """Return document id edges (`high`, `low`) with the same connected components as the similar pairs within blocks.

    `blocks` has `pivot`, `key` and `n_shingles`; `shingle_sets` has `key`, `doc_id` and `shingles`. Both must be
    materialized.
    """
    edges, multi_tile_members = _compare_within_tiles(
        blocks, shingle_sets, percent, tile_sets, stage
    )
    if not multi_tile_members.filter("is_better_pivot").isEmpty():
        # A pivot outside the block's dominant cluster would leave that whole cluster unmatched, so pick a new pivot from it.
        new_pivots = stage(
            multi_tile_members.filter("is_better_pivot")
            .groupBy("pivot")
            .agg(F.min("key").alias("better"))
        )
        reassigned = skew_join(blocks, new_pivots, "pivot", "left").withColumn(
            "pivot", F.coalesce("better", "pivot")
        )
        edges, multi_tile_members = _compare_within_tiles(
            stage(reassigned.drop("better").distinct()),
            shingle_sets,
            percent,
            tile_sets,
            stage,
        )

    if multi_tile_members.filter("is_stray").isEmpty():
        return edges
    components = find_connected_components(edges)
    candidates = _viable(
        stage(
            _get_unresolved_members(multi_tile_members, components, stage).join(
                shingle_sets, "key"
            )
        ),
        percent,
        stage,
    )
    return components.union(
        _compare_tile_members(
            _stray_tiles(candidates, tile_sets, stage), percent
        ).select("high", "low")
    )


def _compare_within_tiles(
    blocks: DataFrame,
    shingle_sets: DataFrame,
    percent: int,
    tile_sets: int,
    stage: Stage,
) -> tuple[DataFrame, DataFrame]:
    """Return the edges found within tiles and the comparison results for members of multi-tile blocks."""
    tile_counts = blocks.groupBy("pivot").agg(
        _tile_count(F.lit(True), tile_sets).alias("tiles")
    )
    multi_tile_blocks = stage(reduce_partitions(tile_counts.filter("tiles > 1")))
    members = (
        skew_join(blocks, multi_tile_blocks, "pivot", "left")
        .fillna({"tiles": 1})
        .join(shingle_sets, "key")
    )
    tile_ids = F.expr(
        "explode(IF(key = pivot, sequence(0L, tiles - 1), array(pmod(key, tiles))))"
    )
    results = stage(
        _compare_tile_members(members.withColumn("tile", tile_ids), percent)
    )
    return results.select("high", "low"), skew_join(
        results.drop("low"), multi_tile_blocks, "pivot", "left_semi"
    )


def _tile_count(condition: Column, tile_sets: int) -> Column:
    weight = F.when(condition, F.col("n_shingles") + _SHINGLES_PER_SET).otherwise(0)
    return F.ceil(F.sum(weight) / (tile_sets * _SHINGLES_PER_SET))


def _get_unresolved_members(
    members: DataFrame, components: DataFrame, stage: Stage
) -> DataFrame:
    """Return members of blocks that still span multiple components. `is_stray` flags those outside the pivot's."""
    assigned = members.join(components, "high", "left").selectExpr(
        "pivot", "key", "coalesce(low, high) AS component"
    )
    pivot_component = F.expr("min(component) FILTER (WHERE key = pivot) AS home")
    blocks = assigned.groupBy("pivot").agg(
        pivot_component, F.expr("min(component) < max(component) AS is_split")
    )
    unresolved = skew_join(
        assigned.distinct(),
        stage(reduce_partitions(blocks.filter("is_split"))),
        "pivot",
        traffic=members,
    )
    return unresolved.selectExpr(
        "pivot", "key", "component", "component != home AS is_stray"
    )


def _viable(members: DataFrame, percent: int, stage: Stage) -> DataFrame:
    """Keep the members that could meet the similarity threshold with a member of another component in their block.

    A shingle unique to one component of the block adds to cross-component unions but never to their intersections.
    """
    member_keys = ["pivot", "key", "doc_id"]
    exploded = members.select(
        *member_keys, "component", F.explode("shingles").alias("shingle")
    )
    shingle_flags = exploded.groupBy("pivot", "shingle").agg(
        F.expr("min(component) < max(component) AS is_shared")
    )
    shared_shingles = stage(
        reduce_partitions(shingle_flags.filter("is_shared").drop("is_shared"))
    )
    shared_counts = (
        skew_join(exploded, shared_shingles, "shingle", "left_semi", also_on=["pivot"])
        .groupBy(*member_keys)
        .count()
    )
    with_counts = members.join(shared_counts, member_keys, "left").withColumn(
        "n_shingles", F.size("shingles").cast("long")
    )
    member_stats = stage(
        with_counts.withColumn("private", F.expr("n_shingles - zeroifnull(count)"))
    )
    min_unshared = stage(
        reduce_partitions(
            member_stats.groupBy("pivot").agg(F.min("private").alias("fewest"))
        )
    )
    max_intersection = F.expr("n_shingles - private")
    min_union = F.expr("n_shingles + fewest")
    return skew_join(member_stats, min_unshared, "pivot").filter(
        100 * max_intersection >= percent * min_union
    )


def _stray_tiles(members: DataFrame, tile_sets: int, stage: Stage) -> DataFrame:
    """Replicate members to pair every tile of a block's `is_stray` members with every tile of the full block."""
    tile_counts = _tile_count(F.lit(True), tile_sets).alias("tiles"), _tile_count(
        F.col("is_stray"), tile_sets
    ).alias("stray_tiles")
    grid_sizes = stage(
        reduce_partitions(
            members.groupBy("pivot").agg(*tile_counts).filter("stray_tiles > 0")
        )
    )
    column_tiles = "transform(sequence(0L, stray_tiles - 1), row -> row * tiles + pmod(key, tiles))"
    row_tiles = "transform(sequence(0L, tiles - 1), col -> pmod(key, stray_tiles) * tiles + col)"
    tile_ids = F.expr(
        f"explode(IF(is_stray, array_union({column_tiles}, {row_tiles}), {column_tiles}))"
    )
    return skew_join(members, grid_sizes, "pivot").withColumn("tile", tile_ids)


def _compare_tile_members(members: DataFrame, percent: int) -> DataFrame:
    """Cluster each tile by Jaccard similarity, returning each member's id as `high` and its cluster's minimum as `low`.

    `is_stray` flags members outside the pivot's cluster. `is_better_pivot` flags those whose cluster is larger than the
    pivot's by more than a quarter of the tile.
    """

    def cluster_tile(tile: pa.Table) -> pa.Table:
        shingles = tile["shingles"].combine_chunks()
        doc_ids = tile["doc_id"].to_numpy()
        offsets = shingles.offsets.to_numpy().astype(np.int64)
        cluster_ids = cluster_by_jaccard(
            shingles.flatten().to_numpy(), offsets - offsets[0], percent
        )
        min_doc_ids = doc_ids.copy()
        np.minimum.at(min_doc_ids, cluster_ids, doc_ids)
        is_unmatched = ~np.isin(
            cluster_ids, cluster_ids[tile["key"].to_numpy() == tile["pivot"].to_numpy()]
        )
        is_better_pivot = (
            np.bincount(cluster_ids)[cluster_ids] - np.count_nonzero(~is_unmatched)
            > len(cluster_ids) / 4
        )
        columns = [
            tile["pivot"],
            tile["key"],
            doc_ids,
            min_doc_ids[cluster_ids],
            is_unmatched,
            is_better_pivot,
        ]
        return pa.table(
            columns, ["pivot", "key", "high", "low", "is_stray", "is_better_pivot"]
        )

    tiles = members.select("pivot", "tile", "key", "doc_id", "shingles")
    tiles = tiles.repartition(
        get_shuffle_partitions(members.sparkSession), "pivot", "tile"
    ).groupBy("pivot", "tile")
    return tiles.applyInArrow(cluster_tile, _COMPARISON_SCHEMA)
