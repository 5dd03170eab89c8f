"""Candidate generation for a set similarity join using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Every set starts at the root of each tree. A node samples 1 / threshold MinHash positions on average and routes each of
its sets to one child per position, keyed by the set's token at that position. Two sets at the threshold therefore keep
sharing one node on average, while dissimilar sets diverge. A small node becomes a leaf, and its pairs are filtered by
set size and 1-bit MinHash sketch. An oversized node is split again, up to a maximum depth, unless its sets are so
similar that splitting would only replicate them.

The output is blocks rather than pairs: leaves with the same representative set (the pivot) are merged across all trees.
A cluster of near-duplicates therefore yields about one row per member, regardless of its size or how often it is found.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitloom.llm.shingles import NUM_MINHASH_PERMUTATIONS
from visitloom.plans.joins import skew_join
from visitloom.plans.lineage import Stage, reduce_partitions

# Gives the sketch filter a false negative rate of about 3 in a million for pairs at the threshold.
_BIT_TOLERANCE_SIGMAS = 5


def trees_needed(threshold: float, max_depth: int, recall: float) -> int:
    """Return the number of trees for a pair at the threshold to share a leaf with probability `recall`, even at `max_depth`."""
    min_branches, extra_branch_prob = divmod(1 / threshold, 1)
    outcomes = []
    for num_matches in range(NUM_MINHASH_PERMUTATIONS + 1):
        survival_prob = 1.0
        for _ in range(max_depth):
            branch_miss_prob = (
                1 - survival_prob * num_matches / NUM_MINHASH_PERMUTATIONS
            )
            survival_prob = 1 - branch_miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
        prob = threshold**num_matches * (1 - threshold) ** (
            NUM_MINHASH_PERMUTATIONS - num_matches
        )
        outcomes.append(
            (math.comb(NUM_MINHASH_PERMUTATIONS, num_matches) * prob, 1 - survival_prob)
        )
    for num_trees in range(1, 1000):
        if (
            sum(prob * miss_prob**num_trees for prob, miss_prob in outcomes)
            <= 1 - recall
        ):
            return num_trees
    raise ValueError(f"no number of trees reaches a recall of {recall}")


def candidate_blocks(
    signatures: DataFrame,
    threshold: float,
    recall: float,
    leaf_size: int,
    max_depth: int,
    stage: Stage,
) -> DataFrame:
    """Return the distinct members of each block as `pivot`, `key` and `n_shingles`. Each block includes its pivot.

    `signatures` must be materialized, with one row per distinct set: `key`, `n_shingles`, `tokens`, `bits_a` and `bits_b`.
    """
    roots = F.lit(list(range(trees_needed(threshold, max_depth, recall)))).cast(
        "array<long>"
    )
    frontier = signatures.select(
        "key", "n_shingles", "bits_a", "bits_b", "tokens", roots.alias("nodes")
    )
    small_leaves, large_leaves = [], []
    for level in range(1, max_depth + 1):
        children = _expand_frontier(frontier, threshold)
        oversized = stage(
            reduce_partitions(
                _find_oversized_nodes(
                    children, threshold, leaf_size, is_last=level == max_depth
                )
            )
        )
        if oversized.isEmpty():
            small_leaves.append(children)
            break
        children = stage(skew_join(children, oversized, "node", "left"))
        is_oversized = F.col("is_leaf").isNotNull()
        small_leaves.append(children.filter(~is_oversized).drop("is_leaf"))
        nodes_by_key = (
            children.filter(is_oversized)
            .groupBy("key")
            .agg(
                F.expr("collect_set(node) FILTER (WHERE NOT is_leaf) AS nodes"),
                F.expr("collect_set(node) FILTER (WHERE is_leaf) AS leaves"),
            )
        )
        frontier = frontier.drop("nodes", "leaves").join(nodes_by_key, "key")
        frontier = stage(
            frontier
            if large_leaves
            else frontier.withColumn("crowds", F.size("nodes") + F.size("leaves"))
        )
        large_leaves.append(
            frontier.select(
                "key", "n_shingles", "crowds", F.explode("leaves").alias("node")
            )
        )
    blocks = _small_leaf_blocks(reduce(DataFrame.unionByName, small_leaves), threshold)
    if large_leaves:
        blocks = blocks.union(
            _large_leaf_blocks(reduce(DataFrame.unionByName, large_leaves), stage)
        )
    return blocks.distinct()


def _find_oversized_nodes(
    children: DataFrame, threshold: float, leaf_size: int, is_last: bool
) -> DataFrame:
    """Return the nodes with more than `leaf_size` members.

    `is_leaf` is set at the last level, or if the sets with the min and max keys (a random pair) have similar sketches.
    """
    hamming_distance = F.bit_count(
        F.min_by("bits_a", "key").bitwiseXOR(F.max_by("bits_a", "key"))
    )
    is_leaf = F.lit(is_last) | (hamming_distance <= 64 * (1 - threshold) / 2)
    nodes = children.groupBy("node").agg(
        F.count("*").alias("size"), is_leaf.alias("is_leaf")
    )
    return nodes.filter(F.col("size") > leaf_size).drop("size")


def _expand_frontier(frontier: DataFrame, threshold: float) -> DataFrame:
    uniform_sample = F.pmod(F.xxhash64("node"), 1 << 20) / (1 << 20)
    branches = F.explode(F.lit(list(range(math.ceil(1 / threshold)))))
    token = F.get(
        "tokens",
        F.pmod(F.xxhash64("node", "branch"), NUM_MINHASH_PERMUTATIONS).cast("int"),
    )
    return (
        frontier.withColumn("node", F.explode("nodes"))
        .withColumn("branch", branches)
        .filter(F.col("branch") + uniform_sample < 1 / threshold)
        .select(
            F.xxhash64("node", "branch", token).alias("node"),
            "key",
            "n_shingles",
            "bits_a",
            "bits_b",
        )
    )


def _small_leaf_blocks(leaf_members: DataFrame, threshold: float) -> DataFrame:
    """Build blocks from the members of small leaves that have a candidate match in their leaf. The pivot is the min key."""
    flip_prob = (1 - threshold) / 2
    max_distance = math.ceil(
        NUM_MINHASH_PERMUTATIONS * flip_prob
        + _BIT_TOLERANCE_SIGMAS
        * math.sqrt(NUM_MINHASH_PERMUTATIONS * flip_prob * (1 - flip_prob))
    )

    def is_candidate_pair(left: Column, right: Column) -> Column:
        hamming_distance = sum(
            F.bit_count(left[field].bitwiseXOR(right[field]))
            for field in ("bits_a", "bits_b")
        )
        sizes = left.n_shingles, right.n_shingles
        return (
            (hamming_distance <= max_distance)
            & (left.key != right.key)
            & (F.least(*sizes) + 1 > threshold * F.greatest(*sizes))
        )

    members = F.collect_list(F.struct("key", "n_shingles", "bits_a", "bits_b")).alias(
        "members"
    )
    leaves = leaf_members.groupBy("node").agg(members).filter(F.size("members") > 1)
    candidates = F.filter(
        "members",
        lambda left: F.exists("members", lambda right: is_candidate_pair(left, right)),
    )
    blocks = leaves.select(candidates.alias("paired")).select(
        F.array_min("paired.key").alias("pivot"), F.inline("paired")
    )
    return blocks.select("pivot", "key", "n_shingles")


def _large_leaf_blocks(leaf_members: DataFrame, stage: Stage) -> DataFrame:
    """Build blocks from all members of oversized leaves.

    The pivot is the most representative member: the one in the most oversized first-level nodes (`crowds`).
    """
    pivots = stage(
        reduce_partitions(
            leaf_members.groupBy("node").agg(
                F.max(F.struct("crowds", "key"))["key"].alias("pivot")
            )
        )
    )
    return skew_join(leaf_members, pivots, "node").select("pivot", "key", "n_shingles")
