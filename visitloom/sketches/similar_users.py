"""Find users who clicked nearly the same products, using MinHash LSH with exact verification."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.plans.hot_keys import get_shuffle_partitions
from visitloom.plans.joins import skew_join
from visitloom.plans.lineage import materialize
from visitloom.plans.pairs import generate_basket_pairs

_PRODUCTS_PER_TASK = 4096


def find_similar_users(
    actions: DataFrame,
    min_jaccard: float = 0.6,
    min_products: int = 10,
    miss_rate: float = 0.01,
    hashes_per_band: int = 5,
) -> DataFrame:
    """Find pairs of users whose sets of clicked products have a Jaccard similarity of at least `min_jaccard`.

    There are no false positives and the reported metrics are exact. The false negative rate is at most `miss_rate`
    at the threshold, much lower for more similar pairs, and zero for identical sets.

    `hashes_per_band` determines the number of bands and trades hashing cost against verification cost. Each extra hash
    makes collisions between unrelated users about ten times rarer, but requires about 1.7 times as many bands.
    """
    if not (0 < min_jaccard < 1 and 0 < miss_rate < 1):
        raise ValueError("min_jaccard and miss_rate must lie between 0 and 1")
    clicks = materialize(
        actions.selectExpr("user_id", "click_product_id AS product_id")
        .dropna()
        .distinct()
    )

    # Bots often have identical product sets. Deduplicate by 128-bit fingerprint; the lowest user ID represents each set.
    fingerprint = F.concat_ws(
        ":", *(F.bit_xor(F.xxhash64(F.lit(seed), "product_id")) for seed in range(2))
    )
    users = clicks.groupBy("user_id").agg(
        F.count("*").alias("size"), fingerprint.alias("fingerprint")
    )
    users = materialize(users.filter(F.col("size") >= min_products))
    product_sets = materialize(
        users.groupBy("fingerprint", "size").agg(F.min("user_id").alias("user_id"))
    )

    candidates = _find_candidate_pairs(
        clicks,
        product_sets,
        hashes_per_band,
        compute_num_bands(hashes_per_band, min_jaccard, miss_rate),
    )
    similar_sets = _verify_candidate_pairs(
        candidates, clicks, product_sets, min_jaccard
    )

    left_matches = skew_join(
        users.selectExpr("fingerprint AS set_a", "user_id AS one"),
        similar_sets,
        "set_a",
    )
    similar_pairs = skew_join(
        left_matches,
        users.selectExpr("fingerprint AS set_b", "user_id AS other"),
        "set_b",
    ).selectExpr(
        "least(one, other) AS user_a",
        "greatest(one, other) AS user_b",
        "shared_products",
        "jaccard",
    )
    identical_pairs = generate_basket_pairs(
        users.withColumnsRenamed({"user_id": "item", "size": "products"}),
        ["fingerprint", "products"],
    )
    return similar_pairs.union(
        identical_pairs.select("item_a", "item_b", "products", F.lit(1.0))
    )


def compute_num_bands(
    hashes_per_band: int, min_jaccard: float, miss_rate: float
) -> int:
    """Return the minimum number of bands for a false negative rate of at most `miss_rate` at the threshold."""
    return math.ceil(math.log(miss_rate) / math.log1p(-(min_jaccard**hashes_per_band)))


def _find_candidate_pairs(
    clicks: DataFrame, product_sets: DataFrame, hashes_per_band: int, num_bands: int
) -> DataFrame:
    """Return the pairs of sets whose MinHash signatures match in at least one band, as representative user IDs."""
    # Split large sets into chunks, compute a partial signature per chunk, then merge the signatures.
    chunk_id = F.pmod(F.hash("product_id"), F.ceil(F.col("size") / _PRODUCTS_PER_TASK))
    partial_signature_sql = f"transform(sequence(1, {hashes_per_band * num_bands}), n -> array_min(transform(products, id -> xxhash64(n, id))))"
    signature_sql = "aggregate(parts, parts[0], (least, part) -> zip_with(least, part, (a, b) -> least(a, b)))"
    band_keys_sql = f"transform(sequence(0, {num_bands - 1}), band -> xxhash64(band, slice(minima, band * {hashes_per_band} + 1, {hashes_per_band})))"
    buckets = (
        skew_join(clicks, product_sets.drop("fingerprint"), "user_id")
        .withColumn("part", chunk_id)
        .repartition(get_shuffle_partitions(clicks.sparkSession), "user_id", "part")
        .groupBy("user_id", "part")
        .agg(F.collect_list("product_id").alias("products"))
        .groupBy(F.col("user_id").alias("item"))
        .agg(F.collect_list(F.expr(partial_signature_sql)).alias("parts"))
        .selectExpr(
            "item",
            f"explode(transform(array({signature_sql}), minima -> {band_keys_sql})[0]) AS bucket",
        )
    )
    return (
        generate_basket_pairs(materialize(buckets), ["bucket"])
        .drop("bucket")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame,
    clicks: DataFrame,
    product_sets: DataFrame,
    min_jaccard: float,
) -> DataFrame:
    """Return the candidate pairs that meet `min_jaccard`, as `set_a` and `set_b` with their exact overlap."""
    size_filtered_pairs = materialize(
        candidates.join(product_sets.toDF("set_a", "size_a", "item_a"), "item_a")
        .join(product_sets.toDF("set_b", "size_b", "item_b"), "item_b")
        .filter(
            F.least("size_a", "size_b") / F.greatest("size_a", "size_b") >= min_jaccard
        )
    )
    return materialize(
        skew_join(size_filtered_pairs, clicks.toDF("item_a", "product_id"), "item_a")
        .join(clicks.toDF("item_b", "product_id"), ["item_b", "product_id"])
        .groupBy("set_a", "set_b", "size_a", "size_b")
        .agg(F.count("*").alias("shared_products"))
        .withColumn(
            "jaccard", F.expr("shared_products / (size_a + size_b - shared_products)")
        )
        .filter(F.col("jaccard") >= min_jaccard)
    )
