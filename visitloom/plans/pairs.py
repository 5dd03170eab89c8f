"""Generate pairs of items that co-occur in a basket, in bounded units of work."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.plans.hot_keys import get_sample_fraction, get_shuffle_partitions
from visitloom.plans.joins import skew_join
from visitloom.plans.lineage import materialize

TILE_SIZE = 256


def find_large_baskets(
    basket_items: DataFrame, basket_keys: Sequence[str], tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return baskets containing more than `tile_size` items, with their `size` and number of `tiles`."""
    sizes = basket_items.groupBy(*basket_keys).agg(F.count("*").alias("size"))
    return materialize(
        sizes.withColumn("tiles", F.ceil(F.col("size") / tile_size)).filter("tiles > 1")
    )


def estimate_pairing_rows(basket_items: DataFrame, basket_keys: Sequence[str]) -> float:
    """Estimate from a sample how many rows pair generation processes (input rows plus output pairs)."""
    fraction = get_sample_fraction(basket_items.sparkSession)
    sizes = (
        basket_items.select(*basket_keys)
        .sample(fraction, seed=0)
        .groupBy(*basket_keys)
        .agg(F.count("*").alias("size"))
    )
    item_count, pair_count = sizes.selectExpr(
        "zeroifnull(sum(size))", "zeroifnull(sum(size / 2 * (size - 1)))"
    ).first()
    # A pair is sampled only if both of its items are, so its sampling rate is the fraction squared.
    return item_count / fraction + pair_count / fraction**2 if item_count else 0


def generate_basket_pairs(
    basket_items: DataFrame,
    basket_keys: Sequence[str],
    large_baskets: DataFrame | None = None,
) -> DataFrame:
    """Return `basket_keys` with each pair `item_a` < `item_b`, given distinct basket and `item` rows.

    Callers should filter out irrelevant items and baskets first, and aggregate pairs in the task that generates them.
    The remaining items of `large_baskets` are split into tiles, and each tile pair becomes a row that any task can
    process. No task has to hold an entire large basket or generate all of its pairs.
    """
    large_baskets = (
        find_large_baskets(basket_items, basket_keys)
        if large_baskets is None
        else large_baskets
    ).drop("size")
    basket_items = basket_items.select(*basket_keys, "item")
    if large_baskets.isEmpty():
        work_units = _collect_untiled_baskets(basket_items, basket_keys)
    else:
        with_tile_counts = skew_join(
            basket_items, large_baskets, basket_keys[0], "left", also_on=basket_keys[1:]
        )
        small_baskets = _collect_untiled_baskets(
            with_tile_counts.filter("tiles IS NULL"), basket_keys
        )
        work_units = small_baskets.unionByName(
            _build_tile_pairs(with_tile_counts.filter("tiles IS NOT NULL"), basket_keys)
        )
    return (
        work_units.withColumn("left", F.explode("lefts"))
        .withColumn("right", F.explode("rights"))
        .filter("NOT same_tile OR left < right")
        .select(
            *basket_keys,
            F.least("left", "right").alias("item_a"),
            F.greatest("left", "right").alias("item_b")
        )
    )


def _collect_untiled_baskets(
    basket_items: DataFrame, basket_keys: Sequence[str]
) -> DataFrame:
    baskets = basket_items.groupBy(*basket_keys).agg(
        F.collect_list("item").alias("items")
    )
    return baskets.selectExpr(
        *basket_keys, "items AS lefts", "items AS rights", "true AS same_tile"
    )


def _build_tile_pairs(basket_items: DataFrame, basket_keys: Sequence[str]) -> DataFrame:
    tiles = basket_items.groupBy(
        *basket_keys, "tiles", F.pmod(F.xxhash64("item"), "tiles").alias("tile")
    ).agg(F.collect_list("item").alias("items"))
    replicated_tiles = tiles.withColumn(
        "partner", F.expr("explode(sequence(0L, tiles - 1))")
    ).withColumns(
        {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
    )
    # These rows are small but expensive to process, so fix the partition count instead of sizing it by data volume.
    return (
        replicated_tiles.repartition(
            get_shuffle_partitions(basket_items.sparkSession),
            *basket_keys,
            "low",
            "high"
        )
        .groupBy(*basket_keys, "low", "high")
        .agg(
            F.expr("first(items) FILTER (WHERE tile = low) AS lefts"),
            F.expr("first(items) FILTER (WHERE tile = high) AS rights"),
        )
        .selectExpr(*basket_keys, "lefts", "rights", "low = high AS same_tile")
    )
