"""Check that skew-safe operations match their plain Spark equivalents and distribute hot keys across partitions."""

from collections import Counter
from itertools import combinations
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import get_executed_plan, sort_rows, collect_sorted_rows
from visitloom.plans.hot_keys import MAX_ROWS_SETTING, SAMPLE_FRACTION_SETTING, hot_keys
from visitloom.plans.joins import skew_join
from visitloom.plans.lineage import materialize, get_checkpoint_dir, staged
from visitloom.plans.ordering import (
    with_running_extreme,
    with_following_min,
    with_running_total,
    with_lag_columns,
)
from visitloom.plans.pairs import generate_basket_pairs, find_large_baskets
from visitloom.plans.ranking import top_k_per_group


def skewed_df(spark, num_rows: int = 3000):
    """Build a DataFrame with key 0 in a third of the rows and null in a ninth. Positions have ties, gaps and both signs."""
    return spark.range(num_rows, numPartitions=4).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 9 != 1 THEN pmod(hash(id), 400) END AS key",
        "bigint(pmod(hash(id, 1), 4000) - 1000) AS position",
        "nullif(pmod(hash(id, 2), 5), 0) AS value",
    )


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        partition_id
        for partition_id, *_ in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def wide_spark(shuffling_spark):
    """Return a session fixed at 16 shuffle partitions so that partition skew can be measured."""
    session = shuffling_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture(params=[[], [0, None, 7]], ids=["no hot key", "hot keys"])
def traffic(request, spark):
    """Return a DataFrame with exactly the given hot keys, to cover both the skewed and unskewed code paths."""
    return spark.range(1000).select(
        F.explode(F.lit(request.param).cast("array<int>")).alias("key")
    )


def df_with_copy_counts(spark):
    """Build a DataFrame where position ties within a key are duplicate rows. Most position buckets are small or empty, and some rows have many duplicates."""
    clustered_position = F.expr("IF(id % 5 = 0, position DIV 700 * 700, position * 90)")
    df = skewed_df(spark, 1500).withColumn("position", clustered_position)
    return df.selectExpr(
        "key", "position", "nullif(pmod(hash(position), 50), 0) AS value"
    )


def explode_copies(df):
    return df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


@pytest.mark.parametrize("depth", [1, 3])
def test_lag_columns_match_window_lag(spark, traffic, depth):
    df = df_with_copy_counts(spark)
    window = Window.partitionBy("key").orderBy("position")
    lags = {
        f"value_back{n}": F.lag("value", n).over(window) for n in range(1, depth + 1)
    }
    expected = df.withColumns(
        lags | {"is_last": F.lead("position").over(window).isNull()}
    )

    actual = explode_copies(
        with_lag_columns(df, ["key"], ["position"], ["value"], traffic, depth)
    )
    actual = actual.withColumn("is_last", F.expr("is_last AND copy = copies"))
    assert collect_sorted_rows(actual.select(*expected.columns)) == collect_sorted_rows(
        expected
    )


@pytest.mark.parametrize("strict", [False, True])
def test_running_max_and_following_min_match_window_aggregates(spark, traffic, strict):
    df = df_with_copy_counts(spark).withColumn(
        "value", F.expr("IF(value < 9, position, NULL)")
    )
    window = Window.partitionBy("key").orderBy("position")
    offset = int(strict)

    running_max_df = explode_copies(
        with_running_extreme(df, ["key"], ["position"], F.max, "value", traffic, strict)
    )
    expected = df.withColumn(
        "value",
        F.max("value").over(window.rangeBetween(Window.unboundedPreceding, -offset)),
    )
    assert collect_sorted_rows(
        running_max_df.select(*df.columns)
    ) == collect_sorted_rows(expected)

    following_min_df = explode_copies(
        with_following_min(df, ["key"], "position", "value", traffic, strict)
    )
    expected = df.withColumn(
        "value",
        F.min("value").over(window.rangeBetween(offset, Window.unboundedFollowing)),
    )
    assert collect_sorted_rows(
        following_min_df.select(*df.columns)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_total_matches_window_sum(spark, keys):
    df = skewed_df(spark)
    expected = df.withColumn(
        "value", F.sum("value").over(Window.partitionBy(*keys).orderBy("position"))
    )
    assert collect_sorted_rows(
        with_running_total(df, keys, ["position"], "value", width=40)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(shuffling_spark, how):
    facts = skewed_df(shuffling_spark)
    lookup = shuffling_spark.range(500).selectExpr(
        "nullif(id % 300, 7) AS key", "id AS label"
    )
    assert collect_sorted_rows(
        skew_join(facts, lookup, "key", how)
    ) == collect_sorted_rows(facts.join(lookup, "key", how))


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        skew_join(spark.range(1), spark.range(1), "id", "full")


def test_hot_keys_detects_keys_with_large_row_share(spark):
    assert hot_keys(skewed_df(spark, 60_000), "key") == [0, None]


def test_hot_keys_detects_key_at_row_threshold_despite_small_share(spark):
    session = spark.newSession()
    session.conf.set(SAMPLE_FRACTION_SETTING, "1")
    session.conf.set(MAX_ROWS_SETTING, "50")
    assert hot_keys(
        session.range(10_000).selectExpr("IF(id < 50, -1, id DIV 49) AS key"), "key"
    ) == [-1]


def test_hot_key_is_split_across_partitions(wide_spark):
    df = skewed_df(wide_spark, 30_000)
    lookup = wide_spark.range(400).toDF("key")
    assert largest_task_share(df.join(lookup, "key")) > 0.33

    assert largest_task_share(skew_join(df, lookup, "key", "left")) < 0.15
    assert largest_task_share(skew_join(df.select("key"), lookup, "key")) < 0.3
    assert (
        largest_task_share(
            with_lag_columns(df, ["key"], ["position", "id"], ["value"], df)
        )
        < 0.15
    )
    assert (
        largest_task_share(with_following_min(df, ["key"], "position", "value", df))
        < 0.15
    )
    assert (
        largest_task_share(
            with_running_total(df, ["key"], ["position"], "value", width=40)
        )
        < 0.15
    )


def test_tiled_baskets_generate_each_pair_once(shuffling_spark):
    basket_sizes = {1: 1, 2: 2, 3: 3, 4: 4, 5: 25}
    basket_items = shuffling_spark.range(1, 6).selectExpr(
        "id AS basket", "explode(sequence(1, IF(id = 5, 25, id))) AS item"
    )
    pairs = generate_basket_pairs(
        basket_items,
        ["basket"],
        find_large_baskets(basket_items, ["basket"], tile_size=3),
    )
    expected = (
        (basket, *pair)
        for basket, size in basket_sizes.items()
        for pair in combinations(range(1, size + 1), 2)
    )
    assert collect_sorted_rows(pairs) == sort_rows(expected)


def test_top_k_per_group_prunes_before_shuffle(spark):
    plan = get_executed_plan(
        top_k_per_group(skewed_df(spark), ["key"], ["position", "id"], 3)
    )
    assert plan.index("Exchange") < plan.index("3, Partial")


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_staged_files_are_deleted_on_context_exit(spark):
    with staged(spark, spark.range(3)) as df:
        staged_file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert staged_file.exists() and df.count() == 3
    assert not staged_file.exists() and Path(get_checkpoint_dir(spark)).exists()
