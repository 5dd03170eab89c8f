"""Detection and separate processing of hot keys, which have too many rows for a single Spark task.

Key frequencies are estimated from a sample of one column. The estimates only affect row routing, never results.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_FRACTION_SETTING = "spark.visitloom.hotKeys.sampleFraction"
MAX_ROWS_SETTING = "spark.visitloom.hotKeys.maxRows"
ROWS_PER_TASK_SETTING = "spark.visitloom.rowsPerTask"
SALT_COLUMN = "_lane"

_DEFAULT_SAMPLE_FRACTION = "0.02"
_DEFAULT_MAX_ROWS = "5000000"
_DEFAULT_ROWS_PER_TASK = "500000"
_MAX_HOT_KEYS = 50_000
_MAX_LANES = 4000
# A key's frequency cannot be estimated reliably from fewer sampled rows than this.
_MIN_SAMPLED_ROWS = 8

Route = Callable[[DataFrame], DataFrame]


class _SkewEstimate(NamedTuple):
    hot_keys: list
    rows: float


# Cache estimates so a DataFrame used by several steps of a query is sampled only once.
_estimate_cache: WeakKeyDictionary[DataFrame, dict[str, _SkewEstimate]] = (
    WeakKeyDictionary()
)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_num_salt_buckets(spark: SparkSession) -> int:
    """Return the number of salt buckets a hot key can be split into."""
    return min(4 * max(get_shuffle_partitions(spark), 8), _MAX_LANES)


def get_sample_fraction(spark: SparkSession) -> float:
    return float(spark.conf.get(SAMPLE_FRACTION_SETTING, _DEFAULT_SAMPLE_FRACTION))


def hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of `key`, including null, that exceed one salt bucket's share of rows or the row limit.

    At most 50,000 values are returned, most frequent first.
    """
    return _get_skew_estimate(df, key).hot_keys


def _get_skew_estimate(df: DataFrame, key: str) -> _SkewEstimate:
    estimates = _estimate_cache.setdefault(df, {})
    if key not in estimates:
        estimates[key] = _sample_hot_keys(df, key)
    return estimates[key]


def _sample_hot_keys(df: DataFrame, key: str) -> _SkewEstimate:
    conf = df.sparkSession.conf
    fraction = float(conf.get(SAMPLE_FRACTION_SETTING, _DEFAULT_SAMPLE_FRACTION))
    scaled_max_rows = fraction * int(conf.get(MAX_ROWS_SETTING, _DEFAULT_MAX_ROWS))
    counts_df = (
        df.select(F.col(key).alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .count()
    )
    total = counts_df.agg(F.sum("count")).scalar()
    rows_per_bucket = total / get_num_salt_buckets(df.sparkSession)
    hot_keys_df = counts_df.filter(
        F.col("count")
        >= F.greatest(
            F.least(rows_per_bucket, F.lit(scaled_max_rows)), F.lit(_MIN_SAMPLED_ROWS)
        )
    )
    top_keys_df = hot_keys_df.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS)
    key_list_df = top_keys_df.agg(
        F.sort_array(F.collect_list(F.struct("count", "key")), asc=False)
    )
    ((key_counts, sample_size),) = key_list_df.select("*", total).collect()
    return _SkewEstimate(
        [row.key for row in key_counts], sample_size / fraction if sample_size else 0
    )


def null_safe_isin(key: str, values: list) -> Column:
    """Check whether the column's value is in `values`, which may include null. The result is never null."""
    non_null_values = [value for value in values if value is not None]
    return F.when(F.col(key).isNull(), None in values).otherwise(
        F.col(key).isin(non_null_values)
    )


def split_hot_keys(
    df: DataFrame,
    key: str,
    source_df: DataFrame,
    process_normal: Route,
    process_hot: Route,
) -> DataFrame:
    """Apply `process_hot` to rows whose key is hot in `source_df`, and `process_normal` to all other rows.

    `process_normal` may handle all of a key's rows in one task; `process_hot` must not. The input is computed and
    shuffled once, by `key` and the added `SALT_COLUMN`, and both branches reuse that shuffle. A normal key has a single
    salt value, so a window or grouping over both columns sees all of its rows without another shuffle. The partition
    count scales with the row count of `source_df`, so the rows per task in `process_normal` do not grow with the input.
    """
    hot_values, size = _get_skew_estimate(source_df, key)
    if not hot_values:
        return process_normal(
            _repartition_by_row_count(df, size, key).withColumn(SALT_COLUMN, F.lit(0))
        ).drop(SALT_COLUMN)
    salted_df = df.withColumn(
        SALT_COLUMN,
        F.when(null_safe_isin(key, hot_values), 1 + F.spark_partition_id()).otherwise(
            0
        ),
    )
    salted_df = _repartition_by_row_count(salted_df, size, key, SALT_COLUMN)
    # Referencing the partition id blocks predicate pushdown below the shuffle, which would otherwise run twice.
    is_hot = F.col(SALT_COLUMN) > F.least(F.spark_partition_id(), F.lit(0))
    return (
        process_normal(salted_df.filter(~is_hot))
        .drop(SALT_COLUMN)
        .unionByName(process_hot(salted_df.filter(is_hot).drop(SALT_COLUMN)))
    )


def _repartition_by_row_count(df: DataFrame, size: float, *keys: str) -> DataFrame:
    """Repartition by `keys` to bound the rows per partition, given the estimated total row count `size`.

    Spark sizes partitions by compressed bytes, but session rows take many times that space once sorted or grouped.
    Spark chooses the partition count only when one task per core is enough.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(
        size / int(spark.conf.get(ROWS_PER_TASK_SETTING, _DEFAULT_ROWS_PER_TASK))
    )
    if num_partitions <= min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return df.repartition(*keys)
    return df.repartition(num_partitions, *keys)


@contextmanager
def small_shuffles(spark: SparkSession, size: float) -> Iterator[None]:
    """Temporarily set the shuffle partition count to bound the rows per task, given the estimated row count `size`.

    Unlike a repartition, this preserves map-side partial aggregation. Spark's settings are left unchanged when one
    task per core is enough.
    """
    num_partitions = math.ceil(
        size / int(spark.conf.get(ROWS_PER_TASK_SETTING, _DEFAULT_ROWS_PER_TASK))
    )
    overrides = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    needs_override = num_partitions > min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    original_conf = {name: spark.conf.get(name) for name in overrides if needs_override}
    try:
        for name in original_conf:
            spark.conf.set(name, overrides[name])
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
