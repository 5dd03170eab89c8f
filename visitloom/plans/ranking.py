"""Top-k ranking helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group with a 1-based `rank`.

    Spark keeps only `k` rows per group and input partition before the shuffle, so groups of any size are safe.
    Another window over the same groups would disable this optimization; join group totals afterwards instead.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def top_k_overall(
    df: DataFrame, order_cols: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows with a 1-based `rank` as the first column."""
    return (
        df.orderBy(*order_cols)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order_cols)).alias("rank"), "*")
    )
