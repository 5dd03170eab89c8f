"""Skew-tolerant window functions that never send all rows of a hot key to a single task.

A window partitioned by session or user puts the entire history of a kiosk or bot on one executor. Here, only
non-skewed keys use a plain window. Rows of a hot key are deduplicated with counts, split into range slices on the
first ordering column and processed in parallel. Only a few rows per slice are shuffled by key again, to carry state
into the next slice.

The first of `order_cols` must be numeric and non-null. Hot values of the first of `keys` are detected in `source_df`,
usually the table the input is derived from. Each output row represents `copies` identical rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from visitloom.plans.hot_keys import SALT_COLUMN, split_hot_keys

# Ten minutes keeps both the slice size and the slice count small (about 50,000 slices per year).
_SLICE_WIDTH = 600

Combine = Callable[[str], Column]
Summary = Callable[[DataFrame, Sequence[str]], DataFrame]


def with_lag_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    columns: Sequence[str],
    source_df: DataFrame,
    max_lag: int = 1,
    summary_fn: Summary | None = None,
) -> DataFrame:
    """Add `<column>_back<n>` columns holding the value n rows earlier within each key, for n up to `max_lag`.

    Rows that tie on `order_cols` must be identical. `is_last` is true if one of the row's `copies` is last in its key.

    If given, `summary_fn` aggregates the result within each key. It receives the lagged rows and their key columns.
    Grouping by at least those columns needs no extra shuffle for non-skewed keys.
    """
    lags = {
        f"{column}_back{n}": F.lag(column, n)
        for column in columns
        for n in range(1, max_lag + 1)
    }

    def process_regular_keys(regular_df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*keys, SALT_COLUMN).orderBy(*order_cols)
        lag_cols = {name: lag.over(key_window) for name, lag in lags.items()}
        lagged = _with_unit_count(
            regular_df.withColumns(
                lag_cols | {"is_last": F.lead(order_cols[0]).over(key_window).isNull()}
            )
        )
        return summary_fn(lagged, [*keys, SALT_COLUMN]) if summary_fn else lagged

    def process_hot_keys(hot_df: DataFrame) -> DataFrame:
        # Duplicates after the first `max_lag` all have the same lag values, so one weighted row represents them.
        expanded = _deduplicate_with_counts(hot_df).selectExpr(
            "*", f"explode(sequence(0, int(least(copies - 1, {max_lag})))) AS _copy"
        )
        weighted = expanded.withColumn(
            "copies", F.expr(f"IF(_copy = {max_lag}, copies - {max_lag}, 1)")
        )
        lagged = _lag_in_slices(
            weighted, keys, [*order_cols, "_copy"], lags, max_lag
        ).drop("_copy")
        return summary_fn(lagged, keys) if summary_fn else lagged

    return split_hot_keys(
        df, keys[0], source_df, process_regular_keys, process_hot_keys
    )


def with_running_extreme(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    agg_fn: Combine,
    column: str,
    source_df: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Replace `column` with its running `F.min` or `F.max` within each key, including ties on `order_cols`.

    `strict` excludes the current row and its ties, and requires a single ordering column.
    """

    def process_regular_keys(regular_df: DataFrame) -> DataFrame:
        return _with_unit_count(
            regular_df.withColumn(
                column,
                agg_fn(column).over(
                    _cumulative_window([*keys, SALT_COLUMN], order_cols, strict)
                ),
            )
        )

    def process_hot_keys(hot_df: DataFrame) -> DataFrame:
        # This no-op filter prevents the count from being pruned in either branch of the plan, so both share one scan.
        deduplicated = _deduplicate_with_counts(hot_df).filter("copies > 0")
        return _accumulate_in_slices(
            deduplicated, keys, order_cols, agg_fn, column, _SLICE_WIDTH, strict
        )

    return split_hot_keys(
        df, keys[0], source_df, process_regular_keys, process_hot_keys
    )


def with_following_min(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    column: str,
    source_df: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Replace `column` with its minimum over the key's rows at or after the current `order_col` (after, if `strict`).

    If the column holds or starts with an event's `order_col` value, the result is the next such event.
    """
    with_reverse_order = df.withColumn("_countdown", -F.col(order_col))
    return with_running_extreme(
        with_reverse_order, keys, ["_countdown"], F.min, column, source_df, strict
    ).drop("_countdown")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    column: str,
    width: float,
) -> DataFrame:
    """Replace `column` with its running sum within each key. Every key, hot or not, is split into slices of `width`."""
    return _accumulate_in_slices(
        df, keys, order_cols, F.sum, column, width, strict=False
    )


def _lag_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    lags: dict[str, Column],
    max_lag: int,
) -> DataFrame:
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_cols)
    slice_lags = _with_slice_id(df, order_cols, _SLICE_WIDTH).withColumns(
        {name: lag.over(slice_window) for name, lag in lags.items()}
        | {
            "_head": F.row_number().over(slice_window) <= max_lag,
            "_tail": F.lead("_slice", max_lag).over(slice_window).isNull(),
        }
    )

    # A head row's lags always come from head or tail rows, so only these boundary rows are windowed across slices.
    is_boundary = F.col("_head") | F.col("_tail")
    boundary_window = Window.partitionBy(*keys, "_inner_slice").orderBy(*order_cols)
    merged_lags = slice_lags.withColumn(
        "_inner_slice", F.when(~is_boundary, F.col("_slice"))
    ).withColumns(
        {
            name: F.when(F.col("_head"), lag.over(boundary_window)).otherwise(
                F.col(name)
            )
            for name, lag in lags.items()
        }
        | {"is_last": is_boundary & F.lead("_slice").over(boundary_window).isNull()}
    )
    return merged_lags.drop("_slice", "_inner_slice", "_head", "_tail")


def _accumulate_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    agg_fn: Combine,
    column: str,
    width: float,
    strict: bool,
) -> DataFrame:
    sliced = _with_slice_id(df, order_cols, width)
    prefix_aggregates = (
        sliced.groupBy(*keys, "_slice")
        .agg(agg_fn(column).alias(column))
        .withColumn(
            column,
            agg_fn(column).over(_cumulative_window(keys, ["_slice"], strict=True)),
        )
        .filter(F.col(column).isNotNull())
    )
    # Prefix aggregate rows have null ordering columns, so each sorts first in its slice and seeds the running value.
    return (
        sliced.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumn(
            column,
            agg_fn(column).over(
                _cumulative_window([*keys, "_slice"], order_cols, strict)
            ),
        )
        .filter(F.col(order_cols[0]).isNotNull())
        .drop("_slice")
    )


def _cumulative_window(
    keys: Sequence[str], order_cols: Sequence[str], strict: bool
) -> WindowSpec:
    frame_end = -1 if strict else Window.currentRow
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rangeBetween(Window.unboundedPreceding, frame_end)
    )


def _with_slice_id(df: DataFrame, order_cols: Sequence[str], width: float) -> DataFrame:
    return df.withColumn("_slice", F.floor(F.col(order_cols[0]) / width))


def _with_unit_count(df: DataFrame) -> DataFrame:
    return df.withColumn("copies", F.expr("1L"))


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
