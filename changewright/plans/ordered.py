"""Skew-aware ordered window functions for keys too large for one task.

A plain window sends every row of a key to the same task. Here a hot key is range-partitioned into
slices by its sort order. Each slice is a separate window partition and is also aggregated to one
summary row. Running the same window function over the summaries gives each slice its carryover from
the others. Other keys form a single slice, so without hot keys the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    greatest,
    inline,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from changewright.functions.columns import ColumnOrName, column
from changewright.plans.scratch import materialize
from changewright.plans.skew import SkewProfile, measure_skew

_SLICE = "_slice"
_POSITION = "_position"
_ORDER = "_order"


@dataclass(frozen=True)
class OrderedWindowFunction:
    """A window function that can be evaluated per slice and combined across the slices of a key.

    `over` applies the window function. `summary` aggregates a slice, given the value and order
    columns. `combine` merges a row's result within its slice with the carryover from other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def previous(value: ColumnOrName) -> OrderedWindowFunction:
    """Return the last non-null value before the current row."""
    return OrderedWindowFunction(
        column(value),
        over=lambda col, window: last(col, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        summary=lambda col, order: max_by(col, when(col.isNotNull(), order)),
        combine=coalesce,
    )


def following(value: ColumnOrName) -> OrderedWindowFunction:
    """Return the next row's value. `value` must not be null; wrap nullable columns in a struct."""
    return OrderedWindowFunction(
        column(value),
        over=lambda col, window: lead(col).over(window),
        summary=min_by,
        combine=coalesce,
    )


def max_before(value: ColumnOrName) -> OrderedWindowFunction:
    """Return the maximum value over the preceding rows."""
    return OrderedWindowFunction(
        column(value),
        over=lambda col, window: F.max(col).over(_preceding_rows_frame(window)),
        summary=lambda col, _: F.max(col),
        combine=greatest,
    )


def count_before(condition: Column | None = None) -> OrderedWindowFunction:
    """Count the preceding rows, or only those that match `condition` if it is given."""
    return OrderedWindowFunction(
        lit(1) if condition is None else condition.cast("int"),
        over=lambda col, window: zeroifnull(
            F.sum(col).over(_preceding_rows_frame(window))
        ),
        summary=lambda col, _: F.sum(col),
        combine=lambda slice_count, carryover: slice_count + zeroifnull(carryover),
    )


def with_ordered_windows(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    window_funcs: dict[str, OrderedWindowFunction],
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Add one column per window function, partitioned by `key_cols` and ascending by `order_cols`.

    The first order column must be numeric, and together they must be unique within a key. Rows
    with a null key column are kept, but their window results are unreliable. Pass `skew` if it is
    cheaper to measure upstream of `df`.
    """
    skew = skew or measure_skew(df, key_cols, order_cols[0])
    if not (skew.hot_hashes and skew.cuts):
        window = Window.partitionBy(*key_cols).orderBy(*order_cols)
        return df.withColumns(
            {name: func.over(func.value, window) for name, func in window_funcs.items()}
        )

    sliced_df = _with_slice(df, key_cols, order_cols[0], skew)
    window = Window.partitionBy(*key_cols, _SLICE).orderBy(*order_cols)
    windowed_df = sliced_df.withColumns(
        {name: func.over(func.value, window) for name, func in window_funcs.items()}
    )
    carryover_df = _compute_slice_carryover(
        sliced_df, key_cols, order_cols, window_funcs, skew
    )
    return windowed_df.join(carryover_df, [*key_cols, _SLICE], "left").select(
        *map(column, df.columns),
        *(
            func.combine(column(name), column(f"_inherited_{name}")).alias(name)
            for name, func in window_funcs.items()
        ),
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_cols: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the sum of `value` over all preceding rows. `order_cols` must be unique, of any type.

    The sorted rows are materialized with their partition ID, so only one total per partition
    passes through a single task.
    """
    sliced_df = materialize(
        df.orderBy(*order_cols).withColumn(_SLICE, spark_partition_id()), "sorted"
    )
    slice_totals = sliced_df.groupBy(_SLICE).agg(F.sum(value).alias(output_col))
    carryover_df = slice_totals.withColumn(
        output_col,
        F.sum(output_col).over(_preceding_rows_frame(Window.orderBy(_SLICE))),
    )
    slice_prefix_sum = F.sum(value).over(
        _preceding_rows_frame(Window.partitionBy(_SLICE).orderBy(*order_cols))
    )
    prefix_sum = zeroifnull(F.col(output_col)) + zeroifnull(slice_prefix_sum)
    return (
        sliced_df.join(carryover_df, _SLICE)
        .withColumn(output_col, prefix_sum)
        .drop(_SLICE)
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_slice(
    df: DataFrame, key_cols: Sequence[str], order_col: str, skew: SkewProfile
) -> DataFrame:
    """Assign hot keys a slice ID that is non-decreasing in `order_col`. Other keys get slice 0."""
    infinity = float("inf")
    order_value = coalesce(column(order_col).cast("double"), lit(-infinity))
    bucketizer = Bucketizer(
        splits=[-infinity, *skew.cuts, infinity], inputCol=_POSITION, outputCol=_SLICE
    )
    bucketed_df = bucketizer.transform(df.withColumn(_POSITION, order_value)).drop(
        _POSITION
    )
    slice_id = when(skew.is_hot(key_cols), F.col(_SLICE).cast("int")).otherwise(0)
    return bucketed_df.withColumn(_SLICE, slice_id)


def _compute_slice_carryover(
    sliced_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    window_funcs: dict[str, OrderedWindowFunction],
    skew: SkewProfile,
) -> DataFrame:
    """Return one row per hot-key slice, with each window function run over the key's other slices."""
    value_cols = [func.value.alias(name) for name, func in window_funcs.items()]
    row_struct = struct(
        *key_cols, _SLICE, struct(*order_cols).alias(_ORDER), *value_cols
    )
    # Filtering through a generator prevents predicate pushdown. The upstream plan then matches the
    # main branch, so any shuffle in it is reused rather than recomputed.
    hot_key_df = sliced_df.select(
        inline(when(skew.is_hot(key_cols), array(row_struct)))
    )
    slice_summaries = hot_key_df.groupBy(*key_cols, _SLICE).agg(
        *(
            func.summary(column(name), F.col(_ORDER)).alias(name)
            for name, func in window_funcs.items()
        )
    )
    window = Window.partitionBy(*key_cols).orderBy(_SLICE)
    return slice_summaries.select(
        *key_cols,
        _SLICE,
        *(
            func.over(column(name), window).alias(f"_inherited_{name}")
            for name, func in window_funcs.items()
        ),
    )
