"""Per-key operations that use partial aggregation to reduce hot keys before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from changewright.functions.columns import backquoted, column
from changewright.plans.skew import skew_aware_join


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row per key by `order_cols` (nulls sort lowest), plus any `aggregates`."""
    value_cols = [name for name in df.columns if name not in key_cols]
    sort_cols = [*order_cols, *(name for name in value_cols if name not in order_cols)]
    latest_row = F.max(struct(*map(column, sort_cols))).alias("_newest")
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    grouped_df = df.groupBy(*key_cols).agg(latest_row, *agg_exprs)
    return grouped_df.select(
        *key_cols, *(f"_newest.{backquoted(name)}" for name in value_cols), *aggregates
    )


def with_group_totals(
    df: DataFrame,
    key_cols: Sequence[str],
    source_df: DataFrame | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group-level `aggregates` to every row, like a window but safe for very large groups.

    Aggregates are computed from `source_df`, which defaults to `df`. It is read more than once, so
    materialize it if it is expensive to compute. Keys must not be null.
    """
    source_df = df if source_df is None else source_df
    grouped_df = source_df.groupBy(*key_cols).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return skew_aware_join(
        df, grouped_df, key_cols, "inner", measured_on=source_df
    ).select(*df.columns, *aggregates)
