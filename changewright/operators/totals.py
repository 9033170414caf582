"""Incrementally maintain row counts and amounts per group by adding and retracting rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from changewright.functions.columns import ColumnOrName, column
from changewright.functions.times import truncate_to_day
from changewright.functions.values import to_amount
from changewright.layout import DELETE, INSERT, UPDATE, after, before

NO_GROUP = "(none)"
TOTAL_TYPE = "decimal(28,2)"


def contribution(
    group_col: ColumnOrName, amount_col: ColumnOrName, sign: int = 1
) -> Column:
    """Return a row's signed delta to its group's totals. An invalid amount counts as zero."""
    return struct(
        coalesce(column(group_col), lit(NO_GROUP)).alias("group"),
        lit(sign).cast("bigint").alias("row_count"),
        (zeroifnull(to_amount(amount_col)) * sign)
        .cast("decimal(18,2)")
        .alias("total_amount"),
    )


def sum_contributions(
    df: DataFrame, contributions: list[Column], *extra_group_cols: str
) -> DataFrame:
    """Sum the `contributions` of all rows per `group`, ignoring null contributions."""
    exploded_df = df.select(*extra_group_cols, inline(array(*contributions))).dropna(
        subset="group"
    )
    return merge_totals(exploded_df, *extra_group_cols)


def merge_totals(totals: DataFrame, *extra_group_cols: str) -> DataFrame:
    return totals.groupBy(*extra_group_cols, "group").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("total_amount").cast(TOTAL_TYPE).alias("total_amount"),
    )


def daily_deltas(changes: DataFrame, group_col: str, amount_col: str) -> DataFrame:
    """Compute net and running row counts and amounts per day and `group_col`.

    Uses only the before and after images, without rebuilding the table or reading its keys. The
    running-total window holds just one row per day for each group.
    """
    op = col("op")
    before_cols = before([group_col, amount_col])
    after_cols = after([group_col, amount_col])
    records = changes.select(
        "seq",
        truncate_to_day("changed_at").alias("change_day"),
        "op",
        *before_cols,
        *after_cols,
    )
    deltas = [
        when(op.isin(UPDATE, DELETE), contribution(*before_cols, sign=-1)),
        when(op.isin(INSERT, UPDATE), contribution(*after_cols)),
    ]
    running_window = Window.partitionBy("group").orderBy("change_day")
    return sum_contributions(records.distinct(), deltas, "change_day").select(
        "change_day",
        col("group").alias(group_col),
        col("row_count").alias("row_delta"),
        col("total_amount").alias("amount_delta"),
        F.sum("row_count").over(running_window).alias("row_running"),
        F.sum("total_amount")
        .over(running_window)
        .cast(TOTAL_TYPE)
        .alias("amount_running"),
    )
