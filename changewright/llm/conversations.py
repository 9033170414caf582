"""Shared input schema and helpers for the conversation operators.

The input has one row per turn, with integer `conv_id` and `turn` columns, a `role` and a `text`. A
null `turn` sorts first, a null role or text is treated as empty, and rows with a null `conv_id` are
dropped. Other columns may have any name and are ignored. Conversations can be any length: long ones
are split into segments of `SEGMENT_TURNS` turns, and no task collects more than that into one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    concat,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from changewright.llm.documents import sanitize_text
from changewright.plans.scratch import materialize
from changewright.plans.skew import skew_aware_join

WHITESPACE = " \t\n\v\f\r"
SEGMENT_TURNS = 4096
TURN_ORDER = ("turn", "role", "text")


def build_turn_rows(
    turns: DataFrame, conv_ids: DataFrame | None = None, **extra_columns: Column
) -> DataFrame:
    """Normalize `turns` to the four standard columns plus any `extra_columns`.

    A placeholder row of nulls is added for each id in `conv_ids`, so that conversations with no
    turns still appear after a `groupBy`.
    """
    conv_id = col("conv_id").cast("bigint").alias("conv_id")
    rows = turns.select(
        conv_id,
        col("turn").cast("bigint").alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
        *(value.alias(name) for name, value in extra_columns.items()),
    )
    if conv_ids is not None:
        rows = rows.unionByName(
            conv_ids.select(conv_id).distinct(), allowMissingColumns=True
        )
    return rows.filter(col("conv_id").isNotNull())


def number_turns(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """Return the `build_turn_rows` output with each turn's zero-based position in `place`.

    Positions are per conversation. Ties on `turn` are broken by role, then text.
    """
    short_turns, long_turns = split_by_length(
        build_turn_rows(turns), TURN_ORDER, segment_turns
    )
    position = row_number().over(Window.partitionBy("conv_id").orderBy(*TURN_ORDER)) - 1
    numbered = short_turns.withColumn("place", position.cast("bigint"))
    return numbered if long_turns is None else numbered.unionByName(long_turns)


def split_by_length(
    rows: DataFrame, order_by: Sequence[str], segment_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split the `build_turn_rows` output into short and long conversations.

    Short conversations have fewer than `segment_turns` turns. Long ones get a `place` column
    numbered by `order_by`, or are returned as None if there are none. The last column in `order_by`
    must be null only for placeholder rows.
    """
    if segment_turns < 1:
        raise ValueError("a segment must hold a turn")
    turns = rows.filter(isnotnull(order_by[-1]))
    turn_counts = turns.groupBy("conv_id").count()
    long_ids = materialize(
        turn_counts.filter(col("count") >= segment_turns).drop("count"), "long-ids"
    )
    if long_ids.isEmpty():
        return rows, None
    long_turns = skew_aware_join(turns, long_ids, ["conv_id"], "left_semi")
    return skew_aware_join(
        rows, long_ids, ["conv_id"], "left_anti"
    ), _number_turns_by_range(long_turns, order_by)


def segment_index(segment_turns: int) -> Column:
    """Return the index of the segment that contains the row's `place`."""
    return call_function("div", col("place"), lit(segment_turns)).alias("segment")


def turn_digest() -> Column:
    """Return the SHA-256 digest of a turn's role and text."""
    return unhex(sha2(concat(octet_length("role"), lit(":"), "role", "text"), 256))


def in_order(*fields: str) -> Column:
    """Aggregate `build_turn_rows` output into a sorted array of structs of `turn` and `fields`."""
    is_turn = isnotnull(fields[0])
    return sort_array(collect_list(when(is_turn, struct("turn", *fields))))


def _number_turns_by_range(turns: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Number turns within each range partition, then apply offsets based on partition row counts.

    Including the input partition id in the sort key lets duplicate turns spread across partitions.
    """
    ordered = turns.withColumn("range", spark_partition_id()).orderBy(
        "conv_id", *order_by, "range"
    )
    index_columns = {
        "range": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    numbered = materialize(ordered.withColumns(index_columns), "long-conversations")
    partition_stats = numbered.groupBy("conv_id", "range").agg(
        count("*").alias("size"), F.max("place").alias("last")
    )
    running_total = F.sum("size").over(Window.partitionBy("conv_id").orderBy("range"))
    offsets = partition_stats.select(
        "conv_id", "range", (running_total - 1 - col("last")).alias("shift")
    )
    with_offsets = numbered.join(
        materialize(offsets, "range-shifts"), ["conv_id", "range"]
    )
    return with_offsets.withColumn("place", col("place") + col("shift")).drop(
        "range", "shift"
    )
