"""Split a smaller table into broadcastable blocks, to search a large table without shuffling it."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

# Blocks are hash-partitioned and so vary in size. On average they fill this fraction of the limit.
TARGET_FILL_RATIO = 0.8


def iter_bounded_blocks(
    df: DataFrame, key_columns: list[str], row_size: Column, max_size: int
) -> Iterator[pa.Table]:
    """Yield all rows of `df` in blocks that are size-checked before collection, for safe broadcast.

    Excluding its largest row, no block's total `row_size` exceeds `max_size`, so one oversized row
    only enlarges its own block instead of forcing further splits. `key_columns` must uniquely
    identify each row.
    """
    total_size = df.agg(F.sum(row_size)).first()[0] or 0
    num_blocks = math.ceil(total_size / (TARGET_FILL_RATIO * max_size))
    while num_blocks > 1:
        block_sizes = df.groupBy(_block_id(key_columns, num_blocks)).agg(
            (F.sum(row_size) - F.max(row_size)).alias("rest")
        )
        if block_sizes.filter(col("rest") > max_size).isEmpty():
            break
        num_blocks *= 2
    for block_id in range(num_blocks):
        if len(
            block := df.filter(_block_id(key_columns, num_blocks) == block_id).toArrow()
        ):
            yield block


def _block_id(key_columns: list[str], num_blocks: int) -> Column:
    return pmod(xxhash64(*key_columns), num_blocks)
