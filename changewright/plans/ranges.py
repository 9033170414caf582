"""Convert any number of lookup values into a bounded-size range filter for Parquet pushdown."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, shiftright

from changewright.functions.columns import backquoted

MAX_RANGES = 256
# Values are grouped into about 2^CELL_BITS buckets; only their bounds are collected to the driver.
CELL_BITS = 16

Range = tuple[int, int]


def compute_covering_ranges(
    df: DataFrame, value: Column, max_ranges: int = MAX_RANGES
) -> list[Range]:
    """Return ascending inclusive ranges covering every integer `value`, split at the widest gaps."""
    values_df = df.select(value.cast("bigint").alias("value")).dropna()
    min_value, max_value = values_df.agg(F.min("value"), F.max("value")).first()
    if min_value is None:
        return []
    bucket = shiftright(
        "value", max((max_value - min_value).bit_length() - CELL_BITS, 0)
    )
    bounds_df = values_df.groupBy(bucket).agg(F.min("value"), F.max("value"))
    buckets = sorted((low, high) for _, low, high in bounds_df.collect())
    indices_by_gap = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1][1] - buckets[i][0]
    )
    split_indices = [0, *sorted(indices_by_gap[: max_ranges - 1]), len(buckets)]
    return [
        (buckets[start][0], buckets[end - 1][1])
        for start, end in pairwise(split_indices)
    ]


def in_ranges(column_name: str, ranges: Sequence[Range]) -> Column:
    """Build a binary-search predicate testing whether a column is in any of the ascending `ranges`."""
    quoted_name = backquoted(column_name)

    def build_predicate(subranges: Sequence[Range]) -> str:
        if len(subranges) == 1:
            low, high = subranges[0]
            return quoted_name + (
                f" = {low}L" if low == high else f" BETWEEN {low}L AND {high}L"
            )
        left = subranges[: len(subranges) // 2]
        right = subranges[len(subranges) // 2 :]
        pivot = f"{right[0][0]}L"
        return f"({quoted_name} < {pivot} AND {build_predicate(left)} OR {quoted_name} >= {pivot} AND {build_predicate(right)})"

    return expr(build_predicate(ranges)) if ranges else lit(False)
