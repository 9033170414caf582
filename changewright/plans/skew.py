"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    explode,
    expr,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from changewright.functions.columns import ColumnOrName, column

# Keys with at most this many rows are not worth the overhead of splitting.
MIN_HOT_ROWS_SETTING = "spark.changewright.minHotKeyRows"
DEFAULT_MIN_HOT_ROWS = 50_000

SLICES_PER_PARTITION = 4
MAX_SLICES = 4096
# Target maximum rows per slice. Large inputs may exceed MAX_SLICES to stay within it.
ROWS_PER_TASK = 8_000_000
SAMPLED_ROWS_PER_HOT_KEY = 1000
SKETCH_ENTRIES_PER_SLICE = 16
# Maximum number of items that Spark's approx_top_k sketch can track.
MAX_SKETCH_ENTRIES = 1_000_000
# A single task merges the sketches, so inputs estimated above this size are counted first to cap
# the sample size.
LARGE_INPUT_BYTES = 16 * 1024**3
MAX_SAMPLED_ROWS = 4_000_000

_SALT = "_salt"


@dataclass(frozen=True)
class SkewProfile:
    """A table's hot keys and the statistics used to split them.

    A key is hot if it accounts for more than 1/`slices` of all rows, so there are fewer than
    `slices` hot keys. `shares` maps each hot key's hash to its fraction of the rows. `cuts` holds
    quantiles of the ordering column. These estimates only affect partitioning: results are exact
    even if the estimates are inaccurate.
    """

    shares: Mapping[int, float]
    slices: int
    cuts: tuple[float, ...] = ()

    @property
    def hot_hashes(self) -> tuple[int, ...]:
        return tuple(sorted(self.shares))

    def is_hot(self, key_cols: Sequence[ColumnOrName]) -> Column:
        return _hash_key(key_cols).isin(*self.hot_hashes)

    def salts(self, key_cols: Sequence[ColumnOrName]) -> Column:
        """Return the salt bucket count: a power of two scaled to a hot key's share, otherwise 1."""
        hashes_by_count: dict[int, list[int]] = {}
        for key_hash, share in self.shares.items():
            count = 2 ** math.ceil(math.log2(2 * share * self.slices))
            hashes_by_count.setdefault(count, []).append(key_hash)
        cases = (
            when(_hash_key(key_cols).isin(*hashes), count)
            for count, hashes in hashes_by_count.items()
        )
        return coalesce(*cases, lit(1))


def measure_skew(
    df: DataFrame,
    key_cols: Sequence[ColumnOrName],
    order_col: ColumnOrName | None = None,
    sized_like: DataFrame | None = None,
) -> SkewProfile:
    """Estimate hot keys from a sample, plus quantiles of the numeric `order_col` if given.

    Large inputs are counted first. Pass `sized_like` to count a table with a similar number of rows
    instead: a Parquet table, or a projection of one, is counted from its footers without a scan.
    """
    sized_like = df if sized_like is None else sized_like
    slices = min(
        SLICES_PER_PARTITION * _get_sql_conf(df).numShufflePartitions(), MAX_SLICES
    )
    min_rows = int(
        df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))
    )
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / max(min_rows, 1))
    if _estimated_bytes(sized_like) > LARGE_INPUT_BYTES:
        row_count = max(sized_like.count(), 1)
        fraction = min(fraction, MAX_SAMPLED_ROWS / row_count)
        slices = min(
            max(slices, math.ceil(row_count / ROWS_PER_TASK)), MAX_SKETCH_ENTRIES // 2
        )

    max_tracked = lit(min(SKETCH_ENTRIES_PER_SLICE * slices, MAX_SKETCH_ENTRIES))
    agg_exprs = [
        F.count("*").alias("sampled"),
        call_function(
            "approx_top_k", _hash_key(key_cols), lit(slices), max_tracked
        ).alias("frequent"),
    ]
    if order_col is not None:
        percentiles = expr(
            f"array({', '.join(f'{index / slices}D' for index in range(1, slices))})"
        )
        agg_exprs.append(
            percentile_approx(column(order_col).cast("double"), percentiles).alias(
                "cuts"
            )
        )
    summary = df.sample(fraction, seed=0).agg(*agg_exprs).first().asDict()

    hot_threshold = max(summary["sampled"] / slices, min_rows * fraction)
    shares = {
        entry["item"]: entry["count"] / summary["sampled"]
        for entry in summary["frequent"] or ()
        if entry["count"] > hot_threshold
    }
    return SkewProfile(shares, slices, tuple(sorted(set(summary.get("cuts") or ()))))


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    measured_on: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` that has few rows per join key.

    Uses a plain join if `lookup_df` is within Spark's broadcast threshold. Otherwise, hot keys in
    `df` are salted and only the matching lookup rows are replicated. If `df` is expensive to
    compute twice, pass an upstream table as `measured_on` to detect hot keys there instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    join_keys = list(join_keys)
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, join_keys, how)
    skew = measure_skew(df if measured_on is None else measured_on, join_keys)
    if not skew.hot_hashes:
        return df.join(lookup_df, join_keys, how)

    lookup_keys = [column(name).cast(df.schema[name].dataType) for name in join_keys]
    salted_df = df.withColumn(
        _SALT, pmod(_deterministic_salt(df), skew.salts(join_keys))
    )
    replicated_df = lookup_df.withColumn(
        _SALT, explode(sequence(lit(0), skew.salts(lookup_keys) - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, _SALT], how).drop(_SALT)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` passes the planner's size check for a broadcast join."""
    return _estimated_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def _deterministic_salt(df: DataFrame) -> Column:
    """Return a per-row salt that is stable across task retries.

    The partition ID distinguishes identical rows in different partitions. Map and variant columns
    are excluded because they cannot be hashed.
    """
    hashable_cols = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return F.hash(spark_partition_id(), *map(column, hashable_cols))


def _hash_key(key_cols: Sequence[ColumnOrName]) -> Column:
    return xxhash64(*map(column, key_cols))


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
