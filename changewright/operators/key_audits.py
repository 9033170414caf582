"""Checks for key uniqueness and key hash collisions."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, posexplode

from changewright.functions.columns import column
from changewright.functions.keys import KEY_SEPARATOR, NULL_KEY_PART, key_hash, key_text
from changewright.layout import RecordLayout
from changewright.operators.records import PK_HASH, record_key
from changewright.operators.wide import fill_missing_positions
from changewright.plans.filters import filter_without_pushdown
from changewright.plans.grouping import with_group_totals
from changewright.plans.scratch import materialize


def key_count_check(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute uniqueness statistics for each prefix of `columns` as a candidate key."""
    prefix_keys = array(
        *(key_text(columns[:count]) for count in range(1, len(columns) + 1))
    )
    keys = rows.select(posexplode(prefix_keys).alias("position", "key"))
    group_size = col("count")
    stats = (
        keys.groupBy("position", "key")
        .count()
        .groupBy("position")
        .agg(
            F.count("*").alias("distinct_keys"),
            count_if(group_size > 1).alias("repeated_keys"),
            F.sum(group_size - 1).alias("surplus_rows"),
            F.max(group_size).alias("largest_group"),
        )
    )
    filled_stats = fill_missing_positions(stats, len(columns)).fillna(0)
    return filled_stats.select(
        (col("position") + 1).alias("key_count"), *stats.columns[1:]
    )


def find_hash_collisions(
    records: DataFrame, layout: RecordLayout, key: Sequence[str]
) -> DataFrame:
    """Find distinct keys in cleansed records that concatenate to the same string and hash.

    A key is ambiguous only if a part is null, equals "null" or contains the separator, so only
    those keys are shuffled. Each window partition holds the possible splits of one key string, so
    its size is bounded by that string's length.
    """
    key_cols = [
        part.alias(name)
        for part, name in zip(record_key(records, layout), key, strict=True)
    ]
    is_ambiguous = reduce(
        operator.or_,
        (
            part.isNull() | (part == NULL_KEY_PART) | part.contains(KEY_SEPARATOR)
            for part in map(column, key)
        ),
    )
    candidates = filter_without_pushdown(records.select(*key_cols), is_ambiguous)
    key_counts = candidates.groupBy(*key).agg(F.count("*").alias("records"))
    hashed = key_counts.select(key_hash(key).alias(PK_HASH), *key, "records")
    counted = hashed.withColumn(
        "keys_in_hash", F.count("*").over(Window.partitionBy(PK_HASH))
    )
    return counted.filter(col("keys_in_hash") > 1)


def build_hash_migration_map(
    records: DataFrame, old_layout: RecordLayout, new_layout: RecordLayout
) -> DataFrame:
    """Map old to new key hashes for cleansed records, with the fan-out in each direction."""
    pairs = records.groupBy(
        key_hash(record_key(records, old_layout)).alias("old_hash"),
        key_hash(record_key(records, new_layout)).alias("new_hash"),
    ).agg(F.count("*").alias("records"))
    pairs = materialize(pairs, "hash-pairs")
    with_fan_out = with_group_totals(pairs, ["old_hash"], new_per_old=F.count("*"))
    return with_group_totals(
        with_fan_out, ["new_hash"], pairs, old_per_new=F.count("*")
    )
