"""Hash, diff and reconcile full table snapshots (unloads)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, count, left, lit, when

from changewright.functions.columns import all_equal, column, matching_names
from changewright.functions.keys import key_hash
from changewright.layout import DELETE, INSERT, UPDATE, SourceTable, after, before
from changewright.operators.records import (
    KEY_TEXT,
    PK_HASH,
    with_fingerprint,
    with_key_text,
)

CHECKSUM_DIGITS = 8


def with_unload_key_hash(unload: DataFrame, table: SourceTable) -> DataFrame:
    """Add `key_text` and `pk_hash` to each row, matching those of its later change records."""
    return unload.transform(with_key_text, table.key).transform(
        with_fingerprint, KEY_TEXT
    )


def diff_tables(old_df: DataFrame, new_df: DataFrame, table: SourceTable) -> DataFrame:
    """Return the change records that turn `old_df` into `new_df`.

    Both inputs must have unique keys with no null key columns.
    """
    before_cols = before(table.values)
    after_cols = after(table.values)

    def prepare_join_side(
        df: DataFrame, value_names: list[str], marker_col: str
    ) -> DataFrame:
        return df.select(*table.columns, lit(True)).toDF(
            *table.key, *value_names, marker_col
        )

    joined_df = prepare_join_side(old_df, before_cols, "_in_old").join(
        prepare_join_side(new_df, after_cols, "_in_new"), list(table.key), "full"
    )
    op = (
        when(col("_in_old").isNull(), INSERT)
        .when(col("_in_new").isNull(), DELETE)
        .when(~all_equal(before_cols, after_cols), UPDATE)
    )
    changes = joined_df.select(
        *table.key, op.alias("op"), *before_cols, *after_cols
    ).dropna(subset="op")
    return changes.withColumn(PK_HASH, key_hash(table.key))


def reconcile(
    replica_df: DataFrame, source_df: DataFrame, table: SourceTable
) -> DataFrame:
    """Report keys that are 'missing', 'extra' or 'different' in the replica.

    For 'different' keys, `differing` lists the mismatched columns.
    """
    op = col("op")
    problem = (
        when(op == INSERT, "missing").when(op == DELETE, "extra").otherwise("different")
    )
    value_names = sorted(table.values)
    mismatched_cols = matching_names(
        (name, (op == UPDATE) & ~column(pre).eqNullSafe(column(post)))
        for name, pre, post in zip(value_names, before(value_names), after(value_names))
    )
    return diff_tables(replica_df, source_df, table).select(
        *table.key, problem.alias("problem"), mismatched_cols.alias("differing")
    )


def compute_bucket_checksums(
    df: DataFrame, table: SourceTable, bucket_digits: int = 2
) -> DataFrame:
    """Compute a row count and an order-independent checksum per key hash prefix.

    Two systems can compare these instead of the full table. Each checksum sums 32-bit row hashes,
    so choose `bucket_digits` to keep buckets below two billion rows and avoid overflow.
    """
    bucket = left(key_hash(table.key), lit(bucket_digits))
    row_hash = conv(left(key_hash(table.columns), lit(CHECKSUM_DIGITS)), 16, 10).cast(
        "bigint"
    )
    return df.groupBy(bucket.alias("bucket")).agg(
        count("*").alias("row_count"), F.sum(row_hash).alias("checksum")
    )
