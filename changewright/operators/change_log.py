"""Transformations on a change log that do not require replaying it."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    conv,
    count,
    inline,
    left,
    lit,
    posexplode,
    struct,
    when,
)

from changewright.functions.cleansing import cleanse_to_null
from changewright.functions.columns import all_equal, column, matching_names
from changewright.functions.keys import (
    fingerprint,
    key_hash,
    select_key_by_operation,
    key_text,
)
from changewright.functions.times import TimestampLike, timestamp_ntz_literal
from changewright.layout import (
    DELETE,
    INSERT,
    OPERATIONS,
    UPDATE,
    SourceTable,
    after,
    before,
)
from changewright.operators.records import KEY_TEXT, PK_HASH
from changewright.operators.replay import to_key_events
from changewright.plans.grouping import latest_per_key

HASH_DIGITS_FOR_SAMPLING = 8


def change_key_text(table: SourceTable) -> Column:
    """Return a change's concatenated key: the after key for inserts, otherwise the before key."""
    return key_text(select_key_by_operation("op", after(table.key), before(table.key)))


def with_change_hash(changes: DataFrame, table: SourceTable) -> DataFrame:
    """Append `pk_hash`. An update that changes the primary key is hashed on the old key."""
    return changes.withColumn(PK_HASH, fingerprint(change_key_text(table)))


def after_image(table: SourceTable) -> list[Column]:
    """Return the after-image columns, aliased to the source table's column names."""
    return [
        column(post).alias(name)
        for post, name in zip(after(table.columns), table.columns)
    ]


def keyed_after_images(
    changes: DataFrame,
    table: SourceTable,
    leading: Sequence[str],
    trailing: Sequence[str] = (),
) -> DataFrame:
    """Select the `leading` columns, the after image, the `trailing` columns and `pk_hash`."""
    hashed = with_change_hash(changes, table)
    return hashed.select(*leading, *after_image(table), *trailing, PK_HASH)


def latest_change_per_hash(changes: DataFrame, table: SourceTable) -> DataFrame:
    """Return the latest record per `pk_hash`, including deletes, with a `records` count.

    Rows are first deduplicated by key and `seq`, which also spreads a hot key across all tasks.
    """
    key = change_key_text(table).alias(KEY_TEXT)
    images = changes.select(
        key, "seq", "changed_at", "op", *after_image(table)
    ).distinct()
    latest = latest_per_key(images, [KEY_TEXT], ["seq"], records=count("*"))
    return latest.select(fingerprint(KEY_TEXT).alias(PK_HASH), *latest.columns[1:])


def sample_by_key(changes: DataFrame, table: SourceTable, one_in: int) -> DataFrame:
    """Sample about one key in `one_in` deterministically by hash, keeping all of its records."""
    if one_in < 1:
        raise ValueError(f"cannot sample one key in {one_in}")
    hash_prefix = left(col(PK_HASH), lit(HASH_DIGITS_FOR_SAMPLING))
    bucket = conv(hash_prefix, 16, 10).cast("bigint")
    return with_change_hash(changes, table).filter(
        bucket < 16**HASH_DIGITS_FOR_SAMPLING // one_in
    )


def split_key_updates(changes: DataFrame, table: SourceTable) -> DataFrame:
    """Split each primary key update into a delete and an insert; other changes stay one row.

    Deletes carry the before image and all other rows the after image. Every output row affects
    exactly one `pk_hash`, so it is safe to merge on the hash alone.
    """
    op = col("op")
    is_key_update = (op == UPDATE) & ~all_equal(before(table.key), after(table.key))
    step_ops = when(is_key_update, lit([DELETE, INSERT])).otherwise(array(op))
    exploded = changes.filter(op.isin(*OPERATIONS)).select(
        "*", posexplode(step_ops).alias("step_index", "step_op")
    )
    image_cols = [
        when(col("step_op") == DELETE, column(pre)).otherwise(column(post)).alias(name)
        for name, pre, post in zip(
            table.columns, before(table.columns), after(table.columns)
        )
    ]
    step = (col("step_index") + 1).alias("step")
    rows = exploded.select(
        "seq", step, col("step_op").alias("op"), *image_cols
    ).distinct()
    return rows.withColumn(PK_HASH, key_hash(table.key))


def column_changes(changes: DataFrame, table: SourceTable) -> DataFrame:
    """Build an audit trail with one row per update and changed column, keyed by the before key."""
    value_pairs = [
        struct(
            lit(name).alias("column_name"),
            column(pre).alias("old_value"),
            column(post).alias("new_value"),
        )
        for name, pre, post in zip(
            table.columns, before(table.columns), after(table.columns)
        )
    ]
    key_cols = [
        column(pre).alias(name) for pre, name in zip(before(table.key), table.key)
    ]
    return (
        changes.filter(col("op") == UPDATE)
        .select("seq", "changed_at", "db_user", *key_cols, inline(array(*value_pairs)))
        .filter(~all_equal(["old_value"], ["new_value"]))
        .select(
            "seq",
            "column_name",
            "changed_at",
            "db_user",
            *table.key,
            "old_value",
            "new_value",
        )
        .distinct()
    )


def typed_after_images(
    changes: DataFrame,
    table: SourceTable,
    converters: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Return the after images of inserts and updates, parsing string columns with `converters`.

    A converter returns null for invalid input; `bad_fields` lists the columns that failed to parse.
    """
    images = changes.filter(col("op").isin(INSERT, UPDATE)).select(
        "seq", *after_image(table)
    )
    typed_cols = {name: convert(name) for name, convert in converters.items()}
    bad_fields = matching_names(
        (name, column(name).isNotNull() & value.isNull())
        for name, value in typed_cols.items()
    )
    return images.distinct().withColumns({**typed_cols, "bad_fields": bad_fields})


def compact_log(
    raw_changes: DataFrame, table: SourceTable, cutoff: TimestampLike
) -> DataFrame:
    """Deduplicate the log and drop superseded records older than `cutoff`.

    An old record is retained if it is the latest one before the cutoff for any key. This preserves
    tombstones, so the compacted log replays to the same table. Input and output are uncleansed.
    """
    is_old = col("changed_at") < timestamp_ntz_literal(cutoff)
    op_and_key_cols = ["op", *before(table.key), *after(table.key)]
    old_changes = raw_changes.filter(is_old).select(
        "seq",
        *(cleanse_to_null(name).alias(name) for name in op_and_key_cols),
        struct(*map(column, raw_changes.columns)).alias("_record"),
    )
    events = to_key_events(old_changes, table.only(), carry=["seq", "_record"])
    latest = latest_per_key(
        events.select(*table.key, "seq", "_record"), table.key, ["seq"]
    )
    return (
        latest.select("_record.*").unionByName(raw_changes.filter(~is_old)).distinct()
    )
