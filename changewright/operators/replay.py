"""Replay a CDC change log to reconstruct the source table.

Records apply in `seq` order: U or D deletes the before-image key, then I or U upserts the after
image. Other operation codes are ignored, and a key with a null column is never stored.

Replay does not need to run sequentially. Each record becomes one event per affected key, and the
state of a key is its latest event. Because this is an aggregation, a hot key is reduced to one row
per task before the shuffle, and duplicates, late records and row order do not affect the result.

Inputs must already be cleansed, with empty values converted to null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from changewright.functions.columns import all_equal, any_null, column
from changewright.functions.keys import content_digest
from changewright.functions.times import (
    TimestampLike,
    truncate_to_day,
    timestamp_ntz_literal,
)
from changewright.layout import DELETE, INSERT, UPDATE, SourceTable, after, before
from changewright.plans.grouping import latest_per_key
from changewright.plans.ordered import following, previous, with_ordered_windows
from changewright.plans.skew import measure_skew

# Whether the key exists after an event, and whether the change record implies it existed before.
PRESENT = "_present"
EXISTED = "_existed"


def to_key_events(
    changes: DataFrame,
    table: SourceTable,
    carry: Sequence[str] = ("seq",),
    *,
    keep_null_keys: bool = False,
) -> DataFrame:
    """Explode each record into one event per affected key: two for a key change, else at most one.

    Each event has the key, the `carry` columns, `_present`, `_existed` and the new values.
    """
    op = col("op")
    same_key = all_equal(before(table.key), after(table.key))
    presence_flags = (
        when((op == UPDATE) & ~same_key, lit([False, True]))
        .when(op.isin(INSERT, UPDATE), lit([True]))
        .when(op == DELETE, lit([False]))
    )
    present = col(PRESENT)
    key_cols = [
        when(present, column(post)).otherwise(column(pre)).alias(name)
        for name, pre, post in zip(table.key, before(table.key), after(table.key))
    ]
    value_cols = [
        when(present, column(post)).alias(name)
        for name, post in zip(table.values, after(table.values))
    ]
    existed = (~present | ((op == UPDATE) & same_key)).alias(EXISTED)
    events = changes.withColumn(PRESENT, explode(presence_flags)).select(
        *key_cols, *carry, PRESENT, existed, *value_cols
    )
    return events if keep_null_keys else events.filter(~any_null(table.key))


def deduplicate_unload(unload: DataFrame, table: SourceTable) -> DataFrame:
    """Return the latest unload row per key, dropping rows with a null key column."""
    valid_df = unload.filter(~any_null(table.key)).select("row_id", *table.columns)
    return latest_per_key(valid_df, table.key, ["row_id"]).drop("row_id")


def with_initial_load_events(
    events: DataFrame, unload: DataFrame | None, table: SourceTable
) -> DataFrame:
    """Add one event per row of the initial load. These have a null `seq`, so they sort first."""
    if unload is None:
        return events
    initial_events = deduplicate_unload(unload, table).withColumn(PRESENT, lit(True))
    return events.unionByName(initial_events, allowMissingColumns=True)


def newest_events(
    events: DataFrame,
    table: SourceTable,
    unload: DataFrame | None = None,
    order: Sequence[str] = ("seq",),
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the latest event per key, including deletes, merging the initial load in one shuffle.

    `per` lists additional columns to group by.
    """
    group_cols = [*per, *table.key]
    if unload is None:
        return latest_per_key(events, group_cols, order)
    initial_events = unload.filter(~any_null(table.key)).select(
        *table.columns, lit(True).alias(PRESENT), col("row_id").alias("_row_id")
    )
    all_events = events.unionByName(initial_events, allowMissingColumns=True)
    return latest_per_key(all_events, group_cols, [*order, "_row_id"]).drop("_row_id")


def get_live_rows(latest_events: DataFrame, table: SourceTable) -> DataFrame:
    """Return the non-deleted rows from `newest_events`, with each row's `seq` as `last_seq`."""
    return latest_events.filter(PRESENT).select(
        *table.columns, col("seq").alias("last_seq")
    )


def compute_net_changes(
    old_events: DataFrame, new_events: DataFrame, table: SourceTable
) -> DataFrame:
    """Diff two `newest_events` results, returning the key, `op` and new values of changed rows."""
    old_df = old_events.filter(PRESENT).select(
        *table.key, struct(*table.values).alias("_was")
    )
    new_df = new_events.filter(PRESENT).select(
        *table.key, struct(*table.values).alias("_now")
    )
    op = when(isnull("_was"), INSERT).when(isnull("_now"), DELETE).otherwise(UPDATE)
    return (
        old_df.join(new_df, list(table.key), "full")
        .filter(~col("_was").eqNullSafe(col("_now")))
        .select(*table.key, op.alias("op"), "_now.*")
    )


def get_current_rows(
    changes: DataFrame,
    table: SourceTable,
    unload: DataFrame | None = None,
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Return the table after applying all `changes`. `order` may add tiebreakers for `seq`."""
    events = to_key_events(changes, table, order).drop(EXISTED)
    return get_live_rows(newest_events(events, table, unload, order), table)


def snapshot_as_of(
    changes: DataFrame,
    table: SourceTable,
    as_of: TimestampLike,
    unload: DataFrame | None = None,
) -> DataFrame:
    """Build a snapshot from changes committed strictly before `as_of`, ignoring arrival time."""
    return get_current_rows(
        changes.filter(col("changed_at") < timestamp_ntz_literal(as_of)), table, unload
    )


def rewind_snapshot(
    unload: DataFrame,
    changes: DataFrame,
    table: SourceTable,
    as_of: TimestampLike,
    taken_at: TimestampLike,
) -> DataFrame:
    """Roll back an unload from time `taken_at` to the earlier time `as_of`.

    Replays the inverse of the log: before and after images swapped, inserts and deletes exchanged
    and the order reversed. `undone_seq` identifies the record whose before image a row came from.
    """
    op, changed_at = col("op"), col("changed_at")
    before_cols = before(table.columns)
    after_cols = after(table.columns)
    inverse_changes = changes.filter(
        (changed_at >= timestamp_ntz_literal(as_of))
        & (changed_at < timestamp_ntz_literal(taken_at))
    ).select(
        bitwise_not("seq").alias("seq"),
        when(op == INSERT, DELETE).when(op == DELETE, INSERT).otherwise(op).alias("op"),
        *(
            column(source).alias(target)
            for source, target in zip(
                before_cols + after_cols, after_cols + before_cols
            )
        ),
    )
    return get_current_rows(inverse_changes, table, unload).select(
        *table.columns, bitwise_not("last_seq").alias("undone_seq")
    )


def get_rows_with_soft_deletes(
    changes: DataFrame, table: SourceTable, unload: DataFrame | None = None
) -> DataFrame:
    """Return the latest image of every key ever stored, with `is_deleted` and `deleted_at`.

    `deleted_at` is the time of the first delete after that image was stored. Each key is first
    reduced to its latest image and its deletes, so only frequently deleted keys cause skew.
    """
    events = to_key_events(changes, table, ["seq", "changed_at"]).drop(EXISTED)
    is_delete = ~col(PRESENT)
    tagged_events = events.withColumn("_removal_seq", when(is_delete, col("seq")))
    windowed_df = with_ordered_windows(
        newest_events(tagged_events, table, unload, per=["_removal_seq"]),
        table.key,
        ["seq"],
        {"_removal": following(struct("changed_at"))},
        measure_skew(events.filter(is_delete), table.key, "seq"),
    )
    return windowed_df.filter(PRESENT).select(
        *table.columns,
        col("_removal").isNotNull().alias("is_deleted"),
        col("_removal.changed_at").alias("deleted_at"),
    )


def daily_net_changes(changes: DataFrame, table: SourceTable) -> DataFrame:
    """Return one net I, U or D per key and day, omitting keys inserted and then deleted that day."""
    dated_changes = changes.withColumn("change_day", truncate_to_day("changed_at"))
    events = to_key_events(dated_changes, table, ["change_day", "seq"])
    daily_latest = latest_per_key(
        events,
        ["change_day", *table.key],
        ["seq"],
        _existed_first=min_by(EXISTED, "seq"),
    )
    existed = col("_existed_first")
    present = col(PRESENT)
    net_op = when(existed & present, UPDATE).when(present, INSERT).otherwise(DELETE)
    return daily_latest.filter(existed | present).select(
        "change_day",
        *table.key,
        net_op.alias("net_op"),
        *table.values,
        col("seq").alias("last_seq"),
    )


def find_replay_conflicts(
    changes: DataFrame, table: SourceTable, unload: DataFrame | None = None
) -> DataFrame:
    """Find records that conflict with the prior table state, a sign of lost or misordered changes.

    `conflict` is 'insert_exists', 'missing_row' or 'stale_before'. A conflicting record is still
    applied, so each lost change is reported once. Images are only compared for equality, so they
    are hashed before the shuffle.
    """
    digest_table = SourceTable(table.key, ("_digest",))
    hashed_changes = changes.withColumns(
        {
            "_claimed": content_digest(before(table.values)),
            "post__digest": content_digest(after(table.values)),
        }
    )
    if unload is not None:
        unload = unload.withColumn("_digest", content_digest(table.values))
    events = to_key_events(
        hashed_changes, digest_table, ["seq", "op", "_claimed"], keep_null_keys=True
    )
    windowed_df = with_ordered_windows(
        with_initial_load_events(events.distinct(), unload, digest_table),
        table.key,
        ["seq"],
        {"_met": previous(struct(PRESENT, "_digest"))},
        measure_skew(events, table.key, "seq"),
    )
    prev_state = col("_met")
    row_exists = ~any_null(table.key) & prev_state[PRESENT].eqNullSafe(True)
    conflict = (
        when((col("op") == INSERT) & row_exists, "insert_exists")
        .when(col(EXISTED) & ~row_exists, "missing_row")
        .when(col(EXISTED) & (col("_claimed") != prev_state["_digest"]), "stale_before")
    )
    return windowed_df.select("seq", conflict.alias("conflict"), *table.key).dropna(
        subset="conflict"
    )
