"""Row history and point-in-time joins for replicated tables, with `operators.replay` semantics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from changewright.layout import SourceTable
from changewright.operators.replay import (
    EXISTED,
    PRESENT,
    get_current_rows,
    to_key_events,
    with_initial_load_events,
)
from changewright.plans.ordered import (
    OrderedWindowFunction,
    count_before,
    following,
    previous,
    with_ordered_windows,
)
from changewright.plans.skew import SkewProfile, skew_aware_join, measure_skew


def measure_log_skew(changes: DataFrame, table: SourceTable) -> SkewProfile:
    """Profile a change log's hot keys. History builders recompute this unless it is passed in.

    The profile only affects partitioning, so it can be reused across histories and later runs.
    """
    return measure_skew(
        to_key_events(changes, table.only()), table.key, "seq", sized_like=changes
    )


def build_version_history(
    changes: DataFrame,
    table: SourceTable,
    unload: DataFrame | None = None,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Build an SCD Type 2 history of every row image, with its `version` and validity interval.

    The interval start is null for rows from the initial load, and the end is null for current rows.
    """
    events = to_key_events(changes, table, ["seq", "changed_at"]).drop(EXISTED)
    windowed = with_ordered_windows(
        with_initial_load_events(events.distinct(), unload, table),
        table.key,
        ["seq"],
        {"_next": _next_event(), "_older": count_before(col(PRESENT))},
        skew or measure_log_skew(changes, table),
    )
    version = (col("_older") + 1).cast("int").alias("version")
    return windowed.filter(PRESENT).select(
        *table.key, version, *table.values, *_validity_interval_columns()
    )


def build_tracked_history(
    changes: DataFrame,
    table: SourceTable,
    tracked: Sequence[str],
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Return one row per contiguous period in which a key exists with the same `tracked` values."""
    events = to_key_events(changes, table.only(*tracked), ["seq", "changed_at"]).drop(
        EXISTED
    )
    skew = skew or measure_log_skew(changes, table)
    state = struct(PRESENT, *tracked)
    with_previous = with_ordered_windows(
        events.distinct(), table.key, ["seq"], {"_was": previous(state)}, skew
    )
    state_changes = with_previous.filter(~state.eqNullSafe(col("_was"))).drop("_was")
    periods = with_ordered_windows(
        state_changes, table.key, ["seq"], {"_next": _next_event()}, skew
    )
    return periods.filter(PRESENT).select(
        *table.key, *_validity_interval_columns(), *tracked
    )


def join_as_of(
    rows: DataFrame, changes: DataFrame, table: SourceTable, set_by: str = "set_by_seq"
) -> DataFrame:
    """Join each of `rows` to the values that `table` held for its key just before its `seq`.

    `rows` must have the table's key columns and a `seq` from the same log, and are deduplicated.
    The values, and the `seq` that set them, are null if the key did not exist. Both sides are
    unioned into one timeline per key, so a row never matches more than one version.
    """
    events = to_key_events(changes, table).select(
        *table.key, "seq", struct(PRESENT, "seq", *table.values).alias("_entry")
    )
    timeline = rows.unionByName(events, allowMissingColumns=True)
    # Rows sort before change events with the same seq, so they only match strictly earlier events.
    flagged = timeline.distinct().withColumn("_is_entry", col("_entry").isNotNull())
    windowed = with_ordered_windows(
        flagged,
        table.key,
        ["seq", "_is_entry"],
        {"_seen": previous("_entry")},
        measure_skew(timeline, table.key, "seq"),
    )
    as_of = when(col("_seen")[PRESENT], col("_seen"))
    return windowed.filter(~col("_is_entry")).select(
        *rows.columns,
        *(as_of[name].alias(name) for name in table.values),
        as_of["seq"].alias(set_by),
    )


def join_current(
    child_changes: DataFrame,
    child: SourceTable,
    parent_changes: DataFrame,
    parent: SourceTable,
    child_unload: DataFrame | None = None,
) -> DataFrame:
    """Left join the current child rows to their current parent rows.

    The child's foreign key columns must have the same names as the parent's key. A child is an
    `orphan` if they are all non-null and no parent matches. `last_seq` identifies the child's
    latest change.
    """
    children = get_current_rows(child_changes, child, child_unload)
    parents = get_current_rows(parent_changes, parent).withColumnRenamed(
        "last_seq", "_parent_seq"
    )
    foreign_keys = to_key_events(child_changes, child).select(*parent.key)
    if child_unload is not None:
        foreign_keys = foreign_keys.unionByName(child_unload.select(*parent.key))
    joined = skew_aware_join(
        children, parents, parent.key, "left", measured_on=foreign_keys
    )
    is_orphan = col("_parent_seq").isNull()
    for name in parent.key:
        is_orphan &= col(name).isNotNull()
    return joined.select(
        *child.columns, *parent.values, is_orphan.alias("orphan"), "last_seq"
    )


def _next_event() -> OrderedWindowFunction:
    return following(struct("seq", "changed_at"))


def _validity_interval_columns() -> list[Column]:
    return [
        col("seq").alias("from_seq"),
        col("_next.seq").alias("to_seq"),
        col("changed_at").alias("valid_from"),
        col("_next.changed_at").alias("valid_to"),
    ]
