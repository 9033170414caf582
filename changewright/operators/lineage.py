"""Track row lineage across primary key changes.

Chains of key changes can be arbitrarily long, so the operators are iterative, roughly halving the
remaining chain length each time. Each iteration is checkpointed to a table in the shared directory,
which keeps query plans small and tolerates executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    struct,
    when,
)

from changewright.layout import DELETE, UPDATE, SourceTable, after, before
from changewright.plans.components import connected_components
from changewright.plans.ordered import previous, with_ordered_windows
from changewright.plans.scratch import IterationCheckpoint, materialize
from changewright.plans.skew import skew_aware_join

_END_OF_LOG = 2**63 - 1


def get_key_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the distinct `seq`, `old_no` and `new_no` of updates that change the `key` column."""
    (old,), (new,) = before([key]), after([key])
    updates = changes.filter((col("op") == UPDATE) & (col(old) != col(new)))
    return updates.select(
        "seq", col(old).alias("old_no"), col(new).alias("new_no")
    ).distinct()


def build_key_lineage(changes: DataFrame, key: str) -> DataFrame:
    """Resolve each key change to the end of its chain, adding `final_no`, `final_seq` and `hops`.

    The successor of a key change is the next change whose old key equals its new key. Chains are
    resolved by pointer jumping: each unresolved link skips ahead to its successor's current target.
    """
    return _resolve_chains(get_key_changes(changes, key))


def trace_orphan_references(
    references: DataFrame, changes: DataFrame, table: SourceTable
) -> DataFrame:
    """Trace what happened to the parent of each row whose key no longer exists in `table`.

    Keys can be reused, so a reference resolves to the parent that held the key at the row's
    `last_seq` (null means the start of the log). The first key change or delete after that point
    removed the parent from the key. If there is none, the reference was already stale and resolves
    to the last parent that held the key. `fate` is 'renumbered' (with the current key in
    `final_no`), 'deleted', or 'unknown' if the key was never changed or deleted.
    """
    (key,) = table.key
    (old,), (new,) = before([key]), after([key])
    op = col("op")
    new_no = when(op == UPDATE, col(new))
    removes_key = (
        op.isin(UPDATE, DELETE) & col(old).isNotNull() & ~col(old).eqNullSafe(new_no)
    )
    key_changes = changes.filter(removes_key).select(
        "seq", col(old).alias("old_no"), new_no.alias("new_no")
    )
    removals = _resolve_chains(key_changes.distinct()).select(
        col("old_no").alias(key),
        col("seq").alias("_at"),
        struct("final_no").alias("_outcome"),
    )
    latest_removals = removals.groupBy(key).agg(
        lit(_END_OF_LOG).alias("_at"), max_by("_outcome", "_at").alias("_outcome")
    )
    timeline = (
        references.withColumn("_at", coalesce("last_seq", lit(~_END_OF_LOG)))
        .unionByName(removals.unionByName(latest_removals), allowMissingColumns=True)
        .withColumns(
            {"_backwards": bitwise_not("_at"), "_leaves": isnotnull("_outcome")}
        )
    )
    windowed = with_ordered_windows(
        materialize(timeline, "timeline"),
        [key],
        ["_backwards", "_leaves"],
        {"_next": previous("_outcome")},
    )
    final_no = col("_next.final_no")
    resolved_status = when(final_no.isNull(), "deleted").otherwise("renumbered")
    status = when(isnull("_next"), "unknown").otherwise(resolved_status)
    return windowed.filter(~col("_leaves")).select(
        *references.columns, final_no, status.alias("fate")
    )


def find_identity_groups(changes: DataFrame, key: str) -> DataFrame:
    """Label every key value in the log with the smallest key in its connected component.

    Each key change is an undirected edge between the old and new key, regardless of when it
    happened.
    """
    edges = get_key_changes(changes, key).select(
        greatest("old_no", "new_no").alias("node"),
        least("old_no", "new_no").alias("smaller"),
    )
    members = connected_components(edges).toDF(key, "group_no")
    group_sizes = members.groupBy("group_no").agg((count("*") + 1).alias("group_size"))
    grouped_keys = skew_aware_join(
        members, group_sizes, ["group_no"], "inner"
    ).unionByName(group_sizes.withColumn(key, col("group_no")))
    all_keys = changes.select(explode(array(*before([key]), *after([key]))).alias(key))
    return (
        all_keys.dropna()
        .distinct()
        .join(grouped_keys, key, "left")
        .select(
            key,
            coalesce("group_no", key).alias("group_no"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def _resolve_chains(key_changes: DataFrame) -> DataFrame:
    checkpoint = IterationCheckpoint("links")
    links = checkpoint.save(_link_successors(materialize(key_changes, "moves")))
    is_unresolved = col("next_seq").isNotNull()
    while not (unresolved_links := links.filter(is_unresolved)).isEmpty():
        targets = links.select(
            col("seq").alias("next_seq"),
            struct("final_no", "final_seq", "hops", "next_seq").alias("target"),
        )
        advanced_links = skew_aware_join(
            unresolved_links, targets, ["next_seq"], "inner"
        ).select(
            "seq",
            "old_no",
            "new_no",
            "target.final_no",
            "target.final_seq",
            (col("hops") + col("target.hops")).alias("hops"),
            "target.next_seq",
        )
        links = checkpoint.save(
            links.filter(~is_unresolved).unionByName(advanced_links)
        )
    return links.drop("next_seq")


def _link_successors(key_changes: DataFrame) -> DataFrame:
    """Link each key change to its successor by scanning each key's events in reverse `seq` order.

    A null `new_no` represents a delete, which ends the chain.
    """
    events = key_changes.withColumn(
        "number", explode(array("old_no", "new_no"))
    ).withColumn("backwards", bitwise_not("seq"))
    removal_seq = when(col("number") == col("old_no"), col("seq"))
    windowed = with_ordered_windows(
        events, ["number"], ["backwards"], {"next_seq": previous(removal_seq)}
    )
    return windowed.filter(col("number").eqNullSafe(col("new_no"))).select(
        "seq",
        "old_no",
        "new_no",
        col("new_no").alias("final_no"),
        col("seq").alias("final_seq"),
        lit(1).cast("bigint").alias("hops"),
        "next_seq",
    )
