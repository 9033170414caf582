"""Rollback of bad files that have already been merged into a replica."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit

from changewright.jobs.replica import INITIAL_LOAD, REPLAYED, WITHDRAWN_FILES, Replica
from changewright.operators.records import cleanse_table
from changewright.operators.replay import (
    EXISTED,
    PRESENT,
    to_key_events,
    compute_net_changes,
    newest_events,
)
from changewright.plans.scratch import materialize
from changewright.plans.skew import skew_aware_join
from changewright.sinks.versioned import ROWS

CORRECTIONS = "corrections"


def find_count_mismatches(
    changes_df: DataFrame, landing_log_df: DataFrame
) -> DataFrame:
    """Return the `file_id`s whose distinct change count differs from the declared row count."""
    counts_df = changes_df.groupBy("file_id").agg(
        count_distinct("seq").alias("records")
    )
    joined_df = counts_df.join(landing_log_df, "file_id")
    return joined_df.filter(col("declared_rows") != col("records")).select("file_id")


def back_out_job(
    replica: Replica, files_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Roll back `replica` to the state it would have without the `file_id`s in `files_df`.

    `changes_df` must contain all raw records merged into the replica. Only the keys affected by
    the files are replayed, starting from the replica's initial load, and written as an overriding
    layer. That layer, the withdrawn files and the corrections are committed atomically. Files that
    were already backed out are a no-op. Returns the corrections from all runs: the key, `op` and
    new values of each changed row, with the table `version` that changed it.

    If `changes_df` is missing a record that the replica still stores for an affected key, the
    replay would lose it, so the job fails without committing. A file with no records in
    `changes_df` is excluded from later merges and backed out by the first run given its records.
    """
    store, table = replica.store, replica.table
    key_columns = list(table.key)
    provided_files_df = (
        changes_df.select("file_id").distinct().withColumn(REPLAYED, lit(True))
    )
    withdrawn_df = files_df.select("file_id").dropna().distinct()
    files_df = withdrawn_df.join(provided_files_df, "file_id", "left").fillna(
        {REPLAYED: False}
    )
    if store.holds(WITHDRAWN_FILES):
        withdrawn_df = withdrawn_df.union(
            store.read(WITHDRAWN_FILES).select("file_id")
        ).distinct()
        files_df = files_df.subtract(store.read(WITHDRAWN_FILES))
        if files_df.isEmpty():
            return store.read(CORRECTIONS)
    files_df = store.stage(files_df, WITHDRAWN_FILES)
    withdrawn_df = materialize(withdrawn_df, "withdrawn")

    events_df = to_key_events(
        cleanse_table(changes_df, empty_as_null=True), table, ["seq", "file_id"]
    )
    bad_events_df = skew_aware_join(events_df, files_df.rows, ["file_id"], "left_semi")
    affected_keys_df = materialize(
        bad_events_df.select(*key_columns).distinct(), "touched-keys"
    )
    stored_df = materialize(replica.stored_events(affected_keys_df), "touched-events")
    _require_merged_records_present(stored_df, changes_df)
    valid_df = skew_aware_join(events_df, withdrawn_df, ["file_id"], "left_anti").drop(
        "file_id", EXISTED
    )
    # Seed each key with a tombstone older than any event, so keys with no other events are deleted.
    history_df = affected_keys_df.withColumn(PRESENT, lit(False))
    if store.holds(INITIAL_LOAD):
        initial_df = (
            store.read(INITIAL_LOAD)
            .select(*valid_df.columns)
            .join(affected_keys_df, key_columns, "left_semi")
        )
        history_df = initial_df.unionByName(history_df, allowMissingColumns=True)
    history_df = skew_aware_join(
        valid_df, affected_keys_df, key_columns, "left_semi", measured_on=events_df
    ).unionByName(history_df, allowMissingColumns=True)
    corrected_layer = store.stage(
        replica.stamped(newest_events(history_df, table), overriding=True)
    )

    corrections_df = compute_net_changes(
        newest_events(stored_df, table), corrected_layer.rows, table
    )
    version = lit(store.latest.number + 1).cast("bigint")
    versioned_df = corrections_df.withColumn("version", version)
    store.commit(
        append={
            ROWS: corrected_layer,
            WITHDRAWN_FILES: files_df,
            CORRECTIONS: versioned_df,
        }
    )
    replica.compact()
    return store.read(CORRECTIONS)


def _require_merged_records_present(
    stored_df: DataFrame, changes_df: DataFrame
) -> None:
    merged_df = stored_df.select("seq").dropna()
    matched_df = skew_aware_join(
        changes_df.select("seq"), merged_df, ["seq"], "left_semi"
    ).distinct()
    if missing := merged_df.join(matched_df, "seq", "left_anti").first():
        raise ValueError(
            f"record {missing.seq} was merged, but is not among the given changes"
        )
