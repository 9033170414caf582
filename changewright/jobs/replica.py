"""A persisted replica of a source table, maintained by merging change records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, when

from changewright.functions.times import TimestampLike, timestamp_ntz_literal
from changewright.layout import SourceTable, after, before
from changewright.operators.records import cleanse_table
from changewright.operators.replay import (
    EXISTED,
    PRESENT,
    to_key_events,
    compute_net_changes,
    newest_events,
    get_live_rows,
    deduplicate_unload,
)
from changewright.plans.scratch import materialize
from changewright.plans.skew import skew_aware_join
from changewright.sinks.arrangements import Bucketed, Sorted
from changewright.sinks.versioned import ROWS, Version, VersionedTable

# Batch number of the initial load. Change batches are numbered from 1.
INITIAL_BATCH = 0

INITIAL_LOAD = "initial_load"
MERGED_FILES = "merged_files"
WITHDRAWN_FILES = "withdrawn_files"
# Whether the keys of a withdrawn file have been replayed without it.
REPLAYED = "replayed"

# The table version an event was written for, and the version before which events for the same key
# are invalidated.
_VERSION = "_version"
_VOID_BEFORE = "_void_before"


class Replica:
    """A merge-on-read table that tolerates out-of-order and duplicate changes.

    It stores the latest event for each key with its `seq`, including tombstones, so a late record
    can neither overwrite a newer image nor restore a deleted row. A merge writes only the affected
    keys, as a new layer; reads take the latest event across layers, and layers are compacted as
    they accumulate. Merge cost therefore scales with the batch, not the table. Unless `sorted_by`
    is given, the layers are bucketed by key, so reads need no shuffle.
    Records from files that were backed out (see `jobs.back_out`) are never merged again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: SourceTable,
        sorted_by: Sorted | None = None,
    ):
        self.table = table
        self.store = VersionedTable(spark, path, sorted_by or Bucketed(table.key))

    def create(self, unload: DataFrame) -> None:
        """Store the raw initial load, unless the table already exists.

        Its layer is retained after compaction because back-outs need it.
        """
        if not self.store.exists():
            layer = self.store.stage(self.initial_events(unload))
            self.store.commit(
                append={ROWS: layer, INITIAL_LOAD: layer}, batch=INITIAL_BATCH
            )

    def merge(self, changes: DataFrame, batch: int | None = None) -> None:
        """Apply raw change records atomically. A `batch` that was already applied is skipped."""
        if batch is None or not self.store.has_applied(batch):
            self.store.commit(append={ROWS: self.events_of(changes)}, batch=batch)
            self.compact()

    def compact(self) -> None:
        self.store.compact(ROWS, self._newest)

    def rearrange(self, unload: DataFrame | None = None) -> None:
        """Migrate a replica stored in a different layout, or none, so that merges can continue.

        Idempotent. Rows, tombstones, batches and withdrawn files are preserved. If the initial load
        is not stored as a separate dataset, it is recovered from the first version. If that layer
        no longer exists, nothing is committed unless the raw `unload` is passed again.
        """
        store = self.store
        if store.is_arranged():
            return
        datasets = {ROWS: self.stamped(self.newest_events())}
        *_, first_version = store.history()
        if first_version.batch == INITIAL_BATCH and not store.holds(INITIAL_LOAD):
            initial_df = (
                store.read(ROWS, first_version)
                if unload is None
                else self.initial_events(unload)
            )
            datasets[INITIAL_LOAD] = initial_df
        if store.holds(WITHDRAWN_FILES):
            withdrawn_df = store.read(WITHDRAWN_FILES)
            if REPLAYED not in withdrawn_df.columns:
                datasets[WITHDRAWN_FILES] = withdrawn_df.withColumn(REPLAYED, lit(True))
        store.rearrange(datasets)

    def rows(self, after_batch: int | None = None) -> DataFrame:
        """Return the live rows with their `last_seq`, currently or as of `after_batch`."""
        version = None if after_batch is None else self.store.version_after(after_batch)
        return get_live_rows(self.newest_events(version), self.table)

    def changes(self, since: Version, until: Version | None = None) -> DataFrame:
        """Return the net changes between two versions. `until` defaults to the latest.

        The result has the key, `op` and new values of each row changed by a merge or a back-out.
        Rows that were inserted and then deleted, or reverted to their old values, are omitted. If
        `since` is the empty `Version()`, every row is an insert. If both versions share a base
        layer, only keys in the layers between them are compared, and if their bucketing matches
        there is no shuffle.
        """
        until = until or self.store.latest
        if since.number > until.number:
            raise ValueError(
                f"version {since.number} is later than version {until.number}"
            )
        new_df = self.store.read(ROWS, until)
        old_df = self.store.read(ROWS, since) if since.number else new_df.limit(0)
        if since.number and since.layers[ROWS][0] == until.layers[ROWS][0]:
            key_columns = list(self.table.key)
            affected_keys = self.store.read_added(since, until).select(*key_columns)
            old_df, new_df = (
                events.join(affected_keys, key_columns, "left_semi")
                for events in (old_df, new_df)
            )
        return compute_net_changes(
            self._newest(old_df), self._newest(new_df), self.table
        )

    def newest_events(self, version: Version | None = None) -> DataFrame:
        """Return the latest event for each key, including tombstones."""
        return self.store.read(ROWS, version, self._newest)

    def stored_events(self, keys: DataFrame) -> DataFrame:
        """Return the events for `keys` from all layers, except those invalidated by a back-out."""
        return self._valid(
            self.store.read().join(keys, list(self.table.key), "left_semi")
        )

    def initial_events(self, unload: DataFrame) -> DataFrame:
        deduplicated_df = deduplicate_unload(
            cleanse_table(unload, empty_as_null=True), self.table
        )
        null_seq = lit(None).cast("bigint").alias("seq")
        is_present = lit(True).alias(PRESENT)
        return self.stamped(
            deduplicated_df.select(
                *self.table.key, null_seq, is_present, *self.table.values
            )
        )

    def events_of(self, changes: DataFrame, per: Sequence[str] = ()) -> DataFrame:
        """Reduce raw change records to the latest event for each key within each `per` group."""
        if self.store.holds(WITHDRAWN_FILES):
            changes = skew_aware_join(
                changes, self.store.read(WITHDRAWN_FILES), ["file_id"], "left_anti"
            )
        cleansed_df = cleanse_table(changes, empty_as_null=True)
        events = to_key_events(cleansed_df, self.table, ["seq", *per]).drop(EXISTED)
        return self.stamped(newest_events(events, self.table, per=per))

    def stamped(self, events: DataFrame, *, overriding: bool = False) -> DataFrame:
        """Add the version columns. `overriding` invalidates all earlier events for these keys."""
        version = self.store.latest.number + 1
        version_columns = {
            _VERSION: version,
            _VOID_BEFORE: version if overriding else 0,
        }
        return events.withColumns(
            {name: lit(n).cast("bigint") for name, n in version_columns.items()}
        )

    def _newest(self, events: DataFrame) -> DataFrame:
        return newest_events(self._valid(events), self.table)

    def _valid(self, events: DataFrame) -> DataFrame:
        if not self.store.holds(WITHDRAWN_FILES) or _VOID_BEFORE not in events.columns:
            return events
        # Keys are unique within a layer, so each window partition has at most one row per layer.
        key_window = Window.partitionBy(*self.table.key)
        events = events.withColumn(_VOID_BEFORE, F.max(_VOID_BEFORE).over(key_window))
        return events.filter(col(_VERSION) >= col(_VOID_BEFORE))


def merge_job(
    spark: SparkSession,
    path: str,
    table: SourceTable,
    changes: DataFrame,
    unload: DataFrame | None = None,
) -> Replica:
    """Merge raw `changes` into the replica at `path`, creating it from `unload` if needed."""
    replica = Replica(spark, path, table)
    if unload is not None:
        replica.create(unload)
    replica.merge(changes)
    return replica


def merge_landing_batches_job(
    spark: SparkSession,
    path: str,
    table: SourceTable,
    changes: DataFrame,
    landing_log: DataFrame,
    cutoffs: Sequence[TimestampLike],
    unload: DataFrame | None = None,
) -> Replica:
    """Merge unprocessed files into the replica, batched by landing time.

    Batch n contains the files that landed before the n-th of the ascending `cutoffs` and are in no
    earlier batch. A final batch contains the rest, including files missing from the log. Each batch
    is committed with its file list, so a rerun after an interruption, with a larger backlog or with
    different cutoffs merges exactly the missing files. The backlog is read once and materialized
    partitioned by batch, so each merge reads only its own records.
    """
    replica = Replica(spark, path, table)
    if unload is not None:
        replica.create(unload)
    store = replica.store
    final_batch = len(cutoffs) + 1
    new_files = changes.select("file_id").distinct()
    if store.holds(MERGED_FILES):
        new_files = new_files.join(store.read(MERGED_FILES), "file_id", "left_anti")
    batch_cases = (
        when(col("landed_at") < timestamp_ntz_literal(cutoff), batch)
        for batch, cutoff in enumerate(cutoffs, start=1)
    )
    new_files = new_files.join(
        landing_log.select("file_id", "landed_at"), "file_id", "left"
    ).select("file_id", coalesce(*batch_cases, lit(final_batch)).alias("batch_no"))
    new_files = materialize(new_files, "new-files")
    null_counts_by_batch = dict(
        new_files.groupBy("batch_no").agg(count_if(isnull("file_id"))).collect()
    )
    if any(null_counts_by_batch.values()):
        raise ValueError(
            "every record needs a file_id, or it could not be merged exactly once"
        )
    pending_batches = [
        n
        for n in range(1, final_batch + 1)
        if n in null_counts_by_batch or not store.has_applied(n)
    ]
    if not pending_batches:
        return replica

    projected_df = changes.select(
        "seq", "op", "file_id", *before(table.key), *after(table.columns)
    )
    events = replica.events_of(
        skew_aware_join(projected_df, new_files, ["file_id"], "inner"), per=["batch_no"]
    )
    backlog = materialize(events, "backlog", partition_by=["batch_no"])
    for batch in pending_batches:
        in_batch = col("batch_no") == batch
        layers = {
            ROWS: backlog.filter(in_batch).drop("batch_no"),
            MERGED_FILES: new_files.filter(in_batch),
        }
        store.commit(append=layers, batch=batch)
        replica.compact()
        store.compact(MERGED_FILES)
    return replica
