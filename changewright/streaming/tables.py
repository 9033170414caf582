"""Tables maintained incrementally from a stream of raw change records.

The stored table is the only state. Each micro-batch is pre-aggregated and then committed
atomically, so hot keys and duplicates are reduced before any shuffle, and a restart neither loses
nor duplicates data. Tables used for lookups are stored sorted, so a batch reads only the pages it
needs.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from changewright.jobs.replica import INITIAL_BATCH, Replica
from changewright.layout import SourceTable
from changewright.operators.change_log import keyed_after_images
from changewright.operators.monitoring import hourly_counts
from changewright.operators.records import cleanse_table
from changewright.operators.replay import EXISTED, PRESENT, to_key_events, newest_events
from changewright.operators.totals import merge_totals, contribution, sum_contributions
from changewright.plans.ordered import following, with_ordered_windows
from changewright.plans.scratch import IterationCheckpoint
from changewright.plans.skew import skew_aware_join
from changewright.sinks.arrangements import Sorted
from changewright.sinks.versioned import ROWS, VersionedTable
from changewright.streaming.runner import apply_to_table

TOTALS = "totals"


class StreamingTable(ABC):
    """Base class for a stored table that is updated by micro-batches of change records."""

    store: VersionedTable

    def follow(self, changes: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query that applies the `changes` stream to this table."""
        return apply_to_table(changes, self.store, self.apply, interval)

    @abstractmethod
    def apply(self, changes: DataFrame, batch: int) -> None:
        """Apply one micro-batch of changes and commit the result."""

    def rows(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        return self.store.read()

    def rearrange(self) -> None:
        """Rewrite the table if its storage layout differs from the configured one.

        The stream must be stopped first, and can then resume from its checkpoint. Idempotent.
        """
        if not self.store.is_arranged():
            self.store.rearrange({ROWS: self._as_one_layer()})

    def _as_one_layer(self) -> DataFrame:
        return self.store.read()


class StreamingReplica(StreamingTable):
    """The current rows of a source table, optionally bootstrapped from an initial load."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: SourceTable,
        unload: DataFrame | None = None,
    ):
        self._replica = Replica(spark, path, table)
        self._unload = unload
        self.store = self._replica.store
        if unload is not None:
            self._replica.create(unload)

    def apply(self, changes: DataFrame, batch: int) -> None:
        self._replica.merge(changes, batch)

    def rows(self) -> DataFrame:
        return self._replica.rows()

    def rearrange(self) -> None:
        self._replica.rearrange(self._unload)


class StreamingTotals(StreamingTable):
    """The row count and total `amount` per `group` of a source table.

    Before images are unreliable when records are lost or late, so a replica of the required
    columns is stored with the totals. Each batch retracts the stored rows that it supersedes and
    adds the new ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: SourceTable,
        group: str,
        amount: str,
        unload: DataFrame | None = None,
    ):
        self._group, self._amount = group, amount
        self._replica = Replica(
            spark, path, table.only(group, amount), _key_sorted_layout(table)
        )
        self.store = self._replica.store
        if unload is not None and not self.store.exists():
            self._commit(self._replica.initial_events(unload), INITIAL_BATCH)

    def apply(self, changes: DataFrame, batch: int) -> None:
        self._commit(self._replica.events_of(changes), batch)

    def rows(self) -> DataFrame:
        return self.store.read(TOTALS).withColumnRenamed("group", self._group)

    def _as_one_layer(self) -> DataFrame:
        return self._replica.stamped(self._replica.newest_events())

    def _commit(self, events: DataFrame, batch: int) -> None:
        layer = self.store.stage(events)
        added = when(col(PRESENT), contribution(self._group, self._amount))
        if self.store.exists():
            old = col("old")
            retracted = when(
                old[PRESENT], contribution(old[self._group], old[self._amount], -1)
            )
            deltas = sum_contributions(
                self._superseding(layer.rows), [added, retracted]
            )
            totals = merge_totals(self.store.read(TOTALS).unionByName(deltas))
        else:
            totals = sum_contributions(layer.rows, [added])
        non_empty_totals = totals.filter(col("row_count") > 0)
        self.store.commit(
            append={ROWS: layer}, replace={TOTALS: non_empty_totals}, batch=batch
        )
        self._replica.compact()

    def _superseding(self, events: DataFrame) -> DataFrame:
        """Return events newer than the stored state, each with the `old` event it replaces."""
        table = self._replica.table
        key_cols = list(table.key)
        matched_df = self.store.read_near(events).join(
            events.select(*key_cols), key_cols, "left_semi"
        )
        stored_df = newest_events(matched_df, table).select(
            *key_cols, struct("seq", PRESENT, *table.values).alias("old")
        )
        old_seq = col("old.seq")
        return events.join(stored_df, key_cols, "left").filter(
            old_seq.isNull() | (old_seq < col("seq"))
        )


class StreamingHistory(StreamingTable):
    """SCD Type 2 history: every version of each key, valid from `from_seq` until `to_seq`.

    Deletes are stored as tombstones, since they may close a version that has not arrived yet.
    A late record can only shorten a stored interval, so each batch writes just its own events and
    the intervals it shortens. When an interval is stored more than once, the shortest is correct.
    """

    def __init__(self, spark: SparkSession, path: str, table: SourceTable):
        self._table = table
        self.store = VersionedTable(spark, path, _key_sorted_layout(table))
        self._timeline = IterationCheckpoint("timeline")
        self._touched_keys = IterationCheckpoint("touched-keys")

    def apply(self, changes: DataFrame, batch: int) -> None:
        cleansed_df = cleanse_table(changes, empty_as_null=True)
        events = to_key_events(cleansed_df, self._table).drop(EXISTED)
        timeline = events.withColumn("to_seq", lit(None).cast("bigint"))
        timeline = timeline.withColumn("_stored", lit(False))
        if self.store.exists():
            timeline = timeline.unionByName(self._affected_by(events))
        merged_df = timeline.groupBy(*events.columns).agg(
            F.min("to_seq").alias("to_seq"), F.max("_stored").alias("_stored")
        )
        windowed_df = with_ordered_windows(
            self._timeline.save(merged_df),
            self._table.key,
            ["seq"],
            {"_next": following("seq")},
        )
        to_seq = least("to_seq", "_next")
        changed_df = windowed_df.filter(
            ~col("_stored") | ~to_seq.eqNullSafe(col("to_seq"))
        )
        layer = changed_df.select(*events.columns, to_seq.alias("to_seq"))
        self.store.commit(append={ROWS: layer}, batch=batch)
        self.store.compact(ROWS, _merge_version_intervals)

    def rows(self) -> DataFrame:
        versions = self._as_one_layer().filter(PRESENT)
        from_seq = col("seq").alias("from_seq")
        return versions.select(
            *self._table.key, from_seq, "to_seq", *self._table.values
        )

    def _as_one_layer(self) -> DataFrame:
        return self.store.read(reduce=_merge_version_intervals)

    def _affected_by(self, events: DataFrame) -> DataFrame:
        """Return stored intervals that are open or end after their key's earliest new event."""
        key_cols = self._table.key
        earliest_df = self._touched_keys.save(
            events.groupBy(*key_cols).agg(F.min("seq").alias("_earliest"))
        )
        matched_df = skew_aware_join(
            self.store.read_near(earliest_df), earliest_df, key_cols, "inner"
        )
        ends_after_earliest = col("to_seq").isNull() | (
            col("to_seq") > col("_earliest")
        )
        affected_df = _merge_version_intervals(matched_df).filter(ends_after_earliest)
        return affected_df.drop("_earliest").withColumn("_stored", lit(True))


class DeduplicatedChanges(StreamingTable):
    """Changes as keyed after images, deduplicated no matter how late a duplicate arrives.

    The output table doubles as the deduplication state. It is sorted by log position, so in-order
    records need no stored data to be read, and a late record needs only one page.
    """

    def __init__(self, spark: SparkSession, path: str, table: SourceTable):
        self._table = table
        self.store = VersionedTable(spark, path, Sorted(col("seq").cast("bigint")))

    def apply(self, changes: DataFrame, batch: int) -> None:
        new_changes = keyed_after_images(
            cleanse_table(changes),
            self._table,
            ["seq", "changed_at", "op"],
            ["file_id"],
        ).distinct()
        if self.store.exists():
            new_changes = new_changes.join(
                self.store.read_near(changes).select("seq"), "seq", "left_anti"
            )
        self.store.commit(append={ROWS: new_changes}, batch=batch)
        self.store.compact()


class HourlyCounts(StreamingTable):
    """Row counts by commit hour and operation. Late rows count toward their original hour."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = VersionedTable(spark, path)

    def apply(self, changes: DataFrame, batch: int) -> None:
        counts = hourly_counts(cleanse_table(changes))
        if self.store.exists():
            counts = (
                counts.unionByName(self.store.read())
                .groupBy("hour_start", "op")
                .agg(
                    F.sum("loaded_rows").alias("loaded_rows"),
                    F.max("last_seq").alias("last_seq"),
                )
            )
        self.store.commit(replace={ROWS: counts}, batch=batch)


def _key_sorted_layout(table: SourceTable) -> Sorted:
    return Sorted(xxhash64(*table.key), then=("seq",))


def _merge_version_intervals(copies: DataFrame) -> DataFrame:
    group_cols = [name for name in copies.columns if name != "to_seq"]
    return copies.groupBy(*group_cols).agg(F.min("to_seq").alias("to_seq"))
