"""Publish a change log as JSON events in ordered channels that consumers can resume by offset.

events/channel=<n>/    one event per line, each file sorted by `event_no`
offsets/               the `last_event_no` of each `channel`; written last
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, left, lit, struct, when

from changewright.filesystem import require_path_absent
from changewright.functions.columns import backquoted, column
from changewright.layout import DELETE, INSERT, OPERATIONS, SourceTable, after, before
from changewright.operators.change_log import with_change_hash
from changewright.operators.records import PK_HASH, cleanse_table
from changewright.plans.ordered import count_before, with_ordered_windows
from changewright.plans.skew import measure_skew

# Number of leading hex digits of the key hash used to assign a channel.
CHANNEL_DIGITS = 8

_JSON_OPTIONS = {
    "ignoreNullFields": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class EventLog:
    """Reader for the published events of a source `table`."""

    spark: SparkSession
    path: str
    table: SourceTable

    def events(self) -> DataFrame:
        image_schema = ", ".join(
            f"{backquoted(name)} string" for name in self.table.columns
        )
        schema = (
            f"event_no bigint, seq bigint, changed_at timestamp_ntz, op string, {PK_HASH} string,"
            f" before struct<{image_schema}>, after struct<{image_schema}>, channel int"
        )
        return self.spark.read.options(**_JSON_OPTIONS).json(
            f"{self.path}/events", schema
        )

    def resume(self, channel: int, event_no: int) -> DataFrame:
        """Read one channel's events in order, starting at `event_no`. Other channels are pruned."""
        predicate = (col("channel") == channel) & (col("event_no") >= event_no)
        return self.events().filter(predicate).orderBy("event_no")

    def offsets(self) -> DataFrame:
        """Read the last offset of each non-empty channel. Fails if publishing is incomplete."""
        return self.spark.read.json(
            f"{self.path}/offsets", "channel int, last_event_no bigint"
        )


def publish_events_job(
    changes_df: DataFrame, table: SourceTable, num_channels: int, output: str
) -> EventLog:
    """Cleanse, deduplicate and publish the inserts, updates and deletes in raw change records.

    All changes to a key go to the same channel, where events are numbered from 0 in log order.
    Inserts have no `before` image and deletes have no `after` image. A skewed channel is numbered
    and written by multiple tasks. An existing output directory is never overwritten.
    """
    if num_channels < 1:
        raise ValueError("events need at least one channel")
    require_path_absent(changes_df.sparkSession, output)
    op = col("op")
    hash_prefix = conv(left(PK_HASH, lit(CHANNEL_DIGITS)), 16, 10).cast("bigint")

    def build_image(names: list[str]) -> Column:
        return struct(
            *(column(name).alias(alias) for name, alias in zip(names, table.columns))
        )

    events_df = with_change_hash(
        cleanse_table(changes_df).filter(op.isin(*OPERATIONS)), table
    ).select(
        (hash_prefix % num_channels).cast("int").alias("channel"),
        "seq",
        "changed_at",
        "op",
        PK_HASH,
        when(op != INSERT, build_image(before(table.columns))).alias("before"),
        when(op != DELETE, build_image(after(table.columns))).alias("after"),
    )
    skew = measure_skew(events_df, ["channel"], "seq", sized_like=changes_df)
    window_columns = {"event_no": count_before()}
    numbered_df = with_ordered_windows(
        events_df.distinct(), ["channel"], ["seq"], window_columns, skew
    )
    sorted_df = numbered_df.select(
        *window_columns, *events_df.columns
    ).sortWithinPartitions("channel", "seq")
    sorted_df.write.options(**_JSON_OPTIONS).partitionBy("channel").json(
        f"{output}/events"
    )

    event_log = EventLog(changes_df.sparkSession, output, table)
    offsets_df = (
        event_log.events()
        .groupBy("channel")
        .agg(F.max("event_no").alias("last_event_no"))
    )
    offsets_df.write.json(f"{output}/offsets")
    return event_log
