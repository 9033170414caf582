"""Transformations of the claim change log for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changewright.functions.values import to_amount, to_counter, to_date
from changewright.jobs.archive import compact_log_job, export_after_images_job
from changewright.layout import after, before
from changewright.operators import change_log, replay, totals
from changewright.operators.records import PK_HASH, cleanse_table
from changewright.queries.warehouse import CLAIMS, Warehouse
from changewright.sinks.files import write_by_day, write_table
from changewright.streaming.tables import DeduplicatedChanges

COMPACT_BEFORE = "2024-02-12"
SAMPLE_ONE_IN = 16
CLAIM_TYPES = {"item_no": to_counter, "amount": to_amount, "service_date": to_date}


def export_after_images_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export cleansed after images and their key hashes to Parquet, partitioned by day."""
    warehouse = Warehouse(spark, data_dir)
    changes_df = warehouse.raw("claim_changes")
    return export_after_images_job(changes_df, CLAIMS, warehouse.output("after-images"))


def latest_change_per_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each key hash, as input to a downstream merge."""
    changes_df = Warehouse(spark, data_dir).cleansed("claim_changes")
    return change_log.latest_change_per_hash(changes_df, CLAIMS)


def daily_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one net change per claim and day, partitioned by day."""
    warehouse = Warehouse(spark, data_dir)
    net_changes_df = replay.daily_net_changes(
        warehouse.normalized("claim_changes"), CLAIMS
    )
    return write_by_day(net_changes_df, warehouse.output("daily-deltas"), "change_day")


def compact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log before `COMPACT_BEFORE` and return the remaining operations and keys."""
    warehouse = Warehouse(spark, data_dir)
    compacted_df = compact_log_job(
        spark,
        warehouse.output("log"),
        CLAIMS,
        COMPACT_BEFORE,
        warehouse.raw("claim_changes"),
    )
    keys_df = compacted_df.select(
        "seq", "changed_at", "op", *before(CLAIMS.key), *after(CLAIMS.key)
    )
    return cleanse_table(keys_df, empty_as_null=True)


def split_key_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log with each primary key update rewritten as a delete and an insert."""
    changes_df = Warehouse(spark, data_dir).cleansed("claim_changes")
    return change_log.split_key_updates(changes_df, CLAIMS)


def typed_after_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write after images as a typed table, listing the fields that failed to cast in each row."""
    warehouse = Warehouse(spark, data_dir)
    changes_df = warehouse.normalized("claim_changes")
    typed_df = change_log.typed_after_images(changes_df, CLAIMS, CLAIM_TYPES)
    return write_table(typed_df, warehouse.output("typed"))


def column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level audit trail of claim updates with the user, old value and new value."""
    return change_log.column_changes(
        Warehouse(spark, data_dir).normalized("claim_changes"), CLAIMS
    )


def key_consistent_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a test feed with the full history of 1 in 16 claims and return its after images."""
    warehouse = Warehouse(spark, data_dir)
    sample_df = change_log.sample_by_key(
        warehouse.cleansed("claim_changes"), CLAIMS, SAMPLE_ONE_IN
    )
    output_df = write_table(sample_df, warehouse.output("sample"))
    return output_df.select(
        "seq", "changed_at", "op", *change_log.after_image(CLAIMS), PK_HASH
    )


def status_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative deltas in claim count and amount per status."""
    changes_df = Warehouse(spark, data_dir).normalized("claim_changes")
    return totals.daily_deltas(changes_df, "status", "amount")


def stream_first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate claim changes from a stream with at-least-once delivery."""
    warehouse = Warehouse(spark, data_dir)
    deduplicated_table = DeduplicatedChanges(
        spark, warehouse.output("first-deliveries"), CLAIMS
    )
    deduplicated_table.follow(warehouse.stream("claim_changes")).awaitTermination()
    return deduplicated_table.rows()
