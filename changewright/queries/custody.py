"""Data lifecycle queries: event publishing, file archiving and personal data erasure."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnotnull, lit, when

from changewright.jobs.erasure import erase_job
from changewright.jobs.events import publish_events_job
from changewright.jobs.packs import pack_files_job
from changewright.layout import DELETE, after, before
from changewright.queries.warehouse import CLAIMS, Warehouse
from changewright.sinks.versioned import VersionedTable

EVENT_CHANNELS = 256
PACKED_FEEDS = ("provider", "roster", "policy")
PACK_BYTES = 2 * 1024**2
MEMBER_LOG = "member_changes"
CLAIM_LOG = "claim_changes"
CLAIM_UNLOADS = ("claim_base", "claim_audit")


def publish_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish claim changes as numbered JSON events across 256 channels and read them back."""
    warehouse = Warehouse(spark, data_dir)
    changes_df = warehouse.raw(CLAIM_LOG)
    output_path = warehouse.output("events")

    def image_to_array(image: str) -> Column:
        values = array(*(col(image)[name] for name in CLAIMS.columns))
        return when(isnotnull(image), values).alias(f"{image}_image")

    events_df = publish_events_job(
        changes_df, CLAIMS, EVENT_CHANNELS, output_path
    ).events()
    header_cols = ("channel", "event_no", "seq", "changed_at", "op", "pk_hash")
    return events_df.select(
        *header_cols, image_to_array("before"), image_to_array("after")
    )


def pack_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the files of three feeds and return each file's size and checksum as read back."""
    warehouse = Warehouse(spark, data_dir)

    def archive_feed(feed: str) -> DataFrame:
        index_df = pack_files_job(
            spark, warehouse.files(feed), warehouse.output(feed), PACK_BYTES
        )
        return index_df.select(lit(feed).alias("feed"), "*")

    return reduce(DataFrame.union, map(archive_feed, PACKED_FEEDS))


def erase_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted members from stored tables; return the remaining member numbers and notes."""
    warehouse = Warehouse(spark, data_dir)
    store = VersionedTable(spark, warehouse.output("records"))
    table_names = (MEMBER_LOG, CLAIM_LOG, *CLAIM_UNLOADS)
    store.commit(append={name: warehouse.raw(name) for name in table_names})
    deletes_df = warehouse.normalized(MEMBER_LOG).filter(col("op") == DELETE)
    deleted_members_df = deletes_df.select(col("pre_member_no").alias("member_no"))
    erase_job(store, deleted_members_df, MEMBER_LOG, "member_no", cleared=["note"])

    def read_remaining_pii(table_name: str) -> DataFrame:
        pii_cols = ["member_no", "note"]
        rename_map = {
            "seq": "record_id",
            "row_id": "record_id",
            **dict(zip(pii_cols, after(pii_cols))),
        }
        df = store.read(table_name).withColumnsRenamed(rename_map)
        output_cols = (
            (
                col(col_name)
                if col_name in df.columns
                else lit(None).cast("string").alias(col_name)
            )
            for col_name in (*before(pii_cols), *after(pii_cols))
        )
        return df.select(lit(table_name).alias("source"), "record_id", *output_cols)

    return reduce(DataFrame.union, map(read_remaining_pii, table_names))
