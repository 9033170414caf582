"""Ingestion queries for the pipe-delimited provider and policy feeds."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from changewright.functions.times import timestamp_ntz_literal
from changewright.jobs import change_key as jobs
from changewright.jobs import incremental, screening
from changewright.layout import Mode
from changewright.operators.records import PK_HASH
from changewright.queries.warehouse import (
    KEY_COUNT,
    POLICY_SIDECAR,
    POLICY_WIDTH,
    PROVIDER_SIDECAR,
    PROVIDER_WIDTH,
    Warehouse,
)
from changewright.sources.readers import read_pipe_files
from changewright.sources.records import FILE_NAME_COLUMN
from changewright.streaming import files as streams

FIRST_RUN_AT = "2024-02-01"


def change_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write provider records to CSV, sliced and keyed using the midpoint layout."""
    return _run_provider_csv_job(Warehouse(spark, data_dir), Mode.MIDPOINT)


def change_key_job_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write provider after images to CSV with the hash of their actual primary key."""
    return _run_provider_csv_job(Warehouse(spark, data_dir), Mode.IMAGES)


def original_csv_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the `change_key_job` output in the legacy CSV format that existing consumers expect."""
    warehouse = Warehouse(spark, data_dir)
    provider_files = warehouse.files("provider")
    output_path = warehouse.output("providers")
    return jobs.change_key_job(
        spark, provider_files, output_path, KEY_COUNT, PROVIDER_WIDTH, legacy_form=True
    )


def wide_change_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 2,364-field policy records to CSV using the midpoint layout."""
    warehouse = Warehouse(spark, data_dir)
    return jobs.wide_change_key_job(
        spark,
        warehouse.files("policy"),
        warehouse.output("policies"),
        KEY_COUNT,
        POLICY_WIDTH,
    )


def validated_change_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate provider lines, returning each with its key hash or its quarantine reason."""
    warehouse = Warehouse(spark, data_dir)
    output_df = screening.validated_change_key_job(
        spark,
        warehouse.files("provider"),
        warehouse.output("validated"),
        KEY_COUNT,
        PROVIDER_WIDTH,
        keep_accepted_lines=True,
    )
    return output_df.select(FILE_NAME_COLUMN, "line", "reason", PK_HASH)


def incremental_change_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load provider records incrementally: one run on January's files, then two on all files."""
    warehouse = Warehouse(spark, data_dir)
    provider_files = warehouse.files("provider")
    output_path = warehouse.output("incremental")
    initial_files_df = warehouse.raw("landed_files").filter(
        col("landed_at") < timestamp_ntz_literal(FIRST_RUN_AT)
    )
    for run_no, ready_files_df in enumerate([initial_files_df, None, None], start=1):
        output_df = incremental.incremental_change_key_job(
            spark,
            provider_files,
            output_path,
            KEY_COUNT,
            PROVIDER_WIDTH,
            run_no=run_no,
            ready_files=ready_files_df,
        )
    return output_df


def multi_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the provider and policy feeds from one list of settings and union the results."""
    warehouse = Warehouse(spark, data_dir)
    feeds = [
        jobs.FeedSettings(
            "provider", warehouse.files("provider"), PROVIDER_SIDECAR, KEY_COUNT
        ),
        jobs.FeedSettings(
            "policy", warehouse.files("policy"), POLICY_SIDECAR, KEY_COUNT
        ),
    ]
    providers_df, policies_df = (
        output_df.select(lit(feed).alias("feed"), "*")
        for feed, output_df in jobs.multi_feed_job(
            spark, feeds, warehouse.output("feeds")
        ).items()
    )
    return providers_df.unionByName(policies_df).withColumnRenamed(
        "kept", "after_image"
    )


def named_pipe_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw provider records using the column names from their sidecar."""
    provider_files = Warehouse(spark, data_dir).files("provider")
    return read_pipe_files(spark, provider_files, sidecar=PROVIDER_SIDECAR)


def stream_change_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream provider after images and their key hashes to one directory as files arrive."""
    warehouse = Warehouse(spark, data_dir)
    provider_files = warehouse.files("provider")
    output_path = warehouse.output("keyed-stream")
    query = streams.stream_change_key_job(
        spark, provider_files, output_path, KEY_COUNT, PROVIDER_WIDTH
    )
    query.awaitTermination()
    return spark.read.parquet(output_path)


def _run_provider_csv_job(warehouse: Warehouse, mode: Mode) -> DataFrame:
    return jobs.change_key_job(
        warehouse.spark,
        warehouse.files("provider"),
        warehouse.output("providers"),
        KEY_COUNT,
        PROVIDER_WIDTH,
        mode=mode,
        report=sys.stderr,
    )
