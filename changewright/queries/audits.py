"""Data quality checks and repairs for the pipe-delimited provider and policy feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from changewright.jobs.screening import drop_resent_job, repair_job
from changewright.operators import file_audits, key_audits, wide
from changewright.operators.records import cleanse_table
from changewright.queries.warehouse import (
    POLICIES,
    POLICY_IMAGES,
    POLICY_WIDTH,
    PROVIDER_IMAGES,
    PROVIDER_MIDPOINT,
    PROVIDER_WIDTH,
    PROVIDERS,
    Warehouse,
)
from changewright.sinks.files import OUTCOME_COLUMN, write_table
from changewright.sources.records import full_lines, read_records


def file_width_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per file, the lines that would be silently padded or truncated to the feed's width."""
    warehouse = Warehouse(spark, data_dir)
    providers_df, policies_df = (
        file_audits.audit_line_widths(warehouse.files(feed).lines(), width).select(
            lit(feed).alias("feed"), "*"
        )
        for feed, width in (("provider", PROVIDER_WIDTH), ("policy", POLICY_WIDTH))
    )
    return providers_df.unionByName(policies_df)


def cleansing_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the cleansing rule changes each provider field."""
    lines_df = Warehouse(spark, data_dir).files("provider").lines()
    return file_audits.measure_cleansing_impact(lines_df, PROVIDER_WIDTH)


def find_image_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer where the after image starts from the provider update records."""
    lines_df = Warehouse(spark, data_dir).files("provider").lines()
    return file_audits.find_image_width(lines_df, PROVIDER_WIDTH)


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provider files that were delivered more than once."""
    lines_df = Warehouse(spark, data_dir).files("provider").numbered_lines()
    return file_audits.find_duplicate_files(lines_df)


def drop_resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate provider changes, flagging those with conflicting duplicates."""
    warehouse = Warehouse(spark, data_dir)
    output_path = warehouse.output("first-copies")
    return drop_resent_job(
        spark, warehouse.files("provider"), output_path, PROVIDER_WIDTH
    )


def repair_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair provider records that were split by embedded newlines or pipes."""
    warehouse = Warehouse(spark, data_dir)
    output_path = warehouse.output("repaired")
    return repair_job(
        spark, warehouse.files("provider"), output_path, PROVIDER_WIDTH
    ).drop(OUTCOME_COLUMN)


def key_hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct provider keys that have the same hash."""
    lines_df = full_lines(
        Warehouse(spark, data_dir).files("provider").lines(), PROVIDER_WIDTH
    )
    records_df = cleanse_table(read_records(lines_df, PROVIDER_WIDTH))
    return key_audits.find_hash_collisions(records_df, PROVIDER_IMAGES, PROVIDERS.key)


def hash_migration_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map provider midpoint hashes to the hashes of the actual primary keys."""
    warehouse = Warehouse(spark, data_dir)
    records_df = cleanse_table(
        read_records(warehouse.files("provider").lines(), PROVIDER_WIDTH)
    )
    mapping_df = key_audits.build_hash_migration_map(
        records_df, PROVIDER_MIDPOINT, PROVIDER_IMAGES
    )
    return write_table(mapping_df, warehouse.output("hash-map"))


def wide_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the column values that changed in each policy update."""
    lines_df = Warehouse(spark, data_dir).files("policy").numbered_lines()
    return wide.find_changed_cells(lines_df, POLICY_IMAGES, POLICIES.key)


def wide_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-null counts and an inferred type for each of the 1,180 policy columns."""
    return wide.profile_columns(
        Warehouse(spark, data_dir).files("policy").lines(), POLICY_IMAGES
    )


def approx_wide_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each policy column."""
    lines_df = Warehouse(spark, data_dir).files("policy").lines()
    return wide.estimate_column_cardinality(lines_df, POLICY_IMAGES)
