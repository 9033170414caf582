"""Queries over the two full unloads (snapshot exports) of the claim table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changewright.operators import key_audits, replay, unloads
from changewright.queries.warehouse import AUDIT_TAKEN_AT, CLAIMS, Warehouse
from changewright.sinks.files import write_table


def keyed_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleansed initial load with the same key hash as its later change records."""
    warehouse = Warehouse(spark, data_dir)
    keyed_df = unloads.with_unload_key_hash(warehouse.cleansed("claim_base"), CLAIMS)
    return write_table(keyed_df, warehouse.output("initial-load"))


def key_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check how many leading columns are needed to form a unique key in the initial load."""
    unload_df = Warehouse(spark, data_dir).cleansed("claim_base")
    return key_audits.key_count_check(unload_df, CLAIMS.columns)


def unload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the initial load against the audit unload and write the resulting change records."""
    warehouse = Warehouse(spark, data_dir)
    old_df = replay.deduplicate_unload(warehouse.normalized("claim_base"), CLAIMS)
    new_df = replay.deduplicate_unload(warehouse.normalized("claim_audit"), CLAIMS)
    return write_table(
        unloads.diff_tables(old_df, new_df, CLAIMS), warehouse.output("derived-changes")
    )


def reconcile_with_unload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the audit unload and the replica as of the audit date."""
    warehouse = Warehouse(spark, data_dir)
    changes_df = warehouse.normalized("claim_changes")
    initial_df = warehouse.normalized("claim_base")
    replica_df = replay.snapshot_as_of(changes_df, CLAIMS, AUDIT_TAKEN_AT, initial_df)
    source_df = replay.deduplicate_unload(warehouse.normalized("claim_audit"), CLAIMS)
    return unloads.reconcile(replica_df, source_df, CLAIMS)


def unload_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute up to 256 bucket checksums for comparing the audit unload with another system."""
    return unloads.compute_bucket_checksums(
        Warehouse(spark, data_dir).cleansed("claim_audit"), CLAIMS
    )
