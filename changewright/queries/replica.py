"""Queries that rebuild the source tables from their change logs."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from changewright.jobs.back_out import back_out_job, find_count_mismatches
from changewright.jobs.evolving import merge_layouts_job
from changewright.jobs.replica import Replica, merge_job, merge_landing_batches_job
from changewright.jobs.screening import files_to_table_job
from changewright.operators import history, replay
from changewright.queries.warehouse import (
    AUDIT_TAKEN_AT,
    CLAIMS,
    MEMBERS,
    POLICIES,
    POLICY_WIDTH,
    PROVIDERS,
    ROSTER,
    Warehouse,
)
from changewright.sinks.files import write_table
from changewright.streaming.tables import StreamingReplica, StreamingTotals

BATCH_CUTOFFS = ("2024-01-20", "2024-02-10")
SNAPSHOT_AT = "2024-02-10"
REWIND_TO = "2024-01-15"


def provider_files_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current provider table directly from its raw files."""
    warehouse = Warehouse(spark, data_dir)
    output = warehouse.output("providers")
    return files_to_table_job(
        spark, warehouse.files("provider"), output, PROVIDERS
    ).read()


def repaired_files_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current provider table, including changes recovered from malformed records."""
    warehouse = Warehouse(spark, data_dir)
    provider_files = warehouse.files("provider")
    output = warehouse.output("providers")
    return files_to_table_job(
        spark, provider_files, output, PROVIDERS, repair=True
    ).read()


def policy_files_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current policy table from raw files, with its 1,178 attributes in one array."""
    warehouse = Warehouse(spark, data_dir)
    policy_files = warehouse.files("policy")
    output = warehouse.output("policies")
    return files_to_table_job(
        spark, policy_files, output, POLICIES, width=POLICY_WIDTH
    ).read()


def merge_into_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a claim replica from the initial snapshot, merge all changes and return its rows."""
    warehouse = Warehouse(spark, data_dir)
    changes = warehouse.raw("claim_changes")
    snapshot = warehouse.raw("claim_base")
    return merge_job(
        spark, warehouse.output("claims"), CLAIMS, changes, snapshot
    ).rows()


def merge_landing_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the claim replica after each of three batches of landed files."""
    replica = _build_batched_claim_replica(Warehouse(spark, data_dir))
    snapshots = (
        replica.rows(after_batch=batch_no).select(lit(batch_no).alias("batch_no"), "*")
        for batch_no in range(1, len(BATCH_CUTOFFS) + 2)
    )
    return reduce(DataFrame.unionByName, snapshots)


def replica_batch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net changes that each batch of landed files makes to the claim replica."""
    replica = _build_batched_claim_replica(Warehouse(spark, data_dir))
    versions = map(replica.store.version_after, range(len(BATCH_CUTOFFS) + 2))
    change_feeds = (
        replica.changes(start, end).select(lit(end.batch).alias("batch_no"), "*")
        for start, end in pairwise(versions)
    )
    return reduce(DataFrame.unionByName, change_feeds)


def back_out_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back files with a record count mismatch and return the claim replica corrections."""
    warehouse = Warehouse(spark, data_dir)
    changes = warehouse.raw("claim_changes")
    snapshot = warehouse.raw("claim_base")
    replica = merge_job(spark, warehouse.output("claims"), CLAIMS, changes, snapshot)
    mismatched_files = find_count_mismatches(changes, warehouse.raw("landed_files"))
    return back_out_job(replica, mismatched_files, changes).drop("version")


def merge_evolving_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current roster from directories whose schemas add, rename and reorder columns."""
    warehouse = Warehouse(spark, data_dir)
    roster_files = warehouse.files("roster")
    output = warehouse.output("roster")
    merged = merge_layouts_job(
        spark, roster_files, output, ROSTER.key, {"academy": "school"}
    ).read()
    missing_columns = {
        name: lit(None).cast("string")
        for name in ROSTER.values
        if name not in merged.columns
    }
    return merged.withColumns(missing_columns).select(*ROSTER.columns, "last_seq")


def snapshot_as_of(
    spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AT
) -> DataFrame:
    """Return a point-in-time snapshot of the claims at `as_of`."""
    warehouse = Warehouse(spark, data_dir)
    changes = warehouse.normalized("claim_changes")
    snapshot = warehouse.normalized("claim_base")
    return replay.snapshot_as_of(changes, CLAIMS, as_of, snapshot)


def soft_delete_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest image of each claim, keeping deleted claims with a soft-delete flag."""
    warehouse = Warehouse(spark, data_dir)
    changes = warehouse.normalized("claim_changes")
    snapshot = warehouse.normalized("claim_base")
    flagged = replay.get_rows_with_soft_deletes(changes, CLAIMS, snapshot)
    return write_table(flagged, warehouse.output("claims"))


def rewind_unload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the claims as of `REWIND_TO` by rewinding the later audit snapshot."""
    warehouse = Warehouse(spark, data_dir)
    changes = warehouse.normalized("claim_changes")
    snapshot = warehouse.normalized("claim_audit")
    recovered = replay.rewind_snapshot(
        snapshot, changes, CLAIMS, REWIND_TO, AUDIT_TAKEN_AT
    )
    return write_table(recovered, warehouse.output("recovered"))


def replay_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claim changes that conflict with the table state they are applied to."""
    warehouse = Warehouse(spark, data_dir)
    changes = warehouse.normalized("claim_changes")
    snapshot = warehouse.normalized("claim_base")
    return replay.find_replay_conflicts(changes, CLAIMS, snapshot)


def current_claims_with_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join current claims to current members, flagging orphans whose member is missing."""
    warehouse = Warehouse(spark, data_dir)
    joined = history.join_current(
        warehouse.normalized("claim_changes"),
        CLAIMS.only("member_no", "status", "amount"),
        warehouse.normalized("member_changes"),
        MEMBERS.only("full_name", "state", "plan_code"),
        warehouse.normalized("claim_base"),
    )
    return write_table(joined.drop("last_seq"), warehouse.output("claims-with-members"))


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of member changes into a replica and return the current members."""
    warehouse = Warehouse(spark, data_dir)
    replica = StreamingReplica(spark, warehouse.output("members"), MEMBERS)
    replica.follow(warehouse.stream("member_changes")).awaitTermination()
    return replica.rows()


def stream_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the count and total amount of current claims by status from a stream."""
    warehouse = Warehouse(spark, data_dir)
    totals = StreamingTotals(
        spark,
        warehouse.output("totals"),
        CLAIMS,
        "status",
        "amount",
        warehouse.raw("claim_base"),
    )
    totals.follow(warehouse.stream("claim_changes")).awaitTermination()
    return totals.rows()


def _build_batched_claim_replica(warehouse: Warehouse) -> Replica:
    return merge_landing_batches_job(
        warehouse.spark,
        warehouse.output("claims"),
        CLAIMS,
        warehouse.raw("claim_changes"),
        warehouse.raw("landed_files"),
        BATCH_CUTOFFS,
        warehouse.raw("claim_base"),
    )
