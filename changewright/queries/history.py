"""Version history (SCD Type 2) and key lineage queries for claims and members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changewright.layout import INSERT, UPDATE
from changewright.operators import history, lineage
from changewright.operators.change_log import after_image
from changewright.queries.warehouse import CLAIMS, MEMBERS, Warehouse
from changewright.sinks.files import write_table
from changewright.streaming.tables import StreamingHistory

# Member columns that determine the value of a claim.
COVERAGE_COLUMNS = ("state", "plan_code")


def claim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 claim history: one row per version, with its validity interval."""
    warehouse = Warehouse(spark, data_dir)
    changes = warehouse.normalized("claim_changes")
    snapshot = warehouse.normalized("claim_base")
    versions = history.build_version_history(changes, CLAIMS, snapshot)
    return write_table(versions, warehouse.output("history"))


def member_tracked_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 member history, tracking only state and plan changes."""
    warehouse = Warehouse(spark, data_dir)
    periods = history.build_tracked_history(
        warehouse.normalized("member_changes"), MEMBERS, COVERAGE_COLUMNS
    )
    return write_table(periods, warehouse.output("coverage"))


def claims_with_member_at_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each claim insert and update to its member's state and plan as of that log position."""
    warehouse = Warehouse(spark, data_dir)
    claims = warehouse.normalized("claim_changes").filter(
        col("op").isin(INSERT, UPDATE)
    )
    return history.join_as_of(
        claims.select("seq", *after_image(CLAIMS.only("member_no"))),
        warehouse.normalized("member_changes"),
        MEMBERS.only(*COVERAGE_COLUMNS),
        set_by="member_seq",
    )


def member_number_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each member number change to the final member number."""
    changes = Warehouse(spark, data_dir).normalized("member_changes")
    return lineage.build_key_lineage(changes, "member_no")


def orphan_claim_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current claims with no matching member and trace the member's latest number."""
    warehouse = Warehouse(spark, data_dir)
    member_changes = warehouse.normalized("member_changes")
    claims = history.join_current(
        warehouse.normalized("claim_changes"),
        CLAIMS.only("member_no"),
        member_changes,
        MEMBERS.only(),
        warehouse.normalized("claim_base"),
    )
    orphans = claims.filter("orphan").drop("orphan")
    return lineage.trace_orphan_references(orphans, member_changes, MEMBERS).drop(
        "last_seq"
    )


def member_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a stable group ID to each set of member numbers linked by key changes."""
    warehouse = Warehouse(spark, data_dir)
    groups = lineage.find_identity_groups(
        warehouse.normalized("member_changes"), "member_no"
    )
    return write_table(groups, warehouse.output("identities"))


def stream_member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the SCD Type 2 member history from a stream with late-arriving records."""
    warehouse = Warehouse(spark, data_dir)
    member_history = StreamingHistory(
        spark, warehouse.output("member-history"), MEMBERS
    )
    member_history.follow(warehouse.stream("member_changes")).awaitTermination()
    return member_history.rows()
