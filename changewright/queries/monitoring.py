"""Replication monitoring queries: change volume, lag, reconciliation and anomaly detection."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from changewright.models import deliveries, suspect_updates, volume
from changewright.operators import monitoring
from changewright.queries.warehouse import CLAIMS, Warehouse
from changewright.streaming.tables import HourlyCounts

BUSIEST_KEY_COUNT = 100
LOG_START_AT = datetime(2024, 1, 1)
FORECAST_FROM = datetime(2024, 2, 19)
SCORE_FROM = datetime(2024, 2, 12)


def daily_operation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for the claim and member feeds by day and operation."""
    warehouse = Warehouse(spark, data_dir)
    return monitoring.daily_operation_counts(
        {feed: warehouse.cleansed(f"{feed}_changes") for feed in ("claim", "member")}
    )


def busiest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 claim keys by change count."""
    changes = Warehouse(spark, data_dir).cleansed("claim_changes")
    return monitoring.find_hot_keys(changes, CLAIMS, BUSIEST_KEY_COUNT)


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claim changes that arrived after a newer change to the same claim."""
    warehouse = Warehouse(spark, data_dir)
    changes = warehouse.cleansed("claim_changes")
    return monitoring.find_late_records(changes, CLAIMS, warehouse.raw("landed_files"))


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each claim file's loaded record count with the count declared in the manifest."""
    warehouse = Warehouse(spark, data_dir)
    changes = warehouse.raw("claim_changes")
    return monitoring.reconcile_manifest(changes, warehouse.landing_log("claim"))


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct claims changed per day and per trailing week, for merge sizing."""
    changes = Warehouse(spark, data_dir).cleansed("claim_changes")
    return monitoring.approx_changed_keys(changes, CLAIMS)


def approx_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of claim replication lag, from commit to file arrival."""
    warehouse = Warehouse(spark, data_dir)
    return monitoring.replication_lag(
        warehouse.raw("claim_changes"), warehouse.raw("landed_files")
    )


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain claim change counts by hour and operation from a stream."""
    warehouse = Warehouse(spark, data_dir)
    counts = HourlyCounts(spark, warehouse.output("hourly-counts"))
    counts.follow(warehouse.stream("claim_changes")).awaitTermination()
    return counts.rows()


def change_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a week of hourly claim change volume from prior weeks, alongside the actuals."""
    changes = Warehouse(spark, data_dir).raw("claim_changes")
    return volume.forecast_volume(changes, LOG_START_AT, FORECAST_FROM)


def suspect_update_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each recent claim update is to be wrong, using past reviews as labels."""
    warehouse = Warehouse(spark, data_dir)
    changes = warehouse.normalized("claim_changes")
    features = suspect_updates.extract_update_features(
        changes, CLAIMS, "status", "amount"
    )
    return suspect_updates.score_updates_job(
        features,
        warehouse.raw("change_reviews"),
        SCORE_FROM,
        warehouse.output("suspect-updates"),
    )


def unusual_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each claim file and flag outliers in size, operation mix, null rate or lag."""
    warehouse = Warehouse(spark, data_dir)
    changes = warehouse.normalized("claim_changes")
    return deliveries.detect_file_anomalies(
        changes, CLAIMS, warehouse.landing_log("claim")
    )
