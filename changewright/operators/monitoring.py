"""Replication monitoring: volumes, hot keys, lag and row count reconciliation.

A landing log has one row per delivered file: `file_id`, `path`, `landed_at` and `declared_rows`.
Change records reference their source file by `file_id`.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    row_number,
    sequence,
    when,
)

from changewright.functions.keys import fingerprint
from changewright.functions.times import (
    truncate_to_day,
    truncate_to_hour,
    timestamp_ntz_literal,
    seconds_between,
)
from changewright.functions.values import classify_operation
from changewright.layout import SourceTable
from changewright.operators.change_log import change_key_text
from changewright.operators.records import KEY_TEXT, PK_HASH
from changewright.plans.ordered import max_before, with_ordered_windows
from changewright.plans.scratch import materialize
from changewright.plans.skew import skew_aware_join, measure_skew

ALL_OPERATIONS = "all"
LAG_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# Approximate quantiles have a relative rank error of at most 1/1000.
LAG_ACCURACY = 1000
# 2^14 HyperLogLog buckets give a standard error of 0.8%.
KEY_SKETCH_PRECISION = 14


def daily_operation_counts(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals per feed, day and operation, plus an 'all' row per feed and day."""
    rows = reduce(
        DataFrame.unionByName,
        (
            changes.select(
                lit(feed).alias("feed"),
                truncate_to_day("changed_at").alias("change_day"),
                classify_operation("op").alias("op"),
                "file_id",
                "seq",
            )
            for feed, changes in feeds.items()
        ),
    )
    # Duplicates match on every column, so distinct counts are additive across files and operations.
    per_file = rows.groupBy("feed", "change_day", "op", "file_id").agg(
        count("*").alias("loaded_rows"),
        count_distinct("seq").alias("records"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    with_total = per_file.withColumn("op", explode(array("op", lit(ALL_OPERATIONS))))
    return with_total.groupBy("feed", "change_day", "op").agg(
        F.sum("loaded_rows").alias("loaded_rows"),
        F.sum("records").alias("records"),
        count_distinct("file_id").alias("files"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    )


def hourly_counts(changes: DataFrame) -> DataFrame:
    """Count delivered rows, including duplicates, per commit hour and operation."""
    return changes.groupBy(
        truncate_to_hour("changed_at").alias("hour_start"),
        classify_operation("op").alias("op"),
    ).agg(count("*").alias("loaded_rows"), F.max("seq").alias("last_seq"))


def find_hot_keys(changes: DataFrame, table: SourceTable, top_n: int) -> DataFrame:
    """Return the `top_n` key hashes by record count, with their `share` of all records."""
    records = changes.select(
        "seq", "changed_at", change_key_text(table).alias(KEY_TEXT)
    ).distinct()
    per_key = records.groupBy(KEY_TEXT).agg(
        count("*").alias("records"),
        F.min("changed_at").alias("first_at"),
        F.max("changed_at").alias("last_at"),
    )
    sort_order = [desc("records"), asc(PK_HASH)]
    top_keys = (
        per_key.withColumn(PK_HASH, fingerprint(KEY_TEXT))
        .orderBy(*sort_order)
        .limit(top_n)
    )
    total_records = records.agg(count("*")).scalar()
    return top_keys.select(
        row_number().over(Window.orderBy(*sort_order)).alias("place"),
        PK_HASH,
        "records",
        (col("records") / total_records).alias("share"),
        "first_at",
        "last_at",
    )


def find_late_records(
    changes: DataFrame, table: SourceTable, landing_log: DataFrame
) -> DataFrame:
    """Find late-arriving records that landed strictly after a newer change to the same key.

    Merging in arrival order would apply them incorrectly. Records are first aggregated to one row
    per key and landing time; only the few out-of-order arrivals are joined back.
    """
    keyed = changes.select("seq", change_key_text(table).alias(KEY_TEXT), "file_id")
    landed = materialize(_join_landing_times(keyed, landing_log), "landed-records")
    epoch_seconds = seconds_between(timestamp_ntz_literal("1970-01-01"), "landed_at")
    arrivals = landed.groupBy(KEY_TEXT, "landed_at").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )
    windowed = with_ordered_windows(
        arrivals.withColumn("clock", epoch_seconds),
        [KEY_TEXT],
        ["clock", "landed_at"],
        {"overtaken_by": max_before("last_seq")},
        measure_skew(landed, [KEY_TEXT], epoch_seconds),
    )
    late_arrivals = windowed.filter(col("overtaken_by") > col("first_seq"))
    late_arrivals = materialize(
        late_arrivals.select(KEY_TEXT, "landed_at", "overtaken_by"), "overtaken"
    )
    return (
        skew_aware_join(landed, late_arrivals, [KEY_TEXT, "landed_at"], "inner")
        .filter(col("overtaken_by") > col("seq"))
        .select(
            "seq",
            fingerprint(KEY_TEXT).alias(PK_HASH),
            "file_id",
            "landed_at",
            "overtaken_by",
        )
    )


def approx_changed_keys(
    changes: DataFrame, table: SourceTable, window_days: int = 7
) -> DataFrame:
    """Estimate distinct keys per day and per trailing window from daily HyperLogLog sketches."""
    daily = changes.groupBy(truncate_to_day("changed_at").alias("day")).agg(
        count("*").alias("loaded_rows"),
        hll_sketch_agg(change_key_text(table), KEY_SKETCH_PRECISION).alias("sketch"),
    )
    exploded = daily.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
    is_window_end = col("age") == 0
    windows = exploded.groupBy(date_add("day", "age").alias("change_day")).agg(
        F.max(when(is_window_end, col("loaded_rows"))).alias("loaded_rows"),
        F.max(when(is_window_end, hll_sketch_estimate("sketch"))).alias("keys_day"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("keys_week"),
    )
    return windows.dropna(subset="loaded_rows")


def replication_lag(changes: DataFrame, landing_log: DataFrame) -> DataFrame:
    """Compute daily commit-to-landing lag in seconds: exact maximum and approximate quantiles."""
    landed = _join_landing_times(
        changes.select("seq", "changed_at", "file_id"), landing_log
    )
    lag = seconds_between("changed_at", "landed_at")
    daily = landed.groupBy(truncate_to_day("changed_at").alias("change_day")).agg(
        count("*").alias("records"),
        F.max(lag).alias("max_lag"),
        percentile_approx(lag, list(LAG_QUANTILES.values()), LAG_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantiles = [
        get("quantiles", index).alias(name) for index, name in enumerate(LAG_QUANTILES)
    ]
    return daily.select("change_day", "records", "max_lag", *quantiles)


def reconcile_manifest(changes: DataFrame, landing_log: DataFrame) -> DataFrame:
    """Reconcile each file's loaded and distinct row counts with the sender's declared count."""
    loaded_counts = changes.groupBy("file_id").agg(
        count("*").alias("loaded_rows"), count_distinct("seq").alias("records")
    )
    files = landing_log.select("file_id", "path", "declared_rows").join(
        loaded_counts, "file_id", "full"
    )
    declared_count = col("declared_rows")
    record_count = col("records")
    status = (
        when(col("path").isNull(), "unlisted")
        .when(declared_count.isNull(), "undeclared")
        .when(record_count < declared_count, "short")
        .when(record_count > declared_count, "over")
        .when(col("loaded_rows") > record_count, "repeated")
        .otherwise("ok")
    )
    return files.fillna(0, ["loaded_rows", "records"]).withColumn("verdict", status)


def _join_landing_times(rows: DataFrame, landing_log: DataFrame) -> DataFrame:
    """Deduplicate `rows` and add `landed_at`, dropping rows from files not in the landing log."""
    landing_times = landing_log.select("file_id", "landed_at")
    return skew_aware_join(
        rows.distinct(), landing_times, ["file_id"], "inner", measured_on=rows
    )
