"""Anomaly detection for a feed's delivered files.

Each metric's baseline is its median and median absolute deviation (MAD), both of which are robust
to the outliers being detected.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    signum,
    size,
    sqrt,
    when,
    zeroifnull,
)

from changewright.functions.columns import column, matching_names
from changewright.functions.times import seconds_between
from changewright.functions.values import OTHER_OPERATION, classify_operation
from changewright.layout import DELETE, INSERT, UPDATE, SourceTable, after
from changewright.plans.scratch import materialize

# Converts a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826
# Sizes and delays are compared on a log scale; a spread below 10% is unreliable, so it is clamped.
MIN_LOG_SPREAD = 0.1
DEFAULT_THRESHOLD = 4.0

SHARE_METRICS = ("insert_share", "delete_share", "other_share", "null_share")


@dataclass(frozen=True)
class Baseline:
    """A metric's median and scaled MAD. Both are None if the metric is null for every file."""

    center: float | None
    spread: float | None


def compute_file_metrics(
    changes: DataFrame, table: SourceTable, landing_log: DataFrame
) -> DataFrame:
    """Compute size, operation mix, null rate and delay per file in `landing_log` or `changes`."""
    op = classify_operation("op")
    null_count = sum(column(name).isNull().cast("int") for name in after(table.columns))
    file_stats_df = changes.groupBy("file_id").agg(
        count("*").alias("loaded_rows"),
        avg((op == INSERT).cast("int")).alias("insert_share"),
        avg((op == DELETE).cast("int")).alias("delete_share"),
        avg((op == OTHER_OPERATION).cast("int")).alias("other_share"),
        avg(when(op.isin(INSERT, UPDATE), null_count / len(table.columns))).alias(
            "null_share"
        ),
        F.max("changed_at").alias("last_change"),
    )
    return landing_log.join(file_stats_df, "file_id", "full").select(
        "file_id",
        "path",
        zeroifnull("loaded_rows").alias("loaded_rows"),
        *SHARE_METRICS,
        seconds_between("last_change", "landed_at").alias("delay_seconds"),
    )


def fit_baselines(file_metrics: DataFrame) -> dict[str, Baseline]:
    """Fit a baseline per metric from `file_metrics`, which may cover a known-good past period."""
    metrics = _variance_stabilized_metrics()
    centers = file_metrics.agg(
        *(percentile_approx(value, 0.5) for value in metrics.values())
    ).first()
    deviations = (
        F.abs(value - lit(center)) for value, center in zip(metrics.values(), centers)
    )
    spreads = file_metrics.agg(
        *(MAD_TO_SIGMA * percentile_approx(d, 0.5) for d in deviations)
    ).first()
    return {
        name: Baseline(*stats) for name, stats in zip(metrics, zip(centers, spreads))
    }


def flag_anomalous_files(
    file_metrics: DataFrame,
    baselines: Mapping[str, Baseline],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add `score`, the largest absolute z-score, and `reasons`, the metrics exceeding `threshold`.

    The spread of a share metric is floored at the sampling noise for the smaller of the baseline
    and actual row counts, so files are not flagged for random variation.
    """
    baseline_rows = expm1(lit(baselines["size"].center).cast("double"))
    sampling_noise = 0.5 / sqrt(least("loaded_rows", baseline_rows) + 0.5)
    z_scores = {}
    for name, value in _variance_stabilized_metrics().items():
        center = lit(baselines[name].center).cast("double")
        min_spread = sampling_noise if name in SHARE_METRICS else lit(MIN_LOG_SPREAD)
        spread = greatest(lit(baselines[name].spread).cast("double"), min_spread)
        z_scores[name] = F.abs(value - center) / spread
    reasons = matching_names(
        (name, z_score > threshold) for name, z_score in z_scores.items()
    )
    scored_df = file_metrics.withColumns(
        {"score": greatest(*z_scores.values()), "reasons": reasons}
    )
    return scored_df.withColumn("unusual", size("reasons") > 0)


def detect_file_anomalies(
    changes: DataFrame, table: SourceTable, landing_log: DataFrame
) -> DataFrame:
    """Score every file in a feed against baselines fitted on that same feed."""
    file_metrics = materialize(
        compute_file_metrics(changes, table, landing_log), "file-measures"
    )
    return flag_anomalous_files(file_metrics, fit_baselines(file_metrics))


def _variance_stabilized_metrics() -> dict[str, Column]:
    """Return each metric transformed so that its variance is independent of its mean.

    Shares use Anscombe's arcsine transform, which remains reliable for rare events.
    """
    row_count = col("loaded_rows")
    delay = col("delay_seconds")
    return {
        "size": log1p(row_count),
        **{
            name: asin(sqrt((col(name) * row_count + 3 / 8) / (row_count + 3 / 4)))
            for name in SHARE_METRICS
        },
        "delay": signum(delay) * log1p(F.abs(delay)),
    }
