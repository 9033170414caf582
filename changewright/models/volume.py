"""Forecasting of hourly change volume from weekly seasonality."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    hour,
    inline,
    struct,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from changewright.functions.times import (
    truncate_to_hour,
    add_hours,
    timestamp_ntz_literal,
)

HOURS_PER_WEEK = 168
# Observation weights decay exponentially, halving every three weeks.
HALF_LIFE_HOURS = 3 * HOURS_PER_WEEK
# Weighted record count at which an hour of the week's own average and the profile get equal weight.
PROFILE_WEIGHT = 1000
# Further digits would vary with floating-point summation order.
FORECAST_DECIMALS = 6


def forecast_volume(
    changes: DataFrame,
    train_start: datetime,
    forecast_start: datetime,
    hours: int = HOURS_PER_WEEK,
) -> DataFrame:
    """Return hourly `forecast` and `actual` change counts for `hours` hours from `forecast_start`.

    Trains only on [`train_start`, `forecast_start`), weighting recent hours more heavily. The
    smoothed profile is each weekday's total times each hour's share of a day. Sparse feeds rely on
    this profile, while high-volume feeds shift each hour of the week towards its own average.

    After the hourly aggregation, all steps process one row per hour, regardless of the log's size.
    """
    training_hours = (forecast_start - train_start) // timedelta(hours=1)
    if training_hours < HOURS_PER_WEEK:
        raise ValueError("a weekly rhythm takes at least a week to learn")
    forecast_end = forecast_start + timedelta(hours=hours)
    changed_at = col("changed_at")
    hourly_counts_df = (
        changes.filter(
            (changed_at >= timestamp_ntz_literal(train_start))
            & (changed_at < timestamp_ntz_literal(forecast_end))
        )
        .groupBy(truncate_to_hour(changed_at).alias("hour_start"))
        .agg(count_distinct("seq").alias("volume"))
    )
    offset, volume = col("id"), col("volume")
    calendar_df = changes.sparkSession.range(
        -training_hours, hours, numPartitions=1
    ).withColumn("hour_start", add_hours(timestamp_ntz_literal(forecast_start), offset))
    series_df = calendar_df.join(hourly_counts_df, "hour_start", "left").withColumns(
        {
            "volume": zeroifnull(volume),
            "day": weekday("hour_start"),
            "hour": hour("hour_start"),
        }
    )

    decay_weight = when(offset < 0, F.pow(2.0, offset / HALF_LIFE_HOURS))
    hour_of_week_df = series_df.groupBy("day", "hour").agg(
        (F.sum(decay_weight * volume) / F.sum(decay_weight)).alias("average"),
        F.sum(decay_weight * volume).alias("evidence"),
        collect_list(when(offset >= 0, struct("hour_start", volume))).alias("ahead"),
    )
    day_window = Window.partitionBy("day")
    hour_window = Window.partitionBy("hour")
    with_totals_df = hour_of_week_df.withColumn(
        "hour_total", F.sum("average").over(hour_window)
    )
    share_of_day = zeroifnull(
        try_divide("hour_total", F.sum("hour_total").over(day_window))
    )
    smoothed_profile = F.sum("average").over(day_window) * share_of_day
    blend_weight = col("evidence") / (col("evidence") + PROFILE_WEIGHT)
    forecast = F.round(
        blend_weight * col("average") + (1 - blend_weight) * smoothed_profile,
        FORECAST_DECIMALS,
    )
    return (
        with_totals_df.select("ahead", forecast.alias("forecast"))
        .select(inline("ahead"), "forecast")
        .select("hour_start", volume.alias("actual"), "forecast")
    )
