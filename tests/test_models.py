"""Tests for the models, evaluated on held-out data."""

import json
import random
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from changewright.models import deliveries, suspect_updates, volume
from changewright.queries import monitoring
from changewright.queries.change_log_sql import CLAIM_RECORDS
from changewright.queries.warehouse import Warehouse
from tests.logs import ITEMS, NULL_IMAGE, Change, make_changes_df
from tests.support import to_multiset, make_df, fetch_sql_rows

MONDAY = datetime(2024, 1, 1)
SPLIT_TIME = MONDAY + timedelta(days=20)
VERDICT_SCHEMA = "seq bigint, rejected int"


def area_under_roc(scores, labels):
    negatives = sorted(scores[seq] for seq, rejected in labels if rejected != 1)
    positives = [scores[seq] for seq, rejected in labels if rejected == 1]
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / len(negatives) / len(positives)


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.6), ("sf0.1", 0.78)])
def test_scores_meet_min_auc_on_holdout(spark, data_root, scale, least_area):
    data_dir = str(data_root / scale)
    holdout_sql = f"SELECT seq FROM ({CLAIM_RECORDS}) WHERE op = 'U' AND changed_at >= '2024-02-12'"
    scores = monitoring.suspect_update_scores(spark, data_dir).collect()
    assert to_multiset(row[:1] for row in scores) == to_multiset(
        fetch_sql_rows(data_dir, holdout_sql)
    )
    assert all(0 <= row.score <= 1 for row in scores)
    labels = fetch_sql_rows(
        data_dir,
        f"SELECT seq, rejected FROM change_reviews WHERE seq IN ({holdout_sql})",
    )
    assert area_under_roc(dict(scores), labels) >= least_area


@pytest.fixture
def updates(spark):
    """Features for 30 days of synthetic updates, including duplicates and nulls.

    Every fifth update inflates the amount.
    """

    def make_update(seq):
        amount = "1000" if seq % 5 == 0 else ["11", "n/a", None][seq % 3]
        pre = ("a", "1", "new", "10")
        post = ("a", "1", [None, "paid"][seq % 2], amount)
        return Change(seq, MONDAY + timedelta(hours=2 * seq), "U", pre, post, 1)

    changes_df = make_changes_df(spark, [make_update(seq) for seq in range(360)] * 2)
    return suspect_updates.extract_update_features(
        changes_df, ITEMS, "status", "amount"
    )


def test_holdout_labels_only_affect_quality_report(spark, tmp_path, updates):
    def run_job(name, flip_holdout):
        labels = [
            (seq, int((seq % 5 == 0) != (flip_holdout and seq >= 240)))
            for seq in range(360)
        ]
        scores_df = suspect_updates.score_updates_job(
            updates,
            make_df(spark, labels, VERDICT_SCHEMA),
            SPLIT_TIME,
            str(tmp_path / name),
        )
        return to_multiset(scores_df), json.loads(
            (tmp_path / name / "quality.json").read_text()
        )

    (scores, quality), (flipped_scores, flipped_quality) = run_job(
        "true", False
    ), run_job("flipped", True)
    assert scores == flipped_scores and scores.total() == 120
    assert quality == {
        "reviewed": 120,
        "rejected": 24,
        "area_under_roc": pytest.approx(1),
    }
    assert flipped_quality["area_under_roc"] == pytest.approx(0)

    saved_model = suspect_updates.load_model(str(tmp_path / "true"))
    rescored_df = suspect_updates.score(updates.filter("seq >= 240"), saved_model)
    assert to_multiset(rescored_df.select("seq", "score")) == scores


@pytest.mark.parametrize("verdicts", [[], [(1, 0), (5, 2)], [(1, 1), (5, 1), (300, 0)]])
def test_scores_are_constant_with_fewer_than_two_training_classes(
    spark, tmp_path, updates, verdicts
):
    scores_df = suspect_updates.score_updates_job(
        updates,
        make_df(spark, verdicts, VERDICT_SCHEMA),
        SPLIT_TIME,
        str(tmp_path / "model"),
    )
    assert to_multiset(scores_df.select("score")) == to_multiset([(0.5,)] * 120)


@pytest.mark.parametrize(("scale", "most_error"), [("sf0.01", 0.7), ("sf0.1", 0.35)])
def test_forecast_beats_mean_baseline(spark, data_root, scale, most_error):
    data_dir = str(data_root / scale)
    hourly_counts_sql = """
        SELECT date_trunc('hour', changed_at), count(DISTINCT seq) FROM claim_changes GROUP BY 1"""
    volumes = dict(fetch_sql_rows(data_dir, hourly_counts_sql))
    start = monitoring.FORECAST_FROM
    mean = sum(count for hour, count in volumes.items() if MONDAY <= hour < start) / (
        7 * 168
    )

    rows = monitoring.change_volume_forecast(spark, data_dir).collect()
    forecast_hours = [start + timedelta(hours=hour) for hour in range(168)]
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (hour, volumes.get(hour, 0)) for hour in forecast_hours
    )
    error = sum(abs(row.forecast - row.actual) for row in rows)
    assert error <= most_error * sum(abs(mean - row.actual) for row in rows)


def test_forecast_learns_seasonality_without_data_leakage(spark):
    def seasonal_volume(timestamp):
        return (3 if timestamp.weekday() < 5 else 1) * (
            2 if 9 <= timestamp.hour < 17 else 0
        )

    start = MONDAY + timedelta(weeks=2)
    hours = [MONDAY + timedelta(hours=hour) for hour in range(2 * 168)]
    timestamps = [
        hour + timedelta(minutes=59)
        for hour in hours
        for _ in range(seasonal_volume(hour))
    ]
    timestamps += [start] * 500 + [MONDAY - timedelta(seconds=1)] * 500
    changes_df = make_df(
        spark, list(enumerate(timestamps)) * 2, "seq bigint, changed_at timestamp_ntz"
    )

    rows = volume.forecast_volume(changes_df, MONDAY, start, hours=200).collect()
    assert len(rows) == 200
    for row in rows:
        assert row.actual == (500 if row.hour_start == start else 0)
        assert row.forecast == pytest.approx(seasonal_volume(row.hour_start))
    with pytest.raises(ValueError, match="at least a week"):
        volume.forecast_volume(changes_df, MONDAY, MONDAY + timedelta(days=6))


def test_injected_file_anomalies_are_flagged_with_expected_reasons(spark):
    rng = random.Random(1)
    changes, landings = [], []

    def add_file(
        file_id,
        size=None,
        delete_rate=0.05,
        null_rate=0.05,
        delay=None,
        in_landing_log=True,
    ):
        for _ in range(rng.randint(80, 160) if size is None else size):
            op = "D" if rng.random() < delete_rate else rng.choice("IUU")
            values = [None if rng.random() < null_rate else "x" for _ in range(2)]
            post = NULL_IMAGE if op == "D" else ("a", "1", *values)
            changes.append(Change(len(changes), MONDAY, op, NULL_IMAGE, post, file_id))
        if in_landing_log:
            landed_at = MONDAY + timedelta(seconds=delay or rng.randint(60, 300))
            landings.append((file_id, f"{file_id}.csv", landed_at))

    for file_id in range(60):
        add_file(file_id, in_landing_log=file_id > 0)
    add_file(100, size=3000)
    add_file(101, size=0)
    add_file(102, delete_rate=0.3)
    add_file(103, null_rate=0.9)
    add_file(104, delay=200_000)

    landing_log_df = make_df(
        spark, landings, "file_id bigint, path string, landed_at timestamp_ntz"
    )
    files_df = deliveries.detect_file_anomalies(
        make_changes_df(spark, changes), ITEMS, landing_log_df
    )
    assert files_df.count() == 65
    assert {
        row.file_id: row.reasons for row in files_df.filter("unusual").collect()
    } == {
        100: ["size"],
        101: ["size"],
        102: ["delete_share"],
        103: ["null_share"],
        104: ["delay"],
    }


def test_anomalies_are_rare_and_include_all_files_over_a_day_late(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    files_df = monitoring.unusual_files(spark, data_dir)
    assert files_df.count() >= Warehouse(spark, data_dir).landing_log("claim").count()
    assert 0 < files_df.filter("unusual").count() < 0.1 * files_df.count()
    assert files_df.filter((col("delay_seconds") > 86_400) & ~col("unusual")).isEmpty()
