"""Compare sketch-based queries with exact results, on the supplied data and on edge cases."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from changewright.queries import audits, monitoring
from changewright.queries.audits_sql import POLICY_CELLS
from changewright.queries.change_log_sql import HASHED_CLAIMS
from tests.support import fetch_sql_rows
from tests.warehouses import write_edge_case_warehouse


@pytest.fixture(params=["supplied", "odd"])
def folder(request, spark, data_root, tmp_path):
    if request.param == "supplied":
        return str(data_root / "sf0.1")
    write_edge_case_warehouse(tmp_path, seed=2)
    return str(tmp_path)


def group_pairs(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_changed_key_counts_are_within_five_percent(spark, folder):
    keys_by_day = group_pairs(
        fetch_sql_rows(
            folder, f"SELECT changed_at::DATE, pk_hash FROM ({HASHED_CLAIMS})"
        )
    )
    rows = monitoring.approx_changed_keys(spark, folder).collect()
    assert sorted(row.change_day for row in rows) == sorted(keys_by_day)
    for day, loaded_rows, daily_estimate, weekly_estimate in rows:
        weekly_keys = {
            key
            for days_ago in range(7)
            for key in keys_by_day.get(day - timedelta(days=days_ago), ())
        }
        assert loaded_rows == len(keys_by_day[day])
        assert daily_estimate == pytest.approx(
            len(set(keys_by_day[day])), rel=0.05, abs=3
        )
        assert weekly_estimate == pytest.approx(len(weekly_keys), rel=0.05, abs=3)


def test_lag_quantiles_are_within_one_percent_rank_error(spark, folder, either_plan):
    exact_sql = """
        SELECT changed_at::DATE, (epoch_us(landed_at) - epoch_us(changed_at)) / 1e6 AS lag
        FROM (SELECT DISTINCT * FROM claim_changes) JOIN landed_files USING (file_id)
        ORDER BY lag"""
    lags_by_day = group_pairs(fetch_sql_rows(folder, exact_sql))
    rows = monitoring.approx_replication_lag(spark, folder).collect()
    assert sorted(row.change_day for row in rows) == sorted(lags_by_day)
    for day, record_count, max_lag, *quantiles in rows:
        sorted_lags = lags_by_day[day]
        assert (record_count, max_lag) == (len(sorted_lags), sorted_lags[-1])
        assert quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((q - 0.01) * record_count), 1)
            max_rank = min(math.ceil((q + 0.01) * record_count) + 1, record_count)
            assert sorted_lags[min_rank - 1] <= estimate <= sorted_lags[max_rank - 1]


def test_column_cardinalities_are_within_ten_percent(spark, folder):
    counts_sql = f"""
        SELECT position, count(value), count(DISTINCT value) FROM ({POLICY_CELLS}) GROUP BY 1"""
    exact_counts = {
        position: counts for position, *counts in fetch_sql_rows(folder, counts_sql)
    }
    rows = audits.approx_wide_cardinality(spark, folder).collect()
    assert sorted(row.position for row in rows) == list(range(1180))
    for position, non_null_count, distinct_count in rows:
        assert non_null_count == exact_counts[position][0]
        assert (distinct_count == 0) == (non_null_count == 0)
        assert distinct_count == pytest.approx(
            exact_counts[position][1], rel=0.1, abs=2
        )
