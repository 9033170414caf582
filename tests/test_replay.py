"""Tests for replay and history operators against a record-by-record replay of random logs."""

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from changewright.operators import change_log, history, monitoring, replay, unloads
from tests import logs
from tests.logs import ITEMS, START, make_changes_df, make_unload_df
from tests.support import to_multiset, make_df, md5, physical_plan

MID_LOG_TIME = START + timedelta(days=3)


@pytest.fixture(params=[1, 2])
def seed(request):
    return request.param


@pytest.fixture
def log(seed):
    return logs.random_log(seed)


@pytest.fixture
def unload(seed):
    return logs.random_unload(seed)


@pytest.fixture
def changes(spark, log):
    return make_changes_df(spark, log)


@pytest.fixture
def initial(spark, unload):
    return make_unload_df(spark, unload)


def test_current_rows_use_single_shuffle_with_partial_aggregation(
    log, unload, changes, initial
):
    current_df = replay.get_current_rows(changes, ITEMS, initial)
    plan = physical_plan(current_df)
    assert (
        plan.count("Exchange") == 1 and "partial_max" in plan and "Window" not in plan
    )
    assert to_multiset(current_df) == to_multiset(logs.expected_rows(log, unload))


def test_histories_accept_skew_measured_on_another_log(
    spark, split_hot_keys, changes, initial, monkeypatch
):
    tracked_columns = ITEMS.values[:1]
    versions = to_multiset(history.build_version_history(changes, ITEMS, initial))
    periods = to_multiset(
        history.build_tracked_history(changes, ITEMS, tracked_columns)
    )
    skew = history.measure_log_skew(make_changes_df(spark, logs.random_log(7)), ITEMS)
    assert skew.hot_hashes

    monkeypatch.delattr(history, "measure_skew")
    assert (
        to_multiset(history.build_version_history(changes, ITEMS, initial, skew))
        == versions
    )
    assert (
        to_multiset(
            history.build_tracked_history(changes, ITEMS, tracked_columns, skew)
        )
        == periods
    )


def test_snapshot_includes_only_earlier_commits(log, unload, changes, initial):
    earlier_changes = [change for change in log if change.changed_at < MID_LOG_TIME]
    snapshot_df = replay.snapshot_as_of(changes, ITEMS, MID_LOG_TIME, initial)
    assert to_multiset(snapshot_df) == to_multiset(
        logs.expected_rows(earlier_changes, unload)
    )


def test_rewind_reverts_changes_in_reverse_order(log, unload, changes, initial):
    target_time = START + timedelta(days=1)
    table = {key: (*row.values, None) for key, row in logs.load(unload).items()}
    for change in reversed(
        logs.in_order([c for c in log if target_time <= c.changed_at < MID_LOG_TIME])
    ):
        if change.op in ("I", "U"):
            table.pop(change.post[:2], None)
        if change.op in ("U", "D") and None not in change.pre[:2]:
            table[change.pre[:2]] = (*change.pre[2:], change.seq)
    rewound_df = replay.rewind_snapshot(
        initial, changes, ITEMS, target_time, MID_LOG_TIME
    )
    assert to_multiset(rewound_df) == to_multiset(
        key + row for key, row in table.items()
    )


def test_soft_deletes(log, unload, changes, initial, either_plan):
    latest_versions = {key: (row, end) for key, row, end in logs.versions(log, unload)}
    expected = [
        (*key, *row.values, end is not None, end and end.changed_at)
        for key, (row, end) in latest_versions.items()
    ]
    assert to_multiset(
        replay.get_rows_with_soft_deletes(changes, ITEMS, initial)
    ) == to_multiset(expected)


def test_replay_conflicts(log, unload, changes, initial, either_plan):
    expected = []
    for change, table, _ in logs.steps(log, unload):
        if change.op == "I" and change.post[:2] in table:
            expected.append((change.seq, "insert_exists", *change.post[:2]))
        elif change.op in ("U", "D") and change.pre[:2] not in table:
            expected.append((change.seq, "missing_row", *change.pre[:2]))
        elif change.op in ("U", "D") and table[change.pre[:2]].values != change.pre[2:]:
            expected.append((change.seq, "stale_before", *change.pre[:2]))
    assert len({conflict for _, conflict, *_ in expected}) == 3
    assert to_multiset(
        replay.find_replay_conflicts(changes, ITEMS, initial)
    ) == to_multiset(expected)


def test_daily_net_changes(log, changes):
    events = defaultdict(list)
    for change in logs.in_order(log):
        if change.op in ("U", "D"):
            events[change.changed_at.date(), *change.pre[:2]].append(
                (False, (None, None), change.seq)
            )
        if change.op in ("I", "U"):
            events[change.changed_at.date(), *change.post[:2]].append(
                (True, change.post[2:], change.seq)
            )
    net_op = {(True, True): "I", (False, True): "U", (False, False): "D"}
    expected = [
        (
            *key,
            net_op[day_events[0][0], day_events[-1][0]],
            *day_events[-1][1],
            day_events[-1][2],
        )
        for key, day_events in events.items()
        if None not in key and (day_events[0][0], day_events[-1][0]) in net_op
    ]
    assert to_multiset(replay.daily_net_changes(changes, ITEMS)) == to_multiset(
        expected
    )


def test_version_history(log, unload, changes, initial, either_plan):
    version_numbers, expected = defaultdict(int), []
    for key, row, end in logs.versions(log, unload):
        version_numbers[key] += 1
        valid_to = (end.seq, end.changed_at) if end else (None, None)
        interval = (row.seq, valid_to[0], row.changed_at, valid_to[1])
        expected.append((*key, version_numbers[key], *row.values, *interval))
    assert to_multiset(
        history.build_version_history(changes, ITEMS, initial)
    ) == to_multiset(expected)


def test_tracked_history_ignores_untracked_columns(log, changes, either_plan):
    open_periods, expected = {}, []
    for change, _, table in logs.steps(log):
        statuses = {key: row.values[0] for key, row in table.items()}
        for key, (start_change, status) in list(open_periods.items()):
            if (key, status) not in statuses.items():
                interval = (
                    start_change.seq,
                    change.seq,
                    start_change.changed_at,
                    change.changed_at,
                )
                expected.append((*key, *interval, status))
                del open_periods[key]
        for key, status in statuses.items():
            open_periods.setdefault(key, (change, status))
    for key, (start_change, status) in open_periods.items():
        expected.append(
            (*key, start_change.seq, None, start_change.changed_at, None, status)
        )
    assert to_multiset(
        history.build_tracked_history(changes, ITEMS, ["status"])
    ) == to_multiset(expected)


def test_as_of_join_matches_only_strictly_earlier_seqs(
    spark, log, changes, either_plan
):
    probes, expected = [], []
    for change, before, after in logs.steps(log):
        for seq, table in ((change.seq, before), (change.seq + 1, after)):
            for key in {logs.HOT_KEY, change.pre[:2]}:
                row = table.get(key)
                probes.append((seq, *key))
                expected.append(
                    (seq, *key, *((*row.values, row.seq) if row else (None,) * 3))
                )
    probes_df = make_df(
        spark, probes * 2, "seq bigint, order_no string, line_no string"
    )
    assert to_multiset(history.join_as_of(probes_df, changes, ITEMS)) == to_multiset(
        set(expected)
    )


def test_compaction_preserves_replay_result_and_is_idempotent(
    log, unload, changes, initial
):
    compacted_df = change_log.compact_log(changes, ITEMS, MID_LOG_TIME)
    retained_rows = to_multiset(compacted_df)
    assert retained_rows < to_multiset(set(logs.change_rows(log)))
    assert {row for row in logs.change_rows(log) if row[1] >= MID_LOG_TIME} <= set(
        retained_rows
    )
    assert to_multiset(
        replay.get_current_rows(compacted_df, ITEMS, initial)
    ) == to_multiset(logs.expected_rows(log, unload))
    assert (
        to_multiset(change_log.compact_log(compacted_df, ITEMS, MID_LOG_TIME))
        == retained_rows
    )


def test_split_key_updates_replay_to_same_table_by_key_hash(log, changes):
    latest_by_hash = {}
    for row in (
        change_log.split_key_updates(changes, ITEMS).orderBy("seq", "step").collect()
    ):
        latest_by_hash[row.pk_hash] = row
    active_rows = [
        row for row in latest_by_hash.values() if row.op != "D" and None not in row[3:5]
    ]
    actual = [(*row[3:7], row.seq) for row in active_rows]
    assert to_multiset(actual) == to_multiset(logs.expected_rows(log))


def test_applying_diff_to_old_unload_yields_new_unload(spark, seed, unload, initial):
    new_unload = logs.random_unload(seed + 10, 60)
    old_df, new_df = (
        replay.deduplicate_unload(df, ITEMS)
        for df in (initial, make_unload_df(spark, new_unload))
    )
    table = {key: row.values for key, row in logs.load(unload).items()}
    for row in unloads.diff_tables(old_df, new_df, ITEMS).collect():
        key = (row.order_no, row.line_no)
        assert table.pop(key, None) == (
            None if row.op == "I" else (row.pre_status, row.pre_amount)
        )
        if row.op != "D":
            table[key] = (row.post_status, row.post_amount)
    assert table == {key: row.values for key, row in logs.load(new_unload).items()}


def test_late_records_match_brute_force_reference(spark, log, changes, either_plan):
    landing_times = {
        file_id: START + timedelta(microseconds=file_id * 5 % 7)
        for file_id in range(1, 11)
    }

    def key_hash(change):
        key = change.post[:2] if change.op == "I" else change.pre[:2]
        return md5("~".join("null" if part is None else part for part in key))

    landed_changes = [change for change in set(log) if change.file_id in landing_times]
    records = [
        (c.seq, key_hash(c), c.file_id, landing_times[c.file_id])
        for c in landed_changes
    ]
    expected = []
    for record in records:
        newer_seqs = [
            seq
            for seq, other_hash, _, landed_at in records
            if other_hash == record[1] and seq > record[0] and landed_at < record[3]
        ]
        if newer_seqs:
            expected.append((*record, max(newer_seqs)))
    landing_log_df = make_df(
        spark, landing_times.items(), "file_id bigint, landed_at timestamp_ntz"
    )
    assert to_multiset(
        monitoring.find_late_records(changes, ITEMS, landing_log_df)
    ) == to_multiset(expected)


def test_sample_by_key_keeps_complete_key_histories(changes):
    hashed_df = change_log.with_change_hash(changes, ITEMS)
    sample_df = change_log.sample_by_key(changes, ITEMS, 4)
    assert to_multiset(sample_df) == to_multiset(hashed_df.filter(col("pk_hash") < "4"))
    assert 0 < sample_df.count() < changes.count()
