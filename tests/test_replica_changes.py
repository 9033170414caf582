"""Tests for the change feed between replica versions against a record-by-record replay of synthetic logs."""

from itertools import pairwise

import pytest

from changewright.jobs.back_out import back_out_job
from changewright.jobs.replica import Replica
from changewright.sinks import versioned
from tests import logs
from tests.logs import ITEMS, make_changes_df, make_unload_df
from tests.support import to_multiset, make_df, physical_plan

LOG = logs.random_log(5, size=120)
UNLOAD = logs.random_unload(5)


def state(log):
    return {key: row.values for key, row in logs.expected_table(log, UNLOAD).items()}


def expected_diff(old, new):
    deletes = [(*key, "D", None, None) for key in old if key not in new]
    upserts = {key: values for key, values in new.items() if old.get(key) != values}
    return deletes + [
        (*key, "U" if key in old else "I", *row) for key, row in upserts.items()
    ]


def test_change_feed_is_correct_across_merges_compactions_and_back_outs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_LAYERS", 2)
    early_changes = [change for change in LOG if change.file_id <= 6]
    replica = Replica(spark, str(tmp_path), ITEMS)
    snapshots = [(replica.store.latest, {})]
    replica.create(make_unload_df(spark, UNLOAD))
    snapshots.append((replica.store.latest, state([])))
    for log in (early_changes, LOG):
        replica.merge(make_changes_df(spark, log))
        snapshots.append((replica.store.latest, state(log)))
    back_out_job(
        replica,
        make_df(spark, [(1,), (2,)], "file_id bigint"),
        make_changes_df(spark, LOG),
    )
    snapshots.append(
        (replica.store.latest, state([change for change in LOG if change.file_id > 2]))
    )

    for (since, old), (until, new) in [
        *pairwise(snapshots),
        (snapshots[1], snapshots[-1]),
    ]:
        assert old != new and to_multiset(replica.changes(since, until)) == to_multiset(
            expected_diff(old, new)
        )
    assert replica.changes(replica.store.latest).collect() == []
    with pytest.raises(ValueError, match="is later than"):
        replica.changes(replica.store.latest, snapshots[1][0])


def test_change_feed_requires_no_shuffle_and_is_empty_after_repeated_merge(
    spark, tmp_path, split_hot_keys
):
    replica = Replica(spark, str(tmp_path), ITEMS)
    replica.create(make_unload_df(spark, UNLOAD))
    for expected in (expected_diff(state([]), state(LOG)), []):
        since = replica.store.latest
        replica.merge(make_changes_df(spark, LOG))
        changes_df = replica.changes(since)
        assert to_multiset(changes_df) == to_multiset(
            expected
        ) and "Exchange" not in physical_plan(changes_df)
