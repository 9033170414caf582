"""Tests for stored tables under retries, late-arriving records and failures."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import assert_true, col

from changewright.jobs.archive import compact_log_job, export_after_images_job
from changewright.jobs.back_out import back_out_job
from changewright.jobs.replica import (
    WITHDRAWN_FILES,
    Replica,
    merge_job,
    merge_landing_batches_job,
)
from changewright.sinks import arrangements, versioned
from changewright.sinks.versioned import MAX_LAYERS, ROWS, VersionedTable
from tests import logs
from tests.logs import ITEMS, START, make_changes_df, make_unload_df
from tests.support import to_multiset, configured, make_df, physical_plan

LOG = logs.random_log(3)
UNLOAD = logs.random_unload(3)


def make_failing_df(changes_df):
    """Wrap the changes in a DataFrame that raises an error when evaluated."""
    failing_assertion = assert_true(col("file_id") < 0, "made to fail")
    return changes_df.repartition(2).filter(failing_assertion.isNull())


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    replica = Replica(spark, str(tmp_path), ITEMS)
    replica.create(make_unload_df(spark, UNLOAD))
    for file_id in [*range(12, 0, -1), 12, 5]:
        replica.merge(
            make_changes_df(
                spark, [change for change in LOG if change.file_id == file_id]
            )
        )
    assert to_multiset(replica.rows()) == to_multiset(logs.expected_rows(LOG, UNLOAD))
    assert len(replica.store.latest.layers[ROWS]) <= MAX_LAYERS


def test_failed_merge_leaves_table_readable(spark, tmp_path):
    early_changes = LOG[:100]
    unload_df = make_unload_df(spark, UNLOAD)
    merge_job(
        spark, str(tmp_path), ITEMS, make_changes_df(spark, early_changes), unload_df
    )
    with pytest.raises(Exception, match="made to fail"):
        merge_job(
            spark,
            str(tmp_path),
            ITEMS,
            make_failing_df(make_changes_df(spark, LOG)),
            unload_df,
        )
    assert to_multiset(Replica(spark, str(tmp_path), ITEMS).rows()) == to_multiset(
        logs.expected_rows(early_changes, UNLOAD)
    )

    replica = merge_job(
        spark, str(tmp_path), ITEMS, make_changes_df(spark, LOG), unload_df
    )
    assert to_multiset(replica.rows()) == to_multiset(logs.expected_rows(LOG, UNLOAD))


def test_merge_skips_already_applied_batch(spark, tmp_path):
    replica = Replica(spark, str(tmp_path), ITEMS)
    replica.merge(make_changes_df(spark, LOG), batch=1)
    replica.merge(make_failing_df(make_changes_df(spark, LOG)), batch=1)
    assert replica.store.latest.number == 1


def test_merge_accepts_out_of_order_batches(spark, tmp_path):
    Replica(spark, str(tmp_path), ITEMS).merge(
        make_changes_df(spark, LOG[:200]), batch=2
    )
    replica = Replica(spark, str(tmp_path), ITEMS)
    assert not replica.store.has_applied(1)
    replica.merge(make_changes_df(spark, LOG[200:]), batch=1)
    assert to_multiset(replica.rows()) == to_multiset(logs.expected_rows(LOG))
    assert replica.store.latest.applied == [[1, 2]]


def test_reading_replica_requires_no_shuffle(spark, tmp_path, either_plan):
    unload = [(row_id, f"order {row_id}", "1", "new", "1") for row_id in range(5000)]
    changes = [
        logs.Change(1, START, "D", ("order 7", "1", "new", "1"), logs.NULL_IMAGE, 1),
        *LOG[:9],
    ]
    replica = merge_job(
        spark,
        f"{tmp_path}/it's",
        ITEMS,
        make_changes_df(spark, changes),
        make_unload_df(spark, unload),
    )
    result_df = replica.rows()
    assert to_multiset(result_df) == to_multiset(logs.expected_rows(changes, unload))
    assert (
        "Exchange" not in physical_plan(result_df) and spark.catalog.listTables() == []
    )


def test_replica_rebuckets_only_when_bucket_size_limit_is_exceeded(
    spark, tmp_path, monkeypatch
):
    def merge_and_get_bucket_count(batch):
        replica.merge(make_changes_df(spark, LOG[batch - 1 :: 4]), batch)
        return replica.store.latest.settings["buckets"]

    replica = Replica(spark, str(tmp_path), ITEMS)
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        assert merge_and_get_bucket_count(1) == 2
    assert merge_and_get_bucket_count(2) == 2
    with monkeypatch.context() as patch:
        patch.setattr(arrangements, "MAX_BUCKET_BYTES", 4000)
        new_bucket_count = merge_and_get_bucket_count(3)
    assert merge_and_get_bucket_count(4) == new_bucket_count > 8
    early_changes = [change for index, change in enumerate(LOG) if index % 4 < 2]
    for df, log in (
        (replica.rows(), LOG),
        (replica.rows(after_batch=2), early_changes),
    ):
        assert to_multiset(df) == to_multiset(
            logs.expected_rows(log)
        ) and "Exchange" not in physical_plan(df)


@pytest.mark.parametrize("later_cutoffs", [(4,), (4, 8), (), (2, 9, 20)])
def test_rerun_merges_all_files_added_to_backlog(spark, tmp_path, later_cutoffs):
    def run_job(last_file, cutoffs):
        landings = [
            (file_id, START + timedelta(days=file_id)) for file_id in range(1, 12)
        ]
        landed_changes = [
            change
            for change in LOG
            if change.file_id <= last_file and change.file_id != 2
        ]
        return merge_landing_batches_job(
            spark,
            str(tmp_path),
            ITEMS,
            make_changes_df(spark, LOG if last_file == 12 else landed_changes),
            make_df(spark, landings, "file_id bigint, landed_at timestamp_ntz"),
            [START + timedelta(days=days) for days in cutoffs],
        )

    run_job(5, (4,))
    replica = run_job(12, later_cutoffs)
    assert to_multiset(replica.rows()) == to_multiset(logs.expected_rows(LOG))
    assert run_job(12, later_cutoffs).store.latest == replica.store.latest


def test_back_out_is_equivalent_to_never_merging_the_files(
    spark, tmp_path, monkeypatch
):
    changes_df = make_changes_df(spark, LOG)
    unload_df = make_unload_df(spark, UNLOAD)
    replica = merge_job(spark, str(tmp_path), ITEMS, changes_df, unload_df)

    def back_out_files(*file_ids):
        files_df = make_df(
            spark, [(file_id,) for file_id in file_ids], "file_id bigint"
        )
        return back_out_job(replica, files_df, changes_df).collect()

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "_publish", lambda *_: 1 / 0)
        back_out_files(1)
    assert to_multiset(Replica(spark, str(tmp_path), ITEMS).rows()) == to_multiset(
        logs.expected_rows(LOG, UNLOAD)
    )

    back_out_files(1, 2, 3)
    corrections = back_out_files(3, 4, 5, 6)
    version = replica.store.latest
    assert back_out_files(1, 6) == corrections and replica.store.latest == version
    assert replica.store.read(WITHDRAWN_FILES).count() == 6

    valid_changes = [change for change in LOG if change.file_id > 6]
    downstream = {row[:2]: row[2:4] for row in logs.expected_rows(LOG, UNLOAD)}
    for row in sorted(corrections, key=lambda row: row.version):
        assert (row.op == "I") == (downstream.pop(row[:2], None) is None)
        downstream |= {} if row.op == "D" else {row[:2]: (row.status, row.amount)}
    assert downstream == {
        row[:2]: row[2:4] for row in logs.expected_rows(valid_changes, UNLOAD)
    }
    replica.merge(changes_df)
    assert to_multiset(replica.rows()) == to_multiset(
        logs.expected_rows(valid_changes, UNLOAD)
    )


def test_back_out_restores_initial_rows_and_writes_only_affected_keys(
    spark, tmp_path, monkeypatch
):
    def make_update(seq, order, status, file_id):
        image = (f"order {order}", "1", status, "1")
        return logs.Change(seq, START, "U", image, image, file_id)

    monkeypatch.setattr(versioned, "MAX_LAYERS", 2)
    unload = [(row_id, f"order {row_id}", "1", "new", "1") for row_id in range(30_000)]
    valid_changes = [make_update(10, 8, "good", 1)]
    bad_changes = [
        make_update(50 + n, order, "bad", 2) for n, order in enumerate((7, 8, 9, "new"))
    ]
    changes_df = make_changes_df(spark, valid_changes + bad_changes)
    merge_job(spark, str(tmp_path), ITEMS, changes_df, make_unload_df(spark, unload))

    replica = Replica(spark, str(tmp_path), ITEMS)
    base_layer = replica.store.latest.layers[ROWS][0]
    corrections_df = back_out_job(
        replica, make_df(spark, [(2,)], "file_id bigint"), changes_df
    )
    assert to_multiset(corrections_df.select("op", "status")) == to_multiset(
        [("U", "new"), ("U", "good"), ("U", "new"), ("D", None)]
    )
    assert replica.store.read().count() == len(unload) + len(bad_changes)

    # These changes predate the withdrawn records and are compacted together with the corrections.
    late_changes = [
        make_update(20, 7, "late", 3),
        make_update(5, 8, "older", 3),
        make_update(21, "new", "late", 3),
    ]
    replica.merge(make_changes_df(spark, late_changes))
    assert replica.store.latest.layers[ROWS][0] == base_layer
    result_df = replica.rows()
    assert to_multiset(result_df) == to_multiset(
        logs.expected_rows(valid_changes + late_changes, unload)
    )
    assert "Exchange" not in physical_plan(result_df)


def test_back_out_with_incomplete_log_loses_no_data_and_can_be_retried(spark, tmp_path):
    def make_update(seq, status, file_id):
        image = ("order 1", "1", status, "1")
        return logs.Change(seq, START, "U", image, image, file_id)

    valid_changes = [make_update(10, "good", 1)]
    bad_changes = [make_update(20, "bad", 2)]
    replica = Replica(spark, str(tmp_path), ITEMS)
    files_df = make_df(spark, [(2,)], "file_id bigint")
    for batch in (valid_changes, bad_changes):
        replica.merge(make_changes_df(spark, batch))
    with pytest.raises(ValueError, match="record 10 was merged"):
        back_out_job(replica, files_df, make_changes_df(spark, bad_changes))
    assert not Replica(spark, str(tmp_path), ITEMS).store.holds(WITHDRAWN_FILES)

    assert (
        back_out_job(replica, files_df, make_changes_df(spark, valid_changes)).collect()
        == []
    )
    corrections_df = back_out_job(
        replica, files_df, make_changes_df(spark, valid_changes + bad_changes)
    )
    assert to_multiset(corrections_df.select("op", "status")) == to_multiset(
        [("U", "good")]
    )
    assert to_multiset(replica.rows()) == to_multiset(logs.expected_rows(valid_changes))


def test_landing_batches_resume_after_interruption(spark, tmp_path, monkeypatch):
    # Files 11 and 12 are missing from the landing log, and no file lands between the second and
    # third cutoffs.
    landings = [(file_id, START + timedelta(days=file_id)) for file_id in range(1, 11)]
    cutoffs = [START + timedelta(days=days) for days in (4, 7.2, 7.8)]
    last_file_by_batch = {1: 3, 2: 7, 3: 7, 4: 12}

    def run_job():
        return merge_landing_batches_job(
            spark,
            str(tmp_path),
            ITEMS,
            make_changes_df(spark, LOG),
            make_df(spark, landings, "file_id bigint, landed_at timestamp_ntz"),
            cutoffs,
            make_unload_df(spark, UNLOAD),
        )

    original_publish = VersionedTable._publish

    def fail_on_second_batch(table, layers, schemas, batch):
        if batch == 2:
            raise InterruptedError
        return original_publish(table, layers, schemas, batch)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "_publish", fail_on_second_batch)
        run_job()
    assert VersionedTable(spark, str(tmp_path)).latest.batch == 1

    run_job()
    replica = run_job()
    assert [version.batch for version in replica.store.history()] == [4, 3, 2, 1, 0]
    for batch, file_id in last_file_by_batch.items():
        landed_changes = [change for change in LOG if change.file_id <= file_id]
        assert to_multiset(replica.rows(after_batch=batch)) == to_multiset(
            logs.expected_rows(landed_changes, UNLOAD)
        )


def test_failed_compaction_preserves_previous_log(spark, tmp_path):
    changes_df = make_changes_df(spark, LOG)
    path = str(tmp_path)
    full_log = to_multiset(compact_log_job(spark, path, ITEMS, START, changes_df))
    assert full_log == to_multiset(set(logs.change_rows(LOG)))

    horizon = START + timedelta(days=4)
    with pytest.raises(Exception, match="made to fail"):
        compact_log_job(spark, path, ITEMS, horizon, make_failing_df(changes_df))
    assert to_multiset(VersionedTable(spark, path).read()) == full_log
    assert to_multiset(compact_log_job(spark, path, ITEMS, horizon)) < full_log


def test_after_image_export_is_partitioned_by_day(spark, tmp_path):
    output_dir = tmp_path / "archive"
    assert export_after_images_job(
        make_changes_df(spark, LOG), ITEMS, str(output_dir)
    ).count() == len(LOG)
    expected_partitions = {f"change_day={change.changed_at.date()}" for change in LOG}
    assert {
        partition_dir.name for partition_dir in output_dir.glob("change_day=*")
    } == expected_partitions
    with pytest.raises(FileExistsError):
        export_after_images_job(make_changes_df(spark, LOG), ITEMS, str(output_dir))
