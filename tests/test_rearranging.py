"""Tests for migrating stored tables of synthetic records from a plain to a bucketed or sorted layout."""

import shutil

import pytest
from pyspark.errors import AnalysisException

from changewright.jobs.back_out import back_out_job
from changewright.jobs.replica import INITIAL_BATCH, WITHDRAWN_FILES, Replica
from changewright.sinks.versioned import ROWS, VersionedTable
from tests import logs
from tests.logs import ITEMS, make_changes_df, make_unload_df
from tests.support import to_multiset, make_df, physical_plan
from tests.test_streaming import STREAMING_TABLES, LOG, UNLOAD


def changes_in_file_range(first_file, last_file):
    return [change for change in LOG if first_file <= change.file_id <= last_file]


def bare(df):
    return df.drop("_version", "_void_before", "_position")


def make_plain_replica(spark, path):
    """Build a replica in plain layers without version metadata columns.

    It contains the initial load and files 2 to 6, with file 1 marked as withdrawn.
    """
    source = Replica(spark, path, ITEMS)
    plain_table = VersionedTable(spark, path)
    initial_events_df = source.initial_events(make_unload_df(spark, UNLOAD))
    plain_table.commit(append={ROWS: bare(initial_events_df)}, batch=INITIAL_BATCH)
    change_events_df = source.events_of(
        make_changes_df(spark, changes_in_file_range(2, 6))
    )
    withdrawn_df = make_df(spark, [(1,)], "file_id bigint")
    plain_table.commit(
        append={ROWS: bare(change_events_df), WITHDRAWN_FILES: withdrawn_df}
    )
    return Replica(spark, path, ITEMS)


def run_back_out(replica, last_file):
    spark = replica.store.spark
    files_df = spark.range(1, last_file + 1).toDF("file_id")
    back_out_job(replica, files_df, make_changes_df(spark, LOG))


def test_migrated_replica_supports_merge_and_back_out(spark, tmp_path, monkeypatch):
    replica = make_plain_replica(spark, str(tmp_path))
    original_version = replica.store.latest
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "_publish", lambda *_: 1 / 0)
        replica.rearrange()
    with pytest.raises(ValueError, match="arrangement"):
        replica.merge(make_changes_df(spark, LOG))
    assert to_multiset(replica.rows()) == to_multiset(
        logs.expected_rows(changes_in_file_range(2, 6), UNLOAD)
    )

    replica.rearrange()
    replica = Replica(spark, str(tmp_path), ITEMS)
    replica.rearrange()
    assert replica.store.latest.number == original_version.number + 1
    assert replica.changes(original_version).collect() == []

    replica.merge(make_changes_df(spark, LOG))
    run_back_out(replica, last_file=11)
    result_df = replica.rows()
    assert to_multiset(result_df) == to_multiset(
        logs.expected_rows(changes_in_file_range(12, 12), UNLOAD)
    )
    assert "Exchange" not in physical_plan(result_df)


def test_migration_requires_unload_when_initial_load_was_deleted(spark, tmp_path):
    events_df = make_plain_replica(spark, str(tmp_path)).newest_events()
    plain_table = VersionedTable(spark, str(tmp_path))
    plain_table.commit(replace={ROWS: events_df})
    for layer_dir in plain_table.unused_layers():
        shutil.rmtree(layer_dir)

    replica = Replica(spark, str(tmp_path), ITEMS)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        replica.rearrange()
    assert not replica.store.is_arranged()
    replica.rearrange(make_unload_df(spark, UNLOAD))
    run_back_out(replica, last_file=12)
    assert to_multiset(replica.rows()) == to_multiset(logs.expected_rows([], UNLOAD))


@pytest.mark.parametrize("kind", STREAMING_TABLES)
def test_migrated_streaming_table_accepts_new_batches(spark, tmp_path, kind):
    open_table, compute_expected = STREAMING_TABLES[kind]
    source = open_table(spark, f"{tmp_path}/source")
    source.apply(make_changes_df(spark, changes_in_file_range(1, 4)), 1)
    source.apply(make_changes_df(spark, changes_in_file_range(5, 8)), 2)
    plain_table = VersionedTable(spark, f"{tmp_path}/plain")
    plain_table.require(stream="first")
    for dataset, layers in source.store.latest.layers.items():
        for layer in layers:
            layer_df = spark.read.parquet(f"{source.store.path}/{layer}")
            plain_table.commit(append={dataset: bare(layer_df)}, batch=2)

    table = open_table(spark, plain_table.path)
    table.rearrange()
    assert (
        table.store.has_applied(2) and table.store.latest.settings["stream"] == "first"
    )
    assert to_multiset(table.rows()) == to_multiset(
        compute_expected(changes_in_file_range(1, 8))
    )
    table.apply(make_changes_df(spark, changes_in_file_range(9, 12)), 3)
    assert to_multiset(table.rows()) == to_multiset(compute_expected(LOG))
