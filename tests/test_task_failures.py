"""Tests that jobs neither lose nor duplicate rows when tasks fail midway and are retried."""

import pytest
from pyspark import TaskContext

from changewright.jobs.replica import merge_job
from changewright.jobs.screening import validated_change_key_job
from changewright.operators.history import build_version_history
from changewright.sources.landing import DirectoryLanding
from tests import logs
from tests.logs import ITEMS, make_changes_df
from tests.support import to_multiset, write_files

LOG = logs.random_log(5)


@pytest.fixture
def unreliable(spark, tmp_path):
    """Yield a DataFrame wrapper that fails each task's first attempt after emitting half a batch."""
    failure_marker_dir = tmp_path / "deaths"
    failure_marker_dir.mkdir()

    def fail_first_attempt(batches):
        task_context = TaskContext.get()
        for batch in batches:
            if task_context.attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                (failure_marker_dir / str(task_context.taskAttemptId())).touch()
                raise ConnectionError("made to fail")
            yield batch

    yield lambda df: df.mapInArrow(fail_first_attempt, df.schema)
    assert any(failure_marker_dir.iterdir())


def test_merge_tolerates_task_retries(spark, tmp_path, unreliable):
    replica = merge_job(
        spark, str(tmp_path / "table"), ITEMS, unreliable(make_changes_df(spark, LOG))
    )
    assert to_multiset(replica.rows()) == to_multiset(logs.expected_rows(LOG))


def test_history_with_hot_key_splitting_tolerates_task_retries(
    spark, unreliable, split_hot_keys
):
    changes_df = make_changes_df(spark, LOG)
    assert to_multiset(
        build_version_history(unreliable(changes_df), ITEMS)
    ) == to_multiset(build_version_history(changes_df, ITEMS))


def test_validated_load_row_count_check_tolerates_task_retries(
    spark, tmp_path, unreliable
):
    lines = [
        f"2024-01-01 10:00:00|{seq}|{'IX'[seq % 2]}|etl||{seq}" for seq in range(100)
    ]
    write_files(tmp_path, {"in/a.csv": lines, "in/b.csv": lines})

    class UnreliableDirectoryLanding(DirectoryLanding):
        def lines(self):
            return unreliable(super().lines())

    landing = UnreliableDirectoryLanding(spark, [tmp_path / "in"])
    written_df = validated_change_key_job(spark, landing, str(tmp_path / "out"), 1, 6)
    assert to_multiset(written_df.groupBy("outcome").count()) == to_multiset(
        [("accepted", 100), ("quarantined", 100)]
    )
