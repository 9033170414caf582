"""Tests for streaming across micro-batches and restarts, with synthetic late and duplicate data."""

import shutil
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, concat, lit, struct

from changewright.jobs.change_key import change_key_job
from changewright.layout import Mode, after
from changewright.sources.tables import stream_parquet
from changewright.streaming.files import stream_change_key_job, stream_flatten_job
from changewright.streaming.tables import (
    DeduplicatedChanges,
    HourlyCounts,
    StreamingHistory,
    StreamingReplica,
    StreamingTotals,
)
from tests import logs
from tests.logs import CHANGE_SCHEMA, ITEMS, make_changes_df, make_unload_df
from tests.support import make_arrow_table, to_multiset, md5, scanned_rows, write_files

LOG = logs.random_log(4, size=240)
UNLOAD = logs.random_unload(4)
AMOUNTS = {"1": Decimal(1), "2.50": Decimal("2.5"), "-7.1": Decimal("-7.1")}


def expected_history(log):
    return [
        (*key, row.seq, end and end.seq, *row.values)
        for key, row, end in logs.versions(log)
    ]


def expected_totals(log):
    amounts_by_status = defaultdict(list)
    for _, _, status, amount, _ in logs.expected_rows(log, UNLOAD):
        amounts_by_status[status or "(none)"].append(AMOUNTS.get(amount, 0))
    return [
        (status, len(amounts), sum(amounts))
        for status, amounts in amounts_by_status.items()
    ]


def expected_deliveries(log):
    def compute_key_hash(change):
        key = change.post[:2] if change.op == "I" else change.pre[:2]
        return md5("~".join(part or "null" for part in key))

    return [
        (c.seq, c.changed_at, c.op, *c.post, c.file_id, compute_key_hash(c))
        for c in set(log)
    ]


def expected_counts(log):
    seqs_by_group = defaultdict(list)
    for change in log:
        op = change.op if change.op in ("I", "U", "D") else "other"
        seqs_by_group[change.changed_at.replace(minute=0), op].append(change.seq)
    return [(*group, len(seqs), max(seqs)) for group, seqs in seqs_by_group.items()]


STREAMING_TABLES = {
    "replica": (
        lambda spark, path: StreamingReplica(
            spark, path, ITEMS, make_unload_df(spark, UNLOAD)
        ),
        lambda log: logs.expected_rows(log, UNLOAD),
    ),
    "totals": (
        lambda spark, path: StreamingTotals(
            spark, path, ITEMS, "status", "amount", make_unload_df(spark, UNLOAD)
        ),
        expected_totals,
    ),
    "history": (
        lambda spark, path: StreamingHistory(spark, path, ITEMS),
        expected_history,
    ),
    "deliveries": (
        lambda spark, path: DeduplicatedChanges(spark, path, ITEMS),
        expected_deliveries,
    ),
    "counts": (HourlyCounts, expected_counts),
}


def write_change_file(directory, name, changes):
    directory.mkdir(exist_ok=True)
    arrow_table = make_arrow_table(logs.change_rows(changes), CHANGE_SCHEMA)
    pq.write_table(arrow_table, directory / f"{name}.parquet")


def process_available_files(spark, table, directory):
    """Stream all available files in the directory into the table, one file per micro-batch."""
    changes_df = stream_parquet(spark, str(directory), CHANGE_SCHEMA, batch_bytes=1)
    table.follow(changes_df).awaitTermination()


@pytest.mark.parametrize("kind", STREAMING_TABLES)
def test_results_are_independent_of_batching_and_restarts(spark, tmp_path, kind):
    open_table, compute_expected = STREAMING_TABLES[kind]
    source_dir = tmp_path / "source"
    table_path = str(tmp_path / "table")
    batches = [LOG[start::9] for start in range(9)]
    for index in range(3):
        write_change_file(source_dir, index, batches[index])
    table = open_table(spark, table_path)
    process_available_files(spark, table, source_dir)
    assert to_multiset(table.rows()) == to_multiset(
        compute_expected(batches[0] + batches[1] + batches[2])
    )

    # Simulate a crash after the table commits a batch but before Spark checkpoints it.
    for index, batch_changes in enumerate([*batches[3:], []], start=3):
        write_change_file(source_dir, index, batch_changes)
    failing_table = open_table(spark, table_path)
    original_apply = failing_table.apply
    failing_table.apply = lambda changes, batch: (original_apply(changes, batch), 1 / 0)
    with pytest.raises(StreamingQueryException, match="division by zero"):
        process_available_files(spark, failing_table, source_dir)

    table = open_table(spark, table_path)
    process_available_files(spark, table, source_dir)
    assert table.store.latest.batch == 10
    assert to_multiset(table.rows()) == to_multiset(compute_expected(LOG))


def test_late_records_correct_history_with_hot_key_splitting(
    spark, tmp_path, split_hot_keys
):
    history = StreamingHistory(spark, str(tmp_path), ITEMS)
    for batch_id in (1, 2, 3):
        history.apply(make_changes_df(spark, LOG[batch_id - 1 :: 3]), batch_id)
    assert to_multiset(history.rows()) == to_multiset(expected_history(LOG))


def test_totals_drop_group_when_last_row_is_deleted(spark, tmp_path):
    image = ("a", "1", "new", "1")
    totals = StreamingTotals(spark, str(tmp_path), ITEMS, "status", "amount")
    records = [("I", logs.NULL_IMAGE, image), ("D", image, logs.NULL_IMAGE)]
    for batch_id, (op, pre, post) in enumerate(records):
        totals.apply(
            make_changes_df(
                spark, [logs.Change(batch_id, logs.START, op, pre, post, 1)]
            ),
            batch_id,
        )
        assert totals.rows().count() == 1 - batch_id


def test_rejects_table_ahead_of_stream_checkpoint(spark, tmp_path):
    counts = HourlyCounts(spark, str(tmp_path / "table"))
    counts.apply(make_changes_df(spark, LOG), 5)
    write_change_file(tmp_path / "source", 0, LOG)
    with pytest.raises(StreamingQueryException, match="ahead of its stream"):
        process_available_files(spark, counts, tmp_path / "source")


def test_detects_missing_checkpoint_after_first_batch(spark, tmp_path):
    write_change_file(tmp_path / "source", 0, LOG[:100])
    process_available_files(
        spark, HourlyCounts(spark, str(tmp_path / "table")), tmp_path / "source"
    )
    shutil.copytree(
        tmp_path / "table", tmp_path / "copy", ignore=shutil.ignore_patterns("_check*")
    )
    write_change_file(tmp_path / "other", 1, LOG[100:])
    with pytest.raises(StreamingQueryException, match="was the checkpoint removed"):
        process_available_files(
            spark, HourlyCounts(spark, str(tmp_path / "copy")), tmp_path / "other"
        )


READ_BACK_TABLES = {
    "totals": lambda spark, path: StreamingTotals(
        spark, path, ITEMS, "status", "amount"
    ),
    "history": lambda spark, path: StreamingHistory(spark, path, ITEMS),
    "deliveries": lambda spark, path: DeduplicatedChanges(spark, path, ITEMS),
}


@pytest.mark.parametrize("kind", READ_BACK_TABLES)
def test_batch_with_late_records_scans_small_fraction_of_large_table(
    spark, tmp_path, monkeypatch, kind
):
    def make_insert(seq, order_no):
        return logs.Change(
            seq,
            logs.START,
            "I",
            logs.NULL_IMAGE,
            (f"order {order_no}", "1", "new", "1"),
            1,
        )

    n_rows = 1_000_000
    table = READ_BACK_TABLES[kind](spark, str(tmp_path))
    template_df = make_changes_df(spark, [make_insert(0, 0)])
    overrides = {
        "seq": col("id") * 1000,
        after(ITEMS.key)[0]: concat(lit("order "), "id"),
    }
    for batch_id, (start, end) in enumerate(
        [(0, n_rows - 1000), (n_rows - 1000, n_rows)], start=1
    ):
        copies_df = spark.range(start, end).select(
            "id", template_df.select(struct("*")).scalar()
        )
        table.apply(
            copies_df.toDF("id", "c")
            .select("id", "c.*")
            .withColumns(overrides)
            .drop("id"),
            batch_id,
        )

    scans = []
    original_read_near = table.store.read_near
    monkeypatch.setattr(
        table.store,
        "read_near",
        lambda df: scans.append(original_read_near(df)) or scans[-1],
    )
    new_changes = [make_insert(1000 * n_rows + n, 4999 * n) for n in range(170)]
    late_changes = [make_insert(47_000_001 * n, 33_331 * n) for n in range(1, 21)]
    duplicate_changes = [make_insert(90_001_000 * n, 90_001 * n) for n in range(1, 11)]
    table.apply(
        make_changes_df(spark, new_changes + late_changes + duplicate_changes), 3
    )
    assert (
        0
        < sum(map(scanned_rows, scans))
        < n_rows / (60 if kind == "deliveries" else 10)
    )
    result_df = table.rows()
    assert (
        result_df.first().row_count == n_rows
        if kind == "totals"
        else result_df.count() == n_rows + 190
    )


def test_rejects_storage_layout_mismatch(spark, tmp_path):
    StreamingHistory(spark, str(tmp_path), ITEMS).apply(
        make_changes_df(spark, LOG[:5]), 1
    )
    with pytest.raises(
        ValueError, match="written with arrangement Sorted, not Bucketed"
    ):
        StreamingReplica(spark, str(tmp_path), ITEMS).apply(
            make_changes_df(spark, LOG[5:9]), 2
        )


def test_pipe_files_are_processed_exactly_once_across_restarts(spark, tmp_path):
    inputs = [tmp_path / "in1", tmp_path / "in2"]
    output = str(tmp_path / "out")
    file_batches = [
        {"in1/a.csv": ['t|1|I|etl|||" 7"|Ida', ""], "in2/meta.csv": ["column", "at"]},
        {},
        {"in1/b.csv": ['t|1|I|etl|||" 7"|Ida'], "in2/a b.csv": ['t|2|D|etl|7|""']},
    ]
    for files in file_batches:
        write_files(tmp_path, files)
        stream_change_key_job(spark, inputs, output, 1, 8).awaitTermination()
    batch_result_df = change_key_job(
        spark, inputs, str(tmp_path / "batch"), 1, 8, mode=Mode.IMAGES
    )
    assert batch_result_df.count() == 3
    assert to_multiset(spark.read.parquet(output)) == to_multiset(batch_result_df)
    with pytest.raises(ValueError, match="state the width"):
        stream_change_key_job(spark, inputs, output, 1)


def test_running_stream_flattens_files_as_they_arrive(spark, tmp_path):
    write_files(tmp_path, {"in/meta.dat": ["a,b,c,d,e,f"], "in/1.csv": ["1,I,,,x,y"]})
    output = str(tmp_path / "out")
    query = stream_flatten_job(
        spark, [tmp_path / "in"], output, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_files(tmp_path, {"2.csv": ["2,D,x,y"] * 2})
        (tmp_path / "2.csv").rename(tmp_path / "in/2.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    stream_flatten_job(spark, [tmp_path / "in"], output).awaitTermination()
    line_counts = Counter(row.value for row in spark.read.text(output).collect())
    assert line_counts == {"1|I|x|y|1.csv": 1, "2|D|x|y|2.csv": 2}
