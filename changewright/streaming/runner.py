"""Start streaming queries with exactly-once semantics."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from changewright.filesystem import RemotePath
from changewright.sinks.files import WRITE_OPTIONS, check_format
from changewright.sinks.versioned import VersionedTable

# The checkpoint is stored inside the output directory, so the two are moved or deleted together.
CHECKPOINT_FOLDER = "_checkpoint"


def append_to_folder(
    df: DataFrame, output: str, file_format: str, interval: str | None
) -> StreamingQuery:
    """Append to a file sink. Spark logs committed files, and Spark readers ignore all others."""
    check_format(file_format)
    writer = df.writeStream.format(file_format).options(**WRITE_OPTIONS[file_format])
    return _start_query(writer.option("path", output), output, interval)


def apply_to_table(
    df: DataFrame,
    table: VersionedTable,
    apply_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Call `apply_batch(batch_df, batch)` for each micro-batch.

    The callback must commit exactly once, using the given batch number, which starts at 1. On
    restart, Spark replays the last batch it did not record as complete; that batch is skipped if
    the table has already committed it. The table stores the query ID from the checkpoint, so a
    stream with a new checkpoint fails instead of silently skipping its batches.
    """
    metadata_path = RemotePath(
        table.spark, f"{table.path}/{CHECKPOINT_FOLDER}/metadata"
    )

    def apply_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        batch = batch_id + 1
        query_id = json.loads(metadata_path.read_text())["id"]
        is_same_query = table.latest.settings.get("stream") == query_id
        if (table.highest_batch() or 0) > (batch if is_same_query else batch_id):
            raise RuntimeError(
                f"{table.path} is ahead of its stream; was the checkpoint removed?"
            )
        table.require(stream=query_id)
        if not table.has_applied(batch):
            apply_batch(batch_df, batch)

    return _start_query(
        df.writeStream.foreachBatch(apply_idempotently), table.path, interval
    )


def _start_query(
    writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    checkpoint = f"{output.rstrip('/')}/{CHECKPOINT_FOLDER}"
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
