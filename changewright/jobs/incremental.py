"""Incremental change-key job for directories that keep receiving new files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from changewright.jobs.change_key import open_feed
from changewright.layout import Mode
from changewright.plans.scratch import materialize
from changewright.sinks.versioned import ROWS, VersionedTable
from changewright.sources.landing import Inputs

log = logging.getLogger(__name__)

PROCESSED_FILES = "taken_files"
FILES_PER_COMMIT = 50_000


def incremental_change_key_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    key_count: int,
    width: int | None = None,
    *,
    mode: Mode = Mode.IMAGES,
    sidecar: str | None = None,
    run_no: int | None = None,
    ready_files: DataFrame | None = None,
    files_per_commit: int = FILES_PER_COMMIT,
) -> DataFrame:
    """Append all unprocessed files to the versioned table at `output`.

    Files are processed in batches of `files_per_commit`. Their rows and paths are committed
    atomically, so an interrupted run neither loses nor duplicates data. A run with no new files
    writes nothing, and a run with a different width, mode or key count is rejected. Rows are tagged
    with `run_no`, which defaults to the highest so far plus one. Returns the rows of all runs.

    If partially written files can be visible, pass `ready_files` with the `path`s that are safe to
    process, formatted as in `Landing.files`.
    """
    if width is None and sidecar is None:
        raise ValueError("state the width or a sidecar, so that all runs agree on it")
    feed = open_feed(spark, inputs, key_count, width, mode, sidecar)
    table = VersionedTable(spark, output)
    table.require(
        width=feed.layout.width, mode=feed.layout.mode.value, key_count=key_count
    )
    if run_no is None:
        run_no = (table.highest_batch() or 0) + 1

    new_files = feed.landing.files()
    if ready_files is not None:
        new_files = new_files.join(ready_files, "path", "left_semi")
    if table.exists():
        new_files = new_files.join(table.read(PROCESSED_FILES), "path", "left_anti")
    pending_files = materialize(new_files, "new-files")
    run_no_col = lit(run_no).alias("run_no")
    file_count = pending_files.count()
    log.info("run %d found %d new files", run_no, file_count)
    if not file_count and not table.exists():
        return feed.keyed(feed.landing.lines().limit(0)).select(run_no_col, "*")

    for remaining_count in range(file_count, 0, -files_per_commit):
        batch_files = pending_files.orderBy("path").limit(files_per_commit)
        staged_files = table.stage(
            batch_files.select("path", run_no_col), PROCESSED_FILES
        )
        keyed_df = feed.keyed(feed.landing.lines_of(staged_files.rows)).select(
            run_no_col, "*"
        )
        table.commit(
            append={ROWS: keyed_df, PROCESSED_FILES: staged_files}, batch=run_no
        )
        table.compact(ROWS)
        table.compact(PROCESSED_FILES)
        if remaining_count > files_per_commit:
            pending_files = pending_files.filter(
                col("path") > staged_files.rows.agg(F.max("path")).first()[0]
            )
    return table.read()
