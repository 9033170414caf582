"""Load jobs that quarantine malformed lines instead of padding, truncating or dropping them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from changewright.filesystem import require_path_absent
from changewright.jobs.change_key import open_feed
from changewright.layout import PIPE_METADATA_WIDTH, Mode, RecordLayout, SourceTable
from changewright.operators.file_replay import (
    to_table_rows,
    replay_fields,
    replay_lines,
    fields_rejection_reason,
    line_rejection_reason,
)
from changewright.operators.screening import drop_resent, repair_records, validate_lines
from changewright.plans.scratch import materialize
from changewright.sinks.files import (
    ACCEPTED,
    OUTCOME_COLUMN,
    QUARANTINED,
    write_table,
    write_with_quarantine,
)
from changewright.sinks.versioned import ROWS, VersionedTable
from changewright.sources.landing import Inputs, open_landing
from changewright.sources.records import drop_blank_lines, check_reserved_names

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"


def validated_change_key_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    key_count: int,
    width: int | None = None,
    *,
    sidecar: str | None = None,
    keep_accepted_lines: bool = False,
) -> DataFrame:
    """Add key hashes to valid records and quarantine invalid lines with a reason, in one pass.

    `output/outcome=accepted` gets the metadata, cleansed after image, file name and hash, plus the
    raw line if `keep_accepted_lines`. `output/outcome=quarantined` gets the raw line, file name and
    reason. Fails unless their row counts add up to the lines read. Returns both partitions.
    """
    require_path_absent(spark, output)
    feed = open_feed(spark, inputs, key_count, width, Mode.IMAGES, sidecar)
    check_reserved_names(feed.names, [OUTCOME_COLUMN])
    input_metrics = Observation()
    lines = drop_blank_lines(feed.landing.lines()).observe(
        input_metrics, count("*").alias("lines")
    )
    validated_df = validate_lines(lines, feed.layout, feed.names)
    is_rejected = col("reason").isNotNull()
    if not keep_accepted_lines:
        validated_df = validated_df.withColumn("line", when(is_rejected, col("line")))
    written_df = write_with_quarantine(validated_df, output, is_rejected)

    outcome_counts = (
        count_if(col(OUTCOME_COLUMN) == outcome) for outcome in (ACCEPTED, QUARANTINED)
    )
    accepted_count, quarantined_count = written_df.agg(*outcome_counts).first()
    input_count = input_metrics.get.get("lines", 0)
    if accepted_count + quarantined_count != input_count:
        raise RuntimeError(
            f"read {input_count} lines, but wrote {accepted_count} and quarantined {quarantined_count}"
        )
    log.info("accepted %d of %d lines", accepted_count, input_count)
    return written_df


def repair_job(
    spark: SparkSession, inputs: Inputs, output: str, width: int
) -> DataFrame:
    """Reassemble broken records, write the complete ones and quarantine the rest. Returns both."""
    require_path_absent(spark, output)
    records = repair_records(open_landing(spark, inputs).numbered_lines(), width)
    return write_with_quarantine(records, output, ~col("complete"))


def drop_resent_job(
    spark: SparkSession, inputs: Inputs, output: str, width: int
) -> DataFrame:
    """Deduplicate changes that were delivered in multiple files, and write the result."""
    require_path_absent(spark, output)
    return write_table(
        drop_resent(open_landing(spark, inputs).numbered_lines(), width), output
    )


def files_to_table_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    table: SourceTable,
    *,
    width: int | None = None,
    repair: bool = False,
) -> VersionedTable:
    """Rebuild a source table from all its pipe-delimited files, as the next version at `output`.

    Lines with the wrong field count, an unknown operation code or a non-numeric `seq` go to the
    `quarantine` dataset. With `repair`, broken records are reassembled first so that their changes
    are not lost. Rerunning the job produces the same rows. For a feed too wide to name every
    column, pass its `width`: the last column of `table` then holds the remaining fields as an array.
    """
    min_width = PIPE_METADATA_WIDTH + 2 * len(table.columns)
    if width is not None and width < min_width:
        raise ValueError(
            f"two images of this table take {min_width} fields, not {width}"
        )
    layout = RecordLayout(
        width or min_width, mode=Mode.IMAGES, key_count=len(table.key)
    )
    landing = open_landing(spark, inputs)
    if repair:
        repaired_df = materialize(
            repair_records(landing.numbered_lines(), layout.width), "repaired"
        )
        records = repaired_df.withColumn("reason", fields_rejection_reason(layout))
        replay_fn = replay_fields
    else:
        lines = drop_blank_lines(landing.lines())
        records = lines.withColumn("reason", line_rejection_reason(layout))
        replay_fn = replay_lines

    is_valid = col("reason").isNull()
    current_df = to_table_rows(
        replay_fn(records.filter(is_valid), layout), layout, table
    )
    output_table = VersionedTable(spark, output)
    output_table.commit(
        replace={ROWS: current_df, QUARANTINE: records.filter(~is_valid)}
    )
    return output_table
