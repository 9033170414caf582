"""Validate, deduplicate and repair pipe-delimited lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    concat_ws,
    count,
    left,
    lit,
    ltrim,
    md5,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from changewright.functions.cleansing import TRIM_CHARACTERS, cleanse
from changewright.functions.columns import any_null, column
from changewright.functions.delimited import (
    cleanse_all_to_null,
    field_at,
    field_count,
    split_fields,
    split_outside_quotes,
)
from changewright.functions.keys import key_hash
from changewright.functions.values import matches, to_log_position, to_timestamp
from changewright.layout import (
    OP_POSITION,
    OPERATIONS,
    SEQ_POSITION,
    TIME_POSITION,
    RecordLayout,
)
from changewright.operators.records import PK_HASH, cleanse_table, record_key
from changewright.plans.ordered import max_before, with_ordered_windows
from changewright.plans.scratch import materialize
from changewright.sources.records import (
    FILE_NAME_COLUMN,
    drop_blank_lines,
    full_lines,
    read_records,
    check_reserved_names,
)

# A record starts with its commit timestamp, so match a four-digit year and a hyphen.
RECORD_START_PATTERN = r"[0-9]{4}-"
RECORD_START_LENGTH = 5


def validate_lines(
    lines: DataFrame, layout: RecordLayout, column_names: Sequence[str]
) -> DataFrame:
    """Return each non-blank line with a rejection `reason`, or its fields and key hash if valid.

    `reason` is the first check to fail, in this order: 'width', 'op', 'seq', 'time' and 'key'.
    """
    check_reserved_names(column_names, ["reason", PK_HASH])
    passthrough_cols = [FILE_NAME_COLUMN, "line"]
    records = cleanse_table(
        read_records(lines, column_names, keep=passthrough_cols),
        empty_as_null=True,
        skip=passthrough_cols,
    )
    key_cols = record_key(records, layout)
    reason = (
        when(field_count("line") != layout.width, "width")
        .when(
            ~column(column_names[OP_POSITION]).isin(*OPERATIONS).eqNullSafe(True), "op"
        )
        .when(to_log_position(column_names[SEQ_POSITION]).isNull(), "seq")
        .when(to_timestamp(column_names[TIME_POSITION]).isNull(), "time")
        .when(any_null(key_cols), "key")
    )
    is_valid = col("reason").isNull()
    output_cols = [column_names[position] for position in layout.kept_positions]
    return records.withColumn("reason", reason).select(
        *(when(is_valid, column(name)).alias(name) for name in output_cols),
        FILE_NAME_COLUMN,
        when(is_valid, key_hash(key_cols)).alias(PK_HASH),
        "line",
        "reason",
    )


def drop_resent(lines: DataFrame, width: int) -> DataFrame:
    """Deduplicate full-width lines by `seq`, keeping the first by path and then line number.

    `copies` and `files` count the occurrences and the files containing them, and `conflicting`
    flags duplicates that differ after cleansing. Lines are aggregated per file first, so the input
    is read once and no join is needed.
    """
    seq = to_log_position(cleanse(field_at("line", SEQ_POSITION)))
    sequenced_df = full_lines(lines, width).withColumn("seq", seq).dropna(subset="seq")
    fields = transform(split_fields("line"), lambda field: cleanse(field))
    hashed_df = sequenced_df.withColumn("content", md5(array_join(fields, "|")))
    per_file_df = hashed_df.groupBy("seq", "path").agg(
        F.min(struct("path", "line_no", "line")).alias("first"),
        count("*").alias("copies"),
        F.min("content").alias("least"),
        F.max("content").alias("greatest"),
    )
    deduplicated_df = per_file_df.groupBy("seq").agg(
        F.min("first").alias("first"),
        F.sum("copies").alias("copies"),
        count("*").alias("files"),
        (F.min("least") != F.max("greatest")).alias("conflicting"),
    )
    return deduplicated_df.select("seq", "first.*", "copies", "files", "conflicting")


def repair_records(lines: DataFrame, width: int) -> DataFrame:
    """Reassemble multiline records and split them into fields on unquoted pipes.

    A line that does not match the record start pattern continues the previous line. Continuation
    lines are rare, so only their text is shuffled for the window; other lines contribute only
    their line numbers.
    """
    prefix = left(ltrim("line", lit('"' + TRIM_CHARACTERS)), lit(RECORD_START_LENGTH))
    flagged_lines = drop_blank_lines(lines).withColumn(
        "opens", matches(prefix, RECORD_START_PATTERN)
    )
    is_record_start = col("opens")
    window_input = flagged_lines.select(
        "path", "line_no", "opens", when(~is_record_start, col("line")).alias("line")
    )
    windowed_df = with_ordered_windows(
        window_input,
        ["path"],
        ["line_no"],
        {"owner": max_before(when(is_record_start, col("line_no")))},
    )
    sorted_lines = array_sort(collect_list(struct("line_no", "line")))
    continuations = (
        windowed_df.filter(~is_record_start)
        .groupBy("path", "owner")
        .agg(
            F.min("line_no").alias("first_no"),
            count("*").alias("tail_count"),
            array_join(sorted_lines["line"], " ").alias("tail"),
        )
    )
    continuations = materialize(continuations, "continued-lines")

    matched_continuations = continuations.dropna(subset="owner").withColumnRenamed(
        "owner", "line_no"
    )
    reassembled_df = (
        flagged_lines.filter(is_record_start)
        .join(matched_continuations, ["path", "line_no"], "left")
        .select(
            "path",
            "line_no",
            (zeroifnull("tail_count") + 1).alias("line_count"),
            concat_ws(" ", "line", "tail").alias("text"),
        )
    )
    # Any lines before the first record start in a file form a separate record.
    orphaned_df = continuations.filter(col("owner").isNull()).select(
        "path", "first_no", "tail_count", "tail"
    )
    return (
        reassembled_df.union(orphaned_df)
        .select("path", "line_no", col("line_count").cast("int"), "text")
        .withColumn("fields", cleanse_all_to_null(split_outside_quotes("text")))
        .withColumn("complete", size("fields") == width)
        .drop("text")
    )
