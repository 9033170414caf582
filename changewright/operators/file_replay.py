"""Replay pipe-delimited records directly from files, with the semantics of `operators.replay`.

Ties on `seq` are broken by record content, so the result does not depend on the order of files
or lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, size, when

from changewright.functions.cleansing import cleanse, cleanse_to_null
from changewright.functions.delimited import (
    cleanse_all_to_null,
    field_at,
    field_count,
    split_fields,
)
from changewright.functions.keys import key_hash
from changewright.functions.values import to_log_position
from changewright.layout import (
    OP_POSITION,
    OPERATIONS,
    SEQ_POSITION,
    RecordLayout,
    SourceTable,
    after,
    before,
)
from changewright.operators.records import PK_HASH
from changewright.operators.replay import EXISTED, PRESENT, to_key_events, newest_events


def line_rejection_reason(layout: RecordLayout) -> Column:
    """Return why `line` cannot be replayed ('width', 'op' or 'seq'), or null if it is valid."""
    op, seq = (
        cleanse(field_at("line", position)) for position in (OP_POSITION, SEQ_POSITION)
    )
    return _rejection_reason(field_count("line") == layout.width, op, seq)


def fields_rejection_reason(layout: RecordLayout) -> Column:
    """Like `line_rejection_reason`, but for a record with a cleansed `fields` array."""
    op, seq = (get("fields", position) for position in (OP_POSITION, SEQ_POSITION))
    return _rejection_reason(size("fields") == layout.width, op, seq)


def replay_lines(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Replay valid lines, returning `last_seq` and raw `fields` of each live key's latest line.

    Only the operation code, `seq` and keys are cleansed here, so the rest of a wide record is
    processed once per key rather than once per change.
    """
    parsed = lines.select("line", split_fields("line").alias("fields"))
    latest = _get_latest_live_records(
        parsed, layout, "line", lambda pos: cleanse_to_null(get("fields", pos))
    )
    return latest.select("last_seq", split_fields("line").alias("fields"))


def replay_fields(records: DataFrame, layout: RecordLayout) -> DataFrame:
    """Like `replay_lines`, but for valid records with a cleansed `fields` array."""
    return _get_latest_live_records(
        records, layout, "fields", lambda pos: get("fields", pos)
    )


def to_table_rows(
    latest_records: DataFrame, layout: RecordLayout, table: SourceTable
) -> DataFrame:
    """Map each record's after image to the columns of `table`, plus `last_seq` and `pk_hash`.

    If there are more fields than columns, the last value column holds the remainder as an array.
    """
    start, names = layout.slice_start, table.columns
    image_cols = [
        cleanse_to_null(get("fields", start + offset)) for offset in range(len(names))
    ]
    if layout.image_width > len(names):
        remaining = F.slice(
            "fields", start + len(names), layout.image_width - len(names) + 1
        )
        image_cols[-1] = cleanse_all_to_null(remaining)
    rows = latest_records.select(*image_cols, "last_seq").toDF(*names, "last_seq")
    return rows.withColumn(PK_HASH, key_hash(table.key))


def _rejection_reason(has_expected_width: Column, op: Column, seq: Column) -> Column:
    return (
        when(~has_expected_width, "width")
        .when(~op.isin(*OPERATIONS).eqNullSafe(True), "op")
        .when(to_log_position(seq).isNull(), "seq")
    )


def _get_latest_live_records(
    records: DataFrame,
    layout: RecordLayout,
    payload_col: str,
    get_field: Callable[[int], Column],
) -> DataFrame:
    key_table = SourceTable(
        tuple(f"key_{index}" for index in range(layout.key_count)), ()
    )
    positions = [*layout.other_key_positions, *layout.insert_key_positions]
    changes = records.select(
        payload_col,
        get_field(SEQ_POSITION).try_cast("bigint").alias("seq"),
        get_field(OP_POSITION).alias("op"),
        *(
            get_field(pos).alias(name)
            for pos, name in zip(
                positions, before(key_table.key) + after(key_table.key)
            )
        ),
    )
    order = ["seq", payload_col]
    latest = newest_events(
        to_key_events(changes, key_table, order).drop(EXISTED), key_table, order=order
    )
    return latest.filter(PRESENT).select(col("seq").alias("last_seq"), payload_col)
