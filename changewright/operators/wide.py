"""Operators for pipe-delimited records with thousands of fields.

A plan with one expression per field takes seconds to build and falls back from whole-stage code
generation. These operators keep fields in arrays, so plan size is independent of record width.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    inline_outer,
    length,
    lit,
    posexplode_outer,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from changewright.functions import values
from changewright.functions.cleansing import cleanse, cleanse_to_null, empty_to_null
from changewright.functions.columns import backquoted
from changewright.functions.delimited import slice_and_cleanse, field_at, split_fields
from changewright.functions.keys import key_hash, select_key_by_operation
from changewright.layout import INSERT, OP_POSITION, UPDATE, RecordLayout
from changewright.operators.records import PK_HASH
from changewright.sources.records import (
    FILE_NAME_COLUMN,
    drop_blank_lines,
    split_full_lines,
    with_file_name,
)

# Above this many fields, one expression per field generates a method too large for the JVM to compile.
WIDE_TABLE_THRESHOLD = 40

# 2^12 HyperLogLog buckets give a standard error of 1.6%; counts are exact up to a few hundred values.
SKETCH_PRECISION = 12
# Spark uses hash aggregation for sketches only while a task sees fewer than 128 groups.
SKETCH_GROUPS = 120

_INTEGER, _DECIMAL, _DATE, _TEXT = 1, 2, 4, 8


def parse_keyed_arrays(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse each line into cleansed `metadata` and `kept` arrays, with `fileName` and `pk_hash`."""

    def get_field(position: int) -> Column:
        return cleanse(empty_to_null(get("fields", position)))

    key_cols = select_key_by_operation(
        get_field(OP_POSITION),
        map(get_field, layout.insert_key_positions),
        map(get_field, layout.other_key_positions),
    )
    split_df = with_file_name(drop_blank_lines(lines)).withColumn(
        "fields", split_fields("line")
    )
    return split_df.select(
        slice_and_cleanse("fields", 0, layout.metadata_width).alias("metadata"),
        slice_and_cleanse("fields", layout.slice_start, layout.slice_width).alias(
            "kept"
        ),
        FILE_NAME_COLUMN,
        key_hash(key_cols).alias(PK_HASH),
    )


def unpack(
    df: DataFrame, layout: RecordLayout, column_names: Sequence[str]
) -> DataFrame:
    """Expand the output of `parse_keyed_arrays` into one column per field, named by raw position."""
    sources = [f"metadata[{index}]" for index in range(layout.metadata_width)]
    sources += [f"kept[{index}]" for index in range(layout.slice_width)]
    targets = [backquoted(column_names[position]) for position in layout.kept_positions]
    select_exprs = [
        f"{source} AS {target}" for source, target in zip(sources, targets, strict=True)
    ]
    return df.selectExpr(*select_exprs, FILE_NAME_COLUMN, PK_HASH)


def pack(df: DataFrame, metadata_width: int) -> DataFrame:
    """Reverse `unpack`, packing fields into arrays so feeds of different widths share a schema."""
    fields = [
        backquoted(name)
        for name in df.columns
        if name not in (FILE_NAME_COLUMN, PK_HASH)
    ]
    return df.selectExpr(
        f"array({', '.join(fields[:metadata_width])}) AS metadata",
        f"array({', '.join(fields[metadata_width:])}) AS kept",
        FILE_NAME_COLUMN,
        PK_HASH,
    )


def find_changed_cells(
    lines: DataFrame, layout: RecordLayout, key_cols: Sequence[str]
) -> DataFrame:
    """Return one row per update and image `position` whose cleansed value changed.

    `key_cols` names the leading fields of the before image. Fields with equal raw values are
    filtered out first, so only a few per record are cleansed or exploded.
    """
    old_start = layout.metadata_width
    new_start = layout.metadata_width + layout.image_width

    def get_old_value(position: Column | int) -> Column:
        return get("fields", position + old_start)

    def get_new_value(position: Column) -> Column:
        return get("fields", position + new_start)

    positions = sequence(lit(0), lit(layout.image_width - 1))
    changed_cells = transform(
        F.filter(
            positions,
            lambda position: get_old_value(position) != get_new_value(position),
        ),
        lambda position: struct(
            position.alias("position"),
            cleanse_to_null(get_old_value(position)).alias("old_value"),
            cleanse_to_null(get_new_value(position)).alias("new_value"),
        ),
    )
    updates = parse_records_with_op(lines, layout.width, UPDATE)
    keyed_updates = updates.withColumns(
        {
            name: cleanse_to_null(get_old_value(index))
            for index, name in enumerate(key_cols)
        }
    )
    return (
        keyed_updates.select("path", "line_no", *key_cols, inline(changed_cells))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select("path", "line_no", "position", *key_cols, "old_value", "new_value")
    )


def profile_columns(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Profile each after-image column: non-null and null counts, max length and narrowest type."""
    # With a non-outer explode, Spark would split each line again just to check it is not empty.
    exploded = posexplode_outer("image").alias("position", "raw")
    cells = _after_images(lines, layout).select(exploded)
    value = col("value")
    type_flag = (
        when(value.isNull(), 0)
        .when(values.matches(value, values.INTEGER_PATTERN), _INTEGER)
        .when(values.matches(value, values.DECIMAL_PATTERN), _DECIMAL)
        .when(values.to_date(value).isNotNull(), _DATE)
        .otherwise(_TEXT)
    )
    stats_df = (
        cells.select("position", cleanse_to_null(empty_to_null("raw")).alias("value"))
        .groupBy("position")
        .agg(
            count("*").alias("cells"),
            count(value).alias("filled"),
            F.max(length(value)).alias("max_length"),
            bit_or(type_flag).alias("kinds"),
        )
    )
    type_mask = zeroifnull("kinds")
    proposed_type = (
        when(type_mask == 0, "empty")
        .when(type_mask == _INTEGER, "integer")
        .when(type_mask.isin(_DECIMAL, _INTEGER | _DECIMAL), "decimal")
        .when(type_mask == _DATE, "date")
        .otherwise("string")
    )
    return fill_missing_positions(stats_df, layout.image_width).select(
        "position",
        zeroifnull("filled").alias("filled"),
        zeroifnull(col("cells") - col("filled")).alias("nulls"),
        "max_length",
        proposed_type.alias("proposed_type"),
    )


def estimate_column_cardinality(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each after-image column.

    Only HyperLogLog sketches are shuffled. Adjacent columns share a group, with one sketch each,
    to keep the number of groups low enough for hash aggregation.
    """
    cols_per_group = math.ceil(layout.image_width / SKETCH_GROUPS)
    group_starts = sequence(lit(0), lit(layout.image_width - 1), lit(cols_per_group))

    def get_value_at(offset: int) -> Column:
        raw = get("image", col("start") + offset)
        return cleanse_to_null(empty_to_null(raw)).alias(f"lane_{offset}")

    def summarize_column(offset: int) -> Column:
        sketch = hll_sketch_agg(f"lane_{offset}", SKETCH_PRECISION)
        return struct(
            (col("start") + offset).alias("position"),
            count(f"lane_{offset}").alias("filled"),
            hll_sketch_estimate(sketch).alias("distinct_values"),
        )

    stats_df = (
        _after_images(lines, layout)
        .select("image", explode(group_starts).alias("start"))
        .select("start", *map(get_value_at, range(cols_per_group)))
        .groupBy("start")
        .agg(array(*map(summarize_column, range(cols_per_group))).alias("summaries"))
        .select(inline_outer("summaries"))
    )
    return fill_missing_positions(stats_df, layout.image_width).fillna(0)


def fill_missing_positions(stats_df: DataFrame, num_positions: int) -> DataFrame:
    """Return one row per `position` from 0 to `num_positions` - 1, even if `stats_df` is empty."""
    positions = stats_df.sparkSession.range(num_positions, numPartitions=1)
    return positions.select(col("id").cast("int").alias("position")).join(
        stats_df, "position", "left"
    )


def parse_records_with_op(lines: DataFrame, width: int, *operations: str) -> DataFrame:
    """Split full-width lines into raw `fields`, filtering on `operations` before the split."""
    matching_lines = lines.filter(
        cleanse(field_at("line", OP_POSITION)).isin(*operations)
    )
    return split_full_lines(matching_lines, width)


def _after_images(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    image = F.slice("fields", -layout.image_width, layout.image_width)
    return parse_records_with_op(lines, layout.width, INSERT, UPDATE).select(
        image.alias("image")
    )
