"""Build a current-state table from CSV files whose columns are added, renamed and reordered."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    isnull,
    lit,
    max_by,
    size,
    struct,
    transform,
    when,
)

from changewright.functions.cleansing import cleanse_to_null
from changewright.functions.columns import column
from changewright.functions.delimited import quoted_fields
from changewright.functions.paths import parent_directory
from changewright.functions.values import to_log_position
from changewright.jobs.screening import QUARANTINE
from changewright.layout import SourceTable, after, before
from changewright.operators.replay import EXISTED, PRESENT, to_key_events
from changewright.plans.filters import filter_without_pushdown
from changewright.plans.skew import skew_aware_join
from changewright.sinks.versioned import ROWS, VersionedTable
from changewright.sources.landing import LINE_SIDECAR, Inputs, open_landing
from changewright.sources.records import drop_blank_lines
from changewright.sources.sidecars import (
    DirectoryLayouts,
    validate_field_names,
    find_layouts,
)

(_AFTER,) = after([""])


def merge_layouts_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    key: Sequence[str],
    renames: Mapping[str, str] | None = None,
    *,
    sidecar_name: str = LINE_SIDECAR,
) -> VersionedTable:
    """Replay directories with different schemas into the next version of the table at `output`.

    Each directory's sidecar lists its fields: `seq`, `op`, and `pre_X` and `post_X` for a column X.
    `renames` maps column aliases to their output names. The table has the union of all schemas'
    columns plus `last_seq`. A column missing from a record's schema becomes null, except that an
    update that does not change the key preserves the existing value. Lines with no sidecar, a
    mismatched field count or a non-numeric `seq` go to the `quarantine` dataset. Rerunning the job
    produces the same rows.
    """
    landing = open_landing(spark, inputs, sidecar_name=sidecar_name)
    layouts = find_layouts(landing, sidecar_name)
    aliases = {
        alias: name
        for add_prefix in (before, after)
        for alias, name in zip(
            add_prefix(renames or {}), add_prefix((renames or {}).values())
        )
    }
    table = _build_source_table(layouts, key, aliases)
    records = _parse_records(landing.numbered_lines(), layouts, table, aliases)
    is_rejected = col("_reason").isNotNull()
    quarantine_df = filter_without_pushdown(records, is_rejected).select(
        "_order.path",
        "_order.line_no",
        col("_line").alias("line"),
        col("_reason").alias("reason"),
    )
    output_table = VersionedTable(spark, output)
    output_table.commit(
        replace={
            ROWS: _replay_changes(
                filter_without_pushdown(records, ~is_rejected), table
            ),
            QUARANTINE: quarantine_df,
        }
    )
    return output_table


def _build_source_table(
    layouts: DirectoryLayouts, key: Sequence[str], aliases: dict[str, str]
) -> SourceTable:
    columns = dict.fromkeys(
        aliases.get(name, name).removeprefix(_AFTER)
        for directory, names in layouts.variants.items()
        for name in validate_field_names(names, f"in {directory}")
        if name.startswith(_AFTER)
    )
    return SourceTable(tuple(key), tuple(name for name in columns if name not in key))


def _parse_records(
    lines: DataFrame,
    layouts: DirectoryLayouts,
    table: SourceTable,
    aliases: dict[str, str],
) -> DataFrame:
    """Parse each line into cleansed, named columns.

    Also adds the sort key `_order`, the `_has` flags for which value columns the line's schema
    contains, the raw `_line` and the rejection `_reason`.
    """
    target_fields = ["seq", "op", *before(table.key), *after(table.columns)]

    def resolve_alias(name: Column) -> Column:
        return coalesce(
            *(when(name == alias, target) for alias, target in aliases.items()), name
        )

    names = transform("names", resolve_alias)
    positions = transform(
        lit(target_fields), lambda name: array_position(names, name).cast("int") - 1
    )
    layouts_df = layouts.names.select(
        "directory", size("names").alias("width"), positions.alias("positions")
    )
    lines_df = drop_blank_lines(lines).withColumn("directory", parent_directory("path"))
    parsed_df = skew_aware_join(lines_df, layouts_df, ["directory"]).withColumn(
        "fields", quoted_fields("line")
    )
    field_exprs = {
        name: cleanse_to_null(get("fields", get("positions", index)))
        for index, name in enumerate(target_fields)
    }
    seq = to_log_position(field_exprs.pop("seq"))
    reason = (
        when(isnull("width"), "layout")
        .when(size("fields") != col("width"), "width")
        .when(seq.isNull(), "seq")
    )
    value_positions = F.slice(
        "positions", len(target_fields) - len(table.values) + 1, len(table.values)
    )
    return parsed_df.select(
        *(value.alias(name) for name, value in field_exprs.items()),
        struct(seq.alias("seq"), "path", "line_no").alias("_order"),
        transform(value_positions, lambda position: position >= 0).alias("_has"),
        col("line").alias("_line"),
        reason.alias("_reason"),
    )


def _replay_changes(records: DataFrame, table: SourceTable) -> DataFrame:
    """Compute current rows in one aggregation, taking each column from its latest relevant event."""
    events = to_key_events(records, table, ["_order", "_has"])
    is_in_place_update = col(PRESENT) & col(EXISTED)
    latest_values = [
        max_by(
            column(name), when(col("_has")[index] | ~is_in_place_update, col("_order"))
        ).alias(name)
        for index, name in enumerate(table.values)
    ]
    latest_df = events.groupBy(*table.key).agg(
        F.max(struct("_order", PRESENT)).alias("_last"), *latest_values
    )
    return latest_df.filter(col("_last")[PRESENT]).select(
        *map(column, table.columns), col("_last._order.seq").alias("last_seq")
    )
