"""DuckDB SQL fragments shared by the `_sql` modules.

The reference SQL favors simplicity over scalability and shares no logic with the Spark code, so
the two implementations can be validated against each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from changewright.layout import SourceTable

IS_NON_BLANK = r"regexp_matches(line, '[^\x00-\x20]')"
FILE_NAME = "regexp_extract(path, '[^/]*$')"
DIRECTORY = "regexp_extract(path, '^(.*)/[^/]*$', 1)"


def format_list(template: str, names: Iterable[object]) -> str:
    """Substitute each name for `{0}` in `template` and join the results with commas."""
    return ", ".join(template.format(name) for name in names)


def strip_sql(value: str, characters: str = r"\x00-\x20") -> str:
    return f"regexp_replace({value}, '^[{characters}]+|[{characters}]+$', '', 'g')"


def cleansed(value: str, characters: str = r"\x00-\x20") -> str:
    return strip_sql(f"""replace(replace({value}, '"', ''), chr(12), '')""", characters)


def normalized(value: str) -> str:
    return f"nullif({cleansed(value)}, '')"


def composite_key_sql(*parts: str) -> str:
    return " || '~' || ".join(f"coalesce({part}, 'null')" for part in parts)


def key_hash_sql(*parts: str) -> str:
    return f"md5({composite_key_sql(*parts)})"


def key_hash_by_operation_sql(
    op: str, insert_key: Iterable[str], other_key: Iterable[str]
) -> str:
    return f"CASE WHEN {op} = 'I' THEN {key_hash_sql(*insert_key)} ELSE {key_hash_sql(*other_key)} END"


def parse_amount_sql(value: str) -> str:
    pattern = r"-?[0-9]{1,10}(\.[0-9]{1,2})?"
    return f"CASE WHEN regexp_full_match({value}, '{pattern}') THEN {value}::DECIMAL(12, 2) END"


def parse_date_sql(value: str) -> str:
    matches_format = f"regexp_full_match({value}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"CASE WHEN {matches_format} AND {value} NOT LIKE '0000%' THEN try_cast({value} AS DATE) END"


def pipe_records_sql(table: str, transform: Callable[[str], str] = str) -> str:
    """Return SQL that splits non-blank lines on pipes and applies `transform` to each field.

    The fields go in the list `f`, which is 1-indexed: `f[1]` is field 0.
    """
    field_sql = transform("nullif(x, '')")
    return f"""
        SELECT path, line_no, line, {FILE_NAME} AS fileName,
               list_transform(string_split(line, '|'), lambda x: {field_sql}) AS f
        FROM {table} WHERE {IS_NON_BLANK}"""


def positional_fields_sql(positions: Iterable[int]) -> str:
    return ", ".join(f"f[{position + 1}] AS _c{position}" for position in positions)


def field_slice_sql(start: int | str, stop: int | str) -> str:
    """Return SQL for the list of fields from `start` to `stop` (exclusive), padded with nulls."""
    return f"list_transform(range({start}, {stop}), lambda i: f[i + 1])"


def transform_columns_sql(
    table: str, transform: Callable[[str], str], columns: Iterable[str]
) -> str:
    """Return SQL that selects from `table` with `transform` applied to `columns`."""
    return f"SELECT * REPLACE ({format_list(transform('{0}') + ' AS {0}', columns)}) FROM {table}"


def change_rows_sql(
    table: str, source: SourceTable, transform: Callable[[str], str]
) -> str:
    image_columns = [
        f"{prefix}_{name}" for prefix in ("pre", "post") for name in source.columns
    ]
    return transform_columns_sql(table, transform, ["op", "db_user", *image_columns])


def deduplicated_unload_sql(table: str, source: SourceTable) -> str:
    """Return SQL for the latest normalized row per key, dropping rows with a null key column."""
    return f"""
        SELECT {format_list("{0}", source.columns)}
        FROM ({transform_columns_sql(table, normalized, source.columns)})
        WHERE {complete(source.key)}
        QUALIFY row_id = max(row_id) OVER (PARTITION BY {format_list("{0}", source.key)})"""


def complete(key_columns: Iterable[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in key_columns)


def replay_steps_sql(
    changes_table: str, source: SourceTable, snapshot_sql: str | None = None
) -> str:
    """Return SQL that expands changes into per-key deletes (step 1) and upserts (step 2).

    Snapshot rows are upserts with a null `seq`.
    """
    snapshot_union = (
        f"UNION ALL BY NAME SELECT 2 AS step, * FROM ({snapshot_sql})"
        if snapshot_sql
        else ""
    )
    return f"""
        SELECT * FROM (
            SELECT DISTINCT seq, changed_at, 1 AS step, {format_list("pre_{0} AS {0}", source.key)}
            FROM {changes_table} WHERE op IN ('U', 'D')
            UNION ALL BY NAME
            SELECT DISTINCT seq, changed_at, 2 AS step, {format_list("post_{0} AS {0}", source.columns)}
            FROM {changes_table} WHERE op IN ('I', 'U')
            {snapshot_union}
        ) WHERE {complete(source.key)}"""


def replay_window_sql(source: SourceTable) -> str:
    return (
        f"PARTITION BY {format_list('{0}', source.key)} ORDER BY seq NULLS FIRST, step"
    )


def replayed_table_sql(
    changes_table: str, source: SourceTable, snapshot_sql: str | None = None
) -> str:
    """Return SQL for the table after replay: one row per key whose last step is an upsert."""
    return f"""
        SELECT {format_list("{0}", source.columns)}, seq AS last_seq
        FROM ({replay_steps_sql(changes_table, source, snapshot_sql)})
        QUALIFY step = 2 AND lead(step) OVER ({replay_window_sql(source)}) IS NULL"""
