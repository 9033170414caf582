"""DuckDB reference SQL for `queries.flatten`."""

from changewright.queries.flatten import ROSTER_COLUMNS
from changewright.queries.sql_parts import (
    DIRECTORY,
    FILE_NAME,
    IS_NON_BLANK,
    field_slice_sql,
    format_list,
    strip_sql,
)

SIDECAR_NAMES = f"""
    SELECT {DIRECTORY} AS directory,
           list_transform(string_split(arg_min(line, line_no), ','), lambda x: {strip_sql("x")})
               AS names
    FROM sidecar_lines WHERE {IS_NON_BLANK} AND {FILE_NAME} = 'meta.dat' GROUP BY path"""

# CTEs for the roster records (parsed into the list `f`) and the column names in each `meta.dat`.
ROSTER = f"""
    records AS (
        SELECT {DIRECTORY} AS directory, {FILE_NAME} AS fileName,
               list_transform(
                   regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
                   lambda x: nullif(regexp_replace(x, '^"(.*)"$', '\\1'), '')
               ) AS f
        FROM roster_lines WHERE {IS_NON_BLANK}
    ),
    sidecars AS ({SIDECAR_NAMES}),
    under_main_sidecar AS (
        SELECT *, (SELECT len(names) FROM sidecars WHERE directory = 'roster') AS n FROM records
    ),
    under_own_sidecar AS (
        SELECT *, len(names) AS n FROM records JOIN sidecars USING (directory)
    )"""

_MIDPOINT_LINE = f"""
    array_to_string(
        list_filter(
            f[1:2] || {field_slice_sql("(n - 2) // 2", "n")} || [fileName], lambda x: x IS NOT NULL
        ),
        '|'
    )"""

FLATTEN_JOB_SQL = (
    f"WITH {ROSTER} SELECT {_MIDPOINT_LINE} AS monolith FROM under_main_sidecar"
)

FLATTEN_TO_SINGLE_TEXT_SQL = FLATTEN_JOB_SQL
FLATTEN_TO_ORC_SQL = FLATTEN_JOB_SQL
STREAM_FLATTEN_JOB_SQL = FLATTEN_JOB_SQL

FLATTEN_JOB_IMAGES_SQL = f"""
    WITH {ROSTER}
    SELECT array_to_string(
               list_transform(
                   {field_slice_sql(0, 2)} || {field_slice_sql("n - (n - 2) // 2", "n")} || [fileName],
                   lambda x: coalesce(x, '<null>')
               ),
               '^'
           ) AS monolith
    FROM under_main_sidecar"""

FLATTEN_JOB_PER_DIRECTORY_SQL = f"""
    WITH {ROSTER} SELECT directory, {_MIDPOINT_LINE} AS monolith FROM under_own_sidecar"""

UNION_BY_SIDECAR_NAMES_SQL = f"""
    WITH {ROSTER}
    SELECT {format_list("f[list_position(names, '{0}')] AS {0}", ["seq", "op"])},
           {format_list("f[list_position(names, 'post_{0}')] AS post_{0}", ROSTER_COLUMNS)},
           fileName
    FROM under_own_sidecar"""

ROSTER_LAYOUT_DRIFT_SQL = f"""
    WITH {ROSTER},
    layouts AS (
        SELECT directory, names, count(*) AS records,
               (SELECT names FROM sidecars WHERE directory = 'roster') AS expected
        FROM under_own_sidecar GROUP BY 1, 2
    ),
    fields AS (SELECT *, unnest(range(greatest(len(names), len(expected)))) AS place FROM layouts)
    SELECT directory, place::INTEGER AS position, expected[place + 1] AS expected_name,
           names[place + 1] AS found_name,
           CASE WHEN found_name IS NULL THEN 'missing'
                WHEN list_contains(expected, found_name) THEN 'moved' ELSE 'new' END AS drift,
           records
    FROM fields WHERE expected_name IS DISTINCT FROM found_name"""

SIDECAR_SCHEMAS_SQL = f"""
    WITH lines AS (
        SELECT path, line, row_number() OVER (PARTITION BY path ORDER BY line_no) AS n
        FROM sidecar_lines WHERE {IS_NON_BLANK}
    ),
    pieces AS (
        SELECT path, unnest(string_split(line, ',')) AS piece,
               generate_subscripts(string_split(line, ','), 1) - 1 AS position
        FROM lines WHERE path LIKE '%.dat' AND n = 1
    ),
    fields AS (
        SELECT path, position, nullif({strip_sql("piece")}, '') AS name FROM pieces
        UNION ALL
        SELECT path, n - 2, nullif(split_part(line, '|', 1), '')
        FROM lines WHERE path LIKE '%.csv' AND n > 1
    )
    SELECT path, position::INTEGER AS position, name,
           CASE WHEN name IS NULL THEN 'empty'
                WHEN position > min(position) OVER (
                    PARTITION BY path,
                        translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                ) THEN 'repeated'
           END AS problem
    FROM fields"""
