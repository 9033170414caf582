"""DuckDB reference SQL for the exact (non-approximate) queries in `queries.audits`."""

from changewright.queries.change_key_sql import (
    CLEANSED_PROVIDERS,
    IMAGE_HASH,
    MIDPOINT_HASH,
    NORMALIZED_PROVIDERS,
    RAW_PROVIDERS,
)
from changewright.queries.sql_parts import (
    IS_NON_BLANK,
    cleansed,
    normalized,
    pipe_records_sql,
    strip_sql,
    parse_date_sql,
)

_FULL_POLICIES = f"SELECT * FROM ({pipe_records_sql('policy_lines', normalized)}) WHERE len(f) = 2364"

# After images of policy inserts and updates, unpivoted to one row per value.
POLICY_CELLS = f"""
    SELECT unnest(range(1180)) AS position, unnest(f[1185:2364]) AS value
    FROM ({_FULL_POLICIES}) WHERE f[3] IN ('I', 'U')"""

FILE_WIDTH_AUDIT_SQL = f"""
    WITH lines AS (
        SELECT 'provider' AS feed, 18 AS expected, * FROM provider_lines
        UNION ALL SELECT 'policy', 2364, * FROM policy_lines
    ),
    measured AS (
        SELECT *, CASE WHEN {IS_NON_BLANK} THEN len(string_split(line, '|'))::INTEGER END AS width
        FROM lines
    )
    SELECT feed, path, count(*) FILTER (width IS NULL) AS blank_lines,
           count(*) FILTER (width < expected) AS short_lines,
           count(*) FILTER (width = expected) AS full_lines,
           count(*) FILTER (width > expected) AS long_lines,
           min(width) AS min_width, max(width) AS max_width
    FROM measured GROUP BY feed, path"""

CLEANSING_IMPACT_SQL = f"""
    WITH cells AS (
        SELECT unnest(range(18)) AS cell, unnest(f[:18]) AS raw FROM ({RAW_PROVIDERS})
    ),
    compared AS (SELECT *, {cleansed("raw")} AS clean FROM cells)
    SELECT position::INTEGER AS position, count(cell) - count(raw) AS nulls,
           count(*) FILTER (clean <> raw) AS altered,
           count(*) FILTER (clean = '') AS blanked,
           count(*) FILTER (clean <> {strip_sql("raw", r'"\x00-\x20')}) AS inner_edits,
           coalesce(sum(length(raw) - length(clean)), 0)::BIGINT AS chars_removed
    FROM range(18) AS positions(position) LEFT JOIN compared ON cell = position
    GROUP BY position"""

FIND_IMAGE_WIDTH_SQL = f"""
    WITH updates AS (SELECT f FROM ({NORMALIZED_PROVIDERS}) WHERE len(f) = 18 AND f[3] = 'U'),
    offsets AS (SELECT k, unnest(range(k)) AS back FROM range(1, 9) AS widths(k)),
    scored AS (
        SELECT k::INTEGER AS image_width,
               count(coalesce(f[18 - back], f[18 - back - k])) AS pairs,
               count(*) FILTER (f[18 - back] = f[18 - back - k]) AS equal_pairs,
               equal_pairs / nullif(pairs, 0) AS agreement
        FROM offsets LEFT JOIN updates ON true GROUP BY k
    )
    SELECT *, agreement IS NOT NULL
              AND row_number() OVER (ORDER BY agreement DESC NULLS LAST, image_width DESC) = 1
              AS best
    FROM scored"""

DUPLICATE_FILES_SQL = """
    WITH files AS (
        SELECT path, list(line ORDER BY line_no) AS content FROM provider_lines GROUP BY path
    )
    SELECT path, min(path) OVER alike AS first_path, count(*) OVER alike AS copies,
           len(content) AS line_count
    FROM files WINDOW alike AS (PARTITION BY content) QUALIFY copies > 1"""

DROP_RESENT_RECORDS_SQL = f"""
    WITH copies AS (
        SELECT f[2]::BIGINT AS seq, * FROM ({NORMALIZED_PROVIDERS})
        WHERE len(f) = 18 AND regexp_full_match(f[2], '[0-9]{{1,18}}')
    )
    SELECT seq, min(copies.path) AS path,
           first(copies.line_no ORDER BY copies.path, copies.line_no) AS line_no,
           first(copies.line ORDER BY copies.path, copies.line_no) AS line,
           count(*) AS copies, count(DISTINCT copies.path) AS files,
           count(DISTINCT f) > 1 AS conflicting
    FROM copies GROUP BY seq"""

REPAIR_RECORDS_SQL = rf"""
    WITH numbered AS (
        SELECT *, count(*) FILTER (regexp_matches(line, '^["\x00-\x20]*[0-9]{{4}}-'))
                      OVER (PARTITION BY path ORDER BY line_no) AS record_no
        FROM provider_lines WHERE {IS_NON_BLANK}
    ),
    records AS (
        SELECT path, min(line_no) AS line_no, count(*)::INTEGER AS line_count,
               string_agg(line, ' ' ORDER BY numbered.line_no) AS text
        FROM numbered GROUP BY path, record_no
    )
    SELECT path, line_no, line_count,
           list_transform(
               regexp_extract_all('|' || text, '\|((?:[^|"]|"[^"]*"?)*)', 1),
               lambda x: {normalized("x")}
           ) AS fields,
           len(fields) = 18 AS complete
    FROM records"""

KEY_HASH_COLLISIONS_SQL = f"""
    WITH keys AS (
        SELECT {IMAGE_HASH} AS pk_hash,
               CASE WHEN f[3] = 'I' THEN f[12] ELSE f[5] END AS provider_no,
               CASE WHEN f[3] = 'I' THEN f[13] ELSE f[6] END AS site_no,
               count(*) AS records
        FROM ({CLEANSED_PROVIDERS}) WHERE len(f) = 18 GROUP BY 1, 2, 3
    )
    SELECT *, count(*) OVER (PARTITION BY pk_hash) AS keys_in_hash
    FROM keys QUALIFY keys_in_hash > 1"""

HASH_MIGRATION_MAP_SQL = f"""
    WITH pairs AS (
        SELECT {MIDPOINT_HASH} AS old_hash, {IMAGE_HASH} AS new_hash, count(*) AS records
        FROM ({CLEANSED_PROVIDERS}) GROUP BY 1, 2
    )
    SELECT *, count(*) OVER (PARTITION BY old_hash) AS new_per_old,
           count(*) OVER (PARTITION BY new_hash) AS old_per_new
    FROM pairs"""

WIDE_COLUMN_CHANGES_SQL = f"""
    SELECT * FROM (
        SELECT path, line_no, unnest(range(1180))::INTEGER AS position,
               f[5] AS policy_no, f[6] AS term_no,
               unnest(f[5:1184]) AS old_value, unnest(f[1185:2364]) AS new_value
        FROM ({_FULL_POLICIES}) WHERE f[3] = 'U'
    ) WHERE old_value IS DISTINCT FROM new_value"""

WIDE_COLUMN_PROFILE_SQL = rf"""
    SELECT positions.position::INTEGER AS position, count(value) AS filled,
           count(cells.position) - count(value) AS nulls, max(length(value))::INTEGER AS max_length,
           CASE WHEN count(value) = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(value, '-?[0-9]{{1,18}}')) THEN 'integer'
                WHEN bool_and(regexp_full_match(value, '-?[0-9]{{1,18}}(\.[0-9]{{1,18}})?'))
                    THEN 'decimal'
                WHEN count({parse_date_sql("value")}) = count(value) THEN 'date'
                ELSE 'string'
           END AS proposed_type
    FROM range(1180) AS positions(position)
    LEFT JOIN ({POLICY_CELLS}) AS cells ON cells.position = positions.position
    GROUP BY positions.position"""
