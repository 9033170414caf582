"""DuckDB reference SQL for `queries.change_key`."""

from changewright.layout import PIPE_METADATA, after, before
from changewright.queries.sql_parts import (
    IS_NON_BLANK,
    cleansed,
    field_slice_sql,
    key_hash_by_operation_sql,
    normalized,
    positional_fields_sql,
    pipe_records_sql,
    parse_date_sql,
)
from changewright.queries.warehouse import PROVIDERS

RAW_PROVIDERS = pipe_records_sql("provider_lines")
CLEANSED_PROVIDERS = pipe_records_sql("provider_lines", cleansed)
NORMALIZED_PROVIDERS = pipe_records_sql("provider_lines", normalized)

MIDPOINT_FIELDS = positional_fields_sql([*range(4), *range(8, 18)])
IMAGE_FIELDS = positional_fields_sql([*range(4), *range(11, 18)])
MIDPOINT_HASH = key_hash_by_operation_sql("f[3]", ["f[13]", "f[14]"], ["f[9]", "f[10]"])
IMAGE_HASH = key_hash_by_operation_sql("f[3]", ["f[12]", "f[13]"], ["f[5]", "f[6]"])

CHANGE_KEY_JOB_SQL = f"""
    SELECT {MIDPOINT_FIELDS}, fileName, {MIDPOINT_HASH} AS pk_hash FROM ({CLEANSED_PROVIDERS})"""

CHANGE_KEY_JOB_IMAGES_SQL = f"""
    SELECT {IMAGE_FIELDS}, fileName, {IMAGE_HASH} AS pk_hash FROM ({CLEANSED_PROVIDERS})"""

STREAM_CHANGE_KEY_JOB_SQL = CHANGE_KEY_JOB_IMAGES_SQL

WIDE_CHANGE_KEY_JOB_SQL = f"""
    SELECT {positional_fields_sql(range(4))}, {field_slice_sql(1181, 2364)} AS kept, fileName,
           {key_hash_by_operation_sql("f[3]", ["f[2359]", "f[2360]"], ["f[1182]", "f[1183]"])} AS pk_hash
    FROM ({pipe_records_sql("policy_lines", cleansed)})"""

VALIDATED_CHANGE_KEY_JOB_SQL = f"""
    WITH judged AS (
        SELECT *,
               CASE WHEN len(f) <> 18 THEN 'width'
                    WHEN coalesce(f[3], '') NOT IN ('I', 'U', 'D') THEN 'op'
                    WHEN NOT regexp_full_match(coalesce(f[2], ''), '[0-9]{{1,18}}') THEN 'seq'
                    WHEN {parse_date_sql("f[1][:10]")} IS NULL
                      OR NOT regexp_full_match(f[1][11:], ' ([01][0-9]|2[0-3])(:[0-5][0-9]){{2}}')
                        THEN 'time'
                    WHEN CASE WHEN f[3] = 'I' THEN f[12] || f[13] ELSE f[5] || f[6] END IS NULL
                        THEN 'key'
               END AS reason
        FROM ({NORMALIZED_PROVIDERS})
    )
    SELECT fileName, line, reason, CASE WHEN reason IS NULL THEN {IMAGE_HASH} END AS pk_hash
    FROM judged"""

INCREMENTAL_CHANGE_KEY_JOB_SQL = f"""
    SELECT CASE WHEN path IN (SELECT path FROM landed_files WHERE landed_at < '2024-02-01')
                THEN 1 ELSE 2 END AS run_no,
           {IMAGE_FIELDS}, fileName, {IMAGE_HASH} AS pk_hash
    FROM ({CLEANSED_PROVIDERS})"""

MULTI_FEED_JOB_SQL = f"""
    WITH records AS (
        SELECT 'provider' AS feed, * FROM ({CLEANSED_PROVIDERS})
        UNION ALL
        SELECT 'policy', * FROM ({pipe_records_sql("policy_lines", cleansed)})
    ),
    widths AS (
        SELECT path AS sidecar, count(*) - 1 AS n FROM sidecar_lines WHERE {IS_NON_BLANK} GROUP BY path
    ),
    sliced AS (
        SELECT *, {field_slice_sql("n - (n - 4) // 2", "n")} AS image
        FROM records JOIN widths ON sidecar = feed || '/meta.csv'
    )
    SELECT feed, {field_slice_sql(0, 4)} AS metadata, image AS after_image, fileName,
           {key_hash_by_operation_sql("f[3]", ["image[1]", "image[2]"], ["f[5]", "f[6]"])} AS pk_hash
    FROM sliced"""

_PROVIDER_NAMES = [
    *PIPE_METADATA,
    *before(PROVIDERS.columns),
    *after(PROVIDERS.columns),
]

NAMED_PIPE_SCAN_SQL = f"""
    SELECT {", ".join(f"f[{position}] AS {name}" for position, name in enumerate(_PROVIDER_NAMES, start=1))},
           fileName
    FROM ({RAW_PROVIDERS})"""

_ESCAPED_NAME = r"""
    array_to_string(
        list_transform(
            regexp_extract_all(fileName, '(?s).'),
            lambda c: CASE WHEN regexp_matches(c, '[\p{Z}\p{Cc}"#%<>?\[\\\]^`{|}]')
                           THEN regexp_replace(hex(c), '..', '%\0', 'g') ELSE c END
        ),
        ''
    )"""

ORIGINAL_CSV_DELIVERY_SQL = rf"""
    SELECT array_to_string(
               list_transform(
                   [*COLUMNS('^_c'), {_ESCAPED_NAME}, pk_hash],
                   lambda x: CASE WHEN contains(x, ',') THEN '"' || replace(x, '\', '\\') || '"'
                                  ELSE coalesce(x, '') END
               ),
               ','
           ) AS line
    FROM ({CHANGE_KEY_JOB_SQL})"""
