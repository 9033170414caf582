"""DuckDB reference SQL for `queries.steps`."""

from changewright.queries.change_key_sql import (
    CLEANSED_PROVIDERS,
    IMAGE_FIELDS,
    IMAGE_HASH,
    MIDPOINT_FIELDS,
    MIDPOINT_HASH,
    RAW_PROVIDERS,
)
from changewright.queries.sql_parts import (
    FILE_NAME,
    change_rows_sql,
    cleansed,
    composite_key_sql,
    format_list,
    positional_fields_sql,
    transform_columns_sql,
)
from changewright.queries.warehouse import CLAIMS, MEMBERS

_ALL_FIELDS = positional_fields_sql(range(18))
_CLEANSED_AUDIT = transform_columns_sql("claim_audit", cleansed, CLAIMS.columns)

SELECT_BY_POSITION_SQL = (
    f"SELECT {positional_fields_sql([11, 12, 2, 1, 16])} FROM ({RAW_PROVIDERS})"
)

POST_IMAGE_SQL = f"SELECT {MIDPOINT_FIELDS}, fileName FROM ({RAW_PROVIDERS})"

POST_IMAGE_IMAGES_SQL = f"SELECT {IMAGE_FIELDS}, fileName FROM ({RAW_PROVIDERS})"

WITH_FILE_NAME_SQL = (
    f"SELECT path, line_no, line, {FILE_NAME} AS fileName FROM roster_lines"
)

FLATTEN_RECORD_SQL = f"""
    SELECT concat_ws('|', row_id, {format_list("{0}", CLAIMS.columns)}) AS monolith FROM claim_base"""

KEY_BY_OPERATION_SQL = f"""
    SELECT {positional_fields_sql([1, 2])},
           CASE WHEN f[3] = 'I' THEN [f[13], f[14]] ELSE [f[9], f[10]] END AS key
    FROM ({CLEANSED_PROVIDERS})"""

KEY_BY_OPERATION_IMAGES_SQL = f"""
    SELECT {positional_fields_sql([1, 2])},
           CASE WHEN f[3] = 'I' THEN [f[12], f[13]] ELSE [f[5], f[6]] END AS key
    FROM ({CLEANSED_PROVIDERS})"""

CLEANSE_TABLE_SQL = change_rows_sql("member_changes", MEMBERS, cleansed)

CLEANSE_WHITESPACE_SQL = transform_columns_sql(
    "claim_base", lambda value: cleansed(value, r"\x09-\x0D\x20"), CLAIMS.columns
)

COMPOSITE_KEY_SQL = f"""
    SELECT row_id, claim_no, item_no, {composite_key_sql(*CLAIMS.key)} AS key_text
    FROM ({_CLEANSED_AUDIT})"""

MD5_FINGERPRINT_SQL = f"SELECT row_id, md5(note) AS note_hash FROM ({_CLEANSED_AUDIT})"

WITH_PK_HASH_SQL = f"""
    SELECT {_ALL_FIELDS}, fileName, {MIDPOINT_HASH} AS pk_hash FROM ({CLEANSED_PROVIDERS})"""

WITH_PK_HASH_IMAGES_SQL = f"""
    SELECT {_ALL_FIELDS}, fileName, {IMAGE_HASH} AS pk_hash FROM ({CLEANSED_PROVIDERS})"""

SINK_PARQUET_SQL = f"SELECT {_ALL_FIELDS}, fileName FROM ({RAW_PROVIDERS})"
SINK_CSV_SQL = SINK_PARQUET_SQL
SINK_ORC_SQL = SINK_PARQUET_SQL
