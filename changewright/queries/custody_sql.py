"""DuckDB reference SQL for `queries.custody`."""

from changewright.queries.sql_parts import (
    change_rows_sql,
    cleansed,
    key_hash_by_operation_sql,
    format_list,
    normalized,
)
from changewright.queries.warehouse import CLAIMS, MEMBERS

_CLAIM_HASH = key_hash_by_operation_sql(
    "op", ["post_claim_no", "post_item_no"], ["pre_claim_no", "pre_item_no"]
)

PUBLISH_CHANGE_EVENTS_SQL = f"""
    WITH events AS (
        SELECT DISTINCT seq, changed_at, op, {_CLAIM_HASH} AS pk_hash,
               CASE WHEN op <> 'I' THEN [{format_list("pre_{0}", CLAIMS.columns)}] END AS before_image,
               CASE WHEN op <> 'D' THEN [{format_list("post_{0}", CLAIMS.columns)}] END AS after_image
        FROM ({change_rows_sql("claim_changes", CLAIMS, cleansed)}) WHERE op IN ('I', 'U', 'D')
    )
    SELECT (('0x' || left(pk_hash, 8))::BIGINT % 256)::INTEGER AS channel,
           row_number() OVER (PARTITION BY channel ORDER BY seq) - 1 AS event_no, *
    FROM events"""

PACK_LANDED_FILES_SQL = """
    WITH files AS (
        SELECT feed, path, count(*) AS line_count,
               string_agg(line || chr(10), '' ORDER BY line_no) AS content
        FROM (
            SELECT 'provider' AS feed, * FROM provider_lines
            UNION ALL SELECT 'roster', * FROM roster_lines
            UNION ALL SELECT 'policy', * FROM policy_lines
        )
        GROUP BY feed, path
    )
    SELECT feed, path,
           coalesce(sum(least(strlen(content), 2097152)) OVER earlier, 0)::BIGINT // 2097152
               AS pack_no,
           line_count, strlen(content) AS byte_count, md5(content) AS content_md5
    FROM files
    WINDOW earlier AS (
        PARTITION BY feed ORDER BY path ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )"""


def _not_erased_predicate(prefix: str) -> str:
    return f"NOT coalesce({normalized(prefix + 'member_no')} IN (FROM erased), false)"


def _kept(prefix: str) -> str:
    return format_list(
        f"CASE WHEN {_not_erased_predicate(prefix)} THEN {prefix}{{0}} END",
        ["member_no", "note"],
    )


ERASE_MEMBERS_SQL = f"""
    WITH RECURSIVE members AS ({change_rows_sql("member_changes", MEMBERS, normalized)}),
    links(one, other) AS (
        SELECT pre_member_no, post_member_no FROM members WHERE op = 'U'
        UNION ALL SELECT post_member_no, pre_member_no FROM members WHERE op = 'U'
    ),
    erased(number) AS (
        SELECT pre_member_no FROM members WHERE op = 'D'
        UNION SELECT other FROM erased JOIN links ON one = number
    )
    SELECT 'member_changes' AS source, seq AS record_id, pre_member_no, NULL::VARCHAR AS pre_note,
           post_member_no, NULL::VARCHAR AS post_note
    FROM member_changes WHERE {_not_erased_predicate("pre_")} AND {_not_erased_predicate("post_")}
    UNION ALL SELECT 'claim_changes', seq, {_kept("pre_")}, {_kept("post_")} FROM claim_changes
    UNION ALL SELECT 'claim_base', row_id, NULL, NULL, {_kept("")} FROM claim_base
    UNION ALL SELECT 'claim_audit', row_id, NULL, NULL, {_kept("")} FROM claim_audit"""
