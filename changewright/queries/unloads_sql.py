"""DuckDB SQL equivalents of the queries in `queries.unloads`."""

from changewright.queries.replica_sql import (
    AUDITED_CLAIMS,
    INITIAL_CLAIMS,
    replay_claims_sql,
)
from changewright.queries.sql_parts import (
    cleansed,
    key_hash_sql,
    composite_key_sql,
    format_list,
    transform_columns_sql,
)
from changewright.queries.warehouse import CLAIMS

_CLEANSED_BASE = transform_columns_sql("claim_base", cleansed, CLAIMS.columns)
_CHANGED_COLUMNS = f"""
    list_filter(
        [{format_list("CASE WHEN a.{0} IS DISTINCT FROM b.{0} THEN '{0}' END", sorted(CLAIMS.values))}],
        lambda x: x IS NOT NULL
    )"""

KEYED_INITIAL_LOAD_SQL = f"""
    SELECT *, {composite_key_sql(*CLAIMS.key)} AS key_text, {key_hash_sql(*CLAIMS.key)} AS pk_hash
    FROM ({_CLEANSED_BASE})"""

KEY_COUNT_CHECK_SQL = f"WITH base AS ({_CLEANSED_BASE})" + " UNION ALL ".join(
    f"""
    SELECT {key_count} AS key_count, count(*) AS distinct_keys,
           count(*) FILTER (n > 1) AS repeated_keys,
           (coalesce(sum(n), 0) - count(*))::BIGINT AS surplus_rows,
           coalesce(max(n), 0) AS largest_group
    FROM (SELECT count(*) AS n FROM base GROUP BY {composite_key_sql(*CLAIMS.columns[:key_count])})"""
    for key_count in range(1, len(CLAIMS.columns) + 1)
)

UNLOAD_DIFF_SQL = f"""
    SELECT claim_no, item_no,
           CASE WHEN a.claim_no IS NULL THEN 'I'
                WHEN b.claim_no IS NULL THEN 'D' ELSE 'U' END AS op,
           {format_list("a.{0} AS pre_{0}", CLAIMS.values)},
           {format_list("b.{0} AS post_{0}", CLAIMS.values)},
           {key_hash_sql(*CLAIMS.key)} AS pk_hash
    FROM ({INITIAL_CLAIMS}) AS a FULL JOIN ({AUDITED_CLAIMS}) AS b USING (claim_no, item_no)
    WHERE a.claim_no IS NULL OR b.claim_no IS NULL OR len({_CHANGED_COLUMNS}) > 0"""

RECONCILE_WITH_UNLOAD_SQL = f"""
    WITH compared AS (
        SELECT claim_no, item_no,
               CASE WHEN a.claim_no IS NULL THEN 'missing'
                    WHEN b.claim_no IS NULL THEN 'extra' ELSE 'different' END AS problem,
               CASE WHEN a.claim_no = b.claim_no THEN {_CHANGED_COLUMNS} ELSE [] END AS differing
        FROM ({replay_claims_sql("changed_at < '2024-02-01'")}) AS a
        FULL JOIN ({AUDITED_CLAIMS}) AS b USING (claim_no, item_no)
    )
    SELECT * FROM compared WHERE problem <> 'different' OR len(differing) > 0"""

UNLOAD_CHECKSUMS_SQL = f"""
    SELECT left({key_hash_sql(*CLAIMS.key)}, 2) AS bucket, count(*) AS row_count,
           sum(('0x' || left({key_hash_sql(*CLAIMS.columns)}, 8))::BIGINT)::BIGINT AS checksum
    FROM ({transform_columns_sql("claim_audit", cleansed, CLAIMS.columns)}) GROUP BY 1"""
