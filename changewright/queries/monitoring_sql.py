"""DuckDB reference SQL for the queries in `queries.monitoring` that have exact results."""

from changewright.queries.change_log_sql import HASHED_CLAIMS
from changewright.queries.sql_parts import cleansed

_OP_CATEGORY = f"CASE WHEN {cleansed('op')} IN ('I', 'U', 'D') THEN {cleansed('op')} ELSE 'other' END"

DAILY_OPERATION_COUNTS_SQL = f"""
    WITH changes AS (
        SELECT 'claim' AS feed, seq, changed_at, op, file_id FROM claim_changes
        UNION ALL SELECT 'member', seq, changed_at, op, file_id FROM member_changes
    ),
    classed AS (SELECT *, changed_at::DATE AS change_day, {_OP_CATEGORY} AS op_class FROM changes)
    SELECT feed, change_day, coalesce(op_class, 'all') AS op, count(*) AS loaded_rows,
           count(DISTINCT seq) AS records, count(DISTINCT file_id) AS files,
           min(seq) AS first_seq, max(seq) AS last_seq
    FROM classed GROUP BY GROUPING SETS ((feed, change_day, op_class), (feed, change_day))"""

BUSIEST_KEYS_SQL = f"""
    WITH keys AS (
        SELECT pk_hash, count(DISTINCT seq) AS records,
               min(changed_at) AS first_at, max(changed_at) AS last_at
        FROM ({HASHED_CLAIMS}) GROUP BY pk_hash
    )
    SELECT (row_number() OVER (ORDER BY records DESC, pk_hash))::INTEGER AS place, pk_hash, records,
           records / sum(records) OVER () AS share, first_at, last_at
    FROM keys QUALIFY place <= 100"""

LATE_RECORDS_SQL = f"""
    WITH records AS (
        SELECT DISTINCT seq, pk_hash, file_id, landed_at
        FROM ({HASHED_CLAIMS}) JOIN landed_files USING (file_id)
    )
    SELECT *, max(seq) OVER (
                  PARTITION BY pk_hash ORDER BY epoch_us(landed_at)
                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
              ) AS overtaken_by
    FROM records QUALIFY overtaken_by > seq"""

MANIFEST_RECONCILIATION_SQL = """
    WITH files AS (
        SELECT file_id, path, declared_rows, count(seq) AS loaded_rows,
               count(DISTINCT seq) AS records
        FROM claim_changes
        FULL JOIN (SELECT * FROM landed_files WHERE feed = 'claim') USING (file_id)
        GROUP BY 1, 2, 3
    )
    SELECT *, CASE WHEN path IS NULL THEN 'unlisted'
                   WHEN declared_rows IS NULL THEN 'undeclared'
                   WHEN records < declared_rows THEN 'short'
                   WHEN records > declared_rows THEN 'over'
                   WHEN loaded_rows > records THEN 'repeated'
                   ELSE 'ok' END AS verdict
    FROM files"""

STREAM_HOURLY_COUNTS_SQL = f"""
    SELECT date_trunc('hour', changed_at) AS hour_start, {_OP_CATEGORY} AS op,
           count(*) AS loaded_rows, max(seq) AS last_seq
    FROM claim_changes GROUP BY 1, 2"""
