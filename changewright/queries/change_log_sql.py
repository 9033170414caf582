"""DuckDB reference SQL for `queries.change_log`."""

from changewright.layout import after, before
from changewright.queries.sql_parts import (
    change_rows_sql,
    cleansed,
    key_hash_by_operation_sql,
    key_hash_sql,
    format_list,
    normalized,
    replay_steps_sql,
    parse_amount_sql,
    parse_date_sql,
)
from changewright.queries.warehouse import CLAIMS

# All claim rows with their key hash, and deduplicated claim records with blanks converted to null.
HASHED_CLAIMS = f"""
    SELECT *, {key_hash_by_operation_sql("op", after(CLAIMS.key), before(CLAIMS.key))} AS pk_hash
    FROM ({change_rows_sql("claim_changes", CLAIMS, cleansed)})"""
CLAIM_RECORDS = (
    f"SELECT DISTINCT * FROM ({change_rows_sql('claim_changes', CLAIMS, normalized)})"
)

_BEFORE_IMAGE = format_list("pre_{0} AS {0}", CLAIMS.columns)
_AFTER_IMAGE = format_list("post_{0} AS {0}", CLAIMS.columns)

EXPORT_AFTER_IMAGES_PARQUET_SQL = f"""
    SELECT changed_at::DATE AS change_day, seq, changed_at, op, db_user, {_AFTER_IMAGE}, file_id,
           pk_hash
    FROM ({HASHED_CLAIMS})"""

LATEST_CHANGE_PER_HASH_SQL = f"""
    SELECT pk_hash, seq, changed_at, op, {_AFTER_IMAGE},
           count(*) OVER (PARTITION BY pk_hash) AS records
    FROM (SELECT DISTINCT * FROM ({HASHED_CLAIMS}))
    QUALIFY seq = max(seq) OVER (PARTITION BY pk_hash)"""

DAILY_NET_CHANGES_SQL = f"""
    WITH changes AS ({CLAIM_RECORDS}),
    last_steps AS (
        SELECT *, changed_at::DATE AS change_day, first(step) OVER in_day AS first_step
        FROM ({replay_steps_sql("changes", CLAIMS)})
        WINDOW in_day AS (PARTITION BY claim_no, item_no, changed_at::DATE ORDER BY seq, step)
        QUALIFY lead(step) OVER in_day IS NULL
    )
    SELECT change_day, claim_no, item_no,
           CASE WHEN step = 1 THEN 'D' WHEN first_step = 1 THEN 'U' ELSE 'I' END AS net_op,
           {format_list("{0}", CLAIMS.values)}, seq AS last_seq
    FROM last_steps WHERE first_step = 1 OR step = 2"""

COMPACT_CHANGE_LOG_SQL = f"""
    WITH changes AS ({CLAIM_RECORDS}),
    old AS (SELECT * FROM changes WHERE changed_at < '2024-02-12')
    SELECT seq, changed_at, op, pre_claim_no, pre_item_no, post_claim_no, post_item_no
    FROM changes
    WHERE changed_at >= '2024-02-12'
       OR seq IN (
           SELECT max(seq) FROM ({replay_steps_sql("old", CLAIMS)}) GROUP BY claim_no, item_no
       )"""

SPLIT_KEY_UPDATES_SQL = f"""
    WITH records AS (
        SELECT DISTINCT *,
               op = 'U' AND (pre_claim_no IS DISTINCT FROM post_claim_no
                             OR pre_item_no IS DISTINCT FROM post_item_no) AS moves
        FROM ({HASHED_CLAIMS})
    ),
    steps AS (
        SELECT seq, 1 AS step, 'D' AS op, {_BEFORE_IMAGE} FROM records WHERE op = 'D' OR moves
        UNION ALL
        SELECT seq, 2, 'I', {_AFTER_IMAGE} FROM records WHERE moves
        UNION ALL
        SELECT seq, 1, op, {_AFTER_IMAGE} FROM records WHERE op IN ('I', 'U') AND NOT moves
    )
    SELECT *, {key_hash_sql(*CLAIMS.key)} AS pk_hash FROM steps"""

TYPED_AFTER_IMAGES_SQL = f"""
    WITH typed AS (
        SELECT *,
               CASE WHEN regexp_full_match(post_item_no, '[0-9]{{1,9}}')
                    THEN post_item_no::INTEGER END AS item_no,
               {parse_amount_sql("post_amount")} AS amount,
               {parse_date_sql("post_service_date")} AS service_date
        FROM ({CLAIM_RECORDS}) WHERE op IN ('I', 'U')
    )
    SELECT seq, post_claim_no AS claim_no, item_no, post_member_no AS member_no,
           post_provider_no AS provider_no, post_status AS status, amount, service_date,
           post_note AS note,
           list_filter(
               [{format_list(
                   "CASE WHEN post_{0} IS NOT NULL AND {0} IS NULL THEN '{0}' END",
                   ["item_no", "amount", "service_date"],
               )}],
               lambda x: x IS NOT NULL
           ) AS bad_fields
    FROM typed"""

COLUMN_CHANGES_SQL = f"WITH updates AS (SELECT * FROM ({CLAIM_RECORDS}) WHERE op = 'U')" + (
    " UNION ALL ".join(
        f"""
        SELECT seq, '{name}' AS column_name, changed_at, db_user, pre_claim_no AS claim_no,
               pre_item_no AS item_no, pre_{name} AS old_value, post_{name} AS new_value
        FROM updates WHERE pre_{name} IS DISTINCT FROM post_{name}"""
        for name in CLAIMS.columns
    )
)

KEY_CONSISTENT_SAMPLE_SQL = f"""
    SELECT seq, changed_at, op, {_AFTER_IMAGE}, pk_hash
    FROM ({HASHED_CLAIMS}) WHERE pk_hash LIKE '0%'"""

STATUS_DELTAS_SQL = f"""
    WITH changes AS ({CLAIM_RECORDS}),
    moves AS (
        SELECT changed_at, pre_status AS status, -1 AS sign, {parse_amount_sql("pre_amount")} AS amount
        FROM changes WHERE op IN ('U', 'D')
        UNION ALL
        SELECT changed_at, post_status, 1, {parse_amount_sql("post_amount")}
        FROM changes WHERE op IN ('I', 'U')
    ),
    days AS (
        SELECT changed_at::DATE AS change_day, coalesce(status, '(none)') AS status,
               sum(sign)::BIGINT AS row_delta,
               coalesce(sum(sign * amount), 0)::DECIMAL(28, 2) AS amount_delta
        FROM moves GROUP BY 1, 2
    )
    SELECT *, (sum(row_delta) OVER so_far)::BIGINT AS row_running,
           (sum(amount_delta) OVER so_far)::DECIMAL(28, 2) AS amount_running
    FROM days WINDOW so_far AS (PARTITION BY status ORDER BY change_day)"""

STREAM_FIRST_DELIVERIES_SQL = f"""
    SELECT DISTINCT seq, changed_at, op, {_AFTER_IMAGE}, file_id, pk_hash FROM ({HASHED_CLAIMS})"""
