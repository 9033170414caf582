"""DuckDB reference SQL for `queries.replica`."""

from changewright.layout import before
from changewright.queries.audits_sql import REPAIR_RECORDS_SQL
from changewright.queries.change_key_sql import NORMALIZED_PROVIDERS
from changewright.queries.change_log_sql import CLAIM_RECORDS
from changewright.queries.flatten_sql import SIDECAR_NAMES
from changewright.queries.sql_parts import (
    DIRECTORY,
    change_rows_sql,
    complete,
    key_hash_sql,
    replay_window_sql,
    format_list,
    normalized,
    pipe_records_sql,
    replay_steps_sql,
    replayed_table_sql,
    deduplicated_unload_sql,
    parse_amount_sql,
)
from changewright.queries.warehouse import CLAIMS, MEMBERS, POLICIES, PROVIDERS, ROSTER

MEMBER_RECORDS = (
    f"SELECT DISTINCT * FROM ({change_rows_sql('member_changes', MEMBERS, normalized)})"
)
INITIAL_CLAIMS = deduplicated_unload_sql("claim_base", CLAIMS)
AUDITED_CLAIMS = deduplicated_unload_sql("claim_audit", CLAIMS)

_CLAIM_COLUMNS = format_list("{0}", CLAIMS.columns)


def replay_claims_sql(condition: str) -> str:
    """Return SQL for the claim table after replaying the changes that match `condition`."""
    return f"""
        WITH changes AS (SELECT * FROM ({CLAIM_RECORDS}) WHERE {condition})
        {replayed_table_sql("changes", CLAIMS, INITIAL_CLAIMS)}"""


def _landed_before_filter(cutoff: str) -> str:
    return f"file_id IN (SELECT file_id FROM landed_files WHERE landed_at < '{cutoff}')"


def _claim_diff_sql(old_sql: str, new_sql: str) -> str:
    """Return SQL that diffs two claim snapshots into inserts, updates and deletes."""
    return f"""
        SELECT claim_no, item_no,
               CASE WHEN was.here IS NULL THEN 'I' WHEN now.here IS NULL THEN 'D' ELSE 'U' END op,
               {format_list("now.{0}", CLAIMS.values)}
        FROM (SELECT true AS here, * FROM ({old_sql})) AS was
        FULL JOIN (SELECT true AS here, * FROM ({new_sql})) AS now USING (claim_no, item_no)
        WHERE (was.here, {format_list("was.{0}", CLAIMS.values)})
              IS DISTINCT FROM (now.here, {format_list("now.{0}", CLAIMS.values)})"""


def _replay_records_sql(
    records_sql: str, width: int, image_sql: str, key: tuple[str, str]
) -> str:
    """Return SQL that replays records with fields in `f`, breaking `seq` ties by `content`."""
    post_start = width - (width - 4) // 2 + 1
    return f"""
        WITH usable AS (
            SELECT f[2]::BIGINT AS seq, content, f FROM ({records_sql})
            WHERE len(f) = {width} AND regexp_full_match(f[2], '[0-9]{{1,18}}')
              AND f[3] IN ('I', 'U', 'D')
        ),
        steps AS (
            SELECT *, 1 AS step, f[5:6] AS key FROM usable WHERE f[3] <> 'I'
            UNION ALL
            SELECT *, 2, f[{post_start}:{post_start + 1}] FROM usable WHERE f[3] <> 'D'
        )
        SELECT {image_sql}, seq AS last_seq, {key_hash_sql(*key)} AS pk_hash
        FROM steps WHERE key[1] || key[2] IS NOT NULL
        QUALIFY step = 2 AND lead(step) OVER (
            PARTITION BY key ORDER BY seq, content, step
        ) IS NULL"""


_PROVIDER_IMAGE = ", ".join(
    f"f[{i}] AS {name}" for i, name in enumerate(PROVIDERS.columns, 12)
)

PROVIDER_FILES_TO_TABLE_SQL = _replay_records_sql(
    f"SELECT f, line AS content FROM ({NORMALIZED_PROVIDERS})",
    18,
    _PROVIDER_IMAGE,
    PROVIDERS.key,
)

REPAIRED_FILES_TO_TABLE_SQL = _replay_records_sql(
    f"""SELECT fields AS f, list_transform(fields, lambda x: coalesce(x, '')) AS content
        FROM ({REPAIR_RECORDS_SQL})""",
    18,
    _PROVIDER_IMAGE,
    PROVIDERS.key,
)

POLICY_FILES_TO_TABLE_SQL = _replay_records_sql(
    f"SELECT f, line AS content FROM ({pipe_records_sql('policy_lines', normalized)})",
    2364,
    "f[1185] AS policy_no, f[1186] AS term_no, f[1187:] AS attributes",
    POLICIES.key,
)

MERGE_INTO_SNAPSHOT_SQL = replay_claims_sql("true")

_AFTER_FIRST_BATCH = replay_claims_sql(_landed_before_filter("2024-01-20"))
_AFTER_SECOND_BATCH = replay_claims_sql(_landed_before_filter("2024-02-10"))

MERGE_LANDING_BATCHES_SQL = f"""
    SELECT 1 AS batch_no, * FROM ({_AFTER_FIRST_BATCH})
    UNION ALL SELECT 2, * FROM ({_AFTER_SECOND_BATCH})
    UNION ALL SELECT 3, * FROM ({MERGE_INTO_SNAPSHOT_SQL})"""

REPLICA_BATCH_CHANGES_SQL = f"""
    SELECT 1 AS batch_no, * FROM ({_claim_diff_sql(INITIAL_CLAIMS, _AFTER_FIRST_BATCH)})
    UNION ALL SELECT 2, * FROM ({_claim_diff_sql(_AFTER_FIRST_BATCH, _AFTER_SECOND_BATCH)})
    UNION ALL SELECT 3, * FROM ({_claim_diff_sql(_AFTER_SECOND_BATCH, MERGE_INTO_SNAPSHOT_SQL)})"""

_ROW_COUNT_MISMATCH_FILES = """
    SELECT file_id FROM landed_files AS listed
    WHERE declared_rows <> (
        SELECT count(DISTINCT seq) FROM claim_changes WHERE file_id = listed.file_id
    )"""

BACK_OUT_FILES_SQL = _claim_diff_sql(
    MERGE_INTO_SNAPSHOT_SQL,
    replay_claims_sql(f"file_id NOT IN ({_ROW_COUNT_MISMATCH_FILES})"),
)

_ROSTER_FIELD = "f[list_position(names, '{0}')]"
# A new `run` starts at each step that does not carry the stored values forward.
_LATEST_DECLARED_VALUE = """(arg_max([f[list_position(names, 'post_{0}')]], place)
    FILTER (list_contains(names, 'post_{0}')))[1] AS {0}"""

MERGE_EVOLVING_LAYOUTS_SQL = f"""
    WITH sidecars AS ({SIDECAR_NAMES}),
    lines AS (
        SELECT path, line_no,
               list_transform(names, lambda x: replace(x, 'post_academy', 'post_school')) AS names,
               list_transform(
                   regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
                   lambda x: {normalized("x")}
               ) AS f
        FROM roster_lines JOIN sidecars ON directory = {DIRECTORY}
    ),
    records AS (
        SELECT *, {format_list(_ROSTER_FIELD + " AS {0}", ["op", "pre_person_no", "post_person_no"])},
               try_cast({_ROSTER_FIELD.format("seq")} AS BIGINT) AS seq,
               op = 'U' AND pre_person_no IS NOT DISTINCT FROM post_person_no AS stays
        FROM lines
        WHERE len(f) = len(names)
          AND regexp_full_match({_ROSTER_FIELD.format("seq")}, '[0-9]{{1,18}}')
    ),
    steps AS (
        SELECT *, row_number() OVER in_order AS place, count_if(NOT stays) OVER in_order AS run
        FROM (
            SELECT *, 1 AS step, pre_person_no AS person_no FROM records
            WHERE op IN ('U', 'D') AND NOT stays
            UNION ALL
            SELECT *, 2, post_person_no FROM records WHERE op IN ('I', 'U')
        )
        WHERE person_no IS NOT NULL
        WINDOW in_order AS (PARTITION BY person_no ORDER BY seq, path, line_no, step)
    )
    SELECT person_no, {format_list(_LATEST_DECLARED_VALUE, ROSTER.values)}, max(seq) AS last_seq
    FROM (FROM steps QUALIFY run = max(run) OVER (PARTITION BY person_no))
    WHERE step = 2 GROUP BY person_no"""

SNAPSHOT_AS_OF_SQL = replay_claims_sql("changed_at < '2024-02-10'")

SOFT_DELETE_TABLE_SQL = f"""
    WITH changes AS ({CLAIM_RECORDS}),
    settings AS (
        SELECT *, lead(changed_at) OVER ({replay_window_sql(CLAIMS)}) AS deleted_at
        FROM ({replay_steps_sql("changes", CLAIMS, INITIAL_CLAIMS)}) QUALIFY step = 2
    )
    SELECT {_CLAIM_COLUMNS}, deleted_at IS NOT NULL AS is_deleted, deleted_at
    FROM settings QUALIFY lead(step) OVER ({replay_window_sql(CLAIMS)}) IS NULL"""

REWIND_UNLOAD_SQL = f"""
    WITH changes AS (
        SELECT * FROM ({CLAIM_RECORDS})
        WHERE changed_at >= '2024-01-15' AND changed_at < '2024-02-01'
    ),
    steps AS (
        SELECT seq, 1 AS step, post_claim_no AS claim_no, post_item_no AS item_no
        FROM changes WHERE op IN ('I', 'U')
        UNION ALL BY NAME
        SELECT seq, 2 AS step, {format_list("pre_{0} AS {0}", CLAIMS.columns)}
        FROM changes WHERE op IN ('U', 'D')
        UNION ALL BY NAME
        SELECT 2 AS step, * FROM ({AUDITED_CLAIMS})
    )
    SELECT {_CLAIM_COLUMNS}, seq AS undone_seq FROM steps WHERE {complete(CLAIMS.key)}
    QUALIFY step = 2
        AND lead(step) OVER (PARTITION BY claim_no, item_no ORDER BY seq DESC NULLS FIRST, step)
            IS NULL"""

REPLAY_CONFLICTS_SQL = f"""
    WITH changes AS ({CLAIM_RECORDS}),
    stored AS (
        SELECT claim_no, item_no, seq AS set_at, [{format_list("{0}", CLAIMS.values)}] AS image,
               lead(seq) OVER ({replay_window_sql(CLAIMS)}) AS ended_at
        FROM ({replay_steps_sql("changes", CLAIMS, INITIAL_CLAIMS)}) QUALIFY step = 2
    ),
    checks AS (
        SELECT seq, op, [{format_list("{0}", before(CLAIMS.values))}] AS claimed,
               {format_list("CASE WHEN op = 'I' THEN post_{0} ELSE pre_{0} END AS {0}", CLAIMS.key)}
        FROM changes WHERE op IN ('I', 'U', 'D')
    ),
    judged AS (
        SELECT seq,
               CASE WHEN op = 'I' THEN CASE WHEN image IS NOT NULL THEN 'insert_exists' END
                    WHEN image IS NULL THEN 'missing_row'
                    WHEN image IS DISTINCT FROM claimed THEN 'stale_before'
               END AS conflict,
               checks.claim_no, checks.item_no
        FROM checks LEFT JOIN stored
          ON stored.claim_no = checks.claim_no AND stored.item_no = checks.item_no
         AND stored.ended_at = checks.seq
    )
    SELECT * FROM judged WHERE conflict IS NOT NULL"""

STREAM_UPSERT_SQL = (
    f"WITH changes AS ({MEMBER_RECORDS}) {replayed_table_sql('changes', MEMBERS)}"
)

CURRENT_CLAIMS_WITH_MEMBERS_SQL = f"""
    SELECT claim_no, item_no, claims.member_no, status, amount, full_name, state, plan_code,
           claims.member_no IS NOT NULL AND members.member_no IS NULL AS orphan
    FROM ({MERGE_INTO_SNAPSHOT_SQL}) AS claims
    LEFT JOIN ({STREAM_UPSERT_SQL}) AS members ON members.member_no = claims.member_no"""

STREAM_STATUS_TOTALS_SQL = f"""
    SELECT coalesce(status, '(none)') AS status, count(*) AS row_count,
           coalesce(sum({parse_amount_sql("amount")}), 0)::DECIMAL(28, 2) AS total_amount
    FROM ({MERGE_INTO_SNAPSHOT_SQL}) GROUP BY 1"""
