"""DuckDB reference SQL for `queries.history`."""

from changewright.queries.change_log_sql import CLAIM_RECORDS
from changewright.queries.replica_sql import (
    INITIAL_CLAIMS,
    MEMBER_RECORDS,
    MERGE_INTO_SNAPSHOT_SQL,
    STREAM_UPSERT_SQL,
)
from changewright.queries.sql_parts import (
    replay_window_sql,
    format_list,
    replay_steps_sql,
)
from changewright.queries.warehouse import CLAIMS, MEMBERS

_MEMBER_KEY_CHANGES = f"""
    SELECT seq, pre_member_no AS old_no, post_member_no AS new_no
    FROM ({MEMBER_RECORDS}) WHERE op = 'U' AND pre_member_no <> post_member_no"""

CLAIM_HISTORY_SQL = f"""
    WITH changes AS ({CLAIM_RECORDS})
    SELECT claim_no, item_no, (count_if(step = 2) OVER in_order)::INTEGER AS version,
           {format_list("{0}", CLAIMS.values)},
           seq AS from_seq, lead(seq) OVER in_order AS to_seq,
           changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
    FROM ({replay_steps_sql("changes", CLAIMS, INITIAL_CLAIMS)})
    WINDOW in_order AS ({replay_window_sql(CLAIMS)})
    QUALIFY step = 2"""

STREAM_MEMBER_HISTORY_SQL = f"""
    WITH changes AS ({MEMBER_RECORDS})
    SELECT member_no, seq AS from_seq, lead(seq) OVER ({replay_window_sql(MEMBERS)}) AS to_seq,
           {format_list("{0}", MEMBERS.values)}
    FROM ({replay_steps_sql("changes", MEMBERS)}) QUALIFY step = 2"""

MEMBER_TRACKED_HISTORY_SQL = f"""
    WITH changes AS ({MEMBER_RECORDS}),
    after_records AS (
        SELECT *, [step::VARCHAR, state, plan_code] AS tracked
        FROM ({replay_steps_sql("changes", MEMBERS)})
        QUALIFY step = max(step) OVER (PARTITION BY member_no, seq)
    ),
    turning_points AS (
        SELECT * FROM after_records
        QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER ({replay_window_sql(MEMBERS)})
    )
    SELECT member_no, seq AS from_seq, lead(seq) OVER in_order AS to_seq,
           changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to, state, plan_code
    FROM turning_points
    WINDOW in_order AS ({replay_window_sql(MEMBERS)})
    QUALIFY step = 2"""

CLAIMS_WITH_MEMBER_AT_CHANGE_SQL = f"""
    SELECT seq, post_claim_no AS claim_no, post_item_no AS item_no, post_member_no AS member_no,
           state, plan_code, from_seq AS member_seq
    FROM ({CLAIM_RECORDS}) AS claims
    LEFT JOIN ({STREAM_MEMBER_HISTORY_SQL}) AS members
      ON members.member_no = post_member_no AND from_seq < seq AND seq <= coalesce(to_seq, seq)
    WHERE op IN ('I', 'U')"""

MEMBER_NUMBER_LINEAGE_SQL = f"""
    WITH RECURSIVE moves AS ({_MEMBER_KEY_CHANGES}),
    successors AS (
        SELECT move.seq, min(later.seq) AS next_seq
        FROM moves AS move
        JOIN moves AS later ON later.old_no = move.new_no AND later.seq > move.seq
        GROUP BY move.seq
    ),
    walks AS (
        SELECT seq, seq AS final_seq, 1::BIGINT AS hops FROM moves
        UNION ALL
        SELECT walks.seq, next_seq, hops + 1
        FROM walks JOIN successors ON successors.seq = walks.final_seq
    )
    SELECT move.seq, move.old_no, move.new_no, last_move.new_no AS final_no, final_seq, hops
    FROM walks
    JOIN moves AS move ON move.seq = walks.seq
    JOIN moves AS last_move ON last_move.seq = final_seq
    WHERE final_seq NOT IN (SELECT seq FROM successors)"""

ORPHAN_CLAIM_MEMBERS_SQL = f"""
    WITH RECURSIVE departures AS (
        SELECT seq, pre_member_no AS old_no, CASE WHEN op = 'U' THEN post_member_no END AS new_no
        FROM ({MEMBER_RECORDS}) WHERE op IN ('U', 'D') AND old_no IS DISTINCT FROM new_no
    ),
    successors AS (
        SELECT move.seq, min(later.seq) AS next_seq
        FROM departures AS move
        JOIN departures AS later ON later.old_no = move.new_no AND later.seq > move.seq
        GROUP BY move.seq
    ),
    orphans AS (
        SELECT claim_no, item_no, member_no,
               coalesce(min(seq) FILTER (last_seq IS NULL OR seq > last_seq), max(seq)) AS seq
        FROM ({MERGE_INTO_SNAPSHOT_SQL}) LEFT JOIN departures ON old_no = member_no
        WHERE member_no IS NOT NULL
          AND member_no NOT IN (SELECT member_no FROM ({STREAM_UPSERT_SQL}))
        GROUP BY ALL
    ),
    walks AS (
        FROM orphans
        UNION ALL
        SELECT claim_no, item_no, member_no, next_seq FROM walks JOIN successors USING (seq)
    )
    SELECT claim_no, item_no, member_no, new_no AS final_no,
           CASE WHEN seq IS NULL THEN 'unknown' WHEN new_no IS NULL THEN 'deleted'
                ELSE 'renumbered' END AS fate
    FROM (SELECT claim_no, item_no, member_no, max(seq) AS seq FROM walks GROUP BY ALL)
    LEFT JOIN departures USING (seq)"""

MEMBER_IDENTITY_GROUPS_SQL = f"""
    WITH RECURSIVE moves AS ({_MEMBER_KEY_CHANGES}),
    links AS (SELECT old_no AS a, new_no AS b FROM moves UNION SELECT new_no, old_no FROM moves),
    numbers AS (
        SELECT DISTINCT unnest([pre_member_no, post_member_no]) AS member_no FROM ({MEMBER_RECORDS})
    ),
    reach AS (
        SELECT member_no, member_no AS other FROM numbers WHERE member_no IS NOT NULL
        UNION
        SELECT member_no, b FROM reach JOIN links ON a = other
    )
    SELECT member_no, min(other) AS group_no, count(*) AS group_size
    FROM reach GROUP BY member_no"""
