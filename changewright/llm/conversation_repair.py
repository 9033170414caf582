"""Detect faults in conversations and repair them with minimum-cost edits.

`role_edits` defines a well-formed conversation and selects the edits. Fault detection and edits use
built-in Spark functions; Python UDFs receive only two characters per turn.

Turns of short conversations are shuffled once. Long conversations are split into segments that are
processed in parallel. Only their cost tables are combined, to select the state at each boundary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    lit,
    posexplode,
    right,
    row_number,
    rpad,
    rtrim,
    sha2,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from changewright.llm import role_edits
from changewright.llm.conversations import (
    SEGMENT_TURNS,
    TURN_ORDER,
    WHITESPACE,
    in_order,
    segment_index,
    split_by_length,
    turn_digest,
    build_turn_rows,
)
from changewright.llm.role_edits import (
    BLANK,
    DUPLICATE,
    END,
    ALLOWED_TRANSITIONS,
    SOUND,
    START,
    TRUNCATED,
)
from changewright.llm.sequential import sha256_concat_by_key, scan_sorted_groups
from changewright.llm.workers import make_text_udf, to_python_list
from changewright.plans.scratch import materialize
from changewright.plans.skew import skew_aware_join

SENTENCE_TERMINATORS = (".", "!", "?")

_SEGMENT_KEY = ["conv_id", "segment"]
_METRIC_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_TRANSITIONS_SCHEMA = "array<struct<entered: string, left: string, cost: long>>"
_ROUTE_SCHEMA = "segment long, states string"
_REPAIR_SCHEMA = (
    "struct<cost: long, audit: string, steps: array<struct<place: int, role: string>>>"
)


@dataclass(frozen=True)
class RepairResult:
    """Repair output for short and long conversations.

    `whole` has one row per short conversation. `cut` has one row per segment of a long
    conversation, or is None if there are none. Both contain `conv_id`, `segment`, the per-segment
    values for `report`, and the `repaired` turns.
    """

    whole: DataFrame
    cut: DataFrame | None

    def report(self) -> DataFrame:
        """Return one row of repair metrics per conversation.

        - `gaps`: the number of missing values between the minimum and maximum `turn`.
        - `blank`, `duplicate`, `truncated`: the number of turns that are whitespace-only, repeat an
          earlier role and text, or do not end in one of `SENTENCE_TERMINATORS`. Each turn counts
          only toward the first fault that applies.
        - `illegal`: the number of invalid role transitions between adjacent turns.
        - `cost` and `audit`: the total edit cost and the initial letter of each edit.
        - `repaired_sha256`: the digest of the repaired turns, formatted as `role:text` lines.

        The audit string and the digest must be built sequentially, so for these two columns all
        segments of a conversation are streamed through a single task.
        """
        lines = transform(
            "repaired", lambda turn: concat_ws(":", turn["role"], turn["text"])
        )
        text = array_join(lines, "\n")
        digest_column = "repaired_sha256"
        segment = col("segment")
        report = self.whole.select(
            "conv_id", *_METRIC_COLUMNS, "audit", sha2(text, 256).alias(digest_column)
        )
        if self.cut is None:
            return report
        key = ["conv_id"]
        non_empty = self.cut.filter(size("repaired") > 0)
        totals = self.cut.groupBy(key).agg(
            *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
        )
        audits = scan_sorted_groups(
            self.cut, key, segment, col("audit"), _concat_audits, "audit string"
        )
        digests = sha256_concat_by_key(
            non_empty, key, segment, text, "\n", digest_column
        )
        # Force a sort-merge join: audits compress so well that Spark would broadcast huge ones.
        joined = totals.join(digests, key, "left").join(audits.hint("merge"), key)
        return report.unionByName(
            joined.fillna({digest_column: hashlib.sha256().hexdigest()})
        )

    def turns(self) -> DataFrame:
        """Return the repaired conversations as `conv_id`, zero-based `turn`, `role` and `text`."""
        segments = self.whole.withColumn("first_turn", lit(0).cast("bigint"))
        if self.cut is not None:
            sizes = self.cut.select(*_SEGMENT_KEY, size("repaired").alias("size"))
            running_total = F.sum("size").over(
                Window.partitionBy("conv_id").orderBy("segment")
            )
            offsets = sizes.select(
                *_SEGMENT_KEY, (running_total - col("size")).alias("first_turn")
            )
            segments = segments.unionByName(self.cut.join(offsets, _SEGMENT_KEY))
        exploded = segments.select("conv_id", "first_turn", posexplode("repaired"))
        return exploded.select(
            "conv_id", (col("first_turn") + col("pos")).alias("turn"), "col.*"
        )


def repair_conversations(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    segment_turns: int = SEGMENT_TURNS,
) -> RepairResult:
    """Repair the conversations in `turns` with minimum-cost edits.

    The edits are Keep, Rerole (to user or assistant), Delete, and Insert (an empty user or
    assistant turn). Blank and duplicate turns are always deleted. Cost ties are broken by the
    lexicographically smallest audit string.

    See the `conversations` module for the input schema and null handling. Rows with the same `turn`
    are ordered by role, then text. Ids found only in `conv_ids` are treated as empty conversations
    with no faults or edits. `segment_turns` affects only performance and memory use.
    """
    short_turns, long_turns = split_by_length(
        build_turn_rows(turns, conv_ids), TURN_ORDER, segment_turns
    )
    short_repairs = _repair_segments(_build_single_segments(short_turns))
    if long_turns is None:
        return RepairResult(short_repairs, None)
    return RepairResult(
        short_repairs,
        materialize(
            _repair_segments(_build_segments(long_turns, segment_turns)), "repairs"
        ),
    )


def _build_single_segments(rows: DataFrame) -> DataFrame:
    """Build one segment per conversation, with the columns described in `_build_segments`."""
    occurrence = row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    return (
        rows.repartition("conv_id")
        .withColumn("fault", _classify_fault(occurrence > 1))
        .groupBy("conv_id")
        .agg(
            lit(0).cast("bigint").alias("segment"),
            in_order("role", "text", "fault").alias("turns"),
            lit(None).cast("struct<turn: long, role: string>").alias("previous"),
            lit(START + END).alias("states"),
        )
    )


def _build_segments(numbered_turns: DataFrame, segment_turns: int) -> DataFrame:
    """Build segments with their `turns`, the `previous` turn, and the entry and exit `states`."""
    dedup_key = ["conv_id", "digest"]
    position = col("place")
    hashed = numbered_turns.withColumn("digest", turn_digest())
    counts = hashed.groupBy(*dedup_key).agg(
        F.min(position).alias("first"), count("*").alias("uses")
    )
    duplicates = materialize(counts.filter(col("uses") > 1), "repeated-turns")
    grouped = (
        skew_aware_join(hashed, duplicates, dedup_key)
        .withColumn("fault", _classify_fault(position > col("first")))
        .groupBy("conv_id", segment_index(segment_turns))
        .agg(in_order("role", "text", "fault").alias("turns"))
    )
    transitions_udf = make_text_udf(
        numbered_turns.sparkSession, _compute_transitions, _TRANSITIONS_SCHEMA
    )
    segments = materialize(
        grouped.withColumn("crossings", transitions_udf(_turn_signature())), "segments"
    )
    order = col("segment")
    transitions = col("crossings")
    routes = scan_sorted_groups(
        segments,
        ["conv_id"],
        order,
        transitions,
        role_edits.cheapest_route,
        _ROUTE_SCHEMA,
    )
    previous_turns = (
        numbered_turns.withColumn("place", position + 1)
        .filter(position % segment_turns == 0)
        .select(
            "conv_id",
            segment_index(segment_turns),
            struct("turn", "role").alias("previous"),
        )
    )
    return segments.join(
        materialize(routes.join(previous_turns, _SEGMENT_KEY, "left"), "routes"),
        _SEGMENT_KEY,
    )


def _repair_segments(segments: DataFrame) -> DataFrame:
    plan_udf = make_text_udf(segments.sparkSession, _plan_repairs, _REPAIR_SCHEMA)
    turn_numbers = array_append("turns.turn", col("previous.turn"))
    return segments.withColumn(
        "repair", plan_udf(concat("states", _turn_signature()))
    ).select(
        *_SEGMENT_KEY,
        _gaps(array_distinct(array_compact(turn_numbers))).alias("gaps"),
        _count_faults(BLANK).alias("blank"),
        _count_faults(DUPLICATE).alias("duplicate"),
        _count_faults(TRUNCATED).alias("truncated"),
        size(F.filter("turns", _is_illegal_transition)).cast("bigint").alias("illegal"),
        "repair.cost",
        "repair.audit",
        transform("repair.steps", _build_repaired_turn).alias("repaired"),
    )


def _compute_transitions(outlines: pa.Array) -> list[list[dict]]:
    return [
        role_edits.crossings(signature[::2], signature[1::2])
        for signature in to_python_list(outlines)
    ]


def _plan_repairs(tasks: pa.Array) -> list[tuple]:
    """Plan the edits for each task, given as entry and exit states followed by a turn signature.

    Most tasks in a batch are duplicates, so each distinct task is solved only once.
    """
    task_list, plans = to_python_list(tasks), {}
    for task in set(task_list):
        (entry_state, exit_state), initials, faults = task[:2], task[2::2], task[3::2]
        cost, audit = role_edits.find_min_cost_edits(
            initials, faults, entry_state, exit_state
        )
        plans[task] = (
            cost,
            audit,
            list(role_edits.apply_edits(initials, audit, entry_state)),
        )
    return [plans[task] for task in task_list]


def _concat_audits(audits: Iterator[str]) -> Iterator[tuple[str]]:
    yield ("".join(audits),)


def _classify_fault(is_duplicate: Column) -> Column:
    last_char = right(rtrim("text", lit(WHITESPACE)), lit(1))
    return (
        when(last_char == "", BLANK)
        .when(is_duplicate, DUPLICATE)
        .when(~last_char.isin(*SENTENCE_TERMINATORS), TRUNCATED)
        .otherwise(SOUND)
    )


def _turn_signature() -> Column:
    """Concatenate the role initial and fault code of every turn into one string."""
    codes = transform("turns", lambda turn: concat(_role_initial(turn), turn["fault"]))
    return array_join(codes, "")


def _role_initial(turn: Column) -> Column:
    """Return the role's first character, or a space if it is empty, to keep a fixed width."""
    return rpad(turn["role"], 1, " ")


def _is_illegal_transition(turn: Column, place: Column) -> Column:
    """Check for an invalid role transition into `turn`. Null for a conversation's first turn."""
    previous_initial = coalesce(
        _role_initial(get("turns", place - 1)), _role_initial(col("previous"))
    )
    allowed = [
        state + initial
        for state, initial in ALLOWED_TRANSITIONS.items()
        if state != START
    ]
    return ~concat(previous_initial, _role_initial(turn)).isin(allowed)


def _gaps(turn_numbers: Column) -> Column:
    n_missing = (
        array_max(turn_numbers) - array_min(turn_numbers) - (size(turn_numbers) - 1)
    )
    return zeroifnull(n_missing)


def _count_faults(fault: str) -> Column:
    return size(F.filter("turns", lambda turn: turn["fault"] == fault)).cast("bigint")


def _build_repaired_turn(step: Column) -> Column:
    original_turn = get("turns", step["place"])
    return struct(
        coalesce(step["role"], original_turn["role"]).alias("role"),
        coalesce(original_turn["text"], lit("")).alias("text"),
    )
