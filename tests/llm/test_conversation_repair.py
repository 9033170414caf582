"""Test conversation repair against a brute-force search over edits. All turns are synthetic."""

import hashlib
import heapq
import re
from itertools import pairwise, product
from random import Random

import pytest

from changewright.llm import audit_trail
from changewright.llm.audit_trail import AuditTrail
from changewright.llm.conversation_repair import repair_conversations
from changewright.llm.conversations import SEGMENT_TURNS, number_turns
from changewright.llm.role_edits import find_min_cost_edits, cheapest_route, crossings
from tests.llm import corpora
from tests.llm.corpora import make_turns_df
from tests.support import to_multiset, configured, make_df, physical_plan

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def brute_force_repair(turns, faults):
    """Return (cost, audit, turns) of the cheapest valid repair, breaking ties by audit string."""
    queue = [(0, "", 0, ())]
    while True:
        cost, audit, position, result = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in result)
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, list(result)
        edits = [(5, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(turns):
            edits.append((2, "D", 1, []))
            if faults[position] not in "bd":
                penalty, text = 5 * (faults[position] == "t"), turns[position][1]
                edits.append((penalty, "K", 1, [turns[position]]))
                edits += [
                    (1 + penalty, "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit, consumed, added in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit,
                    position + consumed,
                    (*result, *added),
                ),
            )


def reference_report(rows):
    """Return the expected report, without `conv_id`, for one conversation's (turn, role, text) rows."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turn_numbers = {row[0] for row in rows} - {None}
    turns = [row[1:] for row in rows]
    faults = ""
    for position, turn in enumerate(turns):
        if not (visible_chars := re.findall(r"[^\x20\x09-\x0D]", turn[1])):
            faults += "b"
        else:
            faults += (
                "d"
                if turn in turns[:position]
                else "-" if visible_chars[-1] in ".!?" else "t"
            )
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    return (
        gaps,
        *map(faults.count, "bdt"),
        illegal_transitions,
        *brute_force_repair(turns, faults),
    )


def assert_repairs_equal(repairs, reports):
    """Assert that `repairs` matches `reports`, a dict of `reference_report` results by `conv_id`."""
    assert to_multiset(repairs.report()) == to_multiset(
        (
            n,
            *metrics,
            hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest(),
        )
        for n, (*metrics, turns) in reports.items()
    )
    assert to_multiset(repairs.turns()) == to_multiset(
        (n, position, *turn)
        for n, report in reports.items()
        for position, turn in enumerate(report[-1])
    )


@pytest.fixture(
    params=[audit_trail.HASH_MODULUS, 3, 1], ids=["sound", "weak", "constant"]
)
def any_hash(request, monkeypatch):
    monkeypatch.setattr(audit_trail, "HASH_MODULUS", request.param)


def test_audit_trails_compare_lexicographically(any_hash):
    rng = Random(0)
    audits = [(AuditTrail(), ""), (AuditTrail(), "")]
    for _ in range(600):
        (audit, text), edit = rng.choice(audits[-6:]), rng.choice("DIKKKKKR")
        audits.append((audit.then(edit), text + edit))
    assert all(str(audit) == text for audit, text in audits)
    for (left, left_text), (right, right_text) in product(audits[::7], audits[::3]):
        assert (left < right) == (left_text < right_text)


def test_min_cost_edits_match_brute_force_for_all_short_conversations():
    turn_types = [*product("sua?", "-t"), ("u", "b")]
    for turns in (
        combo for length in range(5) for combo in product(turn_types, repeat=length)
    ):
        initials, faults = ("".join(turn[field] for turn in turns) for field in (0, 1))
        assert (
            find_min_cost_edits(initials, faults)
            == brute_force_repair(turns, faults)[:2]
        )


def test_hash_collisions_do_not_affect_audits(any_hash):
    rng = Random(1)
    for _ in range(60):
        initials, faults = (
            "".join(rng.choices(alphabet, k=8)) for alphabet in ("suuaa?", "-----td")
        )
        assert (
            find_min_cost_edits(initials, faults)
            == brute_force_repair([*zip(initials, faults)], faults)[:2]
        )


def test_breaks_ties_in_long_conversation():
    assert find_min_cost_edits("u" * 30_001, "-" * 30_001) == (
        15_002,
        "D" + "KR" * 15_000,
    )


@pytest.mark.parametrize("length", [1, 2, 5, 16])
def test_segmented_repair_matches_unsegmented_repair(any_hash, length):
    rng = Random(length)
    for size in range(1, 80):
        alphabets = rng.choice(["suuaa?", "u", "sa"]), rng.choice(
            ["-", "-----td", "tdd"]
        )
        initials, faults = (
            "".join(rng.choices(alphabet, k=size)) for alphabet in alphabets
        )
        segments = [
            (initials[i:][:length], faults[i:][:length]) for i in range(0, size, length)
        ]
        route = cheapest_route(crossings(*segment) for segment in segments)
        costs, audits = zip(
            *(find_min_cost_edits(*segments[n], *states) for n, states in route)
        )
        assert (sum(costs), "".join(audits)) == find_min_cost_edits(initials, faults)


@pytest.mark.parametrize("segment_turns", [1, 3, SEGMENT_TURNS])
def test_edge_case_conversations_match_reference_report(spark, segment_turns):
    rng = Random(2)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "agent",
        "User",
        "\U0001f600",
        "",
        None,
    ]
    texts = ["Why?", "So.", "No! \n\v", "Cut o", "Ok.\xa0", "é.", " \t\r", "", None]
    turn_numbers = [None, -2, *range(9)]
    conversations = {
        n: [tuple(map(rng.choice, (turn_numbers, roles, texts))) for _ in range(n % 8)]
        for n in range(300)
    }
    conversations[300] = [(None, "user", corpora.LONG_TEXT + "?")] * 2 + [
        (None, "user", "Yes.")
    ]
    rows = [(n, *row) for n, turns in conversations.items() for row in turns]
    source_df = corpora.with_conflicting_columns(
        make_turns_df(spark, [*rows, (None, 0, "user", "Lost.")])
    )
    conv_ids_df = make_df(
        spark, [(n,) for n in [*conversations, 8, None]], "conv_id int"
    )
    reports = {
        n: reference_report(
            [(turn, role or "", text or "") for turn, role, text in turns]
        )
        for n, turns in conversations.items()
    }
    with configured(spark, NO_COALESCE_CONF):
        assert_repairs_equal(
            repair_conversations(source_df, conv_ids_df, segment_turns), reports
        )


def test_conversation_of_duplicate_rows_is_split_into_segments(spark, split_hot_keys):
    rows = [(1, None, "user", "Hello?")] * 1000 + [
        (1, 9, "user", "Yes."),
        (2, 0, "user", "Hm."),
    ]
    with configured(spark, NO_COALESCE_CONF):
        numbered_df = number_turns(make_turns_df(spark, rows), 100).select(
            "conv_id", "place", "turn"
        )
        assert to_multiset(numbered_df) == to_multiset(
            [*((1, n, None) for n in range(1000)), (1, 1000, 9), (2, 0, 0)]
        )
        repairs = repair_conversations(make_turns_df(spark, rows), segment_turns=100)
    assert sorted(len(row.audit) for row in repairs.cut.collect()) == [1] + [100] * 10
    repaired = [("user", "Hello?"), ("assistant", "Yes.")]
    long_report = (0, 0, 999, 0, 1000, 1999, "K" + "D" * 999 + "R", repaired)
    assert_repairs_equal(repairs, {1: long_report, 2: (0, 0, 0, 0, 0, 2, "D", [])})


def test_repairs_example_with_single_shuffle(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Why?"),
        ("user", "Why?"),
        ("user", "Because."),
    ]
    rows = [(1, 2 * n, *turn) for n, turn in enumerate([*turns, ("user", "And wh")])]
    repairs = repair_conversations(make_df(spark, rows, corpora.TURN_SCHEMA))
    assert physical_plan(repairs.report()).count("Exchange") == 1
    repaired = [*turns[:2], ("assistant", "Because.")]
    assert_repairs_equal(repairs, {1: (4, 0, 1, 1, 3, 5, "KKDRD", repaired)})


def test_empty_input(spark):
    assert_repairs_equal(repair_conversations(make_turns_df(spark, [])), {})
