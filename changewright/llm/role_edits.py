"""Find the minimum-cost edits that give a conversation a well-formed role sequence.

A well-formed conversation is either empty or an optional system turn followed by user/assistant
pairs. Roles are identified by their initial. Edits are chosen by dynamic programming over the turns
and the four states of this grammar. Candidates share their edit history through `audit_trail`.

Each segment of a conversation can be solved independently, once per possible entry state. The same
algorithm then runs over these segment-level transitions (`crossings`) instead of individual turns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

from changewright.llm.audit_trail import AuditTrail

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
EDIT_COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
# Penalty for a truncated turn that is not deleted.
TRUNCATION_COST = 5

SOUND = "-"
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"

# Sentinel states. Every other state is the initial of the most recent role.
START, END = "^", "$"
# Role initials allowed next in each state.
ALLOWED_TRANSITIONS = {START: "su", "s": "u", "u": "a", "a": "u"}
_STATES = (*ALLOWED_TRANSITIONS, END)
_FINAL_STATES = (START, "a")
# Role assigned by an INSERT or REROLE edit in each state.
_DEFAULT_NEXT_ROLES = {START: "user", "s": "user", "u": "assistant", "a": "user"}


class Candidate(NamedTuple):
    """A candidate edit sequence, ordered by cost and then by audit trail."""

    cost: int
    audit: AuditTrail


def find_min_cost_edits(
    initials: str, faults: str, entry_state: str = START, exit_state: str = END
) -> tuple[int, str]:
    """Return the minimum cost and its audit string for the given turns, between two states."""
    cost, audit = _best_candidates_by_state(entry_state, initials, faults)[exit_state]
    return cost, str(audit)


def crossings(initials: str, faults: str) -> list[dict]:
    """Return the minimum `cost` from each entry state (`entered`) to each exit state (`left`), sorted by audit."""
    transitions = sorted(
        (str(audit), entry_state, exit_state, cost)
        for entry_state in ALLOWED_TRANSITIONS
        for exit_state, (cost, audit) in _best_candidates_by_state(
            entry_state, initials, faults
        ).items()
    )
    return [
        {"entered": entry_state, "left": exit_state, "cost": cost}
        for _, entry_state, exit_state, cost in transitions
    ]


def cheapest_route(segments: Iterable[list[dict]]) -> Iterator[tuple[int, str]]:
    """Given each segment's `crossings`, return its index and its optimal entry and exit states.

    Inserts belong to the following turn, so no audit string leading into the next segment is a
    prefix of another. Full audit strings therefore sort in the same order as the ranks of their
    parts, and each segment's edits can be encoded as one character holding its rank and exit state.
    """
    best = {START: Candidate(0, AuditTrail())}
    for transitions in segments:
        prev_best, best = best, {}
        for rank, transition in enumerate(transitions):
            if predecessor := prev_best.get(transition["entered"]):
                symbol = chr(rank * len(_STATES) + _STATES.index(transition["left"]))
                _update_best(
                    best, transition["left"], predecessor, symbol, transition["cost"]
                )
    exit_states = (
        _STATES[ord(symbol) % len(_STATES)] for symbol in str(best[END].audit)
    )
    return enumerate(map("".join, pairwise([START, *exit_states])))


def apply_edits(
    initials: str, audit: str, state: str = START
) -> Iterator[tuple[int | None, str | None]]:
    """Yield each repaired turn's original index (None if inserted) and new role (None if kept)."""
    turn_index = 0
    for edit in audit:
        if edit == KEEP:
            yield turn_index, None
            state = initials[turn_index]
        elif edit != DELETE:
            yield turn_index if edit == REROLE else None, _DEFAULT_NEXT_ROLES[state]
            state = _DEFAULT_NEXT_ROLES[state][0]
        turn_index += edit != INSERT


def _best_candidates_by_state(
    entry_state: str, initials: str, faults: str
) -> dict[str, Candidate]:
    """Return the best candidate for each exit state. Only `END` includes trailing inserts."""
    best = {entry_state: Candidate(0, AuditTrail())}
    for initial, fault in zip(initials, faults, strict=True):
        prev_best, best = _extend_with_inserts(best), {}
        penalty = TRUNCATION_COST if fault == TRUNCATED else 0
        for state, candidate in prev_best.items():
            _update_best(best, state, candidate, DELETE, EDIT_COSTS[DELETE])
            if fault in (BLANK, DUPLICATE):
                continue
            if initial in ALLOWED_TRANSITIONS[state]:
                _update_best(best, initial, candidate, KEEP, EDIT_COSTS[KEEP] + penalty)
            _update_best(
                best,
                _DEFAULT_NEXT_ROLES[state][0],
                candidate,
                REROLE,
                EDIT_COSTS[REROLE] + penalty,
            )
    with_inserts = _extend_with_inserts(dict(best))
    return best | {
        END: min(
            with_inserts[state] for state in _FINAL_STATES if state in with_inserts
        )
    }


def _extend_with_inserts(best: dict[str, Candidate]) -> dict[str, Candidate]:
    """Update `best` in place with inserts, trying user turns before assistant turns.

    One pass is enough because a third insert would only return to the same state.
    """
    for state in (START, "s", "a", "u"):
        if state in best:
            _update_best(
                best,
                _DEFAULT_NEXT_ROLES[state][0],
                best[state],
                INSERT,
                EDIT_COSTS[INSERT],
            )
    return best


def _update_best(
    best: dict[str, Candidate],
    state: str,
    predecessor: Candidate,
    edit: str,
    edit_cost: int,
) -> None:
    cost = predecessor.cost + edit_cost
    if state not in best or cost <= best[state].cost:
        candidate = Candidate(cost, predecessor.audit.then(edit))
        best[state] = min(best[state], candidate) if state in best else candidate
