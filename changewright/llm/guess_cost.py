"""Estimate the guesses needed to crack a password from its minimum-cost split into patterns.

Based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016). Costs are log10 of the
number of guesses, so the cost of a split is the sum over its matches. A substring of any length
can match these pattern kinds:

- `word`: a dictionary word, as is, reversed or in leetspeak.
- `date`: a year, or a full date in a common format.
- `walk`, `sequence`: three or more adjacent keys, or ascending or descending characters.
- `repeat`: a repetition of the preceding text. When a unit occurs two or more times in a row,
  everything after its first occurrence costs only the factor by which it extends the repetition.
- `brute force`: any substring.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import comb, inf, log10
from operator import attrgetter
from typing import NamedTuple

import ahocorasick

from changewright.llm.repeats import find_maximal_repeats

# Passwords and placeholders ranked ahead of all other dictionary words, most common first.
COMMON_PASSWORDS = (
    "password qwerty letmein welcome admin changeme secret iloveyou monkey dragon login master "
    "default example sample dummy test token passwd placeholder redacted null none true false "
    "your my here key api root user guest"
).split()
YEAR_RANGE_SIZE = 140
# Per-match penalty: an attacker must also guess where a match ends and which kind comes next.
# Repeats are exempt because they only extend the preceding text.
MATCH_COST = 0.5
LEET_COST = log10(4)

_KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_UNSHIFT_TABLE = str.maketrans('!@#$%^&*()_+{}:"<>?', "1234567890-=[];',./")
_KEY_POSITIONS = {
    key: (y, x) for y, row in enumerate(_KEYBOARD_ROWS) for x, key in enumerate(row)
}
# Each row starts half a key to the right of the one above.
_NEIGHBOUR_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_LEET_DECODE_TABLES = [
    str.maketrans("013457@$!", letters) for letters in ("oieastasi", "oleastasl")
]

_YEAR = r"(?:19\d\d|20[0-3]\d)"
_MONTH = r"(?:0?[1-9]|1[0-2])"
_DAY = r"(?:0?[1-9]|[12]\d|3[01])"
_DATE_PATTERN = re.compile(
    rf"{_YEAR}([-./_]?){_MONTH}\1{_DAY}"
    rf"|(?:{_DAY}([-./_]?){_MONTH}\2|{_MONTH}([-./_]?){_DAY}\3)(?:{_YEAR}|\d\d)",
    re.ASCII,
)
_YEAR_PATTERN = re.compile(_YEAR, re.ASCII)
_DATE_CANDIDATE_PATTERN = re.compile(r"[0-9][-./_0-9]{3,}")
_DATE_LENGTHS = range(len("1987"), len("24.12.1987") + 1)
# Floating-point tolerance for comparing costs.
_EPSILON = 1e-9


class PatternMatch(NamedTuple):
    kind: str
    start: int
    end: int
    cost: float


class GuessModel:
    """Password guess estimator. `words` are additional dictionary words, most common first."""

    def __init__(self, words: Iterable[str] = ()):
        ranked_words = dict.fromkeys([*COMMON_PASSWORDS, *map(str.lower, words)])
        self._costs = {
            word: log10(rank + 1) for rank, word in enumerate(ranked_words, start=1)
        }

    def cost(self, value: str) -> float:
        matches = self.split(value)
        n_transitions = sum(match.kind != "repeat" for match in matches[1:])
        return sum(match.cost for match in matches) + MATCH_COST * n_transitions

    def split(self, value: str) -> list[PatternMatch]:
        """Return the minimum-cost sequence of matches covering `value`, in roughly linear time."""
        min_costs = [0.0] + [inf] * len(value)
        last_match = [None] * (len(value) + 1)
        static_matches = heapq.merge(
            _match_dates(value), *self._word_searches(value), key=attrgetter("end")
        )
        next_match = next(static_matches, None)
        # Each matcher reads `min_costs` lazily and yields its cheapest match for each end position.
        matchers = (
            _match_repeats(value, min_costs),
            *_build_walk_matchers(value, min_costs),
            _match_brute_force(value, min_costs),
        )
        for end, candidates in enumerate(zip(*matchers), start=1):
            matches = []
            while next_match and next_match.end == end:
                matches.append(next_match)
                next_match = next(static_matches, None)
            for match in filter(None, (*matches, *candidates)):
                total = (
                    min_costs[match.start]
                    + match.cost
                    + MATCH_COST * (match.kind != "repeat")
                )
                if total < min_costs[end]:
                    min_costs[end], last_match[end] = total, match
        matches, end = [], len(value)
        while end:
            matches.append(last_match[end])
            end = last_match[end].start
        return matches[::-1]

    @cached_property
    def _trie(self) -> ahocorasick.Automaton:
        """Automaton mapping each word and its reverse to `(length, forward_cost, reverse_cost)`."""
        trie = ahocorasick.Automaton()
        for word in self._costs:
            for key in (word, word[::-1]):
                reverse_cost = self._costs.get(key[::-1], inf) + LEET_COST
                trie.add_word(key, (len(key), self._costs.get(key, inf), reverse_cost))
        trie.make_automaton()
        return trie

    def _word_searches(self, value: str) -> list[Iterator[PatternMatch]]:
        """Return the word matches for each plain or leetspeak variant, ordered by end position."""
        lowercased = "".join(character.lower()[0] for character in value)

        def match_words(variant: str) -> Iterator[PatternMatch]:
            for last, (length, forward_cost, reverse_cost) in self._trie.iter(variant):
                cost = (
                    min(forward_cost, reverse_cost)
                    if variant is lowercased
                    else forward_cost + LEET_COST
                )
                if cost < inf:
                    start = last + 1 - length
                    yield PatternMatch(
                        "word",
                        start,
                        last + 1,
                        cost + _capitalization_cost(value[start : last + 1]),
                    )

        leet_variants = {
            lowercased.translate(table) for table in _LEET_DECODE_TABLES
        } - {lowercased}
        return [
            match_words(variant) for variant in (lowercased, *sorted(leet_variants))
        ]


def _match_dates(value: str) -> Iterator[PatternMatch]:
    """Yield all date matches, ordered by end position."""
    for candidate in _DATE_CANDIDATE_PATTERN.finditer(value):
        for end in range(candidate.start(), candidate.end() + 1):
            for start in (
                end - n for n in _DATE_LENGTHS if end - n >= candidate.start()
            ):
                if _YEAR_PATTERN.fullmatch(value, start, end):
                    yield PatternMatch("date", start, end, log10(YEAR_RANGE_SIZE))
                elif _DATE_PATTERN.fullmatch(value, start, end):
                    separator_choices = 1 if value[start:end].isdigit() else 4
                    yield PatternMatch(
                        "date",
                        start,
                        end,
                        log10(YEAR_RANGE_SIZE * 365 * separator_choices),
                    )


def _match_brute_force(value: str, min_costs: list[float]) -> Iterator[PatternMatch]:
    """Yield one match per character, extending or restarting the span, whichever is cheaper."""
    start, cost = 0, 0.0
    for position, character in enumerate(value):
        if min_costs[position] < min_costs[start] + cost:
            start, cost = position, 0.0
        cost += log10(_alphabet_size(character))
        yield PatternMatch("brute force", start, position + 1, cost)


@dataclass
class _Repetition:
    """A maximal repeat and the cheapest position found so far to start a match within it."""

    start: int
    end: int
    period: int
    entry: int = 0
    entry_cost: float = inf


def _match_repeats(value: str, min_costs: list[float]) -> Iterator[PatternMatch | None]:
    """Yield the cheapest repeat match ending at each position, or None.

    The cost is a difference of logarithms, so the same start is optimal for all later ends.
    """
    pending: dict[int, list[_Repetition]] = {}
    for start, end, period in find_maximal_repeats(value):
        pending.setdefault(start + period, []).append(_Repetition(start, end, period))
    active: list[_Repetition] = []
    for position in range(len(value)):
        active = [repeat for repeat in active if position < repeat.end] + pending.pop(
            position, []
        )
        best_match, min_total = None, inf
        for repeat in active:
            if (
                cost := min_costs[position] - log10(position - repeat.start)
            ) < repeat.entry_cost - _EPSILON:
                repeat.entry, repeat.entry_cost = position, cost
            length = position + 1 - repeat.start
            if (
                length >= 2 * repeat.period
                and (total := repeat.entry_cost + log10(length)) < min_total
            ):
                factor = length / (repeat.entry - repeat.start)
                best_match = PatternMatch(
                    "repeat", repeat.entry, position + 1, log10(factor)
                )
                min_total = total
        yield best_match


def _build_walk_matchers(
    value: str, min_costs: list[float]
) -> list[Iterator[PatternMatch | None]]:
    key_positions = (
        _KEY_POSITIONS.get(character.lower().translate(_UNSHIFT_TABLE))
        for character in value
    )
    key_deltas = (
        a and b and (b[0] - a[0], b[1] - a[1]) for a, b in pairwise(key_positions)
    )
    codepoint_deltas = (
        a.isalnum() and b.isalnum() and ord(b) - ord(a) for a, b in pairwise(value)
    )
    return [
        _match_walks("walk", key_deltas, _NEIGHBOUR_OFFSETS, min_costs),
        _match_walks("sequence", codepoint_deltas, {-1, 1}, min_costs),
    ]


def _match_walks(
    kind: str, steps: Iterator, allowed_steps: set, min_costs: list[float]
) -> Iterator[PatternMatch | None]:
    """Yield the cheapest walk ending at each position, or None.

    The cost covers the first key, the length and each choice of direction. Start positions that
    can no longer be the cheapest are pruned.
    """
    turn_cost = log10(2 * len(allowed_steps))
    total_turn_cost = 0.0
    entries: list[tuple[int, float]] = []
    yield from (None, None)
    for end, (prev_step, step) in enumerate(pairwise(steps), start=3):
        if prev_step not in allowed_steps or step not in allowed_steps:
            entries = []
            yield None
            continue
        new_base_cost = min_costs[end - 3] - total_turn_cost
        candidates = [
            *(entry for entry in entries if entry[1] < new_base_cost),
            (end - 3, new_base_cost),
        ]
        total_turn_cost += turn_cost * (step != prev_step)
        # A later start's cost grows faster, so once it exceeds an earlier one's it can be pruned.
        entries, min_total = [], inf
        for start, base_cost in candidates:
            if (total := base_cost + log10(end - start)) < min_total:
                entries, min_total = [*entries, (start, base_cost)], total
        start = entries[-1][0]
        yield PatternMatch(
            kind,
            start,
            end,
            min_total
            - min_costs[start]
            + total_turn_cost
            + turn_cost
            + log10(len(_KEY_POSITIONS)),
        )


def _alphabet_size(character: str) -> int:
    if not character.isascii():
        return 100
    return 10 if character.isdigit() else 26 if character.isalpha() else 33


def _capitalization_cost(word: str) -> float:
    """Return the extra cost of capitalization.

    All caps and an initial capital are cheap; otherwise count the ways to position the capitals.
    """
    n_upper = sum(map(str.isupper, word))
    n_lower = sum(map(str.islower, word))
    if not n_upper:
        return 0.0
    if not n_lower or (n_upper == 1 and word[0].isupper()):
        return log10(2)
    return log10(comb(n_upper + n_lower, n_upper))
