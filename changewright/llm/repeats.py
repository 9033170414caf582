"""Find all maximal tandem repeats in a text, for any period."""

from __future__ import annotations

from collections.abc import Iterator


def find_maximal_repeats(text: str) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, shortest period) for each maximal repeat spanning at least two periods.

    A repeat with period p covers two consecutive multiples of p, so only those positions are
    compared, for O(n log n) pairs in total. Each matching pair is extended in both directions.
    """
    text_length, reversed_text = len(text), text[::-1]
    # End offsets of known repeats, keyed by the (period multiple, position) that would rediscover them.
    known_ends: dict[tuple[int, int], int] = {}
    for period in range(1, text_length // 2 + 1):
        skip_until = 0
        for pos in range(0, text_length - period, period):
            if pos < skip_until or text[pos] != text[pos + period]:
                continue
            if (end := known_ends.pop((period, pos), None)) is None:
                start = pos - _common_prefix_length(
                    reversed_text, text_length - pos - period, text_length - pos
                )
                end = pos + period + _common_prefix_length(text, pos, pos + period)
                if end - start >= 2 * period:
                    yield start, end, period
                    for multiple in range(2 * period, (end - start) // 2 + 1, period):
                        known_ends[multiple, start + -start % multiple] = end
            skip_until = end - period


def _common_prefix_length(text: str, left: int, right: int) -> int:
    """Return the common prefix length of the suffixes at two offsets, using galloping search."""
    length, stride = 0, 1
    while stride:
        if text.startswith(
            text[left + length : left + length + stride], right + length
        ):
            length, stride = length + stride, 2 * stride
        else:
            stride //= 2
    return length
