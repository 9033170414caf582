"""Succinct ordered tree encoded as balanced parentheses, using two bits per node.

A node is identified by the position of its opening parenthesis. The excess after a position is the
number of parentheses still open there. A range min-max tree stores the minimum and maximum excess
of each 64-bit block and of progressively larger block ranges, so a search skips every range that
cannot contain the target excess (Navarro and Sadakane, "Fully Functional Static and Dynamic
Succinct Trees", 2014). All operations are vectorized over an array of positions.
"""

from __future__ import annotations

import numpy as np

BLOCK_BITS = 64


class BalancedParentheses:
    """`bits` is true for an opening parenthesis and false for a closing one."""

    def __init__(self, bits: np.ndarray):
        blocks = np.zeros((len(bits) // BLOCK_BITS + 1, BLOCK_BITS), bool)
        padded = blocks.ravel()
        padded[: len(bits)] = bits
        self._opens = _RankBitVector(padded)
        self._leaves = _RankBitVector(padded & ~np.roll(padded, -1))

        excess = np.cumsum(np.where(padded, 1, -1)).reshape(blocks.shape)
        # Heap layout: the children of entry n are 2n and 2n + 1, and the blocks are the leaves.
        self._first_block = 1 << (len(blocks) - 1).bit_length()
        self._least = _build_segment_tree(
            excess.min(axis=1), self._first_block, np.minimum
        )
        self._greatest = _build_segment_tree(
            excess.max(axis=1), self._first_block, np.maximum
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the nodes that open before each position; for a node, its preorder index."""
        return self._opens.rank(positions)

    def leaf_rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the leaves, or `()` pairs, that start before each position."""
        return self._leaves.rank(positions)

    def depth(self, positions: np.ndarray) -> np.ndarray:
        """Return the excess before each position; for a node, its number of ancestors."""
        return 2 * self.rank(positions) - positions

    def find_close(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's closing position: the next position whose excess equals its depth."""
        target_excess = self.depth(nodes)
        close_positions = self._scan(nodes + 1, target_excess)
        unresolved = np.flatnonzero(close_positions < 0)
        blocks = self._next_block(
            (nodes[unresolved] + 1) // BLOCK_BITS, target_excess[unresolved]
        )
        close_positions[unresolved] = self._scan(
            blocks * BLOCK_BITS, target_excess[unresolved]
        )
        return close_positions

    def _scan(self, positions: np.ndarray, target_excess: np.ndarray) -> np.ndarray:
        """Find the first `target_excess` from each position to the end of its block, or -1."""
        result = np.full(len(positions), -1)
        active = np.arange(len(positions))
        delta = self.depth(positions) - target_excess
        while len(active):
            delta = delta + 2 * self._opens.at(positions) - 1
            result[active[delta == 0]] = positions[delta == 0]
            still_active = (delta != 0) & ((positions + 1) % BLOCK_BITS != 0)
            active = active[still_active]
            delta = delta[still_active]
            positions = positions[still_active] + 1
        return result

    def _next_block(self, blocks: np.ndarray, target_excess: np.ndarray) -> np.ndarray:
        """Return the first block after each of `blocks` that contains `target_excess`."""

        def excludes_target(entries: np.ndarray) -> np.ndarray:
            return (target_excess < self._least[entries]) | (
                target_excess > self._greatest[entries]
            )

        entries, is_ascending = blocks + self._first_block, np.ones(len(blocks), bool)
        while is_ascending.any():
            # Stripping the next entry's trailing zero bits gives the largest range starting there.
            next_entries = entries[is_ascending] + 1
            entries[is_ascending] = next_entries // (next_entries & -next_entries)
            is_ascending = excludes_target(entries)
        while (is_internal := entries < self._first_block).any():
            entries[is_internal] *= 2
            entries += excludes_target(entries)
        return entries - self._first_block


class _RankBitVector:
    """Bit vector of whole blocks that stores the count of ones before each block for `rank`."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(bits, bitorder="little").view("<i8")
        counts = np.bitwise_count(self._words.view("<u8")).astype(np.int64)
        self._before = np.cumsum(counts) - counts

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions // BLOCK_BITS] >> positions % BLOCK_BITS & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        blocks, offsets = np.divmod(positions, BLOCK_BITS)
        low_bits = self._words[blocks] & ~(-1 << offsets)
        return self._before[blocks] + np.bitwise_count(low_bits.view(np.uint64))


def _build_segment_tree(
    values: np.ndarray, width: int, combine: np.ufunc
) -> np.ndarray:
    levels = [np.pad(values, (0, width - len(values)), "edge")]
    while len(levels[-1]) > 1:
        levels.append(combine(levels[-1][::2], levels[-1][1::2]))
    return np.concatenate([[0], *reversed(levels)])
