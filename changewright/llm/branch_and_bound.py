"""Per-task branch-and-bound search for the exact top-k matches by inner product.

Vectors use a columnar layout, with one array row per dimension, and scores are accumulated one
block of dimensions at a time. The product of the two residual norms is an upper bound on what the
remaining dimensions can contribute. Candidates whose upper bound is below a query's score threshold
are pruned, and the rest are compacted before the next block is read (de Vries et al., "Efficient
k-NN Search on Vertically Decomposed Data", 2002).

Components are integers of arbitrary size. Scores are accumulated in floating point, and the bounds
include a margin for rounding error. Remaining pairs whose norms are large enough to cause rounding
are rescored exactly with Python integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DIMENSION_BLOCKS = 8
QUERIES_PER_PASS = 128
LONGEST_STRIP = 2048
# Below this fraction of unpruned pairs, scoring them individually beats a dense matrix product.
SPARSE_SHARE = 0.02

# If the product of the norms is below this limit, every partial sum is exact in float64.
_EXACT_BELOW = 2.0**53
_LONG = np.iinfo(np.int64)
# Scores that underflow int64 are clamped to its minimum and have `fits` set to False.
_MATCH = np.dtype([("query", "i8"), ("vec_id", "i8"), ("score", "i8"), ("fits", "?")])


class TopKSearch:
    """Track the top `k` candidates for a block of `queries` across candidate batches.

    `thresholds` holds the `query_id`, `vec_id` and `score` of matches known to rank k-th or worse
    for their query, sorted by query. Only candidates that outrank them are kept.
    """

    def __init__(self, queries: pa.Table, thresholds: pa.Table | None, k: int):
        self._groups = [
            (
                group,
                [
                    TopKMatches(group, first, thresholds, k)
                    for first in group.pass_starts()
                ],
            )
            for group in ColumnarVectors.by_length(
                queries.combine_chunks().to_batches()[0]
            )
        ]

    @np.errstate(over="ignore", invalid="ignore")
    def scan(self, candidates: pa.RecordBatch) -> None:
        for candidate_group in ColumnarVectors.by_length(candidates):
            for query_group, passes in self._groups:
                # Process the highest-energy dimensions first so that the bounds tighten early.
                n_dims = min(len(query_group.values), len(candidate_group.values))
                order = np.argsort(
                    -query_group.energy(n_dims) * candidate_group.energy(n_dims),
                    kind="stable",
                )
                left = Columns(query_group, order)
                right = Columns(candidate_group, order)
                for top_k in passes:
                    top_k.scan(left, right)

    def winners(self) -> pa.RecordBatch:
        """Return the top matches as `query_id`, `vec_id` and `score` (null on int64 underflow)."""
        return pa.concat_batches(
            [top_k.winners() for _, passes in self._groups for top_k in passes]
        )


class ColumnarVectors:
    """Rows of `vec_id` and `vector` in columnar layout, zero-padded to the longest vector."""

    def __init__(self, rows: pa.RecordBatch):
        vectors = rows["vector"]
        lengths = vectors.value_lengths().to_numpy()
        matrix = np.zeros((len(rows), lengths.max()))
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        self.ids = rows["vec_id"].to_numpy()
        self.values = matrix.T
        self.integers = cache(lambda index: list(map(int, vectors[index].as_py())))

    @classmethod
    def by_length(cls, rows: pa.RecordBatch) -> Iterator[ColumnarVectors]:
        """Group vectors into power-of-two length buckets so a long one cannot inflate padding."""
        _, exponents = np.frexp(rows["vector"].value_lengths().to_numpy())
        return (
            cls(rows.filter(exponents == exponent)) for exponent in np.unique(exponents)
        )

    def energy(self, n_dimensions: int) -> np.ndarray:
        return np.square(self.values[:n_dimensions]).sum(axis=1)

    def pass_starts(self) -> range:
        return range(0, len(self.ids), QUERIES_PER_PASS)


class Columns:
    """Selected dimensions of `vectors` split into blocks, with the residual norm before each."""

    def __init__(self, vectors: ColumnarVectors, dimensions: np.ndarray):
        self.vectors = vectors
        parts = np.array_split(dimensions, DIMENSION_BLOCKS)
        self.blocks = [vectors.values[part] for part in parts if len(part)]
        squared_norms = [
            np.square(block).sum(axis=0) for block in reversed(self.blocks)
        ]
        norms = np.sqrt(
            np.cumsum([np.zeros(len(vectors.ids)), *squared_norms], axis=0)[::-1]
        )
        # Add a margin to each norm. The product of two margins exceeds any score or bound's
        # rounding error.
        self.mass = norms + norms[0] * math.sqrt((len(dimensions) + 16) * 2.0**-50)
        self.longest_first = np.argsort(-norms[0], kind="stable")


class TopKMatches:
    """The top-k matches for each query in one pass, and the threshold a new match must beat."""

    def __init__(
        self, queries: ColumnarVectors, first: int, thresholds: pa.Table | None, k: int
    ):
        self._members = np.arange(
            first, min(first + QUERIES_PER_PASS, len(queries.ids))
        )
        self._ids, self._k = queries.ids[self._members], k
        self._matches = np.empty(0, _MATCH)
        self._floors = np.zeros(len(self._ids), _MATCH)
        self._strip_width = min(4 * k, LONGEST_STRIP)
        if thresholds is not None:
            known_ids = thresholds["query_id"].to_numpy()
            positions = np.searchsorted(known_ids, self._ids)
            (with_threshold,) = np.nonzero(
                np.searchsorted(known_ids, self._ids, "right") > positions
            )
            self._floors["fits"][with_threshold] = True
            for name in ("vec_id", "score"):
                self._floors[name][with_threshold] = thresholds[name].to_numpy()[
                    positions[with_threshold]
                ]

    def scan(self, left: Columns, right: Columns) -> None:
        """Scan the candidates in blocks of increasing size, updating the thresholds after each."""
        offset = 0
        while len(block := right.longest_first[offset : offset + self._strip_width]):
            thresholds = np.where(self._floors["fits"], self._floors["score"], -np.inf)
            positions, candidates, scores = prune_candidate_pairs(
                left, self._members, right, block, thresholds
            )
            not_self = self._ids[positions] != right.vectors.ids[candidates]
            self._admit(
                self._exact(
                    left,
                    positions[not_self],
                    right,
                    candidates[not_self],
                    scores[not_self],
                )
            )
            offset += len(block)
            self._strip_width = min(2 * self._strip_width, LONGEST_STRIP)

    def winners(self) -> pa.RecordBatch:
        matches = self._matches
        return pa.record_batch(
            {
                "query_id": self._ids[matches["query"]],
                "vec_id": matches["vec_id"].copy(),
                "score": pc.if_else(
                    matches["fits"].copy(), matches["score"].copy(), None
                ),
            }
        )

    def _exact(
        self,
        left: Columns,
        positions: np.ndarray,
        right: Columns,
        candidates: np.ndarray,
        approx_scores: np.ndarray,
    ) -> np.ndarray:
        queries = self._members[positions]
        matches = np.ones(len(positions), _MATCH)
        is_exact = left.mass[0, queries] * right.mass[0, candidates] < _EXACT_BELOW
        matches["query"], matches["vec_id"] = positions, right.vectors.ids[candidates]
        matches["score"] = np.where(is_exact, approx_scores, 0)
        for pair in np.flatnonzero(~is_exact):
            operands = left.vectors.integers(queries[pair]), right.vectors.integers(
                candidates[pair]
            )
            if (score := sum(map(mul, *operands))) > _LONG.max:
                raise OverflowError(
                    f"a score of query {self._ids[positions[pair]]} fits no long"
                )
            matches["score"][pair] = max(score, _LONG.min)
            matches["fits"][pair] = score >= _LONG.min
        return matches

    def _admit(self, new_matches: np.ndarray) -> None:
        thresholds = self._floors[new_matches["query"]]
        wins_tie = (new_matches["score"] == thresholds["score"]) & (
            new_matches["vec_id"] < thresholds["vec_id"]
        )
        accepted = new_matches[
            ~thresholds["fits"]
            | (new_matches["score"] > thresholds["score"])
            | wins_tie
        ]
        if len(accepted):
            merged = np.append(self._matches, accepted)
            merged = merged[
                np.lexsort(
                    (
                        merged["vec_id"],
                        ~merged["fits"],
                        ~merged["score"],
                        merged["query"],
                    )
                )
            ]
            ranks = np.arange(len(merged)) - np.searchsorted(
                merged["query"], merged["query"]
            )
            self._matches, kth_best = (
                merged[ranks < self._k],
                merged[ranks == self._k - 1],
            )
            self._floors[kth_best["query"]] = kth_best


def prune_candidate_pairs(
    left: Columns,
    members: np.ndarray,
    right: Columns,
    candidate_block: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs that may meet their query's threshold.

    The result is three arrays: position in `members`, candidate index and floating-point score.
    """
    scores = np.zeros((len(members), len(candidate_block)))
    n_blocks = len(left.blocks)
    for n_processed in range(n_blocks + 1):
        residual_bound = np.outer(
            left.mass[n_processed, members], right.mass[n_processed, candidate_block]
        )
        is_active = _may_reach(scores, residual_bound, thresholds[:, None])
        if (
            n_processed == n_blocks
            or np.count_nonzero(is_active) < SPARSE_SHARE * is_active.size
        ):
            break
        if not (keep_mask := is_active.any(axis=0)).all():
            candidate_block = candidate_block[keep_mask]
            scores = scores[:, keep_mask]
        scores += (
            left.blocks[n_processed][:, members].T
            @ right.blocks[n_processed][:, candidate_block]
        )

    positions, columns = np.nonzero(is_active)
    candidates = candidate_block[columns]
    scores = scores[positions, columns]
    for step in range(n_processed, n_blocks):
        queries = members[positions]
        scores += (
            left.blocks[step][:, queries] * right.blocks[step][:, candidates]
        ).sum(axis=0)
        residual_bound = left.mass[step + 1, queries] * right.mass[step + 1, candidates]
        is_active = _may_reach(scores, residual_bound, thresholds[positions])
        positions = positions[is_active]
        candidates = candidates[is_active]
        scores = scores[is_active]
    return positions, candidates, scores


def _may_reach(
    scores: np.ndarray, residual_bound: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Check upper bounds against thresholds, keeping ties and bounds that overflowed to NaN."""
    return ~(scores + residual_bound < thresholds)
