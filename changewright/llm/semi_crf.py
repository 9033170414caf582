"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling segments a text's tokens into entities of at most `LONGEST_ENTITY` tokens and single
non-entity tokens. Its probability is proportional to the exponential of its total score. A
non-entity token scores zero. An entity's score sums the type-specific feature weights of its first
token, each subsequent token, its last token, and the whole span.

Every segment is a candidate entity, but its span features can contribute at most the maximum weight
of each span template. A segment whose score is negative even at this upper bound cannot be in an
optimal labelling, so it is pruned before span features are computed.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from math import exp, log1p
from typing import NamedTuple, Protocol

import numpy as np

# Must be a power of two.
LONGEST_ENTITY = 16
# A template maps each token or span to one feature index below this value.
FEATURES_PER_TEMPLATE = 2**14
WINDOW_TOKENS = 2**14
# Bias terms for the first, subsequent and last tokens of an entity. They are negative so that
# patterns unseen in training default to non-entity.
PRIORS = (-3.0, -3.0, -3.0)
# Weight quantization step. Sums of its multiples are exact, so rounding cannot violate a bound.
WEIGHT_STEP = 2.0**-8

LEARNING_RATE = 0.4
WEIGHT_DECAY = 5e-4
# A segment's probability is at most exp(score). Training ignores segments below this score.
NEGLIGIBLE_SCORE = -7.0
# Training penalty for each negligible segment that the upper bound fails to prune.
LOOSENESS_COST = 0.01


class FeatureTemplates(NamedTuple):
    """One feature array per template, grouped by the token's position in an entity."""

    first: Sequence[np.ndarray]
    further: Sequence[np.ndarray]
    last: Sequence[np.ndarray]


class Observations(Protocol):
    """Tokens of concatenated texts. `room` counts tokens from each one to the end of its text."""

    room: np.ndarray
    token_features: FeatureTemplates

    def span_features(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> list[np.ndarray]: ...


class Lattice(NamedTuple):
    """Candidate segments with a score per entity type."""

    starts: np.ndarray
    ends: np.ndarray
    scores: np.ndarray

    def take(self, indices: np.ndarray) -> Lattice:
        return Lattice(*(column[indices] for column in self))

    @staticmethod
    def joined(lattices: Sequence[Lattice]) -> Lattice:
        return Lattice(*map(np.concatenate, zip(*lattices)))


class LabelledBatch(NamedTuple):
    """Tokens, gold entities with one-hot types, and a mask of the types annotated at each token."""

    tokens: Observations
    entities: Lattice
    known_types: np.ndarray


class SemiCrfModel:
    """A model with `weights` indexed by template, feature and entity type.

    The last `n_span_templates` templates are span-level.
    """

    def __init__(self, weights: np.ndarray, n_span_templates: int):
        self.weights = (np.round(weights / WEIGHT_STEP) * WEIGHT_STEP).astype(
            np.float32
        )
        self.span_weights = self.weights[-n_span_templates:]
        self.greatest = self.span_weights.max(axis=1)

    def entities(self, tokens: Observations) -> list[tuple[int, int, int]]:
        """Return the start, end and type of each entity in the highest-scoring labelling."""
        lattices = []
        for window_start in range(0, max(len(tokens.room), 1), WINDOW_TOKENS):
            scored = self.completed(
                tokens,
                self.promising(tokens, window_start, window_start + WINDOW_TOKENS),
            )
            lattices.append(scored.take(_rows_above_threshold(scored.scores, 0)))
        return decode_best_segments(Lattice.joined(lattices))

    def promising(
        self, tokens: Observations, first: int, last: int, min_score: float = 0.0
    ) -> Lattice:
        """Return the segments starting in `[first, last)` whose upper bound exceeds `min_score`.

        The returned scores do not yet include span features.
        """
        first_scores, further_scores, last_scores = self.token_scores(
            tokens, slice(first, last + LONGEST_ENTITY)
        )
        threshold = min_score - self.greatest.sum(axis=0)
        max_lengths = tokens.room[first:last]
        suffix_bounds = _max_suffix_scores(further_scores, last_scores)
        starts = np.arange(len(max_lengths))
        prefix_scores = first_scores[: len(max_lengths)]
        lattices = []
        active = _rows_above_threshold(
            prefix_scores + suffix_bounds[: len(max_lengths)], threshold
        )
        for length in range(1, LONGEST_ENTITY + 1):
            active = active[max_lengths[starts[active]] >= length]
            starts = starts[active]
            prefix_scores = prefix_scores.take(active, axis=0)
            last_indices = starts + length - 1
            if length > 1:
                prefix_scores += further_scores.take(last_indices, axis=0)
            segments = Lattice(
                first + starts,
                first + last_indices + 1,
                prefix_scores + last_scores.take(last_indices, axis=0),
            )
            lattices.append(
                segments.take(_rows_above_threshold(segments.scores, threshold))
            )
            if not len(
                active := _rows_above_threshold(
                    prefix_scores + suffix_bounds.take(last_indices, axis=0), threshold
                )
            ):
                break
        return Lattice.joined(lattices)

    def completed(self, tokens: Observations, segments: Lattice) -> Lattice:
        features = tokens.span_features(segments.starts, segments.ends)
        return segments._replace(
            scores=segments.scores + _sum_feature_weights(self.span_weights, features)
        )

    def token_scores(self, tokens: Observations, window: slice) -> list[np.ndarray]:
        """Return each token's score as the first, a subsequent and the last token of an entity."""
        weight_tables = iter(self.weights)
        return [
            prior
            + _sum_feature_weights(
                [next(weight_tables) for _ in group],
                [features[window] for features in group],
            )
            for prior, group in zip(PRIORS, tokens.token_features)
        ]


def decode_best_segments(lattice: Lattice) -> list[tuple[int, int, int]]:
    """Return the start, end and type of the non-overlapping segments with the best total score."""
    lattice = lattice.take(np.lexsort((lattice.starts, lattice.ends)))
    starts = lattice.starts.tolist()
    ends = lattice.ends.tolist()
    # best_totals[n] is the highest total score achievable with the first n segments.
    best_totals = [0.0]
    predecessors = [bisect_right(ends, start) for start in starts]
    for predecessor, score in zip(predecessors, lattice.scores.max(axis=1).tolist()):
        best_totals.append(max(best_totals[-1], best_totals[predecessor] + score))
    selected = []
    index = len(starts)
    types = lattice.scores.argmax(axis=1).tolist()
    while index:
        index -= 1
        if best_totals[index + 1] > best_totals[index]:
            selected.append((starts[index], ends[index], types[index]))
            index = predecessors[index]
    return selected[::-1]


def compute_marginals(lattice: Lattice) -> np.ndarray:
    """Return the marginal probability that each segment is an entity of each type."""
    scores = lattice.scores.astype(float)
    segment_scores = np.logaddexp.reduce(scores, axis=1)
    log_alpha, log_partition = _forward_log_sums(
        lattice.starts, lattice.ends, segment_scores
    )
    log_beta, _ = _forward_log_sums(-lattice.ends, -lattice.starts, segment_scores)
    return np.exp(scores + (log_alpha + log_beta - log_partition)[:, None])


def fit(model: SemiCrfModel, batches: Sequence[LabelledBatch], epochs: int) -> None:
    """Train with mini-batch AdaGrad to maximize the likelihood and tighten the pruning bound."""
    weights = model.weights.reshape(-1, model.weights.shape[-1])
    squared_gradient_sums = np.full_like(weights, 1e-2)
    first_span_row = len(weights) - model.span_weights[..., 0].size
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for batch_index in rng.permutation(len(batches)):
            rows, gradient = _compute_gradient(model, batches[batch_index])
            gradient += WEIGHT_DECAY * weights[rows]
            squared_gradient_sums[rows] += np.minimum(gradient**2, 1)
            weights[rows] -= (
                LEARNING_RATE
                * np.clip(gradient, -1, 1)
                / np.sqrt(squared_gradient_sums[rows])
            )
            span_rows = rows[rows >= first_span_row]
            templates = (span_rows - first_span_row) // FEATURES_PER_TEMPLATE
            np.maximum.at(model.greatest, templates, weights[span_rows])


def _compute_gradient(
    model: SemiCrfModel, batch: LabelledBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the weight rows a batch affects and the loss gradient for each."""
    tokens, gold, known_types = batch
    candidates = model.promising(tokens, 0, len(tokens.room), NEGLIGIBLE_SCORE)
    scored = model.completed(tokens, candidates)
    has_loose_bound = (candidates.scores > -model.greatest.sum(axis=0)) & (
        scored.scores < NEGLIGIBLE_SCORE
    )
    scored.scores[~known_types[scored.starts]] = -np.inf
    likely = scored.take(_rows_above_threshold(scored.scores, NEGLIGIBLE_SCORE))
    errors = Lattice.joined(
        [
            likely._replace(scores=compute_marginals(likely)),
            gold._replace(scores=-gold.scores),
        ]
    )
    penalties = candidates._replace(scores=LOOSENESS_COST * has_loose_bound).take(
        _rows_above_threshold(has_loose_bound, 0)
    )
    starts, ends, segment_grads = Lattice.joined([errors, penalties])

    first_grad = _sum_by_group(starts, segment_grads, len(tokens.room))
    last_grad = _sum_by_group(ends - 1, segment_grads, len(tokens.room))
    further_grad = np.cumsum(first_grad - last_grad, axis=0) - first_grad + last_grad
    template_grads = []
    for group, grad in zip(
        tokens.token_features, (first_grad, further_grad, last_grad)
    ):
        nonzero_rows = _rows_above_threshold(np.abs(grad), 1e-9)
        template_grads += [
            (features[nonzero_rows], grad[nonzero_rows]) for features in group
        ]
    template_grads += [
        (features, errors.scores) for features in tokens.span_features(*errors[:2])
    ]
    flat_indices = [
        n * FEATURES_PER_TEMPLATE + features.astype(int)
        for n, (features, _) in enumerate(template_grads)
    ]
    rows, inverse = np.unique(np.concatenate(flat_indices), return_inverse=True)
    return rows, _sum_by_group(
        inverse, np.concatenate([grad for _, grad in template_grads]), len(rows)
    )


def _max_suffix_scores(further: np.ndarray, last_scores: np.ndarray) -> np.ndarray:
    """Return the maximum score an entity can still gain after each token, computed by doubling."""
    best = last_scores.copy()
    window_sums = further[1:]
    stride = 1
    while stride < min(LONGEST_ENTITY, len(best)):
        np.maximum(best[:-stride], window_sums + best[stride:], out=best[:-stride])
        window_sums = window_sums[:-stride] + window_sums[stride:]
        stride = 2 * stride
    return best


def _forward_log_sums(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the forward log-sum before each segment and the log partition function."""
    order = np.argsort(ends, kind="stable")
    predecessors = np.searchsorted(ends[order], starts, "right")
    log_sums = [0.0]
    for predecessor, score in zip(predecessors[order].tolist(), scores[order].tolist()):
        excluded = log_sums[-1]
        included = log_sums[predecessor] + score
        log_sums.append(max(excluded, included) + log1p(exp(-abs(excluded - included))))
    return np.array(log_sums)[predecessors], log_sums[-1]


def _sum_feature_weights(
    tables: Sequence[np.ndarray], features: Sequence[np.ndarray]
) -> np.ndarray:
    total = tables[0].take(features[0], axis=0)
    for table, rows in zip(tables[1:], features[1:], strict=True):
        total += table.take(rows, axis=0)
    return total


def _rows_above_threshold(
    scores: np.ndarray, threshold: np.ndarray | float
) -> np.ndarray:
    rows = np.flatnonzero(scores > threshold) // scores.shape[1]
    is_first_occurrence = np.ones(len(rows), bool)
    is_first_occurrence[1:] = rows[1:] != rows[:-1]
    return rows[is_first_occurrence]


def _sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    sums = [np.bincount(groups, column, n_groups) for column in values.T]
    return np.column_stack(sums).astype(float)
