"""A linear-chain conditional random field (Lafferty et al., 2001) with 0 as the background label.

Label 0 is also the start and end state of every sequence. ``emissions`` has one row per token and
one score per label, and ``transitions[a, b]`` scores the transition from label ``a`` to ``b``.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np

from factorloom.llm.arrays import offsets

EmissionFn = Callable[[np.ndarray], np.ndarray]
# Number of previous steps that L-BFGS uses to estimate the curvature.
_LBFGS_HISTORY_SIZE = 12
# Larger than the rounding error in a cumulative sum of scores.
_ROUNDING_TOLERANCE = 1e-3


def fit_crf(
    emission_fn: EmissionFn,
    transpose_fn: EmissionFn,
    shape: tuple[int, ...],
    labels: np.ndarray,
    lengths: np.ndarray,
    *,
    penalty: float = 0.1,
    steps: int = 100,
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the L2-regularised conditional likelihood of labelled sequences with L-BFGS.

    Args:
        emission_fn: the linear map from weights of the given ``shape`` to emissions.
        transpose_fn: the transpose of ``emission_fn``.
        lengths: the length of each sequence; must be positive.

    Returns:
        The weights and the transition matrix.
    """
    num_labels, bounds = shape[-1], offsets(lengths)
    observed_labels = np.eye(num_labels)[labels]
    padded = np.insert(labels, bounds, 0)
    observed_pairs = np.bincount(
        padded[:-1] * num_labels + padded[1:], minlength=num_labels**2
    )
    num_weights = math.prod(shape)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:num_weights].reshape(shape), params[num_weights:].reshape(
            num_labels, num_labels
        )

    def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = unpack_params(params)
        expected_labels, expected_pairs, log_partition = compute_marginals(
            emission_fn(weights), transitions, lengths
        )
        expected = np.append(transpose_fn(expected_labels), expected_pairs)
        loss = log_partition - params @ observed + penalty / 2 * params @ params
        return loss, expected - observed + penalty * params

    observed = np.append(transpose_fn(observed_labels), observed_pairs)
    return unpack_params(_minimise_lbfgs(compute_loss, np.zeros(len(observed)), steps))


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a strictly convex loss, given with its gradient, using L-BFGS (Nocedal, 1980)."""
    loss, gradient = loss_fn(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    scale = 1 / max(1.0, np.linalg.norm(gradient))
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        direction = scale * direction
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        while (trial := loss_fn(params + direction))[
            0
        ] >= loss + 1e-4 * gradient @ direction:
            direction /= 2
            if np.abs(direction).max() < 1e-6:
                return params
        grad_diff = trial[1] - gradient
        history.append((direction, grad_diff))
        params, (loss, gradient) = params + direction, trial
        scale = direction @ grad_diff / (grad_diff @ grad_diff)
    return params


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run the forward-backward algorithm on all sequences at once. Return the per-token label
    probabilities, the expected transition counts and the log partition function."""
    bounds = offsets(lengths)
    max_scores = emissions.max(axis=1, keepdims=True)
    first, last = bounds[:-1], bounds[1:] - 1
    exp_emit = np.exp(emissions - max_scores)
    exp_trans = np.exp(transitions)
    forward, backward, scales = map(np.empty_like, (exp_emit, exp_emit, max_scores))
    steps = list(_iter_time_steps(first, lengths))
    for step, tokens in enumerate(steps):
        unscaled = (
            forward[tokens - 1] @ exp_trans if step else exp_trans[0]
        ) * exp_emit[tokens]
        scales[tokens] = unscaled.sum(axis=1, keepdims=True)
        forward[tokens] = unscaled / scales[tokens]
    end_scales = forward[last] @ exp_trans[:, :1]
    backward[last] = exp_trans[:, 0] / end_scales
    pair_counts = np.zeros_like(exp_trans)
    for tokens in reversed(steps[1:]):
        weighted_backward = exp_emit[tokens] * backward[tokens] / scales[tokens]
        pair_counts += exp_trans * (forward[tokens - 1].T @ weighted_backward)
        backward[tokens - 1] = weighted_backward @ exp_trans.T
    marginals = forward * backward
    pair_counts[0] += marginals[first].sum(axis=0)
    pair_counts[:, 0] += marginals[last].sum(axis=0)
    return (
        marginals,
        pair_counts,
        max_scores.sum() + np.log(scales).sum() + np.log(end_scales).sum(),
    )


def decode_labels(
    emissions: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Return the most likely labels for concatenated sequences using the Viterbi algorithm.

    Most tokens provably get label 0. Sequences are split at those tokens, so even a very long
    sequence becomes a batch of short ones.

    Args:
        is_first: boolean mask of the tokens that start a sequence.
    """
    candidates = np.flatnonzero(_find_candidate_tokens(emissions, transitions))
    run_starts = np.flatnonzero(
        (np.diff(candidates, prepend=-2) > 1) | is_first[candidates]
    )
    labels = np.zeros(len(emissions), np.intp)
    lengths = np.diff(run_starts, append=len(candidates))
    labels[candidates] = _viterbi(
        emissions[candidates], transitions, run_starts, lengths
    )
    return labels


def _find_candidate_tokens(
    emissions: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return a mask of tokens in runs where nonzero labels could score at least as high as label 0.

    A run's gain is bounded by a constant for its two boundaries plus a term per token, so the best
    run through each token can be found from the prefix sums of those terms.
    """
    if len(transitions) == 1:
        return np.zeros(len(emissions), bool)
    relative_trans = transitions - transitions[0, 0]
    max_incoming = relative_trans[1:, 1:].max(axis=0)
    boundary_gain = (relative_trans[0, 1:] - max_incoming).max() + relative_trans[
        1:, 0
    ].max()
    token_gains = (
        reduce(np.maximum, map(np.add, emissions.T[1:], max_incoming)) - emissions[:, 0]
    )
    sums = np.append(0, np.cumsum(token_gains))
    suffix_max = np.maximum.accumulate(sums[:0:-1])
    prefix_min = np.minimum.accumulate(sums)
    return suffix_max[::-1] - prefix_min[:-1] + boundary_gain > -_ROUNDING_TOLERANCE


def _viterbi(
    emissions: np.ndarray,
    transitions: np.ndarray,
    first: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    scores = emissions.astype(np.float64)
    scores[first] += transitions[0]
    later_steps = list(_iter_time_steps(first, lengths))[1:]
    for tokens in later_steps:
        scores[tokens] += (scores[tokens - 1, :, None] + transitions).max(axis=1)
    labels = np.zeros(len(scores), np.intp)
    last = first + lengths - 1
    labels[last] = (scores[last] + transitions[:, 0]).argmax(axis=1)
    for tokens in reversed(later_steps):
        labels[tokens - 1] = (
            scores[tokens - 1] + transitions.T[labels[tokens]]
        ).argmax(axis=1)
    return labels


def _iter_time_steps(first: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the token indices at each time step, skipping sequences that have already ended."""
    by_length = np.argsort(lengths)
    first = first[by_length]
    lengths = lengths[by_length]
    for step in range(lengths.max(initial=0)):
        yield first[np.searchsorted(lengths, step, "right") :] + step
