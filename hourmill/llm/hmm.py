"""Batched forward-backward algorithm for hidden Markov models (Rabiner 1989).

Sequences are sorted by length and packed in time-major order, so each step of a recursion is a
single matrix product over all active sequences.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from hourmill.llm.arrays import lengths_to_offsets, concat_ranges

_SELF_TRANSITION_WEIGHT = 0.95
# Weight of the corpus-wide background distribution in each state's emission probabilities.
_SMOOTHING_WEIGHT = 0.01


class Hmm(NamedTuple):
    """HMM probabilities or expected counts.

    Indexed as ``start[state]``, ``transition[state, next_state]`` and ``emission[state, symbol]``.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def initialize_model(symbol_counts: np.ndarray, n_states: int, seed: int) -> Hmm:
    """Initialize an HMM with strong self-transitions and randomly perturbed symbol frequencies."""
    noise = np.random.default_rng(seed).exponential(size=(n_states, len(symbol_counts)))
    transition = (
        _SELF_TRANSITION_WEIGHT * np.eye(n_states)
        + (1 - _SELF_TRANSITION_WEIGHT) / n_states
    )
    emission = _normalize((symbol_counts + 1) * (noise + _SMOOTHING_WEIGHT))
    return Hmm(_normalize(np.ones(n_states)), transition, emission)


def reestimate(counts: Hmm) -> Hmm:
    """Re-estimate the model from expected counts, smoothed so no sequence has zero probability."""
    background = _normalize(counts.emission.sum(axis=0) + 1)
    emission = (1 - _SMOOTHING_WEIGHT) * _normalize(
        counts.emission + background
    ) + _SMOOTHING_WEIGHT * background
    return Hmm(
        _normalize(counts.start + 1), _normalize(counts.transition + 1), emission
    )


def _pack_sequences(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list]:
    """Return the longest-first sequence order, the time-major symbols and a slice per time step."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    times = np.arange(lengths.max(initial=0))
    n_active = np.searchsorted(-lengths[order], -times)
    indices = offsets[order][concat_ranges(np.zeros_like(times), n_active)] + np.repeat(
        times, n_active
    )
    steps = [
        slice(*bounds) for bounds in pairwise(lengths_to_offsets(n_active).tolist())
    ]
    return order, symbols[indices].astype(np.intp), steps


def _forward(
    model: Hmm, symbols: np.ndarray, steps: list
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the scaled forward probabilities and scaling factors for each time step.

    A scaling factor is the probability of the current symbol given the preceding ones.
    """
    predicted = model.start[:, None]
    for step in steps:
        alpha = model.emission.take(symbols[step], axis=1)
        alpha *= predicted[:, : alpha.shape[1]]
        scale = alpha.sum(axis=0)
        alpha /= scale
        yield alpha, scale
        predicted = model.transition.T @ alpha


def log10_likelihoods(
    model: Hmm, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
    order, symbols, steps = _pack_sequences(symbols, offsets)
    totals = np.zeros(len(order))
    for _, scale in _forward(model, symbols, steps):
        totals[: len(scale)] += np.log10(scale)
    return totals[np.argsort(order)]


def expected_counts(model: Hmm, symbols: np.ndarray, offsets: np.ndarray) -> Hmm:
    """Compute expected start, transition and emission counts for non-empty sequences."""
    _, symbols, steps = _pack_sequences(symbols, offsets)
    forward = list(_forward(model, symbols, steps))
    occupancy = np.empty((len(model.start), len(symbols)), model.emission.dtype)
    transition_sums = np.zeros(model.transition.shape)
    weighted_beta = occupancy[:, :0]
    for step in reversed(steps):
        alpha, scale = forward.pop()
        beta = np.ones_like(alpha)
        beta[:, : weighted_beta.shape[1]] = model.transition @ weighted_beta
        transition_sums += alpha[:, : weighted_beta.shape[1]] @ weighted_beta.T
        np.multiply(alpha, beta, out=occupancy[:, step])
        weighted_beta = model.emission.take(symbols[step], axis=1) * beta / scale
    emission = [
        np.bincount(symbols, weights, model.emission.shape[1]) for weights in occupancy
    ]
    start = occupancy[:, steps[0]].sum(axis=1, dtype=float)
    return Hmm(start, transition_sums * model.transition, np.stack(emission))
