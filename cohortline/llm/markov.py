"""A hidden Markov model over integer symbols: scaled forward recursion, expected counts and re-estimation.

Sequences are passed as a flat symbol array with offsets. They are processed as a batch, longest first, so
each time step is one small matrix product over all active sequences.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from cohortline.llm.ragged import sizes_to_offsets, sum_segments

# Smoothing pseudocount per symbol, distributed across the states in proportion to their occupancy.
EMISSION_PRIOR = 1.0
TRANSITION_PRIOR = 0.1
INITIAL_SELF_TRANSITION_PROB = 0.9


def _order_by_time_step(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return symbol indices ordered by time step, then by descending sequence length, and each step's offset."""
    lengths = np.diff(offsets)
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = sizes_to_offsets(n_active)
    time_steps = np.repeat(np.arange(len(n_active)), n_active)
    starts = offsets[np.argsort(-lengths, kind="stable")]
    return (
        starts[np.arange(len(time_steps)) - step_offsets[time_steps]] + time_steps,
        step_offsets,
    )


def _normalise(counts: np.ndarray, axis: int = -1) -> np.ndarray:
    return counts / counts.sum(axis=axis, keepdims=True)


@dataclass(frozen=True)
class MarkovModel:
    """An HMM: ``start[i]``, ``transition[i, j]`` from state i to j, and ``emission[s, i]`` of symbol s in state i."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def seeded(
        cls,
        frequencies: np.ndarray,
        examples: Sequence[np.ndarray],
        n_states: int,
        seed: int,
    ) -> MarkovModel:
        """Initialise a model that favours self-transitions, biasing each state's emissions towards one example."""
        rng = np.random.default_rng(seed)
        emission = _normalise(
            frequencies[:, None] * rng.uniform(0.5, 1.5, (len(frequencies), n_states)),
            axis=0,
        )
        for state, example in enumerate(examples):
            emission[:, state] += np.bincount(
                example, minlength=len(frequencies)
            ) / len(example)
        noise = _normalise(rng.uniform(0.5, 1.5, (n_states, n_states)))
        transition = (
            INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - INITIAL_SELF_TRANSITION_PROB) * noise
        )
        return cls(
            np.full(n_states, 1 / n_states), transition, _normalise(emission, axis=0)
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> MarkovModel:
        """Re-estimate the model from the summed :meth:`expected_counts` (the Baum-Welch M-step)."""
        transitions = counts[: counts.shape[1] + 1] + TRANSITION_PRIOR
        emission_counts = counts[counts.shape[1] + 1 :]
        emission = _normalise(
            emission_counts + EMISSION_PRIOR * _normalise(transitions.sum(axis=0)),
            axis=0,
        )
        return cls(_normalise(transitions[0]), _normalise(transitions[1:]), emission)

    def _forward(
        self, symbols: np.ndarray, step_offsets: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each step's slice, filtered state probabilities and scales (conditional symbol probabilities)."""
        predicted = self.start[None, :]
        ones = np.ones_like(self.start)
        for start, end in pairwise(map(int, step_offsets)):
            alpha = self.emission.take(symbols[start:end], axis=0)
            alpha *= predicted[: end - start]
            scales = alpha @ ones
            alpha /= scales[:, None]
            yield slice(start, end), alpha, scales
            predicted = alpha @ self.transition

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each sequence, marginalised over all state paths."""
        order, step_offsets = _order_by_time_step(offsets)
        probabilities = np.empty(len(symbols))
        for step, _, scales in self._forward(symbols[order], step_offsets):
            probabilities[order[step]] = scales
        return sum_segments(np.log10(probabilities), offsets)

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute expected counts with the forward-backward algorithm (the Baum-Welch E-step).

        The result has one column per state. It stacks a row of start counts, a row of transition counts
        for each source state, and a row of emission counts for each symbol.
        """
        model = MarkovModel(
            *[
                param.astype(np.float32)
                for param in (self.start, self.transition, self.emission)
            ]
        )
        order, step_offsets = _order_by_time_step(offsets)
        symbols, n_states = symbols[order].astype(np.intp), len(self.start)
        forward_steps = list(model._forward(symbols, step_offsets))
        transition_sums = np.zeros((n_states, n_states))
        posteriors = np.empty((n_states, len(symbols)), np.float32)
        weighted_beta = np.empty((0, n_states), np.float32)
        while forward_steps:
            step, alpha, scales = forward_steps.pop()
            continuing = slice(len(weighted_beta))
            transition_sums += alpha[continuing].T @ weighted_beta
            beta = weighted_beta @ model.transition.T
            alpha[continuing] *= beta
            posteriors[:, step] = alpha.T
            weighted_beta = model.emission.take(symbols[step], axis=0)
            weighted_beta /= scales[:, None]
            weighted_beta[continuing] *= beta
        emission_counts = np.column_stack(
            [
                np.bincount(symbols, weights, len(self.emission))
                for weights in posteriors
            ]
        )
        start_counts = posteriors[:, : np.count_nonzero(np.diff(offsets))].sum(axis=1)
        return np.vstack(
            [start_counts, transition_sums * self.transition, emission_counts]
        )
