"""Significance tests that confirm or reject features from their Boruta hit counts (Kursa and Rudnicki, 2010).

An uninformative feature outperforms the best shadow feature in at most half of the rounds, so hit
counts are tested against Binomial(n, 0.5), corrected for multiple testing across rounds and features.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

CONFIRMED = "confirmed"
TENTATIVE = "tentative"
REJECTED = "rejected"


def binomial_cdf(successes: int, trials: int) -> Fraction:
    """Return ``P(X <= successes)`` for ``X ~ Binomial(trials, 0.5)``."""
    return Fraction(sum(math.comb(trials, k) for k in range(successes + 1)), 2**trials)


def benjamini_hochberg(p_values: Mapping[str, Fraction], alpha: Fraction) -> set[str]:
    """Return the names that are significant under Benjamini-Hochberg at false discovery rate ``alpha``."""
    ranked = enumerate(sorted(p_values.values()), start=1)
    cutoff = max(
        (p for rank, p in ranked if p * len(p_values) <= alpha * rank), default=-1
    )
    return {name for name, p in p_values.items() if p <= cutoff}


class ShadowTestState:
    """Tracks each feature's hit count and verdict across the rounds of one shadow test."""

    def __init__(
        self, features: Sequence[str], alpha: Fraction, max_rounds: int, patience: int
    ):
        self.alpha = alpha
        self.max_rounds = max_rounds
        self.patience = patience
        self.hits = dict.fromkeys(features, 0)
        self.verdicts = dict.fromkeys(features, TENTATIVE)
        self.round_no = 0
        self._last_change = 0

    @property
    def in_play(self) -> list[str]:
        """The features not yet rejected, which are included in the next round."""
        return [name for name, verdict in self.verdicts.items() if verdict != REJECTED]

    @property
    def last_round(self) -> int:
        """The round after which the test stops unless a verdict changes first."""
        return min(self.max_rounds, self._last_change + self.patience)

    def record(self, hit_features: set[str]) -> None:
        """Record a round in which ``hit_features`` outperformed the best shadow feature, and update the verdicts."""
        self.round_no += 1
        for name in hit_features:
            self.hits[name] += 1
        p_values_by_verdict = {
            CONFIRMED: {
                name: binomial_cdf(self.round_no - self.hits[name], self.round_no)
                for name in self.in_play
            },
            REJECTED: {
                name: binomial_cdf(self.hits[name], self.round_no)
                for name in self.in_play
            },
        }
        for verdict, p_values in p_values_by_verdict.items():
            for name in benjamini_hochberg(p_values, self.alpha):
                if (
                    self.verdicts[name] == TENTATIVE
                    and p_values[name] * self.round_no <= self.alpha
                ):
                    self.verdicts[name], self._last_change = verdict, self.round_no

    def certain_rounds(self) -> range:
        """Return the upcoming rounds guaranteed to run with the current features; empty once the test is done.

        The range ends at the earliest round in which a feature could be rejected or all could be confirmed,
        so fitting these rounds concurrently gives the same result as fitting them sequentially.
        """
        tentative_hits = [
            self.hits[name]
            for name, verdict in self.verdicts.items()
            if verdict == TENTATIVE
        ]
        if not tentative_hits:
            return range(0)
        first, limit = self.round_no + 1, self.last_round
        tail_count = min(min(tentative_hits), self.round_no - min(tentative_hits))
        last = next(
            (
                n
                for n in range(first, limit)
                if binomial_cdf(tail_count, n) * n <= self.alpha
            ),
            limit,
        )
        return range(first, last + 1)
