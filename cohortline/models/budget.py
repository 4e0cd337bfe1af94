"""A global limit on concurrent model fits, regardless of how deeply the jobs that start them are nested."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Condition

MAX_CONCURRENT_FITS = 8
MAX_CONCURRENT_ROWS = 1_000_000

# Above this size, trees are trained on binned rows. BINNED_ROWS_PER_ROW of them use about the memory of one MLlib row.
MAX_UNBINNED_ROWS = 100_000
BINNED_ROWS_PER_ROW = 16


def is_large(n_rows: int) -> bool:
    return n_rows > MAX_UNBINNED_ROWS


def get_budget_rows(n_rows: int) -> int:
    """Return the row budget needed to fit trees on ``n_rows`` rows."""
    return n_rows // BINNED_ROWS_PER_ROW if is_large(n_rows) else n_rows


def get_fit_parallelism(n_rows: int) -> int:
    """Return how many independent models to fit concurrently on ``n_rows`` rows each.

    Small fits spend most of their time idle between stages. A single large fit saturates the cluster,
    so each additional one would only cache another copy of the data.
    """
    return max(1, min(MAX_CONCURRENT_FITS, MAX_CONCURRENT_ROWS // max(n_rows, 1)))


class FitBudget:
    """FIFO admission control that limits the number of concurrent fits and their total row count."""

    def __init__(self) -> None:
        self._changed = Condition()
        self._waiting: deque[object] = deque()
        self._n_fits = self._n_rows = 0

    def _has_room(self, n_fits: int, n_rows: int) -> bool:
        within_limits = (
            self._n_fits + n_fits <= MAX_CONCURRENT_FITS
            and self._n_rows + n_rows <= MAX_CONCURRENT_ROWS
        )
        return within_limits or not self._n_fits

    @contextmanager
    def admit(self, n_rows: int, n_fits: int = 1) -> Iterator[int]:
        """Wait for capacity, then yield the allowed parallelism for ``n_fits`` fits of ``n_rows`` each. Do not nest."""
        n_fits, ticket = min(n_fits, get_fit_parallelism(n_rows)), object()
        with self._changed:
            self._waiting.append(ticket)
            try:
                self._changed.wait_for(
                    lambda: self._waiting[0] is ticket
                    and self._has_room(n_fits, n_fits * n_rows)
                )
            finally:
                self._waiting.remove(ticket)
                self._changed.notify_all()
            self._n_fits, self._n_rows = (
                self._n_fits + n_fits,
                self._n_rows + n_fits * n_rows,
            )
        try:
            yield n_fits
        finally:
            with self._changed:
                self._n_fits, self._n_rows = (
                    self._n_fits - n_fits,
                    self._n_rows - n_fits * n_rows,
                )
                self._changed.notify_all()


BUDGET = FitBudget()
