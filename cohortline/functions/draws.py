"""Deterministic pseudorandom values derived by hashing a seed and a row key.

Unlike ``rand()``, they do not depend on row order or partitioning, so reruns and task retries
produce the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_bits(key: Column, seed: int, salt: str) -> Column:
    """Return a uniform 64-bit integer. Distinct ``bigint`` keys never collide."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key)


def random_index(key: Column, size: Column | int, seed: int, salt: str) -> Column:
    """Return a uniform integer from 0 to ``size - 1``."""
    return F.pmod(random_bits(key, seed, salt), F.lit(size))


def random_fraction(key: Column, seed: int, salt: str) -> Column:
    """Return a uniform double in [0, 1)."""
    return F.shiftrightunsigned(random_bits(key, seed, salt), 11) / float(2**53)
