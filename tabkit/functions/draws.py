"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike `rand()`, they are stable across row order, partitioning and task retries. `purpose` salts
the hash so that different uses of the same seed and key stay independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_bits(purpose: str, seed: int, *key: Column | str) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), *key)


def uniform(purpose: str, seed: int, *key: Column | str) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(random_bits(purpose, seed, *key), 11) / 2.0**53


def bernoulli_draw(
    purpose: str, seed: int, probability: float, *key: Column | str
) -> Column:
    """Return true with the given probability."""
    return uniform(purpose, seed, *key) < probability
