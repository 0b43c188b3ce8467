"""Deterministic pseudo-random values derived by hashing a row's key.

Unlike ``rand()``, these do not depend on partitioning or row order, so a task that is retried
after an executor failure produces the same values.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 52


def seeded_hash(key_columns: Sequence[str | Column], salt: str, seed: int) -> Column:
    """Return a 64-bit hash of the key columns. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_columns)


def seeded_uniform(key_columns: Sequence[str | Column], salt: str, seed: int) -> Column:
    """Return a uniformly distributed value per key in the open interval (0, 1)."""
    bits = F.shiftrightunsigned(
        seeded_hash(key_columns, salt, seed), 64 - _FRACTION_BITS
    )
    return (bits + 0.5) / float(2**_FRACTION_BITS)
