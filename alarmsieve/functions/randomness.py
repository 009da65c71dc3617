"""Deterministic pseudo-random values, computed by hashing a seed, a salt and a row key.

Unlike ``rand()``, they do not depend on partitioning or row order, so task retries and reruns
produce the same values. The salt keeps different uses of the same seed uncorrelated.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64


def shuffle_key(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a pseudo-random 64-bit integer; sorting by it randomises the row order."""
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(shuffle_key(seed, salt, *key_cols), 11) / float(1 << 53)


def random_index(size: Column, seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a pseudo-random integer from 0 to ``size - 1``."""
    return pmod(shuffle_key(seed, salt, *key_cols), size)
