"""Deterministic sampling from hashed row keys, reproducible across repartitioning and task retries."""

import math
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Poisson(1) CDF, truncated where it approaches 1 at the limit of double precision.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(17)))


def uniform(*key_cols: Column | str, seed: int) -> Column:
    """Return a uniform value in [0, 1) determined only by ``key_cols`` and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 11) * 2.0**-53


def bootstrap_count(uniform_col: str) -> Column:
    """Convert a column of uniform values to each row's Poisson(1) count in a bootstrap sample."""
    when_clauses = " ".join(
        f"WHEN {uniform_col} < {cdf!r}D THEN {count}"
        for count, cdf in enumerate(_POISSON_CDF)
    )
    return F.expr(f"CASE {when_clauses} ELSE {len(_POISSON_CDF)} END")


def is_out_of_bag(uniform_col: Column) -> Column:
    """Return whether ``bootstrap_count`` is 0 for this uniform value."""
    return uniform_col < _POISSON_CDF[0]


def bootstrap_count_table(num_bits: int) -> np.ndarray:
    """Build a ``bootstrap_count`` lookup table indexed by a random integer of ``num_bits`` bits."""
    return np.searchsorted(
        _POISSON_CDF, (np.arange(1 << num_bits) + 0.5) / (1 << num_bits)
    ).astype(np.uint8)
