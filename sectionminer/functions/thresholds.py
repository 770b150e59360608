"""Convert a minimum support to a minimum count.

As in MLlib, support times basket count is computed as a double and rounded up: 0.07 of 100 baskets requires 8, not 7.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import ceil, greatest, lit


def required_count(n_baskets: int, min_support: float, at_least: int = 0) -> int:
    """Return the minimum number of baskets a pattern must occur in to be frequent."""
    return max(math.ceil(n_baskets * _validate_min_support(min_support)), at_least)


def min_count(n_baskets: Column, min_support: float, at_least: int = 0) -> Column:
    """Compute ``required_count`` as a column expression."""
    return greatest(ceil(n_baskets * _validate_min_support(min_support)), lit(at_least))


def _validate_min_support(min_support: float) -> float:
    if not 0 <= min_support <= 1:
        raise ValueError(f"min_support must lie between 0 and 1, got {min_support}")
    return float(min_support)
