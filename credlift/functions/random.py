"""Keyed, partition-independent random draws.

``rand()`` depends on partitioning and task order, so a rerun or a retry after a lost
executor can change a sample.  These draws hash the salt and the row's key instead: the
same key always gets the same number, wherever it is processed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def keyed_uniform(salt: str, *keys: Column | str) -> Column:
    """A uniform draw in (0, 1) from ``xxhash64(salt, keys...)``; the top 53 bits are used."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(salt), *cols)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def poisson_cdf_table(mean: float = 1.0, tail: float = 1e-12) -> list[float]:
    """Cumulative Poisson probabilities P(K <= k) up to the point where the tail is below ``tail``."""
    out, p, k, total = [], math.exp(-mean), 0, 0.0
    while True:
        total += p
        out.append(total)
        if 1.0 - total < tail or k > 60:
            return out
        k += 1
        p *= mean / k
