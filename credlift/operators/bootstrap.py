"""Poisson bootstrap of sums: all replicates from one pass over the resampling units.

Every statistic that is resampled here follows from sums over units (an account, or a row).
A task draws the Poisson(1) weights of a batch of units for all replicates at once, as a
matrix, and multiplies it with the units' values.  So no unit is copied or shuffled, and a
task passes on one row per replicate (Hanley and MacGibbon, 2006).  A weight follows from a
hash of the seed, the unit and the replicate: draws are reproducible and independent of
partitioning.

The original sample rides along as replicate ``FULL_SAMPLE`` (every weight 1), so the
point estimate comes out of the same pass as its replicates instead of a second read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from credlift.functions.random import poisson_cdf_table

# Replicate id of the original sample, carried with the replicates.
FULL_SAMPLE = -1
# Weights drawn at once.
DRAWN_AT_ONCE = 1 << 20

_STEPS = np.array([int(p * 2**64) for p in poisson_cdf_table() if p < 1], np.uint64)
_STRIDE, _MIX_1, _MIX_2 = (np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def poisson_draws(units: np.ndarray, replicates: int) -> np.ndarray:
    """Poisson(1) weights (replicates x units) from the units' 64-bit hashes."""
    drawn = units.astype(np.uint64) + np.arange(1, replicates + 1, dtype=np.uint64)[:, None] * _STRIDE
    drawn = (drawn ^ (drawn >> np.uint64(30))) * _MIX_1
    drawn = (drawn ^ (drawn >> np.uint64(27))) * _MIX_2
    return np.searchsorted(_STEPS, drawn ^ (drawn >> np.uint64(31)), side="right")


def resampled_sums(units: DataFrame, unit_cols: list[str], sums: dict[str, Column], replicates: int, seed: str,
                   by: str | None = None, distinct_draws: bool = False) -> DataFrame:
    """One row per ``replicate``, ``FULL_SAMPLE`` included, with the weighted sum of each of ``sums``.

    NULL values add nothing.  With ``by``, one row per value of that column and replicate, whether
    or not any of its units were drawn.  ``distinct_draws`` caps each weight at 1, so a unit drawn
    several times counts once, as a resample filtered by membership would.
    """
    group = F.lit(0) if by is None else F.col(by)
    values = [F.coalesce(value.cast("double"), F.lit(0.0)).alias(name) for name, value in sums.items()]
    rows = units.select(group.alias("_group"), F.xxhash64(F.lit(seed), *unit_cols).alias("_unit"), *values)
    names = list(sums)
    at_once = max(1, DRAWN_AT_ONCE // (replicates + 1))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[object, np.ndarray] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                part = batch.slice(start, at_once)
                weights = poisson_draws(part["_unit"].to_numpy(), replicates)
                weights = np.concatenate([np.ones((1, part.num_rows)), np.minimum(weights, 1) if distinct_draws else weights])
                matrix = np.column_stack([part[name].to_numpy() for name in names])
                coded = part["_group"].dictionary_encode("encode")
                codes = coded.indices.to_numpy()
                for code, name in enumerate(coded.dictionary.to_pylist()):
                    mine = codes == code
                    found = weights @ matrix if mine.all() else weights[:, mine] @ matrix[mine]
                    totals[name] = totals[name] + found if name in totals else found
        for name, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(total), group_type), pa.array(range(FULL_SAMPLE, replicates), pa.int32()), *map(pa.array, total.T.copy())],
                ["_group", "replicate", *names])

    group_type = to_arrow_type(rows.schema["_group"].dataType)
    partial = rows.mapInArrow(each, f"_group {rows.schema['_group'].dataType.simpleString()}, replicate int, " + ", ".join(f"{name} double" for name in names))
    keys = ["replicate"] if by is None else ["_group", "replicate"]
    return partial.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in names]).withColumnsRenamed({"_group": by} if by else {})


def estimate_and_interval(per_replicate: DataFrame, estimate: Column, statistic: Column,
                          level: float = 0.95) -> DataFrame:
    """One row from per-replicate rows that include ``FULL_SAMPLE``.

    ``estimate`` is taken from the full-sample row; ``statistic`` of the other rows gives
    the percentile interval (exact, linear interpolation) and ``n_replicates``, its
    NULLs (replicates without a statistic) skipped.
    """
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    full = F.col("replicate") == FULL_SAMPLE
    stat = F.when(~full, statistic)
    return per_replicate.agg(
        F.max(F.when(full, estimate)).alias("estimate"),
        F.percentile(stat, lo).alias("ci_lower"),
        F.percentile(stat, hi).alias("ci_upper"),
        F.count(stat).cast("int").alias("n_replicates"),
    )
