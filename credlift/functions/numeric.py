"""Numeric column helpers that respect Spark's ANSI semantics and NULLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column) -> Column:
    """NaN poisons averages and sorts above every number, so it becomes NULL on entry."""
    return F.when(~F.isnan(col), col)


def sigmoid(x: Column) -> Column:
    """The logistic function 1 / (1 + exp(-x))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def clip(col: Column, lower: float | None = None, upper: float | None = None) -> Column:
    """Clip to [lower, upper]; NULL stays NULL (``greatest`` alone would return the bound)."""
    out = col
    if lower is not None:
        out = F.greatest(out, F.lit(float(lower)))
    if upper is not None:
        out = F.least(out, F.lit(float(upper)))
    return F.when(col.isNotNull(), out)
