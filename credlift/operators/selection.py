"""Exact per-group selection of the k rows with the smallest keyed draw.

A window ``row_number() over (partition by g order by u)`` sends a whole group to one
task, which fails when one group holds a third of the data.  Instead the draws are
histogrammed per group (a partial aggregate), the bin holding the k-th draw is found
from running counts over that small histogram, and rows are ranked only within their
(group, bin), about ``n / bins`` rows per window partition.  The result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credlift.sources.dims import checked_broadcast

_MIN_BINS = 1024
_MAX_BINS = 1 << 22
_ROWS_PER_BIN = 256


def _bin_count(largest_group: int) -> int:
    bins = _MIN_BINS
    while bins < _MAX_BINS and largest_group / bins > _ROWS_PER_BIN:
        bins *= 2
    return bins


def select_smallest(df: DataFrame, group_cols: list[str], u_col: str, k: Column,
                    flag: str = "selected", order_cols: list[str] | None = None) -> DataFrame:
    """Add boolean ``flag``: true for the ``k`` rows of each group with the smallest ``u_col``.

    ``k`` is an expression over the per-group row count ``_n`` (for example
    ``F.least(F.col("_n"), F.lit(2000))`` or ``F.round(F.col("_n") * 0.3)``).  ``u_col`` must
    lie in [0, 1) and be non-decreasing in the intended order; ties in it are broken by
    ``order_cols`` (default: the remaining columns).
    """
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    largest = sizes.agg(F.max("_n")).first()[0] or 0
    bins = _bin_count(int(largest))
    binned = df.withColumn("_bin", F.floor(F.col(u_col) * bins).cast("int"))
    hist = binned.groupBy(*group_cols, "_bin").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group_cols).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    hist = (hist.join(sizes, group_cols)
            .withColumn("_k", k.cast("long"))
            .withColumn("_through", F.sum("_c").over(w))
            .withColumn("_before", F.col("_through") - F.col("_c")))
    boundary = (hist.filter((F.col("_before") < F.col("_k")) & (F.col("_through") >= F.col("_k")))
                .select(*group_cols, F.col("_bin").alias("_bbin"), (F.col("_k") - F.col("_before")).alias("_need")))
    # every group gets a row, so groups with k = 0 select nothing
    cut = sizes.join(boundary, group_cols, "left").select(*group_cols, "_bbin", "_need")
    marked = binned.join(checked_broadcast(cut), group_cols, "left")
    # bins below the boundary are taken and those above it dropped as they are; only the
    # boundary's own bin is shuffled and ranked
    tie = order_cols if order_cols is not None else [c for c in df.columns if c != u_col and c not in group_cols]
    order = [F.col(u_col)] + [F.col(c) for c in tie]
    rank = F.row_number().over(Window.partitionBy(*group_cols, "_bin").orderBy(*order))
    on_boundary = F.coalesce(F.col("_bin") == F.col("_bbin"), F.lit(False))
    clear = marked.filter(~on_boundary).withColumn(flag, F.coalesce(F.col("_bin") < F.col("_bbin"), F.lit(False)))
    ranked = marked.filter(on_boundary).withColumn(flag, rank <= F.col("_need"))
    return clear.unionByName(ranked).drop("_bin", "_bbin", "_need")
