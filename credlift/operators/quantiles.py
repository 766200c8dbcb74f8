"""Exact quantiles that scale: interpolated order statistics without gathering a group.

Spark's ``percentile`` is exact but keeps every distinct value of a group in one task.
For large groups this module finds the same order statistics in three passes:

1. a Greenwald-Khanna sketch (``percentile_approx``) brackets each target rank between
   two data values whose ranks are within a known error of the target;
2. one aggregate counts, per target, the rows below and inside its bracket, which
   verifies the bracket (a bracket that misses is widened to the group's range);
3. only the rows inside a bracket (a few per 100,000 rows) are ranked, by a window
   partitioned by (group, target), and the two neighbours of each position are
   interpolated linearly at p*(n-1), as ``percentile`` does.

A bracket that misses its ranks (the sketch's error bound rules this out; the check
stays as a guard) is narrowed from the group's whole range by histogram rounds
(``narrow_bracket``), so even then no task ranks more than ``RANK_LIMIT`` rows.

Groups no larger than ``small_group_limit`` use ``percentile`` directly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credlift.sources.dims import checked_broadcast

SMALL_GROUP_LIMIT = 1_000_000
ACCURACY = 100_000
# Most rows one (group, target) bracket may hold when it is ranked by a window.
RANK_LIMIT = 1_000_000
NARROW_BINS = 1024


def narrow_bracket(values: DataFrame, value_col: str, k: int, k1: int, lo: float, hi: float, below: int,
                   rank_limit: int = RANK_LIMIT, bins: int = NARROW_BINS, max_rounds: int = 200) -> tuple:
    """Shrink ``[lo, hi]`` (``below`` rows lie under ``lo``) around ranks ``k`` and ``k1`` (``k1`` is ``k`` or ``k + 1``).

    Each round is one aggregate: the rows inside the bracket are counted in ``bins``
    equal-width bins with their min and max.  Bins are monotone in the value, so equal
    values share a bin and counts stay exact.  If ranks ``k`` and ``k1`` fall in
    different bins they are the max of the one and the min of the next non-empty one,
    and both values are known; otherwise the bracket becomes that bin's data range.
    Rounds end when the bracket holds at most ``rank_limit`` rows.

    Returns ``(lo, hi, below, found)``: ``found`` is the pair of values at ranks
    ``k`` and ``k1`` when they are known, else None and the bracket is to be ranked.
    """
    v = F.col(value_col)
    for _ in range(max_rounds):
        if lo == hi:
            return lo, hi, below, (lo, lo)
        width = (hi - lo) / bins
        b = F.least(F.floor((v - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
        hist = sorted(values.filter(v.between(lo, hi)).groupBy(b.alias("b")).agg(
            F.count(F.lit(1)).alias("c"), F.min(v).alias("lo"), F.max(v).alias("hi")).collect())
        if sum(r["c"] for r in hist) <= rank_limit:
            return lo, hi, below, None
        cum, at_k, at_k1, new_below = below, None, None, below
        for r in hist:
            if at_k is None and cum + r["c"] > k:
                at_k, new_below = r, cum
            if cum + r["c"] > k1:
                at_k1 = r
                break
            cum += r["c"]
        if at_k["b"] != at_k1["b"]:
            return lo, hi, below, (at_k["hi"], at_k1["lo"])
        lo, hi, below = at_k["lo"], at_k["hi"], new_below
    return lo, hi, below, None


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float],
                    small_group_limit: int = SMALL_GROUP_LIMIT, accuracy: int = ACCURACY) -> DataFrame:
    """Per group: ``n`` and ``q``, the array of interpolated quantiles at ``probs`` (NULLs ignored)."""
    spark = df.sparkSession
    base = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    probs = [float(p) for p in probs]
    delta = 3.0 / accuracy
    lo_p = [max(0.0, p - delta) for p in probs]
    hi_p = [min(1.0, p + delta) for p in probs]
    first = base.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", lo_p, accuracy).alias("_lo"), F.percentile_approx("_v", hi_p, accuracy).alias("_hi"))
    stats = first.collect()
    if not stats or max(r["n"] for r in stats) <= small_group_limit:
        return base.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), F.percentile("_v", probs).alias("q"))

    brackets = spark.createDataFrame(stats, first.schema)
    joined = base.join(checked_broadcast(brackets), group_cols)
    checks = joined.groupBy(*group_cols).agg(
        *[F.count_if(F.col("_v") < F.col("_lo")[i]).alias(f"b{i}") for i in range(len(probs))],
        *[F.count_if(F.col("_v").between(F.col("_lo")[i], F.col("_hi")[i])).alias(f"c{i}") for i in range(len(probs))],
    ).collect()
    by_group = {tuple(r[c] for c in group_cols): r for r in checks}
    rows, single = [], []
    for s in stats:
        key = tuple(s[c] for c in group_cols)
        chk = by_group[key]
        n = s["n"]
        for i, p in enumerate(probs):
            pos = p * (n - 1)
            k = int(math.floor(pos))
            need_hi = min(k + 1, n - 1)
            lo, hi, below, inside = s["_lo"][i], s["_hi"][i], chk[f"b{i}"], chk[f"c{i}"]
            found = (lo, lo) if lo == hi else None
            if not (below <= k and below + inside >= need_hi + 1):
                group_rows = base.filter(_key_filter(group_cols, key))
                lo, hi, below, found = narrow_bracket(group_rows, "_v", k, need_hi, s["_min"], s["_max"], 0)
            if found is not None:
                single.append((*key, i, float(found[0]), float(found[1]), pos - k))
            else:
                rows.append((*key, i, float(lo), float(hi), int(below), k, need_hi, pos - k))
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in first.schema.fields if f.name in group_cols]
                       + ["_i int", "_blo double", "_bhi double", "_below long", "_k long", "_k1 long", "_frac double"])
    targets = spark.createDataFrame(rows, schema)
    cand = base.join(checked_broadcast(targets), group_cols).filter(F.col("_v").between(F.col("_blo"), F.col("_bhi")))
    rank = F.row_number().over(Window.partitionBy(*group_cols, "_i").orderBy("_v")) - 1 + F.col("_below")
    ranked = cand.withColumn("_rank", rank).filter((F.col("_rank") == F.col("_k")) | (F.col("_rank") == F.col("_k1")))
    picked = ranked.groupBy(*group_cols, "_i").agg(
        F.max(F.when(F.col("_rank") == F.col("_k"), F.col("_v"))).alias("_a"),
        F.max(F.when(F.col("_rank") == F.col("_k1"), F.col("_v"))).alias("_b"), F.first("_frac").alias("_frac"))
    if single:
        # targets whose two neighbours are already known (a bracket of one value, say)
        key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in first.schema.fields
                               if f.name in group_cols)
        picked = picked.unionByName(spark.createDataFrame(single, f"{key_schema}, _i int, _a double, _b double, "
                                                                  "_frac double"))
    value = F.col("_a") + F.col("_frac") * (F.col("_b") - F.col("_a"))
    per = picked.groupBy(*group_cols).agg(F.array_sort(F.collect_list(F.struct(F.col("_i"), value.alias("v")))).alias("s"))
    counts = brackets.select(*group_cols, "n")
    return per.join(counts, group_cols).select(*group_cols, "n", F.transform("s", lambda x: x["v"]).alias("q"))


def _key_filter(group_cols: list[str], key: tuple):
    cond = F.lit(True)
    for c, value in zip(group_cols, key):
        cond = cond & F.col(c).eqNullSafe(F.lit(value))
    return cond
