"""Drift monitoring: baseline profiles, equal-width histograms and the stability index.

All features are handled in one pass: the wide table is unpivoted to (feature, value)
rows and every statistic is a grouped aggregate keyed by feature.  Bin edges are a
per-feature array in a small broadcast table (one row per feature), so binning is an
array expression on each row, not a join against a bin table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from credlift.operators.quantiles import exact_quantiles
from credlift.sources.dims import checked_broadcast

QUANTILES = (0.10, 0.25, 0.50, 0.75, 0.90)
N_BINS = 10
SHARE_FLOOR = 1e-4
PSI_ALERT = 0.2
PSI_MODERATE = 0.1


def numeric_features(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Names of the numeric columns of ``df`` (the features a profile covers)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def to_long(df: DataFrame, features: list[str]) -> DataFrame:
    """(feature, value) rows with non-null double values."""
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in features])
    return wide.unpivot([], features, "feature", "value").filter(F.col("value").isNotNull())


def baseline_profile(df: DataFrame, features: list[str] | None = None, approx: bool = False,
                     accuracy: int = 100_000) -> DataFrame:
    """n, min, max, mean, sample sd and the 10/25/50/75/90% quantiles of every feature.

    Exact quantiles interpolate linearly at p*(n-1); large features are resolved by
    bracketing (:mod:`credlift.operators.quantiles`) rather than gathered in one task.  ``approx`` uses Spark's
    Greenwald-Khanna sketch, which merges partial sketches instead of gathering a
    feature's values; with the default accuracy its rank error is at most n/100000.
    """
    features = features or numeric_features(df)
    long = to_long(df, features)
    probs = list(QUANTILES)
    moments = long.groupBy("feature").agg(
        F.count("value").alias("n"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        *([F.percentile_approx("value", probs, accuracy).alias("q")] if approx else []))
    if approx:
        agg = moments
    else:
        quant = exact_quantiles(long, ["feature"], "value", probs).select("feature", "q")
        agg = moments.join(quant, "feature")
    names = ["p10", "p25", "p50", "p75", "p90"]
    return agg.select("feature", F.col("n").cast("long"), "min", "max", "mean", "sd",
                      *[F.col("q")[i].cast("double").alias(nm) for i, nm in enumerate(names)])


def feature_ranges(long: DataFrame) -> DataFrame:
    """n, min and max per feature: all that equal-width edges need."""
    return long.groupBy("feature").agg(F.count("value").cast("long").alias("n"), F.min("value").alias("min"),
                                       F.max("value").alias("max"))


def bin_edges(profile: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    """Per feature, the n_bins+1 edges lo + i*(hi-lo)/n_bins; a constant feature uses lo -/+ 0.5."""
    const = F.col("min") == F.col("max")
    lo = F.when(const, F.col("min") - 0.5).otherwise(F.col("min"))
    hi = F.when(const, F.col("min") + 0.5).otherwise(F.col("max"))
    edges = F.array(*[lo + (F.lit(float(i)) * (hi - lo)) / F.lit(float(n_bins)) for i in range(n_bins)], hi)
    return profile.select("feature", edges.alias("edges"), F.col("n").alias("n_baseline"))


def assign_bin(value: F.Column, edges: F.Column, n_bins: int = N_BINS) -> F.Column:
    """Bin i holds edge_i <= v < edge_i+1 and the last bin also holds the top edge; outside is NULL."""
    inner = F.slice(edges, 2, n_bins - 1)
    idx = F.size(F.filter(inner, lambda e: e <= value))
    inside = (value >= F.element_at(edges, 1)) & (value <= F.element_at(edges, n_bins + 1))
    return F.when(inside, idx)


def _bin_grid(edges: DataFrame, n_bins: int) -> DataFrame:
    return edges.select("feature", "edges", "n_baseline",
                        F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))


def histogram(long: DataFrame, edges: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    """Counts and shares of every (feature, bin), all bins present, against given edges."""
    e = checked_broadcast(edges)
    binned = long.join(e, "feature").withColumn("bin", assign_bin(F.col("value"), F.col("edges"), n_bins))
    counts = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = _bin_grid(edges, n_bins)
    return (grid.join(counts, ["feature", "bin"], "left")
            .select("feature", F.col("bin").cast("int"),
                    F.col("edges")[F.col("bin")].alias("bin_lo"), F.col("edges")[F.col("bin") + 1].alias("bin_hi"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                    (F.coalesce("count", F.lit(0)) / F.col("n_baseline")).alias("share")))


def baseline_histogram(df: DataFrame, features: list[str] | None = None, n_bins: int = N_BINS,
                       profile: DataFrame | None = None) -> DataFrame:
    """Equal-width histogram of every feature of ``df`` over its own range."""
    features = features or numeric_features(df)
    long = to_long(df, features)
    ranges = checked_broadcast(profile if profile is not None else feature_ranges(long))
    return histogram(long, bin_edges(ranges, n_bins), n_bins)


def psi_from_counts(counts: DataFrame, hist: DataFrame, n_bins: int = N_BINS, floor: float = SHARE_FLOOR,
                    keys: list[str] | None = None) -> DataFrame:
    """PSI from current per-bin counts (``bin`` NULL = out of range) and the baseline histogram.

    Shares are count / n_current, floored at ``floor`` and not renormalized; values outside
    the baseline range count in n_current only.  ``keys`` are extra grouping columns of
    ``counts`` (a time window, say) that each get their own index.
    """
    keys = keys or []
    totals = counts.groupBy(*keys, "feature").agg(
        F.sum("count").alias("n_current"), F.sum(F.when(F.col("bin").isNull(), F.col("count"))).alias("n_out"))
    in_range = counts.filter(F.col("bin").isNotNull()).select(*keys, "feature", "bin", F.col("count").alias("c"))
    grid = totals.join(hist.select("feature", "bin", "share"), "feature")
    cells = grid.join(in_range, [*keys, "feature", "bin"], "left")
    c = F.greatest(F.coalesce(F.col("c"), F.lit(0)) / F.col("n_current"), F.lit(floor))
    r = F.greatest(F.col("share"), F.lit(floor))
    term = (c - r) * F.log(c / r)
    return cells.groupBy(*keys, "feature").agg(
        F.first("n_current").cast("long").alias("n_current"), F.sum(term).alias("psi"),
        (F.coalesce(F.first("n_out"), F.lit(0)) / F.first("n_current")).alias("out_of_range_share"))


def bin_counts(long: DataFrame, hist: DataFrame, n_bins: int = N_BINS, keys: list[str] | None = None) -> DataFrame:
    """Current values binned on the baseline edges, counted per (keys, feature, bin)."""
    keys = keys or []
    edges = hist.groupBy("feature").agg(
        F.array_sort(F.collect_list(F.struct("bin", "bin_lo", "bin_hi"))).alias("b"))
    edges = edges.select("feature", F.concat(F.transform("b", lambda x: x["bin_lo"]),
                                             F.array(F.element_at(F.col("b"), -1)["bin_hi"])).alias("edges"))
    binned = long.join(checked_broadcast(edges), "feature").withColumn(
        "bin", assign_bin(F.col("value"), F.col("edges"), n_bins))
    return binned.groupBy(*keys, "feature", "bin").agg(F.count(F.lit(1)).alias("count"))


def psi(current: DataFrame, hist: DataFrame, features: list[str] | None = None, n_bins: int = N_BINS) -> DataFrame:
    """Stability index of each feature of the baseline histogram present in ``current``."""
    known = [r[0] for r in hist.select("feature").distinct().collect()]
    features = [f for f in (features or numeric_features(current)) if f in known]
    if not features:
        return current.sparkSession.createDataFrame(
            [], "feature string, n_current long, psi double, out_of_range_share double")
    counts = bin_counts(to_long(current, features), hist, n_bins)
    return psi_from_counts(counts, hist, n_bins)


def band(psi_col: F.Column) -> F.Column:
    """stable below 0.1, moderate up to 0.2, significant above."""
    return (F.when(psi_col < PSI_MODERATE, "stable").when(psi_col <= PSI_ALERT, "moderate")
            .otherwise("significant"))


def drift_check(baseline: DataFrame, current: DataFrame, features: list[str] | None = None,
                threshold: float = PSI_ALERT) -> DataFrame:
    """Per shared feature: PSI, out-of-range share, verdict, band and both means."""
    features = features or [f for f in numeric_features(baseline) if f in numeric_features(current)]
    base_long = to_long(baseline, features)
    profile = base_long.groupBy("feature").agg(F.count("value").cast("long").alias("n"), F.min("value").alias("min"),
                                               F.max("value").alias("max"), F.avg("value").alias("mean"))
    profile = checked_broadcast(profile)
    hist = checked_broadcast(histogram(base_long, bin_edges(profile)))
    scores = psi(current, hist, features)
    current_means = to_long(current, features).groupBy("feature").agg(F.avg("value").alias("current_mean"))
    drift = F.col("psi") > threshold
    return (scores.join(profile.select("feature", F.col("mean").alias("baseline_mean")), "feature")
            .join(current_means, "feature", "left")
            .select("feature", "psi", "out_of_range_share", drift.alias("drift"),
                    F.when(drift, "warning").otherwise("ok").alias("status"), band(F.col("psi")).alias("band"),
                    "baseline_mean", "current_mean"))


def drift_summary(check: DataFrame) -> DataFrame:
    """Features checked, features drifted (sorted names) and whether to retrain."""
    agg = check.agg(F.count(F.lit(1)).alias("n_features"), F.count_if(F.col("drift")).alias("n_drifted"),
                    F.array_sort(F.collect_list(F.when(F.col("drift"), F.col("feature")))).alias("drifted_features"))
    return agg.select(F.col("n_features").cast("long"), F.col("n_drifted").cast("long"),
                      F.coalesce("drifted_features", F.array().cast("array<string>")).alias("drifted_features"),
                      (F.col("n_drifted") >= 1).alias("retrain"))


def score_drift(reference: DataFrame, current: DataFrame, score_col: str = "score",
                threshold: float = PSI_ALERT) -> DataFrame:
    """The drift verdict for one score between a reference and a current scoring run."""
    ref = reference.select(F.col(score_col).alias("score"))
    cur = current.select(F.col(score_col).alias("score"))
    ref_long = to_long(ref, ["score"])
    profile = ref_long.groupBy("feature").agg(F.count("value").cast("long").alias("n"), F.min("value").alias("min"),
                                              F.max("value").alias("max"), F.avg("value").alias("mean"))
    profile = checked_broadcast(profile)
    hist = checked_broadcast(histogram(ref_long, bin_edges(profile)))
    scores = psi(cur, hist, ["score"])
    cur_mean = cur.agg(F.avg("score").alias("current_mean"))
    drift = F.col("psi") > threshold
    row = scores.join(profile.select("feature", F.col("n").alias("n_reference"), F.col("mean").alias("reference_mean")),
                      "feature")
    cm = cur_mean.first()["current_mean"]
    return row.select(F.col("n_reference").cast("long"), F.col("n_current").cast("long"), "psi",
                      drift.alias("drift"), F.when(drift, "warning").otherwise("ok").alias("status"),
                      "reference_mean", F.lit(cm).cast("double").alias("current_mean"), "out_of_range_share")


def drift_check_by(baseline: DataFrame, current: DataFrame, by: list[str], features: list[str] | None = None,
                   threshold: float = PSI_ALERT, n_bins: int = N_BINS, floor: float = SHARE_FLOOR) -> DataFrame:
    """:func:`drift_check` within each group of ``by`` (an income band, say).

    Each (group, feature) gets its own baseline edges, so a shift confined to one group
    is not diluted by the others.  Groups and features are reduced to one row each
    before any join, so the edge table is as small as (groups x features).
    """
    features = features or [f for f in numeric_features(baseline) if f in numeric_features(current) and f not in by]
    keys = [*by, "feature"]

    def long_of(df: DataFrame) -> DataFrame:
        present = F.lit(True)
        for b in by:
            present = present & F.col(b).isNotNull()
        wide = df.filter(present).select(*by, *[F.col(c).cast("double").alias(c) for c in features])
        return wide.unpivot(by, features, "feature", "value").filter(F.col("value").isNotNull())

    base, cur = long_of(baseline), long_of(current)
    prof = base.groupBy(*keys).agg(F.count("value").alias("n"), F.min("value").alias("min"),
                                   F.max("value").alias("max"), F.avg("value").alias("baseline_mean"))
    const = F.col("min") == F.col("max")
    lo = F.when(const, F.col("min") - 0.5).otherwise(F.col("min"))
    hi = F.when(const, F.col("min") + 0.5).otherwise(F.col("max"))
    edges = F.array(*[lo + (F.lit(float(i)) * (hi - lo)) / F.lit(float(n_bins)) for i in range(n_bins)], hi)
    edge_tab = checked_broadcast(prof.select(*keys, "n", "baseline_mean", edges.alias("edges")))

    def counts(long: DataFrame) -> DataFrame:
        binned = long.join(edge_tab.select(*keys, "edges"), keys).withColumn(
            "bin", assign_bin(F.col("value"), F.col("edges"), n_bins))
        return binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("c"))

    grid = edge_tab.select(*keys, "n", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    ref = grid.join(counts(base), [*keys, "bin"], "left").select(
        *keys, "bin", (F.coalesce("c", F.lit(0)) / F.col("n")).alias("share"))
    cc = counts(cur)
    tot = cc.groupBy(*keys).agg(F.sum("c").alias("n_current"), F.sum(F.when(F.col("bin").isNull(), F.col("c")))
                                .alias("n_out"))
    cells = ref.join(tot, keys).join(cc.filter(F.col("bin").isNotNull()), [*keys, "bin"], "left")
    c = F.greatest(F.coalesce(F.col("c"), F.lit(0)) / F.col("n_current"), F.lit(floor))
    r = F.greatest(F.col("share"), F.lit(floor))
    scores = cells.groupBy(*keys).agg(F.sum((c - r) * F.log(c / r)).alias("psi"),
                                      (F.coalesce(F.first("n_out"), F.lit(0)) / F.first("n_current"))
                                      .alias("out_of_range_share"))
    means = cur.groupBy(*keys).agg(F.avg("value").alias("current_mean"))
    drift = F.col("psi") > threshold
    return (scores.join(edge_tab.select(*keys, "baseline_mean"), keys).join(means, keys, "left")
            .select(*keys, "psi", "out_of_range_share", drift.alias("drift"),
                    F.when(drift, "warning").otherwise("ok").alias("status"), band(F.col("psi")).alias("band"),
                    "baseline_mean", "current_mean"))
