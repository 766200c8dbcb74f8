"""Fairness of a risk score across groups: equalized-odds audit, mitigation, diagnostics.

A positive is a predicted default (``score > threshold``).  Every metric is a grouped
count; the bootstrap builds all replicates in one aggregate, and the threshold search
histograms each group's positives over the threshold grid instead of rescanning the
data once per threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credlift.operators.bootstrap import FULL_SAMPLE, resampled_sums
from credlift.operators.quantiles import exact_quantiles
from credlift.sources.dims import checked_broadcast

VIOLATION_LEVEL = 0.05
GRID_STEPS = 50
GRID_STEP = 0.02
TPR_EPS = 1e-8


def median(df: DataFrame, col: str = "score") -> float | None:
    """Exact median (mean of the two middle values for an even count)."""
    row = exact_quantiles(df.withColumn("_g", F.lit(0)), ["_g"], col, [0.5]).first()
    return row["q"][0] if row else None


def _rates(tp: Column, fp: Column, fn: Column, tn: Column) -> tuple[Column, Column]:
    tpr = F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0))
    fpr = F.coalesce(F.try_divide(fp, fp + tn), F.lit(0.0))
    return tpr, fpr


def _cells(predicted: Column) -> dict[str, Column]:
    """Whether a row is a true or false positive or negative."""
    y = F.col("label") == 1
    return {"tp": predicted & y, "fp": predicted & ~y, "fn": ~predicted & y, "tn": ~predicted & ~y}


def confusion(scored: DataFrame, predicted: Column, group: str = "segment") -> DataFrame:
    """tp, fp, fn, tn, tpr and fpr per group."""
    counts = {name: F.count_if(cell).alias(name) for name, cell in _cells(predicted).items()}
    tpr, fpr = _rates(*[F.col(name) for name in counts])
    return scored.groupBy(group).agg(*counts.values()).withColumn("tpr", tpr).withColumn("fpr", fpr)


def group_confusion(scored: DataFrame, threshold: float | None = None, group: str = "segment") -> DataFrame:
    """Confusion counts and rates per group at one threshold (default: the median score)."""
    th = median(scored) if threshold is None else threshold
    out = confusion(scored, F.col("score") > F.lit(th), group)
    return out.select(F.col(group).alias("segment"), F.lit(th).cast("double").alias("threshold"),
                      *[F.col(c).cast("long") for c in ("tp", "fp", "fn", "tn")], "tpr", "fpr")


def _disparities(scored: DataFrame, predicted: Column, replicates: int, level: float, seed: str,
                 group: str) -> DataFrame:
    """The TPR and FPR spreads of the full sample and their replicate intervals, in one pass.

    The full sample rides along as replicate ``FULL_SAMPLE``; it also fixes the number
    of groups, and a replicate in which some group has no rows is dropped.
    """
    counts = {name: F.when(cell, 1) for name, cell in _cells(F.col("pred")).items()}
    rows = scored.select("account_id", group, "label", predicted.alias("pred"))
    per = resampled_sums(rows, ["account_id"], counts | {"drawn": F.lit(1)}, replicates, seed, by=group).where("drawn > 0")
    tpr, fpr = _rates(*[F.col(name) for name in counts])
    per = per.withColumn("tpr", tpr).withColumn("fpr", fpr)
    spread = per.groupBy("replicate").agg(
        F.count(F.lit(1)).alias("g"), (F.max("tpr") - F.min("tpr")).alias("tpr_disp"),
        (F.max("fpr") - F.min("fpr")).alias("fpr_disp"))
    full = F.col("replicate") == FULL_SAMPLE
    # the window spans one row per replicate
    n_groups = F.max(F.when(full, F.col("g"))).over(Window.partitionBy(F.lit(0)))
    kept = spread.withColumn("_keep", ~full & (F.col("g") == n_groups))
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2

    def rep(col):
        return F.when(F.col("_keep"), F.col(col))

    return kept.agg(
        F.max(F.when(full, F.col("tpr_disp"))).alias("tpr_disparity"),
        F.max(F.when(full, F.col("fpr_disp"))).alias("fpr_disparity"),
        F.percentile(rep("tpr_disp"), lo).alias("tpr_ci_lower"), F.percentile(rep("tpr_disp"), hi).alias("tpr_ci_upper"),
        F.percentile(rep("fpr_disp"), lo).alias("fpr_ci_lower"), F.percentile(rep("fpr_disp"), hi).alias("fpr_ci_upper"),
        F.count_if(F.col("_keep")).cast("int").alias("n_replicates"))


def disparity_bootstrap(scored: DataFrame, predicted: Column, replicates: int = 200, level: float = 0.95,
                        seed: str = "fair", group: str = "segment") -> DataFrame:
    """Percentile intervals of max - min TPR and FPR across groups over row resamples.

    Predictions stay fixed; a replicate in which some group has no rows is dropped.
    """
    out = _disparities(scored, predicted, replicates, level, seed, group)
    return out.select("tpr_ci_lower", "tpr_ci_upper", "fpr_ci_lower", "fpr_ci_upper", "n_replicates")


def equalized_odds_audit(scored: DataFrame, threshold: float | None = None, replicates: int = 200,
                         policy: str = "median_threshold", thresholds: DataFrame | None = None) -> DataFrame:
    """Both disparities with intervals; a violation when either interval's lower bound exceeds 0.05.

    With ``thresholds`` (segment -> threshold) each group is judged at its own threshold.
    """
    if thresholds is not None:
        df = scored.join(checked_broadcast(thresholds.select("segment", F.col("threshold").alias("_th"))), "segment")
        predicted = F.col("score") > F.col("_th")
    else:
        df = scored
        th = median(scored) if threshold is None else threshold
        predicted = F.col("score") > F.lit(th)
    out = _disparities(df, predicted, replicates, 0.95, "fair", "segment")
    violated = (F.col("tpr_ci_lower") > VIOLATION_LEVEL) | (F.col("fpr_ci_lower") > VIOLATION_LEVEL)
    return out.select(F.lit(policy).alias("policy"), F.col("tpr_disparity").cast("double"), "tpr_ci_lower",
                      "tpr_ci_upper", F.col("fpr_disparity").cast("double"), "fpr_ci_lower", "fpr_ci_upper",
                      F.coalesce(violated, F.lit(False)).alias("violation"), "n_replicates")


def group_thresholds(scored: DataFrame, target_tpr: float | None = None, steps: int = GRID_STEPS,
                     step: float = GRID_STEP) -> DataFrame:
    """Per group, the grid threshold i*step (i = 0..steps) whose TPR is nearest the target.

    The target defaults to the unweighted mean of the groups' TPRs at the median
    threshold.  TPR at th is (positives with score > th) / (positives + 1e-8); ties go to
    the lowest threshold, so a group without positives gets 0.  Positives are counted
    once per (group, number of grid points below the score), and that small table is
    expanded over the grid.
    """
    if target_tpr is None:
        target_tpr = group_confusion(scored).agg(F.avg("tpr")).first()[0]
    pos = scored.filter(F.col("label") == 1)
    # number of grid thresholds strictly below the score, compared exactly with i*step
    grid_values = F.array(*[F.lit(i * step) for i in range(steps + 1)])
    below = F.size(F.filter(grid_values, lambda th: th < F.col("score")))
    cells = pos.groupBy("segment", below.alias("cell")).agg(F.count(F.lit(1)).alias("c"))
    groups = scored.groupBy("segment").agg(F.count_if(F.col("label") == 1).alias("n_pos"))
    grid = groups.select("segment", "n_pos", F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("i"))
    above = cells.filter("cell > 0").select("segment", "c", F.explode(F.sequence(F.lit(0), F.col("cell") - 1)).alias("i")) \
        .filter(F.col("i") <= steps).groupBy("segment", "i").agg(F.sum("c").alias("k"))
    curve = grid.join(above, ["segment", "i"], "left").select(
        "segment", "i", F.element_at(grid_values, F.col("i") + 1).alias("th"),
        (F.coalesce("k", F.lit(0)) / (F.col("n_pos") + F.lit(TPR_EPS))).alias("tpr"))
    dist = F.abs(F.col("tpr") - F.lit(float(target_tpr or 0.0)))
    best = curve.groupBy("segment").agg(F.min_by(F.struct("th", "tpr"), F.struct(dist, F.col("i"))).alias("b"))
    return best.select("segment", F.col("b.th").alias("threshold"), F.col("b.tpr").alias("tpr"),
                       F.lit(target_tpr).cast("double").alias("target_tpr"))


def mitigated_audit(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per-group rates with each group's own threshold, and the disparities across groups."""
    th = checked_broadcast(thresholds.select("segment", "threshold"))
    df = scored.join(th, "segment")
    per = confusion(df, F.col("score") > F.col("threshold")).join(th, "segment")
    every = Window.partitionBy(F.lit(0))
    # the window spans one row per group of an aggregate
    return per.select("segment", "threshold", *[F.col(c).cast("long") for c in ("tp", "fp", "fn", "tn")], "tpr", "fpr",
                      (F.max("tpr").over(every) - F.min("tpr").over(every)).alias("tpr_disparity"),
                      (F.max("fpr").over(every) - F.min("fpr").over(every)).alias("fpr_disparity"))


def fairness_comparison(before: DataFrame, after: DataFrame) -> DataFrame:
    """TPR and FPR per group before and after mitigation, and the drop in disparity."""
    spread = before.agg((F.max("tpr") - F.min("tpr")).alias("tb"), (F.max("fpr") - F.min("fpr")).alias("fb")).first()
    a = after.select("segment", F.col("tpr").alias("tpr_after"), F.col("fpr").alias("fpr_after"),
                     "tpr_disparity", "fpr_disparity")
    return before.select("segment", F.col("tpr").alias("tpr_before"), F.col("fpr").alias("fpr_before")).join(
        a, "segment", "left").select(
        "segment", "tpr_before", "fpr_before", "tpr_after", "fpr_after",
        (F.lit(spread["tb"]) - F.col("tpr_disparity")).alias("tpr_disparity_drop"),
        (F.lit(spread["fb"]) - F.col("fpr_disparity")).alias("fpr_disparity_drop"))


def roc_auc(scored: DataFrame, buckets: int = 4096) -> DataFrame:
    """Area under the ROC curve with ties counted half, as a Mann-Whitney statistic.

    Rows are reduced to positive and negative counts per distinct score.  The running
    count of negatives below each score is a two-level prefix sum: totals per score
    bucket (a small window over buckets) plus a window within each bucket, so no window
    ever spans all scores.  Buckets are equal-frequency score ranges (edges from a
    sketch, assigned by binary search), so however tightly the scores cluster, a bucket
    holds about 1/``buckets`` of the rows and so at most that many distinct scores.
    """
    from pyspark.ml.feature import Bucketizer

    per_score = scored.groupBy("score").agg(F.count_if(F.col("label") == 1).alias("pos"),
                                            F.count_if(F.col("label") != 1).alias("neg"))
    probs = [i / buckets for i in range(1, buckets)]
    # equal-frequency in rows, so at most about n/buckets distinct scores per bucket
    edges = scored.agg(F.percentile_approx("score", probs, 10 * buckets)).first()[0] or []
    splits = [float("-inf"), *sorted({float(e) for e in edges} or {0.5}), float("inf")]
    per_score = Bucketizer(splits=splits, inputCol="score", outputCol="_b", handleInvalid="keep").transform(
        per_score).withColumn("bucket", F.col("_b").cast("int")).drop("_b")
    tot = per_score.groupBy("bucket").agg(F.sum("neg").alias("bneg"))
    # the window spans one row per bucket
    wb = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tot.withColumn("neg_before_bucket", F.coalesce(F.sum("bneg").over(wb), F.lit(0))).select(
        "bucket", "neg_before_bucket")
    wi = Window.partitionBy("bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    within = per_score.withColumn("neg_before", F.coalesce(F.sum("neg").over(wi), F.lit(0)))
    joined = within.join(checked_broadcast(offsets), "bucket")
    credit = F.col("pos") * (F.col("neg_before") + F.col("neg_before_bucket") + F.lit(0.5) * F.col("neg"))
    agg = joined.agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), F.sum(credit).alias("u"))
    ok = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return agg.select(F.coalesce(F.col("n_pos"), F.lit(0)).cast("long").alias("n_pos"),
                      F.coalesce(F.col("n_neg"), F.lit(0)).cast("long").alias("n_neg"),
                      F.when(ok, F.col("u") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"))


def calibration_bins(scored: DataFrame, n_bins: int = 5) -> DataFrame:
    """Mean score and event rate in score-quantile bins; equal edges just leave bins empty."""
    probs = [k / n_bins for k in range(1, n_bins)]
    row = exact_quantiles(scored.withColumn("_g", F.lit(0)), ["_g"], "score", probs).first()
    edges = list(row["q"]) if row else []
    b = sum((F.when(F.col("score") > F.lit(float(e)), 1).otherwise(0) for e in edges), F.lit(0))
    agg = scored.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"),
                                                         F.avg(F.col("label").cast("double")).alias("event_rate"))
    return agg.select("bin", F.col("n").cast("long"), "mean_score", "event_rate")


def score_histogram(scored: DataFrame, n_bins: int = 30) -> DataFrame:
    """Per label, an equal-width density histogram over that label's own score range."""
    rng = scored.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("lo"),
                                      F.max("score").alias("hi"))
    const = F.col("lo") == F.col("hi")
    lo = F.when(const, F.col("lo") - 0.5).otherwise(F.col("lo"))
    hi = F.when(const, F.col("lo") + 0.5).otherwise(F.col("hi"))
    rng = checked_broadcast(rng.select("label", "n", lo.alias("lo"), hi.alias("hi"),
                                       ((hi - lo) / F.lit(float(n_bins))).alias("w")))
    df = scored.join(rng, "label")
    inner = F.array(*[F.col("lo") + F.lit(float(i)) * F.col("w") for i in range(1, n_bins)])
    bin_ = F.size(F.filter(inner, lambda e: e <= F.col("score")))
    counts = df.groupBy("label", bin_.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("label", "n", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    out = grid.join(counts, ["label", "bin"], "left")
    c = F.coalesce(F.col("count"), F.lit(0))
    return out.select(F.col("label").cast("int"), F.col("bin").cast("int"),
                      (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_lo"),
                      (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_hi"),
                      c.cast("long").alias("count"), (c / (F.col("n") * F.col("w"))).alias("density"))


def score_backtest(scores: DataFrame, panel: DataFrame, horizon: int = 4) -> DataFrame:
    """How well each scoring run foresaw the defaults of the ``horizon`` months after it.

    A run is one model_version and month of ``scores``, judged once the panel covers its whole
    horizon.  It is judged on accounts that had not defaulted by then and were seen in the horizon:
    mean score against default rate, Brier score, and the area under the ROC curve.
    """
    standing = panel.groupBy("account_id").agg(
        F.min(F.when(F.col("defaulted") == 1, F.col("month"))).alias("default_month"), F.collect_set("month").alias("seen")).persist()
    last = standing.agg(F.max(F.array_max("seen"))).first()[0]
    run, until = ["model_version", "month"], F.col("month") + horizon
    judged = scores.where(until <= F.lit(last)).join(standing, "account_id").where(
        (F.col("default_month").isNull() | (F.col("default_month") > F.col("month")))
        & F.exists("seen", lambda month: (month > F.col("month")) & (month <= until)))
    judged = judged.select(*run, "score", F.coalesce(F.col("default_month") <= until, F.lit(False)).cast("int").alias("label")).persist()
    figures = judged.groupBy(*run).agg(
        F.count(F.lit(1)).alias("n_accounts"), F.sum("label").cast("long").alias("n_defaults"), F.avg("label").alias("default_rate"),
        F.avg("score").alias("mean_score"), F.avg((F.col("score") - F.col("label")) ** 2).alias("brier"))
    # models are run monthly at most, so there are few runs
    areas = [(*key, roc_auc(judged.where((F.col("model_version") == key[0]) & (F.col("month") == key[1]))).first()["auc"])
             for key in judged.select(*run).distinct().collect()]
    table = judged.sparkSession.createDataFrame(areas, "model_version string, month int, auc double")
    return figures.join(F.broadcast(table), run)
