"""Treatment-effect estimators on the analysis cohort: naive, IPW and double ML.

``T`` is ``treatment_active``, ``Y`` is revenue and ``X`` the standardized income and
credit score.  Fits run as distributed aggregates (:mod:`credlift.operators.models`)
or on a grid of the covariates (:mod:`credlift.operators.boosting`); bootstrap intervals
build every replicate in one pass over the resampling units.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credlift.functions.distributions import t_two_sided_p
from credlift.functions.numeric import clip
from credlift.functions.random import keyed_uniform
from credlift.operators.bootstrap import FULL_SAMPLE, estimate_and_interval, resampled_sums
from credlift.operators.boosting import BINS, boosted_mean, boosted_probability, cell_of, cut_points
from credlift.operators.models import LogisticModel, fit_logistic
from credlift.operators.panel import standardize

PROPENSITY_BOUNDS = (0.025, 0.975)
WEIGHT_BOUNDS = (0.1, 100.0)


def pooled_t(n1: Column, m1: Column, v1: Column, n0: Column, m0: Column, v0: Column) -> tuple[Column, Column]:
    """Pooled-variance two-sample t statistic and two-sided p on n1+n0-2 degrees of freedom.

    NULL when an arm has fewer than two rows or the pooled variance is 0.
    """
    df = n1 + n0 - F.lit(2)
    s2 = F.try_divide((n1 - 1) * v1 + (n0 - 1) * v0, df)
    ok = (n1 >= 2) & (n0 >= 2) & (s2 > 0)
    t = F.when(ok, (m1 - m0) / F.sqrt(s2 * (F.lit(1.0) / n1 + F.lit(1.0) / n0)))
    return t, F.when(ok, t_two_sided_p(t, df.cast("double")))


def arm_moments(df: DataFrame, arm: str, y: str, by: list[str] | None = None,
                treated: object = 1, control: object = 0) -> DataFrame:
    """Per group: count, mean and sample variance of ``y`` in each arm, in one aggregate."""
    by = by or []
    a, v = F.col(arm), F.col(y)
    return df.groupBy(*by).agg(
        F.count(F.when(a == treated, v)).alias("n1"), F.avg(F.when(a == treated, v)).alias("m1"),
        F.var_samp(F.when(a == treated, v)).alias("v1"),
        F.count(F.when(a == control, v)).alias("n0"), F.avg(F.when(a == control, v)).alias("m0"),
        F.var_samp(F.when(a == control, v)).alias("v0"))


def naive_effect(cohort: DataFrame, arm: str = "treatment_active", y: str = "revenue") -> DataFrame:
    """Difference of arm means with a pooled-variance two-sided t-test; no adjustment."""
    m = arm_moments(cohort.filter(F.col(y).isNotNull()), arm, y)
    t, p = pooled_t(F.col("n1"), F.col("m1"), F.col("v1"), F.col("n0"), F.col("m0"), F.col("v0"))
    ate = F.when((F.col("n1") >= 1) & (F.col("n0") >= 1), F.col("m1") - F.col("m0"))
    return m.select(F.lit("naive").alias("method"), F.col("n1").cast("long").alias("n_treated"),
                    F.col("n0").cast("long").alias("n_control"), ate.alias("ate"), t.alias("t_stat"),
                    p.alias("p_value"))


# --------------------------------------------------------------------------- propensity and IPW

def propensity_model(cohort: DataFrame, covariates: tuple[str, ...] = ("income", "credit_score"),
                     treatment: str = "treatment_active", c: float = 1.0) -> tuple[LogisticModel, DataFrame]:
    """Fit P(T=1 | X) on population z-scores (sd + 1e-8); return the model and the design rows."""
    design = standardize(cohort, covariates).persist()
    model = fit_logistic(design, [f"z_{c_}" for c_ in covariates], treatment, l2=1.0 / c)
    return model, design


def propensity_scores(cohort: DataFrame, bounds: tuple[float, float] = PROPENSITY_BOUNDS,
                      model: LogisticModel | None = None, design: DataFrame | None = None,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Cohort rows with ``e`` = fitted propensity clipped to ``bounds``, and the columns in ``keep``."""
    if model is None or design is None:
        model, design = propensity_model(cohort)
    e = clip(model.probability(), *bounds)
    return design.select("account_id", "month", "treatment_active", "revenue", e.alias("e"), *keep)


def ipw_weights(scores: DataFrame, bounds: tuple[float, float] = WEIGHT_BOUNDS) -> DataFrame:
    """1/e for treated rows and 1/(1-e) for the others, clipped to ``bounds``."""
    raw = F.when(F.col("treatment_active") == 1, F.lit(1.0) / F.col("e")).otherwise(F.lit(1.0) / (1 - F.col("e")))
    return scores.withColumn("weight", clip(raw, *bounds))


def _ipw_ate(w: Column, treated: Column, y: Column, empty_as_zero: bool = False) -> list[Column]:
    t_mean = F.try_divide(F.sum(F.when(treated, w * y)), F.sum(F.when(treated, w)))
    c_mean = F.try_divide(F.sum(F.when(~treated, w * y)), F.sum(F.when(~treated, w)))
    if empty_as_zero:
        t_mean, c_mean = F.coalesce(t_mean, F.lit(0.0)), F.coalesce(c_mean, F.lit(0.0))
    return [t_mean.alias("t_mean"), c_mean.alias("c_mean")]


def ipw_effect(weights: DataFrame) -> DataFrame:
    """Self-normalized IPW effect: each arm's weighted mean over its own weight sum."""
    treated = F.col("treatment_active") == 1
    agg = weights.agg(F.count_if(treated).alias("n_treated"), F.count_if(~treated).alias("n_control"),
                      *_ipw_ate(F.col("weight"), treated, F.col("revenue")))
    return agg.select(F.lit("ipw").alias("method"), F.col("n_treated").cast("long"), F.col("n_control").cast("long"),
                      (F.col("t_mean") - F.col("c_mean")).alias("ate"))


def ipw_balance(weights: DataFrame, covariates: tuple[str, ...] = ("income", "credit_score")) -> DataFrame:
    """Whether weighting removed the confounding: covariate gaps between the arms before and after it.

    Gaps are standardized by the arms' unweighted spread, before and after alike, and NULL
    when an arm has fewer than two rows or nothing varies.  The effective sample sizes tell
    how many equally weighted rows each arm is worth; an empty arm has none (NULL).
    """
    treated, w = F.col("treatment_active") == 1, F.col("weight")
    sums = []
    for arm, chosen in (("treated", treated), ("control", ~treated)):
        own = F.when(chosen, w)
        sums.append(F.try_divide(F.sum(own) * F.sum(own), F.sum(own * own)).alias(f"ess_{arm}"))
        for c in covariates:
            x = F.when(chosen, F.col(c))
            sums.append(F.struct(F.avg(x).alias("mean"), F.var_samp(x).alias("var"),
                                 F.try_divide(F.sum(own * x), F.sum(own)).alias("weighted")).alias(f"{arm}_{c}"))

    def gaps(c: str) -> Column:
        t, u = F.col(f"treated_{c}"), F.col(f"control_{c}")
        spread = F.sqrt((t["var"] + u["var"]) / 2)
        return F.struct(F.lit(c).alias("feature"), F.try_divide(t["mean"] - u["mean"], spread).alias("smd_before"),
                        F.try_divide(t["weighted"] - u["weighted"], spread).alias("smd_after"))

    return weights.agg(*sums).select(F.explode(F.array(*map(gaps, covariates))).alias("gap"), "ess_treated", "ess_control").select(
        "gap.*", "ess_treated", "ess_control")


def ipw_bootstrap_ci(weights: DataFrame, replicates: int = 200, level: float = 0.95, seed: str = "ipw",
                     cluster: str | None = None) -> DataFrame:
    """Percentile interval of the IPW effect over row resamples, weights held fixed.

    Rows are the resampling units by default; ``cluster`` (say ``account_id``) resamples
    whole accounts instead, which respects within-account correlation.  An arm empty
    in a replicate counts as mean 0.
    """
    units = ["account_id", "month"] if cluster is None else [cluster]
    treated = F.col("treatment_active") == 1
    if cluster is None:
        # cohort rows are unique per (account_id, month), so each row already is one unit
        reduced = weights.select("account_id", "month", F.when(treated, 1).otherwise(0).alias("t"),
                                 (F.col("weight") * F.col("revenue")).alias("wy"), F.col("weight").alias("ww"))
    else:
        reduced = weights.groupBy(cluster, F.when(treated, 1).otherwise(0).alias("t")).agg(
            F.sum(F.col("weight") * F.col("revenue")).alias("wy"), F.sum("weight").alias("ww"))
    arms = {"t": F.col("t") == 1, "c": F.col("t") == 0}
    sums = {f"{arm}_{part}": F.when(chosen, F.col(part)) for arm, chosen in arms.items() for part in ("wy", "ww")}
    per = resampled_sums(reduced, units, sums, replicates, seed).select(
        "replicate", F.try_divide("t_wy", "t_ww").alias("tm"), F.try_divide("c_wy", "c_ww").alias("cm"))
    # the estimate is NULL with an empty arm; a replicate's empty arm counts as mean 0
    replicate_ate = F.coalesce("tm", F.lit(0.0)) - F.coalesce("cm", F.lit(0.0))
    ci = estimate_and_interval(per, F.col("tm") - F.col("cm"), replicate_ate, level)
    return ci.select(F.lit("ipw").alias("method"), F.col("estimate").cast("double").alias("ate"), "ci_lower", "ci_upper",
                     "n_replicates")


# --------------------------------------------------------------------------- double ML

def crossfit_residuals(cohort: DataFrame, covariates: tuple[str, ...] = ("income", "credit_score"),
                       folds: int = 2, fold_by: str = "account_id", trees: int = 50, depth: int = 3,
                       step: float = 0.1, seed: str = "dml") -> DataFrame:
    """Out-of-fold residuals ``y_res = Y - g(X)`` and ``t_res = T - m(X)`` from boosted trees.

    Folds are drawn per ``fold_by`` (per account by default, so an account's months never
    sit on both sides of a split).  For each fold, revenue and treatment are learned on the
    other folds and predicted for this one.  One aggregate over the cells of the covariates'
    grid feeds all trees.
    """
    rows = cohort.withColumn("fold", F.floor(keyed_uniform(seed, fold_by) * folds).cast("int"))
    rows = rows.withColumn("_cell", cell_of(cut_points(cohort, covariates)))
    sums = rows.groupBy("fold", "_cell").agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("y"), F.sum("treatment_active").alias("t")).collect()
    cells = sorted({r["_cell"] for r in sums})
    at = {cell: i for i, cell in enumerate(cells)}
    n, y, t = np.zeros((3, folds, len(cells)))
    for r in sums:
        i = r["fold"], at[r["_cell"]]
        n[i], y[i], t[i] = r["n"], r["y"], r["t"]
    places = np.stack([np.array(cells, np.int64) // BINS**i % BINS for i in range(len(covariates))], axis=1)

    predicted = []
    for fold in range(folds):
        others = np.arange(folds) != fold
        weight = n[others].sum(axis=0)
        y_hat = boosted_mean(places, weight, y[others].sum(axis=0), trees, depth, step)
        t_hat = boosted_probability(places, weight, t[others].sum(axis=0), trees, depth, step)
        predicted += zip([fold] * len(cells), cells, y_hat.tolist(), t_hat.tolist())
    # a row per fold and cell, of which the grid has few
    table = F.broadcast(cohort.sparkSession.createDataFrame(predicted, "fold int, _cell int, y_hat double, t_hat double"))
    return rows.join(table, ["fold", "_cell"]).select(
        "account_id", "month", "fold", "treatment_active", "revenue", "y_hat", "t_hat",
        (F.col("revenue") - F.col("y_hat")).alias("y_res"), (F.col("treatment_active") - F.col("t_hat")).alias("t_res"))


def dml_effect(residuals: DataFrame) -> DataFrame:
    """Residual-on-residual slope sum(y_res * t_res) / sum(t_res^2); 0 when the denominator is 0."""
    agg = residuals.agg(F.sum(F.col("y_res") * F.col("t_res")).alias("num"), F.sum(F.col("t_res") ** 2).alias("den"),
                        F.count(F.lit(1)).alias("n"))
    return agg.select(F.lit("dml").alias("method"), F.col("n").cast("long").alias("n_rows"),
                      F.coalesce(F.try_divide("num", "den"), F.lit(0.0)).alias("ate"))


def dml_bootstrap_ci(residuals: DataFrame, replicates: int = 200, level: float = 0.95, seed: str = "dml-boot",
                     distinct_draws: bool = False) -> DataFrame:
    """Percentile interval of the DML slope over account resamples of fixed residuals.

    Residuals are reduced to two sums per account before resampling; replicates with a
    zero denominator are skipped, and with none left the interval collapses to the estimate.
    """
    per_unit = residuals.groupBy("account_id").agg(F.sum(F.col("y_res") * F.col("t_res")).alias("num"),
                                                   F.sum(F.col("t_res") ** 2).alias("den"))
    per = resampled_sums(per_unit, ["account_id"], {name: F.col(name) for name in ("num", "den")}, replicates, seed,
                         distinct_draws=distinct_draws)
    slope = F.when(F.col("den") != 0, F.col("num") / F.col("den"))
    ci = estimate_and_interval(per, F.coalesce(slope, F.lit(0.0)), slope, level)
    est = F.col("estimate").cast("double")
    return ci.select(F.lit("dml").alias("method"), est.alias("ate"),
                     F.coalesce("ci_lower", est).alias("ci_lower"), F.coalesce("ci_upper", est).alias("ci_upper"),
                     "n_replicates")

def dml_effect_by_segment(residuals: DataFrame, segments: DataFrame, replicates: int = 200, level: float = 0.95,
                          seed: str = "dml-segment") -> DataFrame:
    """Double-ML slope within each segment, with a percentile interval from account resamples.

    ``segments`` maps ``account_id`` to ``segment`` (one segment per account, so an
    account's rows never split across segments); accounts without one are left out.
    Residuals are reduced to two sums per account, joined to the account's segment, and
    every replicate of every segment, with the full sample as one more replicate, is
    built by one aggregate keyed by (segment, replicate).  A segment whose treatment
    residuals are all zero has no slope (NULL); replicates with a zero denominator are
    skipped, and with none left the interval collapses to the estimate.
    """
    per_unit = residuals.groupBy("account_id").agg(
        F.sum(F.col("y_res") * F.col("t_res")).alias("num"), F.sum(F.col("t_res") ** 2).alias("den"),
        F.count(F.lit(1)).alias("n_rows"))
    units = per_unit.join(segments.select("account_id", "segment"), "account_id")
    sums = {"num": F.col("num"), "den": F.col("den"), "n_accounts": F.lit(1), "n_rows": F.col("n_rows")}
    per = resampled_sums(units, ["account_id"], sums, replicates, seed, by="segment")
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    full = F.col("replicate") == FULL_SAMPLE
    slope = F.when(F.col("den") != 0, F.col("num") / F.col("den"))
    stat = F.when(~full, slope)
    out = per.groupBy("segment").agg(
        F.max(F.when(full, F.col("n_accounts"))).alias("n_accounts"), F.max(F.when(full, F.col("n_rows"))).alias("n_rows"),
        F.max(F.when(full, slope)).alias("ate"), F.percentile(stat, lo).alias("ci_lower"),
        F.percentile(stat, hi).alias("ci_upper"), F.count(stat).cast("int").alias("n_replicates"))
    return out.select("segment", F.col("n_accounts").cast("long"), F.col("n_rows").cast("long"), "ate",
                      F.coalesce("ci_lower", "ate").alias("ci_lower"), F.coalesce("ci_upper", "ate").alias("ci_upper"),
                      "n_replicates").orderBy("segment")
