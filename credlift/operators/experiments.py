"""Experiment design, fixed-horizon readouts and sequential probability ratio tests.

Per-experiment work is a grouped aggregate with map-side partial sums, so an
experiment holding a large share of all observations never lands in one task.  The
sequential replay needs only each arm's first 2,000 observations in time order; they
are found by exact per-group selection (:mod:`credlift.operators.selection`) before
any ranking window runs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credlift.functions.distributions import norm_ppf, norm_two_sided_p, power_udf, z_value
from credlift.functions.random import keyed_uniform
from credlift.operators.effects import arm_moments, pooled_t
from credlift.operators.selection import select_smallest
from credlift.sources.dims import checked_broadcast
from credlift.sources.ingest import TREATMENT_START_MONTH

# Sigma of the SPRT likelihood as a share of the control mean.
SPRT_SIGMA_SHARE = 0.2
LOOK_STEP = 10
MAX_PER_ARM = 2000
LLR_CLIP = 100.0


def required_per_arm(d: Column, alpha: Column, beta: Column, floor: int = 10) -> Column:
    """max(floor, ceil(2 (z(1-alpha/2) + z(1-beta))^2 / d^2)); NULL if d is 0 or NULL."""
    z = norm_ppf(F.lit(1.0) - alpha / 2) + norm_ppf(F.lit(1.0) - beta)
    n = F.ceil(F.lit(2.0) * z * z / (d * d))
    return F.when(d.isNotNull() & (d != 0), F.greatest(F.lit(floor).cast("long"), n.cast("long")))


def required_per_arm_literal(d: Column, alpha: float, beta: float, floor: int = 10) -> Column:
    """:func:`required_per_arm` with alpha and beta fixed as literals."""
    z = z_value(1 - alpha / 2) + z_value(1 - beta)
    n = F.ceil(F.lit(2.0 * z * z) / (d * d))
    return F.when(d.isNotNull() & (d != 0), F.greatest(F.lit(floor).cast("long"), n.cast("long")))


# --------------------------------------------------------------------------- panel history

def control_baseline(panel: DataFrame, by: list[str] | None = None, mde_rel: float = 0.05,
                     start_month: int = TREATMENT_START_MONTH) -> DataFrame:
    """Mean and sample sd of pre-period control revenue, and the absolute MDE."""
    by = by or []
    rows = panel.filter((F.col("month") < start_month) & (F.col("treatment_assigned") == 0)
                        & F.col("revenue").isNotNull())
    agg = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg("revenue").alias("control_mean"),
                                F.stddev_samp("revenue").alias("control_sd"))
    return agg.select(*by, F.col("n").cast("long"), "control_mean",
                      F.when(F.col("n") >= 2, F.col("control_sd")).alias("control_sd"),
                      (F.lit(mde_rel) * F.col("control_mean")).alias("mde_abs"))


def sample_size_by_segment(panel: DataFrame, segment_col: str = "income_band", alpha: float = 0.05,
                           beta: float = 0.20, mde_rel: float = 0.05) -> DataFrame:
    """Accounts needed per arm and in total for a two-arm test in each segment."""
    base = control_baseline(panel.filter(F.col(segment_col).isNotNull())
                            .withColumnRenamed(segment_col, "segment"), by=["segment"], mde_rel=mde_rel)
    ok = (F.col("n") >= 2) & (F.col("control_sd") > 0)
    d = F.when(ok, F.col("mde_abs") / F.col("control_sd"))
    n = required_per_arm_literal(d, alpha, beta)
    return base.select("segment", "control_mean", "control_sd", "mde_abs", n.alias("n_per_arm"),
                       (n * 2).alias("n_total"))


def power_curve(sizes: DataFrame, alpha: float = 0.05, n_min: int = 10, n_max: int = 4960,
                n_step: int = 50) -> DataFrame:
    """Upper-tail power of the two-arm t test over a grid of per-arm sizes, per segment.

    The grid is a generator over the per-segment rows; the noncentral t tail runs in an
    Arrow-batched pandas UDF over those few aggregated rows only.
    """
    d = F.col("mde_abs") / F.col("control_sd")
    grid = sizes.filter(F.col("control_sd") > 0).select(
        "segment", d.alias("d"), F.explode(F.sequence(F.lit(n_min), F.lit(n_max), F.lit(n_step))).alias("n"))
    grid = grid.filter(F.col("d").isNotNull()).repartition(8)
    return grid.select("segment", F.col("n").cast("int"),
                       power_udf(F.col("d"), F.col("n").cast("double"), F.lit(float(alpha))).alias("power"))


# --------------------------------------------------------------------------- assignment

def randomize_assignment(units: DataFrame, experiments: DataFrame, seed: str = "assign") -> DataFrame:
    """A reproducible Bernoulli arm for every (experiment, account).

    The draw hashes the seed, experiment id and account id, so it ignores partitioning
    and pairs are independent.  Every pair is part of the result, which makes this a
    product of the two tables; the catalogue is broadcast while its checked size allows.
    """
    catalogue = experiments.select("experiment_id", F.col("treatment_share").cast("double").alias("share"))
    pairs = units.select("account_id").crossJoin(checked_broadcast(catalogue))
    u = keyed_uniform(seed, F.col("experiment_id"), F.col("account_id"))
    return pairs.select("experiment_id", "account_id",
                        F.when(u < F.col("share"), "treatment").otherwise("control").alias("arm"))


# --------------------------------------------------------------------------- observations

def experiment_moments(obs: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per experiment (and ``by`` groups): count, mean and sample variance of the outcome per arm."""
    return arm_moments(obs, "arm", "outcome", by=["experiment_id", *(by or [])], treated="treatment",
                       control="control")


def sprt_columns(n_t: Column, m_t: Column, m_c: Column, n_c: Column, mde_rel: Column, alpha: Column,
                 beta: Column, sigma_share: float = SPRT_SIGMA_SHARE, two_sample: bool = False) -> dict[str, Column]:
    """log LR, bounds and decision of the SPRT with delta = mde_rel*mean_c, sigma = share*mean_c.

    The log likelihood ratio is ``n (delta (mean_t - mean_c) - delta^2/2) / sigma^2``, 0
    when an arm is empty or sigma is 0, with ``n = n_t``: the control mean is treated as
    known.  That overstates the evidence (with equal arms the ratio is twice the
    two-sample one, and the error rates exceed alpha); ``two_sample=True`` uses the
    effective size ``n_t n_c / (n_t + n_c)`` instead.  Comparisons are made in log space.
    """
    delta = mde_rel * m_c
    sigma = F.lit(sigma_share) * m_c
    usable = (n_t > 0) & (n_c > 0) & sigma.isNotNull() & (sigma != 0)
    n = (n_t * n_c / (n_t + n_c)) if two_sample else n_t
    llr = F.when(usable, n * (delta * (m_t - m_c) - delta * delta / 2) / (sigma * sigma)).otherwise(F.lit(0.0))
    upper = (F.lit(1.0) - beta) / alpha
    lower = beta / (F.lit(1.0) - alpha)
    return {"log_lr": llr, "upper_bound": upper, "lower_bound": lower}


def decide(llr: Column, upper: Column, lower: Column) -> Column:
    """SPRT decision from the log ratio and the two bounds, compared in log space."""
    return (F.when(llr >= F.log(upper), "stop_reject_null").when(llr <= F.log(lower), "stop_accept_null")
            .otherwise("continue"))


def sprt_from_sums(sums: DataFrame, experiments: DataFrame, two_sample: bool = False) -> DataFrame:
    """SPRT per experiment from counts and outcome sums per arm (``n_t, s_t, n_c, s_c``)."""
    cat = checked_broadcast(experiments.select("experiment_id", "mde_rel", "alpha", "beta"))
    df = sums.join(cat, "experiment_id")
    m_t = F.try_divide(F.col("s_t"), F.col("n_t"))
    m_c = F.try_divide(F.col("s_c"), F.col("n_c"))
    cols = sprt_columns(F.col("n_t"), m_t, m_c, F.col("n_c"), F.col("mde_rel"), F.col("alpha"), F.col("beta"),
                        two_sample=two_sample)
    return df.select(
        "experiment_id", F.col("n_t").cast("long").alias("n_treatment"), F.col("n_c").cast("long").alias("n_control"),
        m_t.alias("mean_treatment"), m_c.alias("mean_control"), cols["log_lr"].alias("log_lr"),
        cols["upper_bound"].alias("upper_bound"), cols["lower_bound"].alias("lower_bound"),
        decide(cols["log_lr"], cols["upper_bound"], cols["lower_bound"]).alias("decision"))


def arm_sums(obs: DataFrame) -> DataFrame:
    """Per experiment: count and outcome sum of each arm."""
    t = F.col("arm") == "treatment"
    c = F.col("arm") == "control"
    return obs.groupBy("experiment_id").agg(
        F.count(F.when(t, 1)).alias("n_t"), F.sum(F.when(t, F.col("outcome"))).alias("s_t"),
        F.count(F.when(c, 1)).alias("n_c"), F.sum(F.when(c, F.col("outcome"))).alias("s_c"))


def sprt_decision(obs: DataFrame, experiments: DataFrame, two_sample: bool = False) -> DataFrame:
    """The SPRT of every experiment over all its clean observations."""
    return sprt_from_sums(arm_sums(obs), experiments, two_sample)


def sprt_trajectory(obs: DataFrame, experiments: DataFrame, step: int = LOOK_STEP,
                    max_per_arm: int = MAX_PER_ARM, clip: float = LLR_CLIP, two_sample: bool = False) -> DataFrame:
    """Replay logged observations as SPRT looks after every ``step`` per arm.

    Look k uses each arm's first ``k*step`` observations by (observed_at, obs_id); it
    exists while both arms hold that many and ``k*step <= max_per_arm``.  delta and sigma
    use the control mean over all clean observations.  Rows end at the first look whose
    decision is not ``continue``, inclusive.
    """
    obs = obs.persist()
    full = arm_sums(obs).select("experiment_id", F.try_divide("s_c", "n_c").alias("full_mean_c"))
    span = obs.groupBy("experiment_id", "arm").agg(
        F.min(F.col("observed_at").cast("double")).alias("_t0"), F.max(F.col("observed_at").cast("double")).alias("_t1"))
    timed = obs.join(checked_broadcast(span), ["experiment_id", "arm"]).withColumn(
        "_u", (F.col("observed_at").cast("double") - F.col("_t0")) / (F.col("_t1") - F.col("_t0") + F.lit(1.0)))
    first = select_smallest(timed, ["experiment_id", "arm"], "_u", F.least(F.col("_n"), F.lit(max_per_arm)),
                            flag="_keep", order_cols=["obs_id"]).filter("_keep")
    ranked = first.withColumn("rank", F.row_number().over(
        Window.partitionBy("experiment_id", "arm").orderBy("observed_at", "obs_id")))
    per_look = (ranked.withColumn("look", F.ceil(F.col("rank") / step).cast("int"))
                .groupBy("experiment_id", "arm", "look").agg(F.count(F.lit(1)).alias("c"), F.sum("outcome").alias("s")))
    w = Window.partitionBy("experiment_id", "arm").orderBy("look").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_look.withColumn("cn", F.sum("c").over(w)).withColumn("cs", F.sum("s").over(w))
    cum = cum.filter(F.col("cn") == F.col("look") * step)
    t = cum.filter(F.col("arm") == "treatment").select("experiment_id", "look", F.col("cs").alias("s_t"))
    c = cum.filter(F.col("arm") == "control").select("experiment_id", "look", F.col("cs").alias("s_c"))
    looks = t.join(c, ["experiment_id", "look"]).join(checked_broadcast(full), "experiment_id")
    cat = checked_broadcast(experiments.select("experiment_id", "mde_rel", "alpha", "beta"))
    looks = looks.join(cat, "experiment_id")
    n = (F.col("look") * step).cast("double")
    n_eff = n / 2 if two_sample else n
    m_c = F.col("full_mean_c")
    delta = F.col("mde_rel") * m_c
    sigma = F.lit(SPRT_SIGMA_SHARE) * m_c
    mt, mc = F.col("s_t") / n, F.col("s_c") / n
    usable = sigma.isNotNull() & (sigma != 0)
    llr = F.when(usable, n_eff * (delta * (mt - mc) - delta * delta / 2) / (sigma * sigma)).otherwise(F.lit(0.0))
    llr = F.least(F.greatest(llr, F.lit(-clip)), F.lit(clip))
    upper = (F.lit(1.0) - F.col("beta")) / F.col("alpha")
    lower = F.col("beta") / (F.lit(1.0) - F.col("alpha"))
    scored = looks.select("experiment_id", "look", (F.col("look") * step).cast("int").alias("n_per_arm"),
                          llr.alias("log_lr"), decide(llr, upper, lower).alias("decision"))
    stop = Window.partitionBy("experiment_id")
    first_stop = F.min(F.when(F.col("decision") != "continue", F.col("look"))).over(stop)
    out = scored.withColumn("_stop", first_stop).filter(F.col("_stop").isNull() | (F.col("look") <= F.col("_stop")))
    return out.select("experiment_id", "look", "n_per_arm", "log_lr", F.exp("log_lr").alias("lr"), "decision")


def experiment_readout(obs: DataFrame, experiments: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Fixed-horizon readout: arm sizes and means, lift, pooled t-test and planned size reached.

    With ``by`` the readout is made within each group (an income band, say) of every
    experiment, against the experiment's own error rates and minimum effect.
    """
    by = by or []
    m = experiment_moments(obs, by)
    cat = checked_broadcast(experiments.select("experiment_id", "mde_rel", "alpha", "beta"))
    df = m.join(cat, "experiment_id")
    t, p = pooled_t(F.col("n1"), F.col("m1"), F.col("v1"), F.col("n0"), F.col("m0"), F.col("v0"))
    sd_c = F.sqrt(F.col("v0"))
    d = F.try_divide(F.col("mde_rel") * F.col("m0"), sd_c)
    need = required_per_arm(d, F.col("alpha"), F.col("beta"))
    return df.select(
        "experiment_id", *by, F.col("n1").cast("long").alias("n_treatment"),
        F.col("n0").cast("long").alias("n_control"),
        F.col("m1").alias("mean_treatment"), F.col("m0").alias("mean_control"),
        (F.col("m1") - F.col("m0")).alias("lift"),
        F.when(F.col("m0") != 0, (F.col("m1") - F.col("m0")) / F.col("m0")).alias("lift_rel"),
        t.alias("t_stat"), p.alias("p_value"), need.alias("required_per_arm"),
        F.when(need.isNotNull(), F.least("n1", "n0") >= need).alias("reached"))


def experiment_design_report(obs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Control baseline from logged outcomes, required size per arm and whether data suffice."""
    m = experiment_moments(obs)
    cat = checked_broadcast(experiments.select("experiment_id", "mde_rel", "alpha", "beta"))
    df = m.join(cat, "experiment_id")
    sd = F.sqrt(F.col("v0"))
    ok = (F.col("n0") >= 2) & (sd > 0)
    mde_abs = F.col("mde_rel") * F.col("m0")
    need = F.when(ok, required_per_arm(mde_abs / sd, F.col("alpha"), F.col("beta")))
    return df.select(
        "experiment_id", F.col("n0").cast("long").alias("n_control"), F.col("m0").alias("control_mean"),
        F.when(F.col("n0") >= 2, sd).alias("control_sd"), mde_abs.alias("mde_abs"), need.alias("n_per_arm"),
        (need * 2).alias("n_total"),
        F.when(need.isNotNull(), (F.col("n1") >= need) & (F.col("n0") >= need)).alias("enough"))


def split_check(observations: DataFrame, experiments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Whether each experiment's arms can be compared: their sizes against the planned share, and their covariates.

    ``observations`` has experiment_id, account_id and arm (treatment or control).  Accounts seen in
    both arms are counted as switched and left out of the rest.  A small ``p_value`` says that the
    split is not the planned one; it is NULL without a planned share between 0 and 1.  The
    standardized mean differences are NULL where an arm has fewer than two values or none vary.
    """
    seen = observations.groupBy("experiment_id", "account_id").agg(F.min("arm").alias("arm"), F.max("arm").alias("other"))
    rows = seen.join(accounts.select("account_id", "income", "credit_score"), "account_id", "left")
    stayed = F.col("arm") == F.col("other")
    arms = {"t": stayed & (F.col("arm") == "treatment"), "c": stayed & (F.col("arm") == "control")}
    covariates = ("income", "credit_score")
    moments = [function(F.when(chosen, F.col(x))).alias(f"{name}_{arm}_{x}") for arm, chosen in arms.items() for x in covariates
               for name, function in (("mean", F.avg), ("var", F.var_samp), ("n", F.count))]
    found = rows.groupBy("experiment_id").agg(
        F.count_if(arms["t"]).cast("long").alias("n_treatment"), F.count_if(arms["c"]).cast("long").alias("n_control"),
        F.count_if(~stayed).cast("long").alias("n_switched"), *moments)

    def difference(x: str) -> Column:
        spread = F.sqrt((F.col(f"var_t_{x}") + F.col(f"var_c_{x}")) / 2)
        enough = (F.col(f"n_t_{x}") >= 2) & (F.col(f"n_c_{x}") >= 2) & (spread > 0)
        return F.when(enough, (F.col(f"mean_t_{x}") - F.col(f"mean_c_{x}")) / spread).alias(f"smd_{x}")

    planned = checked_broadcast(experiments.select("experiment_id", "treatment_share", "alpha"))
    total, share = F.col("n_treatment") + F.col("n_control"), F.col("treatment_share")
    variance = total * share * (1 - share)
    chi2 = F.when(variance > 0, (F.col("n_treatment") - total * share) ** 2 / variance)
    return (found.join(planned, "experiment_id", "left").withColumn("chi2", chi2).withColumn("p_value", norm_two_sided_p(F.sqrt("chi2")))
            .select("experiment_id", "n_treatment", "n_control", "n_switched", "chi2", "p_value",
                    (F.col("p_value") < F.col("alpha")).alias("mismatch"), *map(difference, covariates)))
