"""Distribution functions, approximate quantile tolerance and survival outputs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from credlift.functions.distributions import norm_cdf, norm_ppf, norm_two_sided_p, t_two_sided_p
from credlift.operators import drift, survival
from credlift.plans import experiments as exp_plans
from credlift.plans import inputs


def test_jvm_distribution_functions(spark):
    row = spark.range(1).select(
        norm_cdf(F.lit(1.96)).alias("c"), norm_two_sided_p(F.lit(1.959964)).alias("p"),
        norm_ppf(F.lit(0.975)).alias("z"), t_two_sided_p(F.lit(2.0), F.lit(10.0)).alias("t")).first()
    assert row["c"] == pytest.approx(0.9750021, abs=1e-7)
    assert row["p"] == pytest.approx(0.05, abs=1e-6)
    assert row["z"] == pytest.approx(1.959964, abs=1e-6)
    assert row["t"] == pytest.approx(0.07338803, abs=1e-7)


def test_approx_profile_within_rank_tolerance(spark, sf001):
    base = inputs.panel(spark, sf001).filter(F.col("month") < 4).persist()
    feats = drift.numeric_features(base)
    approx = {r["feature"]: r for r in drift.baseline_profile(base, feats, approx=True).collect()}
    pdf = base.select(*feats).toPandas()
    for f in feats:
        v = np.sort(pdf[f].dropna().to_numpy(float))
        n = len(v)
        for name, p in (("p10", 0.1), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)):
            q = approx[f][name]
            lo, hi = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right") - 1
            target = p * (n - 1)
            assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1, (f, name, q)


def _numpy_breslow(t, e, r):
    out = {}
    cum = 0.0
    for s in np.unique(t):
        cum += e[t == s].sum() / r[t >= s].sum()
        out[float(s)] = cum
    return out


def test_baseline_hazard_and_curves(spark, sf001):
    table = survival.survival_table(inputs.panel(spark, sf001)).persist()
    model = survival.cox_fit_with_fallback(table)
    assert model is not None and model.n_events > 0
    hz = survival.baseline_hazard(table, model).orderBy("duration").collect()
    pdf = table.toPandas()
    x = pdf[model.covariates].to_numpy(float)
    r = np.exp((x - np.array(model.means)) @ np.array(model.coef))
    want = _numpy_breslow(pdf.duration.to_numpy(), pdf.event_observed.to_numpy(), r)
    for row in hz:
        assert row["cumulative_hazard"] == pytest.approx(want[row["duration"]], rel=1e-9)
    curves = survival.survival_curves(survival.baseline_hazard(table, model), model).orderBy("arm", "duration").collect()
    for arm in (0, 1):
        s = [c for c in curves if c["arm"] == arm]
        assert s[0]["duration"] == 0.0 and s[0]["survival"] == 1.0 and s[0]["survival_centered"] == 1.0
        assert all(a["survival"] >= b["survival"] for a, b in zip(s, s[1:]))
    hr = survival.hazard_ratio(survival.coefficients(spark, model)).first()
    b, se = model.coef[0], model.se[0]
    assert hr["hazard_ratio"] == pytest.approx(math.exp(b))
    assert (hr["ci_lower"], hr["ci_upper"]) == pytest.approx((math.exp(b - 1.959964 * se), math.exp(b + 1.959964 * se)))


def test_readout_t_test_matches_pooled_formula(spark, sf001):
    out = exp_plans.experiment_readout(spark, sf001).collect()
    obs = inputs.observations(spark, sf001).toPandas()
    for r in out[:5]:
        g = obs[obs.experiment_id == r["experiment_id"]]
        t1, t0 = g[g.arm == "treatment"].outcome, g[g.arm == "control"].outcome
        n1, n0 = len(t1), len(t0)
        s2 = ((n1 - 1) * t1.var(ddof=1) + (n0 - 1) * t0.var(ddof=1)) / (n1 + n0 - 2)
        t = (t1.mean() - t0.mean()) / math.sqrt(s2 * (1 / n1 + 1 / n0))
        assert r["t_stat"] == pytest.approx(t, rel=1e-9)
        assert 0.0 <= r["p_value"] <= 1.0
        assert r["reached"] == (min(n1, n0) >= r["required_per_arm"])


def test_design_report_sizes(spark, sf001):
    rows = exp_plans.experiment_design_report(spark, sf001).collect()
    for r in rows:
        if r["n_per_arm"] is not None:
            d = r["mde_abs"] / r["control_sd"]
            z = 1.959963984540054 + 0.8416212335729143
            assert r["n_per_arm"] == max(10, math.ceil(2 * z * z / (d * d)))
            assert r["n_total"] == 2 * r["n_per_arm"]


def test_readout_by_segment_adds_up(spark, sf001):
    whole = {r["experiment_id"]: r for r in exp_plans.experiment_readout(spark, sf001).collect()}
    parts = exp_plans.experiment_readout_by_segment(spark, sf001).groupBy("experiment_id").agg(
        F.sum("n_treatment").alias("t"), F.sum("n_control").alias("c")).collect()
    for r in parts:
        assert (r["t"], r["c"]) == (whole[r["experiment_id"]]["n_treatment"], whole[r["experiment_id"]]["n_control"])
