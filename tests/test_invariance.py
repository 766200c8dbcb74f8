"""Results do not depend on partitioning, and grouped runs equal separate runs per group."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from credlift.operators import did, effects, experiments, fairness, panel
from credlift.plans import inputs
from tests.conftest import data_root


def test_bootstrap_interval_ignores_partitioning(spark, sf001):
    p = inputs.panel(spark, sf001).persist()
    a = did.did_bootstrap_ci(did.account_periods(p), replicates=100).first()
    b = did.did_bootstrap_ci(did.account_periods(p.repartition(13, "month")), replicates=100).first()
    assert (a["ci_lower"], a["ci_upper"]) == pytest.approx((b["ci_lower"], b["ci_upper"]), rel=1e-12)


def test_fairness_interval_ignores_partitioning(spark, sf001):
    from credlift.plans import fairness as plans

    snap = plans.scored_snapshot(spark, sf001)
    th = fairness.median(snap)
    a = fairness.disparity_bootstrap(snap, F.col("score") > th, replicates=50).first()
    b = fairness.disparity_bootstrap(snap.repartition(3), F.col("score") > th, replicates=50).first()
    assert a == b


def test_did_by_segment_equals_separate_runs(spark, sf001):
    p = inputs.panel(spark, sf001).filter(F.col("revenue").isNotNull()).persist()
    seg = did.latest_segment(p)
    units = did.account_periods(p).join(seg, "account_id")
    grouped = {r["segment"]: r["ate"] for r in did.did_effect(did.did_cells(units, by=["segment"]), by=["segment"])
               .collect()}
    for s, ate in grouped.items():
        alone = did.did_effect(did.did_cells(units.filter(F.col("segment") == s))).first()["ate"]
        assert ate == pytest.approx(alone, rel=1e-12)


def test_control_baseline_by_band_equals_filtered(spark, sf001):
    p = inputs.panel(spark, sf001).persist()
    grouped = {r["income_band"]: r for r in experiments.control_baseline(p, by=["income_band"]).collect()}
    one = experiments.control_baseline(p.filter(F.col("income_band") == "low")).first()
    assert grouped["low"]["control_mean"] == pytest.approx(one["control_mean"])
    assert grouped["low"]["n"] == one["n"]


def test_ipw_ignores_partitioning(spark, sf001):
    c = panel.analysis_cohort(inputs.panel(spark, sf001)).persist()
    a = effects.ipw_effect(effects.ipw_weights(effects.propensity_scores(c))).first()["ate"]
    b = effects.ipw_effect(effects.ipw_weights(effects.propensity_scores(c.repartition(11)))).first()["ate"]
    assert a == pytest.approx(b, rel=1e-9)


def test_jobs_handle_odd_rows(spark):
    """Nulls, repeated rows and repeated keys: grains hold and nothing fails."""
    from credlift.plans import did as did_plans
    from credlift.plans import drift as drift_plans
    from credlift.plans import panel as panel_plans
    from credlift.plans import policy as policy_plans
    from credlift.plans import survival as survival_plans

    odd = os.path.join(data_root(), "odd")
    clean = panel_plans.ingest_account_months(spark, odd)
    assert clean.count() == clean.select("account_id", "month").distinct().count()
    acc = panel_plans.ingest_accounts(spark, odd)
    assert acc.count() == acc.select("account_id").distinct().count()
    snap = panel_plans.unit_snapshot(spark, odd)
    assert snap.count() == snap.select("account_id").distinct().count()
    decided = policy_plans.decide_batch(spark, odd)
    assert decided.count() == decided.select("request_id").distinct().count()
    assert did_plans.did_analysis(spark, odd).count() == 1
    assert drift_plans.drift_summary(spark, odd).count() == 1
    assert survival_plans.kaplan_meier(spark, odd).filter((F.col("survival") < 0) | (F.col("survival") > 1)).count() == 0


def test_drift_by_segment_equals_separate_runs(spark, sf001):
    from credlift.operators import drift as drift_ops

    p = inputs.panel(spark, sf001).persist()
    base, cur = p.filter(F.col("month") < 4), p.filter(F.col("month") >= 4)
    feats = ["revenue", "income", "credit_score", "month"]
    grouped = {(r["segment"], r["feature"]): r for r in drift_ops.drift_check_by(
        base.withColumnRenamed("income_band", "segment"), cur.withColumnRenamed("income_band", "segment"),
        ["segment"], feats).collect()}
    alone = {r["feature"]: r for r in drift_ops.drift_check(base.filter(F.col("income_band") == "low"),
                                                             cur.filter(F.col("income_band") == "low"), feats).collect()}
    for f in feats:
        g, a = grouped[("low", f)], alone[f]
        assert g["psi"] == pytest.approx(a["psi"], rel=1e-9, abs=1e-12)
        assert g["drift"] == a["drift"] and g["baseline_mean"] == pytest.approx(a["baseline_mean"])
