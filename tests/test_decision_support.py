"""Hand cases and laws of the jobs that check policies, scores and experiments against the past."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from credlift.operators import effects, experiments, fairness, survival
from credlift.operators.models import CoxModel
from credlift.plans import effects as effect_plans
from credlift.plans import experiments as experiment_plans
from credlift.plans import policy as policy_plans
from credlift.plans import survival as survival_plans

EFFECTS = "segment string, cate double"


def test_policy_backtest_contains_the_effect(spark, sf001):
    means = {r.policy: r.mean_revenue for r in policy_plans.policy_backtest(spark, sf001).collect()}
    effect = effects.ipw_effect(effect_plans.ipw_weights(spark, sf001)).first().ate
    assert means["treat_all"] - means["treat_none"] == pytest.approx(effect)


def test_score_backtest_by_hand(spark):
    # account 1 defaults in time, 2 never, 3 before the run, 4 after the horizon, 5 is not seen again
    months = {1: range(12), 2: range(12), 3: range(12), 4: range(12), 5: range(4)}
    defaults = {1: 5, 3: 2, 4: 9}
    panel = spark.createDataFrame([(a, m, int(defaults.get(a) == m)) for a, seen in months.items() for m in seen], "account_id long, month int, defaulted int")
    scores = spark.createDataFrame([(a, m, v, s) for a, s in ((1, 0.6), (2, 0.2), (3, 0.9), (4, 0.6), (5, 0.5)) for m, v in ((3, "r1"), (8, "r2"))],
                                   "account_id long, month int, model_version string, score double")
    row = fairness.score_backtest(scores, panel).collect()
    assert len(row) == 1  # the later run's horizon is not over
    assert row[0].asDict() == {
        "model_version": "r1", "month": 3, "n_accounts": 3, "n_defaults": 1, "default_rate": pytest.approx(1 / 3), "mean_score": pytest.approx(1.4 / 3),
        "brier": pytest.approx((0.4**2 + 0.2**2 + 0.6**2) / 3), "auc": pytest.approx(0.75)}
    assert fairness.score_backtest(scores.where("account_id = 2"), panel).first().auc is None


def test_split_check_by_hand(spark):
    arms = [(7, a, "treatment") for a in range(60)] + [(7, a, "control") for a in range(59, 100)] + [(8, 1, "control")]
    observations = spark.createDataFrame(arms * 2, "experiment_id long, account_id long, arm string")
    planned = spark.createDataFrame([(7, 0.5, 0.05), (8, 0.0, 0.05)], "experiment_id long, treatment_share double, alpha double")
    accounts = spark.createDataFrame([(a, float(a % 2 + (a < 59)), None) for a in range(100)], "account_id long, income double, credit_score double")
    found = {r.experiment_id: r for r in experiments.split_check(observations, planned, accounts).collect()}
    row, empty = found[7], found[8]
    chi2 = (59 - 49.5) ** 2 / 24.75
    assert (row.n_treatment, row.n_control, row.n_switched) == (59, 40, 1)
    assert (row.chi2, row.p_value, row.mismatch) == (pytest.approx(chi2), pytest.approx(math.erfc(math.sqrt(chi2 / 2))), False)
    spread = math.sqrt((59 / 58 * (29 / 59) * (30 / 59) + 40 / 39 * 0.25) / 2)
    assert row.smd_income == pytest.approx((1 + 29 / 59 - 0.5) / spread) and row.smd_credit_score is None
    assert (empty.n_control, empty.chi2, empty.p_value, empty.mismatch, empty.smd_income) == (1, None, None, None, None)


def test_split_check_reads_arms_of_every_spelling(spark, sf001):
    found = experiment_plans.experiment_split_check(spark, sf001).agg(F.sum("n_treatment"), F.sum("n_control"), F.count_if("mismatch")).first()
    assert found[0] > 0 and found[1] > 0 and found[2] is not None


def test_campaign_view_shows_the_latest_run(spark, sf001):
    first = policy_plans.campaign_list(spark, sf001).count()
    odd = os.path.join(os.path.dirname(sf001), "sf0.001")
    second = policy_plans.campaign_list(spark, odd).count()
    assert 0 < second < first and spark.table("campaign_list").count() == second


def test_weighted_balance_by_hand(spark):
    rows = [(1, 10.0, 1.0, 5.0), (1, 20.0, 3.0, 5.0), (0, 0.0, 1.0, 5.0), (0, 10.0, 1.0, 5.0), (0, 20.0, 2.0, 5.0)]
    weights = spark.createDataFrame(rows, "treatment_active int, income double, weight double, credit_score double")
    found = {r.feature: tuple(r)[1:] for r in effects.ipw_balance(weights).collect()}
    spread = math.sqrt((50 + 100) / 2)
    assert found["income"] == pytest.approx((5 / spread, (17.5 - 12.5) / spread, 16 / 10, 16 / 6))
    assert found["credit_score"] == (None, None, pytest.approx(1.6), pytest.approx(16 / 6))  # nothing varies
    alone = effects.ipw_balance(weights.where("treatment_active = 1")).where("feature = 'income'").first()
    assert tuple(alone) == ("income", None, None, pytest.approx(1.6), None)


def test_weighting_removes_most_of_the_gap(spark, sf001):
    for row in effect_plans.ipw_balance(spark, sf001).collect():
        assert abs(row.smd_after) < max(0.05, abs(row.smd_before) / 2)


def test_default_risk_uplift_by_hand(spark):
    model = CoxModel(covariates=["treatment_assigned", "income"], coef=[0.5, -0.1], se=[0.1, 0.1], means=[0.5, 3.0], sds=[1.0, 1.0], n_rows=9, n_events=3, iterations=1)
    hazard = spark.createDataFrame([(1.0, 0.1), (11.0, 0.4), (5.0, 0.2)], "duration double, cumulative_hazard double")
    accounts = spark.createDataFrame([(1, 5.0, 600.0), (2, None, 600.0), (3, 5.0, None)], "account_id long, income double, credit_score double")
    found = {r.account_id: tuple(r)[1:] for r in survival.default_risk_uplift(accounts, hazard, model, 500.0).collect()}
    without, treated = (1 - math.exp(-0.4 * math.exp(0.5 * (a - 0.5) - 0.1 * 2.0)) for a in (0, 1))
    assert found == {1: pytest.approx((without, treated, treated - without, 500 * (treated - without))), 2: (None,) * 4, 3: (None,) * 4}


def test_risk_uplift_has_the_sign_of_the_treatment_coefficient(spark, sf001):
    sign = math.copysign(1, survival_plans.cox_fit(spark, sf001).where("covariate = 'treatment_assigned'").first().coef)
    found = survival_plans.default_risk_uplift(spark, sf001).where("risk_increase IS NOT NULL")
    assert found.count() > 0 and found.where(F.col("risk_increase") * sign <= 0).count() == 0
