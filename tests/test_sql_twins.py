"""Every job with a SQL restatement returns the same rows as DuckDB over the raw tables."""

from __future__ import annotations

import pytest

from credlift.plans import did, drift, experiments, panel, policy
from tests.compare import assert_same

CASES = [
    ("ingest_account_months", panel.ingest_account_months, panel.CLEAN_PANEL_SQL),
    ("merge_panel_corrections", panel.merge_panel_corrections, panel.CLEAN_PANEL_SQL),
    ("ingest_accounts", panel.ingest_accounts, panel.CLEAN_ACCOUNTS_SQL),
    ("ingest_score_log", panel.ingest_score_log, panel.CLEAN_SCORE_LOG_SQL),
    ("quantile_bucket", panel.quantile_bucket, panel.INCOME_BUCKETS_SQL),
    ("standardize", panel.standardize, panel.PANEL_Z_SCORES_SQL),
    ("logistic_scorecard", panel.logistic_scorecard, panel.ASSIGNMENT_SCORECARD_SQL),
    ("expand_panel", panel.expand_panel, panel.EXPANDED_PANEL_SQL),
    ("analysis_cohort", panel.analysis_cohort, panel.ANALYSIS_COHORT_SQL),
    ("unit_snapshot", panel.unit_snapshot, panel.UNIT_SNAPSHOT_SQL),
    ("panel_summary", panel.panel_summary, panel.PANEL_COUNTS_SQL),
    ("events_by_period", panel.events_by_period, panel.EVENTS_PER_MONTH_SQL),
    ("covariate_balance", panel.covariate_balance, panel.ARM_COVARIATE_MEANS_SQL),
    ("segment_effect_lookup", panel.segment_effect_lookup, panel.ACCOUNT_EFFECTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, duck, sf001, name, job, sql):
    assert_same(job(spark, sf001), duck.sql(sql))


CASES_2 = [
    ("did_cells", did.did_cells, did.ARM_PERIOD_MEANS_SQL),
    ("did_effect", did.did_effect, did.DID_ESTIMATE_SQL),
    ("did_effect_by_segment", did.did_effect_by_segment, did.BAND_DID_SQL),
    ("policy_from_estimated_effects", did.policy_from_estimated_effects, did.ESTIMATED_EFFECT_POLICY_SQL),
    ("did_event_study", did.did_event_study, did.EVENT_STUDY_SQL),
    ("apply_policy", policy.apply_policy, policy.ACCOUNT_DECISIONS_SQL),
    ("policy_summary", policy.policy_summary, policy.PORTFOLIO_TOTALS_SQL),
    ("policy_by_segment", policy.policy_by_segment, policy.BAND_POLICY_SQL),
    ("gross_vs_net", policy.gross_vs_net, policy.BAND_GROSS_NET_SQL),
    ("best_treatment", policy.best_treatment, policy.BEST_OFFER_SQL),
    ("policy_cost_sweep", policy.policy_cost_sweep, policy.COST_LOSS_GRID_SQL),
    ("decide_batch", policy.decide_batch, policy.REQUEST_DECISIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES_2, ids=[c[0] for c in CASES_2])
def test_job_matches_sql_2(spark, duck, sf001, name, job, sql):
    assert_same(job(spark, sf001), duck.sql(sql))


CASES_3 = [
    ("baseline_profile", drift.baseline_profile, drift.FEATURE_PROFILE_SQL),
    ("baseline_histogram", drift.baseline_histogram, drift.FEATURE_HISTOGRAM_SQL),
    ("psi", drift.psi, drift.FEATURE_PSI_SQL),
    ("drift_check", drift.drift_check, drift.FEATURE_DRIFT_SQL),
    ("drift_by_segment", drift.drift_by_segment, drift.BAND_DRIFT_SQL),
    ("drift_summary", drift.drift_summary, drift.DRIFT_COUNTS_SQL),
    ("score_drift", drift.score_drift, drift.PROPENSITY_SCORE_DRIFT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES_3, ids=[c[0] for c in CASES_3])
def test_job_matches_sql_3(spark, duck, sf001, name, job, sql):
    assert_same(job(spark, sf001), duck.sql(sql))
