"""Whole-analysis jobs: the evidence report, the manual review queue and model registration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credlift.operators import did as did_ops
from credlift.operators import drift as drift_ops
from credlift.operators import effects as eff_ops
from credlift.operators import fairness as fair_ops
from credlift.operators import panel as panel_ops
from credlift.operators import policy as pol_ops
from credlift.operators import sensitivity as sens_ops
from credlift.operators import survival as surv_ops
from credlift.plans import inputs
from credlift.plans.effects import coefficient_table
from credlift.plans.fairness import PRODUCTION_SCORE, labelled_units
from credlift.session import shared_dir
from credlift.sources.ingest import TREATMENT_START_MONTH
from credlift.sources.modelstore import registry, save_model

# Escalation rules of the evidence report.
PAUSE_HAZARD_RATIO = 1.5
REVIEW_PSI = 0.2

EVIDENCE_SCHEMA = ("section string, metric string, value double, ci_lower double, ci_upper double, "
                   "flag string")


def evidence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis of the panel as (section, metric, value, interval, flag) rows.

    Every figure is computed here (none is a placeholder), a missing estimate stays
    NULL, and two escalation flags are derived: ``pause`` if the treatment hazard ratio
    exceeds 1.5 or a fairness violation persists after mitigation, ``review`` if any
    panel feature's PSI exceeds 0.2.  The rows are evidence for a human reviewer,
    not a claim of regulatory compliance.
    """
    panel = inputs.panel(spark, data_dir).persist()
    rows = []

    cohort = panel_ops.analysis_cohort(panel).persist()
    naive = eff_ops.naive_effect(cohort).first()
    rows.append(("effects", "naive_ate", naive["ate"], None, None, None))
    ipw = eff_ops.ipw_bootstrap_ci(eff_ops.ipw_weights(eff_ops.propensity_scores(cohort)), replicates=200).first()
    rows.append(("effects", "ipw_ate", ipw["ate"], ipw["ci_lower"], ipw["ci_upper"], None))
    dml = eff_ops.dml_bootstrap_ci(eff_ops.crossfit_residuals(cohort), replicates=200).first()
    rows.append(("effects", "dml_ate", dml["ate"], dml["ci_lower"], dml["ci_upper"], None))

    units = did_ops.account_periods(panel).persist()
    did = did_ops.did_bootstrap_ci(units, replicates=500).first()
    rows.append(("did", "did_att", did["ate"], did["ci_lower"], did["ci_upper"], None))
    placebo = did_ops.did_placebo(panel, replicates=500).first()
    rows.append(("did", "placebo_p_value", placebo["p_value"], None, None,
                 None if placebo["parallel_trends"] is None else ("ok" if placebo["parallel_trends"] else "check")))

    name, version, month = PRODUCTION_SCORE
    scores = inputs.scores(spark, data_dir).filter(
        (F.col("model_name") == name) & (F.col("model_version") == version) & (F.col("month") == month))
    snap = scores.select("account_id", "score").join(labelled_units(panel, month), "account_id").persist()
    before = fair_ops.equalized_odds_audit(snap, replicates=200).first()
    thresholds = fair_ops.group_thresholds(snap)
    after = fair_ops.equalized_odds_audit(snap, thresholds=thresholds, policy="group_thresholds",
                                          replicates=200).first()
    for stage, a in (("initial", before), ("mitigated", after)):
        flag = "violation" if a["violation"] else "ok"
        rows.append(("fairness", f"tpr_disparity_{stage}", a["tpr_disparity"], a["tpr_ci_lower"], a["tpr_ci_upper"],
                     flag))
        rows.append(("fairness", f"fpr_disparity_{stage}", a["fpr_disparity"], a["fpr_ci_lower"], a["fpr_ci_upper"],
                     flag))

    crit = sens_ops.critical_gamma(sens_ops.sensitivity_curve(panel)).first()
    rows.append(("sensitivity", "critical_gamma", crit["critical_gamma"], None, None, crit["band"]))

    table = surv_ops.survival_table(panel).persist()
    model = surv_ops.cox_fit_with_fallback(table)
    hr = surv_ops.hazard_ratio(surv_ops.coefficients(spark, model)).first() if model else None
    rows.append(("survival", "treatment_hazard_ratio", hr["hazard_ratio"] if hr else None,
                 hr["ci_lower"] if hr else None, hr["ci_upper"] if hr else None, hr["direction"] if hr else None))

    base = panel.filter(F.col("month") < TREATMENT_START_MONTH)
    cur = panel.filter(F.col("month") >= TREATMENT_START_MONTH)
    check = drift_ops.drift_check(base, cur, drift_ops.numeric_features(panel)).persist()
    summary = drift_ops.drift_summary(check).first()
    max_psi = check.agg(F.max("psi")).first()[0]
    rows.append(("drift", "n_drifted_features", float(summary["n_drifted"]), None, None,
                 "retrain" if summary["retrain"] else "ok"))
    rows.append(("drift", "max_psi", max_psi, None, None, None))

    terms = inputs.offer_terms(spark, data_dir)
    decisions = pol_ops.apply_policy(inputs.accounts(spark, data_dir),
                                     inputs.standard_offer(spark, data_dir).select("segment", "cate"),
                                     terms["risk"], terms["loss"], terms["cost"])
    pol = pol_ops.policy_summary(decisions).first()
    for metric in ("n_treated", "share_treated", "total_niv", "mean_niv", "treated_mean_niv"):
        v = pol[metric]
        rows.append(("policy", metric, None if v is None else float(v), None, None, None))

    pause = bool((hr and hr["hazard_ratio"] is not None and hr["hazard_ratio"] > PAUSE_HAZARD_RATIO)
                 or after["violation"])
    review = bool(max_psi is not None and max_psi > REVIEW_PSI)
    rows.append(("governance", "pause", 1.0 if pause else 0.0, None, None, "pause" if pause else "ok"))
    rows.append(("governance", "review", 1.0 if review else 0.0, None, None, "review" if review else "ok"))
    for cached in (check, table, snap, units, cohort, panel):
        cached.unpersist()
    return spark.createDataFrame(rows, EVIDENCE_SCHEMA)


# Review rules: a risk above 20%, a net value within this margin above zero, a TPR gap above 0.05.
HIGH_RISK = 0.2
NIV_MARGIN = 10.0
GAP_LIMIT = 0.05


def review_queue(spark: SparkSession, data_dir: str, niv_margin: float = NIV_MARGIN) -> DataFrame:
    """Accounts that need a manual look, each with the reasons that put it there.

    * ``high_risk``: the production default-risk score exceeds 20%;
    * ``marginal_value``: the account would be treated, but its NIV is at most
      ``niv_margin`` above zero, so a small cost or loss change flips the decision;
    * ``fairness_gap``: its band's TPR at the median threshold exceeds the lowest
      band's TPR by more than 0.05.
    """
    panel = inputs.panel(spark, data_dir).persist()
    terms = inputs.offer_terms(spark, data_dir)
    decisions = pol_ops.apply_policy(inputs.accounts(spark, data_dir),
                                     inputs.standard_offer(spark, data_dir).select("segment", "cate"),
                                     terms["risk"], terms["loss"], terms["cost"])
    name, version, month = PRODUCTION_SCORE
    scores = inputs.scores(spark, data_dir).filter(
        (F.col("model_name") == name) & (F.col("model_version") == version) & (F.col("month") == month)) \
        .select("account_id", F.col("score").alias("risk_score"))
    snap = scores.withColumnRenamed("risk_score", "score").join(labelled_units(panel, month), "account_id")
    conf = fair_ops.group_confusion(snap)
    low = conf.agg(F.min("tpr")).first()[0]
    gaps = fair_ops.checked_broadcast(conf.select("segment", (F.col("tpr") - F.lit(low)).alias("tpr_gap")))
    df = decisions.join(scores, "account_id", "left").join(
        gaps, F.coalesce(decisions["income_band"], F.lit("unknown")) == gaps["segment"], "left")
    high = F.coalesce(F.col("risk_score") > HIGH_RISK, F.lit(False))
    marginal = (F.col("expected_niv") > 0) & (F.col("expected_niv") <= niv_margin)
    gap = F.coalesce(F.col("tpr_gap") > GAP_LIMIT, F.lit(False))
    reasons = F.filter(F.array(F.when(high, F.lit("high_risk")), F.when(marginal, F.lit("marginal_value")),
                               F.when(gap, F.lit("fairness_gap"))), lambda r: r.isNotNull())
    return df.select("account_id", "income_band", "risk_score", "expected_niv", "tpr_gap", reasons.alias("reasons")) \
        .filter(F.size("reasons") > 0)


def register_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the propensity and survival models and store each as a new version.

    The store lives in the shared folder and outlasts the run; earlier versions stay
    loadable and the rows returned are this run's versions, now the latest.
    """
    root = f"{shared_dir(spark)}/model_store"
    panel = inputs.panel(spark, data_dir).persist()
    cohort = panel_ops.analysis_cohort(panel).persist()
    model, _ = eff_ops.propensity_model(cohort)
    saved = [save_model(coefficient_table(spark, model, "propensity_model"), root, "propensity_model",
                        n_training_rows=cohort.count(), n_features=2)]
    table = surv_ops.survival_table(panel).persist()
    cox = surv_ops.cox_fit_with_fallback(table)
    if cox is not None:
        saved.append(save_model(surv_ops.coefficients(spark, cox), root, "survival_model",
                                n_training_rows=cox.n_rows, n_features=len(cox.covariates), n_events=cox.n_events))
    versions = [s.version for s in saved]
    return registry(spark, root).filter(F.col("version").isin(versions)).select(
        "model_name", "version", "saved_at", "n_training_rows", "n_features", "n_events", "is_latest")
