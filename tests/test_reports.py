"""Composite jobs: the review queue and the evidence report."""

from __future__ import annotations

from credlift.plans import reports


def test_review_queue_reasons(spark, sf001):
    q = reports.review_queue(spark, sf001).collect()
    assert q, "expected some accounts to need review"
    for r in q:
        assert r["reasons"]
        assert ("high_risk" in r["reasons"]) == (r["risk_score"] is not None and r["risk_score"] > reports.HIGH_RISK)
        marginal = r["expected_niv"] is not None and 0 < r["expected_niv"] <= reports.NIV_MARGIN
        assert ("marginal_value" in r["reasons"]) == marginal
        assert ("fairness_gap" in r["reasons"]) == (r["tpr_gap"] is not None and r["tpr_gap"] > reports.GAP_LIMIT)


def test_evidence_report_sections_and_flags(spark, sf001):
    rows = {(r["section"], r["metric"]): r for r in reports.evidence_report(spark, sf001).collect()}
    sections = {s for s, _ in rows}
    assert sections == {"effects", "did", "fairness", "sensitivity", "survival", "drift", "policy", "governance"}
    hr = rows[("survival", "treatment_hazard_ratio")]["value"]
    violated = rows[("fairness", "tpr_disparity_mitigated")]["flag"] == "violation"
    assert (rows[("governance", "pause")]["value"] == 1.0) == ((hr is not None and hr > 1.5) or violated)
    max_psi = rows[("drift", "max_psi")]["value"]
    assert (rows[("governance", "review")]["value"] == 1.0) == (max_psi > 0.2)
    ipw = rows[("effects", "ipw_ate")]
    assert ipw["ci_lower"] <= ipw["value"] <= ipw["ci_upper"]
    assert abs(ipw["value"] - 86) < abs(rows[("effects", "naive_ate")]["value"] - 86)
