"""Hand-worked cases from the formulas: boundaries, ties and degenerate inputs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from credlift.operators import did, drift, effects, experiments, fairness, panel, sensitivity, survival


def test_quantile_bucket_ties_and_duplicate_edges(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 2, 2, 3, 4, 5, 6, 7, 8])],
                               "account_id long, income double")
    out = panel.quantile_bucket(df, "income", 5).orderBy("account_id").select("bucket").collect()
    assert [r[0] for r in out] == [0, 0, 0, 0, 2, 2, 3, 3, 4, 4]
    bad = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 1, 1, 1, 2])], "account_id long, income double")
    with pytest.raises(panel.DuplicateEdgesError):
        panel.quantile_bucket(bad, "income", 5)


def test_quantile_bucket_null_income(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, 3.0), (4, 5.0), (5, 7.0), (6, 9.0)],
                               "account_id long, income double")
    out = {r[0]: (r[1], r[2]) for r in panel.quantile_bucket(df, "income", 5).select("account_id", "bucket", "label")
           .collect()}
    assert out[2] == (None, None)
    assert out[1] == (0, "low") and out[6] == (4, "high")


def test_ipw_effect_hand_case(spark):
    rows = [(1, 0, 1, 10.0, 0.5), (2, 0, 1, 20.0, 0.25), (3, 0, 0, 4.0, 0.5), (4, 0, 0, 8.0, 0.75)]
    df = spark.createDataFrame(rows, "account_id long, month int, treatment_active int, revenue double, e double")
    out = effects.ipw_effect(effects.ipw_weights(df)).first()
    assert out["ate"] == pytest.approx(10.0)
    assert (out["n_treated"], out["n_control"]) == (2, 2)


def test_did_effect_hand_case(spark):
    cells = spark.createDataFrame([(1, "pre", 10.0), (1, "post", 25.0), (0, "pre", 8.0), (0, "post", 12.0)],
                                  "arm int, period string, mean_revenue double")
    assert did.did_effect(cells).first()["ate"] == pytest.approx(11.0)


def test_did_effect_empty_cell_is_null(spark):
    cells = spark.createDataFrame([(1, "pre", 10.0), (1, "post", 25.0), (0, "pre", 8.0)],
                                  "arm int, period string, mean_revenue double")
    assert did.did_effect(cells).first()["ate"] is None


def test_did_placebo_untestable_when_false_start_below_one(spark):
    panel_df = spark.createDataFrame([(1, 0, 1, 10.0), (2, 0, 0, 5.0)],
                                     "account_id long, month int, treatment_assigned int, revenue double")
    out = did.did_placebo(panel_df, start_month=2, lead=2).first()
    assert out["p_value"] is None and out["parallel_trends"] is None


def test_did_constant_shift_law(spark, sf001):
    from credlift.plans import inputs

    p = inputs.panel(spark, sf001).persist()
    base = did.did_effect(did.did_cells(did.account_periods(p))).first()["ate"]
    shifted = did.did_effect(did.did_cells(did.account_periods(p.withColumn("revenue", F.col("revenue") + 1000))))
    assert shifted.first()["ate"] == pytest.approx(base, rel=1e-9)


def test_required_sample_size(spark):
    df = spark.createDataFrame([(5.0 / 20.0,), (100.0 / 20.0,)], "d double")
    out = df.select(experiments.required_per_arm(F.col("d"), F.lit(0.05), F.lit(0.2)).alias("n")).collect()
    assert [r[0] for r in out] == [252, 10]


def test_sprt_hand_case(spark):
    obs = spark.createDataFrame([(1, "treatment", 110.0), (1, "treatment", 120.0), (1, "control", 100.0),
                                 (1, "control", 100.0)], "experiment_id long, arm string, outcome double")
    cat = spark.createDataFrame([(1, 0.05, 0.05, 0.2)], "experiment_id long, mde_rel double, alpha double, beta double")
    out = experiments.sprt_decision(obs, cat).first()
    assert out["log_lr"] == pytest.approx(0.3125)
    assert out["upper_bound"] == pytest.approx(16.0)
    assert out["lower_bound"] == pytest.approx(0.210526, abs=1e-6)
    assert out["decision"] == "continue"


def test_sprt_empty_arm_gives_zero(spark):
    obs = spark.createDataFrame([(1, "treatment", 110.0)], "experiment_id long, arm string, outcome double")
    cat = spark.createDataFrame([(1, 0.05, 0.05, 0.2)], "experiment_id long, mde_rel double, alpha double, beta double")
    assert experiments.sprt_decision(obs, cat).first()["log_lr"] == 0.0


def _scored(spark, rows):
    return spark.createDataFrame([(i, s, y, "g") for i, (s, y) in enumerate(rows)],
                                 "account_id long, score double, label int, segment string")


def test_group_confusion_hand_case(spark):
    out = fairness.group_confusion(_scored(spark, [(0.1, 0), (0.5, 1), (0.9, 1)])).first()
    assert (out["tp"], out["fn"], out["tn"], out["fp"]) == (1, 1, 1, 0)


def test_roc_auc_ties_count_half(spark):
    out = fairness.roc_auc(_scored(spark, [(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1)])).first()
    assert out["auc"] == pytest.approx(0.875)


def test_roc_auc_of_clustered_scores_matches_pair_count(spark):
    """Scores packed into a range narrower than one equal-width bucket, with ties, against all-pairs counting."""
    import numpy as np

    rng = np.random.default_rng(23)
    scores = np.round(0.05 + rng.uniform(0, 1e-4, 3000), 9)
    scores[:500] = 0.05  # a block of ties
    labels = (rng.uniform(size=3000) < 0.1 + 2000 * (scores - 0.05)).astype(int)
    pos, neg = scores[labels == 1], scores[labels == 0]
    want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    got = fairness.roc_auc(_scored(spark, [(float(s), int(y)) for s, y in zip(scores, labels)]), buckets=64).first()
    assert got["n_pos"] == len(pos) and got["n_neg"] == len(neg)
    assert got["auc"] == pytest.approx(want, abs=1e-12)


def test_roc_auc_invariant_to_monotone_transform(spark):
    rows = [(0.05 * i, i % 3 == 0) for i in range(1, 20)]
    a = fairness.roc_auc(_scored(spark, [(s, int(y)) for s, y in rows])).first()["auc"]
    b = fairness.roc_auc(_scored(spark, [(s ** 3, int(y)) for s, y in rows])).first()["auc"]
    assert a == pytest.approx(b)


def test_group_thresholds_without_positives_is_zero(spark):
    df = spark.createDataFrame([(1, 0.3, 0, "a"), (2, 0.6, 0, "a"), (3, 0.4, 1, "b"), (4, 0.7, 0, "b")],
                               "account_id long, score double, label int, segment string")
    out = {r["segment"]: r["threshold"] for r in fairness.group_thresholds(df, target_tpr=0.5).collect()}
    assert out["a"] == 0.0


def _curve_for_t(spark, t):
    grid = sensitivity.gamma_grid()
    df = spark.createDataFrame([(float(g), float(t)) for g in grid], "gamma double, t_stat double")
    from credlift.functions.distributions import norm_two_sided_p

    shifted = F.greatest(F.abs("t_stat") - F.log("gamma"), F.lit(0.0))
    return df.select("gamma", norm_two_sided_p(shifted).alias("p_value_adjusted"))


def test_critical_gamma_hand_cases(spark):
    a = sensitivity.critical_gamma(_curve_for_t(spark, 2.5)).first()
    assert a["critical_gamma"] == pytest.approx(1.833333, abs=1e-6) and a["crossed"] and a["band"] == "moderate"
    b = sensitivity.critical_gamma(_curve_for_t(spark, 10.0)).first()
    assert b["critical_gamma"] == pytest.approx(2.5) and not b["crossed"] and b["band"] == "robust"


def test_survival_table_hand_case(spark):
    rows = []
    for m in range(4):
        rows.append((1, m, 1.0, 1.0, 1, 1 if m == 2 else 0))   # a: event in month 2
        rows.append((2, m, 1.0, 1.0, 0, 1 if m == 0 else 0))   # b: event in month 0, dropped
    rows += [(3, 0, 1.0, 1.0, 0, 0), (3, 1, 1.0, 1.0, 0, 0)]  # c: never, leaves after month 1
    df = spark.createDataFrame(rows, "account_id long, month int, income double, credit_score double, "
                                     "treatment_assigned int, defaulted int")
    out = {r["account_id"]: (r["duration"], r["event_observed"]) for r in survival.survival_table(df).collect()}
    assert out == {1: (2.0, 1), 3: (3.0, 0)}


def test_constant_feature_histogram(spark):
    df = spark.createDataFrame([(0.0,)] * 5, "x double")
    h = drift.baseline_histogram(df, ["x"]).orderBy("bin").collect()
    assert h[0]["bin_lo"] == pytest.approx(-0.5) and h[-1]["bin_hi"] == pytest.approx(0.5)
    assert [r["count"] for r in h] == [0, 0, 0, 0, 0, 5, 0, 0, 0, 0]


def test_psi_hand_case(spark):
    base = spark.createDataFrame([(float(v),) for v in range(4)], "x double")
    cur = spark.createDataFrame([(float(v),) for v in range(4, 12)], "x double")
    out = drift.psi(cur, drift.baseline_histogram(base, ["x"]), ["x"]).first()
    assert out["psi"] == pytest.approx(7.820916, abs=1e-6)
    assert out["out_of_range_share"] == 1.0


def _effects(spark, cates):
    bands = ["low", "medium_low", "medium", "medium_high", "high"]
    return spark.createDataFrame(list(zip(bands, [float(c) for c in cates])), "segment string, cate double")


def test_kaplan_meier_monotone(spark, sf001):
    from credlift.plans import survival as plans

    rows = plans.kaplan_meier(spark, sf001).orderBy("arm", "duration").collect()
    for arm in (0, 1):
        s = [r["survival"] for r in rows if r["arm"] == arm]
        assert all(0.0 <= v <= 1.0 for v in s) and all(a >= b for a, b in zip(s, s[1:]))


def test_power_rises_with_n(spark, sf001):
    from credlift.plans import experiments as plans

    rows = plans.power_curve_by_segment(spark, sf001).collect()
    by = {}
    for r in rows:
        by.setdefault(r["segment"], []).append((r["n"], r["power"]))
    for seg, pts in by.items():
        pts.sort()
        assert len(pts) == 100
        powers = [p for _, p in pts]
        assert all(0.025 - 1e-9 <= p <= 1.0 + 1e-9 for p in powers)
        assert all(a <= b + 1e-12 for a, b in zip(powers, powers[1:]))


def test_power_matches_textbook_value():
    from credlift.functions.distributions import t_ppf, upper_tail_power

    assert t_ppf(0.975, 10) == pytest.approx(2.228139, abs=1e-6)
    assert upper_tail_power(0.25, 252, 0.05) == pytest.approx(0.80, abs=0.005)
    assert math.isfinite(upper_tail_power(1.0, 10, 0.05))


def test_two_sample_sprt_halves_equal_arms(spark):
    obs = spark.createDataFrame([(1, "treatment", 110.0), (1, "treatment", 120.0), (1, "control", 100.0),
                                 (1, "control", 100.0)], "experiment_id long, arm string, outcome double")
    cat = spark.createDataFrame([(1, 0.05, 0.05, 0.2)], "experiment_id long, mde_rel double, alpha double, beta double")
    out = experiments.sprt_decision(obs, cat, two_sample=True).first()
    assert out["log_lr"] == pytest.approx(0.3125 / 2)
