"""Independent NumPy checks of the model fits, and brute-force checks of the exact selections."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from credlift.operators import effects, experiments, models, panel
from credlift.operators.selection import select_smallest
from credlift.plans import inputs


def numpy_logistic(x: np.ndarray, y: np.ndarray, l2: float) -> np.ndarray:
    X = np.column_stack([np.ones(len(x)), x])
    b = np.zeros(X.shape[1])
    pen = np.full(X.shape[1], l2)
    pen[0] = 0
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ b))
        g = X.T @ (y - p) - pen * b
        h = (X * (p * (1 - p))[:, None]).T @ X + np.diag(pen)
        step = np.linalg.solve(h, g)
        b += step
        if np.max(np.abs(step)) < 1e-13:
            break
    return b


def test_logistic_matches_numpy_newton(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 2))
    y = (rng.uniform(size=500) < 1 / (1 + np.exp(-(0.3 + x @ [0.8, -0.5])))).astype(float)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "x1 double, x2 double, y double")
    m = models.fit_logistic(df, ["x1", "x2"], "y", l2=1.0)
    want = numpy_logistic(x, y, 1.0)
    assert [m.intercept, *m.coefficients] == pytest.approx(list(want), abs=1e-9)


def numpy_efron(x, t, e, lam):
    """Penalized Efron partial likelihood maximized by Newton, written directly from the definition."""
    n, p = x.shape
    b = np.zeros(p)

    def terms(b):
        r = np.exp(x @ b)
        ll, g, h = 0.0, np.zeros(p), np.zeros((p, p))
        for tt in np.unique(t[e == 1]):
            dmask = (t == tt) & (e == 1)
            rmask = t >= tt
            d = dmask.sum()
            s0, s1 = r[rmask].sum(), (r[rmask, None] * x[rmask]).sum(0)
            s2 = (r[rmask, None, None] * x[rmask, :, None] * x[rmask, None, :]).sum(0)
            d0, d1 = r[dmask].sum(), (r[dmask, None] * x[dmask]).sum(0)
            d2 = (r[dmask, None, None] * x[dmask, :, None] * x[dmask, None, :]).sum(0)
            ll += (x[dmask] @ b).sum()
            g += x[dmask].sum(0)
            for k in range(d):
                f = k / d
                phi = s0 - f * d0
                m = (s1 - f * d1) / phi
                ll -= math.log(phi)
                g -= m
                h += (s2 - f * d2) / phi - np.outer(m, m)
        return ll - 0.5 * n * lam * b @ b, g - n * lam * b, h + n * lam * np.eye(p)

    for _ in range(100):
        _, g, h = terms(b)
        step = np.linalg.solve(h, g)
        b = b + step
        if np.max(np.abs(step)) < 1e-12:
            break
    _, _, h = terms(b)
    return b, np.sqrt(np.diag(np.linalg.inv(h)))


def test_cox_matches_numpy_efron(spark):
    rng = np.random.default_rng(5)
    n = 400
    x = np.column_stack([rng.integers(0, 2, n), rng.normal(50, 10, n), rng.normal(600, 80, n)]).astype(float)
    t = rng.integers(1, 8, n).astype(float)
    e = (rng.uniform(size=n) < 0.3).astype(int)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(d), int(k)) for (a, b, c), d, k in zip(x, t, e)],
                               "treatment_assigned double, income double, credit_score double, duration double, "
                               "event_observed int")
    m = models.fit_cox(df, ["treatment_assigned", "income", "credit_score"], penalizer=0.1)
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    b, se = numpy_efron(z, t, e, 0.1)
    sd = x.std(0, ddof=1)
    assert m.coef == pytest.approx(list(b / sd), rel=1e-5)
    assert m.se == pytest.approx(list(se / sd), rel=1e-5)


def test_cox_without_events_gives_no_model(spark):
    from credlift.operators.survival import cox_fit_with_fallback

    df = spark.createDataFrame([(0, 1.0, 1.0, 3.0, 0), (1, 2.0, 2.0, 3.0, 0)],
                               "treatment_assigned int, income double, credit_score double, duration double, "
                               "event_observed int")
    assert cox_fit_with_fallback(df) is None


def test_select_smallest_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    # one group holds most rows, as a hot key would
    rows = [(int(g), int(i), float(u)) for i, (g, u) in enumerate(zip(rng.choice([0, 0, 0, 1, 2], 6000),
                                                                      rng.uniform(size=6000)))]
    df = spark.createDataFrame(rows, "g long, id long, u double")
    out = select_smallest(df, ["g"], "u", F.least(F.col("_n"), F.lit(777)), order_cols=["id"]).filter("selected")
    got = {(r["g"], r["id"]) for r in out.collect()}
    want = set()
    for g in {r[0] for r in rows}:
        grp = sorted([r for r in rows if r[0] == g], key=lambda r: (r[2], r[1]))[:777]
        want |= {(r[0], r[1]) for r in grp}
    assert got == want


def test_stratified_split_exact_shares_and_stable(spark, sf001):
    snap = panel.unit_snapshot(inputs.panel(spark, sf001)).select("account_id", "ever_default").persist()
    a = panel.stratified_split(snap)
    counts = {(r[0], r[1]): r[2] for r in a.groupBy("ever_default", "split").count().collect()}
    for label in (0, 1):
        n = counts.get((label, "test"), 0) + counts.get((label, "train"), 0)
        assert abs(counts.get((label, "test"), 0) - round(0.3 * n)) <= 1
    b = panel.stratified_split(snap.repartition(7))
    assert {tuple(r) for r in a.collect()} == {tuple(r) for r in b.collect()}


def test_capped_sample_exact_and_reproducible(spark, sf001):
    p = inputs.panel(spark, sf001).persist()
    s1 = panel.capped_group_sample(p, cap=2000)
    counts = {r[0]: r[1] for r in s1.groupBy("treatment_active").count().collect()}
    valid = {r[0]: r[1] for r in p.filter(F.col("treatment_active").isin(0, 1))
             .dropna(subset=["revenue", "income", "credit_score"]).groupBy("treatment_active").count().collect()}
    assert counts == {k: min(v, 2000) for k, v in valid.items()}
    s2 = panel.capped_group_sample(p.repartition(5), cap=2000)
    assert {(r[0], r[1]) for r in s1.select("account_id", "month").collect()} == \
        {(r[0], r[1]) for r in s2.select("account_id", "month").collect()}


def test_randomize_assignment_within_bounds(spark, sf001):
    acc = inputs.accounts(spark, sf001)
    exps = inputs.experiments(spark, sf001)
    out = experiments.randomize_assignment(acc, exps)
    shares = {r[0]: r[1] for r in exps.select("experiment_id", "treatment_share").collect()}
    n = acc.count()
    for eid, k in out.filter(F.col("arm") == "treatment").groupBy("experiment_id").count().collect():
        p = shares[eid]
        assert abs(k - n * p) <= 4 * math.sqrt(n * p * (1 - p))


def test_ipw_interval_within_tolerance(spark, sf001):
    cohort = panel.analysis_cohort(inputs.panel(spark, sf001)).persist()
    w = effects.ipw_weights(effects.propensity_scores(cohort)).persist()
    ci = effects.ipw_bootstrap_ci(w, replicates=200).first()
    pdf = w.select("treatment_active", "revenue", "weight").toPandas()
    se2 = 0.0
    for arm in (0, 1):
        g = pdf[pdf.treatment_active == arm]
        m = (g.weight * g.revenue).sum() / g.weight.sum()
        se2 += ((g.weight ** 2) * (g.revenue - m) ** 2).sum() / g.weight.sum() ** 2
    se = math.sqrt(se2)
    assert abs(ci["ci_lower"] - (ci["ate"] - 1.959964 * se)) <= 0.6 * se
    assert abs(ci["ci_upper"] - (ci["ate"] + 1.959964 * se)) <= 0.6 * se
    assert ci["ci_lower"] <= ci["ate"] <= ci["ci_upper"]


def test_propensity_matches_numpy(spark, sf001):
    cohort = panel.analysis_cohort(inputs.panel(spark, sf001)).persist()
    got = effects.propensity_scores(cohort).select("account_id", "month", "e").toPandas()
    pdf = cohort.toPandas()
    x = np.column_stack([(pdf.income - pdf.income.mean()) / (pdf.income.std(ddof=0) + 1e-8),
                         (pdf.credit_score - pdf.credit_score.mean()) / (pdf.credit_score.std(ddof=0) + 1e-8)])
    b = numpy_logistic(x, pdf.treatment_active.to_numpy(float), 1.0)
    e = np.clip(1 / (1 + np.exp(-(b[0] + x @ b[1:]))), 0.025, 0.975)
    want = dict(zip(zip(pdf.account_id, pdf.month), e))
    assert max(abs(want[(a, m)] - v) for a, m, v in got.itertuples(index=False)) < 1e-6


def test_recovery_adjusted_beats_naive(spark, sf001):
    """The configured effect averages 86; adjustment should land nearer to it than the naive gap."""
    cohort = panel.analysis_cohort(inputs.panel(spark, sf001)).persist()
    naive = effects.naive_effect(cohort).first()["ate"]
    ipw = effects.ipw_effect(effects.ipw_weights(effects.propensity_scores(cohort))).first()["ate"]
    assert abs(ipw - 86) < abs(naive - 86)


def test_bracketed_quantiles_equal_exact(spark):
    """Forcing the large-group path (limit 0) gives the same values as numpy's linear quantiles."""
    from credlift.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(17)
    vals = np.round(rng.lognormal(3, 1, 20000), 2)  # many ties
    groups = rng.integers(0, 3, 20000)
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, vals)], "g long, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r["g"]: list(r["q"]) for r in exact_quantiles(df, ["g"], "v", probs, small_group_limit=0,
                                                         accuracy=1000).collect()}
    for g in range(3):
        want = np.quantile(vals[groups == g], probs)
        assert got[g] == pytest.approx(list(want), abs=1e-9)


def test_narrowed_bracket_holds_the_ranks(spark):
    """Histogram narrowing from the whole range finds ranks k and k+1 or a small bracket holding them."""
    from credlift.operators.quantiles import narrow_bracket

    rng = np.random.default_rng(5)
    vals = np.concatenate([np.zeros(3000), np.round(rng.lognormal(2, 2, 7000), 3), [1e9]])  # a heavy tie and a far outlier
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    ordered = np.sort(vals)
    for k in (0, 2999, 3000, 5000, 9998, 9999, 10000):
        k1 = min(k + 1, len(vals) - 1)
        lo, hi, below, found = narrow_bracket(df, "v", k, k1, float(vals.min()), float(vals.max()), 0, rank_limit=40)
        if found is not None:
            assert found == (ordered[k], ordered[k1])
        else:
            assert below == int((vals < lo).sum())
            assert lo <= ordered[k] <= hi and lo <= ordered[k1] <= hi
            assert int(((vals >= lo) & (vals <= hi)).sum()) <= 40


def test_quantiles_of_a_large_tie_equal_exact(spark):
    """A quantile that falls inside a block of equal values is read off without ranking the block."""
    from credlift.operators.quantiles import exact_quantiles

    vals = np.concatenate([np.zeros(6000), np.arange(1, 4001, dtype=float)])
    df = spark.createDataFrame([(1, float(v)) for v in vals], "g long, v double")
    probs = [0.1, 0.5, 0.6, 0.61, 0.99]
    got = exact_quantiles(df, ["g"], "v", probs, small_group_limit=0, accuracy=1000).first()
    assert list(got["q"]) == pytest.approx(list(np.quantile(vals, probs)), abs=1e-9)


def test_compare_estimators_recovers_planted_effect(spark, sf001):
    """Naive is biased upward by confounding; IPW and double ML land near the configured mean effect of 86."""
    from credlift.plans import effects as plans

    rows = {r["method"]: r for r in plans.compare_estimators(spark, sf001).collect()}
    assert set(rows) == {"naive", "ipw", "dml"}
    assert rows["naive"]["ci_lower"] is None and rows["ipw"]["p_value"] is None
    for m in ("ipw", "dml"):
        r = rows[m]
        assert r["ci_lower"] <= r["ate"] <= r["ci_upper"]
        assert abs(r["ate"] - 86) < abs(rows["naive"]["ate"] - 86)


def test_cox_warns_with_few_events(spark):
    rows = [(i % 2, float(i), float(600 + i), float(1 + i % 5), 1 if i < 5 else 0) for i in range(60)]
    df = spark.createDataFrame(rows, "treatment_assigned int, income double, credit_score double, duration double, "
                                     "event_observed int")
    with pytest.warns(RuntimeWarning, match="events"):
        m = models.fit_cox(df, ["treatment_assigned", "income", "credit_score"])
    assert m.n_events == 5 and m.warnings


def test_sums_over_ties_match_adding_up():
    first, count = np.array([0.0, 0.0, 0.3, 7.5, 1e3, 1e9, 2.5, 4e6]), np.array([1, 200_000, 24, 25, 5_000, 3, 1, 100_000.0])
    logs, ones, squares = models.tie_sums(first, count)
    for i, (low, n) in enumerate(zip(first, count)):
        x = low + np.arange(1, int(n) + 1)
        assert (logs[i], ones[i], squares[i]) == pytest.approx([math.fsum(part) for part in (np.log(x), 1 / x, 1 / x**2)], rel=1e-12)


def test_dml_by_segment_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    rows = []
    for acct in range(60):
        for month in range(int(rng.integers(1, 5))):
            rows.append((acct, month, float(rng.normal(5, 3)), float(rng.normal(0, 0.5))))
    # odd rows: an account without a segment, and a segment whose treatment residuals are all zero
    rows += [(100, 0, 7.0, 0.4), (101, 0, 3.0, 0.0), (101, 1, -2.0, 0.0)]
    res = spark.createDataFrame(rows, "account_id long, month int, y_res double, t_res double")
    seg_of = {a: ("a" if a % 3 == 0 else "b" if a % 3 == 1 else "c") for a in range(60)}
    seg_of[101] = "flat"
    segments = spark.createDataFrame(sorted(seg_of.items()), "account_id long, segment string")
    got = {r["segment"]: r for r in effects.dml_effect_by_segment(res, segments, replicates=50).collect()}
    assert set(got) == {"a", "b", "c", "flat"}
    for name in ("a", "b", "c"):
        mine = [r for r in rows if seg_of.get(r[0]) == name]
        want = sum(y * t for _, _, y, t in mine) / sum(t * t for _, _, _, t in mine)
        r = got[name]
        assert r["ate"] == pytest.approx(want, rel=1e-12)
        assert r["n_rows"] == len(mine) and r["n_accounts"] == len({m[0] for m in mine})
        assert r["ci_lower"] <= r["ci_upper"] and r["n_replicates"] == 50
    flat = got["flat"]
    assert flat["ate"] is None and flat["n_replicates"] == 0 and flat["n_accounts"] == 1
    again = {r["segment"]: r["ci_lower"] for r in effects.dml_effect_by_segment(res.repartition(7), segments,
                                                                                    replicates=50).collect()}
    assert again["a"] == pytest.approx(got["a"]["ci_lower"], rel=1e-12)
