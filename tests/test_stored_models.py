"""The stored propensity model against a fresh fit, and the audit by account attributes."""

from __future__ import annotations

from credlift.operators import effects
from credlift.plans import fairness, inputs, stored_models
from credlift.session import work_dir


def test_loaded_scores_equal_fresh_ones_and_earlier_versions_load(spark, sf001):
    training = stored_models._training_rows(inputs.panel(spark, sf001)).persist()
    root = work_dir(spark, "test-models")
    first = stored_models.store_propensity(training, root)
    second = stored_models.store_propensity(training.filter("income < 40000"), root)
    fresh = {(r.account_id, r.month): r.e for r in effects.propensity_scores(training).collect()}
    loaded = {(r.account_id, r.month): r.e for r in stored_models.score_propensity(training, root, first).collect()}
    assert fresh.keys() == loaded.keys() and all(abs(fresh[k] - e) < 1e-9 for k, e in loaded.items())
    latest = {(r.account_id, r.month): r.e for r in stored_models.score_propensity(training, root).collect()}
    assert first != second and any(abs(latest[k] - e) > 1e-4 for k, e in loaded.items())


def test_later_months_are_scored_and_compared(spark, sf001):
    scores = stored_models.score_with_stored_model(spark, sf001).toPandas()
    rows = inputs.panel(spark, sf001).filter("month >= 8")
    assert len(scores) == rows.count() and scores.e.dropna().between(0.025, 0.975).all()
    drift = {r.month: r for r in stored_models.stored_model_drift(spark, sf001).collect()}
    known = scores.dropna(subset="e").groupby("month").e
    assert {m: r.n_current for m, r in drift.items()} == known.count().to_dict()
    assert all(abs(r.current_mean - known.mean()[m]) < 1e-9 and r.psi >= 0 for m, r in drift.items())


def test_attribute_groups_add_up_to_the_same_accounts(spark, sf001):
    found = fairness.fairness_by_attribute(spark, sf001).toPandas()
    totals = found.groupby("attribute")[["n_accounts", "n_defaulters"]].sum()
    assert set(totals.index) == {"region", "employment"}
    assert totals.loc["region"].tolist() == totals.loc["employment"].tolist()
    for _, rows in found.groupby("attribute"):
        for rate in ("tpr", "fpr"):
            for when in ("before", "after"):
                spread = rows[f"{rate}_{when}"].max() - rows[f"{rate}_{when}"].min()
                assert (abs(rows[f"{rate}_gap_{when}"] - spread) < 1e-12).all()
