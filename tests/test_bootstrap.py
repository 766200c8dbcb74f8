"""Bootstrap intervals against plain NumPy resampling of the same made-up units."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from credlift.operators import did, effects, fairness
from credlift.operators.bootstrap import FULL_SAMPLE, poisson_draws, resampled_sums

REPLICATES = 2000


def resampled(statistic, units: int, seed: int = 1) -> np.ndarray:
    """The statistic over units drawn with replacement."""
    draw = np.random.default_rng(seed)
    return np.array([statistic(draw.integers(0, units, units)) for _ in range(REPLICATES)])


def assert_interval(low: float, high: float, replicates: np.ndarray) -> None:
    expected = np.percentile(replicates, [2.5, 97.5])
    assert [low, high] == pytest.approx(expected, abs=0.12 * (expected[1] - expected[0]))


@pytest.fixture(scope="module")
def accounts():
    """Arm and monthly revenue of 300 accounts; those treated earn about 8 more from month 4 on."""
    draw = np.random.default_rng(11)
    arm = draw.integers(0, 2, 300)
    revenue = draw.normal(50, 10, (300, 1)) + draw.normal(0, 4, (300, 6)) + 8 * np.outer(arm, np.arange(6) >= 4) + np.arange(6)
    return arm, revenue


@pytest.fixture(scope="module")
def panel(spark, accounts):
    arm, revenue = accounts
    return spark.createDataFrame([(i, m, int(arm[i]), float(revenue[i, m])) for i in range(300) for m in range(6)],
                                 "account_id long, month int, treatment_assigned int, revenue double").persist()


def change(accounts, start: int, first: int = 0, last: int = 6):
    arm, revenue = accounts

    def statistic(drawn):
        a, y = arm[drawn], revenue[drawn]
        gain = y[:, start:last].mean(axis=1) - y[:, first:start].mean(axis=1)
        return gain[a == 1].mean() - gain[a == 0].mean()

    return statistic


def test_draws_are_poisson():
    weights = poisson_draws(np.random.default_rng(0).integers(-2**62, 2**62, 2000), 500)
    counts = np.bincount(weights.ravel(), minlength=4) / weights.size
    assert counts[:4] == pytest.approx(np.exp(-1) / np.array([1, 1, 2, 6]), abs=2e-3)
    assert abs(np.corrcoef(weights)[np.triu_indices(500, 1)]).mean() < 0.03  # replicates are independent


def test_sums_by_group_ignore_nulls_and_partitions(spark):
    rows = spark.createDataFrame([(i, "ab"[i % 2], float(i) if i % 3 else None) for i in range(90)], "id long, kind string, x double")
    found = {(r.kind, r.replicate): (r.x, r.n) for r in resampled_sums(
        rows.repartition(5), ["id"], {"x": F.col("x"), "n": F.lit(1)}, 20, "test", by="kind").collect()}
    again = {(r.kind, r.replicate): (r.x, r.n) for r in resampled_sums(
        rows.coalesce(1), ["id"], {"x": F.col("x"), "n": F.lit(1)}, 20, "test", by="kind").collect()}
    assert found == again and len(found) == 42
    assert found["b", FULL_SAMPLE] == (sum(i for i in range(1, 90, 2) if i % 3), 45)


def test_did_interval_and_estimate(panel, accounts):
    row = did.did_bootstrap_ci(did.account_periods(panel), replicates=REPLICATES).first()
    statistic = change(accounts, 4)
    assert row.ate == pytest.approx(statistic(np.arange(300))) and row.n_replicates == REPLICATES
    assert_interval(row.ci_lower, row.ci_upper, resampled(statistic, 300))


def test_placebo_p_values(panel, accounts):
    row = did.did_placebo(panel, lead=2, replicates=REPLICATES).first()
    statistic = change(accounts, 2, last=4)
    estimate, drawn = statistic(np.arange(300)), resampled(statistic, 300)
    assert (row.false_start, row.placebo_ate) == (2, pytest.approx(estimate))
    assert row.p_value == pytest.approx((abs(drawn) >= abs(estimate)).mean(), abs=0.05)
    assert row.p_value_centered == pytest.approx((abs(drawn - estimate) >= abs(estimate)).mean(), abs=0.05)


def test_ipw_interval(spark, accounts):
    arm, revenue = accounts
    weight = np.random.default_rng(2).uniform(0.5, 3, 300)
    rows = spark.createDataFrame([(i, 5, int(arm[i]), float(revenue[i, 5]), float(weight[i])) for i in range(300)],
                                 "account_id long, month int, treatment_active int, revenue double, weight double")

    def statistic(drawn):
        a, y, w = arm[drawn], revenue[drawn, 5], weight[drawn]
        return np.average(y[a == 1], weights=w[a == 1]) - np.average(y[a == 0], weights=w[a == 0])

    row = effects.ipw_bootstrap_ci(rows, replicates=REPLICATES).first()
    assert row.ate == pytest.approx(statistic(np.arange(300)))
    assert_interval(row.ci_lower, row.ci_upper, resampled(statistic, 300))


def test_dml_interval(spark):
    draw = np.random.default_rng(3)
    t = draw.normal(0, 1, (200, 3))
    y = 5 * t + draw.normal(0, 3, (200, 3)) * draw.uniform(0.2, 2, (200, 1))
    rows = spark.createDataFrame([(i, float(a), float(b)) for i in range(200) for a, b in zip(y[i], t[i])], "account_id long, y_res double, t_res double")

    def statistic(drawn):
        return (y[drawn] * t[drawn]).sum() / (t[drawn] ** 2).sum()

    row = effects.dml_bootstrap_ci(rows, replicates=REPLICATES).first()
    assert row.ate == pytest.approx(statistic(np.arange(200)))
    assert_interval(row.ci_lower, row.ci_upper, resampled(statistic, 200))


def test_fairness_disparities_and_verdict(spark):
    draw = np.random.default_rng(4)
    group, label = draw.integers(0, 3, 900), draw.integers(0, 2, 900)
    score = np.clip(0.3 + 0.2 * label + 0.12 * group + draw.normal(0, 0.15, 900), 0, 1)
    rows = spark.createDataFrame([(i, f"g{group[i]}", int(label[i]), float(score[i])) for i in range(900)], "account_id long, segment string, label int, score double")

    def spread(of):
        def statistic(drawn):
            hit, g, y = score[drawn] > 0.5, group[drawn], label[drawn]
            return np.ptp([hit[(g == k) & (y == of)].mean() for k in range(3)])
        return statistic

    row = fairness.equalized_odds_audit(rows, threshold=0.5, replicates=REPLICATES).first()
    assert (row.tpr_disparity, row.fpr_disparity) == pytest.approx([spread(of)(np.arange(900)) for of in (1, 0)])
    assert_interval(row.tpr_ci_lower, row.tpr_ci_upper, resampled(spread(1), 900))
    assert_interval(row.fpr_ci_lower, row.fpr_ci_upper, resampled(spread(0), 900))
    assert row.violation and row.n_replicates == REPLICATES
    even = rows.withColumn("score", F.lit(0.9))
    assert not fairness.equalized_odds_audit(even, threshold=0.5, replicates=50).first().violation
