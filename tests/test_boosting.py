"""Trees on the grid against a row-by-row fit, and the residuals that follow from them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from credlift.operators.boosting import BINS, boosted_mean, cell_of, cut_points
from credlift.operators.effects import crossfit_residuals, dml_effect


@pytest.fixture(scope="module")
def cohort(spark):
    """3,000 made-up accounts with two months each: richer ones are treated more often, and treatment adds 20."""
    draw = np.random.default_rng(8)
    income, score = draw.lognormal(10.5, 0.5, 3000), draw.normal(650, 80, 3000)
    chance = 1 / (1 + np.exp(-(income - 40_000) / 15_000 - (score - 650) / 200))
    treated = draw.random(3000) < chance
    revenue = income / 1000 + np.where(score > 700, 30, 0) + 20 * treated
    return spark.createDataFrame([(i, m, float(income[i]), float(score[i]), int(treated[i]), float(revenue[i] + draw.normal(0, 5)))
                                  for i in range(3000) for m in (4, 5)],
                                 "account_id long, month int, income double, credit_score double, treatment_active int, revenue double").persist()


def test_first_tree_is_the_best_split_of_all_rows():
    draw = np.random.default_rng(1)
    places, weight = np.stack(np.meshgrid(range(6), range(5)), axis=2).reshape(-1, 2), draw.integers(0, 9, 30).astype(float)
    total = weight * draw.normal(0, 3, 30)
    found = boosted_mean(places, weight, total, trees=1, depth=1, step=1.0)

    def error(side: np.ndarray) -> float:
        means = np.where(side, total[side].sum() / weight[side].sum(), total[~side].sum() / weight[~side].sum())
        return (weight * means**2 - 2 * total * means).sum()

    splits = [places[:, c] > cut for c in (0, 1) for cut in range(places[:, c].max())]
    best = min(splits, key=error)
    assert found == pytest.approx(np.where(best, total[best].sum() / weight[best].sum(), total[~best].sum() / weight[~best].sum()))


def test_residuals_agree_with_trees_on_rows(cohort):
    found = crossfit_residuals(cohort).persist()
    assert found.count() == cohort.count()
    data = VectorAssembler(inputCols=["income", "credit_score"], outputCol="features").transform(
        cohort.join(found.select("account_id", "month", "fold", "y_hat", "t_hat"), ["account_id", "month"])).withColumn("t", F.col("treatment_active").cast("double"))
    train, test = data.where("fold = 1"), data.where("fold = 0")
    # this library's step follows half of the squared error's slope, the other one the whole
    outcome = GBTRegressor(labelCol="revenue", maxIter=50, maxDepth=3, stepSize=0.05, predictionCol="y_rows").fit(train)
    chance = GBTClassifier(labelCol="t", maxIter=50, maxDepth=3, stepSize=0.1).fit(train)
    rows = chance.transform(outcome.transform(test)).select("revenue", "y_hat", "y_rows", "t", "t_hat", vector_to_array("probability")[1])
    y, y_hat, y_rows, t, t_hat, t_rows = np.array(rows.collect()).T
    assert np.abs(y_hat - y_rows).mean() < 0.1 * y_rows.std()
    assert np.corrcoef(t_hat, t_rows)[0, 1] > 0.95
    # on accounts that neither has seen, one is as good as the other
    assert ((y - y_hat) ** 2).mean() < 1.05 * ((y - y_rows) ** 2).mean()
    assert ((t - t_hat) ** 2).mean() < 1.05 * ((t - t_rows) ** 2).mean()


def test_effect_is_recovered_and_accounts_stay_in_one_fold(cohort):
    found = crossfit_residuals(cohort).persist()
    assert dml_effect(found).first().ate == pytest.approx(20, abs=2)
    assert found.groupBy("account_id").agg(F.countDistinct("fold").alias("folds")).where("folds > 1").isEmpty()
    sums = F.sum("y_hat"), F.sum("t_hat")
    assert list(crossfit_residuals(cohort.repartition(7, "month")).agg(*sums).first()) == pytest.approx(list(found.agg(*sums).first()))


def test_constant_covariates_and_too_many(spark, cohort):
    same = cohort.withColumn("income", F.lit(1.0))
    assert cut_points(same, ("income",)) == {"income": [1.0]}
    assert same.select(cell_of({"income": [1.0]})).distinct().collect() == [(0,)]
    with pytest.raises(ValueError, match="cells"):
        cell_of(dict.fromkeys("abcd", [0.0]), BINS)
    assert crossfit_residuals(cohort.limit(0)).count() == 0
