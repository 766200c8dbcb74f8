"""Survival jobs: time to default by assigned arm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from credlift.operators import survival as ops
from credlift.operators.panel import unit_snapshot
from credlift.plans import inputs
from credlift.plans.sql_common import clean_panel_cte
from credlift.session import work_dir
from credlift.sources.tablestore import write_version


def survival_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One right-censored time-to-default row per account."""
    return ops.survival_table(inputs.panel(spark, data_dir))


def _fit(spark: SparkSession, data_dir: str):
    table = ops.survival_table(inputs.panel(spark, data_dir)).persist()
    return table, ops.cox_fit_with_fallback(table)


def cox_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ridge Cox model and store its coefficients with row and event counts."""
    _, model = _fit(spark, data_dir)
    coefs = ops.coefficients(spark, model)
    write_version(coefs, work_dir(spark, "survival_model"), note="cox coefficients")
    return coefs


def hazard_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default hazard ratio of assigned accounts with its 95% Wald interval."""
    _, model = _fit(spark, data_dir)
    return ops.hazard_ratio(ops.coefficients(spark, model))


def baseline_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breslow cumulative baseline hazard at mean covariates, per observed duration."""
    table, model = _fit(spark, data_dir)
    if model is None:
        return spark.createDataFrame([], "duration double, n_at_risk long, n_events long, cumulative_hazard double")
    return ops.baseline_hazard(table, model)


def default_risk_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current account's default risk with and without the limit increase, and the loss it adds."""
    panel = inputs.panel(spark, data_dir)
    table = ops.survival_table(panel).persist()
    model = ops.cox_fit_with_fallback(table)
    if model is None:
        return spark.createDataFrame([], "account_id long, risk_without double, risk_with double, risk_increase double, expected_loss double")
    loss = inputs.offer_terms(spark, data_dir)["loss"]
    return ops.default_risk_uplift(unit_snapshot(panel), ops.baseline_hazard(table, model), model, loss)


def survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model survival curves per assigned arm at mean income and score, from 1 at time 0."""
    table, model = _fit(spark, data_dir)
    if model is None:
        return spark.createDataFrame([], "arm int, duration double, survival double, survival_centered double")
    return ops.survival_curves(ops.baseline_hazard(table, model), model)


def kaplan_meier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier survival curve of time to default per assigned arm."""
    return ops.kaplan_meier(ops.survival_table(inputs.panel(spark, data_dir)))


# --------------------------------------------------------------------------- SQL restatements

TIME_TO_DEFAULT_SQL = f"""WITH {clean_panel_cte()},
g AS (SELECT max(month) AS last FROM clean),
u AS (SELECT account_id, max(defaulted) AS event_observed, min(month) FILTER (WHERE defaulted = 1) AS em,
             arg_min(income, month) FILTER (WHERE income IS NOT NULL) AS income,
             arg_min(credit_score, month) FILTER (WHERE credit_score IS NOT NULL) AS credit_score,
             max(treatment_assigned) AS treatment_assigned FROM clean GROUP BY account_id)
SELECT account_id, income, credit_score, treatment_assigned::INT AS treatment_assigned,
       coalesce(em, g.last)::DOUBLE AS duration, event_observed::INT AS event_observed
FROM u, g
WHERE income IS NOT NULL AND credit_score IS NOT NULL AND treatment_assigned IS NOT NULL
  AND coalesce(em, g.last) > 0"""

PRODUCT_LIMIT_SQL = f"""WITH t AS ({TIME_TO_DEFAULT_SQL}),
p AS (SELECT treatment_assigned AS arm, duration, count(*) AS n, count(*) FILTER (WHERE event_observed = 1) AS d
      FROM t GROUP BY 1, 2),
r AS (SELECT *, sum(n) OVER (PARTITION BY arm ORDER BY duration DESC) AS n_at_risk FROM p)
SELECT arm::INT AS arm, duration, n_at_risk::BIGINT AS n_at_risk, d AS n_events,
       product(1 - d / n_at_risk) OVER (PARTITION BY arm ORDER BY duration ROWS UNBOUNDED PRECEDING) AS survival
FROM r"""
