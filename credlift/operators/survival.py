"""Time to default: survival table, Cox model, baseline hazard, curves and Kaplan-Meier.

Every estimator reduces the accounts to one row per distinct duration (or per arm and
duration) before any running sum, so windows run over a few rows per period, never
over accounts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

import numpy as np

from credlift.operators.models import CoxModel, FitError, NoDataError, fit_cox

COVARIATES = ["treatment_assigned", "income", "credit_score"]
Z_975 = 1.959964


def survival_table(panel: DataFrame, censor: str = "panel") -> DataFrame:
    """One right-censored row per account: first event month, or the censoring month.

    ``censor="panel"`` censors every account without an event at the panel's last month
    (accounts that left early included); ``censor="unit"`` uses the account's own last
    month.  Covariates come from the earliest month where they are non-null.  Accounts
    with a missing value or a duration of 0 or less are dropped.
    """
    month = F.col("month")
    agg = panel.groupBy("account_id").agg(
        F.max("defaulted").alias("event_observed"),
        F.min(F.when(F.col("defaulted") == 1, month)).alias("event_month"),
        F.max(month).alias("own_last"),
        F.min_by(F.col("income"), F.when(F.col("income").isNotNull(), month)).alias("income"),
        F.min_by(F.col("credit_score"), F.when(F.col("credit_score").isNotNull(), month)).alias("credit_score"),
        F.max("treatment_assigned").alias("treatment_assigned")).persist()
    # the accounts' last months tell the panel's, so the panel is read once
    censor_at = F.lit(agg.agg(F.max("own_last")).first()[0]) if censor == "panel" else F.col("own_last")
    duration = F.coalesce(F.col("event_month"), censor_at).cast("double")
    out = agg.select("account_id", "income", "credit_score", F.col("treatment_assigned").cast("int"),
                     duration.alias("duration"), F.col("event_observed").cast("int"))
    return out.dropna(subset=["income", "credit_score", "treatment_assigned", "duration", "event_observed"]) \
        .filter(F.col("duration") > 0)


def cox_fit_with_fallback(table: DataFrame, covariates: list[str] | None = None,
                          penalizer: float = 0.1) -> CoxModel | None:
    """Fit the full model; if it fails, refit on treatment alone; None without rows or events."""
    covariates = covariates or COVARIATES
    failures = (FitError, ArithmeticError, np.linalg.LinAlgError)
    try:
        return fit_cox(table, covariates, penalizer=penalizer)
    except NoDataError:
        return None
    except failures:
        try:
            return fit_cox(table, covariates[:1], penalizer=penalizer)
        except failures:
            return None


def coefficients(spark, model: CoxModel | None) -> DataFrame:
    """A Cox model as one row per covariate (no rows without a model)."""
    schema = "covariate string, coef double, se double, hazard_ratio double, n_rows long, n_events long"
    if model is None:
        return spark.createDataFrame([], schema)
    rows = [(c, b, s, math.exp(b), model.n_rows, model.n_events) for c, b, s in zip(model.covariates, model.coef,
                                                                                      model.se)]
    return spark.createDataFrame(rows, schema)


def hazard_ratio(coefs: DataFrame, covariate: str = "treatment_assigned") -> DataFrame:
    """Hazard ratio of one covariate with its 95% Wald interval and a plain reading."""
    row = coefs.filter(F.col("covariate") == covariate)
    hr = F.exp("coef")
    return row.select(hr.alias("hazard_ratio"), F.exp(F.col("coef") - F.lit(Z_975) * F.col("se")).alias("ci_lower"),
                      F.exp(F.col("coef") + F.lit(Z_975) * F.col("se")).alias("ci_upper"),
                      F.when(hr > 1, "increases").when(hr < 1, "decreases").otherwise("no effect").alias("direction"),
                      (F.lit(100.0) * F.abs(hr - 1)).alias("percent_change"))


def _risk(model: CoxModel, centred: bool = True) -> F.Column:
    eta = F.lit(0.0)
    for c, b, m in zip(model.covariates, model.coef, model.means):
        x = F.col(c) - F.lit(m) if centred else F.col(c)
        eta = eta + F.lit(b) * x
    return F.exp(eta)


def baseline_hazard(table: DataFrame, model: CoxModel) -> DataFrame:
    """Breslow cumulative hazard at mean covariates at every distinct duration."""
    per = table.groupBy("duration").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("event_observed") == 1).alias("d"),
                                        F.sum(_risk(model)).alias("r"))
    desc = Window.orderBy(F.desc("duration")).rowsBetween(Window.unboundedPreceding, 0)
    asc = Window.orderBy("duration").rowsBetween(Window.unboundedPreceding, 0)
    # windows over one row per distinct duration
    at_risk = per.withColumn("n_at_risk", F.sum("n").over(desc)).withColumn("r_at_risk", F.sum("r").over(desc))
    inc = F.col("d") / F.col("r_at_risk")
    return at_risk.withColumn("cumulative_hazard", F.sum(inc).over(asc)).select(
        "duration", F.col("n_at_risk").cast("long"), F.col("d").cast("long").alias("n_events"), "cumulative_hazard")


def default_risk_uplift(accounts: DataFrame, hazard: DataFrame, model: CoxModel, loan_loss: float) -> DataFrame:
    """Each account's modelled default risk over the observed time, without and with the treatment.

    Both risks use the account's own income and credit score, whatever its real arm; the
    difference times ``loan_loss`` is the loss that the treatment adds.  All four figures
    are NULL where income or credit score is.  ``hazard`` comes from ``baseline_hazard``.
    """
    total = hazard.agg(F.max_by("cumulative_hazard", "duration")).first()[0]  # the hazard has one row per duration
    known = F.col("income").isNotNull() & F.col("credit_score").isNotNull()

    def risk(arm: int) -> F.Column:
        eta = F.lit(0.0)
        for c, b, m in zip(model.covariates, model.coef, model.means):
            eta = eta + F.lit(b) * ((F.lit(float(arm)) if c == "treatment_assigned" else F.col(c)) - F.lit(m))
        return F.when(known, -F.expm1(-F.lit(total) * F.exp(eta)))

    risks = accounts.select("account_id", risk(0).alias("risk_without"), risk(1).alias("risk_with"))
    increase = F.col("risk_with") - F.col("risk_without")
    return risks.select("*", increase.alias("risk_increase"), (increase * F.lit(loan_loss)).alias("expected_loss"))


def survival_curves(hazard: DataFrame, model: CoxModel) -> DataFrame:
    """Model survival per assigned arm at mean income and score, uncentred and centred, from S(0) = 1."""
    means = dict(zip(model.covariates, model.means))
    coef = dict(zip(model.covariates, model.coef))
    rows = []
    for arm in (0, 1):
        x = {"treatment_assigned": float(arm), "income": means.get("income", 0.0),
             "credit_score": means.get("credit_score", 0.0)}
        raw = sum(coef[c] * x[c] for c in model.covariates)
        cen = sum(coef[c] * (x[c] - means[c]) for c in model.covariates)
        rows.append((arm, math.exp(raw), math.exp(cen)))
    arms = F.array(*[F.struct(F.lit(a).alias("arm"), F.lit(rr).alias("rr"), F.lit(rc).alias("rc"))
                     for a, rr, rc in rows])
    curves = hazard.select("duration", "cumulative_hazard", F.explode(arms).alias("a")).select(
        "duration", "cumulative_hazard", "a.*")
    body = curves.select("arm", "duration", F.exp(-F.col("cumulative_hazard") * F.col("rr")).alias("survival"),
                         F.exp(-F.col("cumulative_hazard") * F.col("rc")).alias("survival_centered"))
    origin = hazard.sparkSession.createDataFrame([(a, 0.0, 1.0, 1.0) for a, _, _ in rows],
                                                 "arm int, duration double, survival double, survival_centered double")
    return origin.unionByName(body)


def kaplan_meier(table: DataFrame, arm: str = "treatment_assigned") -> DataFrame:
    """Product-limit survival per arm: prod over durations s <= t of (1 - d(s)/n(s))."""
    per = table.groupBy(F.col(arm).cast("int").alias("arm"), "duration").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("event_observed") == 1).alias("d"))
    desc = Window.partitionBy("arm").orderBy(F.desc("duration")).rowsBetween(Window.unboundedPreceding, 0)
    asc = Window.partitionBy("arm").orderBy("duration").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = per.withColumn("n_at_risk", F.sum("n").over(desc))
    factor = F.lit(1.0) - F.col("d") / F.col("n_at_risk")
    # ln(0) is NULL in Spark, so a factor of 0 is tracked separately and zeroes the product
    logs = at_risk.withColumn("lf", F.when(factor > 0, F.log(factor)).otherwise(F.lit(0.0))) \
        .withColumn("zero", F.when(factor <= 0, 1).otherwise(0))
    out = logs.withColumn("cl", F.sum("lf").over(asc)).withColumn("cz", F.sum("zero").over(asc))
    return out.select("arm", "duration", F.col("n_at_risk").cast("long"), F.col("d").cast("long").alias("n_events"),
                      F.when(F.col("cz") > 0, F.lit(0.0)).otherwise(F.exp("cl")).alias("survival"))
