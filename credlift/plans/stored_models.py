"""Jobs that score later months with a stored propensity model and watch how it ages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credlift.operators import drift as drift_ops
from credlift.operators import panel as panel_ops
from credlift.operators.effects import PROPENSITY_BOUNDS, propensity_model
from credlift.operators.models import LogisticModel
from credlift.plans import inputs
from credlift.session import shared_dir
from credlift.sources.modelstore import load_model, save_model

COVARIATES = ("income", "credit_score")
MODEL_NAME = "propensity_with_scaling"
# Rows before this month train the model; it scores those from it on.
FIRST_SCORED_MONTH = 8


def _store(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/model_store"


def store_propensity(cohort: DataFrame, root: str) -> str | None:
    """Fit the propensity model and store it with its standardization; the new version, or None without both arms."""
    if cohort.select("treatment_active").distinct().count() < 2:
        return None
    model, design = propensity_model(cohort, COVARIATES)
    moments = panel_ops.column_moments(cohort, list(COVARIATES), sample=False)
    rows = [("", 0.0, 1.0, model.intercept)] + [
        (name, float(moments[name][0]), float(moments[name][1]) + 1e-8, weight) for name, weight in zip(COVARIATES, model.coefficients)]
    design.unpersist()
    params = cohort.sparkSession.createDataFrame(rows, "feature string, mean double, scale double, weight double")
    return save_model(params, root, MODEL_NAME, n_training_rows=model.n_rows, n_features=len(COVARIATES)).version


def score_propensity(rows: DataFrame, root: str, version: str | None = None) -> DataFrame:
    """``rows`` with ``e`` from a stored version (default: the latest); null where a covariate is."""
    params = {r["feature"]: r for r in load_model(rows.sparkSession, root, MODEL_NAME, version).collect()}
    for name in COVARIATES:
        rows = rows.withColumn(f"z_{name}", (F.col(name) - params[name]["mean"]) / params[name]["scale"])
    model = LogisticModel(params[""]["weight"], [params[c]["weight"] for c in COVARIATES], [f"z_{c}" for c in COVARIATES], 0, 0)
    low, high = PROPENSITY_BOUNDS
    chance = model.probability()
    e = F.when(chance.isNotNull(), F.greatest(F.lit(low), F.least(F.lit(high), chance)))
    return rows.withColumn("e", e).drop(*[f"z_{name}" for name in COVARIATES])


def _training_rows(panel: DataFrame) -> DataFrame:
    return panel_ops.analysis_cohort(panel).filter(F.col("month") < FIRST_SCORED_MONTH)


def score_with_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the propensity model of the first treated months and score the later ones with it."""
    panel = inputs.panel(spark, data_dir)
    version = store_propensity(_training_rows(panel), _store(spark))
    later = panel.filter(F.col("month") >= FIRST_SCORED_MONTH)
    if version is None:
        return spark.createDataFrame([], "account_id long, month int, e double, model_version string")
    return score_propensity(later, _store(spark), version).select(
        "account_id", "month", "e", F.lit(version).alias("model_version"))


def stored_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stability of the stored model's scores in each later month against its training rows."""
    panel = inputs.panel(spark, data_dir)
    training = _training_rows(panel)
    version = store_propensity(training, _store(spark))
    if version is None:
        return spark.createDataFrame([], "month int, n_reference long, n_current long, psi double, out_of_range_share double, "
                                         "drift boolean, status string, reference_mean double, current_mean double")

    def scores(rows: DataFrame) -> DataFrame:
        return score_propensity(rows, _store(spark), version).filter("e IS NOT NULL").select(
            "month", F.lit("e").alias("feature"), F.col("e").alias("value"))

    reference, current = scores(training), scores(panel.filter(F.col("month") >= FIRST_SCORED_MONTH))
    profile = drift_ops.checked_broadcast(reference.groupBy("feature").agg(
        F.count("value").alias("n"), F.min("value").alias("min"), F.max("value").alias("max"), F.avg("value").alias("mean")))
    hist = drift_ops.checked_broadcast(drift_ops.histogram(reference.drop("month"), drift_ops.bin_edges(profile)))
    index = drift_ops.psi_from_counts(drift_ops.bin_counts(current, hist, keys=["month"]), hist, keys=["month"])
    means = current.groupBy("month").agg(F.avg("value").alias("current_mean"))
    drift = F.col("psi") > drift_ops.PSI_ALERT
    return (index.join(means, "month").join(profile.select("feature", F.col("n").alias("n_reference"), F.col("mean").alias("reference_mean")), "feature")
            .select("month", "n_reference", F.col("n_current").cast("long"), "psi", "out_of_range_share", drift.alias("drift"),
                    F.when(drift, "warning").otherwise("ok").alias("status"), "reference_mean", "current_mean"))
