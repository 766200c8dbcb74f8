"""Effect-estimation jobs on the analysis cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credlift.operators import did as did_ops
from credlift.operators import effects as ops
from credlift.operators import panel as panel_ops
from credlift.plans import inputs
from credlift.session import work_dir
from credlift.sources.tablestore import write_version


def cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis cohort, persisted because every estimator reads it more than once."""
    return panel_ops.analysis_cohort(inputs.panel(spark, data_dir)).persist()


def naive_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference in mean revenue between treated and untreated cohort rows, with a pooled t-test."""
    return ops.naive_effect(cohort(spark, data_dir))


def coefficient_table(spark: SparkSession, model, name: str) -> DataFrame:
    """A fitted logistic model as rows of (model, term, coefficient) with training sizes."""
    rows = [(name, "intercept", model.intercept, model.n_rows, len(model.features))]
    rows += [(name, f, b, model.n_rows, len(model.features)) for f, b in zip(model.features, model.coefficients)]
    return spark.createDataFrame(rows, "model string, term string, coefficient double, n_training_rows long, "
                                       "n_features int")


def propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the propensity model, store its coefficients and score every cohort row."""
    c = cohort(spark, data_dir)
    model, design = ops.propensity_model(c)
    write_version(coefficient_table(spark, model, "propensity"), work_dir(spark, "propensity_model"),
                  note="propensity coefficients")
    return ops.propensity_scores(c, model=model, design=design)


def ipw_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-probability weights of every cohort row, clipped to [0.1, 100]."""
    c = cohort(spark, data_dir)
    return ops.ipw_weights(ops.propensity_scores(c))


def ipw_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-normalized IPW effect of the limit increase on revenue."""
    c = cohort(spark, data_dir)
    return ops.ipw_effect(ops.ipw_weights(ops.propensity_scores(c)))


def ipw_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized income and credit-score gaps between the arms before and after weighting."""
    c = cohort(spark, data_dir)
    return ops.ipw_balance(ops.ipw_weights(ops.propensity_scores(c, keep=("income", "credit_score"))))


def ipw_bootstrap_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% percentile interval of the IPW effect from 200 row resamples, weights fixed."""
    c = cohort(spark, data_dir)
    return ops.ipw_bootstrap_ci(ops.ipw_weights(ops.propensity_scores(c)), replicates=200)


def crossfit_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-fold cross-fitted revenue and treatment residuals from boosted trees."""
    return ops.crossfit_residuals(cohort(spark, data_dir))


def dml_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double-ML effect: the residual-on-residual slope over the cross-fitted cohort."""
    return ops.dml_effect(ops.crossfit_residuals(cohort(spark, data_dir)))


def dml_bootstrap_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile interval of the double-ML effect from 200 account resamples of fixed residuals."""
    return ops.dml_bootstrap_ci(ops.crossfit_residuals(cohort(spark, data_dir)), replicates=200)


def cate_by_segment_dml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double-ML effect within each income band, with 200-replicate account-bootstrap intervals.

    A second estimate of the band effects besides the DiD one: the cross-fitted
    residuals of the whole cohort are split by each account's band (its latest
    non-null band in the clean panel, as for the DiD band effects).
    """
    panel = inputs.panel(spark, data_dir)
    res = ops.crossfit_residuals(panel_ops.analysis_cohort(panel).persist())
    return ops.dml_effect_by_segment(res, did_ops.latest_segment(panel), replicates=200)


def compare_estimators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive, IPW and double-ML estimates with intervals, over one persisted cohort.

    A field an estimator does not produce (the naive method's interval, the others'
    p-value) is NULL rather than zero.
    """
    c = cohort(spark, data_dir)
    naive = ops.naive_effect(c).first()
    ipw = ops.ipw_bootstrap_ci(ops.ipw_weights(ops.propensity_scores(c)), replicates=200).first()
    dml = ops.dml_bootstrap_ci(ops.crossfit_residuals(c), replicates=200).first()
    rows = [("naive", naive["ate"], None, None, naive["p_value"], naive["n_treated"] + naive["n_control"]),
            ("ipw", ipw["ate"], ipw["ci_lower"], ipw["ci_upper"], None, None),
            ("dml", dml["ate"], dml["ci_lower"], dml["ci_upper"], None, None)]
    n = c.count()
    c.unpersist()
    rows = [(m, a, lo, hi, p, n) for m, a, lo, hi, p, _ in rows]
    return spark.createDataFrame(rows, "method string, ate double, ci_lower double, ci_upper double, "
                                       "p_value double, n_rows long")
