"""Fairness jobs on the production default-risk score and on a refitted risk model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from credlift.operators import fairness as ops
from credlift.operators import panel as panel_ops
from credlift.operators.models import fit_logistic
from credlift.plans import inputs
from credlift.plans.sql_common import SNAPSHOT_CTE, clean_panel_cte

UNKNOWN = "unknown"
# The production score audited: default risk, release r2, scored on month 11.
PRODUCTION_SCORE = ("default_risk", "r2", 11)


def labelled_units(panel: DataFrame, month: int) -> DataFrame:
    """Accounts with a clean row in ``month``: that row's band as segment, ever-default as label."""
    label = panel.groupBy("account_id").agg(F.max("defaulted").cast("int").alias("label"))
    rows = panel.filter(F.col("month") == month).select(
        "account_id", F.coalesce("income_band", F.lit(UNKNOWN)).alias("segment"))
    return rows.join(label, "account_id")


def scored_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production scores of the audited release joined to the account's labelled panel row."""
    name, version, month = PRODUCTION_SCORE
    scores = inputs.scores(spark, data_dir).filter(
        (F.col("model_name") == name) & (F.col("model_version") == version) & (F.col("month") == month))
    units = labelled_units(inputs.panel(spark, data_dir), month)
    return scores.select("account_id", "score").join(units, "account_id").persist()


def group_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and TPR/FPR per band for the production risk score at its median."""
    return ops.group_confusion(scored_snapshot(spark, data_dir))


def disparity_bootstrap_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile intervals of the TPR and FPR spreads across bands from 200 resamples."""
    snap = scored_snapshot(spark, data_dir)
    th = ops.median(snap)
    return ops.disparity_bootstrap(snap, F.col("score") > F.lit(th), replicates=200)


def equalized_odds_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """TPR and FPR disparities with intervals and the violation flag, at the median threshold."""
    return ops.equalized_odds_audit(scored_snapshot(spark, data_dir))


def group_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per band, the grid threshold whose TPR is nearest the mean band TPR."""
    return ops.group_thresholds(scored_snapshot(spark, data_dir))


def mitigated_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-band rates and disparities after predicting with each band's own threshold."""
    snap = scored_snapshot(spark, data_dir)
    return ops.mitigated_audit(snap, ops.group_thresholds(snap))


def fairness_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per band, TPR and FPR before and after mitigation and the drop in disparity."""
    snap = scored_snapshot(spark, data_dir)
    before = ops.group_confusion(snap)
    after = ops.mitigated_audit(snap, ops.group_thresholds(snap))
    return ops.fairness_comparison(before, after)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the production risk score against ever-default."""
    return ops.roc_auc(scored_snapshot(spark, data_dir))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and observed default rate in five score-quantile bins."""
    return ops.calibration_bins(scored_snapshot(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin score density for defaulters and non-defaulters, each over its own range."""
    return ops.score_histogram(scored_snapshot(spark, data_dir))


def audit_groups(snapshot: DataFrame, attribute: str) -> DataFrame:
    """Rates of each group before and after mitigation, their gaps, and the audit's verdict before it."""
    before = ops.group_confusion(snapshot)
    after = ops.mitigated_audit(snapshot, ops.group_thresholds(snapshot)).select(
        "segment", "threshold", F.col("tpr").alias("tpr_after"), F.col("fpr").alias("fpr_after"))
    verdict = ops.equalized_odds_audit(snapshot).select("violation")  # one row
    rates = before.select(
        "segment", (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n_accounts"),
        (F.col("tp") + F.col("fn")).alias("n_defaulters"), F.col("tpr").alias("tpr_before"), F.col("fpr").alias("fpr_before"))
    groups = Window.partitionBy(F.lit(0))  # one row per group
    gaps = {f"{rate}_gap_{when}": F.max(f"{rate}_{when}").over(groups) - F.min(f"{rate}_{when}").over(groups)
            for when in ("before", "after") for rate in ("tpr", "fpr")}
    return rates.join(after, "segment").crossJoin(F.broadcast(verdict)).select(
        F.lit(attribute).alias("attribute"), F.col("segment").alias("group_value"), "n_accounts", "n_defaulters", "threshold",
        "tpr_before", "fpr_before", "tpr_after", "fpr_after", *[gap.alias(name) for name, gap in gaps.items()], "violation")


def fairness_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equalized-odds audit of the production risk score by region and by employment."""
    accounts = inputs.accounts(spark, data_dir).select("account_id", "region", "employment")
    snapshot = scored_snapshot(spark, data_dir).drop("segment").join(accounts, "account_id", "left").persist()
    region, employment = (audit_groups(snapshot.withColumn("segment", F.coalesce(name, F.lit(UNKNOWN))), name)
                          for name in ("region", "employment"))
    return region.unionByName(employment)


def risk_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each production run of the default-risk model, judged by the defaults of the four months after it."""
    runs = inputs.scores(spark, data_dir).filter(F.col("model_name") == "default_risk")
    return ops.score_backtest(runs, inputs.panel(spark, data_dir))


# --------------------------------------------------------------------------- refitted model

def risk_scores_of(panel: DataFrame, test_share: float = 0.3) -> DataFrame:
    """Fit a logistic default model on a stratified 70% split of snapshot accounts; score all.

    Missing features are filled with 0; features are standardized with the training
    split's mean and population sd; the fit uses C = 1.  Every account is scored, training
    rows included, and the ``split`` column says which part each row was in, so held-out
    metrics can be taken from the test rows.
    """
    snap = panel_ops.unit_snapshot(panel).fillna(0.0, subset=["income", "credit_score"])
    split = panel_ops.stratified_split(snap.select("account_id", "ever_default"), test_share=test_share)
    df = snap.join(split.select("account_id", "split"), "account_id").persist()
    train = df.filter(F.col("split") == "train")
    m = panel_ops.column_moments(train, ["income", "credit_score"], sample=False)
    for c in ("income", "credit_score"):
        mean, sd = m[c]
        df = df.withColumn(f"z_{c}", (F.col(c) - F.lit(mean)) / F.lit(sd if sd else 1.0))
    train = df.filter(F.col("split") == "train")
    model = fit_logistic(train, ["z_income", "z_credit_score"], "ever_default", l2=1.0)
    return df.select("account_id", F.coalesce("income_band", F.lit(UNKNOWN)).alias("segment"),
                     F.col("ever_default").alias("label"), "split", model.probability().alias("score"))


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit a logistic default model on a stratified 70% split and score every snapshot account."""
    return risk_scores_of(inputs.panel(spark, data_dir))


def fairness_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the risk model, audit equalized odds with intervals, mitigate and compare.

    One row per (stage, segment) with the stage's rates, plus the disparity, its
    interval and the violation flag of that stage on every row.
    """
    scored = risk_scores_of(inputs.panel(spark, data_dir)).persist()
    before = ops.group_confusion(scored)
    audit_before = ops.equalized_odds_audit(scored, replicates=200).first()
    thresholds = ops.group_thresholds(scored)
    after = ops.mitigated_audit(scored, thresholds)
    audit_after = ops.equalized_odds_audit(scored, thresholds=thresholds, policy="group_thresholds",
                                           replicates=200).first()
    auc = ops.roc_auc(scored).first()["auc"]

    def stage(df: DataFrame, name: str, audit) -> DataFrame:
        return df.select(
            F.lit(name).alias("stage"), "segment", "threshold", "tpr", "fpr",
            F.lit(audit["tpr_disparity"]).alias("tpr_disparity"),
            F.lit(audit["tpr_ci_lower"]).cast("double").alias("tpr_ci_lower"),
            F.lit(audit["tpr_ci_upper"]).cast("double").alias("tpr_ci_upper"),
            F.lit(audit["fpr_disparity"]).alias("fpr_disparity"),
            F.lit(audit["fpr_ci_lower"]).cast("double").alias("fpr_ci_lower"),
            F.lit(audit["fpr_ci_upper"]).cast("double").alias("fpr_ci_upper"),
            F.lit(audit["violation"]).alias("violation"), F.lit(auc).cast("double").alias("auc"))

    return stage(before, "initial", audit_before).unionByName(stage(after, "mitigated", audit_after))


# --------------------------------------------------------------------------- SQL restatements

_CONF = """conf AS (
  SELECT segment, th.t AS threshold,
         count(*) FILTER (WHERE score > th.t AND label = 1) AS tp, count(*) FILTER (WHERE score > th.t AND label = 0) AS fp,
         count(*) FILTER (WHERE score <= th.t AND label = 1) AS fn, count(*) FILTER (WHERE score <= th.t AND label = 0) AS tn
  FROM snapshot, (SELECT quantile_cont(score, 0.5) AS t FROM snapshot) th GROUP BY segment, th.t),
rates AS (SELECT *, coalesce(tp / nullif(tp + fn, 0), 0.0) AS tpr, coalesce(fp / nullif(fp + tn, 0), 0.0) AS fpr
          FROM conf)"""

MEDIAN_CONFUSION_SQL = f"""WITH {clean_panel_cte()}, {SNAPSHOT_CTE}, {_CONF}
SELECT segment, threshold, tp, fp, fn, tn, tpr, fpr FROM rates"""

_THRESHOLDS = """target AS (SELECT avg(tpr) AS t FROM rates),
pos AS (SELECT segment, count(*) FILTER (WHERE label = 1) AS n_pos FROM snapshot GROUP BY segment),
grid AS (SELECT p.segment, p.n_pos, g.range AS i, g.range::DOUBLE * 0.02::DOUBLE AS th FROM pos p, range(51) g),
curve AS (SELECT grid.segment, grid.i, grid.th,
                 (SELECT count(*) FROM snapshot s WHERE s.segment = grid.segment AND s.label = 1 AND s.score > grid.th)
                 / (grid.n_pos + 1e-8) AS tpr FROM grid),
chosen AS (SELECT curve.segment, curve.th AS threshold, curve.tpr, target.t AS target_tpr FROM curve, target
           QUALIFY row_number() OVER (PARTITION BY curve.segment ORDER BY abs(curve.tpr - target.t), curve.i) = 1)"""

BAND_THRESHOLDS_SQL = f"""WITH {clean_panel_cte()}, {SNAPSHOT_CTE}, {_CONF}, {_THRESHOLDS}
SELECT segment, threshold, tpr, target_tpr FROM chosen"""

_MITIGATED = """mit AS (
  SELECT s.segment, c.threshold,
         count(*) FILTER (WHERE s.score > c.threshold AND s.label = 1) AS tp,
         count(*) FILTER (WHERE s.score > c.threshold AND s.label = 0) AS fp,
         count(*) FILTER (WHERE s.score <= c.threshold AND s.label = 1) AS fn,
         count(*) FILTER (WHERE s.score <= c.threshold AND s.label = 0) AS tn
  FROM snapshot s JOIN chosen c USING (segment) GROUP BY s.segment, c.threshold),
mrates AS (SELECT *, coalesce(tp / nullif(tp + fn, 0), 0.0) AS tpr, coalesce(fp / nullif(fp + tn, 0), 0.0) AS fpr
           FROM mit),
mfinal AS (SELECT *, max(tpr) OVER () - min(tpr) OVER () AS tpr_disparity,
                  max(fpr) OVER () - min(fpr) OVER () AS fpr_disparity FROM mrates)"""

BAND_THRESHOLD_AUDIT_SQL = f"""WITH {clean_panel_cte()}, {SNAPSHOT_CTE}, {_CONF}, {_THRESHOLDS}, {_MITIGATED}
SELECT segment, threshold, tp, fp, fn, tn, tpr, fpr, tpr_disparity, fpr_disparity FROM mfinal"""

BEFORE_AFTER_RATES_SQL = f"""WITH {clean_panel_cte()}, {SNAPSHOT_CTE}, {_CONF}, {_THRESHOLDS}, {_MITIGATED},
spread AS (SELECT max(tpr) - min(tpr) AS tb, max(fpr) - min(fpr) AS fb FROM rates)
SELECT r.segment, r.tpr AS tpr_before, r.fpr AS fpr_before, m.tpr AS tpr_after, m.fpr AS fpr_after,
       spread.tb - m.tpr_disparity AS tpr_disparity_drop, spread.fb - m.fpr_disparity AS fpr_disparity_drop
FROM rates r LEFT JOIN mfinal m USING (segment), spread"""

SCORE_AUC_SQL = f"""WITH {clean_panel_cte()}, {SNAPSHOT_CTE},
p AS (SELECT score FROM snapshot WHERE label = 1), n AS (SELECT score FROM snapshot WHERE label <> 1)
SELECT (SELECT count(*) FROM p) AS n_pos, (SELECT count(*) FROM n) AS n_neg,
       CASE WHEN (SELECT count(*) FROM p) > 0 AND (SELECT count(*) FROM n) > 0 THEN
         (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) FROM p, n)
         / ((SELECT count(*) FROM p) * (SELECT count(*) FROM n)) END AS auc"""

SCORE_CALIBRATION_SQL = f"""WITH {clean_panel_cte()}, {SNAPSHOT_CTE},
e AS (SELECT quantile_cont(score, [0.2, 0.4, 0.6, 0.8]) AS q FROM snapshot),
b AS (SELECT s.*, ((s.score > e.q[1])::INT + (s.score > e.q[2])::INT + (s.score > e.q[3])::INT
                   + (s.score > e.q[4])::INT) AS bin FROM snapshot s, e)
SELECT bin::INT AS bin, count(*) AS n, avg(score) AS mean_score, avg(label::DOUBLE) AS event_rate FROM b GROUP BY bin"""

_INNER = " + ".join(f"(CASE WHEN r.lo + {i}.0 * r.w <= s.score THEN 1 ELSE 0 END)" for i in range(1, 30))

SCORE_DENSITY_SQL = f"""WITH {clean_panel_cte()}, {SNAPSHOT_CTE},
r0 AS (SELECT label, count(*) AS n, min(score) AS lo, max(score) AS hi FROM snapshot GROUP BY label),
r AS (SELECT label, n, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN lo = hi THEN lo + 0.5 ELSE hi END AS hi,
             ((CASE WHEN lo = hi THEN lo + 0.5 ELSE hi END) - (CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END)) / 30.0 AS w
      FROM r0),
b AS (SELECT s.label, {_INNER} AS bin FROM snapshot s JOIN r USING (label)),
c AS (SELECT label, bin, count(*) AS cnt FROM b GROUP BY label, bin),
g AS (SELECT r.*, x.range AS bin FROM r, range(30) x)
SELECT g.label::INT AS label, g.bin::INT AS bin, g.lo + g.bin * g.w AS bin_lo, g.lo + (g.bin + 1) * g.w AS bin_hi,
       coalesce(c.cnt, 0) AS count, coalesce(c.cnt, 0) / (g.n * g.w) AS density
FROM g LEFT JOIN c USING (label, bin)"""
