"""Ingestion and panel-preparation jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credlift.functions.time import utc_instant
from credlift.operators import panel as ops
from credlift.plans import inputs
from credlift.plans.sql_common import CLEAN_ACCOUNTS_CTE, OFFER1_CTE, clean_panel_cte, nan_sql
from credlift.session import work_dir
from credlift.sources import ingest
from credlift.sources.tablestore import current_partitions, read_latest, read_partitions, write_partitions, write_version

log = logging.getLogger(__name__)

# Loads at or after this instant form the correction delivery merged into the panel.
CORRECTION_CUTOFF = "2026-01-01 00:00:00"


def write_clean_panel(raw: DataFrame, table_root: str, quarantine_root: str) -> DataFrame:
    """Validate a panel delivery, quarantine bad rows and write the clean panel by month."""
    write_version(ingest.quarantine_panel(raw), quarantine_root, note="panel quarantine")
    write_partitions(ingest.clean_panel(raw), table_root, "month", note="clean panel")
    return read_partitions(raw.sparkSession, table_root, "month").select(*ingest.PANEL_COLUMNS)


def ingest_account_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load panel deliveries, quarantine invalid rows, keep the latest valid load per account-month."""
    root = work_dir(spark, "account_months")
    return write_clean_panel(inputs.raw(spark, data_dir, "account_months"), f"{root}/clean", f"{root}/quarantine")


def merge_delivery(spark: SparkSession, table_root: str, delivery: DataFrame, quarantine_root: str) -> DataFrame:
    """Upsert a delivery into the clean panel; the latest valid load per key wins.

    Only the months the delivery touches are read (partition pruning) and rewritten as
    a new version; the others are carried over by reference.  The new months become
    current in one manifest append, so a stop part way through leaves the previous
    table current, and merging the same delivery again yields the same rows.
    """
    write_version(ingest.quarantine_panel(delivery), quarantine_root, note="delivery quarantine")
    valid = ingest.validate_panel(delivery).filter(F.col("reason").isNull()).select(*ingest.PANEL_COLUMNS).persist()
    months = [str(r[0]) for r in valid.select("month").distinct().collect()]
    if months:
        existing = set(current_partitions(spark, table_root))
        touched = [m for m in months if m in existing]
        current = (read_partitions(spark, table_root, "month", touched).select(*ingest.PANEL_COLUMNS)
                   if touched else None)
        rows = valid if current is None else current.unionByName(valid)
        write_partitions(ingest.latest_valid_rows(rows), table_root, "month", note="merged delivery")
    return read_partitions(spark, table_root, "month").select(*ingest.PANEL_COLUMNS)


def merge_panel_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel from loads before the cut-off, then merge the later loads into it."""
    raw = inputs.raw(spark, data_dir, "account_months")
    cutoff = utc_instant(CORRECTION_CUTOFF)
    root = work_dir(spark, "panel_merge")
    write_clean_panel(raw.filter(F.col("loaded_at") < cutoff), f"{root}/clean", f"{root}/quarantine")
    return merge_delivery(spark, f"{root}/clean", raw.filter(F.col("loaded_at") >= cutoff), f"{root}/quarantine")


def ingest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the account table and record how many values each rule nulled."""
    raw = inputs.raw(spark, data_dir, "accounts")
    root = work_dir(spark, "accounts")
    write_version(ingest.account_null_counts(raw), f"{root}/null_counts", note="values nulled per rule")
    write_version(ingest.clean_accounts(raw), f"{root}/clean", note="clean accounts")
    return read_latest(spark, f"{root}/clean").select(*ingest.ACCOUNT_COLUMNS)


def ingest_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate production scores, quarantine non-probabilities, write the clean table."""
    raw = inputs.raw(spark, data_dir, "score_log")
    root = work_dir(spark, "score_log")
    write_version(ingest.quarantine_scores(raw), f"{root}/quarantine", note="score quarantine")
    write_version(ingest.clean_scores(raw), f"{root}/clean", note="clean scores")
    return read_latest(spark, f"{root}/clean").select(
        "account_id", "month", "model_name", "model_version", "score", "scored_at")


def quantile_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five equal-frequency income buckets over the cleaned accounts."""
    out = ops.quantile_bucket(inputs.accounts(spark, data_dir).select("account_id", "income"), "income", 5)
    return out.select("account_id", "income", "bucket", "label")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores (sd + 1e-8) of panel income and credit score."""
    out = ops.standardize(inputs.panel(spark, data_dir), ("income", "credit_score"))
    return out.select("account_id", "month", "z_income", "z_credit_score")


# Coefficients of the treatment-assignment scorecard: intercept, income, credit score.
ASSIGNMENT_SCORECARD = (-0.5, {"income": 0.5, "credit_score": 0.3})


def logistic_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts with the treatment-assignment scorecard (no clipping)."""
    b0, coefs = ASSIGNMENT_SCORECARD
    out = ops.logistic_scorecard(inputs.accounts(spark, data_dir), b0, coefs)
    return out.select("account_id", "score")


def expand_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve account-month rows per account with activity, trend and default flag."""
    return ops.expand_panel(inputs.accounts(spark, data_dir), inputs.panel(spark, data_dir))


def analysis_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows from the first treated month with outcome, treatment and covariates present."""
    return ops.analysis_cohort(inputs.panel(spark, data_dir))


def unit_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's last-month row labelled with whether it ever defaulted."""
    return ops.unit_snapshot(inputs.panel(spark, data_dir))


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, rows, default events and defaulting accounts, with the raw row count."""
    return ops.panel_summary(inputs.panel(spark, data_dir), inputs.raw(spark, data_dir, "account_months"))


def events_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and default events per month, and whether events precede the last month."""
    return ops.events_by_period(inputs.panel(spark, data_dir))


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account counts and covariate means per assigned arm, exposing confounding."""
    return ops.covariate_balance(inputs.accounts(spark, data_dir), inputs.panel(spark, data_dir))


def segment_effect_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured standard-offer effect per account; fails on an unmapped band.

    The population average effect (mean attached effect) is logged and written as a
    one-row side table next to the run's other outputs.
    """
    lookup = ops.segment_effect_lookup(inputs.accounts(spark, data_dir), inputs.standard_offer(spark, data_dir))
    lookup = lookup.persist()
    effect = ops.population_effect(lookup)
    log.info("population average effect: %s", effect)
    side = spark.createDataFrame([(effect,)], "population_effect double")
    write_version(side, work_dir(spark, "segment_effects") + "/population_effect", note="population average effect")
    return lookup


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 70/30 train/test split of snapshot accounts keeping the defaulter share."""
    snap = ops.unit_snapshot(inputs.panel(spark, data_dir)).select("account_id", "ever_default")
    return ops.stratified_split(snap).select("account_id", "ever_default", "split")


def capped_group_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 2,000 panel rows per treatment arm, drawn without replacement."""
    out = ops.capped_group_sample(inputs.panel(spark, data_dir), cap=2000)
    return out.select("account_id", "month", "treatment_active", "revenue")


# --------------------------------------------------------------------------- SQL restatements
# DuckDB statements over the raw tables that compute the same results; tests compare them.


CLEAN_PANEL_SQL = f"""WITH {clean_panel_cte()}
SELECT account_id, month, income, credit_score, income_band, treatment_assigned, treatment_active, revenue,
       defaulted, spending_momentum, loaded_at FROM clean"""

CLEAN_ACCOUNTS_SQL = f"WITH {CLEAN_ACCOUNTS_CTE} SELECT * FROM clean_accounts"

CLEAN_SCORE_LOG_SQL = f"""SELECT DISTINCT account_id, month, model_name, model_version, score, scored_at
FROM score_log WHERE {nan_sql('score')} BETWEEN 0 AND 1"""

INCOME_BUCKETS_SQL = f"""WITH {CLEAN_ACCOUNTS_CTE},
e AS (SELECT quantile_cont(income, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS q FROM clean_accounts WHERE income IS NOT NULL),
b AS (SELECT a.account_id, a.income,
             CASE WHEN a.income IS NOT NULL THEN
               (CASE WHEN a.income > e.q[2] THEN 1 ELSE 0 END) + (CASE WHEN a.income > e.q[3] THEN 1 ELSE 0 END)
             + (CASE WHEN a.income > e.q[4] THEN 1 ELSE 0 END) + (CASE WHEN a.income > e.q[5] THEN 1 ELSE 0 END)
             END AS bucket
      FROM clean_accounts a, e)
SELECT account_id, income, bucket::INT AS bucket,
       ['low', 'medium_low', 'medium', 'medium_high', 'high'][bucket + 1] AS label FROM b"""

PANEL_Z_SCORES_SQL = f"""WITH {clean_panel_cte()},
r AS (SELECT * FROM clean WHERE income IS NOT NULL AND credit_score IS NOT NULL),
m AS (SELECT avg(income) mi, stddev_pop(income) si, avg(credit_score) mc, stddev_pop(credit_score) sc FROM r)
SELECT account_id, month, (income - mi) / (si + 1e-8) AS z_income, (credit_score - mc) / (sc + 1e-8) AS z_credit_score
FROM r, m"""

ASSIGNMENT_SCORECARD_SQL = f"""WITH {CLEAN_ACCOUNTS_CTE},
m AS (SELECT avg(income) mi, stddev_samp(income) si, avg(credit_score) mc, stddev_samp(credit_score) sc
      FROM clean_accounts WHERE income IS NOT NULL AND credit_score IS NOT NULL)
SELECT account_id,
       CASE WHEN income IS NOT NULL AND credit_score IS NOT NULL THEN
         1 / (1 + exp(-(-0.5 + 0.5 * (income - mi) / si + 0.3 * (credit_score - mc) / sc))) END AS score
FROM clean_accounts, m"""

EXPANDED_PANEL_SQL = f"""WITH {clean_panel_cte()},
u AS (SELECT account_id, max(treatment_assigned) AS assigned, coalesce(min(month) FILTER (WHERE defaulted = 1), 12) AS ev
      FROM clean GROUP BY account_id),
a AS (SELECT x.account_id, coalesce(u.assigned, 0) AS assigned, coalesce(u.ev, 12) AS ev
      FROM (SELECT DISTINCT account_id FROM accounts) x LEFT JOIN u USING (account_id))
SELECT account_id, m.month::INT AS month, assigned::INT AS treatment_assigned,
       (CASE WHEN assigned = 1 AND m.month >= 4 THEN 1 ELSE 0 END)::INT AS treatment_active,
       (2 * m.month)::INT AS spending_momentum, (CASE WHEN m.month = ev THEN 1 ELSE 0 END)::INT AS defaulted
FROM a, (SELECT range AS month FROM range(12)) m"""

ANALYSIS_COHORT_SQL = f"""WITH {clean_panel_cte()},
s AS (SELECT min(month) FILTER (WHERE treatment_active = 1) AS start FROM clean)
SELECT account_id, month, income, credit_score, income_band, treatment_active, revenue
FROM clean, s
WHERE (s.start IS NULL OR month >= s.start) AND revenue IS NOT NULL AND treatment_active IS NOT NULL
  AND income IS NOT NULL AND credit_score IS NOT NULL"""

UNIT_SNAPSHOT_SQL = f"""WITH {clean_panel_cte()},
l AS (SELECT max(month) AS last FROM clean),
e AS (SELECT account_id, max(defaulted) AS ever_default FROM clean GROUP BY account_id)
SELECT c.account_id, c.income, c.credit_score, c.income_band, c.treatment_assigned, c.revenue,
       e.ever_default::INT AS ever_default
FROM clean c JOIN l ON c.month = l.last JOIN e USING (account_id)"""

PANEL_COUNTS_SQL = f"""WITH {clean_panel_cte()}
SELECT count(DISTINCT account_id) AS n_accounts, count(*) AS n_rows,
       count(*) FILTER (WHERE defaulted = 1) AS n_events,
       count(DISTINCT account_id) FILTER (WHERE defaulted = 1) AS n_accounts_with_event,
       (SELECT count(*) FROM account_months) AS raw_rows
FROM clean"""

EVENTS_PER_MONTH_SQL = f"""WITH {clean_panel_cte()},
p AS (SELECT month, count(*) AS n_rows, count(*) FILTER (WHERE defaulted = 1) AS n_events FROM clean GROUP BY month),
f AS (SELECT coalesce(min(month) FILTER (WHERE n_events > 0) < max(month), false) AS early_events FROM p)
SELECT month, n_rows, n_events, early_events FROM p, f"""

ARM_COVARIATE_MEANS_SQL = f"""WITH {clean_panel_cte()}, {CLEAN_ACCOUNTS_CTE},
arms AS (SELECT account_id, max(treatment_assigned) AS arm FROM clean GROUP BY account_id),
u AS (SELECT a.account_id, arms.arm, a.income, a.credit_score FROM clean_accounts a JOIN arms USING (account_id))
SELECT 'income' AS feature, arm::INT AS arm, count(income) AS n, avg(income) AS mean FROM u GROUP BY arm
UNION ALL
SELECT 'credit_score', arm::INT, count(credit_score), avg(credit_score) FROM u GROUP BY arm"""

ACCOUNT_EFFECTS_SQL = f"""WITH {CLEAN_ACCOUNTS_CTE}, {OFFER1_CTE}
SELECT a.account_id, a.income_band, o.cate FROM clean_accounts a JOIN offer1 o ON o.segment = a.income_band"""
