"""Difference-in-differences jobs over the clean panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credlift.operators import did as ops
from credlift.operators import policy
from credlift.plans import inputs
from credlift.plans.sql_common import CLEAN_ACCOUNTS_CTE, OFFER1_CTE, clean_panel_cte


def _units(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.account_periods(inputs.panel(spark, data_dir))


def did_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-weighted mean revenue per assigned arm before and after the start month."""
    return ops.did_cells(_units(spark, data_dir))


def did_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DiD effect on the treated from the four cell means."""
    return ops.did_effect(ops.did_cells(_units(spark, data_dir)))


def did_bootstrap_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% percentile interval from 500 account resamples."""
    return ops.did_bootstrap_ci(_units(spark, data_dir), replicates=500)


def did_placebo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placebo DiD with a false start two months early on pre-period rows."""
    return ops.did_placebo(inputs.panel(spark, data_dir), lead=2, replicates=500)


def did_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, interval and placebo test as one record."""
    panel = inputs.panel(spark, data_dir).persist()
    units = ops.account_periods(panel).persist()
    ci = ops.did_bootstrap_ci(units, replicates=500).first()
    placebo = ops.did_placebo(panel, lead=2, replicates=500).first()
    cells = ops.did_effect(ops.did_cells(units)).first()
    units.unpersist()
    panel.unpersist()
    row = [("did", cells["treated_pre"], cells["treated_post"], cells["control_pre"], cells["control_post"],
            ci["ate"], ci["ci_lower"], ci["ci_upper"], ci["n_replicates"], placebo["false_start"],
            placebo["placebo_ate"], placebo["p_value"], placebo["p_value_centered"], placebo["parallel_trends"])]
    schema = ("method string, treated_pre double, treated_post double, control_pre double, control_post double, "
              "ate double, ci_lower double, ci_upper double, n_replicates int, placebo_false_start int, "
              "placebo_ate double, placebo_p_value double, placebo_p_value_centered double, "
              "parallel_trends boolean")
    return spark.createDataFrame(row, schema)


def did_effect_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """DiD effect within each income band."""
    return ops.did_effect_by_segment(inputs.panel(spark, data_dir))


def policy_from_estimated_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard-offer policy with DiD-estimated band effects in place of configured ones."""
    effects = (ops.did_effect_by_segment(inputs.panel(spark, data_dir))
               .filter(F.col("ate").isNotNull()).select("segment", F.col("ate").alias("cate")))
    terms = inputs.offer_terms(spark, data_dir)
    out = policy.apply_policy(inputs.accounts(spark, data_dir), effects, terms["risk"], terms["loss"], terms["cost"])
    return out.select("account_id", "income_band", "cate", "expected_niv", "recommended_treatment")


# --------------------------------------------------------------------------- SQL restatements

_UNIT_PERIODS = """u AS (
  SELECT account_id, max(treatment_assigned) AS arm,
         sum(revenue) FILTER (WHERE month < 4 AND revenue IS NOT NULL) AS pre_sum,
         count(revenue) FILTER (WHERE month < 4) AS pre_n,
         sum(revenue) FILTER (WHERE month >= 4 AND revenue IS NOT NULL) AS post_sum,
         count(revenue) FILTER (WHERE month >= 4) AS post_n
  FROM clean GROUP BY account_id)"""

ARM_PERIOD_MEANS_SQL = f"""WITH {clean_panel_cte()}, {_UNIT_PERIODS},
cells AS (
  SELECT arm::INT AS arm, 'pre' AS period, sum(pre_n) AS n_rows, count(*) FILTER (WHERE pre_n > 0) AS n_accounts,
         sum(pre_sum) / sum(pre_n) AS mean_revenue FROM u GROUP BY arm HAVING sum(pre_n) > 0
  UNION ALL
  SELECT arm::INT, 'post', sum(post_n), count(*) FILTER (WHERE post_n > 0), sum(post_sum) / sum(post_n)
  FROM u GROUP BY arm HAVING sum(post_n) > 0)
SELECT arm, period, n_rows::BIGINT AS n_rows, n_accounts::BIGINT AS n_accounts, mean_revenue FROM cells"""

DID_ESTIMATE_SQL = f"""WITH c AS ({ARM_PERIOD_MEANS_SQL}),
m AS (SELECT max(mean_revenue) FILTER (WHERE arm = 1 AND period = 'pre') AS treated_pre,
             max(mean_revenue) FILTER (WHERE arm = 1 AND period = 'post') AS treated_post,
             max(mean_revenue) FILTER (WHERE arm = 0 AND period = 'pre') AS control_pre,
             max(mean_revenue) FILTER (WHERE arm = 0 AND period = 'post') AS control_post FROM c)
SELECT 'did' AS method, treated_pre, treated_post, control_pre, control_post,
       (treated_post - treated_pre) - (control_post - control_pre) AS ate FROM m"""

BAND_DID_SQL = f"""WITH {clean_panel_cte()},
r AS (SELECT * FROM clean WHERE revenue IS NOT NULL),
seg AS (SELECT account_id, arg_max(income_band, month) AS segment FROM r WHERE income_band IS NOT NULL
        GROUP BY account_id),
arm AS (SELECT account_id, max(treatment_assigned) AS arm FROM r GROUP BY account_id),
x AS (SELECT r.*, seg.segment, arm.arm FROM r JOIN seg USING (account_id) JOIN arm USING (account_id)),
m AS (SELECT segment,
             avg(revenue) FILTER (WHERE arm = 1 AND month >= 4) AS tp, avg(revenue) FILTER (WHERE arm = 1 AND month < 4) AS tq,
             avg(revenue) FILTER (WHERE arm = 0 AND month >= 4) AS cp, avg(revenue) FILTER (WHERE arm = 0 AND month < 4) AS cq
      FROM x GROUP BY segment),
n AS (SELECT segment, count(*) FILTER (WHERE arm = 1) AS n_treated_accounts,
             count(*) FILTER (WHERE arm = 0) AS n_control_accounts
      FROM (SELECT DISTINCT account_id, segment, arm FROM x) GROUP BY segment)
SELECT segment, n_treated_accounts, n_control_accounts, (tp - tq) - (cp - cq) AS ate FROM n JOIN m USING (segment)"""

ESTIMATED_EFFECT_POLICY_SQL = f"""WITH b AS ({BAND_DID_SQL}), {CLEAN_ACCOUNTS_CTE}, {OFFER1_CTE}
SELECT a.account_id, a.income_band, coalesce(b.ate, 0.0) AS cate,
       coalesce(b.ate, 0.0) - t.risk * t.loss - t.cost AS expected_niv,
       coalesce(b.ate, 0.0) - t.risk * t.loss - t.cost > 0 AS recommended_treatment
FROM clean_accounts a CROSS JOIN terms t LEFT JOIN b ON b.segment = a.income_band"""


def estimated_policy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per income band: accounts, share treated and net value when effects are DiD estimates.

    Answers "which bands should get the limit increase, and what is it worth?" from the
    panel alone, with no configured effect table.
    """
    decided = policy_from_estimated_effects(spark, data_dir)
    return policy.policy_by_segment(decided)


def did_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly arm gap in revenue against the pre-period gap: the parallel-trends picture."""
    return ops.event_study(inputs.panel(spark, data_dir))


EVENT_STUDY_SQL = f"""WITH {clean_panel_cte()},
arm AS (SELECT account_id, max(treatment_assigned) AS arm FROM clean GROUP BY account_id),
r AS (SELECT c.month, c.revenue, arm.arm FROM clean c JOIN arm USING (account_id) WHERE c.revenue IS NOT NULL),
pre AS (SELECT avg(revenue) FILTER (WHERE arm = 1) - avg(revenue) FILTER (WHERE arm = 0) AS g FROM r WHERE month < 4),
m AS (SELECT month, avg(revenue) FILTER (WHERE arm = 1) AS treated_mean, avg(revenue) FILTER (WHERE arm = 0) AS control_mean,
             count(*) FILTER (WHERE arm = 1) AS n_treated, count(*) FILTER (WHERE arm = 0) AS n_control FROM r GROUP BY month)
SELECT month, month - 4 AS relative_month, n_treated, n_control, treated_mean, control_mean,
       treated_mean - control_mean AS gap, treated_mean - control_mean - pre.g AS relative_gap
FROM m, pre ORDER BY month"""
