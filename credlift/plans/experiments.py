"""Experiment jobs: design from panel history, assignment, readouts and sequential tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credlift.operators import experiments as ops
from credlift.functions.distributions import z_value
from credlift.plans import inputs
from credlift.plans.sql_common import CLEAN_OBSERVATIONS_CTE, clean_panel_cte
from credlift.sources.dims import checked_broadcast
from credlift.sources.ingest import fold_arm


def experiment_split_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each experiment split its accounts as planned, and into comparable arms.

    Every observation tells an account's arm, also one whose outcome or time is of no use.
    """
    seen = inputs.raw(spark, data_dir, "experiment_observations").withColumn("arm", fold_arm(F.col("arm")))
    return ops.split_check(seen.filter(F.col("arm").isin("treatment", "control")), inputs.experiments(spark, data_dir), inputs.accounts(spark, data_dir))


def control_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sd of pre-period control revenue and the absolute minimum detectable effect."""
    return ops.control_baseline(inputs.panel(spark, data_dir))


def sample_size_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts needed per arm and in total for a two-arm revenue test, per income band."""
    return ops.sample_size_by_segment(inputs.panel(spark, data_dir))


def power_curve_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power of the two-arm revenue test at 10..4,960 accounts per arm, per income band."""
    sizes = ops.sample_size_by_segment(inputs.panel(spark, data_dir))
    return ops.power_curve(sizes)


def randomize_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible treatment or control arm for every (experiment, account)."""
    return ops.randomize_assignment(inputs.accounts(spark, data_dir), inputs.experiments(spark, data_dir))


def sprt_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential probability ratio test of every experiment over all its clean observations."""
    return ops.sprt_decision(inputs.observations(spark, data_dir), inputs.experiments(spark, data_dir))


def sprt_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay of each experiment as SPRT looks every 10 per arm, up to the first crossing."""
    return ops.sprt_trajectory(inputs.observations(spark, data_dir), inputs.experiments(spark, data_dir))


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-horizon readout per experiment: arm sizes and means, lift, t-test, size reached."""
    return ops.experiment_readout(inputs.observations(spark, data_dir), inputs.experiments(spark, data_dir))


def experiment_readout_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each experiment's readout within each income band of its accounts ('unknown' without one).

    Observations join the cleaned accounts on account id (a broadcast while the account
    table is within the size limit, a shuffle join beyond it).
    """
    bands = inputs.accounts(spark, data_dir).select(
        "account_id", F.coalesce("income_band", F.lit("unknown")).alias("segment"))
    obs = inputs.observations(spark, data_dir).join(checked_broadcast(bands), "account_id", "left") \
        .withColumn("segment", F.coalesce("segment", F.lit("unknown")))
    return ops.experiment_readout(obs, inputs.experiments(spark, data_dir), by=["segment"])


def experiment_design_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: control baseline, required size per arm and whether data suffice."""
    return ops.experiment_design_report(inputs.observations(spark, data_dir), inputs.experiments(spark, data_dir))


# --------------------------------------------------------------------------- SQL restatements

_Z_SUM = z_value(1 - 0.05 / 2) + z_value(1 - 0.20)

PRE_PERIOD_CONTROL_SQL = f"""WITH {clean_panel_cte()},
r AS (SELECT revenue FROM clean WHERE month < 4 AND treatment_assigned = 0 AND revenue IS NOT NULL)
SELECT count(*) AS n, avg(revenue) AS control_mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(revenue) END AS control_sd, 0.05::DOUBLE * avg(revenue) AS mde_abs
FROM r"""

BAND_SAMPLE_SIZE_SQL = f"""WITH {clean_panel_cte()},
r AS (SELECT income_band AS segment, revenue FROM clean
      WHERE month < 4 AND treatment_assigned = 0 AND revenue IS NOT NULL AND income_band IS NOT NULL),
m AS (SELECT segment, count(*) AS n, avg(revenue) AS control_mean,
             CASE WHEN count(*) >= 2 THEN stddev_samp(revenue) END AS control_sd FROM r GROUP BY segment),
d AS (SELECT *, 0.05::DOUBLE * control_mean AS mde_abs,
             CASE WHEN n >= 2 AND control_sd > 0 THEN 0.05::DOUBLE * control_mean / control_sd END AS d FROM m)
SELECT segment, control_mean, control_sd, mde_abs,
       greatest(10, ceil(2 * {_Z_SUM!r}::DOUBLE * {_Z_SUM!r}::DOUBLE / (d * d)))::BIGINT AS n_per_arm,
       2 * greatest(10, ceil(2 * {_Z_SUM!r}::DOUBLE * {_Z_SUM!r}::DOUBLE / (d * d)))::BIGINT AS n_total
FROM d"""

_SPRT = """llr AS (
  SELECT s.experiment_id, s.n_t, s.n_c, s.m_t, s.m_c, e.alpha, e.beta,
         CASE WHEN s.n_t > 0 AND s.n_c > 0 AND 0.2::DOUBLE * s.m_c <> 0
              THEN s.n_t * ((e.mde_rel * s.m_c) * (s.m_t - s.m_c) - (e.mde_rel * s.m_c) * (e.mde_rel * s.m_c) / 2)
                   / ((0.2::DOUBLE * s.m_c) * (0.2::DOUBLE * s.m_c))
              ELSE 0.0 END AS log_lr
  FROM s JOIN experiments e USING (experiment_id))"""

SPRT_SQL = f"""WITH {CLEAN_OBSERVATIONS_CTE},
s AS (SELECT experiment_id, count(*) FILTER (WHERE arm = 'treatment') AS n_t, count(*) FILTER (WHERE arm = 'control') AS n_c,
             avg(outcome) FILTER (WHERE arm = 'treatment') AS m_t, avg(outcome) FILTER (WHERE arm = 'control') AS m_c
      FROM obs GROUP BY experiment_id), {_SPRT}
SELECT experiment_id, n_t AS n_treatment, n_c AS n_control, m_t AS mean_treatment, m_c AS mean_control, log_lr,
       (1 - beta) / alpha AS upper_bound, beta / (1 - alpha) AS lower_bound,
       CASE WHEN log_lr >= ln((1 - beta) / alpha) THEN 'stop_reject_null'
            WHEN log_lr <= ln(beta / (1 - alpha)) THEN 'stop_accept_null' ELSE 'continue' END AS decision
FROM llr"""

SPRT_LOOKS_SQL = f"""WITH {CLEAN_OBSERVATIONS_CTE},
full_mc AS (SELECT experiment_id, avg(outcome) FILTER (WHERE arm = 'control') AS mc FROM obs GROUP BY experiment_id),
ranked AS (SELECT experiment_id, arm, outcome,
                  row_number() OVER (PARTITION BY experiment_id, arm ORDER BY observed_at, obs_id) AS rk FROM obs),
cum AS (SELECT experiment_id, arm, rk, sum(outcome) OVER (PARTITION BY experiment_id, arm ORDER BY rk) AS cs FROM ranked),
pts AS (SELECT experiment_id, arm, (rk / 10)::INT AS look, cs FROM cum WHERE rk % 10 = 0 AND rk <= 2000),
lk AS (SELECT t.experiment_id, t.look, t.cs AS st, c.cs AS sc FROM pts t JOIN pts c
       ON t.experiment_id = c.experiment_id AND t.look = c.look AND t.arm = 'treatment' AND c.arm = 'control'),
sc AS (SELECT lk.*, e.alpha, e.beta, (lk.look * 10)::DOUBLE AS n, e.mde_rel * f.mc AS delta, 0.2::DOUBLE * f.mc AS sigma
       FROM lk JOIN experiments e USING (experiment_id) JOIN full_mc f USING (experiment_id)),
l AS (SELECT *, least(greatest(CASE WHEN sigma IS NOT NULL AND sigma <> 0
                 THEN n * (delta * (st / n - sc / n) - delta * delta / 2) / (sigma * sigma) ELSE 0.0 END, -100.0), 100.0)
               AS log_lr FROM sc),
d AS (SELECT experiment_id, look, (look * 10)::INT AS n_per_arm, log_lr, exp(log_lr) AS lr,
             CASE WHEN log_lr >= ln((1 - beta) / alpha) THEN 'stop_reject_null'
                  WHEN log_lr <= ln(beta / (1 - alpha)) THEN 'stop_accept_null' ELSE 'continue' END AS decision FROM l),
f AS (SELECT *, min(look) FILTER (WHERE decision <> 'continue') OVER (PARTITION BY experiment_id) AS stop FROM d)
SELECT experiment_id, look, n_per_arm, log_lr, lr, decision FROM f WHERE stop IS NULL OR look <= stop"""
