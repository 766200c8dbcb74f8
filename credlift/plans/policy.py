"""Policy jobs: decisions per account, portfolio totals and what-if tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credlift.operators import effects as effect_ops
from credlift.operators import panel as panel_ops
from credlift.operators import policy as ops
from credlift.plans import inputs
from credlift.plans.sql_common import CLEAN_ACCOUNTS_CTE, OFFER1_CTE, fold_sql
from credlift.session import shared_dir, work_dir
from credlift.sources import ingest
from credlift.sources.tablestore import read_latest, write_version

# What-if grid of the policy dashboard: intervention cost 0..150 step 5, loan loss 100..1000 step 50.
SWEEP_COSTS = [float(c) for c in range(0, 151, 5)]
SWEEP_LOSSES = [float(v) for v in range(100, 1001, 50)]


def decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard-offer decisions for every cleaned account (all columns)."""
    terms = inputs.offer_terms(spark, data_dir)
    effects = inputs.standard_offer(spark, data_dir).select("segment", "cate")
    return ops.apply_policy(inputs.accounts(spark, data_dir), effects, terms["risk"], terms["loss"], terms["cost"])


def apply_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard-offer decision per account from its band's configured effect."""
    return decisions(spark, data_dir).select("account_id", "income_band", "cate", "default_loss_expected",
                                             "expected_niv", "recommended_treatment")


def policy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio totals of the standard-offer policy over all and over treated accounts."""
    return ops.policy_summary(decisions(spark, data_dir))


def policy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per band: accounts, share treated and mean and total net value, best first."""
    return ops.policy_by_segment(decisions(spark, data_dir))


def gross_vs_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per band: mean gross effect against mean net value, highest effect first."""
    return ops.gross_vs_net(decisions(spark, data_dir))


def best_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best of all offers per account by NIV."""
    return ops.best_treatment(inputs.accounts(spark, data_dir), inputs.offers(spark, data_dir))


def policy_cost_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy totals over the dashboard's grid of costs and loan losses."""
    terms = inputs.offer_terms(spark, data_dir)
    effects = inputs.standard_offer(spark, data_dir).select("segment", "cate")
    return ops.cost_loss_sweep(inputs.accounts(spark, data_dir), effects, terms["risk"], SWEEP_COSTS, SWEEP_LOSSES)


def segment_population_effect(spark: SparkSession, data_dir: str) -> float | None:
    """Population average of the configured effect over accounts with a band."""
    lookup = panel_ops.segment_effect_lookup(inputs.accounts(spark, data_dir), inputs.standard_offer(spark, data_dir))
    return panel_ops.population_effect(lookup)


def policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the recommended policy would have earned per account and month, against simpler policies and the past."""
    cohort = panel_ops.analysis_cohort(inputs.panel(spark, data_dir)).persist()
    model, design = effect_ops.propensity_model(cohort)
    weighted = effect_ops.ipw_weights(effect_ops.propensity_scores(cohort, model=model, design=design, keep=("income_band",)))
    return ops.policy_backtest(weighted, inputs.standard_offer(spark, data_dir).select("segment", "cate"), **inputs.offer_terms(spark, data_dir))


def campaign_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts to contact now, stored as files that the view ``campaign_list`` shows from then on.

    Each run writes new files and points the view at them, so readers see a whole list at any time.
    """
    risk = inputs.scores(spark, data_dir).filter(F.col("model_name") == "default_risk")
    path = work_dir(spark, "campaign_list")
    ops.campaign_list(decisions(spark, data_dir), inputs.panel(spark, data_dir), risk).write.parquet(path)
    spark.sql(f"CREATE OR REPLACE VIEW campaign_list AS SELECT * FROM parquet.`{path}`")
    return spark.table("campaign_list")


def decide_requests(requests: DataFrame, effects: DataFrame, terms: dict[str, float]) -> DataFrame:
    """Decision per request: folded band, cate (0 if NULL or unknown), NIV and the decision."""
    out = ops.apply_policy(requests, effects, terms["risk"], terms["loss"], terms["cost"])
    return out.select("request_id", "account_id", "income_band", "cate", "default_loss_expected", "expected_niv",
                      "recommended_treatment", "requested_at")


def decide_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide a folder of requests at once and write one decision per request.

    The decision table lives at one place in the shared folder; each run writes a new
    version of it and moves its pointer, so a rerun replaces the previous output
    without deleting it, and yields the same rows.
    """
    requests = ingest.clean_requests(inputs.raw(spark, data_dir, "decision_requests"))
    effects = inputs.standard_offer(spark, data_dir).select("segment", "cate")
    out = decide_requests(requests, effects, inputs.offer_terms(spark, data_dir))
    root = f"{shared_dir(spark)}/tables/decisions"
    write_version(out, root, note="batch decisions")
    return read_latest(spark, root).select("request_id", "account_id", "income_band", "cate", "expected_niv",
                                           "recommended_treatment")


# --------------------------------------------------------------------------- SQL restatements

_DECISIONS = f"""{CLEAN_ACCOUNTS_CTE}, {OFFER1_CTE},
d AS (SELECT a.account_id, a.income_band, coalesce(o.cate, 0.0) AS cate, t.risk * t.loss AS default_loss_expected,
             coalesce(o.cate, 0.0) - t.risk * t.loss - t.cost AS expected_niv
      FROM clean_accounts a CROSS JOIN terms t LEFT JOIN offer1 o ON o.segment = a.income_band)"""

ACCOUNT_DECISIONS_SQL = f"""WITH {_DECISIONS}
SELECT account_id, income_band, cate, default_loss_expected, expected_niv, expected_niv > 0 AS recommended_treatment
FROM d"""

PORTFOLIO_TOTALS_SQL = f"""WITH {_DECISIONS}
SELECT count(*) AS n_accounts, count(*) FILTER (WHERE expected_niv > 0) AS n_treated,
       (count(*) FILTER (WHERE expected_niv > 0))::DOUBLE / count(*) AS share_treated,
       sum(expected_niv) AS total_niv, sum(expected_niv) / count(*) AS mean_niv,
       sum(expected_niv) FILTER (WHERE expected_niv > 0) AS treated_total_niv,
       avg(expected_niv) FILTER (WHERE expected_niv > 0) AS treated_mean_niv
FROM d"""

BAND_POLICY_SQL = f"""WITH {_DECISIONS}
SELECT coalesce(income_band, 'unknown') AS segment, count(*) AS n, count(*) FILTER (WHERE expected_niv > 0) AS n_treated,
       (count(*) FILTER (WHERE expected_niv > 0))::DOUBLE / count(*) AS share_treated,
       avg(expected_niv) AS mean_niv, sum(expected_niv) AS total_niv
FROM d GROUP BY 1 ORDER BY mean_niv DESC, segment"""

BAND_GROSS_NET_SQL = f"""WITH {_DECISIONS}
SELECT coalesce(income_band, 'unknown') AS segment, count(*) AS n, avg(cate) AS mean_cate, avg(expected_niv) AS mean_niv,
       avg(cate) - avg(expected_niv) AS gap
FROM d GROUP BY 1 ORDER BY mean_cate DESC, segment"""

BEST_OFFER_SQL = f"""WITH {CLEAN_ACCOUNTS_CTE},
terms AS (SELECT offer_id, first(default_risk_increase) AS risk, first(avg_loan_loss) AS loss, first(cost) AS cost
          FROM offer_effects GROUP BY offer_id),
pairs AS (SELECT a.account_id, a.income_band, t.offer_id,
                 coalesce(o.cate, 0.0) - t.risk * t.loss - t.cost AS niv
          FROM clean_accounts a CROSS JOIN terms t
          LEFT JOIN offer_effects o ON o.offer_id = t.offer_id AND o.segment = a.income_band)
SELECT account_id, income_band, offer_id AS best_offer_id, niv AS best_niv, niv > 0 AS recommended
FROM pairs QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY niv DESC, offer_id) = 1"""

COST_LOSS_GRID_SQL = f"""WITH {CLEAN_ACCOUNTS_CTE}, {OFFER1_CTE},
c AS (SELECT coalesce(o.cate, 0.0) AS cate FROM clean_accounts a LEFT JOIN offer1 o ON o.segment = a.income_band),
g AS (SELECT (5 * x.range)::DOUBLE AS cost, (100 + 50 * y.range)::DOUBLE AS avg_loan_loss
      FROM range(31) x, range(19) y),
v AS (SELECT g.cost, g.avg_loan_loss, c.cate - t.risk * g.avg_loan_loss - g.cost AS niv FROM g, c, terms t)
SELECT cost, avg_loan_loss, count(*) AS n_accounts, count(*) FILTER (WHERE niv > 0) AS n_treated,
       (count(*) FILTER (WHERE niv > 0))::DOUBLE / count(*) AS share_treated, sum(niv) AS total_niv,
       sum(niv) / count(*) AS mean_niv, sum(niv) FILTER (WHERE niv > 0) AS treated_total_niv,
       avg(niv) FILTER (WHERE niv > 0) AS treated_mean_niv
FROM v GROUP BY cost, avg_loan_loss ORDER BY cost, avg_loan_loss"""

REQUEST_DECISIONS_SQL = f"""WITH {OFFER1_CTE},
r AS (SELECT DISTINCT request_id, account_id, {fold_sql('income_band')} AS income_band FROM decision_requests)
SELECT r.request_id, r.account_id, r.income_band, coalesce(o.cate, 0.0) AS cate,
       coalesce(o.cate, 0.0) - t.risk * t.loss - t.cost AS expected_niv,
       coalesce(o.cate, 0.0) - t.risk * t.loss - t.cost > 0 AS recommended_treatment
FROM r CROSS JOIN terms t LEFT JOIN offer1 o ON o.segment = r.income_band"""
