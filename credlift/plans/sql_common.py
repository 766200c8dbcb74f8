"""Shared pieces of the DuckDB statements that restate the jobs' results in plain SQL.

Each job module keeps, beside its code, a SQL constant that computes the same result
over the raw tables registered as views under their own names.  The tests run both
and compare.  DuckDB has no NFKC function; the statements fold the full-width forms
(U+FF01..U+FF5E to ASCII, U+3000 to a space), the compatibility characters that occur
in delivered labels, and otherwise trim and lower-case like the jobs.
"""

from __future__ import annotations

_FULL = "".join(chr(0xFF01 + i) for i in range(94)) + "　"
_HALF = "".join(chr(0x21 + i) for i in range(94)) + " "


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def fold_sql(expr: str) -> str:
    """Folded label: width-folded, trimmed, lower-cased, empty as NULL."""
    return (f"nullif(lower(regexp_replace(translate({expr}, {_quote(_FULL)}, {_quote(_HALF)}), "
            f"'^\\s+|\\s+$', '', 'g')), '')")


BANDS_SQL = "('low', 'medium_low', 'medium', 'medium_high', 'high')"


def band_sql(expr: str) -> str:
    """Folded label kept only if it is an income band."""
    folded = fold_sql(expr)
    return f"CASE WHEN {folded} IN {BANDS_SQL} THEN {folded} END"


def nan_sql(expr: str) -> str:
    """NaN as NULL."""
    return f"CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END"


def clean_panel_cte(source: str = "account_months") -> str:
    """``clean``: one valid row per (account_id, month), latest load winning."""
    return f"""clean AS (
  SELECT * FROM (
    SELECT account_id, month, {nan_sql('income')} AS income, {nan_sql('credit_score')} AS credit_score,
           {band_sql('income_band')} AS income_band, treatment_assigned, treatment_active,
           {nan_sql('revenue')} AS revenue, defaulted, spending_momentum, loaded_at
    FROM {source}
    WHERE month BETWEEN 0 AND 11 AND treatment_assigned IN (0, 1) AND defaulted IN (0, 1)
      AND (treatment_active IS NULL
           OR treatment_active = CASE WHEN treatment_assigned = 1 AND month >= 4 THEN 1 ELSE 0 END)
      AND NOT coalesce({nan_sql('revenue')} < 0, false)
  ) QUALIFY row_number() OVER (PARTITION BY account_id, month ORDER BY loaded_at DESC) = 1
)"""


CLEAN_ACCOUNTS_CTE = f"""clean_accounts AS (
  SELECT account_id, opened_at,
         nullif(lower(regexp_replace(region, '^\\s+|\\s+$', '', 'g')), '') AS region,
         nullif(lower(regexp_replace(employment, '^\\s+|\\s+$', '', 'g')), '') AS employment,
         CASE WHEN {nan_sql('income')} > 0 THEN income END AS income,
         CASE WHEN {nan_sql('credit_score')} BETWEEN 300 AND 850 THEN credit_score END AS credit_score,
         {band_sql('income_band')} AS income_band, notes
  FROM accounts
)"""

OFFER1_CTE = """offer1 AS (SELECT segment, cate, cost, default_risk_increase AS risk, avg_loan_loss AS loss
                FROM offer_effects WHERE offer_id = 1),
terms AS (SELECT first(risk) AS risk, first(loss) AS loss, first(cost) AS cost FROM offer1)"""

CLEAN_OBSERVATIONS_CTE = f"""obs AS (
  SELECT o.obs_id, o.experiment_id, o.account_id,
         lower(regexp_replace(o.arm, '^\\s+|\\s+$', '', 'g')) AS arm,
         {nan_sql('o.outcome')} AS outcome, o.observed_at, o.received_at
  FROM (SELECT DISTINCT * FROM experiment_observations) o
  JOIN experiments e USING (experiment_id)
  WHERE lower(regexp_replace(o.arm, '^\\s+|\\s+$', '', 'g')) IN ('treatment', 'control')
    AND {nan_sql('o.outcome')} IS NOT NULL
    AND o.observed_at >= e.started_at AND (e.ended_at IS NULL OR o.observed_at <= e.ended_at)
)"""

SNAPSHOT_CTE = """snapshot AS (
  SELECT s.account_id, s.score, coalesce(c.income_band, 'unknown') AS segment, l.label
  FROM (SELECT DISTINCT account_id, month, model_name, model_version, score FROM score_log) s
  JOIN clean c ON c.account_id = s.account_id AND c.month = 11
  JOIN (SELECT account_id, max(defaulted) AS label FROM clean GROUP BY account_id) l ON l.account_id = s.account_id
  WHERE s.model_name = 'default_risk' AND s.model_version = 'r2' AND s.month = 11
    AND s.score IS NOT NULL AND NOT isnan(s.score) AND s.score BETWEEN 0 AND 1
)"""
