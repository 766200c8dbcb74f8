"""Drift jobs: the pre-treatment baseline of the panel against later months, and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credlift.operators import drift as ops
from credlift.plans import inputs
from credlift.plans.sql_common import clean_panel_cte
from credlift.sources.ingest import TREATMENT_START_MONTH


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, list[str]]:
    panel = inputs.panel(spark, data_dir).persist()
    features = ops.numeric_features(panel)
    return (panel.filter(F.col("month") < TREATMENT_START_MONTH),
            panel.filter(F.col("month") >= TREATMENT_START_MONTH), features)


def baseline_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact profile of every numeric panel column over the pre-treatment months."""
    base, _, features = _split(spark, data_dir)
    return ops.baseline_profile(base, features)


def approx_baseline_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same profile with sketch-based quantiles, for panels too large to sort per feature."""
    base, _, features = _split(spark, data_dir)
    return ops.baseline_profile(base, features, approx=True)


def baseline_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins per numeric panel feature over the pre-treatment months, with shares."""
    base, _, features = _split(spark, data_dir)
    return ops.baseline_histogram(base, features)


def psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stability index of every numeric panel feature, later months against the pre-treatment bins."""
    base, cur, features = _split(spark, data_dir)
    return ops.psi(cur, ops.baseline_histogram(base, features), features)


def drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: PSI, out-of-range share, drift verdict and band, and both means (pre vs post)."""
    base, cur, features = _split(spark, data_dir)
    return ops.drift_check(base, cur, features)


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many features drifted, which ones, and whether the models should be retrained."""
    base, cur, features = _split(spark, data_dir)
    return ops.drift_summary(ops.drift_check(base, cur, features))


def drift_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """drift_check within each income band of the clean panel (rows without a band are left out)."""
    base, cur, features = _split(spark, data_dir)
    return ops.drift_check_by(base.withColumnRenamed("income_band", "segment"),
                              cur.withColumnRenamed("income_band", "segment"), ["segment"], features)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propensity scores of the month-3 run against the month-11 run."""
    scores = inputs.scores(spark, data_dir).filter(
        (F.col("model_name") == "propensity") & (F.col("model_version") == "p1"))
    return ops.score_drift(scores.filter(F.col("month") == 3), scores.filter(F.col("month") == 11))


# --------------------------------------------------------------------------- SQL restatements

_FEATURES = ["account_id", "month", "income", "credit_score", "treatment_assigned", "treatment_active", "revenue",
             "defaulted", "spending_momentum"]


def _long(where: str) -> str:
    cols = ", ".join(f"{c}::DOUBLE AS {c}" for c in _FEATURES)
    return f"(UNPIVOT (SELECT {cols} FROM clean WHERE {where}) ON {', '.join(_FEATURES)} INTO NAME feature VALUE value)"


def _bin_expr(v: str, lo: str, hi: str) -> str:
    terms = " + ".join(f"(CASE WHEN {lo} + ({i}.0 * ({hi} - {lo})) / 10.0 <= {v} THEN 1 ELSE 0 END)" for i in range(1, 10))
    return f"CASE WHEN {v} >= {lo} AND {v} <= {hi} THEN {terms} END"


FEATURE_PROFILE_SQL = f"""WITH {clean_panel_cte()}, b AS (SELECT * FROM {_long('month < 4')})
SELECT feature, count(value) AS n, min(value) AS min, max(value) AS max, avg(value) AS mean, stddev_samp(value) AS sd,
       quantile_cont(value, 0.1) AS p10, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.9) AS p90
FROM b GROUP BY feature"""

_EDGES = """e AS (SELECT feature, count(value) AS n,
                CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
                CASE WHEN min(value) = max(value) THEN min(value) + 0.5 ELSE max(value) END AS hi
         FROM b GROUP BY feature)"""

FEATURE_HISTOGRAM_SQL = f"""WITH {clean_panel_cte()}, b AS (SELECT * FROM {_long('month < 4')}), {_EDGES},
binned AS (SELECT b.feature, {_bin_expr('b.value', 'e.lo', 'e.hi')} AS bin FROM b JOIN e USING (feature)),
counts AS (SELECT feature, bin, count(*) AS c FROM binned GROUP BY feature, bin),
grid AS (SELECT e.*, g.range AS bin FROM e, range(10) g)
SELECT grid.feature, grid.bin::INT AS bin, grid.lo + (grid.bin * (grid.hi - grid.lo)) / 10.0 AS bin_lo,
       CASE WHEN grid.bin = 9 THEN grid.hi ELSE grid.lo + ((grid.bin + 1) * (grid.hi - grid.lo)) / 10.0 END AS bin_hi,
       coalesce(counts.c, 0) AS count, coalesce(counts.c, 0) / grid.n AS share
FROM grid LEFT JOIN counts USING (feature, bin)"""

_PSI_BODY = f"""cur AS (SELECT * FROM {_long('month >= 4')}),
h AS ({FEATURE_HISTOGRAM_SQL.replace('WITH ' + clean_panel_cte() + ', ', 'WITH ', 1)}),
e2 AS (SELECT feature, min(bin_lo) AS lo, max(bin_hi) AS hi FROM h GROUP BY feature),
cb AS (SELECT cur.feature, {_bin_expr('cur.value', 'e2.lo', 'e2.hi')} AS bin FROM cur JOIN e2 USING (feature)),
tot AS (SELECT feature, count(*) AS n_current, count(*) FILTER (WHERE bin IS NULL) AS n_out FROM cb GROUP BY feature),
cc AS (SELECT feature, bin, count(*) AS c FROM cb WHERE bin IS NOT NULL GROUP BY feature, bin),
cells AS (SELECT h.feature, greatest(coalesce(cc.c, 0) / tot.n_current, 1e-4) AS cs, greatest(h.share, 1e-4) AS rs
          FROM h JOIN tot USING (feature) LEFT JOIN cc USING (feature, bin)),
psi AS (SELECT cells.feature, tot.n_current, sum((cs - rs) * ln(cs / rs)) AS psi,
               tot.n_out / tot.n_current AS out_of_range_share
        FROM cells JOIN tot USING (feature) GROUP BY cells.feature, tot.n_current, tot.n_out)"""

FEATURE_PSI_SQL = f"""WITH {clean_panel_cte()}, b AS (SELECT * FROM {_long('month < 4')}), {_PSI_BODY}
SELECT feature, n_current, psi, out_of_range_share FROM psi"""

FEATURE_DRIFT_SQL = f"""WITH {clean_panel_cte()}, b AS (SELECT * FROM {_long('month < 4')}), {_PSI_BODY},
means AS (SELECT feature, avg(value) AS baseline_mean FROM b GROUP BY feature),
cm AS (SELECT feature, avg(value) AS current_mean FROM cur GROUP BY feature)
SELECT psi.feature, psi, out_of_range_share, psi > 0.2 AS drift,
       CASE WHEN psi > 0.2 THEN 'warning' ELSE 'ok' END AS status,
       CASE WHEN psi < 0.1 THEN 'stable' WHEN psi <= 0.2 THEN 'moderate' ELSE 'significant' END AS band,
       baseline_mean, current_mean
FROM psi JOIN means USING (feature) LEFT JOIN cm USING (feature)"""

DRIFT_COUNTS_SQL = f"""WITH c AS ({FEATURE_DRIFT_SQL})
SELECT count(*) AS n_features, count(*) FILTER (WHERE drift) AS n_drifted,
       coalesce(list_sort(list(feature) FILTER (WHERE drift)), []::VARCHAR[]) AS drifted_features,
       count(*) FILTER (WHERE drift) >= 1 AS retrain
FROM c"""

PROPENSITY_SCORE_DRIFT_SQL = f"""WITH s AS (
  SELECT DISTINCT account_id, month, score FROM score_log
  WHERE model_name = 'propensity' AND model_version = 'p1' AND score IS NOT NULL AND NOT isnan(score)
    AND score BETWEEN 0 AND 1),
r AS (SELECT score AS value FROM s WHERE month = 3), c AS (SELECT score AS value FROM s WHERE month = 11),
e AS (SELECT count(*) AS n, avg(value) AS m, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
             CASE WHEN min(value) = max(value) THEN min(value) + 0.5 ELSE max(value) END AS hi FROM r),
rb AS (SELECT {_bin_expr('r.value', 'e.lo', 'e.hi')} AS bin FROM r, e),
cb AS (SELECT {_bin_expr('c.value', 'e.lo', 'e.hi')} AS bin FROM c, e),
rs AS (SELECT g.range AS bin, (SELECT count(*) FROM rb WHERE rb.bin = g.range) / (SELECT n FROM e) AS share FROM range(10) g),
nc AS (SELECT count(*) AS n_current, count(*) FILTER (WHERE bin IS NULL) AS n_out, (SELECT avg(value) FROM c) AS cm FROM cb),
cs AS (SELECT g.range AS bin, (SELECT count(*) FROM cb WHERE cb.bin = g.range) / (SELECT n_current FROM nc) AS c FROM range(10) g),
p AS (SELECT sum((greatest(cs.c, 1e-4) - greatest(rs.share, 1e-4)) * ln(greatest(cs.c, 1e-4) / greatest(rs.share, 1e-4)))
             AS psi FROM cs JOIN rs USING (bin))
SELECT e.n AS n_reference, nc.n_current, p.psi, p.psi > 0.2 AS drift,
       CASE WHEN p.psi > 0.2 THEN 'warning' ELSE 'ok' END AS status, e.m AS reference_mean, nc.cm AS current_mean,
       nc.n_out / nc.n_current AS out_of_range_share
FROM e, nc, p"""


def _long_by_band(where: str) -> str:
    cols = ", ".join(f"{c}::DOUBLE AS {c}" for c in _FEATURES)
    return (f"(UNPIVOT (SELECT income_band AS segment, {cols} FROM clean WHERE income_band IS NOT NULL AND {where}) "
            f"ON {', '.join(_FEATURES)} INTO NAME feature VALUE value)")


BAND_DRIFT_SQL = f"""WITH {clean_panel_cte()},
b AS (SELECT * FROM {_long_by_band('month < 4')}), cur AS (SELECT * FROM {_long_by_band('month >= 4')}),
e AS (SELECT segment, feature, count(value) AS n, avg(value) AS baseline_mean,
             CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
             CASE WHEN min(value) = max(value) THEN min(value) + 0.5 ELSE max(value) END AS hi
      FROM b GROUP BY segment, feature),
bb AS (SELECT b.segment, b.feature, {_bin_expr('b.value', 'e.lo', 'e.hi')} AS bin FROM b JOIN e USING (segment, feature)),
ref AS (SELECT e.segment, e.feature, g.range AS bin,
               coalesce((SELECT count(*) FROM bb WHERE bb.segment = e.segment AND bb.feature = e.feature
                         AND bb.bin = g.range), 0) / e.n AS share FROM e, range(10) g),
cb AS (SELECT cur.segment, cur.feature, {_bin_expr('cur.value', 'e.lo', 'e.hi')} AS bin
       FROM cur JOIN e USING (segment, feature)),
tot AS (SELECT segment, feature, count(*) AS n_current, count(*) FILTER (WHERE bin IS NULL) AS n_out
        FROM cb GROUP BY segment, feature),
cc AS (SELECT segment, feature, bin, count(*) AS c FROM cb WHERE bin IS NOT NULL GROUP BY segment, feature, bin),
cells AS (SELECT ref.segment, ref.feature, greatest(coalesce(cc.c, 0) / tot.n_current, 1e-4) AS cs,
                 greatest(ref.share, 1e-4) AS rs
          FROM ref JOIN tot USING (segment, feature) LEFT JOIN cc USING (segment, feature, bin)),
p AS (SELECT cells.segment, cells.feature, sum((cs - rs) * ln(cs / rs)) AS psi,
             first(tot.n_out) / first(tot.n_current) AS out_of_range_share
      FROM cells JOIN tot USING (segment, feature) GROUP BY cells.segment, cells.feature),
cm AS (SELECT segment, feature, avg(value) AS current_mean FROM cur GROUP BY segment, feature)
SELECT p.segment, p.feature, psi, out_of_range_share, psi > 0.2 AS drift,
       CASE WHEN psi > 0.2 THEN 'warning' ELSE 'ok' END AS status,
       CASE WHEN psi < 0.1 THEN 'stable' WHEN psi <= 0.2 THEN 'moderate' ELSE 'significant' END AS band,
       e.baseline_mean, cm.current_mean
FROM p JOIN e USING (segment, feature) LEFT JOIN cm USING (segment, feature)"""
