"""Sensitivity of the revenue effect to unmeasured confounding.

The rule is a z-shift: under hidden bias of strength Gamma the test statistic is
discounted by ln(Gamma), giving ``p(Gamma) = 2 (1 - Phi(max(0, |t| - ln Gamma)))``.  This
is a heuristic screen, not Rosenbaum's matched-pair bound; it needs only the arm
moments, which are one aggregate over all rows (no sampling cap is needed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credlift.functions.distributions import norm_two_sided_p
from credlift.operators.effects import arm_moments, pooled_t

SIGNIFICANCE = 0.05


def gamma_grid(gamma_min: float = 1.0, gamma_max: float = 2.5, steps: int = 10) -> list[float]:
    """Evenly spaced confounding strengths from gamma_min to gamma_max."""
    return [gamma_min + i * (gamma_max - gamma_min) / (steps - 1) for i in range(steps)]


def sensitivity_curve(rows: DataFrame, arm: str = "treatment_active", y: str = "revenue",
                      gammas: list[float] | None = None) -> DataFrame:
    """p-value of the arm difference under each confounding strength Gamma of the grid."""
    gammas = gammas or gamma_grid()
    valid = rows.filter(F.col(arm).isin(0, 1) & F.col(y).isNotNull())
    m = arm_moments(valid, arm, y)
    t, p = pooled_t(F.col("n1"), F.col("m1"), F.col("v1"), F.col("n0"), F.col("m0"), F.col("v0"))
    base = m.select(F.col("n1").cast("long").alias("n_treated"), F.col("n0").cast("long").alias("n_control"),
                    t.alias("t_stat"), p.alias("p_value"))
    grid = base.select("*", F.explode(F.array(*[F.lit(float(g)) for g in gammas])).alias("gamma"))
    shifted = F.greatest(F.abs(F.col("t_stat")) - F.log(F.col("gamma")), F.lit(0.0))
    return grid.select("gamma", norm_two_sided_p(shifted).alias("p_value_adjusted"), "n_treated", "n_control",
                       "t_stat", "p_value")


def band(gamma: F.Column) -> F.Column:
    """sensitive below 1.5, moderate up to 2.0, robust above."""
    return F.when(gamma < 1.5, "sensitive").when(gamma <= 2.0, "moderate").otherwise("robust")


def critical_gamma(curve: DataFrame, alpha: float = SIGNIFICANCE) -> DataFrame:
    """Smallest Gamma with an insignificant adjusted p-value, else the grid's top (not crossed)."""
    agg = curve.agg(F.min(F.when(F.col("p_value_adjusted") > alpha, F.col("gamma"))).alias("g"),
                    F.max("gamma").alias("top"))
    g = F.coalesce(F.col("g"), F.col("top"))
    return agg.select(g.alias("critical_gamma"), F.col("g").isNotNull().alias("crossed"), band(g).alias("band"))
