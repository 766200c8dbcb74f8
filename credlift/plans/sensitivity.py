"""Hidden-confounding sensitivity jobs over the clean panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from credlift.operators import sensitivity as ops
from credlift.plans import inputs


def sensitivity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted p-values over Gamma 1.0..2.5 using every valid panel row (no sampling cap)."""
    return ops.sensitivity_curve(inputs.panel(spark, data_dir))


def critical_gamma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest hidden-confounding strength that makes the revenue effect insignificant."""
    return ops.critical_gamma(ops.sensitivity_curve(inputs.panel(spark, data_dir)))
