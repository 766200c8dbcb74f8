"""Cleaned inputs shared by the jobs, read from a folder of ``<table>.parquet`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credlift.sources import ingest
from credlift.sources.readers import read_table

STANDARD_OFFER_ID = 1


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table as delivered, read with its declared schema."""
    return read_table(spark, data_dir, name)


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean monthly panel: one valid row per account and month, latest load winning."""
    return ingest.clean_panel(raw(spark, data_dir, "account_months"))


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned account table: impossible covariates as NULL, labels folded."""
    return ingest.clean_accounts(raw(spark, data_dir, "accounts"))


def experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The experiment catalogue."""
    return raw(spark, data_dir, "experiments")


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean experiment observations: each obs_id once, arms folded, unusable rows dropped."""
    return ingest.clean_observations(raw(spark, data_dir, "experiment_observations"), experiments(spark, data_dir))


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean production scores: one row per account, month, model and version, probabilities only."""
    return ingest.clean_scores(raw(spark, data_dir, "score_log"))


def offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offer catalogue: effect per segment and the offer's costs."""
    return raw(spark, data_dir, "offer_effects")


def standard_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the standard limit-increase offer: its effect per segment and its costs."""
    return offers(spark, data_dir).filter(F.col("offer_id") == STANDARD_OFFER_ID)


def offer_terms(spark: SparkSession, data_dir: str, offer_id: int = STANDARD_OFFER_ID) -> dict[str, float]:
    """Risk increase, loan loss and cost of one offer (constant across its segments)."""
    row = (offers(spark, data_dir).filter(F.col("offer_id") == offer_id)
           .agg(F.first("default_risk_increase").alias("risk"), F.first("avg_loan_loss").alias("loss"),
                F.first("cost").alias("cost")).first())
    return {"risk": row["risk"], "loss": row["loss"], "cost": row["cost"]}
