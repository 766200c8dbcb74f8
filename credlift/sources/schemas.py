"""Declared schemas of the input tables.

Jobs read with these schemas instead of inferring them, so a delivery whose columns
drift fails at read time rather than deep inside an estimator.
"""

from __future__ import annotations

from pyspark.sql import types as T

ACCOUNTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("opened_at", T.TimestampType()),
    T.StructField("region", T.StringType()),
    T.StructField("employment", T.StringType()),
    T.StructField("income", T.DoubleType()),
    T.StructField("credit_score", T.DoubleType()),
    T.StructField("income_band", T.StringType()),
    T.StructField("notes", T.StringType()),
])

ACCOUNT_MONTHS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("income", T.DoubleType()),
    T.StructField("credit_score", T.DoubleType()),
    T.StructField("income_band", T.StringType()),
    T.StructField("treatment_assigned", T.IntegerType()),
    T.StructField("treatment_active", T.IntegerType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("defaulted", T.IntegerType()),
    T.StructField("spending_momentum", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

EXPERIMENTS = T.StructType([
    T.StructField("experiment_id", T.LongType()),
    T.StructField("experiment_name", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("mde_rel", T.DoubleType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("beta", T.DoubleType()),
    T.StructField("treatment_share", T.DoubleType()),
])

EXPERIMENT_OBSERVATIONS = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("experiment_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("arm", T.StringType()),
    T.StructField("outcome", T.DoubleType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

DECISION_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("income_band", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

SCORE_LOG = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

OFFER_EFFECTS = T.StructType([
    T.StructField("offer_id", T.LongType()),
    T.StructField("offer_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("cate", T.DoubleType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("default_risk_increase", T.DoubleType()),
    T.StructField("avg_loan_loss", T.DoubleType()),
])

SCHEMAS = {
    "accounts": ACCOUNTS,
    "account_months": ACCOUNT_MONTHS,
    "experiments": EXPERIMENTS,
    "experiment_observations": EXPERIMENT_OBSERVATIONS,
    "decision_requests": DECISION_REQUESTS,
    "score_log": SCORE_LOG,
    "offer_effects": OFFER_EFFECTS,
}
