"""Validation and cleaning rules for every delivered table.

Each ``validate_*`` function returns the delivered rows with cleaned values and a
``reason`` column (NULL for a valid row); ``clean_*`` keeps the valid rows in the
table's grain; ``quarantine_*`` keeps the invalid ones with their reason.  The rules are
pure column expressions, so Catalyst pushes projections and filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credlift.functions.numeric import nan_to_null
from credlift.functions.text import INCOME_BANDS, fold_labels, trim_lower
from credlift.sources.dims import checked_broadcast

PANEL_COLUMNS = ["account_id", "month", "income", "credit_score", "income_band", "treatment_assigned",
                 "treatment_active", "revenue", "defaulted", "spending_momentum", "loaded_at"]
PANEL_KEY = ["account_id", "month"]
FIRST_MONTH, LAST_MONTH = 0, 11
TREATMENT_START_MONTH = 4

ARMS = ("treatment", "control")


def _reasons(*pairs: tuple[Column, str]) -> Column:
    """Semicolon-joined names of the failed rules, NULL when every rule passes."""
    joined = F.concat_ws(";", *[F.when(cond, F.lit(name)) for cond, name in pairs])
    return F.when(joined != "", joined)


# --------------------------------------------------------------------------- panel

def validate_panel(raw: DataFrame, start_month: int = TREATMENT_START_MONTH) -> DataFrame:
    """Clean values of the monthly panel and name the rules each row breaks.

    NaN becomes NULL, the income band is folded, and a row is invalid if its month is
    outside 0-11, a flag is not 0/1, ``treatment_active`` contradicts assignment and
    the start month, or revenue is negative.  NULL covariates and outcomes stay valid.
    """
    df = fold_labels(raw, "income_band", INCOME_BANDS).select(
        "account_id", "month",
        nan_to_null(F.col("income")).alias("income"),
        nan_to_null(F.col("credit_score")).alias("credit_score"),
        "income_band",
        "treatment_assigned", "treatment_active",
        nan_to_null(F.col("revenue")).alias("revenue"),
        "defaulted", "spending_momentum", "loaded_at",
    )
    expected_active = F.when((F.col("treatment_assigned") == 1) & (F.col("month") >= start_month), 1).otherwise(0)
    reason = _reasons(
        (~F.col("month").between(FIRST_MONTH, LAST_MONTH) | F.col("month").isNull(), "month_out_of_range"),
        (~F.col("treatment_assigned").isin(0, 1) | F.col("treatment_assigned").isNull(), "bad_treatment_assigned"),
        (~F.col("defaulted").isin(0, 1) | F.col("defaulted").isNull(), "bad_defaulted"),
        (F.col("treatment_active").isNotNull() & (F.col("treatment_active") != expected_active),
         "treatment_active_inconsistent"),
        (F.col("revenue") < 0, "negative_revenue"),
    )
    return df.withColumn("reason", reason)


def latest_per_key(df: DataFrame, key: list[str], order_col: str, columns: list[str]) -> DataFrame:
    """Keep, per key, the row with the largest ``order_col`` (rows tied on it must be identical).

    Written as one ``max_by`` per column rather than a window or a struct so that, with
    fixed-width columns, Spark plans a hash aggregate: partial aggregation collapses
    copies map-side and nothing is sorted.  String columns should be encoded first
    (see :func:`clean_panel`).
    """
    payload = [c for c in columns if c not in key]
    order = F.col(order_col)
    aggs = [(F.max(order) if c == order_col else F.max_by(F.col(c), order)).alias(c) for c in payload]
    return df.groupBy(*key).agg(*aggs).select(*columns)


def band_code(col: Column) -> Column:
    """Folded band to its position in :data:`INCOME_BANDS` (a small integer), NULL stays NULL."""
    mapping = F.create_map(*[x for i, b in enumerate(INCOME_BANDS) for x in (F.lit(b), F.lit(i))])
    return F.try_element_at(mapping, col).cast("tinyint")


def band_label(code: Column) -> Column:
    """Inverse of :func:`band_code`."""
    labels = F.array(*[F.lit(b) for b in INCOME_BANDS])
    return F.when(code.isNotNull(), F.element_at(labels, code.cast("int") + 1))


def clean_panel(raw: DataFrame, start_month: int = TREATMENT_START_MONTH) -> DataFrame:
    """One valid row per (account_id, month): the latest valid load wins."""
    valid = validate_panel(raw, start_month).filter(F.col("reason").isNull())
    return latest_valid_rows(valid)


def latest_valid_rows(rows: DataFrame) -> DataFrame:
    """Latest row per (account_id, month) of already validated panel rows.

    Rows are hash-partitioned by account alone: that satisfies this (account, month)
    de-duplication and every later per-account reduction, so account-level jobs shuffle
    the panel once instead of twice.  Repeats are rare, so little map-side combining
    is lost, and no account holds more than a few rows per month.
    """
    coded = rows.repartition("account_id").withColumn("income_band", band_code(F.col("income_band")))
    latest = latest_per_key(coded, PANEL_KEY, "loaded_at", PANEL_COLUMNS)
    return latest.withColumn("income_band", band_label(F.col("income_band")))


def quarantine_panel(raw: DataFrame, start_month: int = TREATMENT_START_MONTH) -> DataFrame:
    """Invalid panel rows with the rules they break; exact repeats appear once."""
    return validate_panel(raw, start_month).filter(F.col("reason").isNotNull()).dropDuplicates()


# --------------------------------------------------------------------------- accounts

ACCOUNT_COLUMNS = ["account_id", "opened_at", "region", "employment", "income", "credit_score",
                   "income_band", "notes"]
CREDIT_SCORE_RANGE = (300.0, 850.0)


def clean_accounts(raw: DataFrame) -> DataFrame:
    """Impossible covariates become NULL and labels are folded; no account is dropped.

    Income of 0 or below and credit scores outside 300-850 are impossible values, not
    small ones; treating them as missing keeps them out of means and model fits.
    """
    income = nan_to_null(F.col("income"))
    score = nan_to_null(F.col("credit_score"))
    lo, hi = CREDIT_SCORE_RANGE
    return fold_labels(raw, "income_band", INCOME_BANDS).select(
        "account_id", "opened_at",
        trim_lower(F.col("region")).alias("region"),
        trim_lower(F.col("employment")).alias("employment"),
        F.when(income > 0, income).alias("income"),
        F.when(score.between(lo, hi), score).alias("credit_score"),
        "income_band",
        "notes",
    )


def account_null_counts(raw: DataFrame) -> DataFrame:
    """How many values each cleaning rule turned into NULL, one row per rule."""
    income = nan_to_null(F.col("income"))
    score = nan_to_null(F.col("credit_score"))
    band = F.col("_band")
    lo, hi = CREDIT_SCORE_RANGE
    counts = fold_labels(raw.withColumn("_band", F.col("income_band")), "_band", INCOME_BANDS).agg(
        F.count_if(F.isnan("income")).alias("income_nan"),
        F.count_if(income <= 0).alias("income_not_positive"),
        F.count_if(F.isnan("credit_score")).alias("credit_score_nan"),
        F.count_if(~score.between(lo, hi)).alias("credit_score_out_of_range"),
        F.count_if(F.col("income_band").isNotNull() & band.isNull()).alias("income_band_unrecognised"),
        F.count_if(F.col("region").isNotNull() & trim_lower(F.col("region")).isNull()).alias("region_empty"),
        F.count_if(F.col("employment").isNotNull() & trim_lower(F.col("employment")).isNull())
        .alias("employment_empty"),
    )
    names = counts.columns
    return counts.select(F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("n_nulled"))
                                             for n in names])).alias("r")).select("r.*")


# --------------------------------------------------------------------------- score log

SCORE_KEY = ["account_id", "month", "model_name", "model_version"]


def validate_scores(raw: DataFrame) -> DataFrame:
    """Production scores once per key, NaN as NULL, with the reject reason."""
    df = raw.dropDuplicates(SCORE_KEY).withColumn("score", nan_to_null(F.col("score")))
    reason = _reasons((F.col("score").isNull(), "missing_score"),
                      (~F.col("score").between(0.0, 1.0), "score_not_a_probability"))
    return df.withColumn("reason", reason)


def clean_scores(raw: DataFrame) -> DataFrame:
    """One row per (account, month, model, version) whose score is a probability."""
    return validate_scores(raw).filter(F.col("reason").isNull()).drop("reason")


def quarantine_scores(raw: DataFrame) -> DataFrame:
    """Scores that are missing or not probabilities, with their reason."""
    return validate_scores(raw).filter(F.col("reason").isNotNull())


# --------------------------------------------------------------------------- observations

OBSERVATION_COLUMNS = ["obs_id", "experiment_id", "account_id", "arm", "outcome", "observed_at", "received_at"]


def fold_arm(col: Column) -> Column:
    """Arms arrive padded with spaces or tabs and in any case."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def validate_observations(obs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Fold arms and flag rows with an unknown arm, no outcome or a time outside the run.

    ``experiments`` is a fixed catalogue, so it is broadcast after a size check; the
    observation side is never shuffled for this join.
    """
    windows = checked_broadcast(experiments.select("experiment_id", "started_at", "ended_at"))
    df = (obs.withColumn("arm", fold_arm(F.col("arm")))
          .withColumn("outcome", nan_to_null(F.col("outcome")))
          .join(windows, "experiment_id", "left"))
    reason = _reasons(
        (~F.col("arm").isin(*ARMS) | F.col("arm").isNull(), "unknown_arm"),
        (F.col("outcome").isNull(), "missing_outcome"),
        (F.col("started_at").isNull(), "unknown_experiment"),
        ((F.col("observed_at") < F.col("started_at"))
         | (F.col("ended_at").isNotNull() & (F.col("observed_at") > F.col("ended_at"))), "outside_run"),
    )
    return df.withColumn("reason", reason).select(*OBSERVATION_COLUMNS, "reason")


def clean_observations(obs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Each obs_id once (re-deliveries are identical rows), usable rows only."""
    return (validate_observations(obs.dropDuplicates(["obs_id"]), experiments)
            .filter(F.col("reason").isNull()).drop("reason"))


def quarantine_observations(obs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Observations with an unknown arm, no outcome or a time outside the run."""
    return validate_observations(obs.dropDuplicates(["obs_id"]), experiments).filter(F.col("reason").isNotNull())


# --------------------------------------------------------------------------- requests

def clean_requests(raw: DataFrame) -> DataFrame:
    """One row per request_id (re-deliveries are identical), band folded, empty as NULL."""
    return fold_labels(raw.dropDuplicates(["request_id"]), "income_band")
