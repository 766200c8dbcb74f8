"""Panel preparation: cohorts, snapshots, bucketing, standardization, splits and samples.

Inputs are the cleaned tables of :mod:`credlift.sources.ingest`; every function returns
a lazy DataFrame.  Global scalars (a start month, a mean) are computed by one small
aggregate and inlined as literals, so the main plan stays a single scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credlift.functions.numeric import sigmoid
from credlift.functions.random import keyed_uniform
from credlift.functions.text import INCOME_BANDS
from credlift.operators.quantiles import exact_quantiles
from credlift.operators.selection import select_smallest
from credlift.sources.dims import checked_broadcast
from credlift.sources.ingest import TREATMENT_START_MONTH, band_code, band_label


class DuplicateEdgesError(ValueError):
    """Raised when equal-frequency bucket edges coincide, as with heavily tied values."""


# --------------------------------------------------------------------------- bucketing

def quantile_edges(df: DataFrame, col: str, q: int) -> list[float]:
    """The q+1 edges at positions k/q*(n-1) of the sorted non-null values, interpolated."""
    probs = [k / q for k in range(q + 1)]
    row = exact_quantiles(df.withColumn("_g", F.lit(0)), ["_g"], col, probs).first()
    return list(row["q"]) if row and row["q"] is not None else []


def quantile_bucket(df: DataFrame, col: str = "income", q: int = 5,
                    labels: tuple[str, ...] | None = INCOME_BANDS, allow_duplicate_edges: bool = False) -> DataFrame:
    """Label each row with one of ``q`` equal-frequency buckets of ``col``.

    Bucket i holds values in (edge_i, edge_i+1], the minimum going to bucket 0, so the
    bucket is the number of inner edges strictly below the value.  Equal edges raise
    :class:`DuplicateEdgesError` unless ``allow_duplicate_edges`` (then buckets may be empty).
    NULL values get a NULL bucket and do not count toward the edges.
    """
    edges = quantile_edges(df, col, q)
    if not edges:
        return df.withColumn("bucket", F.lit(None).cast("int")).withColumn("label", F.lit(None).cast("string"))
    if not allow_duplicate_edges and len(set(edges)) < len(edges):
        raise DuplicateEdgesError(f"bucket edges of {col} are not distinct: {edges}")
    value = F.col(col)
    bucket = sum((F.when(value > F.lit(float(e)), 1).otherwise(0) for e in edges[1:-1]), F.lit(0))
    bucket = F.when(value.isNotNull(), bucket.cast("int"))
    out = df.withColumn("bucket", bucket)
    if labels is not None:
        mapping = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(i), F.lit(lab))])
        out = out.withColumn("label", F.try_element_at(mapping, F.col("bucket")))
    return out


# --------------------------------------------------------------------------- scaling

def column_moments(df: DataFrame, cols: list[str], sample: bool) -> dict[str, tuple[float, float]]:
    """Mean and (sample or population) sd of each column, in one aggregate."""
    sd = F.stddev_samp if sample else F.stddev_pop
    row = df.agg(*[x for c in cols for x in (F.avg(c).alias(f"m_{c}"), sd(c).alias(f"s_{c}"))]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def standardize(df: DataFrame, cols: tuple[str, ...] = ("income", "credit_score"), sample: bool = False,
                eps: float = 1e-8, require_all: bool = True, prefix: str = "z_") -> DataFrame:
    """Add z-scores ``prefix+col`` = (x - mean) / (sd + eps).

    The causal models use the population sd plus 1e-8 (the default); scorecards use the
    sample sd (``sample=True, eps=0``).  With ``require_all`` the statistics and output
    rows are restricted to rows where every column is non-null.
    """
    base = df
    if require_all:
        for c in cols:
            base = base.filter(F.col(c).isNotNull())
    moments = column_moments(base, list(cols), sample)
    out = base
    for c in cols:
        mean, sd = moments[c]
        if mean is None or sd is None:
            out = out.withColumn(prefix + c, F.lit(None).cast("double"))
        else:
            out = out.withColumn(prefix + c, (F.col(c) - F.lit(mean)) / F.lit(sd + eps))
    return out


def logistic_scorecard(df: DataFrame, intercept: float, coefficients: dict[str, float],
                       lower: float | None = None, upper: float | None = None,
                       score_col: str = "score") -> DataFrame:
    """Probability ``sigmoid(b0 + sum b_c * z_c)`` from given coefficients on sample z-scores.

    The z-scores use the mean and sample sd over rows where every input is non-null;
    a row missing an input gets a NULL score.  Optional bounds clip the probability.
    """
    cols = list(coefficients)
    complete = df
    for c in cols:
        complete = complete.filter(F.col(c).isNotNull())
    moments = column_moments(complete, cols, sample=True)
    logit = F.lit(float(intercept))
    for c, b in coefficients.items():
        mean, sd = moments[c]
        logit = logit + F.lit(float(b)) * (F.col(c) - F.lit(mean)) / F.lit(sd)
    score = sigmoid(logit)
    if lower is not None:
        score = F.greatest(score, F.lit(float(lower)))
    if upper is not None:
        score = F.least(score, F.lit(float(upper)))
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return df.withColumn(score_col, F.when(present, score))


# --------------------------------------------------------------------------- panel shapes

def unit_facts(panel: DataFrame) -> DataFrame:
    """Per account: assigned arm (max flag) and first default month (12 if none)."""
    return panel.groupBy("account_id").agg(
        F.max("treatment_assigned").alias("assigned"),
        F.coalesce(F.min(F.when(F.col("defaulted") == 1, F.col("month"))), F.lit(12)).alias("event_month"),
    )


def expand_panel(units: DataFrame, panel: DataFrame, n_months: int = 12,
                 start_month: int = TREATMENT_START_MONTH) -> DataFrame:
    """Every account for every month 0..n-1, with activity, a linear trend and the default flag.

    Accounts without panel rows are unassigned and never default.  Rows continue after
    the default month.  The twelve-fold expansion is a generator, not a join.
    """
    facts = unit_facts(panel)
    base = units.select("account_id").join(facts, "account_id", "left")
    months = F.explode(F.sequence(F.lit(0), F.lit(n_months - 1))).alias("month")
    rows = base.select("account_id", F.coalesce("assigned", F.lit(0)).alias("assigned"),
                       F.coalesce("event_month", F.lit(12)).alias("event_month"), months)
    return rows.select(
        "account_id", F.col("month").cast("int").alias("month"),
        F.col("assigned").cast("int").alias("treatment_assigned"),
        F.when((F.col("assigned") == 1) & (F.col("month") >= start_month), 1).otherwise(0)
        .cast("int").alias("treatment_active"),
        (F.col("month") * 2).cast("int").alias("spending_momentum"),
        F.when(F.col("month") == F.col("event_month"), 1).otherwise(0).cast("int").alias("defaulted"),
    )


def treatment_start(panel: DataFrame) -> int | None:
    """First month in which any row is treated, or None."""
    return panel.agg(F.min(F.when(F.col("treatment_active") == 1, F.col("month")))).first()[0]


COHORT_COLUMNS = ["account_id", "month", "income", "credit_score", "income_band", "treatment_active", "revenue"]


def analysis_cohort(panel: DataFrame, outcome: str = "revenue", treatment: str = "treatment_active",
                    covariates: tuple[str, ...] = ("income", "credit_score")) -> DataFrame:
    """Rows from the first month anyone is treated, with outcome, treatment and covariates present."""
    start = treatment_start(panel)
    df = panel if start is None else panel.filter(F.col("month") >= F.lit(start))
    return df.dropna(subset=[outcome, treatment, *covariates]).select(*COHORT_COLUMNS)


def unit_snapshot(panel: DataFrame) -> DataFrame:
    """Each account's row in the panel's last month, labelled with ever-default.

    One aggregate per account over fixed-width columns (the band as a small code), so
    it runs as a hash aggregate: the values of the account's last month and the max
    default flag.  It also tells the panel's last month, so the panel is read once.
    Accounts without a row in that month are absent.
    """

    def pick(col):
        return F.max_by(col, F.col("month"))

    agg = panel.groupBy("account_id").agg(
        F.max("month").alias("last"),
        pick(F.col("income")).alias("income"), pick(F.col("credit_score")).alias("credit_score"),
        pick(band_code(F.col("income_band"))).alias("band"),
        pick(F.col("treatment_assigned")).alias("treatment_assigned"), pick(F.col("revenue")).alias("revenue"),
        F.max("defaulted").alias("ever_default")).persist()
    last = agg.agg(F.max("last")).first()[0]
    return agg.filter(F.col("last") == F.lit(last)).select(
        "account_id", "income", "credit_score", band_label(F.col("band")).alias("income_band"),
        "treatment_assigned", "revenue", F.col("ever_default").cast("int").alias("ever_default"))


def panel_summary(panel: DataFrame, raw: DataFrame) -> DataFrame:
    """Accounts, rows, default events and defaulting accounts of the clean panel, and raw rows."""
    clean = panel.agg(
        F.countDistinct("account_id").alias("n_accounts"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("defaulted") == 1).alias("n_events"),
        F.countDistinct(F.when(F.col("defaulted") == 1, F.col("account_id"))).alias("n_accounts_with_event"),
    )
    raw_rows = raw.count()
    return clean.select(*[F.col(c).cast("long") for c in
                          ["n_accounts", "n_rows", "n_events", "n_accounts_with_event"]],
                        F.lit(raw_rows).cast("long").alias("raw_rows"))


def events_by_period(panel: DataFrame) -> DataFrame:
    """Rows and default events per month, and whether any event precedes the last month.

    The window below spans the per-month aggregate (one row per month), never fact rows.
    """
    per = panel.groupBy("month").agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.count_if(F.col("defaulted") == 1).alias("n_events"))
    every = Window.partitionBy(F.lit(0))
    last = F.max("month").over(every)
    first_event = F.min(F.when(F.col("n_events") > 0, F.col("month"))).over(every)
    return per.select(
        "month", F.col("n_rows").cast("long"), F.col("n_events").cast("long"),
        F.coalesce(first_event < last, F.lit(False)).alias("early_events"),
    )


def covariate_balance(accounts: DataFrame, panel: DataFrame,
                      covariates: tuple[str, ...] = ("income", "credit_score")) -> DataFrame:
    """Account counts and covariate means per assigned arm, exposing confounded assignment."""
    arms = panel.groupBy("account_id").agg(F.max("treatment_assigned").alias("arm"))
    units = accounts.select("account_id", *covariates).join(arms, "account_id")
    long = units.unpivot(["account_id", "arm"], list(covariates), "feature", "value")
    return (long.groupBy("feature", "arm")
            .agg(F.count("value").alias("n"), F.avg("value").alias("mean"))
            .select("feature", F.col("arm").cast("int"), F.col("n").cast("long"), "mean"))


class UnmappedSegmentError(ValueError):
    """Raised when a unit's segment has no entry in the effect map."""


def segment_effect_lookup(units: DataFrame, effects: DataFrame, segment_col: str = "income_band") -> DataFrame:
    """Attach each unit's segment effect; fail naming any segment the map lacks.

    ``effects`` maps ``segment`` to ``cate``; units with a NULL segment are left out.
    """
    emap = checked_broadcast(effects.select("segment", "cate"))
    have = units.filter(F.col(segment_col).isNotNull())
    missing = [r[0] for r in have.select(segment_col).distinct()
               .join(emap, have[segment_col] == emap["segment"], "left_anti").limit(20).collect()]
    if missing:
        raise UnmappedSegmentError(f"segments without an effect: {sorted(missing)}")
    return (have.join(emap, have[segment_col] == emap["segment"])
            .select("account_id", F.col(segment_col).alias("income_band"), "cate"))


def population_effect(lookup: DataFrame) -> float | None:
    """Mean attached effect over the mapped units: the population average effect."""
    return lookup.agg(F.avg("cate")).first()[0]


def stratified_split(units: DataFrame, label: str = "ever_default", test_share: float = 0.3,
                     seed: str = "split") -> DataFrame:
    """Exact per-label test share: round(share * n) accounts with the smallest keyed draw.

    The draw depends only on the account id and the seed, so reruns and repartitioning
    give the same split and covariates play no part.
    """
    u = units.withColumn("_u", keyed_uniform(seed, "account_id"))
    marked = select_smallest(u, [label], "_u", F.round(F.col("_n") * F.lit(test_share)), flag="_test")
    return marked.withColumn("split", F.when(F.col("_test"), "test").otherwise("train")).drop("_u", "_test")


def capped_group_sample(panel: DataFrame, cap: int | None = 2000, arm: str = "treatment_active",
                        required: tuple[str, ...] = ("revenue", "income", "credit_score"),
                        seed: str = "cap") -> DataFrame:
    """Up to ``cap`` rows per arm without replacement, every row equally likely.

    Rows with a non-0/1 arm or missing values are dropped first.  The rows kept are the
    ``cap`` smallest keyed draws of (account_id, month), found exactly without ranking
    a whole arm in one task.  ``cap=None`` keeps every row.
    """
    valid = panel.filter(F.col(arm).isin(0, 1)).dropna(subset=list(required))
    if cap is None:
        return valid
    u = valid.withColumn("_u", keyed_uniform(seed, "account_id", "month"))
    marked = select_smallest(u, [arm], "_u", F.least(F.col("_n"), F.lit(int(cap))), flag="_keep")
    return marked.filter("_keep").drop("_u", "_keep")
