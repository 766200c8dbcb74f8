"""Difference-in-differences on the monthly panel.

The panel is reduced once to one row per account carrying its arm and the revenue
sum and row count of every period; cells, the estimate, the bootstrap and the placebo
test all read that reduction, so the fact table is scanned and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credlift.operators.bootstrap import FULL_SAMPLE, estimate_and_interval, resampled_sums
from credlift.sources.ingest import TREATMENT_START_MONTH, band_code, band_label

PERIODS = ("pre", "post")


def account_periods(panel: DataFrame, start_month: int = TREATMENT_START_MONTH,
                    first_month: int | None = None, by: list[str] | None = None) -> DataFrame:
    """Per account: arm (max assignment over all rows) and revenue sums/counts pre and post.

    Months below ``first_month`` are ignored (the placebo test uses a window of months);
    rows with NULL revenue count toward the arm only.
    """
    by = by or []
    y = F.col("revenue")
    in_window = F.lit(True) if first_month is None else F.col("month") >= first_month
    pre = in_window & (F.col("month") < start_month) & y.isNotNull()
    post = in_window & (F.col("month") >= start_month) & y.isNotNull()
    return panel.groupBy("account_id", *by).agg(
        F.max("treatment_assigned").cast("int").alias("arm"),
        F.sum(F.when(pre, y)).alias("pre_sum"), F.count(F.when(pre, 1)).alias("pre_n"),
        F.sum(F.when(post, y)).alias("post_sum"), F.count(F.when(post, 1)).alias("post_n"),
    )


def did_cells(units: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Row-weighted mean revenue, rows and accounts per (arm, period)."""
    by = by or []
    agg = units.groupBy(*by, "arm").agg(
        F.sum("pre_n").alias("pre_rows"), F.count(F.when(F.col("pre_n") > 0, 1)).alias("pre_accounts"),
        F.sum("pre_sum").alias("pre_total"),
        F.sum("post_n").alias("post_rows"), F.count(F.when(F.col("post_n") > 0, 1)).alias("post_accounts"),
        F.sum("post_sum").alias("post_total"),
    )
    cells = [F.struct(F.lit(p).alias("period"), F.col(f"{p}_rows").cast("long").alias("n_rows"),
                      F.col(f"{p}_accounts").cast("long").alias("n_accounts"),
                      F.try_divide(F.col(f"{p}_total"), F.col(f"{p}_rows")).alias("mean_revenue"))
             for p in PERIODS]
    return (agg.select(*by, "arm", F.explode(F.array(*cells)).alias("c"))
            .filter(F.col("c.n_rows") > 0)
            .select(*by, "arm", "c.period", "c.n_rows", "c.n_accounts", "c.mean_revenue"))


def _cell_mean(arm: int, period: str):
    return F.max(F.when((F.col("arm") == arm) & (F.col("period") == period), F.col("mean_revenue")))


def did_effect(cells: DataFrame, by: list[str] | None = None, method: str = "did") -> DataFrame:
    """(treated post - treated pre) - (control post - control pre); NULL if a cell is empty."""
    by = by or []
    means = cells.groupBy(*by).agg(
        _cell_mean(1, "pre").alias("treated_pre"), _cell_mean(1, "post").alias("treated_post"),
        _cell_mean(0, "pre").alias("control_pre"), _cell_mean(0, "post").alias("control_post"),
    )
    ate = (F.col("treated_post") - F.col("treated_pre")) - (F.col("control_post") - F.col("control_pre"))
    return means.select(*by, F.lit(method).alias("method"), "treated_pre", "treated_post", "control_pre",
                        "control_post", ate.alias("ate"))


def _replicate_ate(units: DataFrame, replicates: int, seed: str, distinct_draws: bool) -> DataFrame:
    """DiD estimate of every replicate and of the full sample (``FULL_SAMPLE``).

    Units are resampled within their arm; an empty cell makes that replicate's estimate NULL.
    """
    sums = {f"{p}_{part}_{arm}": F.when(F.col("arm") == arm, F.col(f"{p}_{part}"))
            for p in PERIODS for part in ("sum", "n") for arm in (0, 1)}
    per = resampled_sums(units, ["account_id"], sums, replicates, seed, distinct_draws=distinct_draws)

    def gain(arm: int) -> Column:
        """Change of the arm's row-weighted mean revenue."""
        return F.try_divide(f"post_sum_{arm}", f"post_n_{arm}") - F.try_divide(f"pre_sum_{arm}", f"pre_n_{arm}")

    return per.select("replicate", (gain(1) - gain(0)).alias("ate"))


def did_bootstrap_ci(units: DataFrame, replicates: int = 500, level: float = 0.95, seed: str = "did",
                     distinct_draws: bool = False) -> DataFrame:
    """Percentile interval of the DiD effect over account resamples drawn within each arm.

    Poisson weights resample every account independently, so each arm is resampled on
    its own.  ``distinct_draws`` counts a repeatedly drawn account once.
    """
    reps = _replicate_ate(units, replicates, seed, distinct_draws)
    ci = estimate_and_interval(reps, F.col("ate"), F.col("ate"), level)
    return ci.select(F.lit("did").alias("method"), F.col("estimate").cast("double").alias("ate"), "ci_lower",
                     "ci_upper", "n_replicates")


def did_placebo(panel: DataFrame, start_month: int = TREATMENT_START_MONTH, lead: int = 2,
                replicates: int = 500, alpha: float = 0.05, seed: str = "placebo",
                distinct_draws: bool = False) -> DataFrame:
    """DiD on pre-period rows with a false start ``lead`` months early, and its resampled p-value.

    ``p_value`` is the share of replicates at least as large in absolute value as the
    estimate (uncentred; it stays near or above 0.5 and rarely rejects);
    ``p_value_centered`` uses |replicate - estimate| >= |estimate|, a proper bootstrap
    test of a zero placebo effect.  With a false start below month 1 the test is
    untestable and both p-values are NULL.
    """
    false_start = start_month - lead
    pre_rows = panel.filter(F.col("month") < start_month)
    if false_start < 1:
        return pre_rows.sparkSession.range(1).select(
            F.lit(false_start).alias("false_start"), F.lit(None).cast("double").alias("placebo_ate"),
            F.lit(None).cast("double").alias("p_value"), F.lit(None).cast("double").alias("p_value_centered"),
            F.lit(None).cast("boolean").alias("parallel_trends"), F.lit(0).alias("n_replicates"))
    units = account_periods(pre_rows, start_month=false_start)
    reps = _replicate_ate(units, replicates, seed, distinct_draws)
    # the window spans one row per replicate
    est = F.max(F.when(F.col("replicate") == FULL_SAMPLE, F.col("ate"))).over(Window.partitionBy(F.lit(0)))
    rows = reps.withColumn("_est", est)
    counted = (F.col("replicate") != FULL_SAMPLE) & F.col("ate").isNotNull()

    def share(cond):
        return F.avg(F.when(counted & F.col("_est").isNotNull(), F.when(cond, 1.0).otherwise(0.0)))

    tests = rows.agg(
        F.max(F.when(F.col("replicate") == FULL_SAMPLE, F.col("ate"))).cast("double").alias("placebo_ate"),
        share(F.abs("ate") >= F.abs("_est")).alias("p_value"),
        share(F.abs(F.col("ate") - F.col("_est")) >= F.abs("_est")).alias("p_value_centered"),
        F.count(F.when(counted, 1)).cast("int").alias("n_replicates"),
    )
    return tests.select(
        F.lit(false_start).alias("false_start"), "placebo_ate", "p_value", "p_value_centered",
        (F.col("p_value") > alpha).alias("parallel_trends"), "n_replicates")

def latest_segment(panel: DataFrame, segment_col: str = "income_band") -> DataFrame:
    """Each account's segment: its value in the latest month where it is non-null.

    Income bands are carried as small integer codes through the aggregate so it stays a
    hash aggregate; any other segment column is aggregated as it is.
    """
    rows = panel.filter(F.col(segment_col).isNotNull())
    if segment_col != "income_band":
        return rows.groupBy("account_id").agg(F.max_by(F.col(segment_col), F.col("month")).alias("segment"))
    agg = rows.groupBy("account_id").agg(F.max_by(band_code(F.col(segment_col)), F.col("month")).alias("code"))
    return agg.select("account_id", band_label(F.col("code")).alias("segment"))


def did_effect_by_segment(panel: DataFrame, segment_col: str = "income_band",
                          start_month: int = TREATMENT_START_MONTH) -> DataFrame:
    """DiD effect within each segment, with treated and control account counts."""
    rows = panel.filter(F.col("revenue").isNotNull())
    units = account_periods(rows, start_month).join(latest_segment(rows, segment_col), "account_id")
    effect = did_effect(did_cells(units, by=["segment"]), by=["segment"])
    counts = units.groupBy("segment").agg(
        F.count(F.when(F.col("arm") == 1, 1)).alias("n_treated_accounts"),
        F.count(F.when(F.col("arm") == 0, 1)).alias("n_control_accounts"))
    return counts.join(effect, "segment", "left").select(
        "segment", F.col("n_treated_accounts").cast("long"), F.col("n_control_accounts").cast("long"), "ate")


def event_study(panel: DataFrame, start_month: int = TREATMENT_START_MONTH) -> DataFrame:
    """Monthly treated-minus-control gap in mean revenue, relative to the pre-period gap.

    Arms are the accounts' assigned arms.  ``relative_gap`` is the month's gap minus
    the row-weighted mean gap of the pre-period months; under parallel trends it stays
    near 0 before the start and jumps to the effect on the treated afterwards.
    """
    arms = panel.groupBy("account_id").agg(F.max("treatment_assigned").cast("int").alias("arm"))
    rows = panel.filter(F.col("revenue").isNotNull()).join(arms, "account_id")
    monthly = rows.groupBy("month").agg(
        F.avg(F.when(F.col("arm") == 1, F.col("revenue"))).alias("treated_mean"),
        F.avg(F.when(F.col("arm") == 0, F.col("revenue"))).alias("control_mean"),
        F.count(F.when(F.col("arm") == 1, 1)).alias("n_treated"), F.count(F.when(F.col("arm") == 0, 1)).alias("n_control"))
    gap = F.col("treated_mean") - F.col("control_mean")
    pre = rows.filter(F.col("month") < start_month).agg(
        (F.avg(F.when(F.col("arm") == 1, F.col("revenue"))) - F.avg(F.when(F.col("arm") == 0, F.col("revenue"))))
        .alias("g")).first()["g"]
    return monthly.select(
        "month", (F.col("month") - F.lit(start_month)).alias("relative_month"),
        F.col("n_treated").cast("long"), F.col("n_control").cast("long"), "treated_mean", "control_mean",
        gap.alias("gap"), (gap - F.lit(pre).cast("double")).alias("relative_gap")).orderBy("month")
