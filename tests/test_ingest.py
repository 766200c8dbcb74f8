"""Ingestion rules: quarantine, latest-load-wins merges, idempotence and label folding."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from credlift.functions.time import utc_instant

from credlift.functions.text import fold_labels, fold_text
from credlift.plans import inputs
from credlift.plans import panel as plans
from credlift.sources import ingest
from credlift.sources.tablestore import read_latest


def test_merge_is_idempotent_and_equals_full_ingest(spark, sf001):
    raw = inputs.raw(spark, sf001, "account_months")
    cutoff = utc_instant(plans.CORRECTION_CUTOFF)
    root = tempfile.mkdtemp(prefix="credlift-merge-")
    plans.write_clean_panel(raw.filter(F.col("loaded_at") < cutoff), f"{root}/clean", f"{root}/q")
    delivery = raw.filter(F.col("loaded_at") >= cutoff)
    once = plans.merge_delivery(spark, f"{root}/clean", delivery, f"{root}/q").collect()
    twice = plans.merge_delivery(spark, f"{root}/clean", delivery, f"{root}/q").collect()
    full = ingest.clean_panel(raw).collect()
    assert sorted(once) == sorted(twice) == sorted(full)


def test_quarantine_has_reasons_and_no_valid_rows(spark, sf001):
    raw = inputs.raw(spark, sf001, "account_months")
    q = ingest.quarantine_panel(raw)
    assert q.filter(F.col("reason").isNull()).count() == 0
    clean_keys = ingest.clean_panel(raw).select("account_id", "month", "loaded_at")
    assert q.join(clean_keys, ["account_id", "month", "loaded_at"]).count() == 0


def test_one_row_per_key_latest_load(spark, sf001):
    clean = inputs.panel(spark, sf001)
    assert clean.count() == clean.select("account_id", "month").distinct().count()
    valid = ingest.validate_panel(inputs.raw(spark, sf001, "account_months")).filter(F.col("reason").isNull())
    latest = valid.groupBy("account_id", "month").agg(F.max("loaded_at").alias("loaded_at"))
    assert clean.select("account_id", "month", "loaded_at").exceptAll(latest).count() == 0


def test_rerun_gives_same_table(spark, sf001):
    a = plans.ingest_account_months(spark, sf001).collect()
    b = plans.ingest_account_months(spark, sf001).collect()
    assert sorted(a) == sorted(b)


def test_account_cleaning_counts_and_ranges(spark, sf001):
    raw = inputs.raw(spark, sf001, "accounts")
    clean = ingest.clean_accounts(raw)
    assert clean.count() == raw.count()
    assert clean.filter((F.col("income") <= 0) | ~F.col("credit_score").between(300, 850)).count() == 0
    counts = {r["rule"]: r["n_nulled"] for r in ingest.account_null_counts(raw).collect()}
    assert set(counts) >= {"income_not_positive", "credit_score_out_of_range", "income_band_unrecognised"}


def test_fold_text_rules():
    # full-width letters, padding and case variants of a band label, made up for the test
    assert fold_text("ｍｅｄｉｕｍ_ｈｉｇｈ") == "medium_high"
    assert fold_text(" \tHigh ") == "high"
    assert fold_text("   ") is None
    assert fold_text("premium", ["low", "high"]) is None


def test_fold_labels_dictionary_and_join_paths_agree(spark):
    values = ["LOW", " low", "ｌｏｗ", "Medium_High ", "mid", "", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, b string")
    small = {r[0]: r[1] for r in fold_labels(df, "b").collect()}
    big = {r[0]: r[1] for r in fold_labels(df, "b", map_limit=1).collect()}
    assert small == big == {0: "low", 1: "low", 2: "low", 3: "medium_high", 4: "mid", 5: None, 6: None}


def test_score_log_quarantine(spark, sf001):
    raw = inputs.raw(spark, sf001, "score_log")
    clean = ingest.clean_scores(raw)
    assert clean.filter(~F.col("score").between(0, 1) | F.col("score").isNull()).count() == 0
    key = ["account_id", "month", "model_name", "model_version"]
    assert clean.count() == clean.select(*key).distinct().count()


def test_versioned_store_keeps_old_versions(spark):
    from credlift.sources.tablestore import manifest, write_version

    root = tempfile.mkdtemp(prefix="credlift-store-")
    first = write_version(spark.range(3), root)
    write_version(spark.range(5), root)
    assert read_latest(spark, root).count() == 5
    assert spark.read.parquet(first.path).count() == 3
    assert manifest(spark, root).count() == 2


def test_merge_rewrites_only_touched_months(spark, sf001):
    from credlift.sources.tablestore import current_partitions

    raw = inputs.raw(spark, sf001, "account_months")
    root = tempfile.mkdtemp(prefix="credlift-merge1-")
    plans.write_clean_panel(raw, f"{root}/clean", f"{root}/q")
    before = current_partitions(spark, f"{root}/clean")
    # a correction of month 5 rows, loaded later with revised revenue, made up for the test
    late = (raw.filter(F.col("month") == 5).limit(20)
            .withColumn("loaded_at", utc_instant("2026-02-01 00:00:00"))
            .withColumn("revenue", F.lit(123.0)))
    merged = plans.merge_delivery(spark, f"{root}/clean", late, f"{root}/q")
    after = current_partitions(spark, f"{root}/clean")
    assert {k for k in after if after[k] != before[k]} == {"5"}
    fixed = merged.join(late.select("account_id", "month"), ["account_id", "month"])
    valid = ingest.validate_panel(late).filter(F.col("reason").isNull()).count()
    assert fixed.filter(F.col("revenue") == 123.0).count() == valid


def test_decide_batch_rerun_replaces_output(spark, sf001):
    from credlift.plans import policy as policy_plans
    from credlift.session import shared_dir
    from credlift.sources.tablestore import manifest

    first = policy_plans.decide_batch(spark, sf001).collect()
    root = f"{shared_dir(spark)}/tables/decisions"
    versions = manifest(spark, root).count()
    second = policy_plans.decide_batch(spark, sf001).collect()
    assert sorted(first) == sorted(second)
    assert manifest(spark, root).count() == versions + 1


def test_partitioned_store_round_trips_awkward_values(spark):
    """Partition values that need escaping, and a NULL, come back from the store unchanged."""
    from credlift.sources.tablestore import read_partitions, write_partitions

    root = tempfile.mkdtemp(prefix="credlift-parts-")
    rows = [(1, "x=y"), (2, "a b"), (3, "50%"), (4, None), (5, "x=y")]
    df = spark.createDataFrame(rows, "id long, part string")
    write_partitions(df, root, "part")
    back = sorted((r["id"], r["part"]) for r in read_partitions(spark, root, "part").collect())
    assert back == sorted(rows, key=lambda r: r[0])
    empty = write_partitions(df.filter("id < 0"), f"{root}-empty", "part")
    assert empty
