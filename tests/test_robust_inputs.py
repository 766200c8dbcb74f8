"""Folder tables in any order of time, unreadable manifests and edge values."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from credlift.operators import fairness
from credlift.plans import experiments
from credlift.sources.tablestore import current_partitions, latest_version, write_version


@pytest.fixture(scope="module")
def newest_first(spark, sf001) -> str:
    """The tables with observations and requests as folders whose oldest files hold the newest rows."""
    folder = tempfile.mkdtemp(prefix="credlift-folders-")
    for name in ("experiments", "offer_effects"):
        os.symlink(f"{sf001}/{name}.parquet", f"{folder}/{name}.parquet")
    for name, time in (("experiment_observations", "observed_at"), ("decision_requests", "requested_at")):
        path = f"{folder}/{name}.parquet"
        spark.read.parquet(f"{sf001}/{name}.parquet").repartitionByRange(4, F.desc(time)).write.parquet(path)
        for age, file in enumerate(sorted(f for f in os.listdir(path) if f.startswith("part-"))):
            os.utime(f"{path}/{file}", (1_700_000_000 + 1000 * age,) * 2)
    return folder


def test_unreadable_manifests_are_errors_and_missing_ones_are_not(spark):
    root = tempfile.mkdtemp(prefix="credlift-store-")
    assert latest_version(spark, f"{root}/none") is None and current_partitions(spark, f"{root}/none") == {}
    write_version(spark.range(3), root)
    for folder, read in (("_manifest", latest_version), ("_partitions", current_partitions)):
        os.makedirs(f"{root}/{folder}", exist_ok=True)
        with open(f"{root}/{folder}/part-broken.parquet", "w") as file:
            file.write("deliberately not a Parquet file")
        with pytest.raises(Exception, match="(?i)parquet"):
            read(spark, root)


def test_scores_of_zero_are_not_above_threshold_zero(spark):
    rows = [("low", 1, 0.0), ("low", 1, 0.0), ("low", 1, 0.6), ("low", 1, 0.7), ("low", 0, 0.1)]
    scored = spark.createDataFrame(rows, "segment string, label int, score double")
    best = fairness.group_thresholds(scored, target_tpr=1.0).first()
    assert (best.threshold, round(best.tpr, 6)) == (0.0, 0.5)


def test_auc_of_an_empty_snapshot_is_null(spark):
    empty = spark.createDataFrame([], "segment string, label int, score double")
    assert tuple(fairness.roc_auc(empty).first()) == (0, 0, None)
