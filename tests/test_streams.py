"""Streams equal their batch counterparts across several micro-batches and a restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from credlift.functions.time import utc_instant

from credlift.operators import experiments as exp_ops
from credlift.plans import inputs
from credlift.sources.tablestore import read_latest
from credlift.streaming import observations
from credlift.streaming.common import upsert_versions


def split_into_files(src: str, parts: int, copies_from_first: int = 25) -> tuple[str, list[str]]:
    """Split a table into ``parts`` files in row order; the last file repeats rows of the first,
    as a late re-delivery would (the repeated rows are copies of real rows, made for the test)."""
    table = pq.read_table(src)
    folder = tempfile.mkdtemp(prefix="credlift-stream-")
    size = (table.num_rows + parts - 1) // parts
    names = []
    for i in range(parts):
        chunk = table.slice(i * size, size)
        if i == parts - 1:
            chunk = pa.concat_tables([chunk, table.slice(0, copies_from_first)])
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, name)
        names.append(name)
    return folder, names


@pytest.fixture(scope="module")
def obs_files(sf001):
    return split_into_files(os.path.join(sf001, "experiment_observations.parquet"), 4)


def test_ingest_stream_equals_batch_after_restart(spark, sf001, obs_files):
    folder, names = obs_files
    exps = inputs.experiments(spark, sf001)
    out = tempfile.mkdtemp(prefix="credlift-out-")
    # first run sees the first two files only
    staged = tempfile.mkdtemp(prefix="credlift-staged-")
    for n in names[:2]:
        os.link(n, os.path.join(staged, os.path.basename(n)))
    observations.ingest_observations(spark, staged, exps, out, max_files_per_trigger=1)
    for n in names[2:]:
        os.link(n, os.path.join(staged, os.path.basename(n)))
    got = observations.ingest_observations(spark, staged, exps, out, max_files_per_trigger=1)
    want = inputs.observations(spark, sf001)
    assert got.count() == want.count() == got.select("obs_id").distinct().count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_sprt_stream_equals_batch(spark, sf001, obs_files):
    folder, _ = obs_files
    exps = inputs.experiments(spark, sf001)
    got = observations.sprt_stream(spark, folder, exps, tempfile.mkdtemp(prefix="credlift-sprt-"),
                                   max_files_per_trigger=1)
    want = exp_ops.sprt_decision(inputs.observations(spark, sf001), exps)
    g = {r["experiment_id"]: r for r in got.collect()}
    w = {r["experiment_id"]: r for r in want.collect()}
    assert g.keys() == w.keys()
    for k in w:
        assert (g[k]["n_treatment"], g[k]["n_control"], g[k]["decision"]) == \
            (w[k]["n_treatment"], w[k]["n_control"], w[k]["decision"])
        assert g[k]["log_lr"] == pytest.approx(w[k]["log_lr"], rel=1e-9, abs=1e-9)


def test_drift_stream_counts_every_day(spark, sf001, obs_files):
    folder, _ = obs_files
    exps = inputs.experiments(spark, sf001)
    clean = inputs.observations(spark, sf001).persist()
    base = observations.baseline_bins(clean)
    got = observations.drift_stream(spark, folder, exps, base, tempfile.mkdtemp(prefix="credlift-drift-"),
                                    max_files_per_trigger=1)
    days = (clean.filter(F.col("observed_at") >= utc_instant(observations.BASELINE_END))
            .groupBy(F.window("observed_at", "1 day").start.alias("d")).count())
    want = {r["d"]: r["count"] for r in days.collect()}
    have = {r["window_start"]: r["n"] for r in got.collect()}
    assert have == want
    assert all(r["psi"] >= 0 for r in got.collect())


def test_latched_stream_keeps_a_stop(spark, sf001, obs_files):
    folder, _ = obs_files
    exps = inputs.experiments(spark, sf001)
    out = tempfile.mkdtemp(prefix="credlift-latch-")
    latched = {r["experiment_id"]: r["decision"] for r in
               observations.sprt_stream(spark, folder, exps, out, max_files_per_trigger=1, latch=True).collect()}
    free = {r["experiment_id"]: r["decision"] for r in
            exp_ops.sprt_decision(inputs.observations(spark, sf001), exps).collect()}
    assert latched.keys() == free.keys()
    # a latched experiment may only differ from the final free-running one by having stopped earlier
    assert all(latched[k] == free[k] or latched[k] != "continue" for k in free)


def test_batch_replay_and_partial_attempt_are_not_read_twice(spark):
    from credlift.streaming.common import committed_batches_sink, read_committed

    out = tempfile.mkdtemp(prefix="credlift-commit-")
    sink = committed_batches_sink(out, {"rows": lambda b: b})
    batch = spark.range(10).withColumnRenamed("id", "x")
    sink(batch, 0)
    sink(batch, 0)  # the same batch replayed after a failure
    sink(spark.range(10, 15).withColumnRenamed("id", "x"), 1)
    # an attempt whose commit record was never written, as after a crash mid-batch
    spark.range(100, 200).withColumnRenamed("id", "x").write.parquet(f"{out}/rows/batch=2/attempt=unfinished")
    got = sorted(r["x"] for r in read_committed(spark, out, "rows", "x long").collect())
    assert got == list(range(15))


def test_the_writing_task_does_not_compute_a_table_alone(spark, tmp_path):
    """Merged tables and the frozen baseline are one file, but every partition is computed by its own task."""
    task = F.udf(lambda _: TaskContext.get().partitionId(), "int").asNondeterministic()
    batch = spark.range(0, 80, 1, 8).withColumn("task", task("id"))
    merge = upsert_versions(f"{tmp_path}/merged", ["id"])
    merge(batch.filter("id < 40"), 0)
    merge(batch, 1)
    for table in (read_latest(spark, f"{tmp_path}/merged"), observations.frozen(batch, f"{tmp_path}/frozen")):
        rows = table.collect()
        assert sorted(r["id"] for r in rows) == list(range(80))
        assert len({r["task"] for r in rows}) == 8
        assert len(table.inputFiles()) == 1
