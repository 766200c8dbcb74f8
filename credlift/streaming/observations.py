"""Streaming jobs over logged experiment observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credlift.functions.time import utc_instant
from credlift.operators import drift as drift_ops
from credlift.operators import experiments as exp_ops
from credlift.sources import ingest
from credlift.sources.schemas import EXPERIMENT_OBSERVATIONS
from credlift.sources.tablestore import read_if_exists, read_latest, write_version
from credlift.streaming.common import (committed_batches_sink, one_file, read_committed, read_stream,
                                       run_to_end, upsert_versions)


def validated_stream(spark: SparkSession, source: str, experiments: DataFrame,
                     max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Observations as a stream: one row per obs_id, arms folded, each row with its reject reason.

    The state keeps every obs_id, with no watermark: files may arrive in any order of time,
    and a row is never too late to count.
    """
    raw = read_stream(spark, source, EXPERIMENT_OBSERVATIONS, max_files_per_trigger, glob)
    return ingest.validate_observations(raw.dropDuplicates(["obs_id"]), experiments)


def ingest_observations(spark: SparkSession, source: str, experiments: DataFrame, out_root: str,
                        max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Append clean observations to ``out_root/clean`` and rejects to ``out_root/quarantine``.

    One streaming query reads the source and keeps the de-duplication state; each
    batch writes both outputs and commits them together (see
    :func:`~credlift.streaming.common.committed_batches_sink`), so rerunning after a stop
    resumes from the checkpoint without loss or repeats.
    """
    validated = validated_stream(spark, source, experiments, max_files_per_trigger, glob)
    sink = committed_batches_sink(out_root, {
        "clean": lambda b: b.filter(F.col("reason").isNull()).drop("reason"),
        "quarantine": lambda b: b.filter(F.col("reason").isNotNull()),
    })
    writer = validated.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out_root}/_checkpoints/ingest")
    run_to_end(writer)
    return read_committed(spark, out_root, "clean", EXPERIMENT_OBSERVATIONS)


def sprt_stream(spark: SparkSession, source: str, experiments: DataFrame, out_root: str,
                max_files_per_trigger: int | None = None, glob: str | None = None, latch: bool = False,
                two_sample: bool = False) -> DataFrame:
    """Keep every experiment's SPRT current: counts and sums per arm as streaming state.

    After each batch the decision of every experiment the batch touched is recomputed
    from its running totals and merged into a versioned decision table.  By default a
    later batch can move an experiment back between the bounds; with ``latch`` a stop,
    once recorded, is final.
    """
    clean = validated_stream(spark, source, experiments, max_files_per_trigger, glob) \
        .filter(F.col("reason").isNull())
    sums = exp_ops.arm_sums(clean)
    cat = exp_ops.checked_broadcast(experiments.select("experiment_id", "mde_rel", "alpha", "beta"))
    sink = upsert_versions(f"{out_root}/decisions", ["experiment_id"],
                           project=lambda batch: exp_ops.sprt_from_sums(batch, cat, two_sample),
                           keep_current=(F.col("decision") != "continue") if latch else None)
    writer = (sums.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", f"{out_root}/_checkpoints/sprt"))
    run_to_end(writer)
    return read_latest(spark, f"{out_root}/decisions")


# The frozen drift baseline: the first week of observations, and daily windows after it.
BASELINE_START = "2025-03-01 00:00:00"
BASELINE_END = "2025-03-08 00:00:00"


def baseline_bins(observations: DataFrame, start: str = BASELINE_START, end: str = BASELINE_END) -> DataFrame:
    """Ten-bin histogram of the baseline week's outcomes (cleaned observations, batch)."""
    week = observations.filter((F.col("observed_at") >= utc_instant(start))
                               & (F.col("observed_at") < utc_instant(end)))
    return drift_ops.baseline_histogram(week.select("outcome"), ["outcome"])


def frozen(baseline: DataFrame, path: str) -> DataFrame:
    """The baseline stored at ``path``; the first run stores the given one there."""
    stored = read_if_exists(baseline.sparkSession, path, baseline.schema)
    if stored is None:
        one_file(baseline).write.parquet(path)
        stored = baseline.sparkSession.read.schema(baseline.schema).parquet(path)
    return stored


def drift_stream(spark: SparkSession, source: str, experiments: DataFrame, baseline: DataFrame, out_root: str,
                 max_files_per_trigger: int | None = None, glob: str | None = None,
                 windows_from: str = BASELINE_END) -> DataFrame:
    """Per UTC day of observed_at, the stability index of outcomes against a frozen baseline.

    Outcomes are binned on the baseline edges as they arrive and counted per (day, bin)
    in streaming state, a few rows per day.  After each batch the updated counts are
    merged into one versioned table and the index of every day so far is written to
    another, ``out_root/index``: a day's value is there as soon as its rows are.
    """
    hist = drift_ops.checked_broadcast(baseline)
    edges = [r["bin_lo"] for r in hist.orderBy("bin").collect()]
    top = hist.agg(F.max("bin_hi")).first()[0]
    edge_arr = F.array(*[F.lit(float(e)) for e in edges + [top]])
    clean = validated_stream(spark, source, experiments, max_files_per_trigger, glob) \
        .filter(F.col("reason").isNull() & (F.col("observed_at") >= utc_instant(windows_from)))
    binned = clean.withColumn("bin", drift_ops.assign_bin(F.col("outcome"), edge_arr))
    counts = (binned.groupBy(F.window("observed_at", "1 day").alias("w"), "bin")
              .agg(F.count(F.lit(1)).alias("count"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      F.coalesce(F.col("bin"), F.lit(-1)).alias("bin"), "count"))
    merge_counts = upsert_versions(f"{out_root}/counts", ["window_start", "bin"])

    def emit(batch: DataFrame, batch_id: int) -> None:
        merge_counts(batch, batch_id)
        table = read_latest(batch.sparkSession, f"{out_root}/counts").withColumn("feature", F.lit("outcome")) \
            .withColumn("bin", F.when(F.col("bin") >= 0, F.col("bin")))
        psi = drift_ops.psi_from_counts(table, hist.withColumn("feature", F.lit("outcome")),
                                        keys=["window_start", "window_end"])
        days = psi.select("window_start", "window_end", F.col("n_current").alias("n"), "psi", "out_of_range_share",
                          (F.col("psi") > drift_ops.PSI_ALERT).alias("drift"))
        write_version(one_file(days), f"{out_root}/index", note=f"batch {batch_id}")

    writer = (counts.writeStream.outputMode("update").foreachBatch(emit)
              .option("checkpointLocation", f"{out_root}/_checkpoints/drift"))
    run_to_end(writer)
    return read_latest(spark, f"{out_root}/index").orderBy("window_start")
