"""Stream sources and sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from credlift.sources.tablestore import latest_version, read_if_exists, read_latest, write_version

# Files that one batch takes, so the first run over a long backlog stays bounded.
FILES_PER_BATCH = 256

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_STORES = "org.apache.spark.sql.execution.streaming.state"
# Spark's default, and the one that keeps state on disk.
HEAP_STORE, ROCKSDB_STORE = f"{_STORES}.HDFSBackedStateStoreProvider", f"{_STORES}.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None,
                glob: str | None = None) -> DataFrame:
    """A Parquet folder (or a pattern of files and folders) as a stream, with the declared schema.

    State goes to RocksDB unless the session names another store: the ids kept against repeated
    deliveries grow with the source and would not fit an executor's heap.
    """
    if spark.conf.get(STATE_STORE, None) in (None, HEAP_STORE):
        spark.conf.set(STATE_STORE, ROCKSDB_STORE)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source)


def run_to_end(writer) -> None:
    """Process everything available now, then stop (``trigger(availableNow=True)``)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_parquet(df: DataFrame, path: str, checkpoint: str, query_name: str | None = None) -> None:
    """Exactly-once append to a Parquet folder: the file sink commits through its own log."""
    writer = (df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if query_name:
        writer = writer.queryName(query_name)
    run_to_end(writer)


def one_file(table: DataFrame) -> DataFrame:
    """A small table in one partition, to be written as one file.

    Its rows move there once they are computed.  After ``coalesce(1)`` the writing task would
    compute them all itself, one partition's aggregates and streaming state after another's.
    """
    return table.repartition(1)


def upsert_versions(table_root: str, key: list[str], project: Callable[[DataFrame], DataFrame] | None = None,
                    keep_current=None):
    """A ``foreachBatch`` function that merges each batch's updated rows into a versioned table.

    Update mode hands over the full current aggregate of every key touched by the
    batch; those rows replace the keys' previous rows and the merged table is written
    as a new version.  Replaying a batch after a failure writes the same content again,
    so the sink is idempotent.  ``keep_current`` (a column predicate) marks current rows
    that updates may not replace, such as a final decision.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()  # read twice below, and each reading would update the state again
        updates = project(batch) if project is not None else batch
        if latest_version(spark, table_root) is None:
            merged = updates
        else:
            current = read_latest(spark, table_root, updates.schema)
            if keep_current is not None:
                updates = updates.join(current.filter(keep_current).select(*key), key, "left_anti")
            merged = current.join(updates.select(*key), key, "left_anti").unionByName(updates)
        write_version(one_file(merged), table_root, note=f"batch {batch_id}")
        batch.unpersist()

    return merge


BATCH_LOG_SCHEMA = "batch_id long, attempt string, saved_at timestamp"


def committed_batches_sink(out_root: str, outputs: dict[str, Callable[[DataFrame], DataFrame]]):
    """A ``foreachBatch`` function writing several outputs of one batch, exactly once.

    Each output of batch N goes to ``<out_root>/<name>/batch=<N>/attempt=<id>``; when all
    are written, one row (N, id) is appended to ``<out_root>/_batches``, which commits
    them together.  A batch replayed after a failure writes a new attempt; readers use
    the newest committed attempt of each batch, so nothing is counted twice and a
    half-written attempt is never read.
    """
    import uuid

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = uuid.uuid4().hex
        batch = batch.persist()
        for name, select in outputs.items():
            select(batch).write.mode("errorifexists").parquet(
                f"{out_root}/{name}/batch={batch_id}/attempt={attempt}")
        log = spark.createDataFrame([(int(batch_id), attempt, None)], BATCH_LOG_SCHEMA) \
            .withColumn("saved_at", F.current_timestamp())
        log.coalesce(1).write.mode("append").parquet(f"{out_root}/_batches")
        batch.unpersist()

    return write


def read_committed(spark: SparkSession, out_root: str, name: str, schema) -> DataFrame:
    """Rows of one output over the newest committed attempt of every batch."""
    log = read_if_exists(spark, f"{out_root}/_batches", BATCH_LOG_SCHEMA)
    latest = [] if log is None else log.groupBy("batch_id").agg(F.max_by("attempt", "saved_at").alias("attempt")).collect()
    paths = [f"{out_root}/{name}/batch={r['batch_id']}/attempt={r['attempt']}" for r in latest]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
