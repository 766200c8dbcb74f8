"""A versioned Parquet table store that never deletes.

Each write goes to a new version folder; only after Spark's writer has committed the
data is the version appended to the table's manifest (itself an append-only Parquet
dataset).  Readers take the newest version in the manifest, so a job that stops part
way through leaves the previous version current, and replacing a table's contents is
a pointer move rather than an overwrite.  Old versions stay readable.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST = "_manifest"

MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("rows", T.LongType()),
    T.StructField("note", T.StringType()),
])


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The Parquet data at ``path``, or None if there is no such path; any other failure is raised.

    A manifest that cannot be read must never pass for a table without versions: writers
    would then replace what it lists.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def new_version() -> str:
    """A version name that sorts in save order: microsecond time, then a random tail."""
    return f"{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Written:
    root: str
    version: str
    path: str
    rows: int | None


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None,
                  note: str = "", version: str | None = None) -> Written:
    """Write ``df`` as a new version of the table at ``root`` and make it current."""
    spark = df.sparkSession
    version = version or new_version()
    path = f"{root.rstrip('/')}/v={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    rows = None
    entry = spark.createDataFrame([(version, None, rows, note)], MANIFEST_SCHEMA) \
        .withColumn("saved_at", F.current_timestamp())
    entry.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{_MANIFEST}")
    return Written(root, version, path, rows)


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every committed version of a table."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root.rstrip('/')}/{_MANIFEST}")


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Newest committed version of a table, or None."""
    entries = read_if_exists(spark, f"{root.rstrip('/')}/{_MANIFEST}", MANIFEST_SCHEMA)
    return None if entries is None else entries.agg(F.max("version").alias("v")).first()["v"]


def read_latest(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Rows of the newest committed version."""
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/v={version}")


# --------------------------------------------------------------------------- partition-versioned tables
#
# A partitioned table keeps a version per partition value: ``<root>/v=<version>/<col>=<value>``.
# Its manifest maps each partition value to the version holding it, so an upsert that
# touches a few partitions rewrites only those, and unchanged partitions are carried
# over by reference.  One manifest append per write is the commit.

PARTITION_MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("partition", T.StringType()),
    T.StructField("saved_at", T.TimestampType()),
])
_PARTS = "_partitions"


def write_partitions(df: DataFrame, root: str, partition_col: str, note: str = "") -> str:
    """Write ``df`` (only the partitions it holds) as a new version and commit them."""
    spark = df.sparkSession
    version = new_version()
    path = f"{root.rstrip('/')}/v={version}"
    df.write.mode("errorifexists").partitionBy(partition_col).parquet(path)
    values = written_partition_values(spark, path, partition_col)
    entries = spark.createDataFrame([(version, v, None) for v in values], PARTITION_MANIFEST_SCHEMA) \
        .withColumn("saved_at", F.current_timestamp())
    entries.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{_PARTS}")
    return version


def written_partition_values(spark: SparkSession, path: str, partition_col: str) -> list[str]:
    """The partition folder values present under ``path``, read from its file names.

    Spark names each partition folder ``<col>=<value>`` (special characters escaped, a
    NULL as its default-partition name); the listing the reader makes anyway gives the
    values without reading a single row.  They are kept as written in the folder names,
    so paths rebuilt from them name the same folders.  A write of no rows leaves no data
    files and no values.
    """
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException:
        return []
    prefix = f"{partition_col}="
    # each data file sits directly in its partition folder; the listing gives URIs, whose
    # own encoding is undone to get the folder name as it is on storage
    folders = {unquote(f.rsplit("/", 2)[-2]) for f in files}
    return sorted(d[len(prefix):] for d in folders if d.startswith(prefix))


def current_partitions(spark: SparkSession, root: str) -> dict[str, str]:
    """Partition value -> version currently holding it."""
    m = read_if_exists(spark, f"{root.rstrip('/')}/{_PARTS}", PARTITION_MANIFEST_SCHEMA)
    if m is None:
        return {}
    return {r["partition"]: r["v"] for r in m.groupBy("partition").agg(F.max("version").alias("v")).collect()}


def read_partitions(spark: SparkSession, root: str, partition_col: str, values: list[str] | None = None) -> DataFrame:
    """The current rows of the table, or of the listed partition values only."""
    current = current_partitions(spark, root)
    if values is not None:
        current = {k: v for k, v in current.items() if k in set(values)}
    if not current:
        raise FileNotFoundError(f"no committed partitions under {root}")
    paths = [f"{root.rstrip('/')}/v={ver}/{partition_col}={val}" for val, ver in sorted(current.items())]
    return spark.read.option("basePath", root.rstrip("/")).parquet(*paths).drop("v")
