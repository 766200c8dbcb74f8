"""A versioned model store on shared storage.

A model is stored as a Parquet table of its parameters under
``<root>/<model_name>/v=<version>``; an append-only registry table records each
version's metadata.  The newest registered version of a model is its latest; earlier
versions stay on disk and loadable.  Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credlift.sources.tablestore import new_version

REGISTRY_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("n_training_rows", T.LongType()),
    T.StructField("n_features", T.IntegerType()),
    T.StructField("n_events", T.LongType()),
    T.StructField("path", T.StringType()),
])


@dataclass(frozen=True)
class Saved:
    model_name: str
    version: str
    path: str


def save_model(params: DataFrame, root: str, model_name: str, n_training_rows: int, n_features: int,
               n_events: int | None = None) -> Saved:
    """Write the parameters as a new version, then register it (which makes it the latest)."""
    spark = params.sparkSession
    version = new_version()
    path = f"{root.rstrip('/')}/{model_name}/v={version}"
    params.coalesce(1).write.mode("errorifexists").parquet(path)
    entry = spark.createDataFrame([(model_name, version, None, int(n_training_rows), int(n_features),
                                    None if n_events is None else int(n_events), path)], REGISTRY_SCHEMA)
    entry = entry.withColumn("saved_at", F.current_timestamp())
    entry.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_registry")
    return Saved(model_name, version, path)


def registry(spark: SparkSession, root: str) -> DataFrame:
    """Every registered version, with ``is_latest`` marking each model's newest."""
    reg = spark.read.schema(REGISTRY_SCHEMA).parquet(f"{root.rstrip('/')}/_registry")
    newest = reg.groupBy("model_name").agg(F.max("version").alias("_v"))
    return reg.join(newest, "model_name").withColumn("is_latest", F.col("version") == F.col("_v")).drop("_v")


def load_model(spark: SparkSession, root: str, model_name: str, version: str | None = None) -> DataFrame:
    """Parameters of a model version (default: the latest)."""
    reg = registry(spark, root).filter(F.col("model_name") == model_name)
    if version is None:
        reg = reg.filter("is_latest")
    else:
        reg = reg.filter(F.col("version") == version)
    row = reg.select("path").first()
    if row is None:
        raise FileNotFoundError(f"no version {version or 'latest'} of {model_name} under {root}")
    return spark.read.parquet(row["path"])
