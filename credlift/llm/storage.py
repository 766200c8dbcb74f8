"""Intermediate tables and size-bounded key filters shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credlift.session import work_dir

# Buckets of a key filter.  A filter is at most this many integers, whatever the data hold,
# so it can always be broadcast; with more keys than buckets it only lets more rows through.
KEY_BUCKETS = 1 << 20


_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Spark's default suits narrow rows; so many whole texts would fill a worker's memory and its executor's.
_NARROW_ROWS, TEXT_ROWS = "10000", "512"


def in_text_batches(docs: DataFrame) -> DataFrame:
    """``docs``, whose texts go to Python workers in batches of ``TEXT_ROWS`` unless the session has a size of its own."""
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_ROWS) == _NARROW_ROWS:
        conf.set(_BATCH_ROWS, TEXT_ROWS)
    return docs


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back, which also cuts its lineage."""
    path = work_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucket_of(*keys: Column | str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS)).cast("int")


def _join_buckets(df: DataFrame, keys: DataFrame, column: str, how: str) -> DataFrame:
    buckets = keys.select(bucket_of(column).alias("_bucket")).distinct()
    return df.join(F.broadcast(buckets), bucket_of(df[column]) == buckets["_bucket"], how)


def with_possible_match(df: DataFrame, keys: DataFrame, column: str, flag: str) -> DataFrame:
    """``df`` with the boolean ``flag``: whether ``column``, null included, may occur in ``keys``."""
    buckets = keys.select(bucket_of(column).alias("_bucket")).distinct()
    found = df.join(F.broadcast(buckets), bucket_of(df[column]) == buckets["_bucket"], "left")
    return found.select(*[df[c] for c in df.columns], buckets["_bucket"].isNotNull().alias(flag))


def may_match(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` may occur in ``keys``: all that do, and few others.

    It spares the shuffle of a wide table before an exact join with a small part of its keys.
    """
    return _join_buckets(df, keys, column, "left_semi")


def cannot_match(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows of ``df`` that ``may_match`` leaves out."""
    return _join_buckets(df, keys, column, "left_anti")


def without_keys(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is not in ``keys``; only rows that may match are shuffled."""
    checked = may_match(df, keys, column).join(keys.select(column), column, "left_anti").select(*df.columns)
    return cannot_match(df, keys, column).select(*df.columns).unionByName(checked)
