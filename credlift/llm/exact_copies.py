"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Two texts are equal when they agree after every run of ASCII white space becomes one
space.  A first pass counts (length, prefix hash) pairs; only texts that share theirs
with another row are hashed whole.  A null text counts as empty; rows that repeat, id
included, count each time; a null id never becomes the id that stays unless all are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credlift.llm.storage import bucket_of, saved

# Characters that the second refinement reads.
PREFIX_CHARS = 256


def normalised(text: Column | str) -> Column:
    """The text with each run of ASCII white space replaced by one space; null becomes empty."""
    return F.coalesce(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "), F.lit(""))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_all: bool = False) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the smallest id of the group.  ``text_sha256`` is null for texts that the
    first refinements already proved unique, unless ``hash_all`` asks for every digest.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), normalised(text_col).alias("text"))
    shape = bucket_of(F.length("text"), F.xxhash64(F.substring("text", 1, PREFIX_CHARS)))
    crowded = (rows.select(shape.alias("shape")).groupBy("shape").count().where("count > 1")
               .select("shape", F.lit(True).alias("crowded")))  # at most one row per bucket
    hashed = saved(
        rows.withColumn("shape", shape).join(F.broadcast(crowded), "shape", "left")
        .select("doc_id", "crowded", F.when(F.lit(hash_all) | F.col("crowded"), F.sha2("text", 256)).alias("text_sha256")),
        "exact-copies")
    groups = (hashed.where("crowded").groupBy("text_sha256")
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1"))
    return hashed.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("keep_id").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )
