"""From raw documents to token ids: a pipeline of five stages, each over all that the one before kept.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last return
the columns of ``docs`` unchanged, whatever their names.  Null texts count as empty.  Rows that
share an id but not their text are documents of their own, and so are rows without an id; of
rows that repeat with id and text, the first copy stage keeps one.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credlift.llm import jobs
from credlift.llm.byte_pairs import BytePairCodec
from credlift.llm.exact_copies import exact_copies
from credlift.llm.near_copies import near_copies
from credlift.llm.source_mixing import mix_sources
from credlift.llm.storage import saved, with_possible_match, without_keys
from credlift.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity threshold of their language lets pass."""
    others = [c for c in docs.columns if c not in ("text", "lang")]
    packed = docs.select("text", "lang", F.struct(*[docs[c] for c in others]).alias("others"))
    passed = score_toxicity(packed, jobs.toxicity_model(spark, data_dir)).where("NOT rejected")
    return passed.select(*[F.col("others")[c].alias(c) if c in others else F.col(c) for c in docs.columns])


def _first_of_groups(docs: DataFrame, grouped: Callable[..., DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``grouped`` does not keep.

    Rows go by their id where it is theirs alone, else by a negative hash of id and text.
    """
    row = max(docs.columns, key=len) + "_row"  # longer than any column's name
    shared = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL OR doc_id < 0")
    own_hash = -F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1) - 1
    keyed = with_possible_match(docs, saved(shared, "shared-ids"), "doc_id", row)
    keyed = keyed.withColumn(row, F.when(F.col(row), own_hash).otherwise(F.col("doc_id")))
    dropped = saved(grouped(keyed, id_col=row).where("NOT kept").select(F.col("doc_id").alias(row)), "dropped")
    single = keyed.where(F.col(row) >= 0).unionByName(keyed.where(F.col(row) < 0).dropDuplicates([row]))
    return without_keys(single, dropped, row).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of equal texts."""
    return _first_of_groups(docs, exact_copies)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return _first_of_groups(docs, near_copies)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned out to their source's target share, in random order."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with ``token_ids``, little-endian unsigned 32-bit integers, in place of their text."""
    codec = BytePairCodec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return docs.select(*[c for c in docs.columns if c != "text"], codec.encode("text").alias("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mixing", mix),
    ("byte pairs", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing what each keeps before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, data_dir)
