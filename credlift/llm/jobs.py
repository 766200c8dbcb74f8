"""Corpus jobs of (spark, data_dir) -> DataFrame over the tables ``documents``, ``labels`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credlift.llm import byte_pairs, exact_copies, near_copies, near_vectors, repeated_passages, shard_cuts, source_mixing, token_alignment, token_files, toxicity
from credlift.session import work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    codec = byte_pairs.BytePairCodec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return codec.round_trips(_table(spark, data_dir, "documents")).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages, with a digest of what is kept."""
    return repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each that stays."""
    return near_copies.near_copies(_table(spark, data_dir, "documents"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents, the one of each that stays, and a digest of every text."""
    return exact_copies.exact_copies(_table(spark, data_dir, "documents"), hash_all=True)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with large sources thinned out and small ones repeated, in random order."""
    return source_mixing.mix_sources(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents dealt to eight shards of nearly equal bytes, equal texts together."""
    return shard_cuts.assign_shards(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings and how many others each vector is linked with."""
    return near_vectors.near_vectors(_table(spark, data_dir, "embeddings"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token ids to binary files and list each document as read back from them."""
    path = work_dir(spark, "llm/token-files")
    token_files.write_token_files(
        _table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how usual their links are in the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_tokenizers(
        _table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"),
        groups=lambda text: F.when(text == "", text).otherwise(F.sha2(text, 256)))
    return aligned.withColumnRenamed("groups", "groups_sha256")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.TextClassifier:
    """The classifier fitted on the labelled documents outside the held-out fifth."""
    labelled = _table(spark, data_dir, "labels").select("doc_id", "toxic").where(~_held_out())
    return toxicity.fit_classifier(_table(spark, data_dir, "documents"), labelled)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether it would be rejected in its language."""
    scored = toxicity.score_toxicity(_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return scored.select("doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "rejected")
