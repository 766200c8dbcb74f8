"""Mix sources to target weights by Poisson replication.

Each document is repeated a Poisson number of times whose mean is its source's target
repetition rate.  The number is the inverse of the distribution at a uniform value
hashed from the seed and the id, so a rerun gives the same mixture and no source needs
to be counted out.  Copies are then shuffled over all partitions.

A null source is the empty name.  Rows that repeat, id included, repeat equally often.  Null texts have
size one, so a source of empty texts still has a rate.  Extra columns are carried along.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credlift.sources.dims import checked_broadcast

# Without given weights a source gets a share in proportion to its size to this power:
# large sources lose part of their lead and small ones are repeated.
SIZE_POWER = 0.7
# Rows of a source are dealt to so many parts wherever a join has to shuffle on the source.
SOURCE_PARTS = 64


def poisson_steps(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... events, until what is left is below 1e-15."""
    last = (rate + 10 * F.sqrt(rate) + 25).cast("int")
    start = F.struct(F.lit(0.0).alias("log_factorial"), F.array(F.exp(-rate)).alias("steps"))

    def add(done: Column, k: Column) -> Column:
        factorial = done["log_factorial"] + F.log(k.cast("double"))
        chance = F.exp(k * F.log(rate) - rate - factorial)
        return F.struct(factorial.alias("log_factorial"),
                        F.concat(done["steps"], F.array(F.element_at(done["steps"], -1) + chance)).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, add)["steps"]).otherwise(F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, epochs: float = 1.0) -> DataFrame:
    """One row per source: its size in bytes, target share and mean repetitions per document.

    ``weights`` are relative; sources that they leave out get none.  The mixture has
    ``epochs`` times the bytes of ``docs`` on average.
    """
    sizes = (docs.groupBy(F.coalesce("source", F.lit("")).alias("source_name"))
             .agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1)).alias("bytes")))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("bytes", F.lit(SIZE_POWER)))
    else:
        given = docs.sparkSession.createDataFrame([(k or "", float(v)) for k, v in weights.items()],
                                                  "source_name string, weight double")
        weighted = sizes.join(given, "source_name", "left").fillna(0.0, ["weight"])
    totals = weighted.agg(F.sum("bytes").alias("all_bytes"), F.sum("weight").alias("all_weight"))
    return weighted.crossJoin(F.broadcast(totals)).select(  # one row of totals
        "source_name", "bytes", F.coalesce(F.try_divide("weight", "all_weight"), F.lit(0.0)).alias("share"),
    ).crossJoin(F.broadcast(totals.select("all_bytes"))).select(
        "source_name", "bytes", "share", (F.col("share") * epochs * F.col("all_bytes") / F.col("bytes")).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """The columns of ``docs``, each row as often as its draw says, in random order over the partitions."""
    rates = repetition_rates(docs, weights, epochs).select("source_name", poisson_steps(F.col("rate")).alias("_steps"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(SOURCE_PARTS - 1)))
    draws = checked_broadcast(rates.select("*", parts.alias("_part")).withColumnRenamed("source_name", "_source"))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    counted = (
        docs.select(F.struct("*").alias("row"))  # whose names then clash with none of these
        .withColumn("_source", F.coalesce("row.source", F.lit("")))
        .withColumn("_part", F.pmod(F.xxhash64("row.doc_id", F.lit(seed + 1)), F.lit(SOURCE_PARTS)).cast("int"))
        .join(draws, ["_source", "_part"])
        .withColumn("_draw", uniform)
        .withColumn("_times", F.size(F.filter("_steps", lambda step: step < F.col("_draw"))))
        .where("_times > 0")
    )
    order = F.xxhash64(F.lit(seed + 2), "row.doc_id", "_copy")
    return (counted.select("row", F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("_copy"))
            .select("row", order.alias("_order")).repartition("_order").sortWithinPartitions("_order").select("row.*"))
