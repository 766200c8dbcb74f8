"""Fingerprints of documents that add up: one wide vector for a multiset of paragraphs.

A paragraph is what stands between line feeds.  It is hashed to a vector of numbers, and a
document's fingerprint is the sum of its paragraphs' vectors modulo 2**62.  So the order of
paragraphs is no matter, and one can be put into a fingerprint or taken out of it without
reading the rest.

The first numbers are hashes of the whole paragraph: documents with equal fingerprints have the
same paragraphs.  The others count, for each bit of a hash, in how many of the paragraph's word
pairs it is set, three counts to a number.  Such a count is half of all pairs, give or take a
deviation; two documents deviate alike as far as they share word pairs, which gives their likeness.

The hashes are not made to withstand forgers.  Null texts count as empty ones, which have one
empty paragraph.  Rows that share an id, null included, are parts of one document: their
fingerprints are added up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hashes of a paragraph, of 32 bits each.
HASHES = 4
# Numbers that hold counts, and how many counts share one.
SUMS = 32
PACKED = 3
COUNT_BITS = 16

_MODULUS = (1 << 62) - 1
_ONES = sum(1 << COUNT_BITS * i for i in range(PACKED))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per id with its ``fingerprint``: ``HASHES`` sums of hashes, the number of word pairs and ``SUMS`` packed counts."""
    paragraphs = docs.select(F.col(id_col).alias("_id"), F.explode(F.split(F.coalesce(text_col, F.lit("")), "\n", -1)).alias("_paragraph"))

    def word_pairs(words: Column) -> Column:
        """The first word is paired with nothing; an empty paragraph has one empty word."""
        return F.transform(words, lambda word, i: F.xxhash64(F.get(words, i - 1), word))

    # bound to a variable, so that a paragraph is split once and not for each of its words
    of_words = F.get(F.transform(F.array(F.split("_paragraph", " ")), word_pairs), F.lit(0))
    # hashed before they are taken apart: what follows goes along with every word
    hashed = paragraphs.select("_id", F.xxhash64("_paragraph").alias("_1"), F.xxhash64(F.lit(1), "_paragraph").alias("_2"), of_words.alias("_pairs"))
    pairs = hashed.select("_id", "_1", "_2", F.posexplode("_pairs").alias("_at", "_pair")).withColumn("_more", F.xxhash64("_pair"))

    def half(value: str, upper: int) -> Column:
        """A paragraph's hash, counted at its first word pair only."""
        part = F.shiftrightunsigned(value, 32 * upper).bitwiseAND(F.lit(0xFFFFFFFF))
        return F.when(F.col("_at") == 0, part).otherwise(F.lit(0))

    def bits(i: int) -> Column:
        return F.shiftrightunsigned("_pair" if i < COUNT_BITS else "_more", i % COUNT_BITS).bitwiseAND(F.lit(_ONES))

    sums = [F.sum(half(value, upper)) for value in ("_1", "_2") for upper in (0, 1)] + [F.count(F.lit(1))] + [F.sum(bits(i)) for i in range(SUMS)]
    names = [f"_{i}" for i in range(len(sums))]
    return pairs.groupBy("_id").agg(*[total.alias(name) for name, total in zip(names, sums)]).select(
        F.col("_id").alias(id_col), F.array(*[F.col(name).bitwiseAND(F.lit(_MODULUS)) for name in names]).alias("fingerprint"))


def _each(a: Column | str, b: Column | str, function: Callable[[Column, Column], Column]) -> Column:
    return F.zip_with(a, b, lambda x, y: function(x, y).bitwiseAND(F.lit(_MODULUS)))


def inserted(fingerprint: Column | str, paragraphs: Column | str) -> Column:
    """The fingerprint of a document after the paragraphs with the second fingerprint were put in, wherever."""
    return _each(fingerprint, paragraphs, lambda x, y: x + y)


def deleted(fingerprint: Column | str, paragraphs: Column | str) -> Column:
    """The fingerprint of a document after the paragraphs with the second fingerprint were taken out."""
    return _each(fingerprint, paragraphs, lambda x, y: x - y)


def _deviations(fingerprint: Column | str) -> Column:
    """How far each count is from half of the word pairs, doubled; counts are known modulo 2**16, which suffices near the half."""
    turn = 1 << COUNT_BITS
    pairs = F.get(fingerprint, F.lit(HASHES))
    return F.flatten(F.transform(F.slice(fingerprint, HASHES + 2, SUMS), lambda packed: F.array(*[
        F.pmod(2 * F.shiftright(packed, COUNT_BITS * i).bitwiseAND(F.lit(turn - 1)) - pairs + turn, F.lit(2 * turn)) - turn for i in range(PACKED)])))


def likeness(a: Column | str, b: Column | str) -> Column:
    """About the share of word pairs that two documents have in common: 1 for equal fingerprints, near 0 for unrelated texts."""

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: (p * q).cast("double")), F.lit(0.0), lambda total, value: total + value)

    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    x, y = _deviations(a), _deviations(b)
    shared = F.try_divide(2 * dot(x, y), dot(x, x) + dot(y, y))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.coalesce(shared, F.lit(0.0))))


def as_text(fingerprint: Column | str) -> Column:
    """The fingerprint's numbers in hexadecimal digits, joined by dots."""
    return F.array_join(F.transform(fingerprint, lambda number: F.lower(F.hex(number))), ".")
