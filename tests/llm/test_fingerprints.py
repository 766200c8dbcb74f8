"""Fingerprints add up over paragraphs, whatever their order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from credlift.llm.fingerprints import as_text, deleted, fingerprints, inserted, likeness

SCHEMA = "doc_id long, text string"


def prints(spark, *texts):
    rows = fingerprints(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    return [r.fingerprint for r in sorted(rows, key=lambda r: r.doc_id)]


def test_order_of_paragraphs_is_no_matter_but_all_else_is(spark):
    same, turned, twice, spaced, open_end = prints(spark, "a b\nc\nd e f", "d e f\na b\nc", "a b\nc\nc\nd e f", "a  b\nc\nd e f", "a b\nc\nd e f\n")
    assert same == turned
    assert len(set(map(tuple, (same, twice, spaced, open_end)))) == 4


def test_paragraphs_are_put_in_and_taken_out(spark):
    whole, part, rest = prints(spark, "one two\nthree\nfour five six\nthree", "three\none two", "three\nfour five six")
    row = spark.createDataFrame([(whole, part, rest)], "whole array<long>, part array<long>, rest array<long>").select(
        inserted("part", "rest").alias("made"), deleted("whole", "rest").alias("left"), as_text("whole").alias("text")).first()
    assert row.made == whole and row.left == part
    assert [int(number, 16) for number in row.text.split(".")] == whole


def test_likeness_follows_the_shared_words(spark):
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(words[:2000]), " ".join(words[500:2500]), " ".join(words[2000:]), "", "x"]
    table = spark.createDataFrame([tuple(prints(spark, *texts))], ", ".join(f"t{i} array<long>" for i in range(5)))
    same, most, none, empty, short = table.select(
        likeness("t0", "t0"), likeness("t0", "t1"), likeness("t0", "t2"), likeness("t3", F.col("t3")), likeness("t3", "t4")).first()
    assert same == empty == 1
    assert most == pytest.approx(0.75, abs=0.15)
    assert none < 0.35 and short < 0.5


def test_long_texts_keep_their_likeness(spark):
    # each count passes 2**16 several times
    words = [f"w{i % 50_021}" for i in range(400_000)]
    whole, most = prints(spark, " ".join(words), " ".join(words[:300_000]))
    near = spark.createDataFrame([(whole, most)], "a array<long>, b array<long>").select(likeness("a", "b")).first()[0]
    assert near == pytest.approx(2 * 8 * 6 / (8 * 8 + 6 * 6), abs=0.15)


def test_nulls_repeated_ids_and_other_columns(spark):
    rows = [(1, None, 5), (2, "", 5), (3, "a b", 5), (3, "c", 6), (4, "a b\nc", 7), (None, "z", 7)]
    found = {r._at: r.fingerprint for r in fingerprints(
        spark.createDataFrame(rows, "_at long, fingerprint string, _pair long"), "_at", "fingerprint").collect()}
    assert found[1] == found[2] and found[3][:4] == [a + b for a, b in zip(*(prints(spark, t)[0][:4] for t in ("a b", "c")))]
    assert found[3] == found[4] and set(found) == {1, 2, 3, 4, None}
    assert fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0
