"""Every stage of the corpus pipeline on small made-up documents with odd rows and clashing column names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from credlift.llm import jobs

SCHEMA = ("doc_id long, text string, lang string, source string, _source int, _times int, toxicity string, rejected int, "
          "_bucket int, row int, others int, `_row` int")
CLASHES = (1, 2, "t", 3, 4, 5, 6, 7)
LONG = " ".join(f"word{i}" for i in range(60))


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", "web", *CLASHES) for i, text in rows], SCHEMA)


def kept(stage, spark, rows):
    docs = documents(spark, rows)
    out = stage(spark, docs, "")
    assert out.schema.names == docs.schema.names
    found = out.collect()
    assert all(tuple(row)[4:] == CLASHES for row in found)
    return sorted(((row.doc_id, row.text) for row in found), key=str)


def test_exact_copies_with_null_and_repeated_ids(spark):
    rows = [(1, "a b"), (2, "a  b"), (3, "own"), (3, "other"), (3, "a b"), (4, "twice"), (4, "twice"), (None, "lone"), (None, "lone"),
            (None, "none"), (5, None), (6, ""), (-7, "minus")]
    found = kept(pipeline.drop_exact_copies, spark, rows)
    assert len(found) == len({(text or "").replace("  ", " ") for _, text in found}) == 8
    assert {(3, "own"), (3, "other"), (4, "twice"), (None, "lone"), (None, "none"), (-7, "minus")} <= set(found)


def test_near_copies_with_null_and_repeated_ids(spark):
    rows = [(1, LONG), (2, LONG + " end"), (3, "clean text of its own"), (3, "start " + LONG), (None, LONG + " close"), (None, "quite another text here"), (9, None)]
    found = kept(pipeline.drop_near_copies, spark, rows)
    assert sum(LONG in (text or "") for _, text in found) == 1
    assert {(3, "clean text of its own"), (None, "quite another text here"), (9, None)} <= set(found)


@pytest.mark.parametrize("stage", [pipeline.drop_exact_copies, pipeline.drop_near_copies, pipeline.mix])
def test_stages_take_empty_tables(spark, stage):
    assert kept(stage, spark, []) == []


def test_mixing_keeps_rows_whole(spark):
    rows = [(i, f"text {i}") for i in range(300)] + [(None, None)]
    found = kept(pipeline.mix, spark, rows)
    assert set(found) <= set(rows) and 200 < len(found) < 400


def test_toxic_documents_go(spark, monkeypatch):
    labelled = spark.range(400).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("plain words "), F.when(F.col("id") % 2 == 1, "vile ").otherwise("kind "), "id").alias("text"),
        F.lit("en").alias("lang"), (F.col("id") % 2).cast("int").alias("toxic"))
    model = jobs.toxicity.fit_classifier(labelled)
    monkeypatch.setattr(jobs, "toxicity_model", lambda *_: model)
    rows = [(1, "plain words vile 7"), (2, "plain words kind 7"), (None, "plain words kind 8"), (2, "plain words kind 7"), (3, None)]
    assert kept(pipeline.drop_toxic, spark, rows) == sorted([r for r in rows if r[0] != 1], key=str)
    assert kept(pipeline.drop_toxic, spark, []) == []
