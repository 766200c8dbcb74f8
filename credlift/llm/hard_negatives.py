"""Hard negatives for contrastive training, by disjoint slots of the score.

For an anchor vector, its positives are the vectors of the same label that are most like it.
Each positive allows negatives in a window under its own score: rows of another label that are
close to the anchor, yet clearly less so than the positive.  The windows overlap, and mining
each of them alone would read all scores once for each.

Instead, the windows' upper limits cut the scores of an anchor into disjoint slots.  Every block
of rows keeps the best rows of each slot, which is all that any window can need from it.  From
the lowest slot upwards, merging each with the best of those below answers every window.

Scores are inner products of integers, so they are exact and do not depend on the order of adding
up: each component x counts as floor(scale * x).  Higher scores come first, and smaller ids among
equal ones.  Rows with a null id or label, a null vector, or a null or non-finite component take
no part.  Of vectors of different length, the components that both have count.  A row is neither a
positive nor a negative of an anchor with its own id; rows that repeat are ranked each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credlift.llm.storage import saved

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative's score, in percent of the positive's.
LOWEST_PERCENT = 30
HIGHEST_PERCENT = 90
# Anchors and rows that meet in one call, and anchors scored at once there.
ANCHOR_BLOCK = 8192
ROW_BLOCK = 8192
SCORED_ANCHORS = 256

_LEAST = np.iinfo(np.int64).min


def _whole(scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The rows that take part, their vectors as 64-bit integers."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.array([np.nan] if v is None or None in v else v, np.float64) for v in batch["vector"].to_pylist()]
            usable = np.array([bool(np.isfinite(v).all()) for v in vectors], bool)
            whole = [np.floor(scale * v).astype(np.int64).tobytes() for v, use in zip(vectors, usable) if use]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].filter(usable), batch["label"].filter(usable), pa.array(whole, pa.binary())], ["id", "label", "vector"])

    return each


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    rows = np.zeros((len(column), width), np.int64)
    for to, value in zip(rows, column):
        found = np.frombuffer(value.as_buffer(), np.int64)[:width]
        to[:len(found)] = found
    return rows


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point, which is faster, where it cannot round."""
    largest = [float(np.abs(part).max(initial=0)) for part in (anchors, rows)]
    if largest[0] * largest[1] * rows.shape[1] < 2**53:
        return (anchors.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return anchors @ rows.T


def best_in_rows(scores: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """Marks the ``count`` highest allowed scores of each row, the first ones among equals."""
    scores = np.where(allowed, scores, _LEAST)
    if scores.shape[1] <= count:
        return scores > _LEAST
    least = np.partition(scores, -count, axis=1)[:, -count, None]
    above = scores > least
    equal = (scores == least) & (least > _LEAST)
    return above | equal & (np.cumsum(equal, axis=1) <= count - above.sum(axis=1, keepdims=True))


def _meet(anchors: DataFrame, rows: DataFrame, function: Callable[[pa.Table, pa.Table], dict[str, np.ndarray]], schema: str) -> DataFrame:
    """Apply ``function`` to each block of anchors with each block of rows, sorted by id."""
    anchor_blocks, row_blocks = (max(1, -(-df.count() // size)) for df, size in ((anchors, ANCHOR_BLOCK), (rows, ROW_BLOCK)))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        # named anew, as both sides may come from the same table
        return df.select(*[F.col(c).alias(c) for c in df.columns]).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("_anchors", "_rows")

    names = [part.split()[0] for part in schema.split(",")]

    def each(some: pa.Table, others: pa.Table) -> pa.Table:
        made = [function(some.slice(at, SCORED_ANCHORS), others) for at in range(0, some.num_rows, SCORED_ANCHORS)] if others.num_rows else []
        return pa.table({name: pa.array(np.concatenate([m[name] for m in made] or [[]]), pa.int64()) for name in names})

    return dealt(anchors, "_anchors", anchor_blocks, "_rows", row_blocks).cogroup(
        dealt(rows, "_rows", row_blocks, "_anchors", anchor_blocks)).applyInArrow(
            lambda some, others: each(some, others.sort_by("id")), schema)


def _compared(anchors: pa.Table, rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores of anchors with rows, and which of these have the same label and another id."""
    width = max(len(value.as_buffer()) // 8 for value in anchors["vector"])
    scores = _scores(_matrix(anchors["vector"], width), _matrix(rows["vector"], width))
    same = anchors["label"].to_numpy()[:, None] == rows["label"].to_numpy()
    other = anchors["id"].to_numpy()[:, None] != rows["id"].to_numpy()
    return scores, same, other


def _near(count: int, anchors: pa.Table, rows: pa.Table) -> dict[str, np.ndarray]:
    """The block's best rows of each anchor's own label."""
    scores, same, other = _compared(anchors, rows)
    at, row = np.nonzero(best_in_rows(scores, same & other, count))
    return {"anchor_id": anchors["id"].to_numpy()[at], "id": rows["id"].to_numpy()[row], "score": scores[at, row]}


def _in_slots(count: int, anchors: pa.Table, rows: pa.Table) -> dict[str, np.ndarray]:
    """The block's best rows of other labels in each slot: over the next window's upper limit, up to its own."""
    scores, same, other = _compared(anchors, rows)
    positives = anchors["positives"].to_pylist()
    slots = max(map(len, positives))
    highest, lowest = (np.array([[p[name] for p in found] + [_LEAST] * (slots + 1 - len(found)) for found in positives])
                       for name in ("highest", "lowest"))
    parts = []
    for slot in range(slots):
        # lower windows also begin lower, so no window needs less from this slot than its own
        inside = (scores <= highest[:, slot, None]) & (scores > highest[:, slot + 1, None]) & (scores >= lowest[:, slot, None])
        at, row = np.nonzero(best_in_rows(scores, inside & ~same & other, count))
        parts.append((at, np.full(len(at), slot), row))
    at, slot, row = map(np.concatenate, zip(*parts))
    return {"anchor_id": anchors["id"].to_numpy()[at], "slot": slot, "id": rows["id"].to_numpy()[row], "score": scores[at, row]}


def _windows(count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Answer each anchor's windows by merging its slots from the lowest upwards."""
    names = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    schema = pa.schema([(name, pa.int32() if name == "rank" else pa.int64()) for name in names])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for anchor in batch.to_pylist():
                slots: dict[int, list] = {}
                for row in anchor["rows"]:
                    slots.setdefault(row["slot"], []).append((-row["score"], row["id"]))
                best: list = []
                for slot, positive in reversed(list(enumerate(anchor["positives"]))):
                    best = sorted(best + slots.get(slot, []))[:count]
                    inside = [(i, -score) for score, i in best if -score >= positive["lowest"]]
                    found += [(anchor["id"], positive["id"], rank, i, positive["score"], score) for rank, (i, score) in enumerate(inside, 1)]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in found], schema)

    return each


def _first(rows: DataFrame, group: list[str], count: int) -> DataFrame:
    """The ``count`` rows of highest score in each group, with their ``place`` from 0."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return rows.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < count)


def mine_hard_negatives(embeddings: DataFrame, anchors: Column, scale: int = SCALE, positives: int = POSITIVES,
                        negatives: int = NEGATIVES) -> DataFrame:
    """The best negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    ``embeddings`` has vec_id, label and embedding, and ``anchors`` is a condition on it that tells
    which rows to mine for; all rows are searched.  A negative's score is between
    ``LOWEST_PERCENT`` and ``HIGHEST_PERCENT`` of the positive's.
    """
    known = embeddings.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").select(
        F.col("vec_id").cast("long").alias("id"), F.struct(F.col("label").cast("long"), F.coalesce(anchors, F.lit(False)).alias("anchor")).alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"))
    rows = saved(known.mapInArrow(_whole(scale), "id long, label struct<label: long, anchor: boolean>, vector binary")
                 .select("id", "label.*", "vector"), "whole-vectors")
    mined, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    def percent(share: int, rounded: str) -> Column:
        return F.expr(f"CAST({rounded}(CAST(score AS DECIMAL(19)) * {share} / 100) AS LONG)")

    near = _first(_meet(mined, rows, partial(_near, positives), "anchor_id long, id long, score long"), ["anchor_id"], positives)
    near = near.select(F.col("anchor_id").alias("id"), F.struct(
        "place", "id", "score", percent(HIGHEST_PERCENT, "floor").alias("highest"), percent(LOWEST_PERCENT, "ceil").alias("lowest")).alias("positive"))
    near = saved(near.groupBy("id").agg(F.array_sort(F.collect_list("positive")).alias("positives")), "positives")

    slots = _meet(mined.join(near, "id"), rows, partial(_in_slots, negatives), "anchor_id long, slot long, id long, score long")
    kept = _first(slots, ["anchor_id", "slot"], negatives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("slot", "id", "score")).alias("rows"))
    return near.join(kept, "id").mapInArrow(_windows(negatives), (
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"))
