"""Near-duplicate embeddings by a neighbour graph refined through neighbours of neighbours.

Lists of nearest neighbours start from vectors that random hyperplanes leave together.
Each round lets all vectors that list the same neighbour meet, and keeps the best they find.
While lists are full of links they grow; links seen beyond the longest ones are kept as ties,
and each vector is compared with all that links, listed or tied, reach.  The number of starts grows with the
table, so that a link is equally unlikely to be missed at any size.  An audit lets all
vectors meet by hyperplanes of its own; while it sees links that were missed, more starts
are drawn.  What is left counts as a link by its cosine in double precision.

Vectors that are null, zero, or hold null or non-finite components link with nothing.
Equal vectors are compared once and counted as often as they occur.  Shorter vectors count
as filled up with zeros.  Rows that share an id count as copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credlift.llm.cells import into_cells, map_cells
from credlift.llm.components import connected_components
from credlift.llm.near_copies import group_by_links
from credlift.llm.storage import saved
from credlift.llm.words import mix

LINK_COSINE = 0.95
# Neighbours less alike than this cannot lead to a link: two steps of the link angle.
USEFUL_COSINE = 2 * LINK_COSINE**2 - 1
# Lists start with so many neighbours and double up to the longest while links fill them.
LIST_LENGTH, LONGEST_LIST = 8, 32
# Listed neighbours that may be links, in millionths; lists are made in single precision.
LISTED_LINK = int(LINK_COSINE * 1e6) - 20
START_TABLES = 14  # at least
# Chance that two vectors at the link cosine never share a start bucket, at most.
MISSED_LINKS = 1e-4
BUCKET_ROWS = 256
LEAST_RECALL = 0.99


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Unit vectors as rows; shorter ones are filled up with zeros."""
    rows = [np.frombuffer(v, np.float64) for v in column.to_pylist()]
    made = np.zeros((len(rows), max(map(len, rows), default=0)))
    for to, row in zip(made, rows):
        to[:len(row)] = row
    return made


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = []
        for value in batch["embedding"].to_pylist():
            row = np.array(value if value and None not in value else [0.0], np.float64)
            largest = np.abs(row).max()
            row = row / largest if largest > 0 and np.isfinite(largest) else row
            units.append((row / np.linalg.norm(row)).tobytes() if 0 < largest < np.inf else None)
        yield pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"], "vector": pa.array(units, pa.binary())})


def _buckets(tables: int, bits: int, seed: int):
    """Each vector once per table, with the side of ``bits`` random hyperplanes it lies on."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["vector"])
            for table in range(tables):
                planes = np.random.default_rng([seed, table]).standard_normal((vectors.shape[1], bits))
                side = (vectors @ planes > 0) @ (np.uint64(1) << np.arange(bits, dtype=np.uint64))
                bucket = mix(side.astype(np.uint64) * np.uint64(tables) + np.uint64(table))
                yield pa.RecordBatch.from_pydict({"member": batch["member"], "bucket": bucket.view(np.int64)})

    return each


def _nearest(cell: pa.Table, length: int) -> dict[str, np.ndarray] | None:
    """The best useful neighbours of each member in its cell, and a tie to the first member that its links reach."""
    vectors, members = _matrix(cell["vector"]).astype(np.float32), cell["member"].to_numpy()
    found = vectors @ vectors.T
    found[members[:, None] == members] = -1
    best = np.argsort(-found, axis=1, kind="stable")[:, :length]
    value = np.take_along_axis(found, best, axis=1)
    row, rank = np.nonzero(value >= USEFUL_COSINE - 1e-5)
    if not len(row):
        return None
    first = group_by_links(found >= LINK_COSINE - 1e-5)
    tied = np.flatnonzero(first != np.arange(len(first)))
    return {"a": members[np.concatenate([row, tied])], "b": members[np.concatenate([best[row, rank], first[tied]])],
            "millionths": np.concatenate([(value[row, rank] * 1e6).astype(np.int64), np.zeros(len(tied), np.int64)]),
            "tie": np.repeat([0, 1], [len(row), len(tied)])}


def _count_links(cell: pa.Table) -> dict[str, np.ndarray] | None:
    vectors, block = _matrix(cell["vector"]), cell["block"].to_numpy()
    linked = vectors @ vectors.T >= LINK_COSINE
    members, copies = cell["member"].to_numpy(), cell["copies"].to_numpy()
    np.fill_diagonal(linked, False)
    counted = linked & ((block[:, None] != block) | cell["home"].to_numpy()[:, None])
    return {"a": members, "b": members[group_by_links(linked)], "links": counted @ copies}


def _best(edges: DataFrame, length: int) -> DataFrame:
    """The ``length`` best neighbours of each vector."""
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("millionths"), "b"))
    return edges.groupBy("a", "b").agg(F.max("millionths").alias("millionths")).withColumn("rank", rank).where(
        F.col("rank") <= length).drop("rank")


def _full_of_links(graph: DataFrame, length: int) -> bool:
    """Whether a list has no room left and only links in it."""
    lists = graph.groupBy("a").agg(F.count("b").alias("listed"), F.min("millionths").alias("last"))
    return not lists.where((F.col("listed") >= length) & (F.col("last") >= LISTED_LINK)).isEmpty()


def _start_tables(bits: int) -> int:
    """How many tables of ``bits`` hyperplanes keep the chance of a missed link under ``MISSED_LINKS``."""
    together = (1 - np.arccos(LINK_COSINE) / np.pi) ** bits
    return max(START_TABLES, int(np.ceil(np.log(MISSED_LINKS) / np.log1p(-together))))


def _started(vectors: DataFrame, bits: int, seed: int) -> DataFrame:
    """``vectors`` in the cells of their start buckets."""
    start = vectors.select("member", "vector").mapInArrow(_buckets(_start_tables(bits), bits, seed), "member long, bucket long")
    return into_cells(start, "bucket", "member").select("member", "cell").join(vectors, "member")


def _leaving(cell: pa.Table) -> dict[str, np.ndarray] | None:
    """The members with links to others in the cell, and whether any leads out of their component."""
    vectors, members, component = _matrix(cell["vector"]), cell["member"].to_numpy(), cell["component"].to_numpy()
    linked = (vectors @ vectors.T >= LINK_COSINE) & (members[:, None] != members)
    some = linked.any(axis=1)
    missed = (linked & (component[:, None] != component)).any(axis=1)
    return {"a": members[some], "missed": missed[some].astype(np.int64)} if some.any() else None


def _audit(vectors: DataFrame, reach: DataFrame, bits: int, seed: int) -> tuple[int, int]:
    """How many vectors have links in newly drawn buckets, and for how many ``reach`` holds all of these."""
    labelled = vectors.join(reach, "member", "left").select("member", "vector", F.coalesce("component", "member").alias("component"))
    found = map_cells(_started(labelled, bits, seed), vectors.count() * _start_tables(bits), _leaving, "a long, missed long")
    linked, missed = found.groupBy("a").agg(F.max("missed").alias("missed")).agg(F.count("a"), F.sum("missed")).first()
    return linked, linked - (missed or 0)


def near_vectors(embeddings: DataFrame) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id (smallest id reachable by links), kept."""
    units = saved(embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(
        _unit, "vec_id long, vector binary"), "unit-vectors")
    vectors = saved(units.where("vector IS NOT NULL AND vec_id IS NOT NULL").groupBy("vector").agg(
        F.min("vec_id").alias("member"), F.count(F.lit(1)).alias("copies")), "vectors")
    total = vectors.count()
    bits = max(1, round(np.log2(max(2, total / BUCKET_ROWS))))
    ties: list[DataFrame] = []

    def improved(graph: DataFrame | None, cells: DataFrame, count: int) -> DataFrame:
        """The lists after the members of each cell met; links that find no place in them become ties."""
        found = saved(map_cells(cells, count, partial(_nearest, length=length), "a long, b long, millionths long, tie long"), "met")
        ties.append(found.where("tie = 1").select("a", "b"))
        listed = found.where("tie = 0").drop("tie")
        return saved(_best(listed if graph is None else listed.union(graph), length), "neighbours")

    graph, length, seed, linked, met = None, LIST_LENGTH, 0, 1, 0
    while met < LEAST_RECALL * linked:
        graph, before = improved(graph, _started(vectors, bits, seed), total * _start_tables(bits)), -1
        while True:
            size = graph.agg(F.coalesce(F.sum("millionths"), F.lit(0))).first()[0]
            if size <= before * 1.001:
                if length == LONGEST_LIST or not _full_of_links(graph, length):
                    break
                length *= 2
            # all that list the same vector, and what it lists itself, meet there
            meeting = (graph.select(F.col("b").alias("pivot"), F.col("a").alias("member"))
                       .union(graph.select("a", "b")).distinct())
            cells = into_cells(meeting, "pivot", "member").select("member", "cell").join(vectors, "member")
            graph, before = improved(graph, cells, graph.count() * 2), size
        # neighbours that are no links would join whole topics, whose vectors need no comparison
        links = graph.where(F.col("millionths") >= LISTED_LINK).select("a", "b")
        reach = saved(connected_components(reduce(DataFrame.union, ties, links)).toDF("member", "component"), "reach")
        # if the audit fails, the next start draws the same buckets and takes up what was missed
        seed += 1
        linked, met = _audit(vectors, reach, bits, seed)

    full = into_cells(vectors.join(reach, "member"), "component", "member")
    counted = saved(map_cells(full, reach.count(), _count_links, "a long, b long, links long"), "links")
    groups = connected_components(counted).toDF("member", "component_id")
    known = (vectors.join(counted.groupBy(F.col("a").alias("member")).agg(F.sum("links").alias("links")), "member", "left")
             .join(groups, "member", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "member").alias("component_id")))
    return units.join(known, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))
