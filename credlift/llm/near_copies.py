"""Near duplicates by an inverted join on the coordinates of MinHash signatures.

Every document is posted under the first coordinates of its signature.  Documents that
meet under a posting count how many coordinates they share; a pair over the match
threshold counts once, under the first posting it has in common, and is then confirmed
on the full sets of word shingles.  Postings of a single document are skipped.

At a similarity of 0.75 a pair shares none of 16 postings with probability 2e-10, and fewer
than 32 of 64 coordinates with probability 2e-6.

A document's set holds its distinct shingles of five words, lower-cased in A-Z; with fewer
words, the whole sequence is the only one.  Null, empty and blank texts have no set and no
partner.  Rows that share an id count as one document; a null id is linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credlift.llm.cells import into_cells, map_cells
from credlift.llm.components import connected_components
from credlift.llm.storage import in_text_batches, may_match, saved
from credlift.llm.words import few_at_once, mix, sequence_hashes, split_words, word_hashes

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
COORDINATES = 64
POSTED = 16
MATCHES = 32

_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64))
_FACTORS = mix(_SEEDS) | np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles."""
    words = word_hashes(split_words(text, lower=True))
    return np.unique(sequence_hashes(words, min(SHINGLE_WORDS, len(words)))) if len(words) else words


def signature(found: np.ndarray) -> np.ndarray:
    """The least value of each coordinate's own hash over the set."""
    best = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for start in range(0, len(found), 1024):
        part = found[start:start + 1024]
        best = np.minimum(best, ((part ^ _SEEDS[:, None]) * _FACTORS[:, None]).min(axis=1))
    return (best >> np.uint64(32)).astype(np.uint32)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_at_once(batches):
        sets = [shingles(text.as_py()) for text in batch["text"]]
        sums = np.array([[s.sum(), mix(s).sum()] for s in sets], np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "sum_1": sums[:, 0], "sum_2": sums[:, 1],
            "signature": pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary())})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_at_once(batches):
        yield pa.RecordBatch.from_pydict({
            "member": batch["doc_id"], "items": pa.array([shingles(t.as_py()).tobytes() for t in batch["text"]], pa.binary())})


def _candidates(cell: pa.Table) -> dict[str, np.ndarray] | None:
    """Members of one posting that share enough coordinates with another, and first meet it here."""
    values = np.frombuffer(b"".join(cell["signature"].to_pylist()), np.uint32).reshape(-1, COORDINATES)
    at = cell["coordinate"][0].as_py()
    found = np.zeros(len(values), bool)
    for start in range(0, len(values), 128):
        same = values[start:start + 128, None] == values[None]
        close = (same.sum(axis=2) >= MATCHES) & ~same[:, :, :at].any(axis=2)
        close[np.arange(len(close)), start + np.arange(len(close))] = False
        found[start:start + 128] = close.any(axis=1)
    if not found.any():
        return None
    return {"cell": cell["cell"].to_numpy()[found], "member": cell["member"].to_numpy()[found]}


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets."""
    items, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    often = counts[inverse] > 1
    column = (np.cumsum(counts > 1) - 1)[inverse[often]]
    owner, total = owner[often], np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    width = max(1, 8_000_000 // len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width if high < len(column) else int(column[-1]) + 1 - start), np.float32)
        part[owner[low:high], column[low:high] - start] = 1
        total += part @ part.T
    return total.astype(np.int64)


def group_by_links(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the first row that it reaches."""
    label = np.arange(len(linked))
    np.fill_diagonal(linked, True)
    while True:
        new = np.where(linked, label, len(label)).min(axis=1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _links(cell: pa.Table) -> dict[str, np.ndarray] | None:
    """Each member linked, on full sets, with the first member of the cell that it reaches."""
    sets = [np.frombuffer(items, np.uint64) for items in cell["items"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    both = shared_counts(sets)
    first = group_by_links(100 * both >= SIMILAR_PERCENT * (sizes[:, None] + sizes - both))
    linked = first != np.arange(len(first))
    members = cell["member"].to_numpy()
    return {"a": members[linked], "b": members[first[linked]]} if linked.any() else None


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest id reachable by links), kept."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = saved(in_text_batches(texts).mapInArrow(
        _sketches, "doc_id long, n_shingles long, sum_1 long, sum_2 long, signature binary"), "sketches")
    # documents with equal sets need no comparison: the first stands for all
    same = ["n_shingles", "sum_1", "sum_2"]
    classes = saved(sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(
        F.min("doc_id").alias("member"), F.first("signature").alias("signature")), "classes")

    coordinate = F.explode(F.sequence(F.lit(0), F.lit(POSTED - 1)))
    value = F.substring("signature", F.col("coordinate") * 4 + 1, F.lit(4))
    postings = (classes.select("member", "signature", coordinate.alias("coordinate"))
                .select("member", "coordinate", F.xxhash64("coordinate", value).alias("posting")))
    met = into_cells(postings, "posting", "member").select("member", "coordinate", "cell")
    met = met.join(classes.select("member", "signature"), "member")
    close = saved(map_cells(met, classes.count() * POSTED // 4, _candidates, "cell long, member long"), "close")

    sets = may_match(texts.withColumnRenamed("doc_id", "member"), close, "member").withColumnRenamed("member", "doc_id")
    full = close.join(sets.mapInArrow(_sets, "member long, items binary").dropDuplicates(["member"]), "member")
    links = map_cells(full, close.count() * 8, _links, "a long, b long")
    found = connected_components(links).toDF("member", "component_id")
    groups = classes.join(found, "member", "left").select(*same, F.coalesce("component_id", "member").alias("component_id"))
    return sketches.join(groups, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
