"""Remove word passages that already occur earlier in the corpus, found by winnowing phrases.

Rounds within each text name runs and adjacent pairs of words.  A name is the hash of what
it stands for, so equal passages get equal names and equal cuts between them everywhere,
except next to their ends, without a shared dictionary.  In every window of words the
phrase around the least of its cuts then represents the window:

1. phrases that occur once in the corpus are dropped; no window they represent repeats;
2. windows represented by the others are verified by their own hash, and the earliest
   place of each is found;
3. words covered by a window that starts earlier elsewhere are removed.

Words are what stands between ASCII white space, unchanged.  Null texts have none.  Rows
with a null id are kept whole and cut nothing; rows that share an id count as one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credlift.llm.storage import cannot_match, in_text_batches, may_match, saved, without_keys
from credlift.llm.words import few_at_once, join_hashes, mix, sequence_hashes, split_words, word_hashes

WINDOW_WORDS = 20
PHRASE_WORDS = 8
ROUNDS = 2

_OUTSIDE = np.uint64(1 << 63)
# Stands for all windows of a text.
_EVERYWHERE = -1


def symbol_starts(hashes: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Where symbols start after naming runs and then, in each round, pairs of symbols.

    A pair is joined when a bit of its first name is set and that of its second is not, so
    pairs never overlap and each cut depends on the few words around it only.
    """
    same = hashes[1:] == hashes[:-1]
    runs = np.zeros(len(hashes), np.uint64)  # the first, inner and last word of a run differ in name
    runs[1:] += same
    runs[:-1] += np.uint64(2) * same
    names, starts = mix(hashes + runs), np.arange(len(hashes))
    for turn in range(rounds):
        first = (mix(names + np.uint64(turn)) & np.uint64(1)).astype(bool)
        joined = first[:-1] & ~first[1:]
        names[:-1][joined] = join_hashes(names[:-1][joined], names[1:][joined])
        stay = np.concatenate(([True], ~joined))
        names, starts = names[stay], starts[stay]
    return starts


def window_phrases(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every phrase, and for every window the start of the phrase that represents it."""
    phrases = sequence_hashes(hashes, PHRASE_WORDS)
    if len(hashes) < WINDOW_WORDS:
        return phrases, np.zeros(0, np.int64)
    rank = (phrases >> np.uint64(1)) | _OUTSIDE
    middle = symbol_starts(hashes) - PHRASE_WORDS // 2
    middle = middle[(middle >= 0) & (middle < len(rank))]
    rank[middle] &= ~_OUTSIDE  # phrases around a cut go before all others
    choices = WINDOW_WORDS - PHRASE_WORDS + 1
    offsets = np.lib.stride_tricks.sliding_window_view(rank, choices).argmin(axis=1)
    return phrases, np.arange(len(offsets)) + offsets


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_at_once(batches):
        ids, keys, counts = [], [], []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            phrases, chosen = window_phrases(word_hashes(split_words(text.as_py())))
            if len(chosen):
                key, count = np.unique(phrases[np.unique(chosen)], return_counts=True)
                ids.append(np.full(len(key), doc_id))
                keys.append(key.view(np.int64))
                counts.append(count)
        if ids:
            yield pa.RecordBatch.from_pydict({
                "doc_id": np.concatenate(ids), "phrase": np.concatenate(keys), "times": np.concatenate(counts).astype(np.int32)})


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_at_once(batches):
        for doc_id, text, shared in zip(batch["doc_id"].to_pylist(), batch["text"], batch["phrases"]):
            hashes = word_hashes(split_words(text.as_py()))
            phrases, chosen = window_phrases(hashes)
            if not len(chosen):
                continue
            keys = phrases[chosen].view(np.int64)
            starts = np.flatnonzero(np.isin(keys, shared.values.to_numpy(zero_copy_only=False)))
            yield pa.RecordBatch.from_pydict({
                "phrase": keys[starts], "window": sequence_hashes(hashes, WINDOW_WORDS)[starts].view(np.int64),
                "doc_id": np.full(len(starts), doc_id), "start": starts.astype(np.int32)})


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_at_once(batches):
        sizes, removed, texts = [], [], []
        for text, starts in zip(batch["text"], batch["starts"]):
            words = split_words(text.as_py())
            edges = np.zeros(len(words) + 1, np.int64)
            if starts.is_valid:
                at = np.unique(starts.values.to_numpy(zero_copy_only=False))
                if at[0] == _EVERYWHERE:
                    at = np.arange(len(words) - WINDOW_WORDS + 1)
                edges[at] += 1
                np.subtract.at(edges, at + WINDOW_WORDS, 1)
            keep = np.cumsum(edges[:-1]) == 0
            sizes.append(len(words))
            removed.append(len(words) - int(keep.sum()))
            texts.append(b" ".join(words if not removed[-1] else [w for w, k in zip(words, keep.tolist()) if k]))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "n_words": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
            "kept_text": pa.array(texts, pa.binary()).cast(pa.string())})


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept_text, the kept words joined by one space."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    known = texts.where("doc_id IS NOT NULL")
    # all windows of a copied text start earlier in the first document that has it
    same = known.select("doc_id", F.octet_length("text").alias("size"), F.xxhash64("text").alias("sum_1"),
                        F.xxhash64(F.lit(1), "text").alias("sum_2"))
    first = same.where("size > 0").groupBy("size", "sum_1", "sum_2").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    copies = saved(same.join(first, ["size", "sum_1", "sum_2"]).where("doc_id > first").select("doc_id").distinct(), "copied-texts")

    single = without_keys(known, copies, "doc_id")
    phrases = saved(in_text_batches(single).mapInArrow(_phrases, "doc_id long, phrase long, times int"), "phrases")
    repeated = phrases.groupBy("phrase").agg(F.sum("times").alias("times")).where("times > 1").select("phrase")
    shared = saved(phrases.join(repeated, "phrase").groupBy("doc_id").agg(F.collect_list("phrase").alias("phrases")), "shared-phrases")
    windows = saved(may_match(known, shared, "doc_id").join(shared, "doc_id").select("doc_id", "text", "phrases").mapInArrow(
        _windows, "phrase long, window long, doc_id long, start int"), "windows")
    place = F.struct("doc_id", "start")
    firsts = (windows.groupBy("phrase", "window").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times"))
              .where("times > 1").drop("times"))
    later = (windows.join(firsts, ["phrase", "window"]).where(place > F.col("first"))
             .groupBy("doc_id").agg(F.collect_list("start").alias("starts")))
    cut = saved(later.union(copies.select("doc_id", F.array(F.lit(_EVERYWHERE)).alias("starts"))), "repeated-windows")
    whole = cannot_match(texts, cut, "doc_id").select("doc_id", "text", F.lit(None).cast("array<int>").alias("starts"))
    return whole.union(may_match(texts, cut, "doc_id").join(cut, "doc_id", "left").select("doc_id", "text", "starts")).mapInArrow(
        _kept, "doc_id long, n_words long, n_removed long, kept_text string")
