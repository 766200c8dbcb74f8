"""Alignment of two tokenizers' tokens over the same text, by galloping through their end offsets.

Both tokenizers cut the bytes of a space and the text.  Where a token of either ends at the
same byte, a group closes; the tokens of one group overlap and are linked with each other.
How many documents hold a pair of ids linked tells which ids stand for the same thing.

The first tokenizer is a byte-level BPE of the tokenizers library, the second a
sentencepiece model with byte fallback that puts a space before the text itself.

Documents are counted in blocks.  A block lists its distinct linked pairs once, so what is
shuffled and looked up for the corpus-wide counts are pairs of blocks, not of documents.

Null and empty texts have no tokens, nor have texts that a tokenizer does not give back
unchanged.  Every row counts as a document of its own, with a repeated or null id too.
"""

from __future__ import annotations

import gc
import os
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer, pre_tokenizers

from credlift.llm.storage import saved

# How pieces write a space.
PIECE_SPACE = "▁"
# No token of either kind reaches over a space that follows something else, so texts are aligned between those.
_CUT = re.compile(r"(?<!\s) (?!\Z)")
_RUN = re.compile(r"\s ")
# Parts of texts that a worker remembers, and the longest worth it.
KNOWN_PARTS = 300_000
KNOWN_PART_CHARS = 48
# A block is closed after so many documents, or so many distinct links of them.
BLOCK_DOCS = 8192
BLOCK_LINKS = 4_000_000
_PASSED_TEXTS = 64

_LINK = np.dtype([("pair", np.int64), ("times", np.int64)])
_DOCUMENT = [(name, pa.int64()) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")] + [("groups", pa.string())]
_ALIGNED = pa.schema([("block", pa.int64()), *_DOCUMENT, ("links", pa.binary()), ("pairs", pa.list_(pa.int64())), ("docs", pa.list_(pa.int64()))])
_COUNTED = pa.schema([*_DOCUMENT, ("n_best", pa.int64()), ("count_sum", pa.int64())])


def common_ends(left: list[int], right: list[int]) -> tuple[list[int], list[int]]:
    """Places in two ascending lists at which they hold the same value.

    The shorter list drives: for each of its values, doubling steps through the longer one
    find a range that must hold it, and a binary search there finds the place.
    """
    short, long = (left, right) if len(left) <= len(right) else (right, left)
    places: tuple[list[int], list[int]] = ([], [])
    low, size = 0, len(long)
    for i, value in enumerate(short):
        if low < size and long[low] < value:
            step = 1
            while low + step < size and long[low + step] < value:
                low, step = low + step, 2 * step
            low = bisect_left(long, value, low + 1, min(low + step, size))
        if low == size:
            break
        if long[low] == value:
            places[0].append(i)
            places[1].append(low)
    return places if short is left else places[::-1]


def linked_pairs(a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct id pairs of each group with their number, as links, and the group of each.

    Repeated ids are counted before they are paired, so a long group of few ids stays small.
    """
    keys_a, times_a = np.unique(a_group << 32 | a, return_counts=True)
    keys_b, times_b = np.unique(b_group << 32 | b, return_counts=True)
    group = keys_a >> 32
    first, last = np.searchsorted(keys_b >> 32, group), np.searchsorted(keys_b >> 32, group, "right")
    partners = last - first
    at_a = np.repeat(np.arange(len(keys_a)), partners)
    at_b = np.arange(len(at_a)) - np.repeat(np.cumsum(partners) - partners - first, partners)
    links = np.empty(len(at_a), _LINK)
    links["pair"] = (keys_a[at_a] & 0xFFFFFFFF) << 32 | keys_b[at_b] & 0xFFFFFFFF
    links["times"] = times_a[at_a] * times_b[at_b]
    return links, group[at_a]


class Aligner:
    """Align texts under two tokenizers; parts between spaces are aligned once and remembered."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.first = Tokenizer.from_str(tokenizer_json)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        letters = {c: b for b, c in _byte_letters().items()}
        self.a_bytes = [b""] * self.first.get_vocab_size()
        for token, i in self.first.get_vocab().items():
            self.a_bytes[i] = bytes(letters[c] for c in token)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(PIECE_SPACE, " ").encode("utf-8")
                        for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = np.array(list(map(len, self.a_bytes))), np.array(list(map(len, self.b_bytes)))
        # ids as text, with what follows them: within a list, and at the end of a group's first or second list
        a, b = range(len(self.a_bytes)), range(len(self.b_bytes))
        self.written = [b"%d%c" % (i, mark) for ids, marks in ((a, b",|"), (b, b",;")) for mark in marks for i in ids]
        self.known: dict[str, tuple[bytes, bytes, int, int]] = {}

    def _parts(self, text: str) -> list[str]:
        return _CUT.split(" " + text)[1:] if " " in (text[0], text[-1]) or _RUN.search(text) else text.split(" ")

    def _align(self, parts: list[str]) -> list[tuple[bytes, bytes, int, int]] | None:
        """Groups, links and token counts of each part; the parts stand side by side with a space before each."""
        text = " ".join(parts)
        a_ids, b_ids = self.first.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids, self.second.encode(text)
        a_bytes, b_bytes = b"".join(map(self.a_bytes.__getitem__, a_ids)), b"".join(map(self.b_bytes.__getitem__, b_ids))
        if not a_bytes == b_bytes == (" " + text).encode("utf-8"):
            return None
        a, b = np.array(a_ids), np.array(b_ids)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        a_last, b_last = map(np.array, common_ends(a_ends.tolist(), b_ends.tolist()))
        a_size, b_size = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)  # tokens of each group
        groups = np.arange(len(a_last))
        a_group, b_group = np.repeat(groups, a_size), np.repeat(groups, b_size)
        links, link_group = linked_pairs(a, a_group, b, b_group)

        b += 2 * len(self.a_bytes)
        a[a_last] += len(self.a_bytes)
        b[b_last] += len(self.b_bytes)
        order = np.argsort(np.concatenate([a_group, b_group]), kind="stable")
        written = list(map(self.written.__getitem__, np.concatenate([a, b])[order].tolist()))

        # where each part ends, in groups, links and tokens
        ends = np.cumsum([len(part.encode("utf-8")) + 1 for part in parts])
        group_ends = np.searchsorted(a_ends[a_last], ends, "right")
        link_ends = np.searchsorted(link_group, group_ends).tolist()
        a_upto, b_upto = (a_last[group_ends - 1] + 1).tolist(), (b_last[group_ends - 1] + 1).tolist()
        data, size = links.tobytes(), _LINK.itemsize
        return [(b"".join(written[a0 + b0:a1 + b1]), data[size * l0:size * l1], a1 - a0, b1 - b0)
                for a0, a1, b0, b1, l0, l1 in zip([0, *a_upto], a_upto, [0, *b_upto], b_upto, [0, *link_ends], link_ends)]

    def align(self, text: str) -> tuple[bytes, np.ndarray, int, int]:
        """The text's groups as ``a1,a2|b1;a3|b2,b3``, its links, and its tokens under either tokenizer."""
        nothing = b"", np.empty(0, _LINK), 0, 0
        if not text:
            return nothing
        parts = self._parts(text)
        new = set(parts).difference(self.known)
        if new:
            if len(self.known) + len(new) > KNOWN_PARTS:
                self.known.clear()
                new = set(parts)
            together = sorted(new, key=parts[-1].__eq__)  # white space at the end of a text must stay there
            made = self._align(together)
            if made is None:
                return nothing
            self.known.update(zip(together, made))
        groups, links, n_a, n_b = zip(*map(self.known.__getitem__, parts))
        for part in new:
            if len(part) > KNOWN_PART_CHARS:
                del self.known[part]
        return b"".join(groups)[:-1], np.frombuffer(b"".join(links), _LINK), sum(n_a), sum(n_b)


def _byte_letters() -> dict[int, str]:
    """The character by which a byte-level vocabulary writes each byte.

    Printable bytes of Latin-1 stand for themselves; the others follow from U+0100 on.
    """
    plain = [byte for byte in range(256) if chr(byte) in set(pre_tokenizers.ByteLevel.alphabet())]
    others = (byte for byte in range(256) if byte not in set(plain))
    return {byte: chr(byte) for byte in plain} | {byte: chr(256 + i) for i, byte in enumerate(others)}


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    gc.set_threshold(200_000, 20, 50)  # what is remembered holds no cycles: frequent full collections only cost time
    return Aligner(tokenizer_json, piece_model)


def _distinct(links: np.ndarray) -> np.ndarray:
    """The links of one document with equal pairs added up."""
    pairs, at = np.unique(links["pair"], return_inverse=True)
    found = np.zeros(len(pairs), _LINK)
    found["pair"] = pairs
    np.add.at(found["times"], at, links["times"])
    return found


class _Block:
    """Documents whose links are listed together."""

    def __init__(self, number: int):
        self.number, self.links, self.size, self.docs = number, [], 0, 0

    def add(self, links: np.ndarray) -> None:
        self.links.append(links["pair"])
        self.size += len(links)
        self.docs += 1

    def row(self) -> dict[str, list]:
        pairs, docs = np.unique(np.concatenate(self.links), return_counts=True)
        return {"block": [self.number], "pairs": [pairs], "docs": [docs]}


def _batch(columns: dict[str, list]) -> pa.RecordBatch:
    rows = len(columns["block"])
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in _ALIGNED], schema=_ALIGNED)


def _blocks(files: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for every document and one, with ``pairs``, for every block of them."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        block = _Block(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for at in range(0, batch.num_rows, _PASSED_TEXTS):
                part = batch.slice(at, _PASSED_TEXTS)
                rows = []
                for name, text in zip(part["doc_id"].to_pylist(), part["text"]):
                    groups, links, n_a, n_b = aligner.align(text.as_py() or "")
                    links = _distinct(links)
                    block.add(links)
                    rows.append((block.number, name, n_a, n_b, groups.count(b"|"), int(links["times"].sum()), groups, links.tobytes()))
                yield _batch(dict(zip(("block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"), map(list, zip(*rows)))))
                if block.docs >= BLOCK_DOCS or block.size >= BLOCK_LINKS:
                    yield _batch(block.row())
                    block = _Block(block.number + 1)
        if block.docs:
            yield _batch(block.row())

    return each


def _counted(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Sum up the corpus-wide counts of each document's links, from those of its block."""
    order = np.argsort(counts["pair"].to_numpy())
    pairs, count, best = (counts[name].to_numpy()[order] for name in ("pair", "count", "best"))
    sums, bests = [], []
    for data in docs["links"]:
        links = np.frombuffer(data.as_buffer(), _LINK)
        at = np.searchsorted(pairs, links["pair"])
        sums.append(int(count[at] @ links["times"]))
        bests.append(int(best[at] @ links["times"]))
    return docs.select([name for name, _ in _DOCUMENT]).append_column("n_best", pa.array(bests, pa.int64())).append_column(
        "count_sum", pa.array(sums, pa.int64())).cast(_COUNTED)


def align_tokenizers(docs: DataFrame, tokenizer_path: str, piece_path: str,
                     groups: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """One row per document with its token groups and how well their links agree with the corpus.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` groups and ``n_links`` linked tokens.  The
    count of an id pair is the number of documents that hold it linked: ``count_sum`` adds it up
    over the links, and ``n_best`` counts links whose pair has the highest count of its first id.
    ``groups`` are the ids as ``a1,a2|b1;a3|b2,b3``, or what the function ``groups`` makes of them
    before anything is stored.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file, open(piece_path, "rb") as pieces:
        files = spark.sparkContext.broadcast((file.read(), pieces.read()))
    aligned = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_blocks(files), from_arrow_schema(_ALIGNED))
    aligned = saved(aligned.withColumn("groups", F.when(F.col("pairs").isNull(), groups(F.col("groups")))), "aligned")

    listed = aligned.where("pairs IS NOT NULL").select(F.col("block").alias("block"), F.explode(F.arrays_zip("pairs", "docs")).alias("of")).select(
        "block", F.col("of.pairs").alias("pair"), F.col("of.docs").alias("docs"))
    # an id has no more partners than the other vocabulary has ids
    same_first = Window.partitionBy(F.shiftright("pair", 32))
    counts = listed.groupBy("pair").agg(F.sum("docs").alias("count")).withColumn(
        "best", (F.col("count") == F.max("count").over(same_first)).cast("long"))
    return (aligned.where("pairs IS NULL").drop("pairs", "docs").groupBy("block")
            .cogroup(listed.select("block", "pair").join(counts, "pair").groupBy("block"))
            .applyInArrow(_counted, from_arrow_schema(_COUNTED)))
