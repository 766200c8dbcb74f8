"""Byte-level BPE encoding and decoding by a table of last tokens.

Every prefix of a byte string has exactly one valid last token: the one that ends the
encoding of that prefix.  Storing it per prefix gives the encoding of the whole string
by walking back from its end, lets a string grow without starting again, and confines
an edit to the pieces around it.  The ids equal those of merging by rank.

Null texts encode like empty ones, to no ids.  Texts of any length are encoded whole.
"""

from __future__ import annotations

import base64
import gc
import struct
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credlift.llm.unit_cache import UnitCache, split_units

# Where a text is cut before merging; tokens never span two matches.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PAIR_MEMO = 500_000
_PIECE_MEMO = 150_000
# Texts whose ids leave a worker together.
_PASSED_TEXTS = 64


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the content of a rank file (base64 token, space, rank per line)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}


class PrefixEncoder:
    """Encode byte strings with the ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.endings.add_word(token.decode("latin-1"), (len(token), rank))
        self.endings.make_automaton()
        self.split = regex.compile(SPLIT_PATTERN).findall
        self._fits: dict[tuple[int, int], bool] = {}
        self._pieces: dict[str, bytes] = {}

    def _merge(self, data: bytes) -> list[int]:
        """Merge the adjacent pair of lowest rank until none is left; used on one or two tokens only."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 40:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _fit(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left`` (-1: start a string), i.e. merging them gives both back."""
        key = (left, right)
        found = self._fits.get(key)
        if found is None:
            if len(self._fits) >= _PAIR_MEMO:
                self._fits.clear()
            data = self.tokens[right] if left < 0 else self.tokens[left] + self.tokens[right]
            found = self._fits[key] = self._merge(data) == ([right] if left < 0 else [left, right])
        return found

    def extend(self, data: bytes, last: list[int]) -> None:
        """Complete ``last``, the last token of each prefix of ``data``, from the prefixes it already covers."""
        fits, known = self._fits, len(last)
        # tokens that end at each byte, the longest first
        for end, (size, rank) in self.endings.iter(data.decode("latin-1")):
            if end < known:
                continue
            before = last[end - size] if size <= end else -1
            if (fit := fits.get((before, rank))) or fit is None and self._fit(before, rank):
                last.append(rank)
                known += 1

    def walk_back(self, data: bytes, last: list[int]) -> list[int]:
        """The ids of ``data``, read from the last tokens of its prefixes."""
        if data in self.ranks:
            return [self.ranks[data]]
        ids, end = [], len(data)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode_units(self, units: list[str]) -> list[bytes]:
        """Ids of each string as little-endian unsigned 32-bit integers."""
        split = [self.split(unit) for unit in units]
        known = self._pieces
        new = {piece for pieces in split for piece in pieces}.difference(known)
        if len(known) + len(new) > _PIECE_MEMO:
            known.clear()
            new = {piece for pieces in split for piece in pieces}
        for piece in new:
            data, last = piece.encode("utf-8"), []
            if data not in self.ranks:
                self.extend(data, last)
            ids = self.walk_back(data, last)
            known[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return [b"".join(map(known.__getitem__, pieces)) for pieces in split]


class EncodedText:
    """A text with its ids, kept exact under appends and edits by encoding only the units they touch."""

    def __init__(self, encoder: PrefixEncoder, text: str = ""):
        self.encoder = encoder
        self.units: list[str] = []
        self.ids: list[bytes] = []
        self.replace(0, 0, text)

    @property
    def text(self) -> str:
        return "".join(self.units)

    def token_ids(self) -> list[int]:
        return np.frombuffer(b"".join(self.ids), "<u4").tolist()

    def append(self, more: str) -> None:
        size = sum(map(len, self.units))
        self.replace(size, size, more)

    def replace(self, start: int, end: int, new: str) -> int:
        """Put ``new`` in place of characters ``start`` to ``end``; returns how many units were encoded."""
        starts = [0]
        for unit in self.units:
            starts.append(starts[-1] + len(unit))
        # one more unit on either side: a cut depends on the characters next to it
        low = max(0, bisect_right(starts, max(0, start - 1)) - 2)
        high = min(len(self.units), bisect_right(starts, end) + 1)
        around = "".join(self.units[low:high])
        text = around[:start - starts[low]] + new + around[end - starts[low]:]
        first, *rest = split_units(text)
        units = [unit for unit in [first, *(" " + r for r in rest)] if unit]
        self.units[low:high] = units
        self.ids[low:high] = self.encoder.encode_units(units)
        return len(units)


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes) -> tuple[PrefixEncoder, UnitCache]:
    encoder = PrefixEncoder(read_ranks(rank_file))
    gc.set_threshold(200_000, 20, 50)  # the caches hold plain strings: frequent full collections only cost time
    return encoder, UnitCache(encoder.encode_units)


@lru_cache(maxsize=2)
def _token_table(rank_file: bytes) -> list[bytes]:
    """Token bytes by id; all that decoding needs."""
    tokens = {rank: token for token, rank in read_ranks(rank_file).items()}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


class BytePairCodec:
    """Column functions that encode and decode with one rank file, read once on the driver and broadcast."""

    def __init__(self, spark: SparkSession, rank_path: str):
        with open(rank_path, "rb") as file:
            ranks = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cache = _encoder(ranks.value)[1]
            for texts in batches:
                yield pa.array([cache.encode(t.as_py() or "") for t in texts], pa.binary())

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            table = _token_table(ranks.value)
            for rows in batches:
                yield pa.array([b"".join(map(table.__getitem__, np.frombuffer(ids.as_py() or b"", "<u4").tolist()))
                                for ids in rows], pa.binary())

        def encode_and_decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder, cache = _encoder(ranks.value)
            for batch in batches:
                for at in range(0, batch.num_rows, _PASSED_TEXTS):
                    part = batch.slice(at, _PASSED_TEXTS)
                    ids = [cache.encode(text.as_py() or "") for text in part["text"]]
                    back = [b"".join(map(encoder.tokens.__getitem__, np.frombuffer(i, "<u4").tolist())) for i in ids]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": part["doc_id"], "ids": pa.array(ids, pa.binary()), "decoded": pa.array(back, pa.binary())})

        self._encode, self._decode, self._encode_and_decode = encode, decode, encode_and_decode

    def encode(self, text: Column | str) -> Column:
        """Ids of a text column, as binary of little-endian unsigned 32-bit integers."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Bytes that the ids stand for; the UTF-8 text when the ids came from a whole text."""
        return self._decode(ids)

    def round_trips(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """One row per document: doc_id, ids and ``decoded``, the bytes that these ids stand for.

        One worker does both, so a large text is neither sent twice nor held by two of them.
        """
        rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        kind = rows.schema["doc_id"].dataType.simpleString()
        return rows.mapInArrow(self._encode_and_decode, f"doc_id {kind}, ids binary, decoded binary")
