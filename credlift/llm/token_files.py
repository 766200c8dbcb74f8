"""Token ids in binary files with Elias-Fano coded document boundaries.

A file holds consecutive documents: a header, their ids as one array of unsigned 16- or
32-bit integers, the Elias-Fano code of where each document ends, and the document ids.
The code takes about two bits per document more than the logarithm of its mean length, and
a select structure finds any boundary without decoding the others.

Spark's own writer commits the files, so a lost executor leaves none behind, and any store
that Spark reaches will do.  Null texts encode like empty ones; a null document id comes
first and is read back as null; rows that repeat are all written.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from credlift.llm.storage import saved
from credlift.llm.unit_cache import UnitCache
from credlift.sources.dims import checked_broadcast

MAGIC = b"TOKENSEF"
# magic, bytes per id, documents, ids
HEADER = "<8sQQQ"
HEADER_BYTES = struct.calcsize(HEADER)
END_ID = 0
# A file is closed after so many ids.
FILE_IDS = 4_000_000
SELECT_STEP = 64
# How byte-level vocabularies write a space.
SPACE = "\u0120"
# Words given to the tokenizer in one string.
JOINED_WORDS = 256
_NO_ID = np.iinfo(np.int64).min


class EliasFano:
    """A non-decreasing sequence of integers in near-minimal space, with access to any element.

    The low bits stand side by side.  The high parts are a bit vector in which element i
    sets bit (high part + i); every ``SELECT_STEP``-th set bit's position is stored.
    """

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        count = len(values)
        low_bits = max(0, int(np.log2(max(1, int(values[-1]) // count)))) if count else 0
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        places = (values >> low_bits) + np.arange(count)
        high = np.zeros(int(places[-1]) + 1 if count else 0, np.uint8)
        high[places] = 1
        return cls(count, low_bits, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), places[::SELECT_STEP].astype(np.uint32))

    def to_bytes(self) -> bytes:
        return struct.pack("<QQQQ", self.count, self.low_bits, len(self.low), len(self.high)) + b"".join(
            part.tobytes() for part in (self.low, self.high, self.samples))

    @classmethod
    def from_bytes(cls, data: memoryview) -> tuple[EliasFano, int]:
        """The sequence and how many bytes it took."""
        count, low_bits, low, high = struct.unpack_from("<QQQQ", data)
        samples = -(-count // SELECT_STEP)
        at = np.cumsum([32, low, high, 4 * samples]).tolist()
        return cls(count, low_bits, np.frombuffer(data, np.uint8, low, at[0]), np.frombuffer(data, np.uint8, high, at[1]),
                   np.frombuffer(data, np.uint32, samples, at[2])), at[3]

    def _low(self, first: int, last: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(last - first, np.int64)
        start, end = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self.low[start // 8:-(-end // 8)], bitorder="little")[start % 8:start % 8 + end - start]
        return bits.reshape(-1, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits))

    def select(self, i: int) -> int:
        """Element ``i``, found from the stored position before it."""
        place, left = int(self.samples[i // SELECT_STEP]), i % SELECT_STEP
        byte, skip = place // 8, place % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte:byte + 32], bitorder="little")[skip:])
            if left < len(ones):
                high = byte * 8 + skip + int(ones[left]) - i
                return high << self.low_bits | int(self._low(i, i + 1)[0])
            left, byte, skip = left - len(ones), byte + 32, 0

    def decode(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.count)
        return high << self.low_bits | self._low(0, self.count)


def pack_file(doc_ids: list[int | None], ids: list[bytes], id_bytes: int) -> bytes:
    """One file's content from documents' ids, each as the bytes of its integers."""
    ends = np.cumsum([len(i) // id_bytes for i in ids], dtype=np.int64)
    names = np.array([_NO_ID if d is None else d for d in doc_ids], np.int64)
    return b"".join([struct.pack(HEADER, MAGIC, id_bytes, len(ids), int(ends[-1])), *ids, EliasFano.encode(ends).to_bytes(), names.tobytes()])


class TokenFile:
    """A file's documents: ``doc_ids``, and the ids of the i-th by ``document(i)``."""

    def __init__(self, content: bytes):
        data = memoryview(content)
        magic, id_bytes, count, total = struct.unpack_from(HEADER, data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.ids = np.frombuffer(data, f"<u{id_bytes}", total, HEADER_BYTES)
        at = HEADER_BYTES + total * id_bytes
        self.ends, size = EliasFano.from_bytes(data[at:])
        self.doc_ids = np.frombuffer(data, np.int64, count, at + size)

    def document(self, i: int) -> np.ndarray:
        return self.ids[self.ends.select(i - 1) if i else 0:self.ends.select(i)]


@lru_cache(maxsize=2)
def _cache(tokenizer_json: str) -> tuple[UnitCache, int]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, and the library's idle threads would spin on others
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    id_bytes = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4

    # whether an id's token begins with a space
    spaced = np.zeros(tokenizer.get_vocab_size(), bool)
    spaced[[at for token, at in tokenizer.get_vocab().items() if token.startswith(SPACE)]] = True

    def whole(texts: list[str]) -> list[np.ndarray]:
        return [np.array(text.ids, f"<u{id_bytes}") for text in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(units: list[str]) -> list[bytes]:
        # units whose only space is before them, with no white space next to it or at their end, go to the library
        # side by side, as a text would hold them; line breaks inside are no matter
        words = [unit for unit in units if unit.rfind(" ") == 0 and len(unit) > 1 and len(unit.strip()) == len(unit) - 1]
        made: list[bytes] = []
        for at in range(0, len(words), JOINED_WORDS):
            part = words[at:at + JOINED_WORDS]
            ids = whole(["".join(part)])[0]
            data, cuts = ids.tobytes(), (np.flatnonzero(spaced[ids]) * id_bytes).tolist()
            made += [data[a:b] for a, b in zip(cuts, [*cuts[1:], len(data)])]
        if len(made) != len(words):
            raise ValueError("the vocabulary does not start a token at every space")
        if len(words) == len(units):
            return made
        found = dict(zip(words, made))
        others = [unit for unit in units if unit not in found]
        found.update(zip(others, (ids.tobytes() for ids in whole(others))))
        return [found[unit] for unit in units]

    return UnitCache(encode), id_bytes


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str) -> None:
    """Encode every whole text, close it with ``END_ID`` and write new files to ``path`` in order of doc_id."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, id_bytes = _cache(tokenizer.value)
        end, names, ids, size = END_ID.to_bytes(id_bytes, "little"), [], [], 0
        for batch in batches:
            for name, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                names.append(name)
                ids.append(cache.encode(text.as_py() or "") + end)
                size += len(ids[-1])
                if size >= FILE_IDS * id_bytes:
                    yield pa.RecordBatch.from_pydict({"content": [pack_file(names, ids, id_bytes)]})
                    names, ids, size = [], [], 0
        if ids:
            yield pa.RecordBatch.from_pydict({"content": [pack_file(names, ids, id_bytes)]})

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "content binary").select(F.col("content").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(path))  # the bytes as they are, and a line feed that readers ignore


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids before it in all files), n_tokens and ids as unsigned 32-bit integers."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                if not content.as_buffer().size:
                    continue
                file = TokenFile(content.as_buffer().to_pybytes())
                ends = file.ends.decode()
                starts = np.concatenate(([0], ends[:-1]))
                for at in range(0, len(ends), 256):
                    part = slice(at, at + 256)
                    yield pa.RecordBatch.from_pydict({
                        "file": pa.array([name] * len(ends[part])),
                        "doc_id": pa.array(file.doc_ids[part], mask=file.doc_ids[part] == _NO_ID),
                        "before": starts[part], "n_tokens": ends[part] - starts[part],
                        "ids": [file.ids[a:b].astype("<u4").tobytes() for a, b in zip(starts[part], ends[part])]})

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = [struct.unpack(HEADER, head) for head in batch["head"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"file": batch["path"], "total": pa.array([head[3] for head in heads], pa.int64())})

    files = spark.read.format("binaryFile").load(path).where("length > 0")
    # the writer numbers partitions, and files within one, in the order of their documents
    order = Window.orderBy(F.regexp_extract("file", r"part-(\d+)", 1).cast("long"), F.regexp_extract("file", r"-c(\d+)", 1).cast("long"))
    heads = files.select("path", F.substring("content", 1, HEADER_BYTES).alias("head")).mapInArrow(sizes, "file string, total long")
    # a short row per file; written first, so that its size is known before the join and the ids need no shuffle
    offsets = saved(heads.select("file", (F.sum("total").over(order) - F.col("total")).alias("offset")), "file-offsets")
    rows = files.select("path", "content").mapInArrow(
        documents, "file string, doc_id long, before long, n_tokens long, ids binary")
    return rows.join(checked_broadcast(offsets), "file").select("doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids")
