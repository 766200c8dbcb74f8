"""Word and word-sequence hashes of whole texts, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# Words a worker remembers, about 13 MB, and texts whose results leave it together.
_KNOWN_WORDS = 100_000
_PASSED_TEXTS = 64
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _Hashes()


def few_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that no more than their results are held."""
    for batch in batches:
        for at in range(0, batch.num_rows, _PASSED_TEXTS):
            yield batch.slice(at, _PASSED_TEXTS)


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Words between ASCII white space (bytes 9 to 13 and 32); ``lower`` changes A-Z only."""
    data = (text or "").encode("utf-8")
    return (data.lower() if lower else data).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole value."""
    values = (values ^ (values >> np.uint64(32))) * _A
    values = (values ^ (values >> np.uint64(29))) * _B
    return values ^ (values >> np.uint64(32))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two sequences side by side, from the hash of each."""
    return mix(left * _B + right)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive words, by the word they start at."""
    total, done, power, size = None, 0, hashes, 1
    while True:
        if length & size:
            if total is None:
                total, done = power, size
            else:
                count = max(0, min(len(total), len(power) - done))
                total, done = join_hashes(total[:count], power[done:done + count]), done + size
        size *= 2
        if size > length:
            return total[:max(0, len(hashes) - length + 1)]
        half = size // 2
        count = max(0, len(power) - half)
        power = join_hashes(power[:count], power[half:half + count])
