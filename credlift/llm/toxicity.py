"""Toxicity scores from a small convolutional text classifier trained in numpy.

A word's embedding is the sum of hashed rows for the word and two of its beginnings, so
inflected and compound forms share what is learned.  Filters over one, two and three words
are max-pooled over the whole text and weighed by a logistic unit.  A threshold per
language then bounds how many clean labelled texts are rejected.

Null, empty and blank texts get the score of a text in which no filter fires.  Texts are
scored whole at any length; repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credlift.llm.storage import in_text_batches

ROWS = 1 << 15  # hashed rows per kind of key
SIZE = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
# Labelled texts used for fitting, at most so many of either label.
FIT_ROWS = 4000
EPOCHS = 4
# Texts scored at once.
SCORED_TEXTS = 16
# Share of clean texts that a language's threshold may reject.
CLEAN_REJECTED = 0.002

_MARKS = b".,;:!?\"'()[]{}<>*#%&$|-_"
# Words a worker remembers, about 16 MB.
_KNOWN_WORDS = 100_000


class _Keys(dict):
    """The three embedding rows of a word, packed into one integer."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        text = word.strip(_MARKS).decode("utf-8", "ignore").lower()
        keys = [xxhash.xxh3_64_intdigest(part, seed=seed) % ROWS for seed, part in enumerate((text, text[:5], text[:7]))]
        self[word] = value = keys[0] | keys[1] << 16 | keys[2] << 32
        return value


_keys = _Keys()


def word_rows(text: str | None) -> np.ndarray:
    """For each word, its rows in the embedding table (words x 3)."""
    words = (text or "").encode("utf-8").split()
    packed = np.fromiter(map(_keys.__getitem__, words), np.int64, len(words))
    return np.stack([packed & 0xFFFF, (packed >> 16 & 0xFFFF) + ROWS, (packed >> 32) + 2 * ROWS], axis=1)


@dataclass
class TextClassifier:
    embedding: np.ndarray
    filters: list[np.ndarray]  # one per width: width x SIZE x FILTERS
    biases: np.ndarray  # widths x FILTERS
    weights: np.ndarray  # widths x FILTERS
    bias: np.ndarray
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def new(cls, seed: int = 0) -> TextClassifier:
        draw = np.random.default_rng(seed)
        return cls((draw.standard_normal((3 * ROWS, SIZE)) * 0.05).astype(np.float32),
                   [(draw.standard_normal((w, SIZE, FILTERS)) * 0.5).astype(np.float32) for w in WIDTHS],
                   np.zeros((len(WIDTHS), FILTERS), np.float32), np.full((len(WIDTHS), FILTERS), 0.3, np.float32),
                   np.full(1, -1.0, np.float32))

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word vectors, the greatest answer of each filter (0 at least) and where it was given."""
        vectors = self.embedding[rows[:, 0]] + self.embedding[rows[:, 1]] + self.embedding[rows[:, 2]]
        best, place = np.zeros((len(WIDTHS), FILTERS), np.float32), np.full((len(WIDTHS), FILTERS), -1)
        for k, width in enumerate(WIDTHS):
            count = len(vectors) - width + 1
            if count > 0:
                answers = sum(vectors[j:j + count] @ self.filters[k][j] for j in range(width)) + self.biases[k]
                place[k] = answers.argmax(axis=0)
                best[k] = answers[place[k], np.arange(FILTERS)]
        place[best <= 0] = -1
        return vectors, np.maximum(best, 0), place

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Scores of whole texts; all words pass through the filters together."""
        rows = [word_rows(text) for text in texts]
        sizes = np.array([len(r) for r in rows])
        pooled = np.zeros((len(texts), len(WIDTHS), FILTERS), np.float32)
        if sizes.sum():
            every = np.concatenate(rows)
            vectors = self.embedding[every[:, 0]]
            vectors += self.embedding[every[:, 1]]
            vectors += self.embedding[every[:, 2]]
            filled = np.flatnonzero(sizes)
            firsts = (np.cumsum(sizes) - sizes)[filled]
            lasts = firsts + sizes[filled]
            for k, width in enumerate(WIDTHS):
                answers = vectors @ self.filters[k][0]
                for j in range(1, width):
                    answers[:-j] += vectors[j:] @ self.filters[k][j]
                    answers[lasts - j] = -np.inf  # there the text is over
                pooled[filled, k] = np.maximum.reduceat(answers, firsts) + self.biases[k]
        logits = (np.maximum(pooled, 0) * self.weights).sum(axis=(1, 2)) + self.bias[0]
        return 1 / (1 + np.exp(-np.clip(logits.astype(np.float64), -40, 40)))

    def fit(self, texts: list[str | None], labels: list[int], epochs: int = EPOCHS, rate: float = 0.05, seed: int = 0) -> None:
        """Adaptive gradient steps, one text at a time."""
        documents = [word_rows(text) for text in texts]
        order, small = np.random.default_rng(seed), 1e-6
        dense = [*self.filters, self.biases, self.weights, self.bias]
        sums, row_sums = [np.full_like(a, 0.1) for a in dense], np.full(len(self.embedding), 0.01, np.float32)
        for _ in range(epochs):
            for i in order.permutation(len(documents)):
                rows = documents[i]
                vectors, best, place = self.pooled(rows)
                logit = np.clip((best * self.weights).sum() + self.bias[0], -40, 40)
                error = np.float32(1 / (1 + np.exp(-logit)) - labels[i])
                if abs(error) < 1e-3:
                    continue
                back = np.where(place >= 0, error * self.weights, 0).astype(np.float32)
                steps = [np.zeros_like(f) for f in self.filters] + [back, error * best, np.full(1, error)]
                touched, change = [], []
                for k, width in enumerate(WIDTHS):
                    for f in np.flatnonzero(place[k] >= 0):
                        at = place[k, f]
                        steps[k][:, :, f] = back[k, f] * vectors[at:at + width]
                        touched.append(rows[at:at + width])
                        change.append(back[k, f] * self.filters[k][:, :, f])
                for value, total, step in zip(dense, sums, steps):
                    total += step * step
                    value -= rate * step / np.sqrt(total + small)
                if touched:
                    at, step = np.concatenate(touched), np.concatenate(change)
                    for column in at.T:
                        np.add.at(row_sums, column, (step * step).mean(axis=1))
                        np.subtract.at(self.embedding, column, rate * step / np.sqrt(row_sums[column] + small)[:, None])


def fit_classifier(docs: DataFrame, labels: DataFrame | None = None, fit_rows: int = FIT_ROWS) -> TextClassifier:
    """Train on at most ``fit_rows`` texts of either label, chosen by a hash of the id.

    ``docs`` has doc_id, text and lang; ``labels`` has doc_id and toxic, or ``docs`` has that too.  A
    fifth of the chosen texts is not fitted, so that some are left for the languages' thresholds,
    which follow from all clean texts that were not fitted.  Without texts of both labels every
    score is the untrained one.  Texts are scored where they are read: only ids are shuffled.
    """
    spark, texts = docs.sparkSession, docs.select("doc_id", "text", "lang")
    known = (docs if labels is None else labels).select("doc_id", "toxic").where("toxic IN (0, 1) AND doc_id IS NOT NULL").join(
        docs.select("doc_id"), "doc_id", "left_semi")
    rank = F.xxhash64(F.lit(1), "doc_id")
    chosen = {row.doc_id: label for label in (0, 1) for row in known.where(F.col("toxic") == label).select("doc_id").distinct()
              .orderBy(rank, "doc_id").limit(fit_rows).collect()}
    few = F.broadcast(spark.createDataFrame(list(chosen.items()), "doc_id long, toxic int"))  # 2 * fit_rows at most
    rows = sorted(texts.join(few, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text", "toxic").collect(), key=lambda row: row.doc_id)
    model = TextClassifier.new()
    fitted = [row for row in rows if xxhash.xxh3_64_intdigest(str(row.doc_id)) % 5]
    if len({row.toxic for row in fitted}) == 2:
        model.fit([row.text for row in fitted], [row.toxic for row in fitted])
    used = F.broadcast(spark.createDataFrame([(row.doc_id,) for row in fitted], "doc_id long"))
    clean = known.where("toxic = 0").select("doc_id").distinct().join(used, "doc_id", "left_anti")
    model.thresholds = clean_thresholds(score_toxicity(texts, model).select("doc_id", "lang", "toxicity").join(clean, "doc_id"))
    return model


def clean_thresholds(clean: DataFrame) -> dict[str, float]:
    """Per language, the least score from 0.5 on that at most ``CLEAN_REJECTED`` of its clean texts pass.

    ``clean`` has doc_id, lang and toxicity.  Languages with too few texts for a single one to be
    rejected are left out.
    """
    # scores under 0.5 count as one value, so a language's distinct values stay few
    scores = clean.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.greatest("toxicity", F.lit(0.5)).alias("score")).distinct()
    limit = F.expr(f"percentile_disc({1 - CLEAN_REJECTED}) WITHIN GROUP (ORDER BY score)")
    rows = scores.groupBy("lang").agg(F.count("doc_id").alias("texts"), limit.alias("limit"))
    return {row.lang: row.limit for row in rows.where(F.col("texts") * CLEAN_REJECTED >= 1).collect()}


def score_toxicity(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``rejected``: whether it passes its language's threshold.

    Columns of these names are replaced.  A missing or unknown language has the threshold 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [texts[at:at + SCORED_TEXTS].to_pylist() for at in range(0, len(texts), SCORED_TEXTS)]
            yield pa.array(np.concatenate([shared.value.score(part) for part in parts] or [[]]), pa.float64())

    limits = F.lit(0.5)
    if model.thresholds and "lang" in docs.columns:
        table = F.create_map(*[F.lit(x) for pair in sorted(model.thresholds.items()) for x in pair])
        limits = F.coalesce(table[F.coalesce("lang", F.lit(""))], limits)
    return in_text_batches(docs).withColumn("toxicity", score("text")).withColumn("rejected", F.col("toxicity") > limits)
