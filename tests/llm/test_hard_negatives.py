"""Hard negatives against a full sort of all scores."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from credlift.llm import hard_negatives as module
from credlift.llm.hard_negatives import best_in_rows, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score long"


def mined(spark, rows, **options):
    table = spark.createDataFrame([(*row, 0) for row in rows], SCHEMA)
    return sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % 10 == 0, **options).collect()))


def expected(rows, scale=256, positives=5, negatives=10):
    usable = [(i, [math.floor(scale * x) for x in v], label) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, vector, label in usable:
        if anchor % 10:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, of) for i, v, of in usable if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            window = [(i, s) for s, i, of in ranked if of != label and -30 * score <= -100 * s <= -90 * score][:negatives]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (i, s) in enumerate(window, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((5, 12))
    vectors = [c + 0.8 * draw.standard_normal(12) for c in centres for _ in range(60)]
    vectors += [centres[0]] * 40 + [centres[1] * 0.5] * 30  # ties
    labels = draw.integers(0, 4, len(vectors))
    odd = [(900, None, 1), (910, [1.0] * 12, None), (920, [float("nan")] * 12, 1), (None, [1.0] * 12, 1), (930, [None] + [1.0] * 11, 1),
           (940, [float("inf")] * 12, 2), (950, [0.0] * 12, 2), (960, [], 3)]
    return [(int(i), v.tolist(), int(label)) for i, v, label in zip(draw.permutation(len(vectors)), vectors, labels)] + odd


def test_windows_match_a_full_sort(spark, rows, monkeypatch):
    monkeypatch.setattr(module, "ROW_BLOCK", 64)
    monkeypatch.setattr(module, "ANCHOR_BLOCK", 16)
    found = mined(spark, rows)
    assert len(found) > 500 and found == expected(rows)


def test_scores_beyond_floating_point_stay_exact(spark, rows):
    some = rows[:80]
    assert mined(spark, some, scale=1 << 27, positives=3, negatives=4) == expected(some, 1 << 27, 3, 4)


def test_no_rows_no_partners(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(10, [1.0], 1)]) == []
    assert mined(spark, [(10, [1.0], 1), (11, [1.0], 1)]) == []


def test_best_in_rows_takes_the_first_of_equals():
    scores, allowed = np.array([[3, 5, 3, 3, 1], [1, 1, 1, 1, 1]]), np.array([[1, 1, 0, 1, 1], [0, 0, 0, 0, 1]], bool)
    assert best_in_rows(scores, allowed, 2).tolist() == [[True, True, False, False, False], [False, False, False, False, True]]
