"""The neighbour graph against all pairs of made-up vectors."""

from __future__ import annotations

import numpy as np

from credlift.llm import near_vectors as module
from credlift.llm.near_vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_links_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((12, 16))
    rows = [c + draw.standard_normal(16) * s for c in centres for s in draw.uniform(0, 0.5, 60)]
    rows += list(draw.standard_normal((500, 16))) + [centres[0]] * 40 + [centres[0] * 3] * 5
    vectors = np.array(rows, np.float32).astype(float)
    ids = draw.permutation(len(vectors)) + 10
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    component = ids.copy()
    while (new := np.where(linked, component, 10**6).min(axis=1)).tolist() != component.tolist():
        component = new
    odd = [(1, None, 0), (2, [0.0] * 16, 0), (3, [float("nan")] * 16, 0), (4, [None] * 16, 0), (5, [], 0), (6, [float("inf")] + [1.0] * 15, 0)]
    data = [(int(i), v.tolist(), 0) for i, v in zip(ids, vectors)]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(spark.createDataFrame(data + odd, SCHEMA)).collect()}
    assert len(found) == len(data) + len(odd)
    assert all(found[i] == (0, i, True) for i, *_ in odd)
    expected = {int(i): (int(n) - 1, int(c), bool(i == c)) for i, n, c in zip(ids, linked.sum(axis=1), component)}
    pairs = sum(n for n, *_ in expected.values())
    assert sum(found[i][0] for i in expected) >= 0.99 * pairs > 0
    assert all(found[i][0] <= expected[i][0] for i in expected)
    assert np.mean([found[i] == expected[i] for i in expected]) > 0.97


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tight_groups_keep_the_links_between_them(spark):
    draw = np.random.default_rng(5)
    first, second, far = np.linalg.qr(draw.standard_normal((32, 3)))[0].T
    centres = [first] * 20 + [0.97 * first + np.sqrt(1 - 0.97**2) * second] * 20 + [far] * 300
    vectors = np.array(centres) + draw.standard_normal((340, 32)) * 0.003
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r.n_links, r.component_id) for r in found if r.vec_id < 40} == {(39, 0)}
    assert {(r.n_links, r.component_id) for r in found if r.vec_id >= 40} == {(299, 40)}


def test_audit_counts_only_links_with_others(spark):
    draw = np.random.default_rng(9)
    vectors = draw.standard_normal((1000, 32))
    vectors[10:20] = vectors[:10] + draw.standard_normal((10, 32)) * 0.01
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tobytes()) for i, v in enumerate(vectors)], "member long, vector binary")
    pairs = [(i, i % 10) for i in range(20)]
    assert module._audit(table, spark.createDataFrame([], "member long, component long"), 2, 1) == (20, 0)
    assert module._audit(table, spark.createDataFrame(pairs[:5] + pairs[10:15], "member long, component long"), 2, 1) == (20, 10)


def test_links_are_as_unlikely_to_be_missed_in_large_tables():
    together = 1 - np.arccos(module.LINK_COSINE) / np.pi
    assert all((1 - together**bits) ** module._start_tables(bits) <= 1e-4 for bits in range(1, 30))


def test_loose_topics_are_not_compared_whole(spark, monkeypatch):
    """A topic of 600 vectors at cosines near 0.88 with ten linked pairs: only the pairs are compared in the end."""
    draw = np.random.default_rng(5)
    noise = draw.standard_normal((600, 64))
    vectors = 8 * np.eye(64)[0] + noise * 3 / np.linalg.norm(noise, axis=1, keepdims=True)
    vectors[590:] = vectors[:10] + draw.standard_normal((10, 64)) * 0.01
    compared = []

    def watched(rows, group, member):
        compared.extend([rows.count()] if group == "component" else [])
        return into_cells(rows, group, member)

    into_cells = module.into_cells
    monkeypatch.setattr(module, "into_cells", watched)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in module.near_vectors(table).collect()}
    assert found == {i: (int(i < 10 or i >= 590), i - 590 if i >= 590 else i) for i in range(600)}
    assert compared == [20]
