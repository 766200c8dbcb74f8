"""Duplicate and repeat removal against brute force on small made-up corpora."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from credlift.llm.exact_copies import exact_copies
from credlift.llm.near_copies import near_copies
from credlift.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, member int, cell string"


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Made-up texts: copies, edited copies, shared passages, runs of one word and odd rows."""
    draw = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)] + ["Été", "a b", "x\x1cy"]

    def words(count: int) -> list[str]:
        return [draw.choice(vocabulary) for _ in range(count)]

    passages = [words(n) for n in (19, 20, 21, 35, 60)]
    texts: list[str | None] = [None, "", " \n\t", "one", "one two", "ONE two", "one  two", "b " * 70, "b " * 25 + "c d", "c " * 19]
    for _ in range(60):
        texts.append(" ".join(words(draw.randint(1, 90))))
        texts.append(" ".join(words(9) + draw.choice(passages) + words(draw.randint(0, 9)) + draw.choice(passages)))
    for text in draw.sample(texts[10:], 30):
        copy = text.split(" ")
        for _ in range(draw.randint(0, 4)):
            copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
        texts.append(draw.choice([" ", "\n", "  "]).join(copy))
    ids = draw.sample(range(1000), len(texts))
    return [(i, text, 1, "x") for i, text in zip(ids, texts)]


def split(text: str | None) -> list[str]:
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def test_exact_copies_match_normalised_texts(spark, corpus):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for i, text, *_ in corpus}
    for hash_all in (True, False):
        rows = exact_copies(spark.createDataFrame(corpus, SCHEMA), hash_all=hash_all).collect()
        assert len(rows) == len(corpus)
        for row in rows:
            group = [i for i, text in plain.items() if text == plain[row.doc_id]]
            assert (row.keep_id, row.group_size, row.kept) == (min(group), len(group), row.doc_id == min(group))
            if hash_all or len(group) > 1:
                assert row.text_sha256 == hashlib.sha256(plain[row.doc_id].encode()).hexdigest()


def test_near_copies_match_all_pairs(spark, corpus):
    def shingles(text):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in split(text)]
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(text) for i, text, *_ in corpus}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b) and component[j] < component[i]:
                    component[i], changed = component[j], True
    rows = near_copies(spark.createDataFrame(corpus, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in sets}
    assert len(set(component.values())) < len(component) - 10


def test_one_large_group_of_near_copies_is_joined_across_cells(spark):
    base = [f"v{i}" for i in range(60)]
    rows = [(n, " ".join(base[:30] + [f"only{n}"] + base[30:]), 0, "") for n in range(2500)]
    found = near_copies(spark.createDataFrame(rows, SCHEMA)).where("component_id = 0").count()
    assert found == 2500


def test_repeated_passages_match_every_window(spark, corpus):
    seen, expected = set(), {}
    for i, text, *_ in sorted(corpus):
        words = split(text)
        drop = [False] * len(words)
        for start in range(len(words) - 19):
            window = tuple(words[start:start + 20])
            if window in seen:
                drop[start:start + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(words), sum(drop), " ".join(w for w, d in zip(words, drop) if not d))
    rows = remove_repeated_passages(spark.createDataFrame(corpus, SCHEMA)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == expected
    assert sum(removed > 0 for _, removed, _ in expected.values()) > 30


def test_empty_tables_and_repeated_or_missing_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    odd = spark.createDataFrame([(1, "a b", 0, ""), (1, "a b", 0, ""), (None, "a b", 0, ""), (None, None, None, None)], SCHEMA)
    for operator in (exact_copies, near_copies, remove_repeated_passages):
        assert operator(empty).count() == 0
        assert operator(odd).count() == 4
