"""Token alignment against a plain version that compares all end offsets."""

from __future__ import annotations

import os
from collections import Counter
from itertools import accumulate, product

import pytest
import sentencepiece
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from credlift.llm import token_alignment
from credlift.llm.byte_pairs import SPLIT_PATTERN, read_ranks
from credlift.llm.token_alignment import align_tokenizers, common_ends

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = [None, "", " ", "plain words, and a few more words", "  two  spaces at  both ends  ", "line\n\nbreaks \n and\ttabs\n", "\n",
         "a ▁ sign of its own", "<|endoftext|> is <s> plain </s> text", "中文字 と かな 🙂🙂", "nul \x00 byte", "ab" * 3000, "q " * 2000,
         "d'accord, c'était l'été", "é é   　x", "unlikelywordsjoinedtogetherwithoutanyspaces1234567890"]


@pytest.fixture(scope="module")
def plain():
    """The groups of a text, from the same vocabulary's rank file and sentencepiece's own offsets."""
    with open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb") as file:
        first = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(file.read()), special_tokens={})
    second = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])

    def groups(text: str | None) -> list[tuple[list[int], list[int]]]:
        if not text or "▁" in text:
            return []
        a = first.encode_ordinary(" " + text)
        b = second.encode(text)
        sizes = [1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode()) for i in b]
        ends = list(accumulate(len(first.decode_single_token_bytes(i)) for i in a)), list(accumulate(sizes))
        assert ends[0][-1] == ends[1][-1] == len((" " + text).encode())
        cuts = [0, *sorted(set(ends[0]) & set(ends[1]))]
        return [tuple([i for i, end in zip(ids, at) if low < end <= high] for ids, at in zip((a, b), ends)) for low, high in zip(cuts, cuts[1:])]

    return groups


def expected(texts, groups):
    found = [groups(text) for text in texts]
    links = [Counter(pair for a, b in of for pair in product(a, b)) for of in found]
    count = Counter(pair for of in links for pair in of)
    best = {a: max(n for (x, _), n in count.items() if x == a) for a in {a for a, _ in count}}
    return [(sum(len(a) for a, _ in of), sum(len(b) for _, b in of), len(of), sum(link.values()),
             ";".join("|".join(",".join(map(str, ids)) for ids in pair) for pair in of),
             sum(n for pair, n in link.items() if count[pair] == best[pair[0]]), sum(n * count[pair] for pair, n in link.items()))
            for of, link in zip(found, links)]


def test_groups_and_counts_match_the_plain_version(spark, plain, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_DOCS", 3)
    texts = TEXTS + TEXTS[3:5]
    rows = [(i if i != 5 else None, text, 1) for i, text in enumerate(texts)]
    got = align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string, n_a long").repartition(2), *PATHS).collect()
    by_id = {r.doc_id: tuple(r)[1:] for r in got}
    assert [by_id[i] for i, *_ in rows] == expected(texts, plain)


def test_repeated_rows_count_each_and_an_empty_table_gives_none(spark):
    rows = spark.createDataFrame([(1, "same words"), (1, "same words"), (1, "same words")], "doc_id long, text string")
    got = align_tokenizers(rows, *PATHS).collect()
    assert len(got) == 3 and {(r.n_best, r.count_sum) for r in got} == {(got[0].n_links, 3 * got[0].n_links)}
    assert align_tokenizers(rows.limit(0), *PATHS).count() == 0


@given(st.sets(st.integers(0, 300)), st.sets(st.integers(0, 300)))
def test_common_ends(left, right):
    a, b = sorted(left), sorted(right)
    both = sorted(left & right)
    assert common_ends(a, b) == ([a.index(v) for v in both], [b.index(v) for v in both])
