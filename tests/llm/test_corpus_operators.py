"""Tokenization, token files, toxicity, secrets, mixing and sharding on small made-up rows."""

from __future__ import annotations

import base64
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from credlift.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec, EncodedText, PrefixEncoder, read_ranks
from credlift.llm.secret_scan import find_candidates, scan_secrets, train_filter
from credlift.llm.shard_cuts import HashRange, assign_shards, greedy_ends, smallest_capacity
from credlift.llm.source_mixing import mix_sources, repetition_rates
from credlift.llm.token_files import EliasFano, read_token_files, write_token_files
from credlift.llm.toxicity import fit_classifier, score_toxicity
from credlift.session import work_dir

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PARTS = ["a", "the", " ", "  ", "\n", "\t ", "é", "日本", "42", "'s", "...", "aaaa", "ing", "\x1c", "²", "🙂", "\r\n", "Zug", " Zug,", " it's.", " 42).", "!?"]
SCHEMA = "doc_id long, text string, lang string, source string, size int"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(5)
    return [None, "", " ", "x" * 5000] + ["".join(draw.choices(PARTS, k=draw.randint(1, 60))) for _ in range(300)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i * 3, t, "en", f"s{i % 3}" if i % 7 else None, 0) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def plain() -> tiktoken.Encoding:
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, file)}
    return tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_byte_pairs_match_merging_and_decode_back(spark, docs, texts, plain):
    codec = BytePairCodec(spark, RANKS)
    rows = docs.select("doc_id", codec.encode("text").alias("ids")).withColumn("back", codec.decode("ids")).collect()
    for row in rows:
        text = texts[row.doc_id // 3] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert row.back.decode() == text
    both = codec.round_trips(docs).collect()
    assert sorted((row.doc_id, row.ids, row.decoded) for row in both) == sorted((row.doc_id, row.ids, row.back) for row in rows)


def test_edited_texts_stay_exact(texts, plain):
    with open(RANKS, "rb") as file:
        encoder = PrefixEncoder(read_ranks(file.read()))
    draw = random.Random(2)
    for text in texts[4:80]:
        edited = EncodedText(encoder, text)
        low, high = sorted(draw.choices(range(len(text) + 1), k=2))
        edited.replace(low, high, "new ")
        edited.append("ing x")
        text = text[:low] + "new " + text[high:] + "ing x"
        assert (edited.text, edited.token_ids()) == (text, plain.encode_ordinary(text))


def test_boundaries_survive_their_code():
    values = np.cumsum(np.random.default_rng(1).integers(0, 900, 1000))
    for part in (values, values[:1], values[:0], np.zeros(70, np.int64)):
        code, size = EliasFano.from_bytes(memoryview(EliasFano.encode(part).to_bytes() + b"more"))
        assert size == len(EliasFano.encode(part).to_bytes())
        assert code.decode().tolist() == part.tolist() == [code.select(i) for i in range(len(part))]


def test_token_files_round_trip(spark, docs, texts):
    path, tokenizer = work_dir(spark, "test-tokens"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(docs, tokenizer, path)
    plain, before = Tokenizer.from_file(tokenizer), 0
    for row in read_token_files(spark, path).orderBy("doc_id").collect():
        expected = plain.encode(texts[row.doc_id // 3] or "", add_special_tokens=False).ids + [0]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (before, len(expected), expected)
        before += len(expected)


def test_toxicity_is_learned_from_words_and_their_beginnings(spark):
    draw = random.Random(4)
    clean = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(300)]
    rows = []
    for i in range(900):
        words, toxic = draw.choices(clean, k=30), i % 3 == 0
        if toxic:  # made-up insults with endings never seen twice
            words[draw.randrange(30)] = draw.choice(["zworm", "qsnake"]) + str(i)
        rows.append((i, " ".join(words), "en", "", 0, int(toxic)))
    labelled = spark.createDataFrame(rows, SCHEMA + ", toxic int")
    model = fit_classifier(labelled.where("doc_id < 600"))
    odd = spark.createDataFrame([(1000, None, None, None, None, 0), (1001, " ", "xx", "", 0, 0)], labelled.schema)
    scored = score_toxicity(labelled.where("doc_id >= 600").union(odd), model).collect()
    assert np.mean([(r.toxicity >= 0.5) == bool(r.toxic) for r in scored]) > 0.95
    assert len(scored) == 302


def test_secret_filter_keeps_assigned_keys(spark):
    draw = random.Random(3)
    rows = []
    for i in range(400):  # made-up credentials and harmless digests
        digits = "".join(draw.choices("0123456789abcdef", k=40))
        rows.append((i, f"é some words token = \"{digits}\" and more" if i % 2 else f"é some words commit {digits} and more", "", "src", i % 2))
    docs = spark.createDataFrame(rows, SCHEMA)
    found = find_candidates(docs, path_col="source")
    assert all(r.text[r.start:r.start + 40] == r.candidate for r in found.join(docs, "doc_id").collect())
    labelled = found.join(docs.select("doc_id", F.col("size").alias("is_secret")), "doc_id")
    model = train_filter(labelled.where("doc_id < 300"), ["some", "words"])
    judged = scan_secrets(docs.where("doc_id >= 300"), model, ["some", "words"]).collect()
    assert len(judged) == 100 and all(r.is_secret == bool(r.doc_id % 2) for r in judged)


def test_sources_reach_their_weights(spark):
    rows = [(i, "x" * 9, "", "large" if i % 10 else "small", 0) for i in range(20_000)] + [(-1, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs, {"large": 1, "small": 1})
    counts = Counter(r.source for r in mixed.collect())
    assert mixed.columns == docs.columns and set(counts) == {"large", "small"}
    assert abs(counts["small"] - 10_000) < 600 and abs(counts["large"] - 10_000) < 600
    assert {r.source_name for r in repetition_rates(docs).collect()} == {"", "large", "small"}


def test_smallest_capacity_matches_trying_all():
    draw = random.Random(9)
    for _ in range(200):
        sizes = [draw.randint(1, 30) for _ in range(draw.randint(1, 12))]
        ranges = [HashRange(i, i, size, i, 0) for i, size in enumerate(sizes)]
        best = smallest_capacity(ranges, 3, split=False)
        assert greedy_ends(ranges, best, 3, False) and greedy_ends(ranges, best - 1, 3, False) is None
        cuts = [(i, j) for i in range(len(sizes) + 1) for j in range(i, len(sizes) + 1)]
        assert best == min(max(sum(sizes[:i]), sum(sizes[i:j]), sum(sizes[j:])) for i, j in cuts)


def test_shards_keep_equal_texts_together(spark, docs, texts):
    rows = assign_shards(docs.union(docs.withColumn("doc_id", F.col("doc_id") + 1)), 4).collect()
    assert len(rows) == 2 * len(texts)
    shards: dict[str, set[int]] = {}
    for row in rows:
        shards.setdefault(texts[row.doc_id // 3] or "", set()).add(row.shard)
    assert all(len(found) == 1 for found in shards.values())
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    assert mix_sources(empty).count() == assign_shards(empty).count() == find_candidates(empty).count() == 0
    assert score_toxicity(empty, fit_classifier(empty.withColumn("toxic", F.lit(1)))).count() == 0
