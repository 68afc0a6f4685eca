"""Lexical search, packing and hard negatives against plain Python."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tapeworks.llm.lexical_search import best_documents
from tapeworks.llm.negative_mining import hard_negatives, packed_products
from tapeworks.llm.packing import WINDOW, closing_windows, pack_documents
from tapeworks.llm.word_tokens import PROBE, WordTokens

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Texts made up for these tests: nothing, marks only, special strings, long words, other scripts.
ODD_TEXTS = [None, "", " \n", "...", "ÉCOLE École école", "<|endoftext|>", "a<|endoftext|>b c", "Don't ('s) it''s", "日本語 テキスト,です。", "x" * 5000, "a\x00b\x1cc"]


def made_up_texts(count: int, seed: int = 0) -> list[str]:
    """Texts of 1 to 400 words from a small skewed vocabulary, some of them repeated."""
    random = np.random.default_rng(seed)
    words = np.array([f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("n", "rt", "s", "")])
    texts = [" ".join(words[np.minimum(random.geometric(0.04, random.integers(1, 400)), len(words)) - 1]) + "." for _ in range(count)]
    return texts + texts[: count // 10]


def expected_ranking(docs: list[tuple], items: list[tuple], best: int) -> list[tuple]:
    terms = lambda text: TERM.findall((text or "").translate(LOWER))
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n = sum(bool(c) for _, c in counted)
    total = sum(sum(c.values()) for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    wanted = defaultdict(set)
    for i, t in items:
        wanted[i] |= set(terms(t))
    rows = []
    for item, some in wanted.items():
        scores = []
        for i, c in counted:
            m = 50 + (50 * sum(c.values()) * n) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m)) for t in some if t in c)
            scores += [(-score, i)] if score else []
        rows += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:best])]
    return sorted(rows)


@pytest.mark.parametrize("best", [3, 50])
def test_search_equals_brute_force(spark, best):
    texts = made_up_texts(300) + ODD_TEXTS
    docs = list(enumerate(texts))
    items = [(i, " ".join(t.split()[:25])) for i, t in enumerate(made_up_texts(20, 1))] + [(90, None), (91, "école x"), (92, "nowhere"), (3, "bart")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5).withColumn("score", F.lit("clash"))
    found = best_documents(frame, spark.createDataFrame(items, "item_id int, text string"), best)
    got = sorted(tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect())
    assert got == expected_ranking(docs, items, best)


def test_search_of_several_blocks_of_items(spark, monkeypatch):
    monkeypatch.setattr("tapeworks.llm.lexical_search.BLOCK_TERMS", 40)
    docs = list(enumerate(made_up_texts(60)))
    items = [(i, " ".join(t.split()[:25])) for i, t in enumerate(made_up_texts(6, 1))]
    found = best_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string"), 5)
    assert sorted(tuple(r) for r in found.collect()) == expected_ranking(docs, items, 5)


def test_search_of_empty_tables(spark):
    none = lambda key: spark.createDataFrame([], f"{key} long, text string")
    some = lambda key: spark.createDataFrame([(1, "a b")], f"{key} long, text string")
    assert best_documents(none("doc_id"), some("item_id")).count() == 0
    assert best_documents(some("doc_id"), none("item_id")).count() == 0


@pytest.mark.parametrize("size", [5, 200, 1e5, 1e12, 1e30])
def test_packed_products_are_exact(size):
    random = np.random.default_rng(3)
    a, b = np.floor(random.normal(size=(7, 9)) * size), np.floor(random.normal(size=(13, 9)) * size)
    assert packed_products(a, b).tolist() == [[sum(int(x) * int(y) for x, y in zip(i, j, strict=True)) for j in b] for i in a]


def expected_negatives(rows: list[tuple]) -> list[tuple]:
    usable = [(i, v, k) for i, v, k in rows if None not in (i, v, k) and all(x is not None and math.isfinite(x) for x in v)]
    usable = [(i, [math.floor(256 * x) for x in v], k) for i, v, k in usable]
    out = []
    for i, v, k in usable:
        if i % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w, strict=False)), j, m) for j, w, m in usable if j != i)
        for p, j, _ in [s for s in scores if s[2] == k][:5]:
            band = [s for s in scores if s[2] != k and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            out += [(i, j, r + 1, n, -p, -s) for r, (s, n, _) in enumerate(band)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tapeworks.llm.negative_mining.BLOCK_ROWS", 100)
    monkeypatch.setattr("tapeworks.llm.negative_mining.BLOCK_ANCHORS", 16)
    random = np.random.default_rng(4)
    centres = random.normal(size=(3, 6))
    # Coarse values give many equal scores; every fifth vector is a copy of another.
    vectors = [np.round(centres[i % 3] + random.normal(size=6), 1).tolist() for i in range(300)]
    rows = [(i, vectors[i // 5 * 5] if i % 5 == 4 else vectors[i], int(random.integers(0, 3))) for i in range(300)]
    odd = [(300, None, 1), (310, [float("nan")] * 6, 1), (320, [None] * 6, 1), (330, [float("inf")] * 6, 0), (340, [1.0] * 6, None), (None, [1.0] * 6, 1), (350, [0.0] * 6, 2), (360, [2.0, 1.0], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").withColumn("rank", F.lit("clash"))
    single = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], k) for i, v, k in rows + odd]
    got = hard_negatives(frame.repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == expected_negatives(single)
    assert hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


@pytest.fixture(scope="module")
def tokenizer_folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_tokens_equal_the_tokenizers(tokenizer_folder, name):
    tokens = WordTokens(open(os.path.join(tokenizer_folder, name)).read())
    texts = [*ODD_TEXTS, PROBE, *made_up_texts(50)]
    expected = tokens.encode([t or "" for t in texts])
    for first, ids, bounds in tokens.groups(pa.array(texts)):
        for i in range(len(bounds) - 1):
            assert ids[bounds[i] : bounds[i + 1]].tolist() == expected[first + i]


def test_packing_keeps_every_token_once(spark, tokenizer_folder):
    path = os.path.join(tokenizer_folder, "word_bpe_49k.json")
    texts = [*ODD_TEXTS, *made_up_texts(200), " ".join(made_up_texts(40))]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("clash"))
    rows = pack_documents(frame.repartition(3), path).collect()
    encode = WordTokens(open(path).read()).encode
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, ids in enumerate(encode([t or "" for t in texts])):
        pieces = sorted(documents.pop(i), key=lambda r: r.start)
        assert [r.start for r in pieces] == [sum(r.length for r in pieces[:k]) for k in range(len(pieces))]
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == [*ids, 1]
        assert {r.doc_tokens for r in pieces} == {len(ids) + 1}
    assert not documents
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(r.length for r in pieces[:k]) for k in range(len(pieces))]
        size = sum(r.length for r in pieces)
        assert size <= WINDOW and size & (size - 1) == 0
    assert pack_documents(frame.limit(0), path).count() == 0


def test_packing_puts_related_texts_together(spark, tokenizer_folder):
    """Texts of two made-up topics share sequences with their own kind more often than chance would have it."""
    random = np.random.default_rng(6)
    topics = [made_up_texts(40, 7)[0].replace(".", "").split()[:60], "river stone water bridge valley forest mountain cloud rain storm field meadow".split()]
    docs = [(i, " ".join(random.choice(topics[i % 2], 300))) for i in range(200)]
    rows = pack_documents(spark.createDataFrame(docs, "doc_id long, text string"), os.path.join(tokenizer_folder, "word_bpe_49k.json")).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r.doc_id % 2)
    pairs = [(a, b) for topic in sequences.values() for a, b in zip(topic, topic[1:], strict=False)]
    assert np.mean([a == b for a, b in pairs]) > 0.9


def test_closing_windows_are_powers_of_two():
    pieces = [np.zeros(n) for n in (5, 700, 1, 322)]
    sizes = [sum(part for _, _, part in window) for window in closing_windows(pieces)]
    assert sizes == [1024, 4]
