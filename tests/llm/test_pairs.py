"""Operators that compare documents, against brute force on small, made-up texts; and chat formatting."""

import collections
import random
import re

import numpy as np
import pytest

from tapeworks.llm import chat_format, decontamination, ngram_join, suffix_dedup
from tapeworks.llm.components import connected_components

VOCABULARY = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="module")
def texts():
    dice = random.Random(5)
    base = [" ".join(dice.choices(VOCABULARY, k=dice.randint(40, 160))) for _ in range(12)]
    out = [None, "", "two words", "two words", "ab" * 300, "x" * 99, "x" * 150, "é" * 80 + "q", "q" + "é" * 80]
    for text in base:
        out += [text] * dice.randint(1, 3)
        for _ in range(6):
            words = text.split()
            for _ in range(dice.randint(1, 6)):
                words[dice.randrange(len(words))] = "changed"
            out.append(" ".join(words))
    out.append(" ".join(base))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(5)


def test_links_equal_all_pairs(docs, texts):
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))})
    links, label = collections.Counter(), list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a + 1, len(texts)):
            if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    rows = ngram_join.near_duplicates(docs).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == {i: (label[i], links[i]) for i in range(len(texts))}
    kept = ngram_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label))


def test_components_equal_plain_merging(spark):
    dice = random.Random(11)
    names = dice.sample(range(1000), 400)
    chain = list(zip(names[:60], names[1:61], strict=True))
    star = [(names[100], other) for other in names[101:180]]
    loose = [(dice.choice(names[200:]), dice.choice(names[200:])) for _ in range(120)]
    pairs = [*chain, *star, *loose, *star[:5], (names[0], names[0]), (2000, 2000)]
    label = {x: x for pair in pairs for x in pair}
    for a, b in pairs:
        low, high = sorted((label[a], label[b]))
        label = {x: low if at == high else at for x, at in label.items()}
    linked = {x for a, b in pairs if a != b for x in (a, b)}
    rows = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert sorted(rows) == sorted((x, label[x]) for x in linked)
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_blocks_lose_no_link(docs, monkeypatch):
    whole = sorted(ngram_join.near_duplicates(docs).collect())
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 2)
    assert sorted(ngram_join.near_duplicates(docs).collect()) == whole
    assert sorted(ngram_join.near_duplicate_classes(docs).collect()) == [(r.doc_id, r.class_id) for r in whole]


def test_classes_of_a_large_group_cost_in_proportion(spark, monkeypatch):
    dice = random.Random(3)
    base = dice.choices(VOCABULARY, k=120)
    texts = [" ".join([*base[:-2], f"a{i}", f"b{i}"]) for i in range(240)]
    chain = [" ".join([*(f"c{k}" for k in range(step)), *base[step:]]) for step in range(0, 60, 5)]
    docs = spark.createDataFrame(list(enumerate(texts + chain)), "doc_id long, text string")
    sent, plain = [], ngram_join.written

    def counted(df, purpose):
        out = plain(df, purpose)
        if purpose == "links-within-blocks":
            sent.append(out.count())
        return out

    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 20)
    monkeypatch.setattr(ngram_join, "written", counted)
    rows = ngram_join.near_duplicate_classes(docs).collect()
    assert {r.class_id for r in rows} == {0} and len(rows) == len(texts + chain)
    assert len(sent) == 1 and sent[0] < 1.2 * len(rows)


def test_large_bucket_is_never_brought_together(docs, monkeypatch):
    whole = sorted(ngram_join.near_duplicates(docs).collect())
    most, plain = 3, ngram_join.sorted_groups

    def bounded(batches, keys):
        for group in plain(batches, keys):
            assert keys != ["band"] or len(group) <= most
            yield group

    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", most)
    monkeypatch.setattr(ngram_join, "sorted_groups", bounded)
    assert sorted(ngram_join.near_duplicates(docs).collect()) == whole


def test_band_rows_keep_the_recall():
    rows = ngram_join.band_rows(0.8, 0.9999, 120)
    assert 1 - (1 - 0.8**rows) ** (120 // rows) >= 0.9999 > 1 - (1 - 0.8 ** (rows + 1)) ** (120 // (rows + 1))


def test_repeated_strings_equal_plain_removal(docs, texts):
    seen, wanted = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = set()
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(raw[at : at + 100])
        runs = sum(at - 1 not in gone for at in gone)
        wanted[i] = (bytes(b for at, b in enumerate(raw) if at not in gone), len(gone), runs)
    rows = suffix_dedup.remove_repeats(docs).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in rows} == wanted


def test_common_line_is_never_brought_together(spark, monkeypatch):
    dice = random.Random(8)
    line = "all rights reserved by the owners of this page, see the terms of use for details"
    passages = [" ".join(dice.choices(VOCABULARY, k=8)) for _ in range(5)]
    rows = [(i, " ".join([*dice.choices(VOCABULARY, k=40), line, passages[i % 5] if i % 3 else "", *dice.choices(VOCABULARY, k=40)])) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    whole = sorted(suffix_dedup.remove_repeats(docs).collect())
    assert sum(r.n_removed > 0 for r in whole) > 50
    most, plain = 20, suffix_dedup.repeated_columns

    def bounded(group, symbols, rank):
        assert np.bincount(group).max() <= most
        return plain(group, symbols, rank)

    monkeypatch.setattr(suffix_dedup, "TOGETHER", most)
    monkeypatch.setattr(suffix_dedup, "repeated_columns", bounded)
    assert sorted(suffix_dedup.remove_repeats(docs).collect()) == whole


def test_contamination_equals_plain_search(spark, docs, texts):
    items = [(1, texts[12][50:250]), (2, "Two WORDS!"), (3, None), (4, "..."), (5, texts[-1][300:420]), (5, texts[-1][300:420])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[a-z0-9\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = collections.defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(0, len(w) - min(10, len(w)) + 1) if w else 0):
            windows[tuple(w[i : i + 10])].add(item)
    wanted = {}
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for at in range(len(w) - n + 1):
                if tuple(w[at : at + n]) in windows:
                    hit.update(range(at, at + n))
                    found |= windows[tuple(w[at : at + n])]
        if hit:
            wanted[i] = (len(hit), sorted(found))
    rows = decontamination.find_contamination(docs, benchmark).collect()
    assert {r.id: (r.n_hit, sorted(r["items"])) for r in rows} == wanted
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == len(texts) - len(wanted)
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_short_items_keep_clean_documents(spark):
    long = " ".join(VOCABULARY[:30])
    docs = spark.createDataFrame([(1, "yes " + long), (2, "Yes!"), (3, "no " + " ".join(VOCABULARY[50:80])), (4, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "yes"), (2, " ".join(VOCABULARY[60:75]))], "item_id long, text string")
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()) == [1, 4]


def test_one_of_repeated_rows_stays(spark):
    text = " ".join(VOCABULARY[:40])
    rows = [(1, text), (1, text), (2, text), (3, "a b"), (3, "a b"), (None, text), (None, text)]
    kept = ngram_join.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 1, 3]


def test_empty_tables(docs):
    none = docs.limit(0)
    assert ngram_join.near_duplicates(none).count() == 0
    assert suffix_dedup.remove_repeats(none).count() == 0


# The turns below are made up for the tests.
TREE = [
    ("c", 1, None, "user", "q", 0.0),
    ("c", 2, 1, "assistant", "a1", 1.0),
    ("c", 3, 1, "assistant", "a2 <|im_end|> <\\|", 5.0),
    ("c", 4, 3, "user", None, 0.0),
    ("c", 5, 4, "assistant", "x", 1.0),
    ("c", 6, 4, "assistant", "y", 2.0),
    ("loop", 1, 2, "user", "a", 0.0),
    ("loop", 2, 1, "user", "b", 0.0),
    ("lost parent", 5, 99, "a\nrole\\n", "t", 0.0),
]


def test_reply_trees_read_back(spark):
    rows = spark.createDataFrame(TREE, "conv_id string, message int, parent int, role string, text string, score double")
    read = {(r.conv_id, r.branch): r for r in chat_format.read_conversations(chat_format.format_conversations(rows, None)).collect()}
    assert {k: r.texts for k, r in read.items()} == {
        ("c", 1): ["q", "a2 <|im_end|> <\\|", "", "y"],
        ("c", 2): ["q", "a2 <|im_end|> <\\|", "", "x"],
        ("c", 3): ["q", "a1"],
        ("lost parent", 1): ["t"],
    }
    assert read["c", 1].loss_text == "a2 <|im_end|> <\\|y"
    assert read["lost parent", 1].roles == ["a\nrole\\n"]
    assert chat_format.format_conversations(rows).count() == 2
    assert chat_format.format_conversations(rows.limit(0)).count() == 0


def test_long_thread_keeps_its_order(spark):
    rows = spark.createDataFrame([(1, i, "assistant" if i % 2 else "user", str(i)) for i in range(300)], "conv_id int, turn int, role string, text string")
    read = chat_format.read_conversations(chat_format.format_conversations(chat_format.thread_rows(rows))).first()
    assert read.texts == [str(i) for i in range(300)]
