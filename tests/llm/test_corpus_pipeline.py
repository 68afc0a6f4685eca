"""The corpus pipeline over a small folder made up for these tests, with odd rows."""

import random

import corpus_pipeline
import pytest

WORDS = [f"{a}{b}{c}" for a in ("ba", "do", "ki", "lu") for b in ("ren", "tas", "mol") for c in ("", "ing", "ed", "er")]


@pytest.fixture()
def folder(spark, tmp_path):
    dice = random.Random(2)
    texts = [" ".join(dice.choices(WORDS, k=60)) for _ in range(40)]
    passage = " ".join(dice.choices(WORDS, k=20))
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(texts)]
    rows += [(100, texts[0], "s0"), (1, texts[1], "s1"), (101, None, "s0"), (102, "", None), (103, f"{texts[2]} {passage} {texts[3]}", "s1"), (104, "!!! ###", "s2"), (None, texts[4], "s0")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_keep_clean_documents_once(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
    kept = [r.doc_id for r in docs.collect()]
    assert sorted(k for k in kept if k is not None) == list(range(40))
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} <= {*range(40), None}


def test_an_empty_table_gives_an_empty_mix(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
