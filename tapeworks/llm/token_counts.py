"""Token counts through a digest cache.

Every text is looked up by its digest and the tokenizer's digest in a cache of
stored counts. Only distinct texts without a count are encoded, each once, and
their counts are appended to the cache, so that growing corpora pay for new
texts alone.

Defined results: a null text is empty and has no tokens; repeated rows are
encoded once and all get the count; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.llm.text import read_table, whole_text, written
from tapeworks.session import fresh_folder

CACHE_SCHEMA = "text_digest binary, tokenizer_digest string, n_tokens long"
#: Texts are encoded in groups of about this many characters, which bounds the encodings held at once.
ENCODE_CHARACTERS = 500_000
LIMIT = 1024


@lru_cache(maxsize=2)
def _encoder(kind: str, model: bytes):
    """A function from texts to token counts; built once per Python worker."""
    if kind == ".model":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def encode_counts(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    """``text_digest`` and ``n_tokens`` for rows of text_digest and text; every text is encoded whole."""
    kind, model = Path(tokenizer_path).suffix, Path(tokenizer_path).read_bytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(kind, model)
        for batch in batches:
            digests, column = batch.column("text_digest"), batch.column("text")
            counts: list[int] = []
            group: list[str] = []
            size = 0
            for value in column:
                group.append(value.as_py())
                size += len(group[-1])
                if size >= ENCODE_CHARACTERS:
                    counts += encode(group)
                    group, size = [], 0
            counts += encode(group) if group else []
            yield pa.RecordBatch.from_arrays([digests, pa.array(counts, pa.int64())], names=["text_digest", "n_tokens"])

    return texts.select("text_digest", "text").mapInArrow(count, "text_digest binary, n_tokens long")


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str) -> DataFrame:
    """One row per document: doc_id, ``n_bytes`` and ``n_tokens``.

    ``cache`` is a Parquet folder in shared storage. An absent one is created;
    counts are appended by one atomic write, so a run that fails adds nothing.
    ``docs`` has doc_id and text; other columns are not read.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(Path(tokenizer_path).read_bytes()).hexdigest()
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    stored = lambda: spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer_digest") == version).drop("tokenizer_digest")

    text = whole_text()
    digest = F.unhex(F.sha2(text.cast("binary"), 256))
    sized = written(docs.select("doc_id", digest.alias("text_digest"), F.octet_length(text).cast("long").alias("n_bytes")), "text-digests")
    misses = sized.groupBy("text_digest").agg(F.min("doc_id").alias("first_id")).join(stored(), "text_digest", "left_anti")
    texts = docs.select("doc_id", text.alias("text"), digest.alias("digest"))
    once = texts.join(misses, (F.col("digest") == F.col("text_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
    counts = encode_counts(once, tokenizer_path).groupBy("text_digest").agg(F.first("n_tokens").alias("n_tokens"))
    counts.select("text_digest", F.lit(version).alias("tokenizer_digest"), "n_tokens").write.mode("append").parquet(cache)
    known = stored().groupBy("text_digest").agg(F.first("n_tokens").alias("n_tokens"))
    return sized.join(known, "text_digest").select("doc_id", "n_bytes", "n_tokens")


def token_counts(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(read_table(spark, folder, "documents"), path, fresh_folder(spark, "token-counts"))
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
