"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its hashed character n-grams; a
linear softmax turns that into language probabilities. Both layers are trained
together by stochastic gradient descent in numpy, on a bounded sample of
different labelled texts that gives every language an equal share, so that rare
languages are learnt at every size of the table. Scores are calibrated on
labelled texts that the training did not see, and texts below the calibrated
limit are marked as not reliable.

Defined results: a null text, or one without a letter, is ``und`` with score 0;
so is every text if no document is labelled; repeated rows are predicted alike;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeworks.llm.text import read_table, whole_text, written

BUCKETS = 4096
DIMENSIONS = 16
#: At most this many labelled texts are used for training and calibration.
TRAINING_DOCUMENTS = 4000
NONE = "und"
#: Share of wrong answers allowed among the predictions marked as reliable.
ERROR_RATE = 0.01
CHUNK = 1 << 20


def gram_buckets(raw: np.ndarray) -> np.ndarray:
    """Bucket of every run of two, three and four bytes."""
    codes = raw.astype(np.uint32)
    found = []
    for n in (2, 3, 4):
        if len(codes) < n:
            break
        value = np.full(len(codes) - n + 1, n, np.uint32)
        for k in range(n):
            value = (value * np.uint32(0x01000193)) ^ codes[k : len(codes) - n + 1 + k]
        value *= np.uint32(0x9E3779B1)
        found.append(value >> np.uint32(32 - 12))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def histogram(text: str) -> np.ndarray:
    """Share of every bucket among the grams of the whole text, read in chunks that overlap by a gram."""
    raw = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    counts = np.zeros(BUCKETS, np.float64)
    for at in range(0, len(raw), CHUNK):
        counts += np.bincount(gram_buckets(raw[at : at + CHUNK + 3]), minlength=BUCKETS)
    return (counts / max(counts.sum(), 1)).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Per-bucket language scores (embeddings times output weights), temperature and reliability limit."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    limit: float

    def predict(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best language's index and its calibrated probability for every row."""
        chances = softmax((shares @ self.weights + self.bias) / self.temperature)
        return chances.argmax(1), chances.max(1)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def train(shares: np.ndarray, labels: list[str], seed: int = 7, epochs: int = 30, rate: float = 0.5) -> LanguageModel:
    """Fits on four fifths of every language's rows, calibrates on the rest.

    Every language is drawn equally often, however few rows it has.
    """
    languages = tuple(sorted(set(labels)))
    wanted = np.searchsorted(languages, labels)
    random = np.random.default_rng(seed)
    order = random.permutation(len(labels))
    order = order[np.argsort(wanted[order], kind="stable")]
    sizes = np.bincount(wanted)
    place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    held, fit = order[place % 5 == 4], order[place % 5 != 4]
    chance = 1.0 / np.bincount(wanted[fit])[wanted[fit]] / len(languages)
    scale = 1.0 / np.sqrt((shares[fit] ** 2).sum(1).mean())
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = random.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(random.choice(fit, len(fit), p=chance), max(1, len(fit) // 32)):
            x = shares[batch] * scale
            hidden = x @ embeddings
            error = softmax(hidden @ output + bias)
            error[np.arange(len(batch)), wanted[batch]] -= 1
            error /= len(batch)
            back = error @ output.T
            output -= step * (hidden.T @ error)
            embeddings -= step * (x.T @ back)
            bias -= step * error.sum(0)
    weights = scale * (embeddings @ output)
    held = held if len(held) else fit
    scores, truth = shares[held] @ weights + bias, wanted[held]
    rows = np.arange(len(held))
    loss = lambda t: -np.log(np.maximum(softmax(scores / t)[rows, truth], 1e-12)).mean()
    temperature = min((0.25, 0.5, 0.7, 1.0, 1.5, 2.0, 3.0), key=loss)
    chances = softmax(scores / temperature)
    best = np.argsort(-chances.max(1), kind="stable")
    wrong = np.cumsum(chances.argmax(1)[best] != truth[best]) / (1 + rows)
    good = np.flatnonzero(wrong <= ERROR_RATE)
    limit = float(chances.max(1)[best[good[-1]]]) if len(good) else 1.0
    return LanguageModel(languages, weights, bias, temperature, limit)


def learn_languages(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel | None:
    """A model from at most ``documents`` different rows of text and lang; None without any.

    The languages take turns, each giving its texts in the order of their hashes, until
    the sample is full. Tasks turn the chosen texts into bucket shares, so that the
    driver receives a bounded number of rows of fixed size.
    """

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            codes = batch.column("code").to_pylist()
            new = [i for i, code in enumerate(codes) if code not in seen and not seen.add(code)]
            rows = [histogram(batch.column("text")[i].as_py()).astype(np.float16).tobytes() for i in new]
            yield pa.RecordBatch.from_arrays([batch.column("code").take(pa.array(new, pa.int64())), pa.array(rows, pa.binary())], names=["code", "shares"])

    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    coded = usable.select(F.col("lang").cast("string").alias("lang"), "text", F.xxhash64("text", "lang").alias("code"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("code"))
    turns = coded.select("lang", "code").distinct().withColumn("turn", turn).filter(F.col("turn") <= documents)
    chosen = written(turns.orderBy("turn", "code").limit(documents).select("lang", "code"), "training-texts")
    few = coded.select("text", "code").join(F.broadcast(chosen.select("code")), "code", "left_semi")
    found = few.mapInArrow(shares, "code bigint, shares binary").dropDuplicates(["code"])
    rows = sorted((r.lang, r.code, bytes(r.shares)) for r in found.join(F.broadcast(chosen), "code").collect())
    if not rows:
        return None
    return train(np.stack([np.frombuffer(r[2], np.float16) for r in rows]).astype(np.float32), [r[0] for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The columns doc_id, ``lang_pred``, ``score`` and ``reliable`` for every document's whole text."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            names, scores = [NONE] * len(texts), np.zeros(len(texts))
            for at in range(0, len(texts), 256):
                part = [i for i in range(at, min(at + 256, len(texts))) if texts[i] is not None]
                if model is not None and part:
                    best, chance = model.predict(np.stack([histogram(texts[i]) for i in part]))
                    for i, b, c in zip(part, best, chance, strict=True):
                        names[i], scores[i] = model.languages[b], c
            reliable = scores >= model.limit if model else np.zeros(len(texts), bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names), pa.array(np.clip(scores, 0, 1)), pa.array(reliable & (scores > 0))],
                names=["doc_id", "lang_pred", "score", "reliable"],
            )

    lettered = F.when(whole_text().rlike(r"\p{L}"), F.col("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", lettered.alias("text")).mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, reliable boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = lambda: F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn_languages(docs.filter(~held_out()).select("text", "lang"))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "reliable")
