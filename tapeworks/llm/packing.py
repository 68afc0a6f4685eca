"""Packing of documents into sequences of a fixed length, related texts together.

A training sequence that joins unrelated documents teaches little across their borders.
Here every sequence starts from a seed document, and the rest of its window is filled
with the seed's nearest unused neighbours by BM25 over token ids.

1. Documents become token ids. Their MinHash sends similar documents to the same
   partition; Spark splits the partitions that grow too large.
2. A partition is packed shard by shard, in the order of the MinHash. Every shard has an
   inverted index of its own, so that memory doesn't grow with the data.
3. Whole windows of long documents are sequences by themselves. Of what remains, the
   longest unused piece is the next seed. Its neighbours follow, best first, as long as
   they fit; the best one that doesn't fit is cut where the window ends, and its rest
   stays unused. What is too little for a window goes to the next shard.
4. The last pieces of a partition are cut into sequences whose lengths are powers of two,
   which trainers batch by length. So no sequence needs padding.

Defined results: a null or empty text has only the closing token; repeated rows are packed
one by one; rows without an id are packed like others; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.llm.text import read_table
from tapeworks.llm.word_tokens import word_tokens

WINDOW = 2048
#: The id that closes every document.
CLOSING = 1
SHARD_PIECES = 2048
SHARD_TOKENS = 1 << 22
#: A gap of fewer tokens is closed by cutting a near neighbour instead of looking for a remoter one that fits.
GAP = WINDOW // 8
#: A seed looks for neighbours by so many of its rarest terms.
QUERY_TERMS = 32
#: BM25: how soon repeats of a term stop counting, and how much a text's length matters.
REPEATS, LENGTH = 1.2, 0.75


def token_rows(docs: DataFrame, tokenizer_path: str, closing: int) -> DataFrame:
    """``id``, ``likeness`` (a MinHash of the distinct ids) and ``ids`` (32-bit, as bytes) of every document."""
    model = Path(tokenizer_path).read_text()
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(model)
        hashes = np.random.default_rng(5).permutation(1 << 20).astype(np.int32)
        for batch in batches:
            for first, ids, bounds in tokens.groups(batch.column("text")):
                texts = len(bounds) - 1
                ids = np.insert(ids, bounds[1:], closing)
                bounds = bounds + np.arange(texts + 1)
                likeness = np.minimum.reduceat(hashes[ids & (len(hashes) - 1)], bounds[:-1])
                raw = pa.Array.from_buffers(pa.large_binary(), texts, [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, texts), pa.array(likeness), raw.cast(pa.binary())], names=["id", "likeness", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"id {kind}, likeness int, ids binary")


class Index:
    """A BM25 inverted index over the token ids of a shard's pieces."""

    def __init__(self, pieces: list[np.ndarray]) -> None:
        lengths = np.array([len(p) for p in pieces])
        ids = np.concatenate(pieces).astype(np.int64)
        keys, repeats = np.unique(ids * len(pieces) + np.repeat(np.arange(len(pieces)), lengths), return_counts=True)
        self.piece = keys % len(pieces)
        terms, self.begin, holders = np.unique(keys // len(pieces), return_index=True, return_counts=True)
        self.end = self.begin + holders
        rarity = np.log1p((len(pieces) - holders + 0.5) / (holders + 0.5))
        damped = REPEATS * (1 - LENGTH + LENGTH * lengths / lengths.mean())[self.piece]
        self.weight = np.repeat(rarity, holders) * repeats * (REPEATS + 1) / (repeats + damped)
        # Terms by piece, rarest first; terms of one piece alone find nobody.
        place = np.repeat(np.arange(len(terms)), holders)
        shared = np.flatnonzero(holders[place] > 1)
        order = shared[np.lexsort([holders[place[shared]], self.piece[shared]])]
        self.terms = place[order]
        self.bounds = np.searchsorted(self.piece[order], np.arange(len(pieces) + 1))

    def scores(self, seed: int) -> np.ndarray:
        """The score of every piece for the seed's rarest terms."""
        terms = self.terms[self.bounds[seed] : self.bounds[seed + 1]][:QUERY_TERMS]
        found = np.concatenate([np.arange(self.begin[t], self.end[t]) for t in terms]) if len(terms) else terms
        return np.bincount(self.piece[found], self.weight[found], len(self.bounds) - 1)


def pack_shard(pieces: list[np.ndarray]) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int]]]:
    """Full windows as lists of (piece, start, length), and the unused (piece, start) that are too little for another one.

    Every piece is shorter than a window.
    """
    lengths = np.array([len(p) for p in pieces])
    starts = np.zeros(len(pieces), np.int64)
    left = lengths.copy()
    index = Index(pieces)
    windows = []
    total = int(left.sum())
    seeds = iter(np.argsort(-lengths, kind="stable").tolist())
    while total >= WINDOW:
        seed = next(s for s in seeds if left[s])
        window, room = [(seed, int(starts[seed]), int(left[seed]))], WINDOW - int(left[seed])
        left[seed] = 0
        unused = np.flatnonzero(left)
        neighbours = unused[np.argsort(-index.scores(seed)[unused], kind="stable")]
        fits = left[neighbours]
        cut = -1
        for n, size in zip(neighbours.tolist(), fits.tolist(), strict=True):
            if size <= room:
                window.append((n, int(starts[n]), size))
                left[n] = 0
                room -= size
            elif cut < 0:
                cut = n
            if not room or (cut >= 0 and len(window) > 1 and room < GAP):
                break
        if room:
            window.append((cut, int(starts[cut]), room))
            starts[cut] += room
            left[cut] -= room
        windows.append(window)
        total -= WINDOW
    return windows, [(p, int(starts[p])) for p in np.flatnonzero(left).tolist()]


def closing_windows(pieces: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """The last pieces in sequences whose lengths are falling powers of two."""
    total = sum(map(len, pieces))
    windows, piece, start = [], 0, 0
    for size in (1 << b for b in reversed(range(total.bit_length())) if total >> b & 1):
        window = []
        while size:
            part = min(size, len(pieces[piece]) - start)
            window.append((piece, start, part))
            size, start = size - part, start + part
            if start == len(pieces[piece]):
                piece, start = piece + 1, 0
        windows.append(window)
    return windows


class Packer:
    """Collects a partition's documents in shards and turns them into rows of pieces."""

    def __init__(self, first_sequence: int, ids: pa.DataType) -> None:
        self.sequence = first_sequence
        self.kind = ids
        self.rows: list[tuple] = []
        self.open: list[tuple] = []  # (id, start, document's tokens, ids)
        self.held = 0

    def sequences(self, pieces: list[tuple], windows: list[list[tuple[int, int, int]]]) -> None:
        for window in windows:
            offset = 0
            for piece, start, length in window:
                name, before, total, ids = pieces[piece]
                self.rows.append((name, before + start, length, total, self.sequence, offset, ids[start : start + length].tobytes()))
                offset += length
            self.sequence += 1

    def add(self, name: object, ids: np.ndarray) -> None:
        whole = len(ids) // WINDOW * WINDOW
        self.sequences([(name, 0, len(ids), ids)], [[(0, a, WINDOW)] for a in range(0, whole, WINDOW)])
        if whole < len(ids):
            self.open.append((name, whole, len(ids), ids[whole:]))
        self.held += len(ids)

    def full(self) -> bool:
        return len(self.open) >= SHARD_PIECES or self.held >= SHARD_TOKENS

    def pack(self) -> None:
        if self.open:
            windows, rest = pack_shard([p[3] for p in self.open])
            self.sequences(self.open, windows)
            self.open = [(n, before + start, total, ids[start:]) for p, start in rest for n, before, total, ids in [self.open[p]]]
        self.held = 0

    def close(self) -> None:
        self.sequences(self.open, closing_windows([p[3] for p in self.open]))

    def taken(self) -> pa.RecordBatch:
        """The rows made so far, which are then forgotten."""
        columns = list(zip(*self.rows, strict=True)) or [()] * 7
        kinds = [self.kind, *[pa.int64()] * 5, pa.binary()]
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack_documents(docs: DataFrame, tokenizer_path: str, closing: int = CLOSING) -> DataFrame:
    """One row per piece of a document: doc_id, ``start`` and ``length`` within its ``doc_tokens`` tokens, ``sequence_id``, ``offset`` and ``ids``.

    ``ids`` are the piece's token ids as little-endian 32-bit numbers. ``docs`` has doc_id
    and text; other columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = None
        for batch in batches:
            packer = packer or Packer(TaskContext.get().partitionId() << 32, batch.schema.field("id").type)
            for name, ids in zip(batch.column("id").to_pylist(), batch.column("ids"), strict=True):
                packer.add(name, np.frombuffer(ids.as_buffer(), "<u4"))
                if packer.full():
                    packer.pack()
                    yield packer.taken()
        if packer:
            packer.pack()
            packer.close()
            yield packer.taken()

    tokens = token_rows(docs, tokenizer_path, closing)
    together = tokens.hint("rebalance", "likeness").sortWithinPartitions("likeness", "id", "ids")
    schema = f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
    return together.select("id", "ids").mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every document's tokens lie in sequences of 2,048."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, folder, "documents"), path)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
