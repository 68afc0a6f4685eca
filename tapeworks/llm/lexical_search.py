"""Ranked lexical search: the best documents for every item, by a dual tree.

An item is a set of terms, and a document a vector that holds, for every term,
what the term adds to a score. Two hierarchies, one over items and one over the
documents at hand, hold the coordinate maxima of everything below a node. The
product of two nodes bounds every score between them. Where it falls short of the
weakest k-th score among the node's items, the whole batch is left out; no result
is lost. The lowest bounds are the scores themselves.

1. Items are taken in blocks of a bounded number of terms. Usually one block does.
2. Documents become short vectors over the block's terms, which are written once.
   They yield the corpus statistics.
3. A sample of the vectors is searched first. Its k-th scores can only be too low,
   so that every task may start from them.
4. Every task searches its documents and returns at most k of them per item.

Scores are sums of 64-bit integers: w * ((10^9 * tf) div (1000 * tf + 20 * m)) for
each of the item's terms, with w = floor(1000 * ln((2N + 2) / (2df + 1))) and
m = 50 + (50 * n * N) div L, for N documents that have terms, L terms in all and n
in the document.

Defined results: null and empty texts have no terms and are never found; rows with
the same item_id are one item; repeated documents are ranked one by one; equal
scores are ranked by id, a null id last; either table may be empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeworks.llm.shingles import text_groups
from tapeworks.llm.text import read_table, written
from tapeworks.llm.word_codes import LOWER, first_bytes, word_codes

BEST = 50
#: A block of items ends with the item that brings its terms to this number.
BLOCK_TERMS = 8192
#: Documents and items below a node, from the upper level to the lowest.
LEVELS = ((32, 8), (4, 1), (1, 1))
#: Coordinates of the vectors that are held at once.
HELD = 1 << 22
#: About this many documents are searched first, for the scores to start from.
SAMPLE = 20_000

#: Terms are runs of 0-9, A-Z, a-z and everything beyond ASCII.
TERM_BYTE = np.zeros(256, bool)
TERM_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def term_groups(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For consecutive texts: the first one's number, their terms' codes, and where each text's codes begin and end."""
    for first, raw, offsets in text_groups(column):
        inside = TERM_BYTE[raw]
        before = np.concatenate([[False], inside[:-1]])[: len(raw)] & ~first_bytes(offsets, len(raw))
        starts = np.flatnonzero(inside & ~before)
        yield first, word_codes(LOWER[raw], inside, starts), np.searchsorted(starts, offsets)


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id`` and ``terms``, the distinct codes, of every item that has terms."""
    kind = items.schema["item_id"].dataType.simpleString()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, codes, bounds in term_groups(batch.column("text")):
                terms = [np.unique(codes[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("item_id").slice(first, len(terms)), pa.array(terms, pa.list_(pa.int64()))], names=["item_id", "terms"])

    coded = items.select("item_id", "text").mapInArrow(code, f"item_id {kind}, terms array<bigint>")
    return coded.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_set("terms"))).alias("terms")).filter(F.size("terms") > 0)


def item_blocks(items: DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and terms of the items, in blocks of about BLOCK_TERMS terms."""
    ids, terms, held = [], [], 0
    for row in items.toLocalIterator():
        ids.append(row.item_id)
        terms.append(np.array(row.terms, np.int64).view(np.uint64))
        held += len(row.terms)
        if held >= BLOCK_TERMS:
            yield ids, terms
            ids, terms, held = [], [], 0
    if ids:
        yield ids, terms


def term_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``id``, the number ``n`` of terms, and ``terms`` with ``counts``: places in the sorted ``vocabulary`` and occurrences."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, codes, bounds in term_groups(batch.column("text")):
                place = np.minimum(np.searchsorted(vocabulary, codes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[place] == codes)
                text = np.searchsorted(bounds, known, "right") - 1
                keys, counts = np.unique(text * len(vocabulary) + place[known], return_counts=True)
                ends = np.searchsorted(keys, np.arange(len(bounds)) * len(vocabulary)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (keys % len(vocabulary), counts)]
                ids = batch.column("doc_id").slice(first, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(bounds)), *lists], names=["id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(count, f"id {kind}, n bigint, terms array<int>, counts array<int>")


def tree_order(vectors: np.ndarray) -> np.ndarray:
    """An order that puts vectors together that share their most telling coordinates."""
    telling = np.argsort(-vectors.var(0), kind="stable")[:12]
    return np.lexsort([vectors.sum(1), *(vectors[:, k] > 0 for k in reversed(telling))])


def maxima(vectors: np.ndarray, below: int) -> np.ndarray:
    """The coordinate maxima of every ``below`` neighbouring vectors."""
    return vectors.reshape(-1, below, vectors.shape[1]).max(1) if below > 1 else vectors


def padded(vectors: np.ndarray, below: int) -> np.ndarray:
    """The vectors, followed by empty ones up to whole nodes."""
    return np.concatenate([vectors, np.zeros((-len(vectors) % below, vectors.shape[1]), vectors.dtype)])


def tree_scores(docs: np.ndarray, items: np.ndarray, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, items and scores of all pairs that reach the item's ``floor``, by way of the bounds of their nodes.

    Both arrays hold whole nodes of the upper level, in tree order.
    """
    alive = np.ones((1, 1), bool)
    for doc_node, item_node in LEVELS:
        upper, lower = maxima(docs, doc_node), maxima(items, item_node)
        weakest = floor.reshape(-1, item_node).min(1)
        alive = np.repeat(np.repeat(alive, len(upper) // alive.shape[0], 0), len(lower) // alive.shape[1], 1)
        bounds = np.zeros(alive.shape, docs.dtype)
        step = LEVELS[0][1] // item_node
        for a in range(0, len(lower), step):
            rows = np.flatnonzero(alive[:, a : a + step].any(1))
            terms = np.flatnonzero(lower[a : a + step].any(0))
            bounds[rows, a : a + step] = upper[np.ix_(rows, terms)] @ lower[a : a + step, terms].T
        alive &= bounds >= weakest
    found = np.nonzero(alive)
    return *found, bounds[found]


def best_of(found: pa.Table, best: int) -> pa.Table:
    """The ``best`` rows of every item, highest scores first, then smallest ids."""
    found = found.sort_by([("item", "ascending"), ("score", "descending"), ("id", "ascending")])
    item = found.column("item").to_numpy()
    return found.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < best))


def search(vectors: DataFrame, terms: list[np.ndarray], weights: np.ndarray, documents: int, total: int, best: int, floor: np.ndarray) -> DataFrame:
    """At most ``best`` rows of item (its number), id and score from every task; scores below ``floor`` are left out.

    ``terms`` are places in ``weights``; ``documents`` and ``total`` count the corpus' documents and terms.
    """
    items = np.zeros((len(terms), len(weights)))
    for number, places in enumerate(terms):
        items[number, places] = 1
    order = tree_order(items * weights)
    # Doubles hold integers below 2^53 exactly and multiply fastest.
    exact = np.float64 if (items @ weights).max() * 1e6 < 2**53 else np.int64
    items = padded(items[order].astype(exact), LEVELS[0][1])
    order = np.concatenate([order, np.full(len(items) - len(order), -1)])
    rows = max(1, HELD // len(weights) // LEVELS[0][0]) * LEVELS[0][0]
    kind = vectors.schema["id"].dataType.simpleString()

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.where(order < 0, np.inf, np.maximum(floor, 1)[order])
        top = None
        for batch in batches:
            for first in range(0, len(batch), rows):
                part = batch.slice(first, rows)
                n = part.column("n").to_numpy()
                place, counts = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                doc = np.repeat(np.arange(len(part)), part.column("terms").value_lengths().to_numpy())
                size = 50 + (50 * n * documents) // total
                docs = np.zeros((len(part), len(weights)), exact)
                docs[doc, place] = weights[place] * ((10**9 * counts) // (1000 * counts + 20 * size[doc]))
                sorted_docs = tree_order(docs)
                at, item, score = tree_scores(padded(docs[sorted_docs], LEVELS[0][0]), items, least)
                if not len(at):
                    continue
                found = pa.table({"item": order[item].astype(np.int32), "score": score.astype(np.int64), "id": part.column("id").take(pa.array(sorted_docs[at]))})
                top = best_of(found if top is None else pa.concat_tables([top, found]), best)
                number, counted = np.unique(top.column("item").to_numpy(), return_counts=True)
                last = top.column("score").to_numpy()[np.cumsum(counted) - 1]
                reached = np.zeros(len(terms))
                reached[number[counted == best]] = last[counted == best]
                least = np.where(order < 0, np.inf, np.maximum(least, reached[order]))
        if top is not None:
            yield from top.select(["item", "id", "score"]).combine_chunks().to_batches()

    return vectors.select("id", "n", "terms", "counts").mapInArrow(look, f"item int, id {kind}, score bigint")


def ranked(found: DataFrame, best: int) -> DataFrame:
    """The ``best`` rows of every item with their ``rank``."""
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """Rows of item_id, ``rank``, doc_id and ``score``: the ``best`` documents of every item with a score above 0.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are not read.
    """
    spark = docs.sparkSession
    keys = {"item_id": items.schema["item_id"].dataType, "doc_id": docs.schema["doc_id"].dataType}
    results = [spark.createDataFrame([], f"item_id {keys['item_id'].simpleString()}, rank int, doc_id {keys['doc_id'].simpleString()}, score bigint")]
    for ids, terms in item_blocks(written(item_terms(items), "item-terms")):
        vocabulary = np.unique(np.concatenate(terms))
        vectors = written(term_vectors(docs, vocabulary), "term-vectors")
        rows, documents, total = vectors.agg(F.count(F.lit(1)), F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not documents:
            continue
        holders = np.zeros(len(vocabulary), np.int64)
        for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            holders[row.term] = row["count"]
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        places = [np.searchsorted(vocabulary, t) for t in terms]
        floor = np.zeros(len(ids))
        some = vectors.filter(F.pmod(F.xxhash64("id"), F.lit(max(1, rows // SAMPLE))) == 0)
        for row in ranked(search(some, places, weights, documents, total, best, floor), best).filter(F.col("rank") == best).collect():
            floor[row.item] = row.score
        found = ranked(search(vectors, places, weights, documents, total, best, floor), best)
        names = spark.createDataFrame(list(enumerate(ids)), f"item int, item_id {keys['item_id'].simpleString()}")
        results.append(found.join(F.broadcast(names), "item").select("item_id", "rank", F.col("id").alias("doc_id"), "score"))
    found = results[0]
    for result in results[1:]:
        found = found.union(result)
    return found


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
