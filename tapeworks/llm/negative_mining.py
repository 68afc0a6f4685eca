"""Hard negatives for contrastive training, by Kronecker-packed inner products.

An anchor's positives are its best rows of the same label. Its hard negatives for a
positive are the best rows of other labels whose score lies in a band below the
positive's score: near enough to teach something, not so near that the label is
doubtful.

Vectors are rounded down to integers, so that scores are exact. A shift makes every
component of a block non-negative. Then several rows' components fit into separate
fields of one wide integer. One multiplication per component of the anchor serves
all of them, and the sums are read out of their fields. Doubles hold integers up to
2^53 exactly and multiply fastest, so they carry the packed numbers; larger components
are packed into Python's unbounded integers.

Anchors and rows are cut into blocks of bounded size, and every pair of blocks is a
group of its own. A group returns only the best rows per anchor. The first pass finds
the positives, the second one the negatives.

Defined results: rows without an id or a label, without a vector, or with a component
that is null or not finite take no part; missing last components count as 0; equal
scores are ranked by id; repeated rows are ranked one by one, but no row with the
anchor's own id is its partner, and anchors that share an id are one; scores beyond
64 bits are returned as the largest or smallest number; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.llm.text import written

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: Per cent of the positive's score that a negative's score must reach and may not exceed.
LEAST, MOST = 30, 90
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 1024
#: Bits of a packed number. With a row's place in its block beside it, a score still fits into 64 bits.
PACKED_BITS = 48
#: Stands for pairs that don't count; below every score.
NOTHING = -(2**62)


def integers(vectors: list, scale: int, width: int) -> np.ndarray:
    """The components times ``scale``, rounded down, as a matrix of doubles with ``width`` columns."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return np.floor(out * scale)


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The exact inner products of all anchors with all rows, both matrices of whole numbers."""
    low, least = anchors.min(initial=0), rows.min(initial=0)
    bits = (anchors.shape[1] * int(anchors.max(initial=0) - low) * int(rows.max(initial=0) - least)).bit_length() + 1
    fields = max(PACKED_BITS // bits, 1)
    if bits > PACKED_BITS:
        whole = np.frompyfunc(int, 1, 1)
        anchors, rows, low, least = whole(anchors), whole(rows), int(low), int(least)
        bits = (anchors.shape[1] * (anchors.max() - low) * (rows.max() - least)).bit_length() + 1
        fields = 8
    shifted = np.zeros((-(-len(rows) // fields) * fields, rows.shape[1]), rows.dtype)
    shifted[: len(rows)] = rows - least
    packed = sum(shifted[f::fields] * 2 ** (bits * f) for f in range(fields))
    products = (anchors - low) @ packed.T
    if products.dtype != object:
        products = products.astype(np.int64)
    apart = np.stack([(products >> (bits * f)) & (2**bits - 1) for f in range(fields)], 2).reshape(len(anchors), -1)[:, : len(rows)]
    # (a - low)(r - least) = ar - low r - least a + low least
    constant = (anchors * least).sum(1)[:, None] + (rows * low).sum(1)[None] - low * least * anchors.shape[1]
    return apart + (constant if products.dtype == object else constant.astype(np.int64))


def as_long(scores: list) -> pa.Array:
    return pa.array([min(max(int(s), -(2**63)), 2**63 - 1) for s in scores], pa.int64())


def block_scores(anchors: pa.Table, rows: pa.Table, scale: int) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The rows by falling id, their scores with every anchor, each with the row's place as its last digit, and which labels agree.

    Pairs of a row with itself are NOTHING.
    """
    rows = rows.sort_by([("id", "descending")])
    vectors = [t.column("embedding").to_pylist() for t in (anchors, rows)]
    width = max(map(len, vectors[0] + vectors[1]))
    scores = packed_products(*(integers(v, scale, width) for v in vectors)) * len(rows) + np.arange(len(rows))
    _, ids = np.unique(np.array(anchors.column("id").to_pylist() + rows.column("id").to_pylist()), return_inverse=True)
    _, labels = np.unique(np.array(anchors.column("label").to_pylist() + rows.column("label").to_pylist()), return_inverse=True)
    scores[ids[: len(anchors), None] == ids[None, len(anchors) :]] = NOTHING * len(rows) if scores.dtype == object else NOTHING
    return rows, scores, labels[: len(anchors), None] == labels[None, len(anchors) :]


def in_blocks(anchors: DataFrame, rows: DataFrame, pair: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Applies ``pair`` to every block of anchors with every block of rows."""
    a_blocks, r_blocks = (max(1, -(-df.count() // size)) for df, size in ((anchors, BLOCK_ANCHORS), (rows, BLOCK_ROWS)))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = lambda blocks: F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).cast("int")
    left = anchors.withColumn("a_block", own(a_blocks)).withColumn("r_block", every(r_blocks)).groupBy("a_block", "r_block")
    right = rows.withColumn("r_block", own(r_blocks)).withColumn("a_block", every(a_blocks)).groupBy("a_block", "r_block")
    return left.cogroup(right).applyInArrow(pair, schema)


def first_positives(anchors: DataFrame, rows: DataFrame, positives: int, scale: int) -> DataFrame:
    """``anchor_id``, ``place`` (from 1), ``positive_id`` and ``positive_score`` of every anchor's positives."""
    kind = rows.schema["id"].dataType.simpleString()
    names = ["anchor_id", "positive_id", "positive_score"]

    def pair(some: pa.Table, others: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if len(some) and len(others):
            others, scores, alike = block_scores(some, others, scale)
            scores = np.where(alike & (scores > NOTHING), scores, NOTHING)
            first = max(0, len(others) - positives)
            for i, best in enumerate(np.partition(scores, first, axis=1)[:, first:].tolist()):
                found += [(i, s % len(others), s // len(others)) for s in best if s > NOTHING]
        a, b, s = zip(*found, strict=True) if found else ((), (), ())
        return pa.Table.from_arrays([some.column("id").take(pa.array(a, pa.int64())), others.column("id").take(pa.array(b, pa.int64())), as_long(s)], names=names)

    found = in_blocks(anchors, rows, pair, f"anchor_id {kind}, positive_id {kind}, positive_score bigint")
    order = Window.partitionBy("anchor_id").orderBy(F.col("positive_score").desc(), "positive_id")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives)


def first_negatives(anchors: DataFrame, rows: DataFrame, negatives: int, least: int, most: int, scale: int) -> DataFrame:
    """The best negatives for every item of the anchors' array ``positives`` of (place, score)."""
    kind = rows.schema["id"].dataType.simpleString()

    def pair(some: pa.Table, others: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int, int]] = []
        if len(some) and len(others):
            others, scores, alike = block_scores(some, others, scale)
            scores = np.sort(np.where(alike, NOTHING, scores), axis=1)
            for i, positives in enumerate(some.column("positives").to_pylist()):
                for positive in positives:
                    low, high = -(-least * positive["score"] // 100), most * positive["score"] // 100
                    if low > high:
                        continue
                    stop = int(np.searchsorted(scores[i], (high + 1) * len(others)))
                    band = scores[i, max(0, stop - negatives) : stop].tolist()
                    found += [(i, positive["place"], s % len(others), s // len(others)) for s in band if s >= low * len(others) and s > NOTHING]
        a, p, b, s = zip(*found, strict=True) if found else ((), (), (), ())
        ids = [t.column("id").take(pa.array(x, pa.int64())) for t, x in ((some, a), (others, b))]
        return pa.Table.from_arrays([ids[0], pa.array(p, pa.int32()), ids[1], as_long(s)], names=["anchor_id", "place", "negative_id", "negative_score"])

    found = in_blocks(anchors, rows, pair, f"anchor_id {kind}, place int, negative_id {kind}, negative_score bigint")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.col("negative_score").desc(), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least: int = LEAST,
    most: int = MOST,
    scale: int = SCALE,
) -> DataFrame:
    """Rows of anchor_id, positive_id, ``rank``, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, embedding and label; other columns are not read, but by the
    condition ``anchors``, which names the rows that negatives are mined for.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = written(usable.select(F.col("vec_id").alias("id"), "embedding", "label", anchors.alias("is_anchor")), "vectors")
    chosen = rows.filter("is_anchor").groupBy("id").agg(F.min(F.struct("label", "embedding")).alias("v")).select("id", "v.label", "v.embedding")
    chosen, rows = written(chosen, "anchors"), rows.drop("is_anchor")
    found = written(first_positives(chosen, rows, positives, scale), "positives")
    bands = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("place", F.col("positive_score").alias("score"))).alias("positives"))
    mined = first_negatives(chosen.join(bands, "id"), rows, negatives, least, most, scale)
    return mined.join(found, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
