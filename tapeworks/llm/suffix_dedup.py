"""Removal of repeated byte strings by a column-wise suffix ordering.

Every byte covered by a string of 100 bytes that also starts earlier, in a
document with a smaller id or further ahead in the same one, is removed.

1. Equal texts are settled by their digest; one of each goes on.
2. Every 100-byte string contains the smallest hash of its 32-byte grams, its
   anchor. Equal strings have equal anchors at equal places, so only strings
   around anchors that occur twice can repeat. Anchors are counted by one
   shuffle of hashes. An occurrence whose whole surroundings are a copy of an
   earlier one needs no bytes at all.
3. For the others, the 168 bytes around each occurrence are brought together by
   anchor and ordered column by column, from the last to the first: each round
   puts one symbol in front of every string, reorders the strings by a stable
   sort of these symbols (the collection's Burrows-Wheeler column) and updates the
   common prefixes of neighbours. Strings with a common prefix of 100 bytes are
   equal. As equal strings are aligned at their anchor, a round orders one suffix
   per string, and the shuffle's sorted files feed the rounds in sequence.
4. An anchor in very many different surroundings, such as a common footer, is
   never brought together: its 100-byte strings are hashed, and the earliest
   start of every hash is found by an aggregation.

Defined results: a null text is empty; a text under 100 bytes loses nothing;
rows without doc_id lose nothing and are compared with nothing; repeated rows of
one document count once and get the same result; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeworks.llm.shingles import BASE, CODES, mixed, powers, text_groups
from tapeworks.llm.text import broadcast_if_small, read_table, whole_text, written

LENGTH = 100
GRAM = 32
#: Bytes beside an anchor that its strings can reach.
REACH = LENGTH - GRAM
WIDTH = 2 * REACH + GRAM
PAD = 256
#: Strings ordered together; those of an anchor that alone has more are compared by hash.
TOGETHER = 20_000
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values, reach = pick(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return pick(values[:-rest], values[rest:]) if rest else values


def find_anchors(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, place in the text, hash and hash of the surroundings for every anchor."""
    if len(raw) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    symbols = CODES[raw]
    grams, reach = symbols, 1
    while reach < GRAM:
        grams = grams[:-reach] * powers(BASE, reach + 1)[-1] + grams[reach:]
        reach *= 2
    grams = mixed(grams) | np.uint64(1)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    at = np.arange(len(raw))
    grams[at[: len(grams)] + GRAM > ends[: len(grams)]] = np.uint64(2**64 - 1)
    least = sliding(grams, REACH + 1, np.minimum)
    least[at[: len(least)] + LENGTH > ends[: len(least)]] = 0
    edge = np.zeros(REACH, np.uint64)
    found = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), REACH + 1, np.maximum) == grams)
    text = np.searchsorted(offsets, found, "right") - 1
    place = found - offsets[text]
    left, right = np.maximum(found - REACH, offsets[text]), np.minimum(found + LENGTH, offsets[text + 1])
    sums = np.concatenate([[np.uint64(0)], np.cumsum(symbols * powers(BASE, len(raw)), dtype=np.uint64)])
    around = (sums[right] - sums[left]) * powers(INVERSE, len(raw) + 1)[left]
    around = mixed(around + (found - left).astype(np.uint64) * CODES[1] + (right - left).astype(np.uint64) * CODES[2])
    return text, place, grams[found], around


def later_copies(ids: np.ndarray, place: np.ndarray, codes: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Whether an anchor with the same surroundings comes earlier among these rows."""
    _, order = np.unique(ids, return_inverse=True)
    by = np.lexsort((place, order, around, codes))
    again = np.zeros(len(by), bool)
    again[by[1:]] = (codes[by[1:]] == codes[by[:-1]]) & (around[by[1:]] == around[by[:-1]])
    return again


def anchors(texts: DataFrame) -> DataFrame:
    """``id``, ``place``, ``size`` (the text's bytes), ``anchor``, ``around`` and ``known`` for rows of id and text.

    ``known`` marks copies that a task has already met. They need no comparison,
    so they get an anchor of their own: a passage in a third of all texts reaches
    the shuffle's task for its anchor once per group of texts, not once per text.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            for first, raw, offsets in text_groups(batch.column("text")):
                text, place, codes, around = find_anchors(raw, offsets)
                known = later_copies(ids[first + text], place, codes, around)
                own = mixed(around + CODES[3] * (text * len(raw) + place).astype(np.uint64))
                codes = np.where(known, own, codes)
                columns = [
                    batch.column("id").take(pa.array(first + text)),
                    pa.array(place.astype(np.int32)),
                    pa.array(np.diff(offsets)[text].astype(np.int32)),
                    pa.array(codes.view(np.int64)),
                    pa.array(around.view(np.int64)),
                    pa.array(known),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "place", "size", "anchor", "around", "known"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(find, f"id {kind}, place int, size int, anchor bigint, around bigint, known boolean")


def surroundings(texts: DataFrame) -> DataFrame:
    """The bytes around every place of rows of id, text and places (place, anchor)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, raw, offsets in text_groups(batch.column("text")):
                places = batch.column("places").slice(first, len(offsets) - 1)
                values = places.flatten()
                counts = np.diff(places.offsets.to_numpy())
                text = np.repeat(np.arange(len(counts)), counts)
                place = values.field("place").to_numpy(zero_copy_only=False).astype(np.int64)
                for a in range(0, len(place), TOGETHER):
                    t, p = text[a : a + TOGETHER], place[a : a + TOGETHER]
                    at = (offsets[t] + p)[:, None] + np.arange(-REACH, LENGTH)
                    strings = raw[np.clip(at, 0, len(raw) - 1)]
                    columns = [
                        batch.column("id").take(pa.array(first + t)),
                        pa.array(p.astype(np.int32)),
                        pa.array(np.diff(offsets)[t].astype(np.int32)),
                        values.field("anchor").slice(a, len(p)),
                        pa.FixedSizeBinaryArray.from_buffers(pa.binary(WIDTH), len(p), [None, pa.py_buffer(strings.tobytes())]).cast(pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=["id", "place", "size", "anchor", "string"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text", "places").mapInArrow(cut, f"id {kind}, place int, size int, anchor bigint, string binary")


def repeated_columns(group: np.ndarray, symbols: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last column at which a string of LENGTH bytes starts that an earlier row of its group has too.

    ``group`` is ascending from 0, ``symbols`` has a row of WIDTH symbols for each
    string with PAD outside the text, ``rank`` is the rows' order of appearance.
    Both results are -1 for rows without such a column.
    """
    count = len(group)
    order, common = np.arange(count), np.zeros(count + 1, np.int64)
    first, last = np.full(count, -1), np.full(count, -1)
    outside = np.concatenate([np.zeros((count, 1), np.int64), np.cumsum(symbols == PAD, axis=1)], axis=1)
    for column in range(symbols.shape[1] - 1, -1, -1):
        front = group[order] * (PAD + 1) + symbols[order, column]
        moved = np.argsort(front, kind="stable")
        front = front[moved]
        same = front[1:] == front[:-1]
        between = np.stack([moved[:-1][same] + 1, moved[1:][same] + 1], 1).ravel()
        updated = np.zeros(count + 1, np.int64)
        if len(between):
            updated[1:count][same] = np.minimum.reduceat(common, between)[::2] + 1
        order, common = order[moved], updated
        if column <= symbols.shape[1] - LENGTH:
            new = common[:count] < LENGTH
            earliest = np.minimum.reduceat(rank[order], np.flatnonzero(new))[np.cumsum(new) - 1]
            whole = outside[order, column + LENGTH] == outside[order, column]
            again = order[whole & (rank[order] > earliest)]
            first[again] = column
            last[again] = np.where(last[again] < 0, column, last[again])
    return first, last


def compared(strings: DataFrame) -> DataFrame:
    """The repeated ranges (id, begin, stop) that comparing the strings of each anchor shows."""

    def repeated(tables: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(tables).combine_chunks()
        anchor, place, size = (table.column(c).to_numpy().astype(np.int64) for c in ("anchor", "place", "size"))
        group = np.cumsum(np.append(0, anchor[1:] != anchor[:-1]))
        symbols = np.frombuffer(b"".join(table.column("string").to_pylist()), np.uint8).reshape(len(table), WIDTH).astype(np.int16)
        at = place[:, None] + np.arange(-REACH, LENGTH)
        symbols[(at < 0) | (at >= size[:, None])] = PAD
        ids = table.column("id").combine_chunks()
        _, order = np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)
        first, last = repeated_columns(group, symbols, order * (place.max() + 1) + place)
        rows = np.flatnonzero(first >= 0)
        begin, stop = place[rows] - REACH + first[rows], place[rows] - REACH + last[rows] + LENGTH
        return pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(begin), pa.array(stop)], names=["id", "begin", "stop"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if sum(map(len, held)) + len(table) > TOGETHER:
                codes = table.column("anchor").to_numpy()
                cut = int(np.searchsorted(codes, codes[-1]))
                if cut or (held and held[-1].column("anchor")[-1].as_py() != codes[0]):
                    yield repeated([*held, table.slice(0, cut)])
                    held, table = [], table.slice(cut)
            held.append(table)
        if sum(map(len, held)):
            yield repeated(held)

    kind = strings.schema["id"].dataType.simpleString()
    return strings.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, f"id {kind}, begin bigint, stop bigint")


def compared_by_hash(strings: DataFrame) -> DataFrame:
    """The same ranges as ``compared``, without bringing the strings of an anchor together."""
    first, last = F.greatest(F.lit(0), REACH - F.col("place")), F.least(F.lit(REACH), F.col("size") - F.col("place") + (REACH - LENGTH))
    starts = strings.select("id", "place", "string", F.explode(F.sequence(first, last)).alias("column"))
    piece = F.col("string").substr(F.col("column") + 1, F.lit(LENGTH))
    starts = starts.select("id", "place", (F.col("place") - REACH + F.col("column")).cast("long").alias("begin"), F.xxhash64(piece).alias("code"), F.xxhash64(F.lit(1), piece).alias("check"))
    here = F.struct("id", "begin")
    earliest = starts.groupBy("code", "check").agg(F.min(here).alias("earliest"), F.max(here).alias("latest")).filter("earliest < latest").drop("latest")
    again = starts.join(broadcast_if_small(written(earliest, "earliest-strings")), ["code", "check"]).filter(here > F.col("earliest"))
    return again.groupBy("id", "place").agg(F.min("begin").alias("begin"), (F.max("begin") + LENGTH).alias("stop")).drop("place")


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """``id`` and the disjoint, ordered ``ranges`` (begin, stop) of repeated bytes, for different texts of unlike ids."""
    by_anchor, by_around = Window.partitionBy("anchor"), Window.partitionBy("anchor", "around")
    here = F.struct("id", "place")
    marked = (
        anchors(texts)
        .withColumn("copy", F.col("known") | (here > F.min(here).over(by_around)))
        .withColumn("varied", F.min("around").over(by_anchor) != F.max("around").over(by_anchor))
        .filter("copy OR varied")
        .select("id", "place", "size", "anchor", "copy")
    )
    marked = written(marked, "repeated-anchors")
    begin = F.greatest(F.col("place") - REACH, F.lit(0))
    stop = F.least(F.col("place") + LENGTH, F.col("size"))
    copies = marked.filter("copy").select("id", begin.cast("long").alias("begin"), stop.cast("long").alias("stop")).filter(F.col("stop") - F.col("begin") >= LENGTH)
    open_places = marked.filter("NOT copy").groupBy("id").agg(F.collect_list(F.struct("place", "anchor")).alias("places"))
    open_places = written(open_places, "open-anchors")
    crowded = marked.filter("NOT copy").groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > TOGETHER).select("anchor")
    crowded = written(crowded, "crowded-anchors")
    strings = surroundings(texts.join(open_places, "id"))
    if crowded.isEmpty():
        repeats = compared(strings)
    else:
        strings = written(strings, "strings")
        crowded = broadcast_if_small(crowded)
        repeats = compared(strings.join(crowded, "anchor", "left_anti"))
        repeats = repeats.union(compared_by_hash(strings.join(crowded, "anchor", "left_semi")))
    found = copies.union(repeats).groupBy("id").agg(F.sort_array(F.collect_set(F.struct("begin", "stop"))).alias("found"))

    def join(done, r):
        last = F.element_at(done, -1)
        longer = F.struct(last["begin"].alias("begin"), F.greatest(last["stop"], r["stop"]).alias("stop"))
        apart = (F.size(done) == 0) | (r["begin"] > F.get(done, F.size(done) - 1)["stop"])
        return F.when(apart, F.concat(done, F.array(r))).otherwise(F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer)))

    return found.select("id", F.aggregate("found", F.array().cast("array<struct<begin:bigint,stop:bigint>>"), join).alias("ranges"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``docs`` has doc_id and text; other columns are not read.
    """
    known = docs.select(F.col("doc_id").alias("id"), whole_text().alias("text"))
    coded = written(known.select("id", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest")), "text-digests")
    first = coded.groupBy("digest").agg(F.min("id").alias("first"))
    surplus = written(coded.join(first, "digest").filter("id != first").select("id").distinct(), "surplus")
    texts = known.filter(F.col("id").isNotNull() & (F.octet_length("text") >= LENGTH))
    ranges = written(repeated_ranges(texts.join(broadcast_if_small(surplus), "id", "left_anti")), "repeated-ranges")
    whole = surplus.select("id", F.array(F.struct(F.lit(0).cast("long").alias("begin"), F.lit(2**62).alias("stop"))).alias("ranges"))
    cuts = written(ranges.union(whole), "cuts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[bytes, int, int, int]] = []
            for value, spans in zip(batch.column("text"), batch.column("ranges"), strict=True):
                raw = value.as_py().encode()
                spans = [(s["begin"], min(s["stop"], len(raw))) for s in spans.as_py() or []] if len(raw) >= LENGTH else []
                edges = [0, *[x for s in spans for x in s], len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((kept, len(raw), len(raw) - len(kept), len(spans)))
            kept, *numbers = zip(*rows, strict=True) if rows else [[]] * 4
            columns = [batch.column("id"), pa.array(kept, pa.binary()), *[pa.array(x, pa.int64()) for x in numbers]]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    kind = known.schema["id"].dataType.simpleString()
    schema = f"doc_id {kind}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"
    return known.join(broadcast_if_small(cuts, "ranges"), "id", "left").select("id", "text", "ranges").mapInArrow(cut, schema)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to strings that start earlier, and the digest of what it keeps."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
