"""Near-duplicate documents by an n-gram Jaccard join.

Texts are sets of five-word shingles; two texts are linked if their sets'
Jaccard similarity is at least 0.8.

1. Equal texts form one class, whose smallest doc_id stands for it.
2. Every class gets MinHash values, cut into bands. The number of rows per band
   is the largest that still finds a pair at the threshold with the target recall.
3. Classes are shuffled on their bands' hashes. Within a bucket, a sketch of the
   MinHash values drops pairs far below the threshold; what remains is joined to
   candidate groups. A class is compared only with classes not yet in its group.
   A bucket of very many classes is never brought together: all of them are
   joined to its smallest id, and the next step tells them apart.
4. Each group's full shingle sets are compared pair by pair, in blocks that bound
   a task's memory. Tasks return link counts and one link per text that
   joins it to its class, never all pairs. Where only classes are wanted, most
   pairs of a large group need no comparison.

Defined results: null and empty texts have no shingles and equal only each
other; texts of fewer than five words are one shingle; repeated rows count as
copies; a row without doc_id has no partner and is never dropped; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeworks.llm.components import connected_components
from tapeworks.llm.shingles import shingle_codes, text_groups
from tapeworks.llm.text import broadcast_if_small, read_table, written

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
HASHES = 120
#: Standard errors that a sketch may fall short of the threshold before a pair is dropped.
SKETCH_ERRORS = 5.5
BLOCK_TEXTS = 1024


def band_rows(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = HASHES) -> int:
    """The most rows per band with which ``hashes`` values find a pair at ``similarity`` with ``recall``."""
    fits = [r for r in range(1, hashes + 1) if 1 - (1 - similarity**r) ** (hashes // r) >= recall]
    return max(fits, default=1)


def minhash_bands(docs: DataFrame, words: int, rows: int, hashes: int = HASHES) -> DataFrame:
    """``id``, ``bands`` and ``sketch`` (one byte of every MinHash value) for rows of id and text that have words."""
    random = np.random.default_rng(97)
    factors = random.integers(0, 2**31, hashes, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.integers(0, 2**32, hashes, dtype=np.uint32)
    weights = random.integers(0, 2**63, (hashes // rows, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    salts = random.integers(0, 2**63, hashes // rows, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, raw, offsets in text_groups(batch.column("text")):
                codes, bounds = shingle_codes(raw, offsets, words)
                has = np.flatnonzero(np.diff(bounds))
                if not len(has):
                    continue
                short = (codes >> np.uint64(32)).astype(np.uint32)
                least = np.empty((len(has), hashes), np.uint32)
                for k in range(hashes):
                    least[:, k] = np.minimum.reduceat(short * factors[k] + shifts[k], bounds[has])
                parts = least[:, : len(salts) * rows].reshape(len(has), -1, rows).astype(np.uint64)
                bands = (parts * weights).sum(2, dtype=np.uint64) ^ salts
                bands = (bands ^ (bands >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
                sketch = pa.FixedSizeBinaryArray.from_buffers(pa.binary(hashes), len(has), [None, pa.py_buffer((least >> 8).astype(np.uint8).tobytes())])
                lists = pa.ListArray.from_arrays(np.arange(len(has) + 1, dtype=np.int32) * len(salts), pa.array(bands.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(first + has)), lists, sketch.cast(pa.binary())], names=["id", "bands", "sketch"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(sign, f"id {kind}, bands array<bigint>, sketch binary")


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys, across batches; only one run and one batch are held."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        codes = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys])
        cuts = [0, *(np.flatnonzero((codes[:, 1:] != codes[:, :-1]).any(0)) + 1), len(table)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a == b:
                continue
            key = tuple(codes[:, a])
            if held and key != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(a, b - a))
            last = key
    if held:
        yield pa.concat_tables(held)


def candidate_links(bands: DataFrame, similarity: float, hashes: int = HASHES) -> DataFrame:
    """Pairs (a, b) that connect all texts whose sketches agree within a bucket.

    In buckets of more than BLOCK_TEXTS texts they connect all texts.
    """
    least = similarity - SKETCH_ERRORS * (similarity * (1 - similarity) / hashes) ** 0.5
    exploded = bands.select("id", F.explode("bands").alias("band"))
    crowded = exploded.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("least")).filter(F.col("n") > BLOCK_TEXTS)
    crowded = broadcast_if_small(written(crowded.select("band", "least"), "crowded-bands"))
    to_least = exploded.join(crowded, "band").select(F.col("id").alias("a"), F.col("least").alias("b")).filter("a != b").distinct()
    shared = exploded.join(crowded, "band", "left_anti").withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("band"))).filter("n > 1").drop("n")
    members = shared.join(bands.select("id", "sketch"), "id")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["band"]):
            ids = group.column("id")
            sketches = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(len(group), -1)
            labels = np.arange(len(group))
            pairs = []
            for i in range(len(group) - 1):
                others = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
                if not len(others):
                    continue
                alike = others[(sketches[others] == sketches[i]).mean(1) >= least]
                for label in np.unique(labels[alike]):
                    pairs.append((i, int(alike[labels[alike] == label][0])))
                    labels[labels == label] = labels[i]
            if pairs:
                a, b = np.array(pairs).T
                columns = [ids.take(pa.array(x)).combine_chunks() for x in (a, b)]
                yield pa.RecordBatch.from_arrays(columns, names=["a", "b"])

    kind = bands.schema["id"].dataType.simpleString()
    return members.repartition("band").sortWithinPartitions("band").mapInArrow(link, f"a {kind}, b {kind}").union(to_least)


def shingle_sets(texts: DataFrame, words: int) -> DataFrame:
    """Replaces text by ``codes``, its distinct shingle codes in order, as bytes."""
    others = [c for c in texts.columns if c != "text"]

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, raw, offsets in text_groups(batch.column("text")):
                codes, bounds = shingle_codes(raw, offsets, words)
                sets = pa.array([np.unique(codes[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
                part = batch.slice(first, len(sets))
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in others], sets], names=[*others, "codes"])

    schema = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in others)
    return texts.select(*others, "text").mapInArrow(collect, f"{schema}, codes binary")


def verified_links(sets: DataFrame, meets: Column, similarity: float) -> DataFrame:
    """``id``, ``root`` and ``links`` per text and task, for rows of id, copies, group and codes.

    ``links`` is the number of documents linked to the text by this task and
    ``root`` a text of the same class. ``meets`` lists the tasks (x, y) of its
    group that a text goes to, and its side there: if x and y differ, only
    texts of different sides are compared.
    """
    spread = sets.select("id", "copies", "group", "codes", F.explode(meets).alias("m")).select("*", "m.x", "m.y", "m.side").drop("m")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["group", "x", "y"]):
            raw = group.column("codes").to_pylist()
            sizes = np.array([len(r) // 8 for r in raw])
            _, codes = np.unique(np.frombuffer(b"".join(raw), np.uint64), return_inverse=True)
            starts = np.concatenate([[0], np.cumsum(sizes)])
            copies, side = group.column("copies").to_numpy(), group.column("side").to_numpy()
            across = group.column("x")[0].as_py() != group.column("y")[0].as_py()
            links, roots = np.zeros(len(raw), np.int64), np.arange(len(raw))
            mark = np.zeros(codes.max() + 1, np.int64)
            for i in range(len(raw) - 1):
                mark[codes[starts[i] : starts[i + 1]]] = 1
                common = np.add.reduceat(mark[codes[starts[i + 1] :]], starts[i + 1 : -1] - starts[i + 1])
                mark[codes[starts[i] : starts[i + 1]]] = 0
                alike = common >= similarity * (sizes[i] + sizes[i + 1 :] - common) - 1e-9
                if across:
                    alike &= side[i + 1 :] != side[i]
                linked = i + 1 + np.flatnonzero(alike)
                links[linked] += copies[i]
                links[i] += copies[linked].sum()
                for root in np.unique(roots[linked]):
                    roots[roots == root] = roots[i]
            columns = [group.column("id").combine_chunks(), group.column("id").take(pa.array(roots)).combine_chunks(), pa.array(links)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "root", "links"])

    kind = sets.schema["id"].dataType.simpleString()
    keys = ["group", "x", "y"]
    return spread.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(verify, f"id {kind}, root {kind}, links bigint")


def in_blocks(members: DataFrame) -> DataFrame:
    """Adds ``block`` and ``blocks``: a group of id and group is dealt over blocks of about BLOCK_TEXTS texts."""
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > BLOCK_TEXTS)
    sizes = written(sizes.select("group", F.ceil(F.col("n") / BLOCK_TEXTS).cast("int").alias("many")), "large-groups")
    dealt = members.join(broadcast_if_small(sizes), "group", "left").withColumn("blocks", F.coalesce("many", F.lit(1))).drop("many")
    return dealt.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))


def each_of(count: str, task: Callable[[Column], tuple[Column, Column, Column]]) -> Column:
    """The tasks (x, y, side) for 0 up to the column ``count``."""
    return F.transform(F.sequence(F.lit(0), F.col(count) - 1), lambda n: meeting(*task(n)))


def meeting(x: Column, y: Column, side: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"), side.alias("side"))


class Candidates:
    """The different texts of ``docs`` and the groups within which links are possible."""

    def __init__(self, docs: DataFrame, similarity: float, words: int, recall: float) -> None:
        self.words = words
        self.known = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").alias("id"), "text")
        digest = F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))
        self.coded = written(self.known.select("id", digest.alias("digest")), "text-digests")
        self.classes = written(self.coded.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "text-classes")
        firsts = self.classes.select(F.col("first").alias("id"), "copies")
        bands = minhash_bands(self.known, words, band_rows(similarity, recall)).join(firsts, "id", "left_semi")
        bands = written(bands.dropDuplicates(["id"]), "bands")
        groups = connected_components(candidate_links(bands, similarity)).withColumnRenamed("component", "group")
        self.members = written(in_blocks(groups).join(firsts, "id"), "candidates")

    def sets(self, members: DataFrame) -> DataFrame:
        """The shingle sets of some members, with the members' columns."""
        return shingle_sets(self.known.join(broadcast_if_small(members), "id").dropDuplicates(["id"]), self.words)

    def documents(self, linked: DataFrame) -> DataFrame:
        """``doc_id``, ``class_id`` and ``copies`` of every document, with the text's ``first`` document."""
        found = self.classes.join(linked.withColumnRenamed("id", "first"), "first", "left")
        found = found.select("digest", "first", "copies", F.coalesce("component", "first").alias("class_id"))
        return self.coded.join(found, "digest").withColumnRenamed("id", "doc_id")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS, recall: float = RECALL) -> DataFrame:
    """One row per document that has an id: doc_id, ``class_id`` and ``n_links``.

    ``class_id`` is the smallest doc_id of all documents reached over links,
    ``n_links`` the number of other documents with a similar or the same text.
    ``docs`` has doc_id and text; other columns are not read. To count links, all
    texts of a group are compared; ``near_duplicate_classes`` compares fewer.
    """
    found = Candidates(docs, similarity, words, recall)
    all_blocks = each_of("blocks", lambda n: (F.least(n, "block"), F.greatest(n, "block"), F.col("block")))
    verified = written(verified_links(found.sets(found.members), all_blocks, similarity), "verified-links")
    linked = connected_components(verified.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = verified.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    rows = found.documents(linked).join(counts, "first", "left")
    return rows.select("doc_id", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS, recall: float = RECALL) -> DataFrame:
    """``doc_id`` and ``class_id`` as ``near_duplicates`` gives them, without comparing all texts of a large group.

    First every block is compared within itself and with the group's smallest id.
    Only texts that this leaves outside the smallest id's class are then compared
    with the other blocks. So a group of copies of one text costs in proportion
    to its size.
    """
    found = Candidates(docs, similarity, words, recall)
    own = F.array(meeting(F.col("block"), F.col("block"), F.col("block")))
    within = F.when(F.col("id") == F.col("group"), each_of("blocks", lambda n: (n, n, F.col("block")))).otherwise(own)
    verified = written(verified_links(found.sets(found.members), within, similarity), "links-within-blocks")
    linked = connected_components(verified.select(F.col("id").alias("a"), F.col("root").alias("b")))

    large = found.members.filter("blocks > 1")
    apart = large.join(linked, "id", "left").filter("component IS NULL OR component != group").select("id", "group")
    apart = written(apart, "texts-apart")
    if apart.isEmpty():
        return found.documents(linked).select("doc_id", "class_id")
    apart = written(in_blocks(apart).select("id", "group", F.col("block").alias("part"), F.col("blocks").alias("parts")), "texts-apart")
    parts = broadcast_if_small(written(apart.select("group", "parts").distinct(), "parts-apart"))
    members = large.join(parts, "group").join(apart.select("id", "part"), "id", "left")
    as_member = each_of("parts", lambda n: (-1 - n, F.col("block"), F.col("block")))
    as_apart = each_of("blocks", lambda n: (-1 - F.col("part"), n, F.lit(-1)))
    across = F.when(F.col("part").isNull(), as_member).otherwise(F.concat(as_member, as_apart))
    more = verified_links(found.sets(written(members, "candidates-apart")), across, similarity)
    pairs = linked.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more.select("id", "root"))
    return found.documents(connected_components(pairs)).select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS) -> DataFrame:
    """One document of every class, the one with the smallest doc_id, with its own columns.

    Of rows that repeat this doc_id the first by text stays; rows without a doc_id all stay.
    """
    classes = near_duplicate_classes(docs, similarity, words)
    surplus = written(classes.filter("doc_id != class_id").select(F.col("doc_id").alias("surplus_id")).distinct(), "surplus")
    rows = docs.select(F.struct("*").alias("row"))
    kept = rows.join(broadcast_if_small(surplus), F.col("row.doc_id") == F.col("surplus_id"), "left_anti")
    repeated = docs.groupBy(F.col("doc_id").alias("repeated_id")).agg(F.count(F.lit(1)).alias("rows")).filter("repeated_id IS NOT NULL AND rows > 1")
    repeated = broadcast_if_small(written(repeated.select("repeated_id"), "repeated-ids"))
    again = F.col("row.doc_id") == F.col("repeated_id")
    first = Window.partitionBy("row.doc_id").orderBy(F.col("row.text").asc_nulls_last())
    one = kept.join(repeated, again, "left_semi").withColumn("place", F.row_number().over(first)).filter("place = 1").drop("place")
    return kept.join(repeated, again, "left_anti").union(one).select("row.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
