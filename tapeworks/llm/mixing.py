"""Mixing sources to target weights.

Words are summed per source, every source gets a target number of words from
its weight, and ``target / size`` is how often its documents should appear.
A document is emitted ``floor(rate)`` times, plus once more with a probability
equal to the fraction. The draws come from hashes, so reruns and retried tasks
agree. They are coupled: a source's documents are dealt by hash into blocks of
about a thousand, ordered by size, and the fractions added up along a block
from a hashed start; each whole number passed gives one more copy. Every
document keeps its probability, while a block's copies miss their share by no
more than about one document. Independent draws would miss small sources'
targets by half.

Defined results: a null text has no words; a null source is a source of its
own, ordered last; a source without words has target 0 and none of its
documents is taken; an empty table gives an empty mix. Repeated rows draw alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeworks.llm.text import WORD, read_table, uniform_hash, whole_text, written

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
SEED = 20_011
BLOCK_DOCUMENTS = 1000


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds ``target`` to one row per source with ``source``, ``source_size`` and any further columns.

    Sources in code-point order take the weights in turn. Targets share the
    total size by weight, but stop at ``max_repeats`` times the source's size;
    the excess is shared among the others by weight until no source is above.
    With sources ordered by limit per weight, those that stop come first, which
    makes the repeated sharing one running sum. The windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limit = max_repeats * F.col("source_size").cast("double")
    everything = Window.partitionBy()
    fuller = Window.orderBy("per_weight", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(fuller), F.lit(0.0))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("most", limit)
        .withColumn("per_weight", F.col("most") / F.col("weight"))
        .withColumn("level", (F.sum(F.col("source_size").cast("double")).over(everything) - before("most")) / (F.sum("weight").over(everything) - before("weight")))
        .withColumn("stops", F.col("per_weight") <= F.col("level"))
        .withColumn("level", F.max(F.when(~F.col("stops"), F.col("level"))).over(everything))
        .select(*sizes.columns, F.when(F.col("stops"), F.col("most")).otherwise(F.col("level") * F.col("weight")).alias("target"))
    )


def mixed_copies(
    docs: DataFrame, carry: Sequence[str] | None = None, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED
) -> DataFrame:
    """One row per document: ``row`` (its columns, or those of ``carry``), ``size``, ``source_size``, ``target`` and ``copies``.

    ``docs`` has doc_id, text and source; further columns may have any name.
    """
    sized = docs.select(
        F.struct(*(carry or ["*"])).alias("row"),
        F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"),
        F.col("source").alias("own_source"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"),
    )
    sizes = sized.groupBy(F.col("own_source").alias("source")).agg(
        F.sum("size").alias("source_size"), F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS).alias("blocks")
    )
    targets = written(source_targets(sizes, weights, max_repeats), "source-targets")
    targets = targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    dealt = (
        sized.join(targets, F.col("own_source").eqNullSafe(F.col("source")), "left")
        .withColumn("block", F.pmod("key", "blocks"))
    )
    along = F.row_number().over(Window.partitionBy("source", "block").orderBy(F.desc("size"), "key"))
    part = F.col("rate") - F.floor("rate")
    passed = lambda k: F.floor((F.col("along") - 1 + k) * part + uniform_hash(seed, F.col("source"), F.col("block")))
    copies = F.least(F.floor("rate") + passed(1) - passed(0), F.lit(max_repeats).cast("long"))
    return dealt.withColumn("along", along).select("row", "size", "source_size", "target", copies.alias("copies"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The mix itself: the documents' own columns, every document as often as it was taken."""
    taken = mixed_copies(docs, None, weights, max_repeats, seed).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    return mixed_copies(read_table(spark, folder, "documents"), carry=["doc_id", "source"]).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "row.source"
    )
