"""Quality rules with host-level verdicts.

Each document is measured by fixed rules. Clear failures go wherever they come
from. Documents in the grey zone between a rule's strict and its clear limit
are judged by their host: the hosts' failure rates are shrunk towards an
empirical beta prior, and only hosts whose shrunk rate is high lose their grey
documents. Documents inside the strict limits stay on every host.

Defined results: a null or empty text has no words and fails; a null host is a
host of its own; an empty table gives an empty result. Repeated rows are judged
alike, each counting for its host.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.llm.text import WORD, read_table, whole_text, words_of, written

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Hosts with a higher shrunk failure rate lose their grey documents.
POOR_HOST_RATE = 0.3

#: (measure, strict limit, clear limit); a measure above its limit fails.
RULES = (
    ("symbols_per_word", 0.1, 0.3),
    ("capitals_share", 0.3, 0.6),
    ("marks_per_word", 0.5, 0.8),
    ("repeated_line_share", 0.3, 0.6),
    ("mean_word_length", 15.0, 40.0),
)


def window_codes(words: Column, window: int = WINDOW) -> Column:
    """A 64-bit code for every run of ``window`` words; null where there are fewer than two runs."""
    runs = F.sequence(F.lit(1), F.size(words) - (window - 1))
    codes = F.transform(runs, lambda i: F.xxhash64(*[F.get(words, i + (k - 1)) for k in range(window)]))
    return F.when(F.size(words) > window, codes)


def with_repeated_words(measured: DataFrame, window: int = WINDOW) -> DataFrame:
    """Replaces ``codes`` by ``n_repeat_words``, the words inside runs that occur twice or more.

    Only texts with a repeated code have their runs sorted; equal neighbours in
    that order are the repeated runs, and a pass over their positions adds up
    the words they cover. The cost of a text is that of one sort.
    """
    repeats = F.size(F.array_distinct("codes")) < F.size("codes")
    ordered = F.sort_array(F.transform("codes", lambda c, i: F.struct(c.alias("code"), i.alias("at"))))
    neighbours = F.zip_with(
        F.slice("ordered", F.lit(1), F.size("ordered") - 1),
        F.slice("ordered", F.lit(2), F.size("ordered") - 1),
        lambda a, b: F.when(a["code"] == b["code"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>")),
    )
    covered = F.aggregate(
        F.sort_array(F.array_distinct(F.flatten(neighbours))),
        F.struct(F.lit(0).alias("stop"), F.lit(0).cast("long").alias("n")),
        lambda s, at: F.struct((at + window).alias("stop"), (s["n"] + window - F.greatest(s["stop"] - at, F.lit(0))).alias("n")),
        lambda s: s["n"],
    )
    return (
        measured.withColumn("ordered", F.when(repeats, ordered))
        .withColumn("n_repeat_words", F.when(F.col("ordered").isNotNull(), covered).otherwise(F.lit(0).cast("long")))
        .drop("codes", "ordered")
    )


def document_measures(docs: DataFrame, carry: Sequence[str] | None = None) -> DataFrame:
    """One row per document: ``row`` (its columns, or those of ``carry``), the counts and the rules' measures."""
    lines = F.filter(F.split("body", "\n", -1), lambda x: x.rlike(WORD))
    without = lambda marks: (F.char_length("body") - F.char_length(F.translate("body", marks, ""))).cast("long")
    per_word = lambda c: F.col(c) / F.greatest(F.col("n_words"), F.lit(1))
    counted = (
        docs.select(F.struct(*(carry or ["*"])).alias("row"), whole_text().alias("body"))
        .select("row", "body", words_of(F.col("body")).alias("words"), lines.alias("lines"))
        .select(
            "row",
            F.size("words").cast("long").alias("n_words"),
            F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
            without("#*$%&|<>").alias("n_symbols"),
            without("!?=~^_").alias("n_marks"),
            F.char_length(F.regexp_replace("body", r"\P{Lu}+", "")).alias("n_capitals"),
            F.size("lines").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            window_codes(F.col("words")).alias("codes"),
        )
    )
    return with_repeated_words(counted).withColumns(
        {
            "symbols_per_word": per_word("n_symbols"),
            "marks_per_word": per_word("n_marks"),
            "capitals_share": F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
            "repeated_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
            "mean_word_length": per_word("word_chars"),
        }
    )


def host_rates(judged: DataFrame) -> DataFrame:
    """Failure rate per host, shrunk towards a beta prior fitted to all hosts by moments.

    ``judged`` has ``host`` and boolean ``failed``. The prior's strength comes from
    how much the hosts' rates differ beyond what their sizes explain.
    """
    hosts = judged.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("bad"))
    # Two sums over all hosts give the prior: one row, combined before the shuffle.
    mean = hosts.agg((F.sum("bad") / F.sum("n")).alias("mean"))
    noise = F.col("mean") * (1 - F.col("mean")) / F.col("n")
    apart = hosts.join(F.broadcast(mean)).groupBy("mean").agg(F.avg((F.col("bad") / F.col("n") - F.col("mean")) ** 2 - noise).alias("between"))
    strength = F.col("mean") * (1 - F.col("mean")) / F.greatest(F.col("between"), F.lit(1e-4)) - 1
    prior = apart.select("mean", F.least(F.greatest(strength, F.lit(1.0)), F.lit(1000.0)).alias("strength"))
    rate = (F.col("bad") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))
    return hosts.join(F.broadcast(prior)).select("host", rate.alias("host_rate"))


def judge_quality(
    docs: DataFrame, host: str = "source", carry: Sequence[str] | None = None, poor_host_rate: float = POOR_HOST_RATE
) -> DataFrame:
    """``document_measures`` with ``base_failed``, ``host_rate`` and the verdict ``kept``.

    ``docs`` has text and the host column; further columns may have any name.
    ``carry`` names the columns that the result's ``row`` needs, the host among
    them. The measures are written once; hosts and verdicts both read them.
    """
    above = lambda k: F.greatest(*[(F.col(rule[0]) > rule[k]).cast("int") for rule in RULES]) == 1
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = document_measures(docs, carry).withColumns({"base_failed": base, "clear": above(2), "grey": above(1)})
    judged = written(judged, "document-measures").withColumn("host", F.col("row")[host])
    rates = written(host_rates(judged.select("host", (F.col("base_failed") | F.col("grey")).alias("failed"))), "host-rates")
    rates = rates.withColumnRenamed("host", "rated_host")
    kept = ~(F.col("base_failed") | F.col("clear") | (F.col("grey") & (F.col("host_rate") > poor_host_rate)))
    return judged.join(rates, F.col("host").eqNullSafe(F.col("rated_host")), "left").drop("rated_host").withColumn("kept", kept)


def drop_low_quality(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, with their own columns."""
    return judge_quality(docs, host).filter("kept").select("row.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge_quality(read_table(spark, folder, "documents"), carry=["doc_id", "source"]).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate"
    )
