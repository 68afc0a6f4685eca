"""Benchmark decontamination by winnowed fingerprints.

A benchmark item's windows are its runs of ten words; a shorter item is one
window. A text keeps, for every run of ten words, the smallest code of the six
five-word grams in it. Equal runs keep equal codes, so that joining the codes
of both sides misses no shared window, while most texts share none and are done.
The others are compared window by window, which extends the hits to the exact
words that any item covers.

Defined results: null and empty texts have no words and no hits; a null
benchmark text has no window; items that repeat count once by their id; repeated
documents get the same result; either table may be empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.llm.text import read_table, whole_text, written

WINDOW = 10
GRAM = 5
#: After A-Z are lower-cased, words are runs of a-z, 0-9 and everything beyond ASCII; this is what lies between them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_codes(text: Column) -> Column:
    """A 64-bit code for every word of a text."""
    words = F.array_remove(F.split(F.translate(text, CAPITALS, CAPITALS.lower()), BETWEEN_WORDS), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def run_codes(codes: Column, length: int) -> Column:
    """A code for every run of ``length`` words, in order; empty where there are fewer words."""
    starts = F.sequence(F.lit(1), F.size(codes) - (length - 1))
    runs = F.transform(starts, lambda i: F.xxhash64(F.lit(length), *[F.get(codes, i + (k - 1)) for k in range(length)]))
    return F.when(F.size(codes) >= length, runs).otherwise(F.array().cast("array<bigint>"))


def winnowed(grams: Column, length: int) -> Column:
    """The distinct smallest codes among every ``length`` neighbouring grams."""
    starts = F.sequence(F.lit(0), F.size(grams) - length)
    least = F.transform(starts, lambda i: F.least(*[F.get(grams, i + k) for k in range(length)]))
    return F.when(F.size(grams) >= length, F.array_distinct(least)).otherwise(F.array().cast("array<bigint>"))


def with_marks(coded: DataFrame, lengths: list[int]) -> DataFrame:
    """Adds ``marks`` to rows with ``codes``: winnowed grams for whole windows, all runs for shorter ones."""
    found = [winnowed(F.col("grams"), WINDOW - GRAM + 1)] if WINDOW in lengths else []
    found += [F.array_distinct(run_codes(F.col("codes"), n)) for n in lengths if n < WINDOW]
    none = F.array().cast("array<bigint>")
    return coded.withColumn("grams", run_codes(F.col("codes"), GRAM)).withColumn("marks", F.concat(none, *found)).drop("grams")


def item_windows(benchmark: DataFrame) -> DataFrame:
    """Rows of item_id, ``codes``, the windows' ``length`` and every window's code."""
    items = benchmark.select("item_id", word_codes(whole_text()).alias("codes")).filter(F.size("codes") > 0)
    windows = F.when(F.size("codes") >= WINDOW, run_codes(F.col("codes"), WINDOW))
    for n in range(1, WINDOW):
        windows = windows.when(F.size("codes") == n, run_codes(F.col("codes"), n))
    return items.select("item_id", "codes", F.least(F.size("codes"), F.lit(WINDOW)).alias("length"), windows.alias("windows"))


def marked_texts(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``id``, ``code``, ``n_words`` and ``marks`` of every document, written once; no later step splits all texts again.

    ``id`` is the doc_id and ``code`` a hash of the text; together they name the
    document, also where ids are null or repeat.
    """
    lengths = sorted(r.length for r in items.select("length").distinct().collect())
    coded = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("code"), word_codes(whole_text()).alias("codes"))
    return written(with_marks(coded, lengths).select("id", "code", F.size("codes").cast("long").alias("n_words"), "marks"), "marked-texts")


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``shared_windows`` of ``docs``, with doc_id and text, and ``benchmark``, with item_id and text."""
    items = written(item_windows(benchmark), "benchmark-windows")
    return shared_windows(docs, items, marked_texts(docs, items))


def shared_windows(docs: DataFrame, items: DataFrame, marked: DataFrame) -> DataFrame:
    """One row per contaminated text: ``id``, ``code``, ``n_hit``, the array ``items`` and ``longest``.

    ``longest`` is the number of words of the longest window found. ``docs`` has doc_id
    and text, ``items`` are ``item_windows`` and ``marked`` the documents' ``marked_texts``.
    """
    lengths = sorted(r.length for r in items.select("length").distinct().collect())
    if not lengths:
        kind = items.schema["item_id"].dataType.simpleString()
        none = [F.lit(0).cast("long").alias("n_hit"), F.array().cast(f"array<{kind}>").alias("items"), F.lit(0).alias("longest")]
        return marked.limit(0).select("id", "code", *none)
    wanted = written(with_marks(items, lengths).select(F.explode("marks").alias("mark")).distinct(), "benchmark-marks")
    suspects = marked.select("id", "code", F.explode("marks").alias("mark")).join(wanted, "mark", "left_semi").select("id", "code").distinct()
    suspects = written(suspects, "suspect-texts").select(F.col("id").alias("s_id"), F.col("code").alias("s_code"))
    same = F.col("id").eqNullSafe(F.col("s_id")) & (F.col("code") == F.col("s_code"))
    raw = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("code"), whole_text().alias("text")).join(suspects, same, "left_semi")
    codes = raw.select("id", "code", word_codes(F.col("text")).alias("codes"))
    runs = F.concat(*[F.transform(run_codes(F.col("codes"), n), lambda c, i: _run(c, i, n)) for n in lengths])
    windows = items.select("item_id", F.explode("windows").alias("window")).distinct()
    hits = codes.select("id", "code", F.explode(runs).alias("run")).join(windows, F.col("run.window") == F.col("window"))
    covered = F.aggregate(
        F.sort_array("places"),
        F.struct(F.lit(0).alias("stop"), F.lit(0).cast("long").alias("n")),
        lambda s, p: F.struct(
            F.greatest(s["stop"], p["begin"] + p["length"]).alias("stop"),
            (s["n"] + F.greatest(p["begin"] + p["length"] - F.greatest(s["stop"], p["begin"]), F.lit(0))).alias("n"),
        ),
        lambda s: s["n"],
    )
    places = F.struct(F.col("run.begin").alias("begin"), F.col("run.length").alias("length"))
    by_text = hits.groupBy("id", "code").agg(F.collect_set(places).alias("places"), F.collect_set("item_id").alias("items"), F.max("run.length").alias("longest"))
    return by_text.select("id", "code", covered.alias("n_hit"), "items", "longest")


def _run(code: Column, begin: Column, length: int) -> Column:
    return F.struct(code.alias("window"), begin.alias("begin"), F.lit(length).alias("length"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, with their own columns.

    An item of fewer than ten words, such as "yes", stands in many clean documents. It
    only counts where such items make up at least half of a document.
    """
    items = written(item_windows(benchmark), "benchmark-windows")
    marked = marked_texts(docs, items)
    hits = shared_windows(docs, items, marked).join(marked.select("id", "code", "n_words").distinct(), ["id", "code"])
    passages = hits.filter((F.col("longest") >= WINDOW) | (2 * F.col("n_hit") >= F.col("n_words")))
    passages = written(passages.select("id", "code"), "contaminated")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_code"))
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("text_code") == F.col("code"))
    return rows.join(passages, same, "left_anti").select("row.*")


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the words that benchmark items cover and the items they come from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    items = written(item_windows(read_table(spark, folder, "benchmark")), "benchmark-windows")
    marked = marked_texts(docs, items)
    hits = written(shared_windows(docs, items, marked), "contaminated")
    counted = marked.select(F.col("id").alias("doc_id"), F.col("code").alias("text_code"), "n_words")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_code") == F.col("code"))
    ids = F.array_sort(F.transform(F.coalesce("items", F.array()), lambda i: i.cast("string")))
    return counted.join(hits, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )
