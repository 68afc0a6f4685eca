"""Column expressions and small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.session import fresh_folder

#: A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Cuts the lineage, so that a lost executor costs no recomputation, and gives
    the planner the table's true size, by which it decides on broadcasting.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def whole_text(name: str = "text") -> Column:
    """The text column, a null text being empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text, in order. Splitting takes a fraction of the time of extracting every match."""
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def uniform_hash(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that depends on nothing but the columns and the seed."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return bits.cast("double") / F.lit(float(2**53))


def match_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of (begin, stop, found).

    Positions count code points and ``stop`` is exclusive. The text between two
    matches is what ``split`` leaves, so running lengths give every position.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    kind = "array<struct<begin:int,stop:int,found:string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.char_length(pair["gap"])
        stop = begin + F.char_length(pair["found"])
        span = F.struct(begin.alias("begin"), stop.alias("stop"), pair["found"].alias("found"))
        return F.struct(stop.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)), lambda f, g: F.struct(f.alias("found"), g.alias("gap")))
    spans = F.aggregate(pairs, start, step, lambda state: state["spans"])
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(kind))


def ordered_spans(by_kind: Mapping[str, Column]) -> Column:
    """The spans of several kinds as one array of (kind, begin, stop), by begin, then by kind as listed."""

    def ranked(number: int, kind: str, spans: Column) -> Column:
        return F.transform(
            spans, lambda s: F.struct(s["begin"].alias("begin"), F.lit(number).alias("rank"), s["stop"].alias("stop"), F.lit(kind).alias("kind"))
        )

    together = F.sort_array(F.concat(*[ranked(i, k, s) for i, (k, s) in enumerate(by_kind.items())]))
    return F.transform(together, lambda s: F.struct(s["kind"].alias("kind"), s["begin"].alias("begin"), s["stop"].alias("stop")))


def span_list(spans: str) -> Column:
    """``kind:begin:stop`` of every span, comma-joined."""
    one = lambda s: F.concat_ws(":", s["kind"], s["begin"].cast("string"), s["stop"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def span_digest(spans: str) -> Column:
    """Lowercase hex SHA-256 of ``span_list``."""
    return F.sha2(span_list(spans).cast("binary"), 256)


#: Tables of at most this many short values may be sent to every task; larger ones are shuffled.
BROADCAST_VALUES = 1_000_000


def broadcast_if_small(df: DataFrame, array: str | None = None) -> DataFrame:
    """Marks a written table for broadcasting if its counted values are few; otherwise the planner decides.

    The values are the rows, or the items of the column ``array`` if the rows hold one.
    """
    values = df.count() if array is None else df.agg(F.sum(F.size(array) + 1)).first()[0] or 0
    return F.broadcast(df) if values <= BROADCAST_VALUES else df
