"""Secret scans with ownership frequency over the whole corpus.

Base rules find assigned credentials, access keys and long hexadecimal strings;
what they find always counts. A looser generator proposes mixed strings of
letters and digits. Every candidate's hash is counted by the distinct owners and
repositories that hold it: a value that many owners share is a copied example,
one that a single owner holds looks live. Loose candidates count as secrets only
if they belong to one owner and look random.

Defined results: a null text is empty and has no spans; null owners and
repositories count as one each; repeated rows add nothing to a value's owners;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.llm.text import match_spans, read_table, span_digest, span_list, whole_text, written

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
RANDOM = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
KINDS = ("assign", "access", "hex")
#: A value held by at least this many owners is a copied example.
EXAMPLE_OWNERS = 3


def value_of(kind: str, found: Column) -> Column:
    """The credential itself, without what it is assigned to."""
    return F.regexp_extract(found, ASSIGN, 1) if kind == "assign" else found


def secret_candidates(text: Column) -> Column:
    """All spans that pass their kind's check, as an array of (kind, begin, stop, value), base kinds first.

    ``value`` is a hash of the credential, by which its copies are counted.
    """

    def of(kind: str, pattern: str, passes: Callable[[Column], Column]) -> Column:
        spans = F.filter(match_spans(text, pattern), lambda s: passes(s["found"]))
        return F.transform(
            spans,
            lambda s: F.struct(
                F.lit(kind).alias("kind"), s["begin"].alias("begin"), s["stop"].alias("stop"), F.xxhash64(value_of(kind, s["found"])).alias("value")
            ),
        )

    return F.concat(
        of("assign", ASSIGN, lambda x: F.length(value_of("assign", x)) >= 6),
        of("access", ACCESS, lambda x: F.length(x) >= 20),
        of("hex", HEX, lambda x: F.lit(True)),
        of("random", RANDOM, lambda x: x.rlike("[0-9].*[0-9]") & x.rlike("[A-Z]") & x.rlike("[a-z]")),
    )


def value_owners(candidates: DataFrame) -> DataFrame:
    """Distinct owners and repositories per value; copies within one owner are merged before the count."""
    held = candidates.select("value", "owner", "repository").distinct()
    count = lambda column, name: held.select("value", column).distinct().groupBy("value").agg(F.count(F.lit(1)).alias(name))
    return count("owner", "owners").join(count("repository", "repositories"), "value")


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "source", carry: Sequence[str] | None = None) -> DataFrame:
    """One row per document: ``row`` (its columns, or those of ``carry``), ``base`` and ``spans``.

    Both are arrays ordered by begin, then kind. ``base`` holds the base spans'
    (kind, begin, stop). ``spans`` holds all spans with the ``owners`` and
    ``repositories`` of their value and ``live``, false for copied examples.
    ``docs`` has text and the two columns named; further columns may have any name.
    """
    found = docs.select(
        F.struct(*(carry or ["*"])).alias("row"),
        F.monotonically_increasing_id().alias("id"),
        F.col(owner).alias("owner"),
        F.col(repository).alias("repository"),
        secret_candidates(whole_text()).alias("found"),
    )
    found = written(found, "secrets")
    candidates = found.select("id", "owner", "repository", F.explode("found").alias("s")).select("*", F.col("s.value").alias("value"))
    rank = F.array_position(F.array(*map(F.lit, (*KINDS, "random"))), F.col("s.kind"))
    counted = F.struct(
        F.col("s.begin").alias("begin"), rank.alias("rank"), F.col("s.stop").alias("stop"), F.col("s.kind").alias("kind"), "owners", "repositories"
    )
    judged = candidates.join(value_owners(candidates), "value").filter((rank <= len(KINDS)) | (F.col("owners") < EXAMPLE_OWNERS))
    judged = judged.groupBy("id").agg(F.sort_array(F.collect_list(counted)).alias("judged"))
    base = F.filter("judged", lambda s: s["rank"] <= len(KINDS))
    within = lambda s: F.exists("base", lambda b: (b["begin"] <= s["begin"]) & (b["stop"] >= s["stop"]))
    shown = lambda s: F.struct(s["kind"].alias("kind"), s["begin"].alias("begin"), s["stop"].alias("stop"))
    full = lambda s: F.struct(
        *[s[c].alias(c) for c in ("kind", "begin", "stop", "owners", "repositories")], (s["owners"] < EXAMPLE_OWNERS).alias("live")
    )
    return (
        found.select("id", "row")
        .join(judged, "id", "left")
        .withColumn("judged", F.coalesce("judged", F.array().cast(judged.schema["judged"].dataType)))
        .withColumn("base", base)
        .withColumn("spans", F.filter("judged", lambda s: (s["rank"] <= len(KINDS)) | ~within(s)))
        .select("row", F.transform("base", shown).alias("base"), F.transform("spans", full).alias("spans"))
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the secrets of every document."""
    found = scan_secrets(read_table(spark, folder, "documents"), carry=["doc_id"])
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    live = F.size(F.filter("spans", lambda s: s["live"])).cast("long")
    return found.select(
        "row.doc_id", *map(count, KINDS), span_digest("base").alias("base_sha256"), span_list("spans").alias("spans"), live.alias("n_live")
    )
