"""Personal data: generators, boosted trees and calibrated redaction.

Base rules find e-mail addresses, IPv4 addresses, payment cards and phone
numbers by format and checksum; what they accept is always redacted. Looser
generators propose further, overlapping candidates (addresses written with
"at" and "dot", numbers grouped like phones, cards or identity numbers).
Boosted trees score every candidate from its format and the characters around
it. They learn from the corpus: the positive examples are candidates that a base
rule accepts, and the same spans rewritten in place into looser forms (a phone
without "+" or country code, "name (at) host (dot) com", digits in the groups of
an identity number). A candidate that no rule accepts is a negative example if it
has another form than these or is part of a word; otherwise nobody knows what it
is, and it teaches nothing. Features have few levels, so the training table holds
one row per feature combination, whatever the size of the corpus. The threshold
is the lowest score at which held-out candidates reach the wanted precision.
Only forms that a positive example has are ever added.

Defined results: a null text is empty and has no spans; without any accepted
base span there is nothing to learn from and only base rules act; repeated
rows get the same spans; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.llm.boosting import Combination, calibrated_threshold, fit_trees, score_column
from tapeworks.llm.text import match_spans, ordered_spans, read_table, span_digest, span_list, whole_text, written

#: Patterns are written so that a failing match never rescans a run of characters:
#: a match starts at the beginning of a run, or where the last match ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]{1,63}+(?:(?:\.|\x20\.\x20|\x20?(?:\(dot\)|\[dot\])\x20?)[A-Za-z0-9-]{1,63}+)++",
    "number": r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,24}+(?![0-9A-Za-z])",
    "digits": r"(?<![0-9])[0-9]{9,19}+(?![0-9])",
}
#: Share of redacted held-out candidates that must be positive.
PRECISION = 0.98
#: How a candidate is written, whatever stands around it.
FORM = ("loose", "digits", "groups", "date", "plus", "bracket", "space", "dash", "dot", "at", "checksum")
FEATURES = (*FORM, "before", "after")
#: Everything in an address but its joints: the name, and the parts of the host.
ADDRESS_PARTS = r"^[A-Za-z0-9._%+-]+|[A-Za-z0-9-]+"
DATE = r"(?<![0-9])(?:(?:19|20)[0-9]{2}[\x20.-][01]?[0-9][\x20.-][0-3]?[0-9]|[0-3]?[0-9][\x20.-][0-3]?[0-9][\x20.-](?:19|20)[0-9]{2})(?![0-9])"
#: Characters on either side of an accepted span that are kept for its looser forms.
CONTEXT = 8
#: What stands for "@" and for the dots of the host in looser addresses.
JOINTS = [("(at)", "(dot)"), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" [at] ", " [dot] "), ("(at)", "."), (" (at) ", "."), ("[at]", "."), (" [at] ", ".")]


def accepted(kind: str, found: Column) -> Column:
    """Whether a base match passes its kind's check."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return found.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """The accepted base spans of every kind, in order."""

    def checked(kind: str, pattern: str) -> Column:
        return F.filter(match_spans(text, pattern), lambda s: accepted(kind, s["found"]))

    return ordered_spans({k: checked(k, p) for k, p in zip(KINDS, (EMAIL, IP, CARD, PHONE), strict=True)})


def loose_candidates(text: Column) -> Column:
    """What the generators propose, with the features the trees look at."""

    def side(character: Column) -> Column:
        return F.when(character.rlike(r"\p{L}"), 1).when(character.rlike("[0-9]"), 2).when(character.rlike(r"[/_=&$%+@\\-]"), 3).otherwise(0)

    def described(spans: Column, number: int, kind: str) -> Column:
        def of(s: Column) -> Column:
            form = F.regexp_replace(s["found"], ADDRESS_PARTS, "") if kind == "email" else s["found"]
            digits = F.regexp_replace(form, "[^0-9]", "")
            has = lambda c: F.contains(form, F.lit(c)).cast("int")
            values = {
                "loose": F.lit(number),
                "digits": F.least(F.floor(F.length(digits) / 3), F.lit(8)).cast("int"),
                "groups": F.least(F.regexp_count(form, F.lit("[0-9]+")), F.lit(5)),
                "date": form.rlike(DATE).cast("int"),
                "plus": has("+"),
                "bracket": has("("),
                "space": has(" "),
                "dash": has("-"),
                "dot": has("."),
                "at": has("@"),
                "checksum": F.coalesce(F.call_function("luhn_check", digits), F.lit(False)).cast("int"),
                "before": side(F.when(s["begin"] > 0, F.substring(text, s["begin"], F.lit(1))).otherwise("")),
                "after": side(F.substring(text, s["stop"] + 1, F.lit(1))),
            }
            return F.struct(
                F.lit(kind).alias("kind"), s["begin"].alias("begin"), s["stop"].alias("stop"), *[v.alias(k) for k, v in values.items()]
            )

        return F.transform(spans, of)

    return F.concat(*[described(match_spans(text, p), i, k) for i, (k, p) in enumerate(LOOSE.items())])


def accepted_in_place(text: Column, base: Column) -> Column:
    """The base spans as (kind, left, found, right), with the characters around them."""

    def cut(s: Column) -> Column:
        left = F.greatest(s["begin"] - CONTEXT, F.lit(0))
        part = lambda begin, stop: F.substring(text, begin + 1, stop - begin)
        return F.struct(s["kind"].alias("kind"), part(left, s["begin"]).alias("left"), part(s["begin"], s["stop"]).alias("found"), part(s["stop"], s["stop"] + CONTEXT).alias("right"))

    return F.transform(base, cut)


def looser_forms(kind: Column, found: Column) -> Column:
    """Ways to write an accepted span that no base rule knows."""
    name, host = F.substring_index(found, "@", 1), F.substring_index(found, "@", -1)
    addresses = [F.concat(name, F.lit(at), F.replace(host, F.lit("."), F.lit(dot))) for at, dot in JOINTS]
    national = F.regexp_replace(found, r"^\+[0-9]{1,3}[\x20.-]+(?=.*[0-9](?:[^0-9]*[0-9]){8})|^\+", "")
    grouped = [F.regexp_replace(F.regexp_replace(national, r"^\(|\)$", ""), r"[^0-9]+", c) for c in "- ."]
    digits = F.regexp_replace(found, "[^0-9]", "")
    identities = [F.regexp_replace(digits, pattern, c.join(("$1", "$2", "$3"))) for pattern in (r"^(.{4})(.{4})(.{4}).*$", r"^(.{3})(.{2})(.{4}).*$") for c in "- "]
    return (
        F.when(kind == "email", F.array(*addresses))
        .when(kind == "phone", F.array(F.regexp_replace(found, r"^\+", ""), national, *grouped))
        .when(kind == "card", F.array(*identities))
    )


def _learn(found: DataFrame, precision: float) -> tuple[list, float, list[int]]:
    """Trees, threshold and the codes of the forms that positive examples have, a fifth of the documents held out."""
    documents = found.select((F.pmod("text_code", F.lit(5)) == 0).alias("held_out"), "base", "loose", "in_place")
    overlaps = F.exists("base", lambda b: (b["begin"] < F.col("c.stop")) & (b["stop"] > F.col("c.begin")))
    written_so = documents.select("held_out", "base", F.explode("loose").alias("c")).select("held_out", "c", overlaps.alias("hit"))
    spans = documents.select("held_out", F.explode("in_place").alias("s"))
    forms = spans.select("held_out", "s", F.explode(looser_forms(F.col("s.kind"), F.col("s.found"))).alias("form"))
    begin = F.char_length("s.left")
    rewritten = forms.select("held_out", begin.alias("begin"), (begin + F.char_length("form")).alias("stop"), F.concat("s.left", "form", "s.right").alias("text"))
    rewritten = rewritten.select("held_out", "begin", "stop", F.explode(loose_candidates(F.col("text"))).alias("c"))
    rewritten = rewritten.filter("c.begin = begin AND c.stop = stop").select("held_out", "c", F.lit(True).alias("hit"))
    counts = (
        written_so.union(rewritten)
        .select("held_out", *[f"c.{x}" for x in FEATURES], form_code(F.col("c")).alias("form"), F.col("hit").cast("long").alias("hit"))
        .groupBy("held_out", *FEATURES, "form")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("hit").alias("positive"))
        .collect()
    )
    known = {r.form for r in counts if r.positive}
    tables = {True: [], False: []}
    for r in sorted(counts):
        unclear = r.form in known and r.before == r.after == 0
        tables[r.held_out].append(Combination({x: r[x] for x in FEATURES}, float(r.positive if unclear else r.rows), float(r.positive)))
    if not any(c.positive for c in tables[False]):
        return [], math.inf, []
    trees = fit_trees(tables[False])
    return trees, calibrated_threshold(trees, tables[True], precision), sorted(known)


def form_code(candidate: Column) -> Column:
    """One number for how a candidate is written."""
    return F.xxhash64(*[candidate[x] for x in FORM])


def find_personal_data(docs: DataFrame, carry: Sequence[str] | None = None, precision: float = PRECISION) -> DataFrame:
    """One row per document: ``row`` (its columns, or those of ``carry``), ``base`` and ``spans``.

    Both are arrays of (kind, begin, stop), ordered by begin and kind; ``spans``
    holds the base spans and what the trees add. ``docs`` has text; further
    columns may have any name. Texts are searched once, and the findings written.
    """
    text = whole_text()
    found = docs.select(F.struct(*(carry or ["*"])).alias("row"), text.alias("body"), base_spans(text).alias("base"), loose_candidates(text).alias("loose"))
    in_place = accepted_in_place(F.col("body"), F.col("base")).alias("in_place")
    found = written(found.select("row", "base", "loose", in_place, F.xxhash64("body").alias("text_code")), "personal-data")
    trees, threshold, forms = _learn(found, precision)
    if math.isinf(threshold):
        return found.select("row", "base", F.col("base").alias("spans"))
    free = lambda c: ~F.exists("base", lambda b: (b["begin"] <= c["begin"]) & (b["stop"] >= c["stop"]))
    chosen = F.filter("loose", lambda c: form_code(c).isin(forms) & (score_column(trees, lambda x: c[x]) >= threshold) & free(c))
    more = F.transform(chosen, lambda c: F.struct(c["kind"].alias("kind"), c["begin"].alias("begin"), c["stop"].alias("stop")))
    order = lambda a, b: F.when(a["begin"] < b["begin"], -1).when(a["begin"] > b["begin"], 1).otherwise(0)
    return found.select("row", "base", F.when(F.size(more) > 0, F.array_sort(F.concat("base", more), order)).otherwise(F.col("base")).alias("spans"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in brackets; overlapping spans become one.

    A ``n_chars`` column, if there is one, follows the new text.
    """
    found = find_personal_data(docs)
    text = F.col("row.text")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(s: Column, x: Column) -> Column:
        gap = F.substring(text, s["at"] + 1, F.greatest(x["begin"] - s["at"], F.lit(0)))
        more = F.when(x["begin"] >= s["at"], F.array(gap, F.concat(F.lit("["), F.upper(x["kind"]), F.lit("]"))))
        parts = F.concat(s["parts"], F.coalesce(more, F.array().cast("array<string>")))
        return F.struct(F.greatest(s["at"], x["stop"]).alias("at"), parts.alias("parts"))

    rest = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.char_length(text)))
    clean = F.when(F.size("spans") > 0, F.aggregate("spans", start, step, rest)).otherwise(text)
    done = found.select("row", "spans", clean.alias("clean"))
    changed = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.size("spans") > 0, F.char_length("clean").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars"))
    return done.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the spans of every document."""
    found = find_personal_data(read_table(spark, folder, "documents"), carry=["doc_id"])
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    return found.select("row.doc_id", *map(count, KINDS), span_digest("base").alias("base_sha256"), span_list("spans").alias("spans"))
