"""Table contracts with two severities: stop the run, or warn and go on.

A :class:`Contract` is a table name and a list of :class:`Rule` objects. The
report of a contract is a small DataFrame with one row per rule::

    table_name, rule, column_name, severity, failed_rows, passed

It is computed with one aggregation for all row-level rules of a table plus
one grouping per distinct key of the key-level rules (``unique``,
``repeat``); each is partial-then-final, so only small partial results are
shuffled. Validation never drops or changes rows. :func:`enforce` reads the
report (one row per rule), logs soft failures and raises once, listing every
hard failure.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeworks.functions.strings import decimal_label, is_blank, strip_whitespace

logger = logging.getLogger(__name__)

HARD = "hard"
SOFT = "soft"

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("rule", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("severity", T.StringType(), False),
        T.StructField("failed_rows", T.LongType(), False),
        T.StructField("passed", T.BooleanType(), False),
    ]
)

FAILURE_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in ("table_name", "rule", "column_name", "severity", "row_key", "failed_value")
    ]
)


class ContractViolation(Exception):
    """A hard rule failed; the table must not be written."""

    def __init__(self, failures: Sequence[Row]):
        self.failures = list(failures)
        lines = [
            f"  {r['table_name']}: {r['rule']} {r['column_name']} failed on {r['failed_rows']:,} row(s)"
            for r in self.failures
        ]
        super().__init__(f"{len(self.failures)} hard rule(s) failed\n" + "\n".join(lines))


@dataclass(frozen=True)
class Rule:
    """One check of a contract.

    ``kind`` is ``row`` (``fails`` is a per-row predicate, true when the row
    fails), ``key`` (``unique`` or ``repeat`` over ``columns``) or ``rate``
    (share of nulls strictly below ``limit``).
    """

    rule: str
    columns: tuple[str, ...]
    severity: str
    kind: str = "row"
    fails: Callable[[Column], Column] | None = None
    limit: float = 0.0

    @property
    def column_name(self) -> str:
        return "+".join(self.columns)


def _value_rule(name: str, column: str, severity: str, ok: Callable[[Column], Column]) -> Rule:
    """A value rule: nulls are skipped, other rows fail when ``ok`` is false."""
    return Rule(name, (column,), severity, fails=lambda c: c.isNotNull() & ~F.coalesce(ok(c), F.lit(False)))


def not_null(column: str, severity: str = HARD) -> Rule:
    return Rule("not_null", (column,), severity, fails=lambda c: c.isNull())


def width(column: str, n: int, severity: str = HARD) -> Rule:
    """Not null, not blank after stripping, and exactly ``n`` characters."""
    return Rule(
        "width",
        (column,),
        severity,
        fails=lambda c: c.isNull() | is_blank(c) | (F.length(c) != F.lit(n)),
    )


def not_blank(column: str, severity: str = HARD) -> Rule:
    return _value_rule("not_blank", column, severity, lambda c: ~is_blank(c))


def pattern(column: str, regex: str = r"^[0-9]{4}$", severity: str = HARD) -> Rule:
    return _value_rule("pattern", column, severity, lambda c: c.rlike(regex))


def digits(column: str, severity: str = HARD) -> Rule:
    """Only digits once surrounding white space is stripped."""
    return _value_rule("digits", column, severity, lambda c: strip_whitespace(c).rlike(r"^[0-9]+$"))


def length(column: str, n: int, severity: str = HARD) -> Rule:
    return _value_rule("length", column, severity, lambda c: F.length(c) == F.lit(n))


def allowed(column: str, values: Iterable[str], severity: str = HARD) -> Rule:
    vals = list(values)
    return _value_rule("allowed", column, severity, lambda c: c.isin(*vals))


def minimum(column: str, lower: float, severity: str = HARD) -> Rule:
    return _value_rule("minimum", column, severity, lambda c: c >= F.lit(lower))


def in_range(column: str, lower: float, upper: float, severity: str = HARD) -> Rule:
    return _value_rule("range", column, severity, lambda c: c.between(F.lit(lower), F.lit(upper)))


def unique(columns: Sequence[str], severity: str = HARD) -> Rule:
    """Rows whose key occurs more than once fail; nulls compare equal."""
    return Rule("unique", tuple(columns), severity, kind="key")


def repeat(columns: Sequence[str], severity: str = SOFT) -> Rule:
    """Rows beyond the first per key fail; nulls compare equal."""
    return Rule("repeat", tuple(columns), severity, kind="key")


def null_rate(column: str, limit: float, severity: str = SOFT) -> Rule:
    """Passes when nulls / rows is strictly below ``limit``, or the table is empty."""
    return Rule("null_rate", (column,), severity, kind="rate", limit=limit)


@dataclass(frozen=True)
class Contract:
    """The rules one table must satisfy, and the types of the columns they read."""

    table: str
    rules: tuple[Rule, ...]
    types: Mapping[str, str] = field(default_factory=dict)

    def hard(self) -> list[Rule]:
        return [r for r in self.rules if r.severity == HARD]


def type_problems(df: DataFrame, contract: Contract) -> dict[str, str | None]:
    """Columns the contract needs that are missing (None) or of another type (the type found)."""
    found = {f.name: f.dataType.simpleString() for f in df.schema}
    needed = dict.fromkeys(c for r in contract.rules for c in r.columns)
    return {c: found.get(c) for c in needed if c not in found or contract.types.get(c, found[c]) != found[c]}


def quality_report(df: DataFrame, contract: Contract) -> DataFrame:
    """The contract's report over ``df``: one row per rule, in contract order.

    When the contract's key rules share one key (the usual case), the whole
    report is one grouping by that key, partially aggregated on the map side,
    followed by a one-row total: row rules are counted per key group and
    summed, so the table is scanned once and shuffled once.
    """
    wrong = type_problems(df, contract)
    missing = sorted(c for c, found in wrong.items() if found is None)
    if missing:
        raise ValueError(f"{contract.table}: required column(s) missing: {', '.join(missing)}")
    if wrong:
        found = ", ".join(f"{c} is {kind}, not {contract.types[c]}" for c, kind in sorted(wrong.items()))
        raise ValueError(f"{contract.table}: column(s) of another type: {found}")

    row_rules = [r for r in contract.rules if r.kind in ("row", "rate")]
    key_sets = list(dict.fromkeys(r.columns for r in contract.rules if r.kind == "key"))
    if len(key_sets) > 1:
        raise ValueError(f"{contract.table}: the key rules of a contract share one key")

    failing = []
    for r in row_rules:
        c = F.col(r.columns[0])
        failing.append(r.fails(c) if r.kind == "row" else c.isNull())
    counts = [F.count_if(f).alias(f"__f{i}") for i, f in enumerate(failing)]
    if key_sets:
        grouped = df.groupBy(*key_sets[0]).agg(F.count(F.lit(1)).alias("__n"), *counts)
        totals = grouped.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).alias("__rows"),
            *[F.coalesce(F.sum(f"__f{i}"), F.lit(0)).alias(f"__f{i}") for i in range(len(row_rules))],
            F.coalesce(F.sum(F.when(F.col("__n") > 1, F.col("__n"))), F.lit(0)).alias("__dup_rows"),
            F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).alias("__surplus"),
        )
    else:
        totals = df.agg(F.count(F.lit(1)).alias("__rows"), *counts)

    row_index = {id(r): i for i, r in enumerate(row_rules)}
    entries = []
    for r in contract.rules:
        if r.kind == "key":
            failed = "__dup_rows" if r.rule == "unique" else "__surplus"
            passed = f"({failed} = 0)"
        else:
            failed = f"__f{row_index[id(r)]}"
            if r.kind == "rate":
                passed = f"(__rows = 0 OR CAST({failed} AS DOUBLE) / CAST(__rows AS DOUBLE) < {float(r.limit)!r}D)"
            else:
                passed = f"({failed} = 0)"
        entries.append(
            f"'{contract.table}', '{r.rule}', '{r.column_name}', '{r.severity}', CAST({failed} AS BIGINT), {passed}"
        )
    stack = f"stack({len(entries)}, {', '.join(entries)}) AS (table_name, rule, column_name, severity, failed_rows, passed)"
    return totals.selectExpr(stack)


def _as_text(df: DataFrame, name: str) -> Column:
    """A value as text: padding kept, coordinates without trailing zeros, null when null."""
    if isinstance(df.schema[name].dataType, T.DoubleType):
        return decimal_label(name)
    return F.col(name).cast("string")


def joined_text(df: DataFrame, columns: Sequence[str]) -> Column:
    """Several values as one text, joined by '+'; null parts are empty."""
    return F.concat_ws("+", *[F.coalesce(_as_text(df, c), F.lit("")) for c in columns])


def failing_rows(
    df: DataFrame,
    contract: Contract,
    row_key: Column,
    position: Sequence[str] = ("source_file", "record_index"),
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per table row and rule that the row breaks, with the value at fault.

    Per rule these are as many rows as the report counts in ``failed_rows``.
    ``position`` orders the rows of a repeated key, whose earliest row does
    not fail ``repeat``. A column that is missing or has another type than the
    contract states gives one hard ``type`` row and its rules are skipped.
    Columns named in ``keep`` are returned in front.

    Row rules are evaluated in one scan. Key rules group by the key first, and
    only keys that occur more than once are joined back to the rows.
    """
    spark = df.sparkSession
    wrong = type_problems(df, contract)
    rules = [r for r in contract.rules if not set(r.columns) & set(wrong)]

    def failure(rule: Rule, value: Column) -> Column:
        return F.struct(
            F.lit(contract.table).alias("table_name"),
            F.lit(rule.rule).alias("rule"),
            F.lit(rule.column_name).alias("column_name"),
            F.lit(rule.severity).alias("severity"),
            row_key.cast("string").alias("row_key"),
            value.alias("failed_value"),
        )

    parts = []
    checks = []
    for r in rules:
        if r.kind != "key":
            c = F.col(r.columns[0])
            checks.append(F.when(r.fails(c) if r.kind == "row" else c.isNull(), failure(r, _as_text(df, r.columns[0]))))
    if checks:
        broken = F.filter(F.array(*checks), lambda f: f.isNotNull())
        parts.append(df.select(*keep, F.explode(broken).alias("failure")).select(*keep, "failure.*"))
    for r in rules:
        if r.kind != "key":
            continue
        names = [f"__key{i}" for i in range(len(r.columns))]
        counted = [F.count(F.lit(1)).alias("__n")]
        if r.rule == "repeat":
            counted.append(F.min(F.struct(*position)).alias("__first"))
        groups = df.groupBy(*[F.col(c).alias(n) for c, n in zip(r.columns, names)]).agg(*counted).where("__n > 1")
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(r.columns, names)])
        # Files say little about the number of rows they hold: neither side is to be broadcast.
        repeated = df.join(groups.hint("merge"), same)
        if r.rule == "repeat":
            repeated = repeated.where(F.struct(*position) != F.col("__first"))
        parts.append(repeated.select(*keep, failure(r, joined_text(df, r.columns)).alias("failure")).select(*keep, "failure.*"))
    if wrong:
        found = [(contract.table, "type", column, HARD, None, kind) for column, kind in wrong.items()]
        types = spark.createDataFrame(found, FAILURE_SCHEMA)
        parts.append(types.select(*[F.lit(None).cast(df.schema[k].dataType).alias(k) for k in keep], "*"))
    return combined_report(parts)


def combined_report(reports: Sequence[DataFrame]) -> DataFrame:
    """Several contracts' reports as one DataFrame."""
    return reduce(lambda a, b: a.unionByName(b), reports)


def enforce(report: DataFrame | Sequence[Row], label: str = "") -> list[Row]:
    """Gate on a report: log soft failures, raise once if any hard rule failed.

    Returns the collected report rows (one per rule, so always small).
    """
    rows = report.collect() if isinstance(report, DataFrame) else list(report)
    prefix = f"{label}: " if label else ""
    for r in rows:
        if not r["passed"] and r["severity"] == SOFT:
            logger.warning(
                "%s%s %s %s failed on %s row(s)", prefix, r["table_name"], r["rule"], r["column_name"], r["failed_rows"]
            )
    hard = [r for r in rows if not r["passed"] and r["severity"] == HARD]
    if hard:
        raise ContractViolation(hard)
    return rows

