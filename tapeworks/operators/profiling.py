"""Generic data-profiling jobs: every one returns a small DataFrame.

Each profile is a single aggregation (or one grouping per key set) over the
table, partial-then-final, so only per-task partial results are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _stack(columns: Sequence[str], rows: Sequence[Sequence[str]]) -> str:
    """A ``stack`` SQL expression turning one wide row into ``len(rows)`` rows."""
    body = ", ".join(", ".join(r) for r in rows)
    return f"stack({len(rows)}, {body}) AS ({', '.join(columns)})"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column_nulls(df: DataFrame, table_name: str, data_types: Mapping[str, str] | None = None) -> DataFrame:
    """``table_name, column_name, data_type, rows, nulls`` for every column of ``df``.

    One aggregation over the table, unpivoted with ``stack``.
    """
    types = dict(data_types or {f.name: f.dataType.simpleString() for f in df.schema.fields})
    cols = list(types)
    totals = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    rows = [(_quoted(table_name), _quoted(c), _quoted(types[c]), "__rows", f"__n{i}") for i, c in enumerate(cols)]
    return totals.selectExpr(_stack(["table_name", "column_name", "data_type", "rows", "nulls"], rows))


def value_range(df: DataFrame, table_name: str, column_name: str, value: Column) -> DataFrame:
    """Exact distinct count, minimum and maximum of ``value`` (nulls ignored)."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(column_name).alias("column_name"),
        F.count_distinct(value).alias("distinct_values"),
        F.min(value).cast("string").alias("min_value"),
        F.max(value).cast("string").alias("max_value"),
    )


def frequencies(df: DataFrame, values: Sequence[tuple[str, str]], only: Mapping[str, Column] | None = None) -> DataFrame:
    """``table_name, column_name, value, count`` for (table name, column) pairs; null is a value of its own.

    ``df`` is read and grouped once for all columns; equal values are combined
    before the shuffle. ``only`` names the rows that count under a table name.
    """
    conditions = dict(only or {})

    def pair(table_name: str, column_name: str) -> Column:
        found = F.struct(
            F.lit(table_name).alias("table_name"), F.lit(column_name).alias("column_name"), F.col(column_name).cast("string").alias("value")
        )
        return F.when(conditions[table_name], found) if table_name in conditions else found

    pairs = df.select(F.explode(F.array(*[pair(t, c) for t, c in values])).alias("pair")).where(F.col("pair").isNotNull())
    return pairs.select("pair.*").groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def duplicates(df: DataFrame, table_name: str, keys: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """Rows, surplus rows by key and surplus rows by whole row (nulls compare equal).

    Equal rows are counted first and the counts added up by key, so no row is
    copied before a shuffle. ``keys`` must not be among the ignored columns.
    """
    row_cols = [c for c in df.columns if c not in set(ignore)]
    different = df.groupBy(*row_cols).agg(F.count(F.lit(1)).alias("__rows"))
    by_key = different.groupBy(*keys).agg(F.sum("__rows").alias("__rows"), F.count(F.lit(1)).alias("__different"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return by_key.agg(
        F.lit(table_name).alias("table_name"),
        F.lit("+".join(keys)).alias("key_columns"),
        total("__rows").alias("rows"),
        (total("__rows") - F.count(F.lit(1))).alias("key_surplus"),
        (total("__rows") - total("__different")).alias("row_surplus"),
    )


def invalid_counts(df: DataFrame, table_name: str, checks: Mapping[str, Column]) -> DataFrame:
    """Rows whose value is null or outside its valid set; ``checks`` maps column to a validity test."""
    names = list(checks)
    totals = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(~F.coalesce(checks[c], F.lit(False))).alias(f"__i{i}") for i, c in enumerate(names)],
    )
    rows = [(_quoted(table_name), _quoted(c), "__rows", f"__i{i}") for i, c in enumerate(names)]
    return totals.selectExpr(_stack(["table_name", "column_name", "rows", "invalid_rows"], rows))


def placeholder_share(df: DataFrame, check_name: str, table_name: str, matches: Column) -> DataFrame:
    """Count and share of rows holding a placeholder; share is null on an empty table."""
    return df.agg(
        F.lit(check_name).alias("check_name"),
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(matches, F.lit(False))).alias("matches"),
    ).select("check_name", "table_name", "rows", "matches", F.try_divide(F.col("matches"), F.col("rows")).cast("double").alias("share"))


def exact_percentiles(values: DataFrame, column: str, percentages: Sequence[float]) -> Column:
    """Exact linear-interpolated percentiles over a value-frequency table.

    ``values`` must hold one row per distinct value with its ``count``; the
    percentile aggregate then works on that frequency table, so its memory is
    bounded by the number of distinct values, not by the number of rows.
    """
    return F.percentile(F.col(column), F.array(*[F.lit(float(p)) for p in percentages]), F.col("count"))


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    return _union(parts)


def first_rows(df: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """The first ``n`` rows by ``order``: a preview, or the top buckets of a distribution.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its best
    ``n`` rows and only those are merged, so no full sort happens.
    """
    if not order:
        raise ValueError("first_rows needs an ordering; without one the rows returned are arbitrary")
    return df.orderBy(*order).limit(n)


def frequency_table(df: DataFrame, column: str, by_value: bool = False) -> DataFrame:
    """``value, count`` for one column, most frequent first (or in value order)."""
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy("value") if by_value else counts.orderBy(F.desc("count"), F.asc_nulls_first("value"))
