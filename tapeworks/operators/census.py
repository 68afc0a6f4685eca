"""Record-type census: how many records of each type key a tape holds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN_SEGMENT = "UNKNOWN KEY"


def segment_name(key: Column, names: Mapping[str, str], unknown: str = UNKNOWN_SEGMENT) -> Column:
    """The documented name of a type key, or ``unknown`` for undocumented keys."""
    if not names:
        return F.lit(unknown)
    lookup = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, key), F.lit(unknown))


def percent_share(part: Column, whole: Column, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half to even at ``places`` decimals."""
    scale = float(10**places)
    return F.rint(part.cast("double") * F.lit(100.0) / whole.cast("double") * F.lit(scale)) / F.lit(scale)


def census_from_counts(counts: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """One row per type key, most frequent first: ``key, count, segment, pct``, from per-(file, key) counts.

    The percent is a window over one row per distinct key.
    """
    per_key = counts.groupBy("key").agg(F.sum("count").alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return per_key.select(
        "key",
        "count",
        segment_name(F.col("key"), names).alias("segment"),
        percent_share(F.col("count"), total).alias("pct"),
    ).orderBy(F.desc("count"), "key")
