"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.text import broadcast_if_small, written


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every id of ``links`` (a, b) that has a link to another.

    Alternates two steps: every id hands its larger neighbours to its smallest
    one, then its smaller neighbours. The number of links never grows, and the
    rounds grow with the logarithm of the component's width. An id takes part in
    a step only if that changes its links, so that the many links of a finished
    component are not brought together. Minima are combined before the shuffle,
    and every round is written.
    """
    links = written(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        lower = links.groupBy("a").agg(F.min("b").alias("least"))
        between = written(lower.join(links.select(F.col("b").alias("a")).distinct(), "a", "left_semi").withColumnRenamed("a", "b"), "ids-between")
        handed = not between.isEmpty()
        if handed:
            up = links.join(broadcast_if_small(between), "b", "left")
            links = written(up.select("a", F.coalesce("least", "b").alias("b")).distinct(), "links")

        several = links.groupBy("a").agg(F.min("b").alias("least"), F.count(F.lit(1)).alias("n")).filter("n > 1")
        several = written(several.select("a", "least"), "ids-with-several")
        if not several.isEmpty():
            down = links.join(broadcast_if_small(several), "a", "left").withColumn("least", F.coalesce("least", "b"))
            ends = F.explode(F.array("a", "b")).alias("a")
            links = written(down.select(ends, F.col("least").alias("b")).filter("a != b").distinct(), "links")
        elif not handed:
            break
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
