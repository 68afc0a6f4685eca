"""Parent keys rebuilt from file position, at any depth, without one big task.

Hierarchical tapes store no foreign keys: a child record belongs to the
nearest preceding parent record in the same file. Rebuilding the keys is an
"as of" match on file position. An ordered window over a whole file would put
the file in one task, and one file may hold a large share of all records, so
the work is cut into blocks of ``block_size`` consecutive records:

1. Every row gets one *marker* per level: ``struct(position, keys...)`` on rows
   that open a parent at that level, ``struct(position, null keys)`` on rows
   that open a parent at a higher level (a new lease ends the current month),
   and null elsewhere.
2. A small aggregate keeps, per (file, block), the last marker of each level
   (over opener rows only); joined to the list of all blocks, a window over
   that summary (one row per block) yields, for each block, the last marker
   of all earlier blocks of the same file: the carry-in.
3. The carry-in rows are unioned in front of their block, and a running
   ``last(marker, ignorenulls)`` window partitioned by (file, block) stamps
   every row.

Every window partition holds at most ``block_size`` rows plus one, however
large a file or a single parent is, and the result does not depend on file
splits, partitioning or task order. Step 2 reads the input a second time, so
callers with a wide input should write the narrow frame first and pass that.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1 << 20

_SEQ = "__hier_seq"
_BLOCK = "__hier_block"
_POS = "pos"


@dataclass(frozen=True)
class Level:
    """One level of a hierarchy, outermost first.

    ``opens`` is true on rows that start a new parent at this level; ``keys``
    are the values such a row hands down, read from the opening row itself.
    """

    name: str
    opens: Column
    keys: Mapping[str, Column]


def _marker(col_name: str) -> str:
    return f"__hier_marker_{col_name}"


def inherit_keys(
    df: DataFrame,
    levels: Sequence[Level],
    *,
    file_col: str = "source_file",
    index_col: str = "record_index",
    block_size: int = DEFAULT_BLOCK_SIZE,
    keep: Sequence[str] | None = None,
    positions: DataFrame | None = None,
) -> DataFrame:
    """Add every level's keys to every row, inherited from the nearest opener.

    A row that opens a level carries its own keys for that level. A row that
    opens a higher level clears the lower levels, so their keys are null until
    the next opener. Rows with no opener before them in their file get nulls.
    The key columns are appended after the ``keep`` columns (by default every
    input column not named like a key). Columns left out of ``keep`` are not
    carried through the shuffle.

    ``positions`` may name a cheaper frame holding the file and index columns
    of (at least) every row of ``df``, such as the unfiltered record table
    reduced to those two columns; the list of blocks is then read from it.
    """
    if block_size < 1:
        raise ValueError("block_size must be positive")
    key_names = [k for lvl in levels for k in lvl.keys]
    if len(set(key_names)) != len(key_names):
        raise ValueError("key names must be unique across levels")

    if keep is None:
        out_columns = [c for c in df.columns if c not in set(key_names)]
    else:
        out_columns = list(keep)
    markers: list[str] = []
    marked = df.withColumn(_BLOCK, F.floor(F.col(index_col) / F.lit(block_size)).cast("long"))
    for i, lvl in enumerate(levels):
        higher = [up.opens for up in levels[:i]]
        resets = lvl.opens
        for h in higher:
            resets = resets | h
        keys = [F.when(lvl.opens, expr).alias(name) for name, expr in lvl.keys.items()]
        name = _marker(lvl.name)
        markers.append(name)
        marked = marked.withColumn(
            name, F.when(resets, F.struct(F.col(index_col).cast("long").alias(_POS), *keys))
        )

    data = marked.withColumn(_SEQ, F.lit(1))

    # Carry-in: per (file, block) the last marker of each level, then the last
    # one over all earlier blocks of the file. One row per block. The maximum
    # of a struct is a sort-based aggregate, so it runs over opener rows only;
    # a hash aggregate lists every block, openers or not.
    any_marker = F.lit(False)
    for m in markers:
        any_marker = any_marker | F.col(m).isNotNull()
    last_openers = marked.where(any_marker).groupBy(file_col, _BLOCK).agg(*[F.max(m).alias(m) for m in markers])
    listed = marked if positions is None else positions.select(
        file_col, F.floor(F.col(index_col) / F.lit(block_size)).cast("long").alias(_BLOCK)
    )
    blocks = listed.groupBy(file_col, _BLOCK).agg(F.count(F.lit(1)).alias("__rows"))
    summary = blocks.join(last_openers, [file_col, _BLOCK], "left")
    earlier = Window.partitionBy(file_col).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        file_col,
        _BLOCK,
        F.lit(0).alias(_SEQ),
        *[F.max(m).over(earlier).alias(m) for m in markers],
    )

    running = (
        Window.partitionBy(file_col, _BLOCK)
        .orderBy(_SEQ, index_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    stamped = data.unionByName(carry, allowMissingColumns=True).select(
        *out_columns,
        _SEQ,
        *[F.last(m, ignorenulls=True).over(running).alias(m) for m in markers],
    )
    key_columns = [
        F.col(f"{_marker(lvl.name)}.{name}").alias(name) for lvl in levels for name in lvl.keys
    ]
    return stamped.where(F.col(_SEQ) == 1).select(*out_columns, *key_columns)
