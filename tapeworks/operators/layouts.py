"""Record layouts as data, and the jobs that turn record tables into typed tables.

A tape is a sequence of equal-length records. The first bytes of a record are
its type key, and the key selects a layout: a list of fields with a 1-based
position, a length and an encoding. A layout is plain data, so a user can add
fields a data dictionary documents without writing decoding code.

Input record tables have the columns ``source_file STRING, record_index
BIGINT, record BINARY``; decoded tables keep ``source_file`` and
``record_index`` so every row can be traced back to its place on the tape.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeworks.functions.ebcdic import ebcdic_to_text, packed_digits_sql, record_type, zoned_sql

TEXT = "text"
# Name of the column holding a record decoded as text, from which text fields are cut.
TEXT_COLUMN = "__record_text"
# Name of the column holding a record's hex digits, from which packed fields are cut.
DIGITS_COLUMN = "__record_digits"
PACKED = "packed"
ZONED = "zoned"


@dataclass(frozen=True)
class Field:
    """One field of a record layout.

    ``kind`` is ``text`` (EBCDIC, padding kept), ``packed`` (COMP-3, BIGINT)
    or ``zoned`` (BIGINT at scale 0, DOUBLE otherwise). ``finish`` optionally
    post-processes the decoded column, e.g. to strip a name or flip a sign.
    """

    name: str
    position: int
    length: int
    kind: str = TEXT
    scale: int = 0
    finish: Callable[[Column], Column] | None = None

    def spark_type(self) -> T.DataType:
        if self.kind == TEXT:
            return T.StringType()
        if self.kind == PACKED or self.scale == 0:
            return T.LongType()
        return T.DoubleType()

    def sql(self, record: str = "record", text: str = TEXT_COLUMN) -> str:
        """Spark SQL decoding this field from the binary ``record`` column.

        Text fields are cut from ``text``, the record already decoded as
        EBCDIC text (one character per byte, so positions carry over), and packed
        fields from the record's hex digits.
        """
        if self.kind == TEXT:
            return f"substring({text}, {self.position}, {self.length})"
        if self.kind == PACKED:
            return packed_digits_sql(DIGITS_COLUMN, self.position, self.length)
        if self.kind == ZONED:
            return f"CAST({zoned_sql(record, self.position, self.length, self.scale)} AS {self.spark_type().simpleString().upper()})"
        raise ValueError(f"unknown field kind {self.kind!r} for {self.name}")

    def finished(self, value: Column) -> Column:
        return (self.finish(value) if self.finish is not None else value).cast(self.spark_type()).alias(self.name)

    @property
    def end(self) -> int:
        return self.position + self.length - 1


@dataclass(frozen=True)
class Layout:
    """The fields of one record type, identified by its type key."""

    key: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type(), True) for f in self.fields])

    @property
    def text_end(self) -> int:
        """Last byte position any text field of this layout reads."""
        return max([f.end for f in self.fields if f.kind == TEXT], default=0)

    @property
    def packed_end(self) -> int:
        """Last byte position any packed field of this layout reads."""
        return max([f.end for f in self.fields if f.kind == PACKED], default=0)

    def struct_sql(self, record: str = "record", text: str = TEXT_COLUMN) -> str:
        """``named_struct`` SQL holding every field, decoded; finishing is applied on unpacking."""
        parts = ", ".join(f"'{f.name}', {f.sql(record, text)}" for f in self.fields)
        return f"named_struct({parts})"

    def unpacked(self, struct_column: str) -> list[Column]:
        """The fields of a decoded struct column, finished and typed, in layout order."""
        return [f.finished(F.col(f"{struct_column}.{f.name}")) for f in self.fields]


@dataclass(frozen=True)
class Tape:
    """A tape format: record length, the names of all its type keys, and layouts.

    ``layouts`` maps an output table name to the layout decoded into it.
    ``segments`` names every documented type key, in the order they are
    documented; keys that are absent there are reported as unknown.
    """

    name: str
    record_length: int
    segments: dict[str, str]
    layouts: dict[str, Layout] = field(default_factory=dict)
    key_length: int = 2


RECORD_COLUMNS = ("source_file", "record_index", "record")


def with_record_type(records: DataFrame, key_length: int = 2, name: str = "record_type") -> DataFrame:
    """Add the decoded type key of every record."""
    return records.withColumn(name, record_type("record", key_length))


def is_complete(record_length: int, record: Column | str = "record") -> Column:
    """True for records of the full record length; cut-short records are not decoded."""
    rec = F.col(record) if isinstance(record, str) else record
    return F.length(rec) == F.lit(record_length)


def with_record_text(records: DataFrame, layouts: Sequence[Layout], when: Column | None = None) -> DataFrame:
    """Add what the fields of ``layouts`` are cut from, made once per row: the record as EBCDIC text and as hex digits.

    Both end with the last byte that a layout reads. With ``when``, only rows where it
    holds are decoded (others get null), so record types that no layout reads cost nothing.
    """
    start = lambda end: F.substring(F.col("record"), 1, max([1, *end]))
    made = {
        TEXT_COLUMN: ebcdic_to_text(start(layout.text_end for layout in layouts)),
        DIGITS_COLUMN: F.hex(start(layout.packed_end for layout in layouts)).cast("binary"),
    }
    return records.withColumns({name: value if when is None else F.when(when, value) for name, value in made.items()})


def decode_records(
    records: DataFrame,
    tape: Tape,
    table: str,
    keep: Sequence[str] = ("source_file", "record_index"),
) -> DataFrame:
    """Rows of one record type decoded with that type's layout.

    Only complete records of the layout's type key are decoded; the filter and
    the decode expressions form one narrow projection over the scan.
    """
    layout = tape.layouts[table]
    key = record_type("record", tape.key_length)
    selected = records.where((key == F.lit(layout.key)) & is_complete(tape.record_length))
    decoded = with_record_text(selected, [layout]).select(
        *[F.col(c) for c in keep], F.expr(layout.struct_sql()).alias("__decoded")
    )
    return decoded.select(*[F.col(c) for c in keep], *layout.unpacked("__decoded"))
