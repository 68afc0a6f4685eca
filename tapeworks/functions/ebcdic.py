"""Column expressions that decode mainframe field encodings inside the JVM.

Every function here returns a ``Column`` built from ``pyspark.sql.functions``
only, so decoding stays inside whole-stage code generation: no Python UDF and
no per-record Python loop.

Field positions are 1-based, as in record layout documents, which is also what
Spark's ``substring`` expects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# EBCDIC code page 037 as a character translation. Bytes are first read as
# ISO-8859-1, which maps byte b to code point b one to one, and then every
# code point is replaced by the character that code page 037 assigns to that
# byte. Both strings are derived from Python's own codecs. Byte 0 is left out:
# it maps to U+0000 in both encodings, and ``translate`` would treat a NUL in
# the source string as "delete this character".
_LATIN1 = bytes(range(1, 256)).decode("latin-1")
_CP037 = bytes(range(1, 256)).decode("cp037")



def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field_bytes(record: Column | str, position: int, length: int) -> Column:
    """The raw bytes of a field: ``length`` bytes starting at 1-based ``position``."""
    return F.substring(_as_column(record), position, length)


def ebcdic_to_text(raw: Column) -> Column:
    """Decode an EBCDIC (code page 037) binary column to a string, padding kept."""
    return F.translate(F.decode(raw, "ISO-8859-1"), _LATIN1, _CP037)


def text_field(record: Column | str, position: int, length: int) -> Column:
    """A text field of a record, decoded from code page 037 with its padding."""
    return ebcdic_to_text(field_bytes(record, position, length))


def packed_sql(record: str, position: int, length: int = 5) -> str:
    """Spark SQL for a signed packed decimal (COMP-3) field, as BIGINT.

    Each byte holds two decimal digits, the last nibble is the sign: ``D`` or
    ``B`` make the value negative, any other nibble leaves it positive. The
    sign nibble is not otherwise checked, so five EBCDIC spaces (``40`` bytes)
    read as 404040404. A digit nibble above 9 makes the value unknown (null).
    """
    return packed_digits_sql(f"CAST(hex(substring({record}, {position}, {length})) AS BINARY)", 1, length)


def packed_digits_sql(digits: str, position: int, length: int = 5) -> str:
    """:func:`packed_sql` over ``digits``: the record's hex digits, two per byte, as binary.

    Records with many packed fields are turned into digits once.
    """
    first, last = 2 * position - 1, 2 * (position + length - 1)
    magnitude = f"try_cast(CAST(substring({digits}, {first}, {last - first}) AS STRING) AS BIGINT)"
    return f"({magnitude} * CASE WHEN substring({digits}, {last}, 1) IN (X'42', X'44') THEN -1 ELSE 1 END)"


def zoned_sql(record: str, position: int, length: int, scale: int = 0) -> str:
    """Spark SQL for a signed zoned decimal field, ``scale`` digits after the point.

    The low nibble of every byte is a digit; the high nibble of the last byte
    is the sign, where only ``D`` is negative (``C``, ``F`` and ``B`` are
    positive). Other high nibbles are ignored, so EBCDIC spaces read as 0. A
    digit nibble above 9 gives null. Scale 0 gives BIGINT, otherwise DOUBLE.
    """
    hexed = f"hex(substring({record}, {position}, {length}))"
    digits = f"try_cast(regexp_replace({hexed}, '(?s).(.)', '$1') AS BIGINT)"
    value = digits if scale == 0 else f"(CAST({digits} AS DOUBLE) / {float(10**scale)!r}D)"
    zero = "0" if scale == 0 else "0.0D"
    return f"(CASE WHEN substring({hexed}, {2 * length - 1}, 1) = 'D' THEN {zero} - {value} ELSE {value} END)"


def packed_field(record: str, position: int, length: int = 5) -> Column:
    """A packed decimal field of the named binary column, as a Column (see :func:`packed_sql`)."""
    return F.expr(packed_sql(record, position, length))


def zoned_field(record: str, position: int, length: int, scale: int = 0) -> Column:
    """A zoned decimal field of the named binary column, as a Column (see :func:`zoned_sql`)."""
    return F.expr(zoned_sql(record, position, length, scale))


def record_type(record: Column | str, length: int = 2) -> Column:
    """The type key of a record: its first bytes decoded as text, padding kept."""
    return text_field(record, 1, length)
