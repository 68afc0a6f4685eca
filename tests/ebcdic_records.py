"""Encoders that build EBCDIC test records byte by byte (test input only)."""

from __future__ import annotations


def text(value: str, width: int) -> bytes:
    return value.ljust(width).encode("cp037")[:width]


def packed(value: int, width: int = 5) -> bytes:
    digits = str(abs(value)).rjust(2 * width - 1, "0")
    nibbles = digits + ("D" if value < 0 else "C")
    return bytes.fromhex(nibbles)


def zoned(value: float, width: int = 10, scale: int = 7) -> bytes:
    units = round(abs(value) * 10**scale)
    digits = str(units).rjust(width, "0")
    out = bytearray(0xF0 | int(d) for d in digits)
    out[-1] = (0xD0 if value < 0 else 0xC0) | int(digits[-1])
    return bytes(out)


def record(length: int, key: str, fields: dict[int, bytes] | None = None) -> bytes:
    """A record of ``length`` EBCDIC spaces with the type key and fields written in place."""
    buf = bytearray(b"\x40" * length)
    buf[0:2] = text(key, 2)
    for position, raw in (fields or {}).items():
        buf[position - 1 : position - 1 + len(raw)] = raw
    return bytes(buf)


def records_frame(spark, records: list[bytes], source_file: str = "TEST.ebc"):
    rows = [(source_file, i, bytearray(r)) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "source_file string, record_index bigint, record binary")
