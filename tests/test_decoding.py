"""Field encodings decoded as Spark columns."""

import re

import pytest
from pyspark.sql import functions as F

from tapeworks.functions.ebcdic import ebcdic_to_text, packed_field, text_field, zoned_field
from tapeworks.plans.ingest import ingest_production, ingest_wellbores
from tapeworks.sources.tape_tables import read_records


def _one(spark, raw: bytes, expr):
    df = spark.createDataFrame([(bytearray(raw),)], "b binary")
    return df.select(expr("b").alias("v")).first()["v"]


@pytest.mark.parametrize(
    "hexed, expected",
    [("C1C2F0F160F9", "AB01-9"), ("404040404040", "      ")],
)
def test_text_vectors(spark, hexed, expected):
    raw = bytes.fromhex(hexed)
    assert _one(spark, raw, lambda b: text_field(b, 1, len(raw))) == expected


def test_every_byte_matches_python_codec(spark):
    raw = bytes(range(256))
    assert _one(spark, raw, lambda b: ebcdic_to_text(F.col(b))) == raw.decode("cp037")


@pytest.mark.parametrize(
    "hexed, expected",
    [
        ("000012345C", 12345),
        ("000000042D", -42),
        ("000000000C", 0),
        ("000000042B", -42),
        ("4040404040", 404040404),
        ("00000004AC", None),
    ],
)
def test_packed_vectors(spark, hexed, expected):
    assert _one(spark, bytes.fromhex(hexed), lambda b: packed_field(b, 1, 5)) == expected


@pytest.mark.parametrize(
    "hexed, scale, expected",
    [
        ("F0F3C1", 0, 31),
        ("F0F3D1", 0, -31),
        ("F0F3F1F1F2F3F4F5F6C7", 7, 31.1234567),
        ("F0F0F0", 0, 0),
        ("F0F3B1", 0, 31),
        ("404040", 0, 0),
        ("F0FAF1", 0, None),
    ],
)
def test_zoned_vectors(spark, hexed, scale, expected):
    raw = bytes.fromhex(hexed)
    got = _one(spark, raw, lambda b: zoned_field(b, 1, len(raw), scale))
    assert got == expected


def test_name_strip_matches_python(spark):
    from tapeworks.functions.strings import strip_whitespace

    # Made-up organization name padded with the white space Python's strip removes.
    value = "\x85\t Acme Oil \x1c  \n"
    df = spark.createDataFrame([(value,)], "s string")
    assert df.select(strip_whitespace("s").alias("v")).first()["v"] == value.strip()


@pytest.mark.parametrize(
    "value, label",
    [(31.5, "31.5"), (32.0, "32"), (-101.2, "-101.2"), (0.0001, "0.0001"), (0.0, "0"), (-0.0, "0"), (31.12345678, "31.1234568")],
)
def test_decimal_label(spark, value, label):
    from tapeworks.functions.strings import decimal_label

    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(decimal_label("x").alias("v")).first()["v"] == label


@pytest.mark.parametrize("tape, ingest", [("production_tape", ingest_production), ("wellbore_tape", ingest_wellbores)])
def test_decoding_is_short_enough_to_be_compiled(spark, sf001, capsys, tape, ingest):
    """The JVM only interprets methods of more than 8,000 bytes, which is several times slower."""
    frames = {}

    def keep(df, name):
        frames[name] = df
        return df

    ingest(read_records(spark, sf001, tape), keep=keep)
    capsys.readouterr()
    frames["decoded"].explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
