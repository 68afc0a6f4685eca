"""Property tests: encoding then decoding is the identity."""

from ebcdic_records import packed, zoned
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeworks.functions.ebcdic import ebcdic_to_text, packed_field, zoned_field


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(-999_999_999, 999_999_999), min_size=1, max_size=200))
def test_packed_round_trip(spark, values):
    df = spark.createDataFrame([(bytearray(packed(v)),) for v in values], "b binary")
    assert [r.v for r in df.select(packed_field("b", 1, 5).alias("v")).collect()] == values


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(-9_999_999_999, 9_999_999_999), min_size=1, max_size=200))
def test_zoned_round_trip(spark, units):
    df = spark.createDataFrame([(bytearray(zoned(u / 1e7)),) for u in units], "b binary")
    got = [r.v for r in df.select(zoned_field("b", 1, 10, 7).alias("v")).collect()]
    assert got == [abs(u) / 1e7 * (-1 if u < 0 else 1) for u in units]


@settings(max_examples=5, deadline=None)
@given(st.text(alphabet=st.characters(codec="cp037", exclude_characters="\x00"), max_size=300))
def test_text_round_trip(spark, value):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(bytearray(value.encode("cp037")),)], "b binary")
    assert df.select(ebcdic_to_text(F.col("b")).alias("v")).first().v == value
