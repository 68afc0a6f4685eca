"""Record tables stored as Parquet: one row per fixed-length record, in file order.

Each table has the columns ``source_file STRING, record_index BIGINT,
record BINARY``; ``record_index`` is the 0-based position of the record in
the flat tape file named ``source_file``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("record_index", T.LongType(), True),
        T.StructField("record", T.BinaryType(), True),
    ]
)


def table_path(folder: str, name: str) -> str:
    """Location of a named Parquet table inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_records(spark: SparkSession, folder: str, tape_name: str) -> DataFrame:
    """Read one tape's record table from ``folder`` with its declared schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(table_path(folder, tape_name))
