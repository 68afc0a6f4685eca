"""Reading flat tape files and loading published Parquet copies into the catalog."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeworks.plans.tapes import TAPES
from tapeworks.sinks import catalog
from tapeworks.sources.fixed_records import read_fixed_records

LOAD_RESULT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), False), T.StructField("rows", T.LongType(), False)]
)


def scan_tape_folders(spark: SparkSession, folders: Mapping[str, str], **options) -> DataFrame:
    """Read folders of flat tape files, one folder per tape, in parallel.

    ``folders`` maps a tape name (``production_tape`` ...) to its folder; the
    record length comes from the tape's definition. Returns ``tape,
    source_file, record_index, record``.
    """
    parts = [
        read_fixed_records(spark, folder, TAPES[tape].record_length, **options).select(
            F.lit(tape).alias("tape"), "source_file", "record_index", "record"
        )
        for tape, folder in folders.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def load_parquet_tables(
    spark: SparkSession, sources: Mapping[str, str], database: str, folder: str
) -> DataFrame:
    """Replace catalog tables from published Parquet folders; returns the loaded row counts.

    Every source is checked before any target is replaced, so a missing folder
    raises and leaves all targets unchanged.
    """
    frames = {name: spark.read.parquet(uri) for name, uri in sources.items()}
    catalog.ensure_database(spark, database, folder)
    rows = [
        (name, catalog.write_table(df, database, name, f"{folder}/{name}")) for name, df in frames.items()
    ]
    return spark.createDataFrame(rows, LOAD_RESULT_SCHEMA)
