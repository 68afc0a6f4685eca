"""Sinks: catalog tables, Parquet copies, published copies and views.

Every write goes to a location the caller names, normally a fresh run folder
(see :func:`tapeworks.session.fresh_folder`), so a run never deletes or
overwrites files an earlier run made. A table is "replaced whole" by pointing
its catalog entry at the new run's data; readers that go through the catalog
never see a half-written table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if needed, with its default location under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def write_table(df: DataFrame, database: str, name: str, location: str) -> int:
    """Replace catalog table ``database.name`` with ``df``, stored as Parquet at ``location``.

    The rows are written to the new location first; only when that write has
    completed is the catalog entry pointed at it, so a failure while writing
    leaves the previous table in place. Returns the row count of the table as
    now registered.
    """
    return register_table(written(df, location), database, name, location)


def register_table(stored: DataFrame, database: str, name: str, location: str) -> int:
    """Point catalog table ``database.name`` at Parquet files that are already written; returns the row count.

    An entry with the same columns changes its location in one step, so that readers
    always find a table; only a change of columns drops the entry and makes a new one.
    """
    spark = stored.sparkSession
    qualified = f"`{database}`.`{name}`"
    if spark.catalog.tableExists(f"{database}.{name}") and spark.table(qualified).dtypes == stored.dtypes:
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.catalog.createTable(f"{database}.{name}", path=location, source="parquet", schema=stored.schema)
    rows = spark.table(qualified).count()
    logger.info("registered %s: %s rows", qualified, f"{rows:,}")
    return rows


def write_tables(tables: Mapping[str, DataFrame], database: str, folder: str) -> dict[str, int]:
    """Replace several catalog tables; each is stored in ``folder/name``."""
    return {name: write_table(df, database, name, f"{folder}/{name}") for name, df in tables.items()}


def create_partitioned_table(spark: SparkSession, database: str, name: str, schema: str, partition: str, location: str) -> None:
    """Register an empty Parquet table partitioned by one column; a former entry goes, its files stay."""
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    spark.sql(f"CREATE TABLE `{database}`.`{name}` ({schema}) USING parquet PARTITIONED BY ({partition}) LOCATION '{location}'")


def replace_partitions(rows: DataFrame, database: str, name: str, partition: str, location: str) -> int:
    """Replace the partitions of a catalog table that ``rows`` hold; all others keep their files.

    The rows are written to a new folder. Then the partitions are pointed there, each in
    one step, so that any session finds whole partitions by the table's name. Values
    must look the same in a path, as dates and codes do. Returns the number of partitions.
    """
    spark = rows.sparkSession
    table = f"`{database}`.`{name}`"
    # Rebalancing gives small partitions one file and splits large ones over tasks.
    rows.hint("rebalance", partition).write.mode("errorifexists").partitionBy(partition).parquet(location)
    known = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    values = spark.read.schema(rows.schema).parquet(location).select(F.col(partition).cast("string")).distinct().collect()
    clauses = {f"{partition}={v}": f"PARTITION ({partition}='{v}')" for (v,) in sorted(values)}
    added = [f"{clause} LOCATION '{location}/{path}'" for path, clause in clauses.items() if path not in known]
    if added:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(added)}")
    for path in clauses.keys() & known:
        spark.sql(f"ALTER TABLE {table} {clauses[path]} SET LOCATION '{location}/{path}'")
    spark.catalog.refreshTable(f"{database}.{name}")
    return len(clauses)


def write_parquet(tables: Mapping[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each table as Parquet to ``folder/<name>.parquet``; returns the paths.

    The output is a directory of part files. The folder must not exist yet.
    """
    paths = {}
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}.parquet"
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def keeper(folder: str) -> Callable[[DataFrame, str], DataFrame]:
    """Writes frames below ``folder``, each under its name, and reads them back."""
    return lambda df, name: written(df, f"{folder}/{name}")


def written(df: DataFrame, location: str) -> DataFrame:
    """Write rows as Parquet to a new folder and read them back, so that later steps start there."""
    df.write.mode("errorifexists").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def publish_parquet(spark: SparkSession, source: str, target_uri: str) -> str:
    """Copy a Parquet table to another Hadoop-compatible location (object store or file)."""
    spark.read.parquet(source).write.mode("errorifexists").parquet(target_uri)
    return target_uri


def load_parquet_table(spark: SparkSession, source_uri: str, database: str, name: str, location: str) -> int:
    """Replace catalog table ``database.name`` with the rows of the Parquet folder ``source_uri``.

    Reading the source first means a missing folder raises before the target
    is touched. Returns the number of rows now in the target.
    """
    rows = spark.read.parquet(source_uri)
    return write_table(rows, database, name, location)


def create_view(spark: SparkSession, database: str, name: str, select_sql: str) -> None:
    """Create or replace a persistent view; it is evaluated whenever it is read."""
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {select_sql}")
