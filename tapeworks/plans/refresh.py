"""The full refresh: ingest, gate, stage, build, gate, publish, load, and views.

:func:`refresh_all` is one Spark application's worth of work, run as plain
function calls. Tables are written in dependency order and each one only
after its contract's hard rules pass, so a hard failure stops the run before
that table or any later one is written (tables written earlier stay
replaced). Every run writes into a fresh folder and re-points the catalog, so
a rerun on the same input yields the same tables and counts.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tapeworks.operators.hierarchy import DEFAULT_BLOCK_SIZE
from tapeworks.operators.quality import enforce, quality_report
from tapeworks.plans import contracts, curated
from tapeworks.plans.ingest import INGESTS
from tapeworks.plans.tapes import district_lookup
from tapeworks.plans.views import VIEW_NAMES, ViewTables, view_sql
from tapeworks.session import fresh_folder
from tapeworks.sinks import catalog
from tapeworks.sources.tape_tables import read_records

logger = logging.getLogger(__name__)

RESULT_SCHEMA = T.StructType(
    [T.StructField("relation", T.StringType(), False), T.StructField("rows", T.LongType(), False)]
)
VIEW_RESULT_SCHEMA = T.StructType(
    [T.StructField("view_name", T.StringType(), False), T.StructField("rows", T.LongType(), False)]
)

CURATED = ("oil_production", "lease_operators", "wells")


@dataclass(frozen=True)
class RefreshTargets:
    """Where a refresh writes: a run folder, a staging and a warehouse database.

    ``publish_uri`` is where Parquet copies are published for the warehouse
    load; it may be any Hadoop-compatible URI and defaults to the run folder.
    """

    folder: str
    stage_database: str = "tape_stage"
    warehouse_database: str = "tape_warehouse"
    publish_uri: str | None = None

    @property
    def published(self) -> str:
        return (self.publish_uri or f"{self.folder}/published").rstrip("/")

    def stage(self, name: str) -> str:
        return f"`{self.stage_database}`.`{name}`"

    def warehouse(self, name: str) -> str:
        return f"`{self.warehouse_database}`.`{name}`"


def default_targets(spark: SparkSession) -> RefreshTargets:
    return RefreshTargets(folder=fresh_folder(spark, "refresh"))


def _stage(spark: SparkSession, targets: RefreshTargets, tables: dict[str, DataFrame]) -> dict[str, int]:
    return catalog.write_tables(tables, targets.stage_database, f"{targets.folder}/stage")


def refresh_all(
    spark: SparkSession,
    tables_dir: str,
    targets: RefreshTargets | None = None,
    *,
    block_size: int = DEFAULT_BLOCK_SIZE,
    with_views: bool = True,
) -> DataFrame:
    """Run the whole refresh over the record tables in ``tables_dir``.

    Returns one row per published relation with its row count as written.
    """
    targets = targets or default_targets(spark)
    catalog.ensure_database(spark, targets.stage_database, f"{targets.folder}/stage")
    catalog.ensure_database(spark, targets.warehouse_database, f"{targets.folder}/warehouse")
    counts: dict[str, int] = {}

    # Raw tables: decode each tape once, gate on its hard rules, then stage it.
    sizes = {"production_tape": {"block_size": block_size}, "wellbore_tape": {"block_size": block_size}}
    ingests = [
        (
            tape_name,
            ingest(
                read_records(spark, tables_dir, tape_name),
                keep=catalog.keeper(f"{targets.folder}/tapes/{tape_name}"),
                **sizes.get(tape_name, {}),
            ),
        )
        for tape_name, ingest in INGESTS.items()
    ]
    for tape_name, ing in ingests:
        enforce(contracts.raw_report(ing.tables, contracts.RAW_CONTRACTS[tape_name]), label=tape_name)
        outputs = dict(ing.tables)
        if tape_name == "production_tape":
            outputs["production_key_counts"] = ing.census
        counts.update(_stage(spark, targets, outputs))
        if tape_name != "production_tape":
            _stage(spark, targets, {f"{tape_name}_key_counts": ing.census})
    production = ingests[0][1]

    # Curated tables are built from the staged raw tables, so the hierarchy is
    # not recomputed and the rows checked are the rows written. The fact table
    # is the exception: once the raw gate has passed, each report is paired
    # with its own cycle by file position inside the written hierarchy
    # output, which spares a shuffled join of reports and cycles.
    def staged(name: str) -> DataFrame:
        return spark.table(targets.stage(name))

    builds = {
        "oil_production": (
            lambda: curated.oil_production_rows(production.derived["paired"]),
            contracts.OIL_PRODUCTION,
        ),
        "lease_operators": (
            lambda: curated.build_lease_operators(staged("p4_root"), staged("p5_organizations")),
            contracts.LEASE_OPERATORS,
        ),
        "wells": (
            lambda: curated.build_wells(staged("wells_root"), staged("wells_completion"), staged("wells_new_location")),
            contracts.WELLS,
        ),
    }
    parquet_folder = f"{targets.folder}/processed"
    for name, (build, contract) in builds.items():
        location = f"{targets.folder}/stage/{name}"
        table = catalog.written(build(), location)
        enforce(quality_report(table, contract), label=name)
        counts[name] = catalog.register_table(table, targets.stage_database, name, location)
        catalog.write_parquet({name: table}, parquet_folder)

    # Publish the Parquet copies and reload the warehouse tables from them.
    for name in CURATED:
        uri = catalog.publish_parquet(spark, f"{parquet_folder}/{name}.parquet", f"{targets.published}/{name}.parquet")
        catalog.load_parquet_table(
            spark, uri, targets.warehouse_database, name, f"{targets.folder}/warehouse/{name}"
        )

    counts.update(
        catalog.write_tables(
            {"rrc_districts": district_lookup(spark)}, targets.warehouse_database, f"{targets.folder}/warehouse"
        )
    )
    if with_views:
        refresh_views(spark, targets)
    rows = [(name, int(n)) for name, n in counts.items()]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def view_tables(targets: RefreshTargets, **overrides: str) -> ViewTables:
    defaults = {
        "source": targets.warehouse("oil_production"),
        "districts": targets.warehouse("rrc_districts"),
        "lease_operators": targets.warehouse("lease_operators"),
        "wells": targets.warehouse("wells"),
    }
    defaults.update(overrides)
    return ViewTables(**defaults)


def refresh_views(
    spark: SparkSession,
    targets: RefreshTargets,
    names: tuple[str, ...] = VIEW_NAMES,
    tables: ViewTables | None = None,
) -> DataFrame:
    """Create or replace reporting views; returns each view's row count.

    Unknown names are rejected before any view is created.
    """
    tables = tables or view_tables(targets)
    statements = {name: view_sql(name, tables) for name in names}
    for name, sql in statements.items():
        catalog.create_view(spark, targets.warehouse_database, name, sql)
    rows = [(name, spark.table(targets.warehouse(name)).count()) for name in names]
    return spark.createDataFrame(rows, VIEW_RESULT_SCHEMA)
