"""Later deliveries of production data, checked one by one and applied by month.

A delivery is one ``source_file`` of production records. It is decoded alone
and counts whole or not at all: one that breaks a hard rule of the raw
production contracts, or holds an impossible month, is set aside. Any number
of deliveries is checked and decoded in the same jobs.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.operators.hierarchy import DEFAULT_BLOCK_SIZE
from tapeworks.operators.quality import Contract, combined_report, failing_rows, pattern
from tapeworks.plans import contracts
from tapeworks.plans.curated import OIL_PRODUCTION_COLUMNS, oil_production_rows
from tapeworks.plans.history import POSSIBLE_MONTH
from tapeworks.plans.ingest import ingest_production
from tapeworks.session import fresh_folder
from tapeworks.sinks import catalog

KEYS = ["district_code", "lease_nbr", "report_month"]
OIL_PRODUCTION_SCHEMA = (
    "district_code string, lease_nbr string, report_month date, oil_production_bbl bigint, casinghead_gas_mcf bigint, "
    "casinghead_gas_lift_mcf bigint, oil_allowable_cycle_bbls bigint, present_oil_status_bbl bigint, "
    "is_corrected_report boolean, is_filed_by_edi boolean, rrc_district_id string"
)


def _delivery_contract(contract: Contract) -> Contract:
    """The hard rules of a raw contract, with keys unique within each delivery."""
    rules = [replace(r, columns=("source_file", *r.columns)) if r.kind == "key" else r for r in contract.hard()]
    if any(r.columns == ("rpt_cycle_key_yymm",) for r in rules):
        rules.append(pattern("rpt_cycle_key_yymm", POSSIBLE_MONTH))
    return Contract(contract.table, tuple(rules), contract.types)


@dataclass
class CheckedDeliveries:
    """``rows`` of the accepted deliveries, and the ``rejected`` ones with the rules they break."""

    rows: DataFrame
    rejected: DataFrame


def check_deliveries(records: DataFrame, *, block_size: int = DEFAULT_BLOCK_SIZE) -> CheckedDeliveries:
    """Decode deliveries and tell accepted from rejected ones.

    ``rows`` has the columns of ``oil_production`` after ``source_file``;
    ``rejected`` has ``source_file`` and ``reason``. Both start from files in the
    session's shared work folder.
    """
    keep = catalog.keeper(fresh_folder(records.sparkSession, "deliveries"))
    ingested = ingest_production(records, block_size=block_size, keep=keep)
    failures = combined_report(
        [
            failing_rows(ingested.tables[c.table], _delivery_contract(c), F.col("record_index"), keep=["source_file"])
            for c in contracts.RAW_CONTRACTS["production_tape"]
        ]
    )
    broken = F.concat_ws(" ", "table_name", "rule", "column_name")
    rejected = keep(failures.groupBy("source_file").agg(F.array_join(F.sort_array(F.collect_set(broken)), ", ").alias("reason")), "rejected")
    accepted = ingested.derived["paired"].join(rejected.select("source_file"), "source_file", "left_anti")
    return CheckedDeliveries(oil_production_rows(accepted, "source_file"), rejected)


def latest_rows(rows: DataFrame) -> DataFrame:
    """Per lease-month the whole row of its latest delivery by name."""
    others = [c for c in OIL_PRODUCTION_COLUMNS if c not in KEYS]
    newest = rows.groupBy(*KEYS).agg(F.max_by(F.struct(*others), F.col("source_file")).alias("newest"))
    return newest.select(*KEYS, *[f"newest.{c}" for c in others])


class MonthlyTable:
    """Lease-month rows as a catalog table partitioned by report month, replaced month by month.

    Every change goes to a folder of its own that holds the months it touches, and the
    table's partitions are pointed there. The catalog alone knows which files count, so
    that any session reads the current rows by the table's name, and a filter on
    ``report_month`` reads only matching files. Files are never overwritten.
    """

    def __init__(self, spark: SparkSession, database: str, name: str, folder: str):
        self.spark = spark
        self.database = database
        self.name = name
        self.folder = folder

    def create(self, rows: DataFrame) -> None:
        catalog.create_partitioned_table(self.spark, self.database, self.name, OIL_PRODUCTION_SCHEMA, "report_month", f"{self.folder}/{self.name}")
        self.replace_months(rows)

    def replace_months(self, rows: DataFrame) -> None:
        """``rows`` become all rows of the months they hold."""
        catalog.replace_partitions(rows, self.database, self.name, "report_month", f"{self.folder}/{self.name}-{uuid.uuid4().hex[:12]}")

    def months_of(self, rows: DataFrame) -> DataFrame:
        """The stored rows of the months that ``rows`` hold; only their files are read."""
        months = [r[0] for r in rows.select("report_month").distinct().collect()]
        return self.read().where(F.col("report_month").isin(months) if months else F.lit(False))

    def upsert(self, rows: DataFrame) -> None:
        """Put in ``rows`` by lease and month; stored rows with other keys stay."""
        kept = self.months_of(rows).join(rows.select(*KEYS), KEYS, "left_anti")
        self.replace_months(kept.unionByName(rows))

    def read(self) -> DataFrame:
        return self.spark.table(f"{self.database}.{self.name}").select(*OIL_PRODUCTION_COLUMNS)
