"""Published production and its totals, kept current as deliveries arrive.

Three catalog tables belong together:

* ``oil_production``: one row per lease and month, partitioned by month;
* ``lease_totals``: oil per lease, partitioned by district;
* ``month_district_totals``: oil per month and district, partitioned by month.

A delivery costs what it touches. Its months are compared with the stored ones and
written again. Month totals come from the rewritten months, lease totals from the
differences, so that no other month is read. New files of all three tables are written
first; then their partitions are switched one after another. The state lies in the
catalog alone: a later session goes on from there. Should a run end between the
switches, ``publish_totals`` makes the totals anew.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.functions.strings import lease_id
from tapeworks.plans.curated import OIL_PRODUCTION_COLUMNS
from tapeworks.plans.deliveries import KEYS, MonthlyTable, check_deliveries
from tapeworks.plans.reports import build_production_by_month_district
from tapeworks.plans.tapes import district_lookup
from tapeworks.sinks import catalog

logger = logging.getLogger(__name__)

LEASE_TOTALS = "lease_id string, total_oil_production_bbl bigint, lease_months bigint, months_with_volume bigint, district_code string"
MONTH_TOTALS = "district_code string, district_name string, total_oil_production_bbl bigint, report_month date"
OUTCOME = (
    "source_file string, status string, reason string, new_lease_months bigint, restated_lease_months bigint, "
    "unchanged_lease_months bigint, published_lease_months bigint, published_oil_bbl bigint"
)


def lease_figures(rows: DataFrame, volume: str, months: F.Column) -> DataFrame:
    """Per lease the sum of ``volume``, of ``months``, and of the months that have a volume."""
    sums = rows.groupBy("district_code", "lease_nbr").agg(
        F.sum(volume).cast("long").alias("total_oil_production_bbl"),
        F.sum(months).cast("long").alias("lease_months"),
        F.count(volume).alias("months_with_volume"),
    )
    figures = ["total_oil_production_bbl", "lease_months", "months_with_volume"]
    return sums.select(lease_id("district_code", "lease_nbr").alias("lease_id"), *figures, "district_code")


class CurrentProduction:
    """The three tables in ``database``; new files go below ``folder``."""

    def __init__(self, spark: SparkSession, database: str, folder: str):
        self.spark = spark
        self.database = database
        self.folder = folder
        self.production = MonthlyTable(spark, database, "oil_production", folder)

    def _new_folder(self, purpose: str) -> str:
        return f"{self.folder}/{purpose}-{uuid.uuid4().hex[:12]}"

    def publish(self, rows: DataFrame) -> None:
        """Start from ``rows`` of oil_production; former tables of these names are replaced."""
        catalog.ensure_database(self.spark, self.database, f"{self.folder}/database")
        self.production.create(rows)
        self.publish_totals()

    def publish_totals(self) -> None:
        """Make both totals anew from the published production."""
        rows = self.production.read()
        for name, schema, partition, totals in (
            ("lease_totals", LEASE_TOTALS, "district_code", lease_figures(rows, "oil_production_bbl", F.lit(1))),
            ("month_district_totals", MONTH_TOTALS, "report_month", self._month_totals(rows)),
        ):
            catalog.create_partitioned_table(self.spark, self.database, name, schema, partition, f"{self.folder}/{name}")
            self._replace(name, partition, totals)

    def _month_totals(self, rows: DataFrame) -> DataFrame:
        return build_production_by_month_district(rows, district_lookup(self.spark))

    def _replace(self, name: str, partition: str, rows: DataFrame) -> None:
        catalog.replace_partitions(rows, self.database, name, partition, self._new_folder(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def apply(self, rows: DataFrame) -> dict[str, int]:
        """Put in the rows of one delivery; returns how many lease-months are new, restated and unchanged."""
        others = F.struct(*[c for c in OIL_PRODUCTION_COLUMNS if c not in KEYS])
        stored = self.production.months_of(rows).select(*KEYS, others.alias("old"))
        both = stored.join(rows.select(*KEYS, others.alias("new")), KEYS, "full")
        both = catalog.written(both, self._new_folder("compared"))
        counts = both.agg(
            F.count_if(F.col("new").isNotNull() & F.col("old").isNull()).alias("new_lease_months"),
            F.count_if(F.col("new").isNotNull() & F.col("old").isNotNull() & ~F.col("new").eqNullSafe(F.col("old"))).alias("restated_lease_months"),
            F.count_if(F.col("new").eqNullSafe(F.col("old"))).alias("unchanged_lease_months"),
        ).first().asDict()
        if counts["new_lease_months"] + counts["restated_lease_months"]:
            months = both.select(*KEYS, F.coalesce("new", "old").alias("row")).select(*KEYS, "row.*").select(*OIL_PRODUCTION_COLUMNS)
            leases = catalog.written(self._changed_leases(both), self._new_folder("changed-leases"))
            totals = catalog.written(self._month_totals(months), self._new_folder("changed-months"))
            self.production.replace_months(months)
            self._replace("month_district_totals", "report_month", totals)
            self._replace("lease_totals", "district_code", leases)
        return counts

    def _changed_leases(self, both: DataFrame) -> DataFrame:
        """All lease totals of the districts that a delivery touches, with its differences added."""
        delivered = both.where(F.col("new").isNotNull())
        added = lease_figures(delivered.withColumn("volume", F.col("new.oil_production_bbl")), "volume", F.when(F.col("old").isNull(), 1).otherwise(0))
        replaced = lease_figures(delivered.withColumn("volume", F.col("old.oil_production_bbl")), "volume", F.lit(0))
        districts = [r[0] for r in delivered.select("district_code").distinct().collect()]
        figures = ["total_oil_production_bbl", "lease_months", "months_with_volume"]
        minus = replaced.select("lease_id", *[(-F.col(c)).alias(c) for c in figures], "district_code")
        stored = self.table("lease_totals").where(F.col("district_code").isin(districts))
        sums = stored.unionByName(added).unionByName(minus).groupBy("lease_id", "district_code").agg(*[F.sum(c).alias(c) for c in figures])
        known = F.when(F.col("months_with_volume") > 0, F.col("total_oil_production_bbl"))
        return sums.select("lease_id", known.alias("total_oil_production_bbl"), "lease_months", "months_with_volume", "district_code")

    def apply_deliveries(self, records: DataFrame) -> DataFrame:
        """Apply every ``source_file`` of ``records`` in name order, or set it aside; one row says what became of each."""
        checked = check_deliveries(records)
        reasons = {r["source_file"]: r["reason"] for r in checked.rejected.collect()}
        accepted = catalog.written(checked.rows, self._new_folder("deliveries"))
        outcomes = []
        for (name,) in sorted(records.select("source_file").distinct().collect()):
            counts = {"new_lease_months": 0, "restated_lease_months": 0, "unchanged_lease_months": 0}
            if name in reasons:
                logger.warning("delivery %s set aside: %s", name, reasons[name])
            else:
                counts = self.apply(accepted.where(F.col("source_file") == name).drop("source_file"))
            months, oil = self.table("lease_totals").agg(F.coalesce(F.sum("lease_months"), F.lit(0)), F.sum("total_oil_production_bbl")).first()
            outcomes.append((name, "set aside" if name in reasons else "applied", reasons.get(name), *counts.values(), months, oil))
        return self.spark.createDataFrame(outcomes, OUTCOME)
