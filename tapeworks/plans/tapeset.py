"""A folder of tape record tables, ingested at most once per tape and gated on demand.

:class:`TapeSet` is the unit every job works on: it reads the four record
tables from one folder, decodes each tape once (see :mod:`tapeworks.plans.ingest`)
and builds the curated tables behind their stop-or-warn gates. What several outputs
share is written to the session's shared work folder when it is first needed; nothing
is cached on executors.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tapeworks.operators.hierarchy import DEFAULT_BLOCK_SIZE
from tapeworks.operators.quality import combined_report, enforce, quality_report
from tapeworks.plans import contracts, curated, ingest, reports
from tapeworks.plans.tapes import district_lookup
from tapeworks.session import fresh_folder
from tapeworks.sinks import catalog
from tapeworks.sources.tape_tables import read_records


# The tapes whose raw contracts gate each curated table, and the table's own contract.
CURATED_SOURCES = {
    "oil_production": ("production_tape",),
    "lease_operators": (),
    "wells": ("wellbore_tape",),
}
CURATED_CONTRACTS = {
    "oil_production": contracts.OIL_PRODUCTION,
    "lease_operators": contracts.LEASE_OPERATORS,
    "wells": contracts.WELLS,
}


class TapeSet:
    """The four tapes of one delivery folder and everything derived from them."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        block_size: int = DEFAULT_BLOCK_SIZE,
        gate: bool = True,
        keep: bool = True,
        last_year: int = contracts.LAST_COMPLETION_YEAR,
    ):
        """``keep`` writes decoded tapes for several uses; wells completed after ``last_year`` get no year."""
        self.spark = spark
        self.folder = folder
        self.block_size = block_size
        self.gate = gate
        self.keep = keep
        self.last_year = last_year
        self.contracts = CURATED_CONTRACTS | {"wells": contracts.wells_contract(last_year)}

    # Records and decoded tapes -----------------------------------------------------------------

    def records(self, tape_name: str) -> DataFrame:
        return read_records(self.spark, self.folder, tape_name)

    @cached_property
    def run_folder(self) -> str:
        return fresh_folder(self.spark, "tapes")

    def _keep(self, tape_name: str) -> ingest.Keep | None:
        return catalog.keeper(f"{self.run_folder}/{tape_name}") if self.keep else None

    @cached_property
    def production(self) -> ingest.Ingested:
        return ingest.ingest_production(self.records("production_tape"), block_size=self.block_size, keep=self._keep("production_tape"))

    @cached_property
    def lease_register(self) -> ingest.Ingested:
        return ingest.ingest_lease_register(self.records("lease_register_tape"))

    @cached_property
    def organizations(self) -> ingest.Ingested:
        return ingest.ingest_organizations(self.records("organization_tape"))

    @cached_property
    def wellbores(self) -> ingest.Ingested:
        return ingest.ingest_wellbores(self.records("wellbore_tape"), block_size=self.block_size, keep=self._keep("wellbore_tape"))

    def ingested(self, tape_name: str) -> ingest.Ingested:
        return {
            "production_tape": lambda: self.production,
            "lease_register_tape": lambda: self.lease_register,
            "organization_tape": lambda: self.organizations,
            "wellbore_tape": lambda: self.wellbores,
        }[tape_name]()

    def raw_tables(self, tape_name: str, names: list[str] | None = None) -> dict[str, DataFrame]:
        """Decoded tables of a tape, after its raw contract's gate when gating."""
        ing = self.ingested(tape_name)
        if self.gate:
            self.gate_raw(tape_name)
        return ing.tables if names is None else {n: ing.tables[n] for n in names}

    def raw_report(self, tape_name: str) -> DataFrame:
        return contracts.raw_report(self.ingested(tape_name).tables, contracts.RAW_CONTRACTS[tape_name])

    def gate_raw(self, *tape_names: str) -> None:
        """Check the raw contracts of several tapes in one job; raise on hard failures."""
        gated = self.__dict__.setdefault("_gated", set())
        pending = [t for t in dict.fromkeys(tape_names) if t not in gated]
        if pending:
            enforce(combined_report([self.raw_report(t) for t in pending]), label="+".join(pending))
            gated.update(pending)

    # Curated tables ----------------------------------------------------------------------------

    def build(self, name: str) -> DataFrame:
        """A curated table as it is published, before its own gate."""
        if name == "oil_production":
            ing = self.ingested("production_tape")
            if self.gate:
                # After the raw gate, (district, lease, month) is unique among
                # cycles, so a report's own cycle in file order is the one the
                # equi-join would find: pair by position and skip the join.
                return curated.oil_production_rows(ing.derived["paired"])
            return curated.build_oil_production(ing.tables["production"], ing.tables["cycle"])
        if name == "lease_operators":
            p4 = self.ingested("lease_register_tape").tables["p4_root"]
            orgs = self.ingested("organization_tape").tables["p5_organizations"]
            return curated.build_lease_operators(p4, orgs)
        if name == "wells":
            raw = self.ingested("wellbore_tape").tables
            return curated.build_wells(raw["wells_root"], raw["wells_completion"], raw["wells_new_location"], self.last_year)
        raise KeyError(name)

    def curated(self, *names: str) -> dict[str, DataFrame]:
        """Build curated tables behind their gates.

        The raw contracts of every tape involved are checked first, in one job. Then
        the tables are written, and one job checks what was written: the rows checked
        are the rows returned.
        """
        built = self.__dict__.setdefault("_curated", {})
        pending = [n for n in dict.fromkeys(names) if n not in built]
        if pending:
            fresh = {n: self.build(n) for n in pending} if not self.gate else {}
            if self.gate:
                self.gate_raw(*[t for n in pending for t in CURATED_SOURCES[n]])
                fresh = {n: catalog.written(self.build(n), self.location(n)) for n in pending}
                enforce(combined_report([quality_report(fresh[n], self.contracts[n]) for n in pending]), label="+".join(pending))
            built.update(fresh)
        return {n: built[n] for n in names}

    def location(self, name: str) -> str:
        """Where a gated curated table is written."""
        return f"{self.run_folder}/{name}"

    @property
    def oil_production(self) -> DataFrame:
        return self.curated("oil_production")["oil_production"]

    @property
    def lease_operators(self) -> DataFrame:
        return self.curated("lease_operators")["lease_operators"]

    @property
    def wells(self) -> DataFrame:
        return self.curated("wells")["wells"]

    @cached_property
    def districts(self) -> DataFrame:
        return district_lookup(self.spark)

    # Reports -----------------------------------------------------------------------------------

    @cached_property
    def lease_county(self) -> DataFrame:
        return reports.build_lease_county(self.wells)

    @cached_property
    def wells_enriched(self) -> DataFrame:
        built = self.curated("wells", "lease_operators")
        return reports.build_wells_enriched(built["wells"], built["lease_operators"], self.districts)
