"""Runnable jobs: one function per report, table or check, each ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the four record tables
(``production_tape``, ``lease_register_tape``, ``organization_tape`` and
``wellbore_tape``, one Parquet table each). Every job returns a DataFrame;
jobs that publish (the refreshes and ``ingest_*``) write into a fresh folder
under the session's shared work folder before returning their summary.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.operators import quality
from tapeworks.operators.profiling import first_rows
from tapeworks.plans import contracts, deliveries, field_reports, history, ingest, profiles, refresh, reports, star_schema
from tapeworks.plans.current_production import CurrentProduction
from tapeworks.plans.tapeset import CURATED_CONTRACTS, CURATED_SOURCES, TapeSet
from tapeworks.session import fresh_folder
from tapeworks.sinks import catalog
from tapeworks.sources.tape_tables import read_records

logger = logging.getLogger(__name__)

PREFIX_RECORDS = 100_000


# Curated tables and reporting views --------------------------------------------------------------


def _published_table(ts: TapeSet, name: str) -> DataFrame:
    """Builds a curated table behind its gates, replaces it in the warehouse database and returns it.

    A hard failure raises before the warehouse changes.
    """
    rows = getattr(ts, name)
    database = refresh.RefreshTargets(ts.run_folder).warehouse_database
    catalog.ensure_database(ts.spark, database, f"{ts.run_folder}/warehouse")
    catalog.register_table(rows, database, name, ts.location(name))
    return rows


def oil_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lease-month oil production, gated on the raw and curated production contracts."""
    return _published_table(TapeSet(spark, tables_dir), "oil_production")


def lease_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oil leases with their current operator and company."""
    return _published_table(TapeSet(spark, tables_dir), "lease_operators")


def wells(spark: SparkSession, tables_dir: str, last_year: int = contracts.LAST_COMPLETION_YEAR) -> DataFrame:
    """One cleaned row per oil well; completion years after ``last_year`` count as unknown."""
    return _published_table(TapeSet(spark, tables_dir, last_year=last_year), "wells")


def lease_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest county code among each lease's wells."""
    return TapeSet(spark, tables_dir).lease_county


def production_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every overproducing lease-month, largest cumulative overproduction first."""
    ts = TapeSet(spark, tables_dir)
    ts.curated("oil_production", "lease_operators", "wells")
    return reports.build_production_violations(ts.oil_production, ts.lease_operators, ts.lease_county, ts.districts)


def production_by_lease(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time oil production per lease with district, operator and county."""
    ts = TapeSet(spark, tables_dir)
    ts.curated("oil_production", "lease_operators", "wells")
    return reports.build_production_by_lease(ts.oil_production, ts.lease_operators, ts.lease_county, ts.districts)


def production_by_month_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly oil production totals per district."""
    ts = TapeSet(spark, tables_dir)
    return reports.build_production_by_month_district(ts.oil_production, ts.districts)


def wells_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well rows with district, operator, county and map label."""
    return TapeSet(spark, tables_dir).wells_enriched


def wells_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.wells_by_county(TapeSet(spark, tables_dir).wells)


def wells_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = TapeSet(spark, tables_dir)
    return reports.wells_by_district(ts.wells, ts.districts)


def wells_by_completion_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.wells_by_completion_year(TapeSet(spark, tables_dir).wells)


def wells_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.wells_by_status(TapeSet(spark, tables_dir).wells)


def wells_by_depth_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.wells_by_depth_band(TapeSet(spark, tables_dir).wells)


def wells_by_land_water(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.wells_by_land_water(TapeSet(spark, tables_dir).wells)


def wells_by_lease(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = TapeSet(spark, tables_dir)
    ts.curated("wells", "lease_operators")
    return reports.wells_by_lease(ts.wells, ts.lease_operators, ts.districts)


def largest_leases(spark: SparkSession, tables_dir: str, n: int = 25) -> DataFrame:
    """The ``n`` leases with the most wells, with their district and operator; ties by lease id."""
    return first_rows(wells_by_lease(spark, tables_dir), n, F.desc("wells"), "lease_id")


def well_map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.well_map_points(TapeSet(spark, tables_dir).wells_enriched)


# Hierarchy stamping --------------------------------------------------------------------------------


def stamp_production_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every production record with the lease and month it belongs to."""
    return ingest.stamp_production_records(read_records(spark, tables_dir, "production_tape"), keep=catalog.keeper(fresh_folder(spark, "production-keys")))


def stamp_wellbore_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every wellbore record with the API number of its well."""
    return ingest.stamp_wellbore_records(read_records(spark, tables_dir, "wellbore_tape"), keep=catalog.keeper(fresh_folder(spark, "wellbore-keys")))


def orphan_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the hierarchical tapes that lack a parent key their type needs."""
    prod = stamp_production_records(spark, tables_dir)
    rtype = F.col("record_type")
    missing_prod = (
        F.when((rtype != F.lit("01")) & F.col("lease_nbr").isNull(), F.lit("lease"))
        .when(
            ~rtype.isin("01", "02", *ingest.PRODUCTION_LEASE_ONLY_TYPES) & F.col("rpt_cycle_key_yymm").isNull(),
            F.lit("month"),
        )
    )
    well = stamp_wellbore_records(spark, tables_dir)
    missing_well = F.when((rtype != F.lit("01")) & F.col("api_number").isNull(), F.lit("well"))
    columns = ["tape", "source_file", "record_index", "record_type", "missing"]
    orphans_prod = prod.select(F.lit("production_tape").alias("tape"), "source_file", "record_index", "record_type", missing_prod.alias("missing"))
    orphans_well = well.select(F.lit("wellbore_tape").alias("tape"), "source_file", "record_index", "record_type", missing_well.alias("missing"))
    return orphans_prod.unionByName(orphans_well).where(F.col("missing").isNotNull()).select(*columns)


# Decoded tables ------------------------------------------------------------------------------------


def _decoded(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return profiles.decoded(TapeSet(spark, tables_dir, gate=False, keep=False), name)


def production_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decoded(spark, tables_dir, "production_roots")


def production_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decoded(spark, tables_dir, "production_cycles")


def production_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decoded(spark, tables_dir, "production_reports")


def previous_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decoded(spark, tables_dir, "previous_reports")


def lease_register_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decoded(spark, tables_dir, "lease_register_roots")


def organizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decoded(spark, tables_dir, "organizations")


def wellbore_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decoded(spark, tables_dir, "wellbore_roots")


def wellbore_completions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decoded(spark, tables_dir, "wellbore_completions")


def wellbore_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decoded(spark, tables_dir, "wellbore_locations")


# Ingestion with staging ----------------------------------------------------------------------------


def _ingest_and_stage(spark: SparkSession, tables_dir: str, tape_name: str) -> DataFrame:
    folder = fresh_folder(spark, f"ingest-{tape_name}")
    ing = ingest.INGESTS[tape_name](read_records(spark, tables_dir, tape_name), keep=catalog.keeper(f"{folder}/tape"))
    database = "tape_stage"
    catalog.ensure_database(spark, database, folder)
    census = "production_key_counts" if tape_name == "production_tape" else f"{tape_name}_key_counts"
    catalog.write_tables(dict(ing.tables) | {census: ing.census}, database, folder)
    return spark.read.schema(ing.census.schema).parquet(f"{folder}/{census}").orderBy(F.desc("count"), "key")


def ingest_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census of the production tape; its four decoded tables are written to the staging database."""
    return _ingest_and_stage(spark, tables_dir, "production_tape")


def ingest_lease_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_and_stage(spark, tables_dir, "lease_register_tape")


def ingest_organizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_and_stage(spark, tables_dir, "organization_tape")


def ingest_wellbores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_and_stage(spark, tables_dir, "wellbore_tape")


def scan_record_prefix(spark: SparkSession, tables_dir: str, n: int = PREFIX_RECORDS) -> DataFrame:
    """The first ``n`` records of every lease-register volume, by position.

    The position filter reaches the Parquet scan, which skips row groups whose
    record_index statistics lie beyond the prefix.
    """
    return read_records(spark, tables_dir, "lease_register_tape").where(F.col("record_index") < F.lit(n))


# Refreshes -----------------------------------------------------------------------------------------


def refresh_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh into a fresh run folder; one row per published relation."""
    return refresh.refresh_all(spark, tables_dir)


def refresh_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the tables, then create the four views and count what each yields."""
    targets = refresh.default_targets(spark)
    refresh.refresh_all(spark, tables_dir, targets, with_views=False)
    return refresh.refresh_views(spark, targets)


# Validation ----------------------------------------------------------------------------------------


def _enforced(spark: SparkSession, report: DataFrame, label: str) -> DataFrame:
    rows = quality.enforce(report, label=label)
    return spark.createDataFrame(rows, quality.REPORT_SCHEMA)


def _raw_validation(spark: SparkSession, tables_dir: str, tape_name: str) -> DataFrame:
    ts = TapeSet(spark, tables_dir, gate=False)
    return _enforced(spark, ts.raw_report(tape_name), tape_name)


def validate_production_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_validation(spark, tables_dir, "production_tape")


def validate_lease_register_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_validation(spark, tables_dir, "lease_register_tape")


def validate_organizations_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_validation(spark, tables_dir, "organization_tape")


def validate_wellbores_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_validation(spark, tables_dir, "wellbore_tape")


def _curated_validation(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Checks a curated table as it is published, once the raw contracts that gate it hold."""
    ts = TapeSet(spark, tables_dir)
    ts.gate_raw(*CURATED_SOURCES[name])
    return _enforced(spark, quality.quality_report(ts.build(name), CURATED_CONTRACTS[name]), name)


def validate_oil_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _curated_validation(spark, tables_dir, "oil_production")


def validate_lease_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _curated_validation(spark, tables_dir, "lease_operators")


def validate_wells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _curated_validation(spark, tables_dir, "wells")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eleven contracts in one report; raises once if any hard rule fails."""
    ts = TapeSet(spark, tables_dir, gate=False)
    parts = [ts.raw_report(t) for t in contracts.RAW_CONTRACTS]
    parts += [
        quality.quality_report(ts.oil_production, contracts.OIL_PRODUCTION),
        quality.quality_report(ts.lease_operators, contracts.LEASE_OPERATORS),
        quality.quality_report(ts.wells, contracts.WELLS),
    ]
    return _enforced(spark, quality.combined_report(parts), "quality report")


def quality_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and value that breaks a rule of the eleven contracts; never raises for them.

    Raw rows are named by file and position, curated rows by their key.
    """
    ts = TapeSet(spark, tables_dir, gate=False)
    position = F.concat_ws(":", "source_file", "record_index")
    parts = [
        quality.failing_rows(ts.ingested(tape).tables[c.table], c, position)
        for tape, raw in contracts.RAW_CONTRACTS.items()
        for c in raw
    ]
    for name, contract in CURATED_CONTRACTS.items():
        rows = ts.build(name)
        key = next(r.columns for r in contract.rules if r.rule == "unique")
        parts.append(quality.failing_rows(rows, contract, quality.joined_text(rows, key)))
    return quality.combined_report(parts)


# Leases and operators over time --------------------------------------------------------------------


def production_month_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, leases with and without a report, over the production tape and its later deliveries."""
    keep = catalog.keeper(fresh_folder(spark, "completeness"))
    tapes = [
        ingest.ingest_production(read_records(spark, tables_dir, t), keep=lambda df, name, tape=t: keep(df, f"{tape}/{name}")).tables
        for t in ("production_tape", "production_update_tape")
    ]
    cycles, reported = (tapes[0][t].unionByName(tapes[1][t]) for t in ("cycle", "production"))
    return history.build_month_completeness(cycles, reported)


def production_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lease-month beside a year earlier, its trailing twelve months and its total to date."""
    return history.build_production_trends(TapeSet(spark, tables_dir).oil_production)


def report_filing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and how often the report of each lease-month was posted."""
    tables = TapeSet(spark, tables_dir, gate=False).production.tables
    return history.build_filing_history(tables["production"], tables["prev_production"])


def operator_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operators by leases, wells, production, overproduced lease-months and idle wells."""
    ts = TapeSet(spark, tables_dir)
    built = ts.curated("oil_production", "lease_operators", "wells")
    return history.build_operator_scorecard(built["oil_production"], built["lease_operators"], built["wells"])


# Reports for field offices and planners ------------------------------------------------------------


def overproduction_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each lease stayed overproduced without a break."""
    ts = TapeSet(spark, tables_dir)
    built = ts.curated("oil_production", "lease_operators")
    return field_reports.build_overproduction_runs(built["oil_production"], built["lease_operators"])


def decline_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lease's production decline and its expected volume over the next twelve months."""
    return field_reports.build_decline_forecast(TapeSet(spark, tables_dir).oil_production)


def production_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly oil and gas production per county."""
    built = TapeSet(spark, tables_dir).curated("oil_production", "wells")
    return field_reports.build_production_by_county(built["oil_production"], built["wells"])


def production_nowcast(spark: SparkSession, tables_dir: str, as_of: datetime.date = datetime.date(2026, 8, 31)) -> DataFrame:
    """What recent months will total once late production reports are in, as known on ``as_of``."""
    return field_reports.build_production_nowcast(production_reports(spark, tables_dir), as_of)


def orphan_wells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Idle unplugged wells whose operator is not active."""
    built = TapeSet(spark, tables_dir).curated("oil_production", "lease_operators", "wells")
    return field_reports.build_orphan_wells(built["wells"], built["lease_operators"], built["oil_production"])


def well_spacing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every mapped oil well, the wells within a mile and the nearest of them."""
    return field_reports.build_well_spacing(TapeSet(spark, tables_dir).wells)


# Publishing for the warehouse ----------------------------------------------------------------------


def publish_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the production fact and its four dimensions; returns the fact joined to them.

    Raises when a key of the fact does not find exactly one member.
    """
    ts = TapeSet(spark, tables_dir)
    built = ts.curated("oil_production", "lease_operators", "wells")
    tables = star_schema.build_star_schema(built["oil_production"], built["lease_operators"], ts.lease_county, ts.districts)
    folder = fresh_folder(spark, "star-schema")
    database = refresh.RefreshTargets(folder).warehouse_database
    catalog.ensure_database(spark, database, f"{folder}/warehouse")
    stored = {name: catalog.written(rows, f"{folder}/checked/{name}") for name, rows in tables.items()}
    unresolved = {name: n for name, n in star_schema.unresolved_keys(stored).items() if n}
    if unresolved:
        raise ValueError(f"keys of fact_production without exactly one member: {unresolved}")
    catalog.write_tables(stored, database, f"{folder}/warehouse")
    return star_schema.joined_fact(stored)


def ingest_to_parquet_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes oil_production by report month, then replaces the months that later deliveries touch."""
    ts = TapeSet(spark, tables_dir)
    folder = fresh_folder(spark, "production-by-month")
    catalog.ensure_database(spark, "tape_monthly", folder)
    table = deliveries.MonthlyTable(spark, "tape_monthly", "oil_production", folder)
    table.create(ts.oil_production)
    checked = deliveries.check_deliveries(read_records(spark, tables_dir, "production_update_tape"))
    for r in checked.rejected.toLocalIterator():
        logger.warning("delivery %s set aside: %s", r["source_file"], r["reason"])
    table.upsert(catalog.written(deliveries.latest_rows(checked.rows), f"{folder}/delivered"))
    return table.read()


def refresh_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes production with its lease and district totals, then keeps all three current delivery by delivery."""
    ts = TapeSet(spark, tables_dir)
    tables = CurrentProduction(spark, "tape_current", fresh_folder(spark, "current-production"))
    tables.publish(ts.oil_production)
    return tables.apply_deliveries(read_records(spark, tables_dir, "production_update_tape"))


# Profiles ------------------------------------------------------------------------------------------


def _profile(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(TapeSet(spark, tables_dir, gate=False))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


audit_record_counts = _profile(profiles.audit_record_counts)
profile_nulls = _profile(profiles.profile_nulls)
profile_placeholders = _profile(profiles.profile_placeholders)
profile_value_ranges = _profile(profiles.profile_value_ranges)
profile_frequencies = _profile(profiles.profile_frequencies)
profile_duplicates = _profile(profiles.profile_duplicates)
profile_invalid_values = _profile(profiles.profile_invalid_values)
profile_raw_fields = _profile(profiles.profile_raw_fields)
completions_per_decade = _profile(profiles.completions_per_decade)
coordinate_coverage = _profile(profiles.coordinate_coverage)
wells_per_lease = _profile(profiles.wells_per_lease)
depth_percentiles = _profile(profiles.depth_percentiles)
depth_percentiles_approx = _profile(profiles.depth_percentiles_approx)


def key_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-tape key figures over decoded and curated tables (curated ones gated)."""
    return profiles.key_consistency(TapeSet(spark, tables_dir))


