"""The three curated tables: oil production, lease operators and wells.

Builders take decoded tables as DataFrames and return lazily defined
DataFrames; gating and writing are the caller's business (see
:mod:`tapeworks.plans.refresh`). They accept the decoded tables with or
without ``source_file`` and ``record_index``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.functions.strings import flag_is, lease_id, pad_lease_number, padded_int
from tapeworks.plans.contracts import (
    FIRST_COMPLETION_YEAR,
    LAST_COMPLETION_YEAR,
    MAX_DEPTH_FT,
    MIN_DEPTH_FT,
)
from tapeworks.plans.tapes import district_id

MONTH_KEYS = ["district_code", "lease_nbr", "rpt_cycle_key_yymm"]

OIL_PRODUCTION_COLUMNS = [
    "district_code",
    "lease_nbr",
    "report_month",
    "oil_production_bbl",
    "casinghead_gas_mcf",
    "casinghead_gas_lift_mcf",
    "oil_allowable_cycle_bbls",
    "present_oil_status_bbl",
    "is_corrected_report",
    "is_filed_by_edi",
    "rrc_district_id",
]


def report_month(yymm: Column) -> Column:
    """YYMM to the first day of that month in year 2000 + YY.

    Under ANSI mode an impossible month (such as 2413) raises instead of
    silently producing a null.
    """
    year = F.lit(2000) + F.substring(yymm, 1, 2).cast("int")
    month = F.substring(yymm, 3, 2).cast("int")
    return F.make_date(year, month, F.lit(1))


def oil_production_rows(paired: DataFrame, *front: str) -> DataFrame:
    """Shape report-with-cycle rows as the lease-month fact table, after the columns ``front``."""
    return paired.select(
        *front,
        "district_code",
        "lease_nbr",
        report_month(F.col("rpt_cycle_key_yymm")).alias("report_month"),
        F.col("oil_production_bbl").cast("long"),
        F.col("casinghead_gas_mcf").cast("long"),
        F.col("casinghead_gas_lift_mcf").cast("long"),
        F.col("oil_allowable_cycle_bbls").cast("long"),
        F.col("present_oil_status_bbl").cast("long"),
        flag_is("corrected_report_flag", "Y").alias("is_corrected_report"),
        flag_is("filed_by_edi_flag", "Y").alias("is_filed_by_edi"),
        district_id(F.col("district_code")).alias("rrc_district_id"),
    )


def build_oil_production(production: DataFrame, cycle: DataFrame) -> DataFrame:
    """Lease-month fact table: each monthly report paired with its cycle.

    An inner equi-join on (district, lease, month): cycles with no report and
    reports with no cycle drop out, and null keys never match.
    """
    reports = production.select(
        *MONTH_KEYS,
        "oil_production_bbl",
        "casinghead_gas_mcf",
        "casinghead_gas_lift_mcf",
        "corrected_report_flag",
        "filed_by_edi_flag",
    )
    cycles = cycle.select(*MONTH_KEYS, "oil_allowable_cycle_bbls", "present_oil_status_bbl")
    return oil_production_rows(reports.join(cycles, MONTH_KEYS, "inner"))


def build_lease_operators(p4_root: DataFrame, organizations: DataFrame) -> DataFrame:
    """Oil leases with their current operator and the operator's organization.

    Gas leases are dropped before anything else. Per lease the lowest
    operator number in text order wins (a blank one included), computed as a
    partial-then-final ``min``. Organizations join on the operator number and
    are not deduplicated: a repeated operator number yields one row per
    organization, which the lease-operator contract rejects. The organization
    tape is one volume of bounded size, so the planner broadcasts it when its
    estimated size is under the broadcast threshold.
    """
    leases = (
        p4_root.where(F.col("oil_gas_code") == F.lit("O"))
        .groupBy("district_code", "lease_nbr")
        .agg(F.min("operator_number").alias("operator_number"))
    )
    orgs = organizations.select("operator_number", "organization_name", "p5_status")
    joined = leases.join(orgs, "operator_number", "left")
    return joined.select(
        "district_code",
        "lease_nbr",
        lease_id("district_code", "lease_nbr").alias("lease_id"),
        "operator_number",
        "organization_name",
        "p5_status",
    )


def _position_or_null(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string" if name == "source_file" else "long")


def build_wells(
    wells_root: DataFrame,
    completions: DataFrame,
    locations: DataFrame,
    last_year: int = LAST_COMPLETION_YEAR,
) -> DataFrame:
    """One cleaned row per oil well.

    Roots, oil completions and locations are brought together with a single
    grouping by ``api_number`` (one shuffle, partially aggregated on the map
    side) instead of two window rankings and two joins:

    * the primary oil completion is the minimum of
      ``(district, padded lease, untrimmed well number, file, position)``;
    * the location is the minimum of ``(county, file, position)``;
    * the root is the well's root row (API numbers are unique on roots).

    Wells without an oil completion are dropped; wells without a location get
    null coordinates and fall back to the root's county.
    """
    root_fields = [
        "res_cnty_code",
        "orig_compl_year",
        "total_depth",
        "plug_flag",
        "water_land_code",
    ]
    root = wells_root.select(
        "api_number",
        F.struct(*root_fields).alias("root"),
        F.lit(None).cast("struct<district_code:string,lease_nbr:string,well_nbr:string,source_file:string,record_index:bigint,active_inactive_code:string>").alias("completion"),
        F.lit(None).cast("struct<loc_county:string,source_file:string,record_index:bigint,latitude:double,longitude:double>").alias("location"),
    )
    oil = completions.where(F.col("oil_code") == F.lit("O"))
    completion = oil.select(
        "api_number",
        F.lit(None).cast(root.schema["root"].dataType).alias("root"),
        F.struct(
            F.col("district_code"),
            pad_lease_number(F.col("lease_nbr")).alias("lease_nbr"),
            F.col("well_nbr"),
            _position_or_null(oil, "source_file").alias("source_file"),
            _position_or_null(oil, "record_index").alias("record_index"),
            F.col("active_inactive_code"),
        ).alias("completion"),
        F.lit(None).cast(root.schema["location"].dataType).alias("location"),
    )
    location = locations.select(
        "api_number",
        F.lit(None).cast(root.schema["root"].dataType).alias("root"),
        F.lit(None).cast(root.schema["completion"].dataType).alias("completion"),
        F.struct(
            F.col("loc_county"),
            _position_or_null(locations, "source_file").alias("source_file"),
            _position_or_null(locations, "record_index").alias("record_index"),
            F.col("latitude").cast("double").alias("latitude"),
            F.col("longitude").cast("double").alias("longitude"),
        ).alias("location"),
    )
    per_well = (
        root.unionByName(completion)
        .unionByName(location)
        .groupBy("api_number")
        .agg(F.min("root").alias("r"), F.min("completion").alias("c"), F.min("location").alias("l"))
        .where(F.col("r").isNotNull() & F.col("c").isNotNull())
    )

    lat, lon = F.col("l.latitude"), F.col("l.longitude")
    real_point = ~((lat == F.lit(0.0)) & (lon == F.lit(0.0)))
    year = padded_int(F.col("r.orig_compl_year"))
    depth = padded_int(F.col("r.total_depth"))
    return per_well.select(
        F.col("api_number"),
        F.col("c.district_code").alias("district_code"),
        F.col("c.lease_nbr").alias("lease_nbr"),
        lease_id(F.col("c.district_code"), F.col("c.lease_nbr")).alias("lease_id"),
        F.trim(F.col("c.well_nbr")).alias("well_nbr"),
        flag_is(F.col("c.active_inactive_code"), "A").alias("is_active"),
        F.coalesce(F.col("l.loc_county"), F.col("r.res_cnty_code")).alias("county_code"),
        F.when(real_point, lat).alias("latitude"),
        F.when(real_point, lon).alias("longitude"),
        F.when(year.between(FIRST_COMPLETION_YEAR, last_year), year).alias("orig_compl_year"),
        F.when(depth.between(MIN_DEPTH_FT, MAX_DEPTH_FT), depth).alias("total_depth_ft"),
        flag_is(F.col("r.plug_flag"), "Y").alias("is_plugged"),
        F.col("r.water_land_code").alias("water_land_code"),
    )
