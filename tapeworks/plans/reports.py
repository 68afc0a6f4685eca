"""Reporting relations over the curated tables: the four views and well breakdowns.

Aggregations run before joins wherever the joined keys are unique, so sums
are computed on the fact table alone and the enrichment joins see one row per
group. The 14-row district lookup is broadcast (its size is fixed); the other
dimensions are left to the planner and adaptive execution, which also splits
skewed join partitions such as a lease holding a large share of all wells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.functions.strings import county_fips, decimal_label, lease_id


def _districts_by_code(districts: DataFrame) -> DataFrame:
    return F.broadcast(districts.select("district_code", "district_name"))


def build_lease_county(wells: DataFrame) -> DataFrame:
    """One county per lease: the smallest non-null county code in text order."""
    return (
        wells.where(F.col("county_code").isNotNull())
        .groupBy("lease_id")
        .agg(F.min("county_code").alias("county_code"))
    )


def build_production_violations(
    oil_production: DataFrame,
    lease_operators: DataFrame,
    lease_county: DataFrame,
    districts: DataFrame,
) -> DataFrame:
    """Every overproducing lease-month, enriched, largest overproduction first."""
    over = oil_production.where(F.col("present_oil_status_bbl") > 0).select(
        lease_id("district_code", "lease_nbr").alias("lease_id"),
        "rrc_district_id",
        "report_month",
        "oil_production_bbl",
        "oil_allowable_cycle_bbls",
        F.col("present_oil_status_bbl").alias("cumulative_overproduction_bbl"),
        F.try_divide(F.col("oil_production_bbl"), F.col("oil_allowable_cycle_bbls"))
        .cast("double")
        .alias("allowable_utilization_ratio"),
    )
    names = F.broadcast(districts.select("rrc_district_id", "district_name"))
    operators = lease_operators.select("lease_id", "operator_number", "organization_name")
    joined = (
        over.join(names, "rrc_district_id", "left")
        .join(operators, "lease_id", "left")
        .join(lease_county, "lease_id", "left")
    )
    return joined.select(
        "lease_id",
        "rrc_district_id",
        "district_name",
        "operator_number",
        "organization_name",
        "county_code",
        county_fips("county_code").alias("county_fips"),
        "report_month",
        "oil_production_bbl",
        "oil_allowable_cycle_bbls",
        "cumulative_overproduction_bbl",
        "allowable_utilization_ratio",
    ).orderBy(F.desc("cumulative_overproduction_bbl"))


def build_production_by_lease(
    oil_production: DataFrame,
    lease_operators: DataFrame,
    lease_county: DataFrame,
    districts: DataFrame,
) -> DataFrame:
    """All-time oil per lease, summed before the enrichment joins."""
    totals = oil_production.groupBy("district_code", "lease_nbr").agg(
        F.sum("oil_production_bbl").cast("long").alias("total_oil_production_bbl")
    )
    keyed = totals.select(
        lease_id("district_code", "lease_nbr").alias("lease_id"), "district_code", "total_oil_production_bbl"
    )
    operators = lease_operators.select("lease_id", "operator_number", "organization_name")
    joined = (
        keyed.join(_districts_by_code(districts), "district_code", "left")
        .join(operators, "lease_id", "left")
        .join(lease_county, "lease_id", "left")
    )
    return joined.select(
        "lease_id",
        "district_code",
        "district_name",
        "operator_number",
        "organization_name",
        "county_code",
        county_fips("county_code").alias("county_fips"),
        "total_oil_production_bbl",
    ).orderBy("lease_id", "district_code")


def build_production_by_month_district(oil_production: DataFrame, districts: DataFrame) -> DataFrame:
    """Monthly oil totals per district code (never per name: two districts share one)."""
    totals = oil_production.groupBy("report_month", "district_code").agg(
        F.sum("oil_production_bbl").cast("long").alias("total_oil_production_bbl")
    )
    return (
        totals.join(_districts_by_code(districts), "district_code", "left")
        .select("report_month", "district_code", "district_name", "total_oil_production_bbl")
        .orderBy("report_month", "district_code")
    )


def lat_long_label(latitude: str = "latitude", longitude: str = "longitude") -> F.Column:
    """'lat,lon' with each number rounded to 7 decimals and trailing zeros removed."""
    both = F.col(latitude).isNotNull() & F.col(longitude).isNotNull()
    return F.when(both, F.concat(decimal_label(F.col(latitude)), F.lit(","), decimal_label(F.col(longitude))))


def build_wells_enriched(wells: DataFrame, lease_operators: DataFrame, districts: DataFrame) -> DataFrame:
    """Well-grain reporting rows with district, operator, county code and map label."""
    operators = lease_operators.select("lease_id", "operator_number", "organization_name")
    joined = wells.join(_districts_by_code(districts), "district_code", "left").join(operators, "lease_id", "left")
    return joined.select(
        "api_number",
        "lease_id",
        "district_code",
        "district_name",
        "operator_number",
        "organization_name",
        "well_nbr",
        "county_code",
        county_fips("county_code").alias("county_fips"),
        "latitude",
        "longitude",
        lat_long_label().alias("lat_long"),
        "orig_compl_year",
        "total_depth_ft",
        "is_active",
        "is_plugged",
        "water_land_code",
    )


# Dashboard breakdowns of the wells ---------------------------------------------------------------


def wells_by_county(wells: DataFrame) -> DataFrame:
    return wells.groupBy("county_code").agg(F.count(F.lit(1)).alias("wells")).select(
        "county_code", county_fips("county_code").alias("county_fips"), "wells"
    )


def wells_by_district(wells: DataFrame, districts: DataFrame) -> DataFrame:
    """Wells per district code, counted before the name is looked up."""
    counts = wells.groupBy("district_code").agg(F.count(F.lit(1)).alias("wells"))
    return counts.join(_districts_by_code(districts), "district_code", "left").select("district_code", "district_name", "wells")


def wells_by_completion_year(wells: DataFrame) -> DataFrame:
    return wells.groupBy("orig_compl_year").agg(F.count(F.lit(1)).alias("wells"))


def wells_by_status(wells: DataFrame) -> DataFrame:
    return wells.groupBy("is_active", "is_plugged").agg(F.count(F.lit(1)).alias("wells"))


def wells_by_depth_band(wells: DataFrame, band_ft: int = 1000) -> DataFrame:
    band = (F.floor(F.col("total_depth_ft") / F.lit(band_ft)) * F.lit(band_ft)).cast("int")
    return wells.groupBy(band.alias("band_start_ft")).agg(F.count(F.lit(1)).alias("wells"))


def wells_by_land_water(wells: DataFrame) -> DataFrame:
    return wells.groupBy("water_land_code").agg(F.count(F.lit(1)).alias("wells"))


def wells_by_lease(wells: DataFrame, lease_operators: DataFrame, districts: DataFrame) -> DataFrame:
    """Wells per lease with its district name and operator.

    Wells are counted first, combined before the shuffle, so that the joins see
    one row per lease even if one lease holds a large share of all wells.
    """
    counts = wells.groupBy("lease_id", "district_code").agg(F.count(F.lit(1)).alias("wells"))
    operators = lease_operators.select("lease_id", "operator_number", "organization_name")
    named = counts.join(_districts_by_code(districts), "district_code", "left").join(operators, "lease_id", "left")
    return named.select("lease_id", "district_name", "operator_number", "organization_name", "wells")


def well_map_points(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("lat_long").isNotNull()).select(
        "api_number",
        "lease_id",
        "operator_number",
        "organization_name",
        "county_fips",
        "latitude",
        "longitude",
        "lat_long",
    )
