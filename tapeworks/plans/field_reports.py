"""Reports for field offices and planners: overproduction, decline, counties, late reports, orphaned and crowded wells."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.functions.strings import county_fips, lease_id
from tapeworks.operators.nearby import count_neighbours
from tapeworks.plans.curated import report_month
from tapeworks.plans.history import POSSIBLE_MONTH, posted_on

#: With fewer months of production a lease shows no trend.
MONTHS_FOR_TREND = 6
FORECAST_MONTHS = 12
MILE_M = 1609.344


def month_number(date: Column | str) -> Column:
    """Calendar months since January 2000."""
    return (F.year(date) - 2000) * 12 + F.month(date) - 1


def _by_lease(oil_production: DataFrame, *columns: str) -> DataFrame:
    return oil_production.select(lease_id("district_code", "lease_nbr").alias("lease_id"), *columns)


def build_overproduction_runs(oil_production: DataFrame, lease_operators: DataFrame) -> DataFrame:
    """One row per unbroken series of months in which a lease is overproduced.

    Within a lease, a month's number less its place among the overproduced months is the
    same throughout a series. The lease's latest month is found in the same grouping.
    """
    rows = _by_lease(oil_production, "report_month", "present_oil_status_bbl")
    over = F.col("present_oil_status_bbl") > 0
    rows = rows.withColumn("latest", F.max("report_month").over(Window.partitionBy("lease_id"))).where(over)
    place = F.row_number().over(Window.partitionBy("lease_id").orderBy("report_month"))
    runs = rows.withColumn("run", month_number("report_month") - place).groupBy("lease_id", "run").agg(
        F.min("report_month").alias("first_month"),
        F.max("report_month").alias("last_month"),
        F.count(F.lit(1)).alias("months"),
        F.max("present_oil_status_bbl").alias("peak_overproduction_bbl"),
        (F.max("report_month") == F.max("latest")).alias("is_ongoing"),
    )
    operators = lease_operators.select("lease_id", "operator_number", "organization_name")
    return runs.join(operators, "lease_id", "left").select(
        "lease_id", "operator_number", "organization_name", "first_month", "last_month", "months", "peak_overproduction_bbl", "is_ongoing"
    )


def build_decline_forecast(oil_production: DataFrame) -> DataFrame:
    """Each lease's monthly decline and its expected volume over the next twelve months.

    A least-squares line through the logarithms of the monthly volumes. Spark merges the
    sums behind it, so that a lease needs no window and no sorting.
    """
    rows = _by_lease(oil_production.where("oil_production_bbl > 0"), "report_month", "oil_production_bbl")
    month, volume = month_number("report_month").cast("double"), F.log("oil_production_bbl")
    fits = rows.groupBy("lease_id").agg(
        F.count(F.lit(1)).alias("fitted_months"),
        F.max("report_month").alias("last_producing_month"),
        F.regr_slope(volume, month).alias("slope"),
        F.regr_intercept(volume, month).alias("start"),
    )
    ahead = sum(F.exp(F.col("start") + F.col("slope") * (month_number("last_producing_month") + k)) for k in range(1, FORECAST_MONTHS + 1))
    trend = F.col("fitted_months") >= MONTHS_FOR_TREND
    return fits.select(
        "lease_id",
        "fitted_months",
        "last_producing_month",
        F.when(trend, F.exp("slope")).alias("monthly_factor"),
        F.when(trend, ahead).alias("forecast_12m_bbl"),
    )


def build_production_by_county(oil_production: DataFrame, wells: DataFrame) -> DataFrame:
    """Monthly volumes per county; a lease's volumes are shared evenly among its wells.

    Wells are counted per lease and county first, so that the join makes one row per
    county of a lease. Leases without wells count for the null county.
    """
    counties = wells.groupBy("lease_id", "county_code").agg(F.count(F.lit(1)).alias("wells"))
    counties = counties.groupBy("lease_id").agg(F.sum("wells").alias("of"), F.collect_list(F.struct("county_code", "wells")).alias("counties"))
    volumes = ["oil_production_bbl", "casinghead_gas_mcf"]
    shares = _by_lease(oil_production, "report_month", *volumes).join(counties, "lease_id", "left")
    shares = shares.select("report_month", *volumes, "of", F.explode_outer("counties").alias("county"))
    share = F.coalesce(F.col("county.wells") / F.col("of"), F.lit(1.0))
    months = shares.groupBy("report_month", F.col("county.county_code").alias("county_code")).agg(
        F.count(F.lit(1)).alias("leases"), *[F.sum(F.col(v) * share).alias(v) for v in volumes]
    )
    return months.select("report_month", "county_code", county_fips("county_code").alias("county_fips"), "leases", *volumes)


def build_production_nowcast(reports: DataFrame, as_of: datetime.date) -> DataFrame:
    """What recent months will total once late reports are in, judged by how late earlier ones were.

    Everything is first summed per month and delay, a table that only time makes longer.
    The factor for k months is the growth of known volumes from delay k to delay k + 1,
    over all months older than k.
    """
    months_between = lambda a, b: month_number(a) - month_number(b)
    yymm = F.col("rpt_cycle_key_yymm")
    posted = posted_on(F.col("posting_year"), F.col("posting_month"), F.col("posting_day"))
    volume = F.coalesce(F.col("oil_production_bbl").cast("long"), F.lit(0))
    taken = reports.where(yymm.rlike(POSSIBLE_MONTH)).select(report_month(yymm).alias("report_month"), posted.alias("posted"), volume.alias("volume"))
    taken = taken.where(F.col("posted").isNotNull()).withColumn("age_months", months_between(F.lit(as_of), F.col("report_month"))).where("age_months >= 0")
    delay = F.greatest(months_between(F.col("posted"), F.col("report_month")), F.lit(0))
    known = F.when(F.col("posted") <= F.lit(as_of), F.col("volume")).otherwise(0)
    delays = taken.groupBy("report_month", "age_months", delay.alias("delay")).agg(F.sum(known).alias("known"), F.sum("volume").alias("final"))

    # A volume with delay d counts for the factors k from d - 1 on, up to the month's age.
    first = F.greatest(F.col("delay") - 1, F.lit(0))
    reached = delays.where((first < F.col("age_months")) & (F.col("known") != 0))
    reached = reached.select("delay", "known", F.explode(F.sequence(first, F.col("age_months") - 1)).alias("k"))
    growth = reached.groupBy("k").agg(F.sum("known").alias("later"), F.sum(F.when(F.col("delay") <= F.col("k"), F.col("known")).otherwise(0)).alias("sooner"))
    factor = F.when(F.col("sooner") != 0, F.col("later") / F.col("sooner")).otherwise(1.0)
    factors = growth.agg(F.sort_array(F.collect_list(F.struct("k", factor.alias("factor")))).alias("factors"))

    months = delays.groupBy("report_month", "age_months").agg(F.sum("known").alias("reported_bbl"), F.sum("final").alias("final_bbl"))
    still = F.filter("factors", lambda f: f["k"] >= F.col("age_months"))
    grown = F.aggregate(still, F.lit(1.0), lambda all_, f: all_ * f["factor"])
    estimated = (F.col("reported_bbl") * grown).alias("estimated_bbl")
    return months.join(F.broadcast(factors)).select("report_month", "age_months", "reported_bbl", estimated, "final_bbl")


def build_orphan_wells(wells: DataFrame, lease_operators: DataFrame, oil_production: DataFrame) -> DataFrame:
    """Idle unplugged wells whose lease has no active operator, with the lease's last month of production."""
    operators = lease_operators.select("lease_id", "operator_number", "organization_name", "p5_status")
    idle = wells.where(~F.col("is_active") & ~F.col("is_plugged")).join(operators, "lease_id", "left")
    orphans = idle.where(~F.col("p5_status").eqNullSafe(F.lit("A")))
    produced = _by_lease(oil_production.where("oil_production_bbl > 0"), "report_month")
    produced = produced.groupBy("lease_id").agg(F.max("report_month").alias("last_producing_month"))
    return orphans.join(produced, "lease_id", "left").select(
        "api_number", "lease_id", "county_code", "latitude", "longitude", "total_depth_ft",
        "operator_number", "organization_name", "p5_status", "last_producing_month",
    )


def build_well_spacing(wells: DataFrame, distance_m: float = MILE_M) -> DataFrame:
    """Every mapped well with the number of wells within ``distance_m`` and the nearest of them."""
    mapped = wells.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    counted = count_neighbours(mapped.select("api_number", "lease_id", "latitude", "longitude"), "api_number", "lease_id", distance_m)
    return counted.select(
        "api_number",
        "lease_id",
        "neighbours",
        F.col("other_group_neighbours").alias("other_lease_neighbours"),
        F.col("nearest_id").alias("nearest_api_number"),
        "nearest_m",
    )
