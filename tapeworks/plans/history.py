"""Reports that follow leases and operators over time: trends, filing, completeness, scorecards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.functions.strings import lease_id
from tapeworks.plans.curated import MONTH_KEYS

POSSIBLE_MONTH = r"^[0-9]{2}(0[1-9]|1[0-2])$"


def build_month_completeness(cycles: DataFrame, reports: DataFrame) -> DataFrame:
    """Per stored month: leases with a cycle, with and without a report, and reports without a cycle.

    Cycles and reports that lack a lease or month share the row of the null
    month. Everything is counted per lease-month first, so one grouping pairs
    cycles and reports without a join, and a key with very many rows is
    combined before the shuffle.
    """
    keyed = F.col("district_code").isNotNull() & F.col("lease_nbr").isNotNull() & F.col("rpt_cycle_key_yymm").isNotNull()
    keys = [F.when(keyed, F.col(k)).alias(k) for k in MONTH_KEYS]
    rows = cycles.select(*keys, F.lit(1).alias("cycle"), F.lit(0).alias("report")).unionByName(
        reports.select(*keys, F.lit(0).alias("cycle"), F.lit(1).alias("report"))
    )
    months = rows.groupBy(*MONTH_KEYS).agg(F.max("cycle").alias("cycle"), F.sum("report").alias("reports"))
    has_cycle = F.col("rpt_cycle_key_yymm").isNotNull() & (F.col("cycle") == 1)
    return months.groupBy("rpt_cycle_key_yymm").agg(
        F.count_if(has_cycle).alias("cycle_leases"),
        F.count_if(has_cycle & (F.col("reports") > 0)).alias("reported_leases"),
        F.count_if(has_cycle & (F.col("reports") == 0)).alias("leases_without_report"),
        F.sum("reports").alias("reports"),
        F.sum(F.when(has_cycle, 0).otherwise(F.col("reports"))).alias("reports_without_cycle"),
    )


def build_production_trends(oil_production: DataFrame) -> DataFrame:
    """Each lease-month beside the year before, its trailing twelve months and its total to date.

    The windows range over calendar months, so missing months are gaps. All of
    them share one partitioning by lease, which holds one row per month.
    """
    month_number = F.year("report_month") * 12 + F.month("report_month")
    lease = Window.partitionBy("lease_id").orderBy("__month")
    year = lease.rangeBetween(-11, 0)
    volume = F.col("oil_production_bbl")
    rows = oil_production.select(
        lease_id("district_code", "lease_nbr").alias("lease_id"),
        "report_month",
        "oil_production_bbl",
        month_number.alias("__month"),
    )
    return rows.select(
        "lease_id",
        "report_month",
        "oil_production_bbl",
        F.max(volume).over(lease.rangeBetween(-12, -12)).alias("year_ago_bbl"),
        F.sum(volume).over(year).alias("trailing_12m_bbl"),
        F.count(F.lit(1)).over(year).alias("trailing_12m_months"),
        F.sum(volume).over(lease.rangeBetween(Window.unboundedPreceding, 0)).alias("to_date_bbl"),
    ).select(
        "lease_id",
        "report_month",
        "oil_production_bbl",
        "year_ago_bbl",
        F.try_divide(volume.cast("double"), F.col("year_ago_bbl").cast("double")).alias("year_ratio"),
        "trailing_12m_bbl",
        "trailing_12m_months",
        "to_date_bbl",
    )


def posted_on(year: Column, month: Column, day: Column) -> Column:
    """The posting date, or null when it is impossible or lies in the unset year 0000."""
    written = F.concat_ws("-", year, month, day)
    return F.when(written.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (year != "0000"), written.try_cast("date"))


def build_filing_history(reports: DataFrame, previous_reports: DataFrame) -> DataFrame:
    """Per reported lease-month: its distinct postings, the first and last date, and the days filing took.

    Previous postings of lease-months without a current report are left out.
    Equal postings are merged by a first grouping, which also brings current
    and previous ones together without a join.
    """
    parts = ["posting_year", "posting_month", "posting_day", "batch_number", "item_number"]
    current = reports.select(
        *MONTH_KEYS, *parts, F.lit(True).alias("current"), (F.col("corrected_report_flag") == "Y").alias("corrected")
    )
    earlier = previous_reports.select(
        *MONTH_KEYS, *[F.col(f"prev_{p}").alias(p) for p in parts], F.lit(False).alias("current"), F.lit(False).alias("corrected")
    )
    keyed = current.unionByName(earlier).dropna(subset=MONTH_KEYS)
    postings = keyed.groupBy(*MONTH_KEYS, *parts).agg(
        F.bool_or("current").alias("current"), F.bool_or("corrected").alias("corrected")
    )
    posted = posted_on(F.col("posting_year"), F.col("posting_month"), F.col("posting_day"))
    months = postings.groupBy(*MONTH_KEYS).agg(
        F.count(F.lit(1)).alias("postings"),
        F.min(posted).alias("first_posted"),
        F.max(posted).alias("last_posted"),
        F.bool_or("current").alias("current"),
        F.coalesce(F.bool_or("corrected"), F.lit(False)).alias("is_corrected"),
    )
    yymm = F.col("rpt_cycle_key_yymm")
    first_day = F.concat(F.lit("20"), F.substring(yymm, 1, 2), F.lit("-"), F.substring(yymm, 3, 2), F.lit("-01"))
    month_end = F.when(yymm.rlike(POSSIBLE_MONTH), F.last_day(first_day.try_cast("date")))
    return months.where("current").select(
        *MONTH_KEYS,
        "postings",
        "first_posted",
        "last_posted",
        F.datediff("first_posted", month_end).alias("days_to_first_posting"),
        "is_corrected",
    )


def build_operator_scorecard(oil_production: DataFrame, lease_operators: DataFrame, wells: DataFrame) -> DataFrame:
    """Leases, wells, production, overproduced lease-months and idle wells per operator.

    Leases without an operator form one group with a null operator. The three
    tables are stacked and summed per lease, then per operator, so a lease
    with very many wells is combined before each shuffle.
    """
    operator = ["operator_number", "organization_name", "p5_status"]
    figures = ["wells", "idle_wells", "oil_production_bbl", "casinghead_gas_mcf", "overproduced_lease_months"]
    production = oil_production.select(
        lease_id("district_code", "lease_nbr").alias("lease_id"),
        (F.col("oil_production_bbl") > 0).alias("producing"),
        "oil_production_bbl",
        "casinghead_gas_mcf",
        F.when(F.col("present_oil_status_bbl") > 0, 1).otherwise(0).alias("overproduced_lease_months"),
    )
    drilled = wells.select(
        "lease_id", F.lit(1).alias("wells"), F.when(~F.col("is_active") & ~F.col("is_plugged"), 1).otherwise(0).alias("idle_wells")
    )
    rows = lease_operators.select("lease_id", *operator)
    rows = rows.unionByName(production, allowMissingColumns=True).unionByName(drilled, allowMissingColumns=True)
    leases = rows.groupBy("lease_id").agg(
        *[F.max(c).alias(c) for c in operator], F.bool_or("producing").alias("producing"), *[F.sum(c).alias(c) for c in figures]
    )
    totals = {c: F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in figures}
    return leases.groupBy("operator_number").agg(
        F.max("organization_name").alias("organization_name"),
        F.max("p5_status").alias("p5_status"),
        F.count(F.lit(1)).alias("leases"),
        F.count_if("producing").alias("producing_leases"),
        *[totals[c] for c in figures],
    )
