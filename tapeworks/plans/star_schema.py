"""The curated tables as a star schema: a lease-month production fact and four dimensions.

Surrogate keys are the bytes of the natural key read as one number (a lease's
district and number are eight one-byte characters). They need no counter, so
no task sees a whole dimension, they cannot collide, and a rerun gives the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = -1
MEASURES = ["oil_production_bbl", "casinghead_gas_mcf", "oil_allowable_cycle_bbls", "present_oil_status_bbl"]
DIMENSIONS = {"dim_lease": "lease_key", "dim_operator": "operator_key", "dim_district": "district_key", "dim_month": "month_key"}


def text_key(text: Column) -> Column:
    """Up to eight characters of the tapes' code page as a BIGINT, different for every text of one width."""
    return F.conv(F.hex(F.encode(text, "ISO-8859-1")), 16, -10).cast("bigint")


def _with_unknown(members: DataFrame, key: str) -> DataFrame:
    """Adds the member that facts without a match point to; all its attributes are null."""
    unknown = members.sparkSession.range(1).select(F.lit(UNKNOWN).cast("bigint").alias(key))
    return members.unionByName(unknown, allowMissingColumns=True)


def build_star_schema(
    oil_production: DataFrame, lease_operators: DataFrame, lease_county: DataFrame, districts: DataFrame
) -> dict[str, DataFrame]:
    """``fact_production``, ``dim_lease``, ``dim_operator``, ``dim_district`` and ``dim_month``."""
    lease = F.concat("district_code", "lease_nbr")
    leases = (
        oil_production.select("district_code", "lease_nbr")
        .unionByName(lease_operators.select("district_code", "lease_nbr"))
        .distinct()
        .select(
            text_key(lease).alias("lease_key"),
            F.concat_ws("-", "district_code", "lease_nbr").alias("lease_id"),
            "district_code",
            "lease_nbr",
        )
        .join(lease_county, "lease_id", "left")
    )
    operators = lease_operators.groupBy("operator_number").agg(
        F.max("organization_name").alias("organization_name"), F.max("p5_status").alias("p5_status")
    )
    known_districts = districts.select(text_key(F.col("district_code")).alias("district_key"), "district_code", "rrc_district_id", "district_name")
    month_key = (F.year("report_month") * 100 + F.month("report_month")).cast("bigint").alias("month_key")
    months = oil_production.select("report_month").distinct()
    operator_of = lease_operators.select("district_code", "lease_nbr", text_key(F.col("operator_number")).alias("operator_key"))
    fact = (
        oil_production.join(operator_of, ["district_code", "lease_nbr"], "left")
        .join(F.broadcast(known_districts.select("district_code", "district_key")), "district_code", "left")
        .select(
            text_key(lease).alias("lease_key"),
            F.coalesce("operator_key", F.lit(UNKNOWN)).cast("bigint").alias("operator_key"),
            F.coalesce("district_key", F.lit(UNKNOWN)).cast("bigint").alias("district_key"),
            month_key,
            *MEASURES,
        )
    )
    return {
        "dim_lease": leases,
        "dim_operator": _with_unknown(operators.select(text_key(F.col("operator_number")).alias("operator_key"), "*"), "operator_key"),
        "dim_district": _with_unknown(known_districts, "district_key"),
        "dim_month": months.select(month_key, "report_month", F.year("report_month").alias("year"), F.month("report_month").alias("month")),
        "fact_production": fact,
    }


def unresolved_keys(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Per dimension, how many of the fact's distinct keys do not find exactly one member."""
    counts = {}
    for name, key in DIMENSIONS.items():
        used = tables["fact_production"].select(key).distinct()
        members = tables[name].groupBy(key).agg(F.count(F.lit(1)).alias("members"))
        counts[name] = used.join(members, key, "left").where("members IS NULL OR members > 1").count()
    return counts


def joined_fact(tables: dict[str, DataFrame]) -> DataFrame:
    """The fact joined to its dimensions, as the warehouse's users read it."""
    return (
        tables["fact_production"]
        .join(tables["dim_lease"], "lease_key")
        .join(tables["dim_operator"], "operator_key")
        .join(F.broadcast(tables["dim_district"].select("district_key", "district_name")), "district_key")
        .join(tables["dim_month"].select("month_key", "report_month"), "month_key")
        .select(
            "lease_id", "report_month", "district_code", "district_name", "operator_number", "organization_name", "county_code", *MEASURES
        )
    )
