"""The eleven table contracts: seven raw tables as decoded, three curated tables.

Hard rules protect what later steps rely on (keys present, well formed and
unique). Soft rules flag known quirks of the source data without stopping a
run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tapeworks.operators import quality as q
from tapeworks.operators.quality import HARD, SOFT, Contract

# Bounds shared by the curated wells table and its contract.
FIRST_COMPLETION_YEAR = 1900
LAST_COMPLETION_YEAR = 2026
MIN_DEPTH_FT = 1
MAX_DEPTH_FT = 40000
# The state's bounding box, used to flag implausible coordinates.
LATITUDE_BOUNDS = (25.86, 36.50)
LONGITUDE_BOUNDS = (-106.54, -93.53)

P5_STATUSES = ("A", "I", "D", "S", "X", "H", "R")


def _contract(table: str, rules: tuple[q.Rule, ...], **types: str) -> Contract:
    """A contract whose columns are text unless ``types`` says otherwise."""
    return Contract(table, rules, {c: types.get(c, "string") for r in rules for c in r.columns})


def _not_null(*columns: str) -> tuple[q.Rule, ...]:
    return tuple(q.not_null(c) for c in columns)


def _lease_keys(lease_width: int = 6) -> tuple[q.Rule, ...]:
    return (q.width("district_code", 2), q.width("lease_nbr", lease_width))


ROOT = _contract(
    "root",
    _not_null(
        "oil_code",
        "district_code",
        "lease_nbr",
        "movable_balance_bbl",
        "beginning_oil_status_bbl",
        "beginning_csghd_status_mcf",
        "oldest_eom_balance_bbl",
    )
    + _lease_keys()
    + (q.unique(["district_code", "lease_nbr"]), q.allowed("oil_code", ["O"], SOFT)),
    movable_balance_bbl="bigint",
    beginning_oil_status_bbl="bigint",
    beginning_csghd_status_mcf="bigint",
    oldest_eom_balance_bbl="bigint",
)

_CYCLE_RULES = (
    _not_null("district_code", "lease_nbr", "rpt_cycle_key_yymm")
    + _lease_keys()
    + (
        q.not_blank("rpt_cycle_key_yymm"),
        q.pattern("rpt_cycle_key_yymm"),
        q.unique(["district_code", "lease_nbr", "rpt_cycle_key_yymm"]),
    )
)

CYCLE = _contract("cycle", _CYCLE_RULES)

PRODUCTION = _contract(
    "production",
    _CYCLE_RULES
    + _not_null("oil_production_bbl", "casinghead_gas_mcf")
    + (q.minimum("oil_production_bbl", 0, SOFT), q.minimum("casinghead_gas_mcf", 0, SOFT)),
    oil_production_bbl="bigint",
    casinghead_gas_mcf="bigint",
)

P4_ROOT = _contract(
    "p4_root",
    _not_null("oil_gas_code", "district_code", "lease_nbr", "operator_number")
    + (q.allowed("oil_gas_code", ["O", "G"]),)
    + _lease_keys()
    + (
        q.not_blank("operator_number", SOFT),
        q.repeat(["oil_gas_code", "district_code", "lease_nbr"], SOFT),
    ),
)

P5_ORGANIZATIONS = _contract(
    "p5_organizations",
    _not_null("operator_number", "organization_name", "p5_status")
    + (
        q.not_blank("operator_number"),
        q.not_blank("organization_name"),
        q.length("p5_status", 1),
        q.allowed("p5_status", P5_STATUSES, SOFT),
        q.repeat(["operator_number"], SOFT),
    ),
)

WELLS_ROOT = _contract(
    "wells_root",
    _not_null("api_number", "field_district", "orig_compl_year", "total_depth")
    + (
        q.width("api_number", 8),
        q.unique(["api_number"]),
        q.pattern("orig_compl_year"),
        q.digits("total_depth"),
        q.not_blank("field_district", SOFT),
    ),
)

WELLS_COMPLETION = _contract(
    "wells_completion",
    _not_null("api_number", "district_code", "lease_nbr", "oil_code")
    + (q.width("api_number", 8),)
    + _lease_keys(lease_width=5)
    + (q.allowed("oil_code", ["O", "G"], SOFT),),
)

WELLS_NEW_LOCATION = _contract(
    "wells_new_location",
    (
        q.not_null("api_number"),
        q.width("api_number", 8),
        q.in_range("latitude", *LATITUDE_BOUNDS, SOFT),
        q.in_range("longitude", *LONGITUDE_BOUNDS, SOFT),
    ),
    latitude="double",
    longitude="double",
)

OIL_PRODUCTION = _contract(
    "oil_production",
    _not_null("district_code", "lease_nbr", "report_month", "oil_production_bbl", "casinghead_gas_mcf")
    + (
        q.unique(["district_code", "lease_nbr", "report_month"]),
        q.minimum("oil_production_bbl", 0, SOFT),
        q.minimum("casinghead_gas_mcf", 0, SOFT),
        q.not_null("rrc_district_id", SOFT),
    ),
    report_month="date",
    oil_production_bbl="bigint",
    casinghead_gas_mcf="bigint",
)

LEASE_OPERATORS = _contract(
    "lease_operators",
    _not_null("district_code", "lease_nbr", "lease_id", "operator_number")
    + (q.unique(["district_code", "lease_nbr"]), q.null_rate("organization_name", 0.10, SOFT)),
)


def wells_contract(last_year: int = LAST_COMPLETION_YEAR) -> Contract:
    """The curated wells contract; the year ceiling is shared with the table build."""
    return _contract(
        "wells",
        _not_null("api_number", "lease_id")
        + (
            q.unique(["api_number"]),
            q.in_range("total_depth_ft", MIN_DEPTH_FT, MAX_DEPTH_FT, HARD),
            q.in_range("orig_compl_year", FIRST_COMPLETION_YEAR, last_year, HARD),
            q.in_range("latitude", *LATITUDE_BOUNDS, SOFT),
            q.in_range("longitude", *LONGITUDE_BOUNDS, SOFT),
        ),
        total_depth_ft="int",
        orig_compl_year="int",
        latitude="double",
        longitude="double",
    )


WELLS = wells_contract()

RAW_CONTRACTS = {
    "production_tape": (ROOT, CYCLE, PRODUCTION),
    "lease_register_tape": (P4_ROOT,),
    "organization_tape": (P5_ORGANIZATIONS,),
    "wellbore_tape": (WELLS_ROOT, WELLS_COMPLETION, WELLS_NEW_LOCATION),
}


def raw_report(tables: dict[str, DataFrame], contracts: tuple[Contract, ...]) -> DataFrame:
    """Reports of several raw tables, named as the contracts name them."""
    return q.combined_report([q.quality_report(tables[c.table], c) for c in contracts])
