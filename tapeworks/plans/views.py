"""The four reporting views as Spark SQL over published catalog tables.

Views are stored as SQL text and resolved whenever they are read, so they
follow later refreshes of the tables underneath. Their rows equal those of
the DataFrame builders in :mod:`tapeworks.plans.reports`; the tests check
that the two agree.
"""

from __future__ import annotations

from dataclasses import dataclass

#: What a view can look up for its rows: a relation with one row per key, and that key.
LOOKUPS = {
    "district": ("SELECT district_code, district_name FROM {districts}", "district_code"),
    "district id": ("SELECT rrc_district_id, district_name FROM {districts}", "rrc_district_id"),
    "operator": ("SELECT lease_id, operator_number, organization_name FROM {lease_operators}", "lease_id"),
    "county": ("SELECT lease_id, min(county_code) AS county_code FROM {wells} GROUP BY lease_id", "lease_id"),
}

LEASE_ID = "concat_ws('-', district_code, lease_nbr)"
COUNTY_FIPS = "concat('48', county_code) AS county_fips"
OIL = "CAST(sum(oil_production_bbl) AS BIGINT) AS total_oil_production_bbl"


@dataclass(frozen=True)
class View:
    """A view's own rows, what is looked up for them, the columns it shows and its order."""

    rows: str
    lookups: tuple[str, ...]
    columns: tuple[str, ...]
    order: str = ""

    def template(self) -> str:
        """The SELECT statement, with table names left as fields. Rows are reduced before any lookup."""
        joins = "".join(f" LEFT JOIN ({LOOKUPS[x][0]}) USING ({LOOKUPS[x][1]})" for x in self.lookups)
        return f"SELECT {', '.join(self.columns)} FROM ({self.rows}){joins}" + (f" ORDER BY {self.order}" if self.order else "")


VIEWS = {
    "oil_production_violations_view": View(
        rows=f"SELECT *, {LEASE_ID} AS lease_id FROM {{source}} WHERE present_oil_status_bbl > 0",
        lookups=("district id", "operator", "county"),
        columns=(
            *("lease_id", "rrc_district_id", "district_name", "operator_number", "organization_name", "county_code", COUNTY_FIPS),
            *("report_month", "oil_production_bbl", "oil_allowable_cycle_bbls"),
            "present_oil_status_bbl AS cumulative_overproduction_bbl",
            "CAST(try_divide(oil_production_bbl, oil_allowable_cycle_bbls) AS DOUBLE) AS allowable_utilization_ratio",
        ),
        order="cumulative_overproduction_bbl DESC",
    ),
    "total_oil_production_by_lease_id_view": View(
        rows=f"SELECT {LEASE_ID} AS lease_id, district_code, {OIL} FROM {{source}} GROUP BY district_code, lease_nbr",
        lookups=("district", "operator", "county"),
        columns=(
            *("lease_id", "district_code", "district_name", "operator_number", "organization_name", "county_code", COUNTY_FIPS),
            "total_oil_production_bbl",
        ),
        order="lease_id, district_code",
    ),
    "total_oil_production_by_month_and_district_code_view": View(
        rows=f"SELECT report_month, district_code, {OIL} FROM {{source}} GROUP BY ALL",
        lookups=("district",),
        columns=("report_month", "district_code", "district_name", "total_oil_production_bbl"),
        order="report_month, district_code",
    ),
    "wells_view": View(
        rows="SELECT * FROM {wells}",
        lookups=("district", "operator"),
        columns=(
            *("api_number", "lease_id", "district_code", "district_name", "operator_number", "organization_name", "well_nbr"),
            *("county_code", COUNTY_FIPS, "latitude", "longitude"),
            "if(latitude IS NULL OR longitude IS NULL, NULL, concat_ws(',', {label_lat}, {label_lon})) AS lat_long",
            *("orig_compl_year", "total_depth_ft", "is_active", "is_plugged", "water_land_code"),
        ),
    ),
}

VIEW_NAMES = tuple(VIEWS)


def _number_label_sql(column: str) -> str:
    """SQL twin of :func:`tapeworks.functions.strings.decimal_label` (7 decimals)."""
    trimmed = f"regexp_replace(format_string('%.7f', {column}), '\\\\.?0+$', '')"
    return f"(CASE WHEN {trimmed} IN ('', '-', '-0') THEN '0' ELSE {trimmed} END)"


@dataclass(frozen=True)
class ViewTables:
    """Qualified names of the tables the views read; each may be overridden."""

    source: str = "oil_production"
    districts: str = "rrc_districts"
    lease_operators: str = "lease_operators"
    wells: str = "wells"


def view_sql(name: str, tables: ViewTables) -> str:
    """The SELECT statement of a view, with table names filled in."""
    if name not in VIEWS:
        raise ValueError(f"unknown view {name!r}; expected one of {', '.join(VIEW_NAMES)}")
    return VIEWS[name].template().format(
        source=tables.source,
        districts=tables.districts,
        lease_operators=tables.lease_operators,
        wells=tables.wells,
        label_lat=_number_label_sql("latitude"),
        label_lon=_number_label_sql("longitude"),
    )
