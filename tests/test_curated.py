"""Curated tables built from small hand-made decoded tables (no record positions)."""

import datetime

import pytest

from tapeworks.plans.curated import build_lease_operators, build_oil_production, build_wells

PRODUCTION = "district_code string, lease_nbr string, rpt_cycle_key_yymm string, oil_production_bbl bigint, casinghead_gas_mcf bigint, casinghead_gas_lift_mcf bigint, corrected_report_flag string, filed_by_edi_flag string"
CYCLE = "district_code string, lease_nbr string, rpt_cycle_key_yymm string, oil_allowable_cycle_bbls bigint, present_oil_status_bbl bigint"
P4 = "district_code string, lease_nbr string, oil_gas_code string, operator_number string"
P5 = "operator_number string, organization_name string, p5_status string"
ROOT = "api_number string, field_district string, res_cnty_code string, orig_compl_year string, total_depth string, plug_flag string, water_land_code string"
COMPLETION = "api_number string, oil_code string, district_code string, lease_nbr string, well_nbr string, active_inactive_code string"
LOCATION = "api_number string, loc_county string, latitude double, longitude double"


def test_report_pairs_with_its_cycle(spark):
    production = spark.createDataFrame([("01", "000001", "2401", 100, 5, 0, "Y", "N")], PRODUCTION)
    cycle = spark.createDataFrame([("01", "000001", "2401", 200, 50), ("01", "000001", "2402", 300, 0)], CYCLE)
    rows = build_oil_production(production, cycle).collect()
    assert len(rows) == 1
    row = rows[0]
    assert row.report_month == datetime.date(2024, 1, 1)
    assert (row.oil_production_bbl, row.oil_allowable_cycle_bbls, row.present_oil_status_bbl) == (100, 200, 50)
    assert row.is_corrected_report is True and row.is_filed_by_edi is False
    assert row.rrc_district_id == "1"


def test_unknown_district_keeps_row(spark):
    production = spark.createDataFrame([("99", "000001", "2401", 1, 1, 0, " ", " ")], PRODUCTION)
    cycle = spark.createDataFrame([("99", "000001", "2401", 1, 1)], CYCLE)
    row = build_oil_production(production, cycle).first()
    assert row.rrc_district_id is None and row.is_corrected_report is False


def test_impossible_month_fails(spark):
    production = spark.createDataFrame([("01", "000001", "2413", 1, 1, 0, "N", "N")], PRODUCTION)
    cycle = spark.createDataFrame([("01", "000001", "2413", 1, 1)], CYCLE)
    with pytest.raises(Exception):
        build_oil_production(production, cycle).collect()


def test_lease_operators_cases(spark):
    p4 = spark.createDataFrame(
        [
            ("01", "000001", "O", "111111"),
            ("01", "000002", "G", "111111"),
            ("08", "003753", "O", "222222"),
            ("08", "003753", "O", "222222"),
            ("02", "000009", "O", "999999"),
            ("03", "000003", "O", "333333"),
            ("03", "000003", "O", "      "),
        ],
        P4,
    )
    orgs = spark.createDataFrame([("111111", "Acme Oil", "A"), ("222222", "Beta", "I")], P5)
    rows = {r.lease_id: r for r in build_lease_operators(p4, orgs).collect()}
    assert set(rows) == {"01-000001", "08-003753", "02-000009", "03-000003"}
    assert rows["01-000001"].organization_name == "Acme Oil"
    assert rows["02-000009"].organization_name is None
    assert rows["03-000003"].operator_number == "      "


def test_repeated_operator_number_multiplies_rows(spark):
    p4 = spark.createDataFrame([("01", "000001", "O", "111111")], P4)
    orgs = spark.createDataFrame([("111111", "Acme Oil", "A"), ("111111", "Acme Two", "A")], P5)
    assert build_lease_operators(p4, orgs).count() == 2


def _wells(spark, roots, completions, locations):
    return {
        r.api_number: r
        for r in build_wells(
            spark.createDataFrame(roots, ROOT),
            spark.createDataFrame(completions, COMPLETION),
            spark.createDataFrame(locations, LOCATION),
        ).collect()
    }


def test_primary_completion_and_padding(spark):
    wells = _wells(
        spark,
        [("42012345", "08", "123", "1998", "8500", "N", "L")],
        [("42012345", "O", "08", "00002", "000001", "A"), ("42012345", "O", "08", "00001", "000001", "I")],
        [],
    )
    w = wells["42012345"]
    assert (w.lease_nbr, w.lease_id, w.is_active) == ("000001", "08-000001", False)
    assert (w.county_code, w.latitude, w.orig_compl_year, w.total_depth_ft) == ("123", None, 1998, 8500)


def test_gas_only_well_is_dropped(spark):
    wells = _wells(spark, [("42012345", "08", "123", "1998", "8500", "N", "L")], [("42012345", "G", "08", "00042", "000001", "A")], [])
    assert wells == {}


@pytest.mark.parametrize(
    "point, expected",
    [((0.0, 0.0), (None, None)), ((31.5, 0.0), (31.5, 0.0))],
)
def test_zero_point_is_null(spark, point, expected):
    wells = _wells(
        spark,
        [("42012345", "08", "123", "1998", "8500", "N", "L")],
        [("42012345", "O", "08", "00042", "000001", "A")],
        [("42012345", "456", *point)],
    )
    w = wells["42012345"]
    assert (w.latitude, w.longitude) == expected and w.county_code == "456"


@pytest.mark.parametrize(
    "year, depth, expected",
    [
        ("0000", "45000", (None, None)),
        ("1998", "8500", (1998, 8500)),
        ("1899", "    0", (None, None)),
        ("1900", "00001", (1900, 1)),
        ("2026", "40000", (2026, 40000)),
        ("2027", "40001", (None, None)),
    ],
)
def test_year_and_depth_bounds(spark, year, depth, expected):
    wells = _wells(
        spark,
        [("42012345", "08", "123", year, depth, "Y", " ")],
        [("42012345", "O", "08", "00042", "  7   ", "A")],
        [],
    )
    w = wells["42012345"]
    assert (w.orig_compl_year, w.total_depth_ft) == expected
    assert w.is_plugged is True and w.well_nbr == "7" and w.water_land_code == " "
