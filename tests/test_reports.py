"""Reporting relations and profiles over small, made-up tables: every value, in the order returned."""

import datetime

import pytest
from pyspark.sql import functions as F

from tapeworks.operators import profiling
from tapeworks.plans import reports

JULY, AUGUST = datetime.date(2024, 7, 1), datetime.date(2024, 8, 1)


@pytest.fixture(scope="module")
def oil(spark):
    rows = [
        ("08", "000001", 9, JULY, 100, 50, 30),
        ("08", "000001", 9, AUGUST, 20, 0, 70),
        ("01", "000002", 1, JULY, 7, 10, -3),
        ("15", "000003", None, JULY, 5, 10, 1),
    ]
    columns = "district_code string, lease_nbr string, rrc_district_id int, report_month date, oil_production_bbl long, oil_allowable_cycle_bbls long, present_oil_status_bbl long"
    return spark.createDataFrame(rows, columns)


@pytest.fixture(scope="module")
def wells(spark):
    rows = [
        ("1", "08-000001", "08", "1", "135", 31.1234567, -102.5, 1999, 8500, True, False, "L"),
        ("2", "08-000001", "08", "2", "003", None, None, None, 900, False, True, "L"),
        ("3", "01-000002", "01", "1", None, 32.0, -97.0000001, 1999, None, False, False, "B"),
    ]
    columns = (
        "api_number string, lease_id string, district_code string, well_nbr string, county_code string, latitude double, longitude double, "
        "orig_compl_year int, total_depth_ft int, is_active boolean, is_plugged boolean, water_land_code string"
    )
    return spark.createDataFrame(rows, columns)


@pytest.fixture(scope="module")
def operators(spark):
    return spark.createDataFrame([("08-000001", "000011", "ACME")], "lease_id string, operator_number string, organization_name string")


@pytest.fixture(scope="module")
def districts(spark):
    return spark.createDataFrame([("01", 1, "one"), ("08", 9, "eight")], "district_code string, rrc_district_id int, district_name string")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_violations_come_largest_first(oil, wells, operators, districts):
    found = reports.build_production_violations(oil, operators, reports.build_lease_county(wells), districts)
    lease = ("08-000001", 9, "eight", "000011", "ACME", "003", "48003")
    assert rows(found) == [
        (*lease, AUGUST, 20, 0, 70, None),
        (*lease, JULY, 100, 50, 30, 2.0),
        ("15-000003", None, None, None, None, None, None, JULY, 5, 10, 1, 0.5),
    ]


def test_totals_are_ordered(oil, wells, operators, districts):
    by_lease = reports.build_production_by_lease(oil, operators, reports.build_lease_county(wells), districts)
    assert rows(by_lease) == [
        ("01-000002", "01", "one", None, None, None, None, 7),
        ("08-000001", "08", "eight", "000011", "ACME", "003", "48003", 120),
        ("15-000003", "15", None, None, None, None, None, 5),
    ]
    by_month = reports.build_production_by_month_district(oil, districts)
    assert rows(by_month) == [(JULY, "01", "one", 7), (JULY, "08", "eight", 100), (JULY, "15", None, 5), (AUGUST, "08", "eight", 20)]


def test_map_points_keep_seven_decimals(wells, operators, districts):
    points = reports.well_map_points(reports.build_wells_enriched(wells, operators, districts))
    assert sorted(rows(points)) == [
        ("1", "08-000001", "000011", "ACME", "48135", 31.1234567, -102.5, "31.1234567,-102.5"),
        ("3", "01-000002", None, None, None, 32.0, -97.0000001, "32,-97.0000001"),
    ]


def test_breakdowns(wells, operators, districts):
    assert set(rows(reports.wells_by_county(wells))) == {("135", "48135", 1), ("003", "48003", 1), (None, None, 1)}
    assert set(rows(reports.wells_by_district(wells, districts))) == {("08", "eight", 2), ("01", "one", 1)}
    assert set(rows(reports.wells_by_completion_year(wells))) == {(1999, 2), (None, 1)}
    assert set(rows(reports.wells_by_status(wells))) == {(True, False, 1), (False, True, 1), (False, False, 1)}
    assert set(rows(reports.wells_by_depth_band(wells))) == {(8000, 1), (0, 1), (None, 1)}
    assert set(rows(reports.wells_by_land_water(wells))) == {("L", 2), ("B", 1)}
    by_lease = reports.wells_by_lease(wells, operators, districts)
    assert rows(profiling.first_rows(by_lease, 1, F.desc("wells"))) == [("08-000001", "eight", "000011", "ACME", 2)]


def test_surplus_rows_by_key_and_by_row(spark):
    pairs = spark.createDataFrame([("a", 1, 1), ("a", 1, 2), ("a", 2, 3), (None, 1, 4), (None, 1, 5)], "k string, v int, place int")
    assert rows(profiling.duplicates(pairs, "t", ["k"], ignore=["place"])) == [("t", "k", 5, 3, 2)]
    assert rows(profiling.duplicates(pairs.limit(0), "t", ["k"])) == [("t", "k", 0, 0, 0)]


def test_frequencies_of_several_columns(spark):
    pairs = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), (None, 1)], "k string, v int")
    counts = profiling.frequencies(pairs, [("all", "k"), ("some", "v")], only={"some": F.col("k") == "a"})
    assert set(rows(counts)) == {("all", "k", "a", 3), ("all", "k", None, 1), ("some", "v", "1", 2), ("some", "v", "2", 1)}
