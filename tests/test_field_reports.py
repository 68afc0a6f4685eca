"""Reports for field offices and planners, on rows made up for these tests."""

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from tapeworks.operators.nearby import EARTH_RADIUS_M, count_neighbours
from tapeworks.plans import field_reports


def production(spark, rows):
    """oil_production from (lease, (year, month), oil, status)."""
    values = [("01", lease, datetime.date(*month, 1), oil, 2 * oil if oil is not None else None, status) for lease, month, oil, status in rows]
    return spark.createDataFrame(values, "district_code string, lease_nbr string, report_month date, oil_production_bbl bigint, casinghead_gas_mcf bigint, present_oil_status_bbl bigint")


def test_runs_cross_years_and_end_at_gaps(spark):
    months = [((2023, 11), 5), ((2023, 12), 9), ((2024, 1), 1), ((2024, 2), 0), ((2024, 3), 4), ((2024, 5), 2), ((2024, 6), None)]
    rows = [("1", month, 10, status) for month, status in reversed(months)] + [("2", (2024, 6), 1, 3)]
    operators = spark.createDataFrame([("01-2", "7", "ACME")], "lease_id string, operator_number string, organization_name string")
    runs = field_reports.build_overproduction_runs(production(spark, rows), operators).orderBy("lease_id", "first_month").collect()
    got = [(r.lease_id, r.operator_number, str(r.first_month)[:7], str(r.last_month)[:7], r.months, r.peak_overproduction_bbl, r.is_ongoing) for r in runs]
    assert got == [
        ("01-1", None, "2023-11", "2024-01", 3, 9, False),
        ("01-1", None, "2024-03", "2024-03", 1, 4, False),
        ("01-1", None, "2024-05", "2024-05", 1, 2, False),
        ("01-2", "7", "2024-06", "2024-06", 1, 3, True),
    ]


@pytest.mark.parametrize("times", [1, 2])
def test_decline_of_an_exact_halving(spark, times):
    """Volumes halve every month, and one month is missing; twice the volumes double the forecast only."""
    rows = [("1", (2024, m), times * 2 ** (12 - m), 0) for m in range(1, 9) if m != 4] + [("2", (2024, m), 5, 0) for m in range(1, 6)] + [("3", (2024, 1), 0, 0)]
    got = {r.lease_id: r for r in field_reports.build_decline_forecast(production(spark, rows)).collect()}
    assert got.keys() == {"01-1", "01-2"}
    assert got["01-1"].fitted_months == 7 and str(got["01-1"].last_producing_month) == "2024-08-01"
    assert got["01-1"].monthly_factor == pytest.approx(0.5)
    assert got["01-1"].forecast_12m_bbl == pytest.approx(times * sum(2.0 ** (4 - k) for k in range(1, 13)))
    assert got["01-2"].monthly_factor is None and got["01-2"].forecast_12m_bbl is None


def test_counties_share_by_wells(spark):
    wells = spark.createDataFrame([("01-1", "001")] * 3 + [("01-1", "003"), ("01-2", None)], "lease_id string, county_code string")
    rows = production(spark, [("1", (2024, 1), 100, 0), ("2", (2024, 1), 7, 0), ("3", (2024, 1), -2, 0)])
    got = {r.county_code: (r.county_fips, r.leases, r.oil_production_bbl, r.casinghead_gas_mcf) for r in field_reports.build_production_by_county(rows, wells).collect()}
    assert got == {"001": ("48001", 1, 75.0, 150.0), "003": ("48003", 1, 25.0, 50.0), None: (None, 2, 5.0, 10.0)}


def test_nowcast_grows_recent_months(spark):
    def posted(yymm, year, month, oil):
        return (yymm, str(year), f"{month:02d}", "15", oil)

    # Half of a month's volume comes a month late; the rest of June is not posted yet on 30 June.
    rows = [posted("2404", 2024, 4, 10), posted("2404", 2024, 5, 10), posted("2405", 2024, 5, 30), posted("2405", 2024, 6, 30)]
    rows += [posted("2406", 2024, 6, 8), posted("2406", 2024, 7, 9), posted("2407", 2024, 7, 1), posted("2413", 2024, 7, 1), posted("2404", 0, 4, 1)]
    reports = spark.createDataFrame(rows, "rpt_cycle_key_yymm string, posting_year string, posting_month string, posting_day string, oil_production_bbl bigint")
    got = {str(r.report_month)[:7]: tuple(r)[1:] for r in field_reports.build_production_nowcast(reports, datetime.date(2024, 6, 30)).collect()}
    assert got == {"2024-04": (2, 20, 20.0, 20), "2024-05": (1, 60, 60.0, 60), "2024-06": (0, 8, 16.0, 17)}


def test_orphans_have_no_active_operator(spark):
    wells = [(str(i), lease, active, plugged) for i, (lease, active, plugged) in enumerate([("01-1", False, False), ("01-2", False, False), ("01-3", False, False), ("01-3", True, False), ("01-3", False, True), ("01-4", False, False)])]
    frame = spark.createDataFrame(wells, "api_number string, lease_id string, is_active boolean, is_plugged boolean")
    frame = frame.selectExpr("*", "'001' AS county_code", "1D AS latitude", "1D AS longitude", "1 AS total_depth_ft")
    operators = spark.createDataFrame([("01-1", "7", "ACME", "A"), ("01-3", "8", "GONE", " "), ("01-4", "9", None, None)], "lease_id string, operator_number string, organization_name string, p5_status string")
    rows = production(spark, [("3", (2024, 1), 5, 0), ("3", (2024, 2), 0, 0)])
    got = {r.api_number: (r.p5_status, str(r.last_producing_month)) for r in field_reports.build_orphan_wells(frame, operators, rows).collect()}
    assert got == {"1": (None, "None"), "2": (" ", "2024-01-01"), "5": (None, "None")}


def _distance(a, b):
    p, q, turn = math.radians(a[2]), math.radians(b[2]), math.radians(a[3] - b[3])
    return 2 * EARTH_RADIUS_M * math.asin(min(1, math.sqrt(math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(turn / 2) ** 2)))


def test_neighbours_equal_brute_force(spark):
    """Clusters at a pole, across the 180th meridian and elsewhere, with places that several wells share."""
    dice = random.Random(8)
    points = []
    for lat, lon in [(90, 0), (0, 180), (31.5, -101.2), (-60, 0)]:
        for _ in range(60):
            a, b = lat + dice.uniform(-0.03, 0.03), lon + dice.uniform(-0.03, 0.03) * (1000 if abs(lat) == 90 else 1)
            points.append((dice.choice("abc"), min(a, 90.0), (b + 180) % 360 - 180))
    points += [dice.choice(points) for _ in range(40)] + [("d", 10.0, 10.0)] * 3 + [("e", 50.0, 50.0), (None, 10.0, 10.0)]
    rows = [(f"{i:04d}", *p) for i, p in enumerate(points)]
    frame = spark.createDataFrame(rows, "api string, lease string, latitude double, longitude double")
    got = {r.api: r for r in count_neighbours(frame, "api", "lease", 1609.344).collect()}
    assert len(got) == len(rows)
    for a in rows:
        near = [(_distance(a, b), b) for b in rows if b is not a and _distance(a, b) <= 1609.344]
        r = got[a[0]]
        assert (r.neighbours, r.other_group_neighbours) == (len(near), sum(b[1] != a[1] for _, b in near))
        if near:
            assert r.nearest_m == pytest.approx(min(near)[0], abs=1e-3)
            assert r.nearest_id in {b[0] for d, b in near if d <= r.nearest_m + 1e-3}
        else:
            assert r.nearest_id is None and r.nearest_m is None


def test_neighbours_are_found_without_a_broadcast(spark, tmp_path):
    """Compressed files look small enough to broadcast; what is read from them may not be."""
    points = spark.range(2000).select(F.col("id").cast("string").alias("well"), F.lit("a").alias("lease"), (30 + F.col("id") / 1000).alias("latitude"), F.lit(-100.0).alias("longitude"))
    points.write.parquet(f"{tmp_path}/points")
    counted = count_neighbours(spark.read.parquet(f"{tmp_path}/points"), "well", "lease", 150.0)
    assert counted.groupBy("neighbours").count().orderBy("neighbours").collect() == [(1, 2), (2, 1998)]
    assert "Broadcast" not in counted._jdf.queryExecution().executedPlan().toString()
