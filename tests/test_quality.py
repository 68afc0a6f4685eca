"""Stop-or-warn contracts over small hand-made tables."""

import pytest

from pyspark.sql import functions as F

from tapeworks.operators.quality import ContractViolation, enforce, failing_rows, quality_report
from tapeworks.plans import contracts, jobs


def _report(df, contract):
    return {(r.rule, r.column_name): r for r in quality_report(df, contract).collect()}


def test_duplicate_root_fails_and_gas_warns(spark):
    df = spark.createDataFrame(
        [("O", "01", "000001", 1, 2, 3, 4), ("G", "01", "000001", 1, 2, 3, 4)],
        "oil_code string, district_code string, lease_nbr string, movable_balance_bbl bigint, beginning_oil_status_bbl bigint, beginning_csghd_status_mcf bigint, oldest_eom_balance_bbl bigint",
    )
    report = _report(df, contracts.ROOT)
    assert report[("unique", "district_code+lease_nbr")].failed_rows == 2
    assert report[("allowed", "oil_code")].failed_rows == 1
    with pytest.raises(ContractViolation) as err:
        enforce(quality_report(df, contracts.ROOT))
    assert len(err.value.failures) == 1
    assert df.count() == 2


def test_lease_register_rules(spark):
    schema = "district_code string, lease_nbr string, oil_gas_code string, operator_number string"
    ok = spark.createDataFrame([("01", "000001", "O", "1"), ("01", "000001", "G", "1")], schema)
    assert all(r.passed for r in quality_report(ok, contracts.P4_ROOT).collect())
    repeat = spark.createDataFrame([("01", "000001", "O", "1"), ("01", "000001", "O", "1")], schema)
    rows = enforce(quality_report(repeat, contracts.P4_ROOT))
    assert [r.failed_rows for r in rows if r.rule == "repeat"] == [1]
    bad = spark.createDataFrame([("01", "000001", "X", "1")], schema)
    with pytest.raises(ContractViolation):
        enforce(quality_report(bad, contracts.P4_ROOT))


def test_organization_status(spark):
    schema = "operator_number string, organization_name string, p5_status string"
    x = spark.createDataFrame([("111111", "Acme", "X"), ("222222", "Beta", " ")], schema)
    report = _report(x, contracts.P5_ORGANIZATIONS)
    assert report[("allowed", "p5_status")].failed_rows == 1
    assert report[("length", "p5_status")].passed
    blank = spark.createDataFrame([("111111", "   ", "A")], schema)
    with pytest.raises(ContractViolation):
        enforce(quality_report(blank, contracts.P5_ORGANIZATIONS))


@pytest.mark.parametrize(
    "api, depth, district, hard_fail, soft_fail",
    [
        ("42012345", "  850", "08", False, False),
        ("42012345", "ABCDE", "08", True, False),
        ("4201234", "00850", "08", True, False),
        ("42012345", "00850", "  ", False, True),
    ],
)
def test_wells_root_rules(spark, api, depth, district, hard_fail, soft_fail):
    df = spark.createDataFrame(
        [(api, district, "1998", depth)], "api_number string, field_district string, orig_compl_year string, total_depth string"
    )
    rows = quality_report(df, contracts.WELLS_ROOT).collect()
    assert any(not r.passed and r.severity == "hard" for r in rows) == hard_fail
    assert any(not r.passed and r.severity == "soft" for r in rows) == soft_fail


def test_zero_point_warns(spark):
    df = spark.createDataFrame([("42012345", 0.0, 0.0)], "api_number string, latitude double, longitude double")
    rows = enforce(quality_report(df, contracts.WELLS_NEW_LOCATION))
    assert sorted(r.column_name for r in rows if not r.passed) == ["latitude", "longitude"]


def test_null_rate_limit_is_strict(spark):
    schema = "district_code string, lease_nbr string, lease_id string, operator_number string, organization_name string"
    rows = [("01", f"{i:06d}", f"01-{i:06d}", "1", None if i == 0 else "x") for i in range(10)]
    report = _report(spark.createDataFrame(rows, schema), contracts.LEASE_OPERATORS)
    assert report[("null_rate", "organization_name")].passed is False
    rows[1] = rows[1][:4] + ("x",)
    nine = [r for r in rows if r[1] != "000000"]
    assert _report(spark.createDataFrame(nine, schema), contracts.LEASE_OPERATORS)[("null_rate", "organization_name")].passed


def test_curated_rules(spark):
    op = spark.createDataFrame(
        [("01", "000001", "2024-01-01", 1, 1, None), ("01", "000001", "2024-01-01", 1, 1, "1")],
        "district_code string, lease_nbr string, report_month string, oil_production_bbl bigint, casinghead_gas_mcf bigint, rrc_district_id string",
    ).withColumn("report_month", F.col("report_month").cast("date"))
    report = _report(op, contracts.OIL_PRODUCTION)
    assert report[("unique", "district_code+lease_nbr+report_month")].failed_rows == 2
    assert report[("not_null", "rrc_district_id")].failed_rows == 1
    wells = spark.createDataFrame(
        [("1", "08-1", 45000, 1998, 45.0, -100.0)],
        "api_number string, lease_id string, total_depth_ft int, orig_compl_year int, latitude double, longitude double",
    )
    report = _report(wells, contracts.WELLS)
    assert not report[("range", "total_depth_ft")].passed and report[("range", "total_depth_ft")].severity == "hard"
    assert not report[("range", "latitude")].passed and report[("range", "latitude")].severity == "soft"


def test_operators_are_not_held_up_by_other_companies(spark, sf001, tmp_path):
    """A company without a name, made up here, breaks the organizations' contract, but not that of lease operators."""
    for tape in ("lease_register_tape", "organization_tape"):
        records = spark.read.parquet(f"{sf001}/{tape}.parquet")
        if tape == "organization_tape":
            blank = "A 999999".encode("cp037") + b"\x40" * 342
            odd = spark.createDataFrame([("P5.ebc", 0, bytearray(blank))], records.schema)
            records = records.unionByName(odd)
        records.write.parquet(f"{tmp_path}/{tape}.parquet")
    with pytest.raises(ContractViolation):
        jobs.validate_organizations_raw(spark, str(tmp_path))
    assert jobs.validate_lease_operators(spark, str(tmp_path)).count() > 0


def test_the_year_ceiling_is_the_users(spark, sf001):
    newest = lambda **options: jobs.wells(spark, sf001, **options).agg(F.max("orig_compl_year")).first()[0]
    assert newest(last_year=1990) <= 1990 < newest()


def test_rows_of_repeated_keys_are_found_without_a_broadcast(spark, tmp_path):
    """Compressed files look small enough to broadcast; what is read from them may not be."""
    schema = "source_file string, record_index bigint, district_code string, lease_nbr string, oil_gas_code string, operator_number string"
    rows = [("a", i, "01", lease, "O", "000001") for i, lease in enumerate(["000001", "000002", "000001"])]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/rows")
    failing = failing_rows(spark.read.parquet(f"{tmp_path}/rows"), contracts.P4_ROOT, F.col("record_index"))
    assert "Broadcast" not in failing._jdf.queryExecution().executedPlan().toString()
    assert [(r.rule, r.row_key) for r in failing.collect()] == [("repeat", "2")]
