"""Later deliveries: set aside whole when a rule breaks, applied by month, listed row by row."""

import datetime

from compare import normalized
from ebcdic_records import packed, record, records_frame, text
from pyspark.sql import functions as F

from tapeworks.operators import quality
from tapeworks.plans import contracts, deliveries, jobs
from tapeworks.plans.current_production import CurrentProduction
from tapeworks.plans.ingest import ingest_production, stamp_production_records, stamp_wellbore_records
from tapeworks.session import fresh_folder
from tapeworks.sinks import catalog


STAMPS = {"production_tape": stamp_production_records, "wellbore_tape": stamp_wellbore_records}


def _root(lease="000001"):
    return record(102, "01", {3: text("O", 1), 4: text("01", 2), 6: text(lease, 6), 12: packed(1), 17: packed(1), 22: packed(1), 27: packed(1)})


def _month(yymm, oil):
    cycle = record(102, "02", {3: text(yymm, 4), 27: packed(500), 58: packed(10)})
    return [cycle, record(102, "03", {3: text("N", 1), 7: packed(oil), 12: packed(1), 17: packed(0)})]


def test_deliveries_count_whole_or_not_at_all(spark):
    # Made-up deliveries: two good ones, an impossible month, and a report ahead of its first month.
    files = {
        "W1": [_root(), *_month("2401", 10), *_month("2402", 20)],
        "W2": [_root(), *_month("2402", 5)],
        "W3": [_root(), *_month("2403", 7), *_month("2413", 7)],
        "W4": [_root(), _month("2401", 9)[1], *_month("2401", 9)],
    }
    records = None
    for name, rows in files.items():
        frame = records_frame(spark, rows, name)
        records = frame if records is None else records.unionByName(frame)
    checked = deliveries.check_deliveries(records)
    assert {r.source_file: r.reason for r in checked.rejected.collect()} == {
        "W3": "cycle pattern rpt_cycle_key_yymm, production pattern rpt_cycle_key_yymm",
        "W4": "production not_null rpt_cycle_key_yymm",
    }
    latest = {str(r.report_month): r.oil_production_bbl for r in deliveries.latest_rows(checked.rows).collect()}
    assert latest == {"2024-01-01": 10, "2024-02-01": 5}


def _lease_months(spark, *values):
    """Rows of oil_production from (lease, month of 2024, oil)."""
    columns = [F.col(c) if c in ("lease_nbr", "report_month", "oil_production_bbl") else F.lit(None).alias(c) for c in deliveries.OIL_PRODUCTION_COLUMNS]
    frame = spark.createDataFrame([(lease, datetime.date(2024, m, 1), oil) for lease, m, oil in values], "lease_nbr string, report_month date, oil_production_bbl bigint")
    typed = frame.select(*columns).withColumn("district_code", F.when(F.col("lease_nbr") == "9", "02").otherwise("01"))
    return typed.to(spark.createDataFrame([], deliveries.OIL_PRODUCTION_SCHEMA).schema)


def test_only_touched_months_are_replaced(spark):
    folder = fresh_folder(spark, "monthly-test")
    catalog.ensure_database(spark, "monthly_test", folder)
    table = deliveries.MonthlyTable(spark, "monthly_test", "oil_production", folder)
    table.create(_lease_months(spark, ("1", 1, 10), ("2", 1, 11), ("1", 2, 20)))
    february = "report_month = DATE'2024-02-01'"
    before = table.read().where(february).inputFiles()
    table.upsert(_lease_months(spark, ("1", 1, 9), ("3", 3, 30)))
    table.upsert(_lease_months(spark))
    # Another session knows nothing but the table's name.
    rows = spark.newSession().table("monthly_test.oil_production")
    got = {(r.lease_nbr, r.report_month.month): r.oil_production_bbl for r in rows.collect()}
    assert got == {("1", 1): 9, ("2", 1): 11, ("1", 2): 20, ("3", 3): 30}
    assert rows.where(february).inputFiles() == before and rows.where(february).count() == 1


def test_totals_follow_deliveries(spark):
    tables = CurrentProduction(spark, "current_test", fresh_folder(spark, "current-test"))
    tables.publish(_lease_months(spark, ("1", 1, 10), ("2", 1, None), ("1", 2, 20), ("9", 1, 5)))

    def totals():
        fresh = spark.newSession()
        leases = {r.lease_id: r.total_oil_production_bbl for r in fresh.table("current_test.lease_totals").collect()}
        months = {(r.report_month.month, r.district_code): r.total_oil_production_bbl for r in fresh.table("current_test.month_district_totals").collect()}
        return leases, months

    assert totals() == ({"01-1": 30, "01-2": None, "02-9": 5}, {(1, "01"): 10, (2, "01"): 20, (1, "02"): 5})
    untouched = spark.table("current_test.lease_totals").where("district_code = '02'").inputFiles()
    # A month restated, one withdrawn to null, one kept, one new.
    delivery = _lease_months(spark, ("1", 1, 7), ("2", 1, 3), ("1", 2, None), ("3", 3, 1))
    assert tables.apply(delivery) == {"new_lease_months": 1, "restated_lease_months": 3, "unchanged_lease_months": 0}
    after = ({"01-1": 7, "01-2": 3, "01-3": 1, "02-9": 5}, {(1, "01"): 10, (2, "01"): None, (3, "01"): 1, (1, "02"): 5})
    assert totals() == after
    assert spark.table("current_test.lease_totals").where("district_code = '02'").inputFiles() == untouched
    # Delivered again, nothing changes, and the totals equal a rebuild.
    assert tables.apply(delivery) == {"new_lease_months": 0, "restated_lease_months": 0, "unchanged_lease_months": 4}
    tables.publish_totals()
    assert totals() == after


def test_every_delivery_is_accounted_for(spark, sf001):
    outcomes = jobs.refresh_incremental(spark, sf001).collect()
    assert {r.status for r in outcomes} == {"applied", "set aside"}
    assert all((r.reason is None) == (r.status == "applied") for r in outcomes)
    expected = jobs.ingest_to_parquet_partitioned(spark, sf001)
    published = spark.table("tape_current.oil_production").select(*expected.columns)
    assert normalized(published.collect()) == normalized(expected.collect())
    last = outcomes[-1]
    assert (last.published_lease_months, last.published_oil_bbl) == tuple(expected.agg(F.count(F.lit(1)), F.sum("oil_production_bbl")).first())


def test_failing_rows_agree_with_the_report(spark, sf001):
    failures = jobs.quality_failures(spark, sf001).groupBy("table_name", "rule", "column_name", "severity").count()
    report = jobs.quality_report(spark, sf001).where("failed_rows > 0")
    assert normalized(failures.collect()) == normalized(report.drop("passed").collect())


def test_failing_rows_name_row_and_value(spark):
    frame = spark.createDataFrame(
        [("F", 2, "O", "01", "000001", "  "), ("F", 1, "O", "01", "000001", "7"), ("F", 3, "X", "01", "000002", "8")],
        "source_file string, record_index bigint, oil_gas_code string, district_code string, lease_nbr string, operator_number string",
    )
    key = F.concat_ws(":", "source_file", "record_index")
    found = {tuple(r)[1:] for r in quality.failing_rows(frame, contracts.P4_ROOT, key).collect()}
    assert found == {
        ("not_blank", "operator_number", "soft", "F:2", "  "),
        ("repeat", "oil_gas_code+district_code+lease_nbr", "soft", "F:2", "O+01+000001"),
        ("allowed", "oil_gas_code", "hard", "F:3", "X"),
    }
    other = frame.withColumn("oil_gas_code", F.lit(1)).drop("operator_number")
    types = {(r.column_name, r.failed_value) for r in quality.failing_rows(other, contracts.P4_ROOT, key).where("rule = 'type'").collect()}
    assert types == {("oil_gas_code", "int"), ("operator_number", None)}


def test_kept_records_are_read_once(spark, sf001):
    folder = fresh_folder(spark, "ingest-test")
    records = spark.read.parquet(f"{sf001}/production_tape.parquet")
    ing = ingest_production(records, keep=catalog.keeper(folder))
    stamped = [s(spark.read.parquet(f"{sf001}/{t}.parquet"), keep=catalog.keeper(f"{folder}/{t}")) for t, s in STAMPS.items()]
    for frame in [ing.census, *ing.tables.values(), *stamped]:
        assert all(folder.rsplit("/", 1)[1] in f for f in frame.inputFiles())
