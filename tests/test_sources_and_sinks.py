"""Flat-file source, publishing, views and the full refresh."""

import uuid

import pytest
from ebcdic_records import record, text

from tapeworks.plans import refresh
from tapeworks.plans.scans import load_parquet_tables
from tapeworks.plans.views import VIEW_NAMES
from tapeworks.session import fresh_folder
from tapeworks.sinks import catalog
from tapeworks.sources.fixed_records import filesystem, plan_splits, qualified, read_fixed_records


def _write(folder, name, data: bytes):
    fs, root = filesystem(folder)
    fs.create_dir(root, recursive=True)
    with fs.open_output_stream(f"{root}/{name}") as out:
        out.write(data)


def test_splits_are_record_aligned():
    splits = plan_splits([("f", "f", 10 * 4 + 3)], record_length=4, split_bytes=12)
    assert [(s.first, s.count, s.tail_bytes) for s in splits] == [(0, 3, 0), (3, 3, 0), (6, 3, 0), (9, 1, 3)]
    assert plan_splits([("f", "f", 10 * 4 + 3)], 4, 12, max_records=4)[-1].count == 1
    with pytest.raises(ValueError):
        plan_splits([("f", "f", 43)], 4, on_short_record="fail")


@pytest.mark.parametrize("split_bytes", [4, 12, 1 << 20])
def test_flat_file_scan(spark, split_bytes):
    folder = fresh_folder(spark, "flat-test")
    records = [bytes([i]) * 4 for i in range(10)]
    _write(folder, "A.ebc", b"".join(records) + b"xyz")
    _write(folder, "B.ebc", b"")
    rows = read_fixed_records(spark, folder, 4, split_bytes=split_bytes).orderBy("record_index").collect()
    assert [r.record_index for r in rows] == list(range(11))
    assert [bytes(r.record) for r in rows] == records + [b"xyz"]
    assert {r.source_file for r in rows} == {"A.ebc"}


def test_flat_file_round_trip(spark, sf001):
    from tapeworks.sources.tape_tables import read_records

    folder = fresh_folder(spark, "flat-roundtrip")
    table = read_records(spark, sf001, "wellbore_tape")
    ordered = table.orderBy("record_index").collect()
    _write(folder, ordered[0].source_file, b"".join(bytes(r.record) for r in ordered))
    scanned = read_fixed_records(spark, folder, 247, split_bytes=247 * 1000)
    assert scanned.exceptAll(table).count() == 0 and table.exceptAll(scanned).count() == 0


def test_paths_without_scheme_lie_in_the_default_file_system(spark):
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    usual = settings.get("fs.defaultFS")
    assert qualified(spark, "/tapes") == "file:/tapes"
    try:
        settings.set("fs.defaultFS", "hdfs://127.0.0.1:8020")
        assert qualified(spark, "/tapes") == "hdfs://127.0.0.1:8020/tapes"
        assert qualified(spark, "file:/tapes") == "file:/tapes"
    finally:
        settings.set("fs.defaultFS", usual)


def test_replaced_table_shows_the_new_rows(spark):
    folder, database = fresh_folder(spark, "replace-test"), f"replace_{uuid.uuid4().hex[:6]}"
    catalog.ensure_database(spark, database, f"{folder}/database")
    for i, rows in enumerate([spark.range(3), spark.range(5, 7), spark.range(1).selectExpr("CAST(id AS STRING) AS name")]):
        assert catalog.write_table(rows, database, "t", f"{folder}/t{i}") == rows.count()
        assert sorted(spark.table(f"{database}.t").collect()) == sorted(rows.collect())


@pytest.fixture(scope="module")
def published(spark, sf001):
    targets = refresh.RefreshTargets(
        folder=fresh_folder(spark, "refresh-test"),
        stage_database=f"stage_{uuid.uuid4().hex[:6]}",
        warehouse_database=f"wh_{uuid.uuid4().hex[:6]}",
    )
    counts = {r.relation: r.rows for r in refresh.refresh_all(spark, sf001, targets).collect()}
    return targets, counts


def test_refresh_publishes_every_relation(spark, published):
    targets, counts = published
    assert set(counts) == {
        "root", "cycle", "production", "prev_production", "production_key_counts", "p4_root", "p5_organizations",
        "wells_root", "wells_completion", "wells_new_location", "oil_production", "lease_operators", "wells", "rrc_districts",
    }
    assert counts["rrc_districts"] == 14
    assert spark.table(targets.warehouse("oil_production")).count() == counts["oil_production"]


def test_views_equal_builders(spark, sf001, published):
    from compare import normalized

    from tapeworks.plans import jobs

    targets, _ = published
    builders = {
        "oil_production_violations_view": jobs.production_violations,
        "total_oil_production_by_lease_id_view": jobs.production_by_lease,
        "total_oil_production_by_month_and_district_code_view": jobs.production_by_month_district,
        "wells_view": jobs.wells_enriched,
    }
    for view in VIEW_NAMES:
        got = spark.table(targets.warehouse(view)).collect()
        assert normalized(got) == normalized(builders[view](spark, sf001).collect()), view


def test_unknown_view_creates_nothing(spark, published):
    targets, _ = published
    with pytest.raises(ValueError):
        refresh.refresh_views(spark, targets, names=("fresh_view", "no_such_view"))
    assert not spark.catalog.tableExists(targets.warehouse("fresh_view"))


def test_view_tables_can_be_overridden():
    from tapeworks.plans.views import ViewTables, view_sql

    sql = view_sql("total_oil_production_by_lease_id_view", ViewTables("my.oil", "my.districts", "my.operators", "my.wells"))
    assert all(name in sql for name in ("my.oil", "my.districts", "my.operators", "my.wells"))


def test_curated_job_leaves_its_table_and_no_cache(spark, sf001):
    from tapeworks.plans import jobs

    cached = lambda: spark.sparkContext._jsc.sc().getPersistentRDDs().size()
    before = cached()
    rows = jobs.lease_operators(spark, sf001).count()
    assert spark.table("tape_warehouse.lease_operators").count() == rows
    assert jobs.lease_operators(spark, sf001).count() == rows
    assert cached() <= before


def test_rerun_gives_same_counts(spark, sf001, published):
    targets, counts = published
    again = refresh.RefreshTargets(
        folder=fresh_folder(spark, "refresh-test"),
        stage_database=targets.stage_database,
        warehouse_database=targets.warehouse_database,
    )
    second = {r.relation: r.rows for r in refresh.refresh_all(spark, sf001, again).collect()}
    assert second == counts
    views = {r.view_name: r.rows for r in refresh.refresh_views(spark, again).collect()}
    assert views["wells_view"] == counts["wells"]


def test_load_missing_folder_leaves_target(spark, published):
    targets, counts = published
    with pytest.raises(Exception):
        load_parquet_tables(
            spark,
            {"wells": f"{targets.folder}/no-such-folder"},
            targets.warehouse_database,
            f"{targets.folder}/reload",
        )
    assert spark.table(targets.warehouse("wells")).count() == counts["wells"]


def test_hard_failure_stops_before_writing(spark):
    # Made-up tape whose two roots share a lease key, which the root contract rejects.
    root = record(102, "01", {3: text("O", 1), 4: text("01", 2), 6: text("000001", 6)})
    folder = fresh_folder(spark, "bad-tapes")
    rows = [("BAD.ebc", i, bytearray(root)) for i in range(2)]
    frame = spark.createDataFrame(rows, "source_file string, record_index bigint, record binary")
    for name in ("production_tape", "lease_register_tape", "organization_tape", "wellbore_tape"):
        frame.write.parquet(f"{folder}/{name}.parquet")
    targets = refresh.RefreshTargets(
        folder=fresh_folder(spark, "refresh-bad"), stage_database=f"bad_{uuid.uuid4().hex[:6]}", warehouse_database=f"badwh_{uuid.uuid4().hex[:6]}"
    )
    from tapeworks.operators.quality import ContractViolation

    with pytest.raises(ContractViolation):
        refresh.refresh_all(spark, folder, targets)
    tables = [t.name for t in spark.catalog.listTables(targets.stage_database)]
    assert tables == []
