"""Parent keys rebuilt from record order, whatever the block size."""

import pytest
from ebcdic_records import packed, record, records_frame, text
from pyspark.sql import functions as F

from tapeworks.plans.ingest import ingest_production, ingest_wellbores, stamp_production_records, stamp_wellbore_records


def _root(district, lease):
    return record(102, "01", {3: text("O", 1), 4: text(district, 2), 6: text(lease, 6), 12: packed(10)})


def _cycle(yymm):
    return record(102, "02", {3: text(yymm, 4), 27: packed(500), 58: packed(-5)})


def _report(oil):
    return record(102, "03", {3: text("N", 1), 7: packed(oil), 12: packed(1), 17: packed(0)})


def _tape():
    # Made-up production tape: a report before any root, a report straight after
    # a new root (before its first cycle), and remarks that carry only the lease.
    return [
        _report(1),
        _root("01", "000001"),
        _cycle("2401"),
        _report(111),
        _cycle("2402"),
        _report(222),
        record(102, "22"),
        _root("02", "000002"),
        _report(999),
        _cycle("2401"),
        _report(333),
        record(102, "05"),
    ]


EXPECTED_STAMPS = [
    ("03", None, None, None),
    ("01", "01", "000001", None),
    ("02", "01", "000001", "2401"),
    ("03", "01", "000001", "2401"),
    ("02", "01", "000001", "2402"),
    ("03", "01", "000001", "2402"),
    ("22", "01", "000001", None),
    ("01", "02", "000002", None),
    ("03", "02", "000002", None),
    ("02", "02", "000002", "2401"),
    ("03", "02", "000002", "2401"),
    ("05", "02", "000002", "2401"),
]


@pytest.mark.parametrize("block_size", [1, 2, 3, 5, 1 << 20])
def test_production_stamps_any_block_size(spark, block_size):
    stamped = stamp_production_records(records_frame(spark, _tape()), block_size=block_size)
    rows = stamped.orderBy("record_index").collect()
    got = [(r.record_type, r.district_code, r.lease_nbr, r.rpt_cycle_key_yymm) for r in rows]
    assert got == EXPECTED_STAMPS


def test_production_tables(spark):
    ing = ingest_production(records_frame(spark, _tape()), block_size=4)
    reports = sorted(
        ((r.district_code, r.lease_nbr, r.rpt_cycle_key_yymm, r.oil_production_bbl) for r in ing.tables["production"].collect()),
        key=str,
    )
    assert reports == sorted(
        [
            (None, None, None, 1),
            ("01", "000001", "2401", 111),
            ("01", "000001", "2402", 222),
            ("02", "000002", None, 999),
            ("02", "000002", "2401", 333),
        ],
        key=str,
    )
    assert ing.tables["root"].count() == 2
    assert ing.tables["cycle"].count() == 3
    census = {r.key: (r["count"], r.segment) for r in ing.census.collect()}
    assert census["05"][0] == 1 and census["22"][0] == 1
    assert census["03"][0] == 5


def test_files_never_share_parents(spark):
    one = records_frame(spark, [_root("01", "000001"), _cycle("2401")], "A.ebc")
    two = records_frame(spark, [_report(7)], "B.ebc")
    stamped = stamp_production_records(one.unionByName(two), block_size=1)
    row = stamped.where(F.col("source_file") == "B.ebc").first()
    assert row.lease_nbr is None and row.rpt_cycle_key_yymm is None


def test_wellbore_children_inherit_api(spark):
    tape = [
        record(247, "04"),
        record(247, "01", {3: text("42011111", 8)}),
        record(247, "02", {3: text("O", 1), 4: text("08", 2), 6: text("00042", 5), 11: text("000001", 6)}),
        record(247, "13", {3: text("123", 3)}),
        record(247, "01", {3: text("42022222", 8)}),
        record(247, "02", {3: text("O", 1), 4: text("08", 2), 6: text("00043", 5), 11: text("000002", 6)}),
        record(247, "06")[:61],
    ]
    frame = records_frame(spark, tape)
    stamps = stamp_wellbore_records(frame, block_size=2).orderBy("record_index").collect()
    assert [r.api_number for r in stamps] == [None, "42011111", "42011111", "42011111", "42022222", "42022222", "42022222"]
    ing = ingest_wellbores(frame, block_size=2)
    comps = {r.api_number: r.lease_nbr for r in ing.tables["wells_completion"].collect()}
    assert comps == {"42011111": "00042", "42022222": "00043"}
    locs = ing.tables["wells_new_location"].collect()
    assert [(r.api_number, r.loc_county) for r in locs] == [("42011111", "123")]
    census = {r.key: r["count"] for r in ing.census.collect()}
    assert census["06"] == 1


@pytest.mark.parametrize("block_size", [7, 1000])
def test_block_size_does_not_change_real_tapes(spark, sf001, block_size):
    from tapeworks.sources.tape_tables import read_records

    for tape, stamp in (("production_tape", stamp_production_records), ("wellbore_tape", stamp_wellbore_records)):
        records = read_records(spark, sf001, tape)
        small = stamp(records, block_size=block_size)
        whole = stamp(records, block_size=1 << 30)
        assert small.exceptAll(whole).count() == 0
        assert whole.exceptAll(small).count() == 0


def test_positional_pairing_equals_join(spark):
    from tapeworks.plans.curated import build_oil_production, oil_production_rows

    # Made-up tape: a cycle cut short (not decoded) whose report must be dropped.
    tape = _tape() + [_root("03", "000003"), _cycle("2405")[:60], _report(5)]
    ing = ingest_production(records_frame(spark, tape), block_size=3)
    joined = build_oil_production(ing.tables["production"], ing.tables["cycle"])
    positional = oil_production_rows(ing.derived["paired"])
    assert sorted(map(tuple, joined.collect()), key=str) == sorted(map(tuple, positional.collect()), key=str)
    assert positional.count() == 3
