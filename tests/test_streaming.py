"""Production volumes as a stream: later volumes win, bad volumes are set aside, restarts repeat nothing."""

from ebcdic_records import packed, record, text

from tapeworks.session import fresh_folder
from tapeworks.streaming.production_volumes import VolumeHistory, apply_volumes, log_production_changes, upsert_production_volumes


def _volume(oil: int, duplicate_root: bool = False):
    root = record(102, "01", {3: text("O", 1), 4: text("01", 2), 6: text("000001", 6), 12: packed(1)})
    cycle = record(102, "02", {3: text("2401", 4), 27: packed(500), 58: packed(10)})
    report = record(102, "03", {3: text("N", 1), 7: packed(oil), 12: packed(1), 17: packed(0), 37: text("Y", 1)})
    extra = [root] if duplicate_root else []
    return [root, cycle, report] + extra


def _write_volume(spark, folder, name, records):
    rows = [(name, i, bytearray(r)) for i, r in enumerate(records)]
    frame = spark.createDataFrame(rows, "source_file string, record_index bigint, record binary")
    frame.coalesce(1).write.parquet(f"{folder}/{name}")


def test_upsert_order_rejection_and_restart(spark):
    run = fresh_folder(spark, "stream-test")
    incoming = f"{run}/incoming"
    # Made-up volumes: the second restates the first one's month, the third has a repeated root.
    _write_volume(spark, incoming, "V1.ebc", _volume(100))
    _write_volume(spark, incoming, "V2.ebc", _volume(200))
    _write_volume(spark, incoming, "V3.ebc", _volume(300, duplicate_root=True))
    state = upsert_production_volumes(spark, f"{incoming}/*", f"{run}/state").collect()
    assert [(r.lease_nbr, r.oil_production_bbl, r.is_filed_by_edi) for r in state] == [("000001", 200, True)]
    rejected = VolumeHistory(spark, f"{run}/state").rejected().collect()
    assert [(r.source_file, r.reason) for r in rejected] == [("V3.ebc", "root unique source_file+district_code+lease_nbr")]
    again = upsert_production_volumes(spark, f"{incoming}/*", f"{run}/state").collect()
    assert again == state


def test_stop_in_the_middle_of_a_write(spark):
    run = fresh_folder(spark, "stream-test")
    _write_volume(spark, f"{run}/incoming", "V1.ebc", _volume(100))
    # What a stop leaves behind: rows of the first batch, but no success marker.
    half = spark.sql("SELECT 'V1.ebc' AS source_file, '01' AS district_code, '000009' AS lease_nbr, DATE'2024-01-01' AS report_month")
    half.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{run}/state/applied/{0:020d}/stopped")
    state = upsert_production_volumes(spark, f"{run}/incoming/*", f"{run}/state").collect()
    assert [(r.lease_nbr, r.oil_production_bbl) for r in state] == [("000001", 100)]


def test_change_log(spark):
    run = fresh_folder(spark, "stream-test")
    incoming = f"{run}/incoming"
    # Made-up deliveries: an unchanged one, a restated one, and the same again.
    for name, oil in (("W1.ebc", 100), ("W2.ebc", 50), ("W3.ebc", 50)):
        _write_volume(spark, incoming, name, _volume(oil))
    _write_volume(spark, f"{run}/before", "V1.ebc", _volume(100))
    base = upsert_production_volumes(spark, f"{run}/before/*", f"{run}/base")
    for _ in range(2):
        log = log_production_changes(spark, f"{incoming}/*", f"{run}/state", base, volumes_per_batch=1).collect()
        assert [(r.source_file, r.change, r.old_oil_production_bbl, r.oil_production_bbl) for r in log] == [("W2.ebc", "restated", 100, 50)]


def test_merged_batches_read_alike(spark):
    run = fresh_folder(spark, "stream-test")
    # Made-up deliveries: figures that change now and then, one volume with a repeated root.
    for i in range(5):
        _write_volume(spark, f"{run}/incoming", f"V{i}.ebc", _volume(100 + i // 2, duplicate_root=i == 2))
    plain = apply_volumes(spark, f"{run}/incoming/*", f"{run}/plain", volumes_per_batch=1)
    merged = apply_volumes(spark, f"{run}/incoming/*", f"{run}/merged", volumes_per_batch=1, merged_together=2)
    latest, replaced = merged._folders()
    assert (len(latest), len(replaced)) == (2, 1) and len(plain._folders()[0]) == 5
    for read in (VolumeHistory.state, VolumeHistory.rows, VolumeHistory.rejected, VolumeHistory.changes):
        assert sorted(map(str, read(merged).collect())) == sorted(map(str, read(plain).collect()))
    # A merge that a stop has cut short has no marker; its parts are read instead.
    half = VolumeHistory(spark, f"{run}/merged")
    plain.rows().write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{run}/merged/merged/0-15/stopped/latest")
    assert half._folders() == (latest, replaced)
