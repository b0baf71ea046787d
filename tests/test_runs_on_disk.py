"""Complete runs: layout, manifest, counts, reruns, sharding, delivery and archives."""

import glob
import os
import tarfile

import pytest
from pyspark.sql import functions as F

from quarry.operators.counts import written_row_count
from quarry.plans import jobs
from quarry.plans.sharded import extract_sharded
from quarry.sinks import delivery, files, manifest
from quarry.sources.tables import FolderSource
from quarry.spec import JobSpec, SourceSpec, SpecError, TableSpec, load_job_spec

RUN = "2024-02-15T02:30:00.000000"


@pytest.fixture()
def spec101(spark, sf001):
    return load_job_spec(
        spark.read.parquet(f"{sf001}/source_specs.parquet"), spark.read.parquet(f"{sf001}/table_specs.parquet"), 101
    )


def summary_lines(path):
    return open(path, encoding="utf-8").read().split("\n")


def test_extract_table_layout_and_manifest(spark, sf001, spec101, out_dir):
    res = jobs.extract_table(spark, spec101, "src_ledger", RUN, FolderSource(sf001), datadir=out_dir)
    folder = f"{out_dir}/raw/Shop_20240215_023000"
    assert res.folder == folder
    assert os.path.isdir(f"{folder}/SHOP_SRC_LEDGER_20240215_023000.parquet")
    n = spark.read.parquet(res.outputs[0].path).count()
    assert summary_lines(f"{folder}/SUMMARY_SHOP_20240215_023000.txt") == [f"SHOP_SRC_LEDGER_20240215_023000|{n}", ""]
    expected = spark.read.parquet(f"{sf001}/src_ledger.parquet").where("DATE(booked_at) = DATE'2024-02-14'").count()
    assert n == expected == res.outputs[0].row_count


def test_rerun_replaces_and_keeps_one_line(spark, sf001, spec101, out_dir):
    tables = FolderSource(sf001)
    for _ in range(2):
        res = jobs.extract_run(spark, spec101, RUN, tables, datadir=out_dir)
    lines = [l for l in summary_lines(res.summary_path) if l]
    assert len(lines) == len({l.split("|")[0] for l in lines}) == 3
    for o in res.outputs:
        assert spark.read.parquet(o.path).count() == o.row_count


def test_empty_extract_writes_schema_and_zero(spark, sf001, spec101, out_dir):
    res = jobs.extract_table(spark, spec101, "events", RUN, FolderSource(sf001), datadir=out_dir)
    back = spark.read.parquet(res.outputs[0].path)
    assert back.count() == 0 and res.outputs[0].row_count == 0
    assert back.columns == ["event_id", "user_id", "event_type", "value", "ts", "load_date"]


def test_unknown_table_and_bad_specs_fail_before_writing(spark, sf001, spec101, out_dir):
    with pytest.raises(SpecError):
        jobs.extract_table(spark, spec101, "Src_Ledger", RUN, FolderSource(sf001), datadir=out_dir)
    bad = JobSpec(SourceSpec(1, "X", "p", "d", extract_type="dialy", date_type="equal"), spec101.tables[:1])
    with pytest.raises(SpecError):
        jobs.extract_run(spark, bad, RUN, FolderSource(sf001), datadir=out_dir)
    hdr = JobSpec(
        SourceSpec(1, "X", "p", "d", extract_type="full", engine="dataflow"),
        (TableSpec(1, 1, "src_accounts", "account_code", ("account_code", "nope")),),
    )
    with pytest.raises(SpecError):
        jobs.extract_run(spark, hdr, RUN, FolderSource(sf001), datadir=out_dir)
    assert not os.path.exists(f"{out_dir}/raw")


def test_written_count_equals_observed_count_over_shards(spark, sf001, out_dir):
    src = spark.read.parquet(f"{sf001}/events.parquet")
    res = files.write_parquet(spark, src.repartition(2), f"{out_dir}/E", max_records_per_file=3000)
    parts = glob.glob(f"{out_dir}/E/*.parquet")
    assert len(parts) >= 4
    assert written_row_count(spark, f"{out_dir}/E", "E").first()["row_count"] == res.rows == src.count()


def test_sharded_extract_delivers_every_shard(spark, sf001, out_dir):
    job = load_job_spec(
        spark.read.parquet(f"{sf001}/source_specs.parquet"), spark.read.parquet(f"{sf001}/table_specs.parquet"), 103
    )
    res = extract_sharded(spark, job, "src_ledger", RUN, FolderSource(sf001), datadir=out_dir, max_rows_per_shard=1000)
    shards = sorted(os.path.basename(p) for p in glob.glob(f"{res.outputs[0].path}/*.parquet"))
    total = len(shards)
    assert total >= 6
    assert shards == [f"LEDGERHUB_SRC_LEDGER_20240215_023000-{i:05d}-of-{total:05d}.parquet" for i in range(total)]
    back = spark.read.parquet(res.outputs[0].path)
    assert back.count() == res.outputs[0].row_count
    assert all(f.dataType.simpleString() == "string" for f in back.schema.fields)


def test_compaction_keeps_the_multiset(spark, sf001, out_dir):
    src = spark.read.parquet(f"{sf001}/src_ledger.parquet").select("entry_id", "amount")
    files.write_parquet(spark, src, f"{out_dir}/s", max_records_per_file=2000)
    delivery.compact(spark, f"{out_dir}/s", f"{out_dir}/c", n_files=1)
    assert len(glob.glob(f"{out_dir}/c/*.parquet")) == 1
    c = spark.read.parquet(f"{out_dir}/c")
    assert c.exceptAll(src).count() == 0 and src.exceptAll(c).count() == 0


def test_archive_holds_every_file_and_unpacks(spark, sf001, spec101, out_dir):
    res = jobs.extract_table(spark, spec101, "src_ledger", RUN, FolderSource(sf001), datadir=out_dir)
    folder = "Shop_20240215_023000"
    # Hadoop's local file system keeps hidden .crc checksum files beside each
    # file and leaves them out of its listings; other storage has none.
    raw_files = sorted(
        os.path.relpath(os.path.join(d, f), f"{out_dir}/raw")
        for d, _, fs_ in os.walk(f"{out_dir}/raw/{folder}") for f in fs_ if not f.endswith(".crc")
    )
    arch = delivery.archive_run(spark, out_dir, folder, volume_bytes=2048)
    assert len(arch.volumes) > 1
    members = []
    for v in arch.volumes:
        with tarfile.open(v, "r:gz") as t:
            members += [m.name for m in t.getmembers()]
    assert sorted(members) == raw_files
    assert f"{folder}/SUMMARY_SHOP_20240215_023000.txt" in members
    assert sorted(r["member"] for r in arch.index.collect()) == raw_files
    dest = f"{out_dir}/unpacked"
    delivery.unpack_volumes(spark, list(arch.volumes), dest)
    a = spark.read.parquet(f"{dest}/{folder}/{res.outputs[0].filename}.parquet")
    b = spark.read.parquet(res.outputs[0].path)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_archive_fails_without_run_folder(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        delivery.archive_run(spark, out_dir, "Nope_20240101_000000")


def test_compressed_delivery_keeps_raw(spark, sf001, out_dir):
    job = load_job_spec(
        spark.read.parquet(f"{sf001}/source_specs.parquet"), spark.read.parquet(f"{sf001}/table_specs.parquet"), 106
    )
    res = jobs.extract_table(spark, job, "src_accounts", RUN, FolderSource(sf001), datadir=out_dir)
    before = sorted(glob.glob(f"{out_dir}/raw/**", recursive=True))
    folder = res.run.folder_name("Acct")
    out = delivery.deliver_compressed(
        spark, out_dir, folder, [(res.outputs[0].filename, "txt", ",")], res.run.summary_name("Acct")
    )
    assert sorted(glob.glob(f"{out_dir}/raw/**", recursive=True)) == before
    gz = glob.glob(f"{out}/{res.outputs[0].filename}.txt/*.txt.gz")
    assert gz
    assert os.path.exists(f"{out}/SUMMARY_ACCT_20240215_023000.txt.gz")
    back = files.read_text(spark, f"{out}/{res.outputs[0].filename}.txt", sep=",")
    assert back.count() == res.outputs[0].row_count


def test_failed_entry_is_raised_after_the_others_are_recorded(spark, out_dir):
    src_dir = f"{out_dir}/tables"
    spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string").write.parquet(f"{src_dir}/good.parquet")
    spark.createDataFrame([(1, 0)], "id int, z int").write.parquet(f"{src_dir}/bad.parquet")
    job = JobSpec(
        SourceSpec(1, "Mix", "p", "d", extract_type="full"),
        (
            TableSpec(1, 1, "good", "id, v"),
            TableSpec(1, 2, "bad", "id DIV z AS q"),  # resolves, then fails on the data (division by zero)
            TableSpec(1, 3, "good2", "id"),
        ),
    )
    spark.createDataFrame([(7,)], "id int").write.parquet(f"{src_dir}/good2.parquet")
    with pytest.raises(Exception):
        jobs.extract_run(spark, job, RUN, FolderSource(src_dir), datadir=f"{out_dir}/out")
    folder = f"{out_dir}/out/raw/Mix_20240215_023000"
    assert summary_lines(f"{folder}/SUMMARY_MIX_20240215_023000.txt") == [
        "MIX_GOOD_20240215_023000|2", "MIX_GOOD2_20240215_023000|1", "",
    ]
    assert not os.path.exists(f"{folder}/MIX_BAD_20240215_023000.parquet")


def test_daily_slice_files_are_sized_not_one_per_scan_task(spark, out_dir):
    src_dir = f"{out_dir}/tables"
    rows = [(i, f"2024-02-{14 - i % 2:02d} 10:00:00") for i in range(400)]  # every file holds both days
    df = spark.createDataFrame(rows, "id int, ts string").selectExpr("id", "CAST(ts AS TIMESTAMP_NTZ) ts")
    df.repartition(8).write.parquet(f"{src_dir}/t.parquet")
    assert len(glob.glob(f"{src_dir}/t.parquet/*.parquet")) == 8
    daily = JobSpec(SourceSpec(1, "S", "p", "d", extract_type="daily", date_type="equal"), (TableSpec(1, 1, "t", "id", (), "DATE(ts)"),))
    res = jobs.extract_table(spark, daily, "t", RUN, FolderSource(src_dir), datadir=f"{out_dir}/daily")
    assert res.outputs[0].row_count == 200
    assert len(glob.glob(f"{res.outputs[0].path}/*.parquet")) == 1
    full = JobSpec(SourceSpec(1, "S", "p", "d", extract_type="full"), (TableSpec(1, 1, "t", "id"),))
    res = jobs.extract_table(spark, full, "t", RUN, FolderSource(src_dir), datadir=f"{out_dir}/full")
    assert res.outputs[0].row_count == 400
    # A full extract is written straight from the scan: one file per scan task.
    scan_tasks = spark.read.parquet(f"{src_dir}/t.parquet").rdd.getNumPartitions()
    assert scan_tasks > 1
    assert len(glob.glob(f"{res.outputs[0].path}/*.parquet")) == scan_tasks
