"""What specifications may say, and which back end they choose."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quarry.functions.runs import RunContext, run_id_of
from quarry.plans import jobs
from quarry.sinks import delivery
from quarry.sources.tables import FolderSource
from quarry.spec import JobSpec, SourceSpec, SpecError, TableSpec, job_from_mapping

RUN = "2024-02-15T02:30:00.000000"


def job(date_column="DATE(booked_at)", columns="entry_id, account_code", **source):
    settings = {"extract_type": "daily", "date_type": "equal"} | source
    return JobSpec(SourceSpec(1, "S", "p", "d", **settings), (TableSpec(1, 1, "src_ledger", columns, ("entry_id", "account_code"), date_column),))


def test_subquery_on_another_table_in_a_fresh_session(spark, sf0001, out_dir):
    spec = job(columns="entry_id, account_code, (SELECT MAX(updated_at) FROM src_accounts) AS newest")
    res = jobs.extract_run(spark.newSession(), spec, RUN, FolderSource(sf0001), datadir=out_dir)
    assert "newest" in spark.read.parquet(res.outputs[0].path).columns


@pytest.mark.parametrize("expression", ["MAX(booked_at)", "booked_at day", "entry_id, booked_at", "no_such_column"])
def test_invalid_date_expressions_are_refused(spark, sf0001, out_dir, expression):
    with pytest.raises(SpecError) as e:
        jobs.extract_run(spark, job(expression), RUN, FolderSource(sf0001), datadir=out_dir)
    assert e.value.problems == ("bad_date_column",)


def test_no_view_of_an_extract_stays(spark, sf0001, out_dir):
    jobs.extract_run(spark, job(), RUN, FolderSource(sf0001), datadir=out_dir)
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("quarry_")]


def test_distributed_engine_writes_named_shards(spark, sf0001, out_dir):
    res = jobs.extract_run(spark, job(engine="dataflow"), RUN, FolderSource(sf0001), datadir=out_dir)
    names = [n for n in os.listdir(res.outputs[0].path) if n.endswith(".parquet")]
    assert names and all(n.startswith("S_SRC_LEDGER_20240215_023000-0") and "-of-" in n for n in names)
    assert {t for _, t in spark.read.parquet(res.outputs[0].path).dtypes} == {"string"}
    with pytest.raises(SpecError):
        jobs.extract_run(spark, job(engine="dataflow", output_format="txt"), RUN, FolderSource(sf0001), datadir=out_dir)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Singapore"])
def test_run_ids_are_wall_clock_in_any_session_zone(spark, zone):
    text = "2024-03-10T02:30:00.000000"  # an hour that New York skips
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),), (None,)], "t timestamp_ntz")
        got = [r[0] for r in rows.select(run_id_of(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["20240310_023000", None] and got[0] == RunContext.of(text).run_id


def test_archive_volumes_take_a_task_each_and_replace_the_earlier_set(spark, out_dir):
    folder = f"{out_dir}/raw/R_1"
    os.makedirs(folder)
    for i in range(9):
        with open(f"{folder}/{i}.txt", "w") as f:
            f.write(str(i) * 1000)
    before = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("archive", "archive")
    first = delivery.archive_folder(spark, out_dir, "R_1", volume_bytes=1000)
    stages = [before.getStageInfo(s) for j in before.getJobIdsForGroup("archive") for s in before.getJobInfo(j).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(first.volumes) == 9 and max(s.numTasks for s in stages if s) == 9
    again = delivery.archive_folder(spark, out_dir, "R_1", volume_bytes=5000)
    there = sorted(n for n in os.listdir(f"{out_dir}/outbound") if n.endswith(".tar.gz"))
    assert there == sorted(os.path.basename(v) for v in again.volumes) and len(there) == 2


def test_mapping_gives_the_same_specification(spark):
    mapping = {
        "environment": "dev",
        "source": {"name": "S", "project": "p", "dataset": "d", "extract_type": "full"},
        "output": {"format": "txt", "separator": "|", "datadir": "/x"},
        "tables": [{"name": "t", "columns_query": "a", "header": ["a"]}],
    }
    source = SourceSpec(5, "S", "p", "d", environment="dev", extract_type="full", output_format="txt", separator="|", datadir="/x")
    assert job_from_mapping(mapping, 5) == JobSpec(source, (TableSpec(5, 1, "t", "a", ("a",), None),))
    with pytest.raises(SpecError):
        job_from_mapping(mapping | {"sauce": {}})
    with pytest.raises(SpecError):
        job_from_mapping(mapping | {"output": {"fromat": "txt"}})
