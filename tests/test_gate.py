"""The delivery gate: a run is packaged only when its manifest agrees with its shards."""

import glob
import os

import pytest

from quarry.plans.gate import package_if_reconciled, shard_listing, summary_lines
from quarry.plans.sharded import extract_sharded
from quarry.sinks import fs
from quarry.sources.tables import FolderSource
from quarry.spec import load_job_spec

RUN = "2024-02-15T02:30:00.000000"


@pytest.fixture()
def sharded_run(spark, sf001, out_dir):
    job = load_job_spec(
        spark.read.parquet(f"{sf001}/source_specs.parquet"), spark.read.parquet(f"{sf001}/table_specs.parquet"), 103
    )
    res = extract_sharded(spark, job, "src_ledger", RUN, FolderSource(sf001), datadir=out_dir, max_rows_per_shard=1000)
    folder = res.run.folder_name(job.source.source_name)
    return res, folder, res.run.summary_name(job.source.source_name)


def test_summary_lines_keep_file_order_and_malformed_lines(spark, out_dir):
    folder = "Shop_20240215_023000"
    os.makedirs(f"{out_dir}/raw/{folder}")
    with open(f"{out_dir}/raw/{folder}/SUMMARY.txt", "w", encoding="utf-8") as f:
        f.write("A_X|3\nB_X\t4\n\nC_X|0\n")
    rows = summary_lines(spark, out_dir, folder, "SUMMARY.txt").orderBy("line_no").collect()
    assert [(r["line_no"], r["line"]) for r in rows] == [(0, "A_X|3"), (1, "B_X\t4"), (2, ""), (3, "C_X|0")]
    assert {r["summary_path"] for r in rows} == {f"raw/{folder}/SUMMARY.txt"}


def test_zero_row_shard_is_listed_with_count_zero(spark, out_dir):
    folder = "Shop_20240215_023000"
    out = f"{out_dir}/raw/{folder}/SHOP_T_20240215_023000.parquet"
    spark.range(0).selectExpr("cast(id as string) as v").coalesce(1).write.parquet(out)
    part = [n for n in os.listdir(out) if n.endswith(".parquet")][0]
    os.rename(f"{out}/{part}", f"{out}/SHOP_T_20240215_023000-00000-of-00001.parquet")
    rows = shard_listing(spark, out_dir, folder).collect()
    assert [(r["blob_name"], r["footer_rows"]) for r in rows] == [
        (f"raw/{folder}/SHOP_T_20240215_023000/SHOP_T_20240215_023000-00000-of-00001.parquet", 0)
    ]


def test_empty_run_reconciles_and_is_packaged(spark, sf001, out_dir):
    job = load_job_spec(
        spark.read.parquet(f"{sf001}/source_specs.parquet"), spark.read.parquet(f"{sf001}/table_specs.parquet"), 103
    )
    # A since-extract from a cut-off after every row: no row qualifies.
    res = extract_sharded(spark, job, "src_ledger", "2030-01-01T02:30:00.000000", FolderSource(sf001), datadir=out_dir)
    assert res.outputs[0].row_count == 0
    gate = package_if_reconciled(
        spark, out_dir, res.run.folder_name(job.source.source_name), res.run.summary_name(job.source.source_name)
    )
    assert [(r["manifest_count"], r["written_count"], r["status"]) for r in gate.reconciliation.collect()] == [
        (0, 0, "match")
    ]
    assert gate.archive is not None
