"""Executing the extracts that logged requests ask for."""

import datetime as dt
import os

from quarry.plans.requests import plan_runs, run_planned
from quarry.sources.tables import FolderSource


def test_run_planned_groups_by_spec_and_run_and_reports_failures(spark, sf001, out_dir):
    t = dt.datetime(2024, 2, 15, 1)
    reqs = spark.createDataFrame(
        [
            (1, 101, "src_ledger", "2024-02-15T02:30:00", 1, t, "ops"),
            (2, 101, "src_ledger", "2024-02-15T02:30:00", 2, t, "ops"),   # retry of 1
            (3, 101, "events", "2024-02-15T02:30:00", 1, t, "ops"),
            (4, 102, "src_ledger", "2024-02-16T02:30:00", 1, t, "ops"),
            (5, 999, "src_ledger", "2024-02-15T02:30:00", 1, t, "ops"),   # no such spec: never planned
            (6, 110, "src_ledger", "2024-02-15T02:30:00", 1, t, "ops"),   # spec with a misspelt extract type
        ],
        "request_id bigint, spec_id bigint, table_name string, rundate string, attempt int, requested_at timestamp_ntz, requested_by string",
    )
    specs = spark.read.parquet(f"{sf001}/source_specs.parquet")
    entries = spark.read.parquet(f"{sf001}/table_specs.parquet")
    plan = plan_runs(reqs, specs, entries)
    assert plan.count() == 4
    done = run_planned(spark, plan, specs, entries, FolderSource(sf001), datadir=out_dir)
    by_spec = {d.spec_id: d for d in done}
    assert sorted(by_spec) == [101, 102, 110]
    assert by_spec[110].result is None and "SpecError" in by_spec[110].error
    shop = by_spec[101].result
    assert by_spec[101].tables == ("events", "src_ledger")
    lines = [l for l in open(shop.summary_path, encoding="utf-8").read().split("\n") if l]
    assert sorted(l.split("|")[0] for l in lines) == ["SHOP_EVENTS_20240215_023000", "SHOP_SRC_LEDGER_20240215_023000"]
    assert os.path.isdir(f"{out_dir}/raw/Shop_20240216_023000/SHOP_SRC_LEDGER_20240216_023000.txt")
