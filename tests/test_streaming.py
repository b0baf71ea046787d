"""Continuous extracts survive a stop and restart without loss or repeats."""

import datetime as dt
from collections import Counter

from quarry.streaming.incremental import (
    read_daily_slices, read_incremental_output, start_daily_slices, start_incremental_extract,
)

SCHEMA = "entry_id bigint, booked_at timestamp_ntz, loaded_at timestamp_ntz"


def _waves(spark):
    w1 = [(1, dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 11)), (2, dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 1, 13)),
          (2, dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 1, 13))]
    # A late row for 2024-01-01, a row with no booking time, a new day.
    w2 = [(3, dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 5, 8)), (4, None, dt.datetime(2024, 1, 5, 9)),
          (5, dt.datetime(2024, 1, 4, 9), dt.datetime(2024, 1, 5, 10))]
    return [spark.createDataFrame(w1, SCHEMA), spark.createDataFrame(w2, SCHEMA)]


def _run_twice(spark, out_dir, start):
    landing, ckpt, out = f"{out_dir}/landing", f"{out_dir}/ckpt", f"{out_dir}/out"
    for wave in _waves(spark):
        wave.coalesce(1).write.mode("append").parquet(landing)
        q = start(spark.readStream.schema(SCHEMA).parquet(landing), out, ckpt)
        q.awaitTermination()
    return out


def test_incremental_extract_restart(spark, out_dir):
    def start(stream, out, ckpt):
        return start_incremental_extract(
            stream, "entry_id, booked_at, loaded_at", out, ckpt,
            table_alias="t", time_column="loaded_at", output_prefix="T",
        )

    out = _run_twice(spark, out_dir, start)
    rows = read_incremental_output(spark, out).collect()
    assert Counter(r["entry_id"] for r in rows) == Counter({1: 1, 2: 2, 3: 1, 4: 1, 5: 1})
    assert all(r["load_date"] for r in rows)
    summary = open(f"{out}/SUMMARY_T.txt").read().splitlines()
    assert len(summary) == 2 and sum(int(l.split("|")[1]) for l in summary) == 6


def test_daily_slices_restart_and_late_rows(spark, out_dir):
    def start(stream, out, ckpt):
        return start_daily_slices(stream, out, ckpt, date_expr="DATE(booked_at)", columns=["entry_id", "booked_at", "loaded_at"])

    out = _run_twice(spark, out_dir, start)
    rows = read_daily_slices(spark, out, ["entry_id", "booked_at", "loaded_at"]).collect()
    by_day = Counter((r["booked_day"], r["entry_id"]) for r in rows)
    assert by_day == Counter({(dt.date(2024, 1, 1), 1): 1, (dt.date(2024, 1, 1), 2): 2, (dt.date(2024, 1, 1), 3): 1, (dt.date(2024, 1, 4), 5): 1})
