"""The run context: cut-off, run id and names from the run argument."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.runs import (
    RunContext, RunTimestampError, cutoff_of, output_name_of, parse_run_ts, run_id_of,
)

# rundate, cut-off, run id
RUN_EDGES = [
    ("2021-10-13T12:26:00.000000", dt.date(2021, 10, 12), "20211013_122600"),
    ("2024-03-01T00:00:00", dt.date(2024, 2, 29), "20240301_000000"),
    ("2024-01-01", dt.date(2023, 12, 31), "20240101_000000"),
    ("2024-01-16T02:30:00+08:00", dt.date(2024, 1, 15), "20240116_023000"),
    ("2024-01-16T02:30:00.999999", dt.date(2024, 1, 15), "20240116_023000"),
    ("2024-01-16 02:30", dt.date(2024, 1, 15), "20240116_023000"),
    ("2024-01-16T02:30:00Z", dt.date(2024, 1, 15), "20240116_023000"),
]
INVALID = [" 2024-01-16", "2024-02-30", "yesterday", "", "24/03/2024 02:30", "2024-01-16T24:00:00",
           "2024-01-16T02:30:00.1234567", "2024-01-16\n", "2024-1-16"]


@pytest.mark.parametrize("rundate,cutoff,run_id", RUN_EDGES)
def test_python_context(rundate, cutoff, run_id):
    run = RunContext.of(rundate)
    assert run.cutoff == cutoff
    assert run.run_id == run_id
    assert run.rundate == rundate
    assert run.output_name("Shop", "events") == f"SHOP_EVENTS_{run_id}"
    assert run.folder_name("Shop") == f"Shop_{run_id}"
    assert run.summary_name("Shop") == f"SUMMARY_SHOP_{run_id}.txt"


@pytest.mark.parametrize("text", INVALID)
def test_python_rejects(text):
    with pytest.raises(RunTimestampError):
        RunContext.of(text)


def test_columns_agree_with_python(spark):
    rows = [(r,) for r, _, _ in RUN_EDGES] + [(t,) for t in INVALID] + [(None,)]
    df = spark.createDataFrame(rows, "rundate string")
    ts = parse_run_ts(F.col("rundate"))
    got = df.select("rundate", cutoff_of(ts).alias("c"), run_id_of(ts).alias("r")).collect()
    by = {g["rundate"]: (g["c"], g["r"]) for g in got}
    for rundate, cutoff, run_id in RUN_EDGES:
        assert by[rundate] == (cutoff, run_id)
    for t in INVALID + [None]:
        assert by[t] == (None, None)


def test_output_name_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("Shop", "events", "20240101_000000"), (None, "t", "x"), ("s", "t", None)], "s string, t string, r string")
    got = [r[0] for r in df.select(output_name_of(F.col("s"), F.col("t"), F.col("r"))).collect()]
    assert got == ["SHOP_EVENTS_20240101_000000", None, None]


def test_fractions_are_cut_not_rounded(spark):
    df = spark.createDataFrame([("2024-01-16T23:59:59.999999",)], "rundate string")
    assert df.select(run_id_of(parse_run_ts(F.col("rundate")))).first()[0] == "20240116_235959"
