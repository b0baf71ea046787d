"""Running and recent totals within a key, against a row-by-row calculation."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.operators.running import with_running, with_versions
from quarry.plans import jobs
from quarry.sources.tables import FolderSource
from quarry.spec import BAD_SELECT_LIST, RunningColumns, SpecError, VersionColumns, job_from_mapping

SPEC = RunningColumns(
    "k", "at", days=2,
    totals={"total": ("sum", "x"), "rows_so_far": ("count", "x")},
    recent={"lately": ("sum", "x"), "least": ("min", "x"), "most": ("max", "x"), "n_lately": ("count", "x")},
)


def expected(rows, days=2):
    out = []
    for k, at, x, key in rows:
        own = [r for r in rows if r[0] == k]
        upto = [r[2] for r in own if r[1] is None or (at is not None and r[1] <= at)]
        near = [r[2] for r in own if (r[1] is None if at is None else r[1] is not None and at - dt.timedelta(days=days) <= r[1] <= at)]
        upto, near = ([v for v in values if v is not None] for values in (upto, near))
        some = lambda f, values: f(values) if values else None
        out.append((k, at, x, key, some(sum, upto), len(upto), some(sum, near), some(min, near), some(max, near), len(near)))
    return Counter(out)


def made_rows():
    rng = random.Random(4)
    start = dt.datetime(1969, 12, 29)  # both sides of the epoch
    rows = []
    for i in range(500):
        moment = start + dt.timedelta(minutes=rng.choice([1, 60, 7]) * rng.randrange(1500), microseconds=rng.choice([0, 0, 1, 999_999]))
        amount = None if rng.random() < 0.1 else Decimal(rng.randrange(-5000, 5000)) / 100
        rows.append((rng.choice(["hot", "hot", "a", "a ", None]), None if rng.random() < 0.05 else moment, amount, i % 7))
    edge = start + dt.timedelta(hours=5)
    rows += [("edge", edge + d, Decimal(1), 0) for d in (dt.timedelta(0), dt.timedelta(days=2), dt.timedelta(days=2, microseconds=1))]
    return rows + rows[:20] + [("void", None, None, 1)]


def test_equals_a_row_by_row_calculation(spark):
    rows = made_rows()
    df = spark.createDataFrame(rows, "k string, at timestamp_ntz, x decimal(10,2), key int").repartition(5)
    got = with_running(df, SPEC)
    assert dict(got.dtypes)["total"] == "decimal(20,2)" and dict(got.dtypes)["most"] == "decimal(10,2)"
    assert Counter(tuple(r) for r in got.collect()) == expected(rows)


def test_dates_and_no_rows(spark):
    rows = [("a", dt.date(2024, 1, d), d, 0) for d in (1, 2, 3, 3, 9)]
    df = spark.createDataFrame(rows, "k string, at date, x long, key int")
    assert Counter(tuple(r) for r in with_running(df, SPEC).collect()) == expected(rows)
    assert with_running(df.limit(0), SPEC).count() == 0


def test_a_hot_key_is_spread_over_tasks(spark):
    hot = spark.range(4000).selectExpr(
        "'hot' AS k", "TIMESTAMP_NTZ'2024-01-01 00:00:00' + make_dt_interval(0, 0, CAST(id AS INT)) AS at", "id AS x"
    )
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in with_running(hot, SPEC).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", kept[1])
    assert sum(sizes) == 4000 and max(sizes) < 1000


def test_entries_with_running_columns_are_checked_first(spark, sf0001, out_dir):
    def run(**running):
        table = {"name": "src_ledger", "columns_query": "entry_id, so_far", "running": {"key": "account_code", "order": "booked_at"} | running}
        source = {"name": "S", "project": "p", "dataset": "d", "extract_type": "full"}
        return jobs.extract_run(spark, job_from_mapping({"source": source, "tables": [table]}), "2024-02-15", FolderSource(sf0001), datadir=out_dir)

    for wrong in (
        {"totals": {"other": ("sum", "amount")}},
        {"totals": {"so_far": ("sum", "no_such_column")}},
        {"totals": {"so_far": ("median", "amount")}},
        {"totals": {"so_far": ("sum", "amount"), "Memo": ("sum", "amount")}},
        {"totals": {"so_far": ("sum", "amount")}, "order": "memo"},
    ):
        with pytest.raises(SpecError) as e:
            run(**wrong)
        assert BAD_SELECT_LIST in e.value.problems
    (output,) = run(totals={"so_far": ("count", "*")}).outputs
    assert output.row_count == spark.read.parquet(f"{sf0001}/src_ledger.parquet").count()


def test_the_version_that_held(spark):
    """Ties, nulls, keys without versions and repeated rows, against a search of every version."""
    rng = random.Random(8)
    time = lambda: None if rng.random() < 0.1 else dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(400))
    code = lambda: rng.choice(["hot", "hot", "a", "A", None])
    rows = [(code(), time(), i // 2) for i in range(300)] + [("unknown", dt.datetime(2024, 2, 1), 0)]
    versions = [(code(), time(), rng.choice(["x", "y", "é", None]), rng.randrange(3)) for _ in range(80)]
    spec = VersionColumns("versions", "k", "at", "since", {"name": "name", "level": "level", "valid_from": "since"})
    low = lambda v: (v[1], v[2] is not None, v[2] or "", v[3])
    want = Counter()
    for k, at, n in rows:
        held = [v for v in versions if v[0] == k and None not in (v[1], at) and v[1] <= at]
        _, since, name, level = max(held, key=low) if held else (None,) * 4
        want[(k, at, n, name, level, since)] += 1
    df = spark.createDataFrame(rows, "k string, at timestamp_ntz, n int").repartition(3)
    known = spark.createDataFrame(versions + versions[:9], "k string, since timestamp_ntz, name string, level int")
    assert Counter(tuple(r) for r in with_versions(df, known, spec).collect()) == want
    assert {r["name"] for r in with_versions(df, known.limit(0), spec).collect()} == {None}
    with pytest.raises(SpecError):
        with_versions(df.withColumnRenamed("n", "name"), known, spec)
