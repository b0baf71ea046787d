"""Upserts, overlap merges and late rows, checked against brute force."""

import datetime as dt
from collections import Counter

from quarry.plans.history import daily_deliveries, late_rows, latest_per_key, merge_overlapping, merge_run


def _ledger(spark):
    rows = [
        (1, "a", 10, dt.datetime(2024, 1, 1, 9)),
        (1, "a", 11, dt.datetime(2024, 1, 3, 9)),   # correction, later
        (2, "b", 20, dt.datetime(2024, 1, 2, 9)),
        (2, "b", 20, dt.datetime(2024, 1, 2, 9)),   # exact repeat
        (3, "c", 30, dt.datetime(2024, 1, 3, 1)),
        (3, "c", 31, dt.datetime(2024, 1, 1, 1)),   # older version arrives in another run
        (4, None, None, dt.datetime(2024, 1, 9, 9)),  # outside the runs
    ]
    return spark.createDataFrame(rows, "entry_id bigint, code string, amount int, loaded_at timestamp_ntz")


def test_run_by_run_merge_equals_batch_and_reruns_change_nothing(spark, out_dir):
    src = _ledger(spark)
    runs = [dt.date(2024, 1, 2) + dt.timedelta(days=i) for i in range(3)]
    target = f"{out_dir}/current"
    for d in runs:
        delivered = daily_deliveries(src, ["entry_id", "code", "amount", "loaded_at"], "DATE(loaded_at)", d, d)
        merge_run(spark, target, delivered, "entry_id", "loaded_at")
    cols = ["entry_id", "code", "amount", "loaded_at", "load_date"]
    once = sorted(tuple(r) for r in spark.read.parquet(target).select(*cols).collect())
    d = runs[1]
    merge_run(spark, target, daily_deliveries(src, ["entry_id", "code", "amount", "loaded_at"], "DATE(loaded_at)", d, d), "entry_id", "loaded_at")
    again = sorted(tuple(r) for r in spark.read.parquet(target).select(*cols).collect())
    batch = latest_per_key(
        daily_deliveries(src, ["entry_id", "code", "amount", "loaded_at"], "DATE(loaded_at)", runs[0], runs[-1]),
        "entry_id", "loaded_at",
    )
    assert once == again == sorted(tuple(r) for r in batch.select(*cols).collect())
    got = {r["entry_id"]: (r["amount"], r["load_date"]) for r in batch.collect()}
    assert got == {1: (11, "2024-01-04T02:30:00.000000"), 2: (20, "2024-01-03T02:30:00.000000"), 3: (30, "2024-01-04T02:30:00.000000")}


def test_merge_overlapping_keeps_max_multiplicity(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "k int, v string").selectExpr("*", "'r1' AS load_date")
    b = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y"), (2, "y"), (3, None)], "k int, v string").selectExpr("*", "'r2' AS load_date")
    got = Counter(tuple(r) for r in merge_overlapping([a, b], ["k", "v"]).collect())
    assert got == Counter({(1, "x", "r1"): 2, (2, "y", "r1"): 3, (3, None, "r2"): 1})


def test_merge_overlapping_splits_rows_with_many_copies(spark):
    a = spark.createDataFrame([(1, "x")] * 7 + [(2, "y")] * 2, "k int, v string").selectExpr("*", "'r1' AS load_date")
    b = spark.createDataFrame([(1, "x")] * 3 + [(2, "y")] * 3 + [(3, None)], "k int, v string").selectExpr("*", "'r2' AS load_date")
    for chunk in (1, 2, 3, 100):
        got = Counter(tuple(r) for r in merge_overlapping([a, b], ["k", "v"], chunk_rows=chunk).collect())
        assert got == Counter({(1, "x", "r1"): 7, (2, "y", "r1"): 3, (3, None, "r2"): 1}), chunk


def test_late_rows_brute_force(spark):
    rows = [
        (1, dt.datetime(2024, 1, 5, 10), dt.datetime(2024, 1, 5, 11)),   # on time
        (2, dt.datetime(2024, 1, 5, 23), dt.datetime(2024, 1, 6, 2, 29)),  # just in time
        (3, dt.datetime(2024, 1, 5, 23), dt.datetime(2024, 1, 6, 2, 31)),  # missed run 20240106
        (4, dt.datetime(2023, 12, 20), dt.datetime(2024, 1, 20)),          # before the run range
        (5, None, dt.datetime(2024, 1, 20)),
    ]
    src = spark.createDataFrame(rows, "id int, booked_at timestamp_ntz, loaded_at timestamp_ntz")
    got = late_rows(src, "DATE(booked_at)", "loaded_at", dt.date(2024, 1, 2), dt.date(2024, 4, 1), columns=["id"]).collect()
    assert [(r["id"], r["missed_run_id"]) for r in got] == [(3, "20240106_023000")]


def _current_rows(spark, table):
    return sorted(tuple(r) for r in table.read(spark).select("entry_id", "code", "amount", "loaded_at", "load_date").collect())


def test_current_table_in_place_runs_reruns_and_compaction(spark, out_dir):
    from quarry.plans.history import CurrentTable

    src = _ledger(spark)
    cols = ["entry_id", "code", "amount", "loaded_at"]
    runs = [dt.date(2024, 1, 2) + dt.timedelta(days=i) for i in range(3)]
    table = CurrentTable(f"{out_dir}/current", ("entry_id",), "loaded_at")
    seen = []
    for d in runs:
        table.apply_run(spark, d.strftime("%Y%m%d_023000"), daily_deliveries(src, cols, "DATE(loaded_at)", d, d))
        seen.append(_current_rows(spark, table))
    # After the first run (rows loaded 2024-01-01) only its deliveries are current.
    assert [(r[0], r[2]) for r in seen[0]] == [(1, 10), (3, 31)]
    batch = latest_per_key(daily_deliveries(src, cols, "DATE(loaded_at)", runs[0], runs[-1]), "entry_id", "loaded_at")
    want = sorted(tuple(r) for r in batch.select(*cols, "load_date").collect())
    assert seen[-1] == want
    # Applying a run again replaces its delta with the same rows.
    d = runs[1]
    table.apply_run(spark, d.strftime("%Y%m%d_023000"), daily_deliveries(src, cols, "DATE(loaded_at)", d, d))
    assert _current_rows(spark, table) == want
    assert len(table.applied_runs(spark)) == 3
    # Compaction folds the deltas into the base and changes no current row.
    table.compact(spark)
    assert table.applied_runs(spark) == []
    assert _current_rows(spark, table) == want
    # A run applied again after compaction still changes nothing.
    table.apply_run(spark, d.strftime("%Y%m%d_023000"), daily_deliveries(src, cols, "DATE(loaded_at)", d, d))
    assert _current_rows(spark, table) == want


def test_current_table_empty_run_and_missing_table(spark, out_dir):
    import pytest

    from quarry.plans.history import CurrentTable

    src = _ledger(spark)
    table = CurrentTable(f"{out_dir}/empty", ("entry_id",), "loaded_at")
    with pytest.raises(FileNotFoundError):
        table.read(spark)
    day = dt.date(2024, 2, 1)  # no row was loaded the day before
    assert table.apply_run(spark, "20240201_023000", daily_deliveries(src, ["entry_id", "code", "amount", "loaded_at"], "DATE(loaded_at)", day, day)) == 0
    assert table.read(spark).count() == 0


def test_rerun_missed_replaces_outputs_and_manifest_lines(spark, out_dir):
    from quarry.plans.backfill import backfill_days
    from quarry.plans.history import rerun_missed
    from quarry.sources.tables import FolderSource
    from quarry.spec import JobSpec, SourceSpec, TableSpec

    rows = [
        (1, dt.datetime(2024, 1, 5, 10), dt.datetime(2024, 1, 5, 11)),    # on time for run 20240106
        (2, dt.datetime(2024, 1, 5, 23), dt.datetime(2024, 1, 6, 3)),     # late for run 20240106
        (3, dt.datetime(2024, 1, 5, 23), dt.datetime(2024, 1, 6, 3)),     # late, same run
        (4, dt.datetime(2024, 1, 7, 8), dt.datetime(2024, 1, 9, 0)),      # late for run 20240108
        (5, dt.datetime(2024, 1, 6, 8), dt.datetime(2024, 1, 6, 9)),      # on time for run 20240107
        (6, None, dt.datetime(2024, 1, 6, 9)),
    ]
    full = spark.createDataFrame(rows, "entry_id int, booked_at timestamp_ntz, loaded_at timestamp_ntz")
    seen, now = f"{out_dir}/seen", f"{out_dir}/now"
    # What the first runs saw: only rows loaded by 02:30 on the day after their booking day.
    full.where("loaded_at <= to_timestamp_ntz(concat(date_add(DATE(booked_at), 1), ' 02:30:00'))").write.parquet(f"{seen}/led.parquet")
    full.write.parquet(f"{now}/led.parquet")
    job = JobSpec(
        SourceSpec(0, "Fin", "p", "d", extract_type="daily", date_type="equal"),
        (TableSpec(0, 1, "led", "entry_id, booked_at", (), "DATE(booked_at)"),),
    )
    root = f"{out_dir}/out"
    days = [dt.date(2024, 1, 6) + dt.timedelta(days=i) for i in range(3)]
    first = {r.run.run_id: r.outputs[0].row_count for r in backfill_days(spark, job, "led", days, FolderSource(seen), datadir=root)}
    assert first == {"20240106_023000": 1, "20240107_023000": 1, "20240108_023000": 0}
    missed = late_rows(full, "DATE(booked_at)", "loaded_at", days[0], days[-1], columns=["entry_id"])
    again = rerun_missed(spark, job, "led", missed, FolderSource(now), datadir=root)
    assert {r.run.run_id: r.outputs[0].row_count for r in again} == {"20240106_023000": 3, "20240108_023000": 1}
    for r in again:
        back = spark.read.parquet(r.outputs[0].path)
        assert back.count() == r.outputs[0].row_count
        lines = [l for l in open(r.summary_path, encoding="utf-8").read().split("\n") if l]
        assert lines == [f"{r.outputs[0].filename}|{r.outputs[0].row_count}"]
    # The run that missed nothing keeps its first output.
    kept = spark.read.parquet(f"{root}/raw/Fin_20240107_023000/FIN_LED_20240107_023000.parquet")
    assert [x["entry_id"] for x in kept.collect()] == [5]


def test_current_table_resolves_base_against_later_deltas(spark, out_dir):
    from quarry.plans.history import CurrentTable

    schema = "k int, v string, t int"
    table = CurrentTable(f"{out_dir}/cur", ("k",), "t")
    table.apply_run(spark, "r1", spark.createDataFrame([(1, "a", 5), (2, "b", 5), (None, "n", 5), (3, "c", 5)], schema))
    table.compact(spark)
    # Run 2: a newer version of 1, an older version of 2 (the base keeps its own),
    # a newer null-key version and a new key.
    table.apply_run(spark, "r2", spark.createDataFrame([(1, "a2", 6), (2, "b0", 4), (None, "n2", 7), (4, "d", 1)], schema))
    got = sorted((r["k"] if r["k"] is not None else -1, r["v"], r["t"]) for r in table.read(spark).collect())
    assert got == [(-1, "n2", 7), (1, "a2", 6), (2, "b", 5), (3, "c", 5), (4, "d", 1)]
    everything = spark.createDataFrame(
        [(1, "a", 5), (2, "b", 5), (None, "n", 5), (3, "c", 5), (1, "a2", 6), (2, "b0", 4), (None, "n2", 7), (4, "d", 1)], schema
    )
    brute = sorted((r["k"] if r["k"] is not None else -1, r["v"], r["t"]) for r in latest_per_key(everything, "k", "t").collect())
    assert got == brute


def test_ties_on_the_version_time_resolve_the_same_way_every_time(spark):
    rows = [(1, "b", 5, {"x": 1}), (1, "c", 5, {"x": 2}), (1, None, 5, None), (2, "a", None, None), (2, "z", 1, None)]
    df = spark.createDataFrame(rows, "k int, v string, t int, m map<string,int>")
    got = {r["k"]: (r["v"], r["t"]) for r in latest_per_key(df, "k", "t").collect()}
    # The greatest v wins the tie of key 1 (a map column cannot order and is left out).
    assert got == {1: ("c", 5), 2: ("z", 1)}
    shuffled = df.select("m", "t", "v", "k").repartition(3)
    again = {r["k"]: (r["v"], r["t"]) for r in latest_per_key(shuffled, "k", "t").collect()}
    assert again == got


def test_ledger_runs_one_by_one_with_compactions_equal_brute_force_after_every_run(spark, sf0001, out_dir):
    from quarry.plans.history import CurrentTable

    src = spark.read.parquet(f"{sf0001}/src_ledger.parquet")
    cols = ["entry_id", "account_code", "amount", "loaded_at"]
    rows = [tuple(r) for r in src.select(*cols).collect()]
    table = CurrentTable(f"{out_dir}/ledger_current", ("entry_id",), "loaded_at")
    latest: dict = {}
    days = [dt.date(2024, 1, 10) + dt.timedelta(days=i) for i in range(7)]
    for i, d in enumerate(days):
        table.apply_run(spark, d.strftime("%Y%m%d_023000"), daily_deliveries(src, cols, "DATE(loaded_at)", d, d))
        if i % 3 == 2:
            table.compact(spark)
        stamp = f"{d.isoformat()}T02:30:00.000000"
        for r in rows:
            if r[3] is not None and r[3].date() == d - dt.timedelta(days=1):
                if r[0] not in latest or r[3] > latest[r[0]][0]:
                    latest[r[0]] = (r[3], stamp)
        got = table.read(spark).select("entry_id", "loaded_at", "load_date").collect()
        assert len(got) == len(latest)
        assert {(r[0], r[1], r[2]) for r in got} == {(k, v[0], v[1]) for k, v in latest.items()}
    assert len(latest) > 0
