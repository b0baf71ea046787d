"""Stored tables run by run: states, withdrawals and time spans against plain Python."""

import datetime as dt
import random

import pytest

from quarry.plans.history import CurrentTable, HistoryTable
from quarry.sinks import versions

SCHEMA = "k int, v string, t timestamp_ntz, load_date string"


def made_up_runs(seed, n=6):
    rng = random.Random(seed)
    runs = []
    for i in range(n):
        # Key 1 is in a third of the rows; some versions arrive late, some twice, some keys are null.
        keys = [rng.choice([1, 1, 1, 2, 3, 4, 5, None, 10 + i]) for _ in range(rng.choice([0, 8, 12]))]
        rows = [(k, rng.choice(["a", "A", " a", None]), dt.datetime(2024, 1, 1 + rng.randrange(12), rng.randrange(2)), f"run{i}") for k in keys]
        runs.append((f"run{i}", rows + rows[:2]))
    return runs


def rank(row):
    """Null is lowest; the version time counts first, then the stamp and the value."""
    return row[2], row[3], (row[1] is not None, row[1] or "")


def latest(runs):
    best = {}
    for _, rows in runs:
        for r in rows:
            if r[0] not in best or rank(r) > rank(best[r[0]]):
                best[r[0]] = r
    return best


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def delivered(spark, out_dir):
    def write(runs):
        for name, rows in runs:
            spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(f"{out_dir}/delivered/{name}")
        return [(name, f"{out_dir}/delivered/{name}") for name, _ in runs]

    return write


@pytest.mark.parametrize("seed", [1, 2])
def test_current_table_knows_its_state_after_every_run(spark, out_dir, delivered, seed):
    runs = made_up_runs(seed)
    table = CurrentTable(f"{out_dir}/t", ("k",), "t")
    given = delivered(runs)
    table.apply_runs(spark, given[:4])
    if seed == 2:
        table.compact(spark)
    table.apply_runs(spark, given[4:])
    want = []
    for i, (name, _) in enumerate(runs):
        now = latest(runs[: i + 1])
        want.append((name, len(now), sum(r[3] == name for r in now.values())))
    assert table.states(spark) == want
    assert rows_of(table.read(spark)) == sorted(latest(runs).values(), key=str)
    if seed == 1:  # every version can still be read as it was
        numbers = versions.numbers(spark, table.path)
        assert [rows_of(table.read(spark, n)) for n in numbers[:3]] == [sorted(latest(runs[: i + 1]).values(), key=str) for i in range(3)]
    # A run applied again changes nothing.
    table.apply_runs(spark, given[4:5])
    assert rows_of(table.read(spark)) == sorted(latest(runs).values(), key=str)
    assert table.states(spark)[-1][1] == len(latest(runs))


def test_withdrawn_runs_leave_no_trace_and_can_come_back(spark, out_dir, delivered):
    runs = made_up_runs(3)
    table = CurrentTable(f"{out_dir}/t", ("k",), "t")
    given = delivered(runs)
    table.apply_runs(spark, given)
    table.withdraw_runs(spark, ["run1", "run4"])
    table.withdraw_runs(spark, ["run1", "no such run"])
    assert rows_of(table.read(spark)) == sorted(latest([r for r in runs if r[0] not in ("run1", "run4")]).values(), key=str)
    table.apply_runs(spark, [given[4], given[1]])
    assert rows_of(table.read(spark)) == sorted(latest(runs).values(), key=str)
    table.withdraw_runs(spark, [name for name, _ in runs])
    assert table.read(spark).count() == 0


def spans(runs):
    stamps = {}
    for name, rows in runs:
        for k, v, t, _ in rows:
            stamps.setdefault((k, v, t), name)
    out = []
    for (k, v, t), name in stamps.items():
        later = [x for (other, _, x) in stamps if other == k and x > t]
        out.append((k, v, t, min(later, default=None), name))
    return sorted(out, key=str)


@pytest.mark.parametrize("compact", [False, True])
def test_history_splits_spans_for_late_versions(spark, out_dir, delivered, compact):
    runs = made_up_runs(4)
    table = HistoryTable(f"{out_dir}/t", ("k",), "t")
    given = delivered(runs)
    table.apply_runs(spark, given[:3])
    if compact:
        table.compact(spark)
    table.apply_runs(spark, given[3:])
    assert table.read(spark).columns == ["k", "v", "valid_from", "valid_to", "load_date"]
    assert rows_of(table.read(spark)) == spans(runs)
    table.apply_runs(spark, given[2:4])
    assert rows_of(table.read(spark)) == spans(runs)
