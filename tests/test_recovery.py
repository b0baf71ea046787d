"""Stored outputs after writes that stop halfway: the earlier or the new rows, in full."""

import os

import pytest

from quarry.plans.history import CurrentTable
from quarry.sinks import files, fs, versions
from quarry.streaming.incremental import read_incremental_output, start_incremental_extract


def numbers(spark, *values):
    return spark.createDataFrame([(v, v) for v in values], "k long, version long")


@pytest.fixture()
def stop_at(monkeypatch):
    """Make the n-th move of a call die, as a killed program would: nothing is put back."""

    class Killed(BaseException):
        pass

    moves = {"rename": fs.rename, "move_file": fs.move_file}

    def arm(n):
        left = [n]

        def dying(move):
            def run(*args, **options):
                left[0] -= 1
                if left[0] == 0:
                    raise Killed
                move(*args, **options)

            return run

        def heal():
            for name, move in moves.items():
                monkeypatch.setattr(fs, name, move)

        for name, move in moves.items():
            monkeypatch.setattr(fs, name, dying(move))
        return Killed, heal

    return arm


@pytest.mark.parametrize("n", [1, 2])
def test_run_output(spark, out_dir, stop_at, n):
    path = f"{out_dir}/raw/OUT.parquet"
    files.write_parquet(spark, numbers(spark, 1, 2), path)
    killed, heal = stop_at(n)
    with pytest.raises(killed):
        files.write_parquet(spark, numbers(spark, 3), path)
    heal()
    fs.restore(spark, f"{out_dir}/raw")
    assert spark.read.parquet(path).count() == 2
    files.write_parquet(spark, numbers(spark, 3), path)
    assert [r.k for r in spark.read.parquet(path).collect()] == [3]
    assert not [x for x in os.listdir(f"{out_dir}/raw") if x.startswith("_replaced")]


@pytest.mark.parametrize("n", [1, 2])
def test_delta_and_compaction_of_a_current_table(spark, out_dir, stop_at, n):
    table = CurrentTable(f"{out_dir}/t", ("k",), "version")
    table.apply_run(spark, "a", numbers(spark, *range(10)))
    table.compact(spark)
    table.apply_run(spark, "b", numbers(spark, 10))
    for step in (lambda: table.apply_run(spark, "b", numbers(spark, 10)), lambda: table.compact(spark)):
        killed, heal = stop_at(n)
        with pytest.raises(killed):
            step()
        heal()
        assert table.read(spark).count() == 11
        step()
        assert table.read(spark).count() == 11


def test_failed_move_puts_the_earlier_output_back(spark, out_dir):
    path = f"{out_dir}/OUT.parquet"
    files.write_parquet(spark, numbers(spark, 1), path)
    with pytest.raises(Exception):
        fs.publish(spark, f"{out_dir}/no-such-folder", path)
    assert spark.read.parquet(path).count() == 1


def test_stream_batches_without_times_and_leftover_staging(spark, out_dir):
    schema = "k long, at timestamp_ntz"
    spark.createDataFrame([(1, None), (2, None)], schema).write.parquet(f"{out_dir}/in")
    stream = spark.readStream.schema(schema).parquet(f"{out_dir}/in")
    start_incremental_extract(
        stream, "k", f"{out_dir}/out", f"{out_dir}/ckpt", table_alias="t", time_column="at", output_prefix="T"
    ).awaitTermination()
    # What a write leaves that is killed before its rename.
    numbers(spark, 7).write.parquet(f"{out_dir}/out/{versions.new_data(out_dir)}")
    assert sorted(r.k for r in read_incremental_output(spark, f"{out_dir}/out").collect()) == [1, 2]


def test_readers_between_all_steps_of_a_writer(spark, out_dir, monkeypatch):
    """A reader before every file-system step sees the old or the new rows, and disturbs nothing."""
    table = CurrentTable(f"{out_dir}/t", ("k",), "version")
    table.apply_run(spark, "a", numbers(spark, *range(10)))
    seen, reading = [], [False]

    def watched(step):
        def run(*args, **options):
            if not reading[0]:
                reading[0] = True
                seen.append(table.read(spark).count())
                reading[0] = False
            return step(*args, **options)

        return run

    for name in ("rename", "move_file", "delete", "mkdirs", "write_small_text"):
        monkeypatch.setattr(fs, name, watched(getattr(fs, name)))
    table.apply_run(spark, "b", numbers(spark, *range(8, 15)))
    table.compact(spark)
    table.apply_run(spark, "c", numbers(spark, 15))
    monkeypatch.undo()
    assert len(seen) >= 9 and seen == sorted(seen) and set(seen) == {10, 15}
    assert table.read(spark).count() == 16


def test_a_second_writer_is_refused(spark, out_dir):
    before = versions.commit(spark, f"{out_dir}/t", {"rows": 1}, None)
    versions.commit(spark, f"{out_dir}/t", {"rows": 2}, before)
    with pytest.raises(versions.ConcurrentChange):
        versions.commit(spark, f"{out_dir}/t", {"rows": 3}, before)
    assert versions.current(spark, f"{out_dir}/t").content == {"rows": 2}
