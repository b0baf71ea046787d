"""Shards compacted into files: every row once, and a single file's rows are not shuffled."""

from __future__ import annotations

from collections import Counter

import pytest

from quarry.sinks import delivery, files, fs


@pytest.mark.parametrize("n_files", [1, 3])
def test_compact(spark, out_dir, monkeypatch, n_files):
    plans, write = [], files.write_parquet

    def seen(session, df, path, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(session, df, path, **options)

    monkeypatch.setattr(files, "write_parquet", seen)
    spark.range(1000).selectExpr("id % 400 AS id", "CAST(id AS string) AS name").repartition(20).write.parquet(f"{out_dir}/shards")
    done = delivery.compact(spark, f"{out_dir}/shards", f"{out_dir}/one", n_files)
    got = spark.read.parquet(f"{out_dir}/one")
    assert done.rows == 1000 and Counter(map(tuple, got.collect())) == Counter((i % 400, str(i)) for i in range(1000))
    assert len([n for n in fs.list_names(spark, f"{out_dir}/one") if n.endswith(".parquet")]) == n_files
    assert ("Exchange" in plans[0]) == (n_files > 1)
