"""Runs over all specifications, and deliveries that refuse damaged runs of any kind."""

import os

import pytest

from quarry.plans import jobs
from quarry.plans.nightly import deliver_all
from quarry.sinks import delivery, fs, manifest
from quarry.sources.tables import FolderSource
from quarry.spec import JobSpec, SourceSpec, TableSpec

RUN = "2024-02-15T02:30:00.000000"
SOURCES = (
    "spec_id bigint, source_name string, project string, dataset string, environment string, extract_type string, date_type string, "
    "extract_date string, output_format string, separator string, engine string, datadir string, bucket string, destination string"
)
ENTRIES = "spec_id bigint, position int, table_name string, columns_query string, header array<string>, date_column string"


@pytest.fixture()
def tables(spark, out_dir):
    root = f"{out_dir}/tables"
    spark.range(250).selectExpr("id", "concat('name \t', id) name", "cast(id % 5 = 0 as string) flag").repartition(3).write.parquet(f"{root}/t.parquet")
    spark.range(3).selectExpr("id", "'x' bad").write.parquet(f"{root}/u.parquet")
    return FolderSource(root)


def source(spec_id, environment="prod", output_format="parquet", separator="\t", engine="local"):
    return (spec_id, "Same", "p", "d", environment, "full", None, None, output_format, separator, engine, None, None, None)


def test_every_entry_is_reported_and_failures_stay_apart(spark, tables, out_dir):
    sources = [
        source(1), source(2, environment="dev"), source(3, output_format="txt", separator="|"),
        source(4, engine="dataflow"), source(5, output_format="txt", engine="dataflow"), source(6),
    ]
    entries = [
        (1, 1, "t", "id, name", ["id", "name"], None), (1, 2, "missing", "id", ["id"], None), (1, 3, "u", "id", [], None),
        (2, 1, "t", "*", [], None), (3, 1, "t", "id, name", [], None), (4, 1, "t", "name, id", ["id", "name"], None),
        (5, 1, "t", "id", ["id"], None),
        (6, 1, "u", "cast(bad as int) n", [], None),  # resolves, but breaks off when it runs
    ]
    done = deliver_all(
        spark, spark.createDataFrame(sources, SOURCES), spark.createDataFrame(entries, ENTRIES), RUN, tables, datadir=f"{out_dir}/night"
    )
    got = {(r.spec_id, r.position): r for r in done.collect()}
    name = "SAME_T_20240215_023000"
    assert {k: (r.status, r.filename, r.row_count, r.string_columns) for k, r in got.items()} == {
        (1, 1): ("delivered", name, 250, 2), (1, 2): ("refused", None, None, None),
        (1, 3): ("delivered", "SAME_U_20240215_023000", 3, 1), (2, 1): ("delivered", name, 100, 3),
        (3, 1): ("delivered", name, 250, 3), (4, 1): ("delivered", name, 250, 3),
        (5, 1): ("refused", None, None, None), (6, 1): ("failed", None, None, None),
    }
    assert got[1, 2].reason == "unknown_table" and "CAST_INVALID_INPUT" in got[6, 1].reason
    assert not os.path.exists(f"{out_dir}/night/spec_6/outbound")


@pytest.mark.parametrize("kind", [{}, {"output_format": "txt"}, {"engine": "dataflow"}], ids=["typed", "text", "shards"])
def test_a_lost_file_or_an_edited_count_stops_both_deliveries(spark, tables, out_dir, kind):
    spec = JobSpec(SourceSpec(0, "Fin", "p", "d", **kind), (TableSpec(0, 1, "t", "id, name", ("id", "name")),))
    run = jobs.extract_run(spark, spec, RUN, tables, datadir=out_dir)
    folder, output = run.run.folder_name("Fin"), run.outputs[0]
    outputs = [(output.filename, spec.source.output_format, "\t")]
    summary = run.run.summary_name("Fin")

    def refused(status):
        assert [s.status for s in manifest.check_run(spark, run.folder)] == [status]
        with pytest.raises(manifest.DeliveryBlocked):
            delivery.archive_run(spark, out_dir, folder)
        with pytest.raises(manifest.DeliveryBlocked):
            delivery.deliver_compressed(spark, out_dir, folder, outputs, summary)
        assert not os.path.exists(f"{out_dir}/outbound")

    text = fs.read_small_text(spark, run.summary_path)
    fs.write_small_text(spark, run.summary_path, text.replace("|250", "|251"))
    refused("count_mismatch")
    fs.write_small_text(spark, run.summary_path, "")
    refused("no_manifest_line")
    fs.write_small_text(spark, run.summary_path, text)
    name = sorted(manifest.data_files(spark, output.path))[0]
    os.rename(f"{output.path}/{name}", f"{out_dir}/{name}")
    refused("incomplete")
    os.rename(f"{out_dir}/{name}", f"{output.path}/{name}")
    assert delivery.archive_run(spark, out_dir, folder).volumes
    assert delivery.deliver_compressed(spark, out_dir, folder, outputs, summary)
