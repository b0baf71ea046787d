"""Rows set aside: malformed summary lines, requests that cannot run, runs that must not ship."""

import datetime as dt

import pytest

from quarry.plans import manifests, requests


def test_malformed_lines_keep_their_text(spark):
    t = dt.datetime(2024, 2, 15, 3)
    lines = spark.createDataFrame(
        [
            (1, "raw/Shop_20240215_023000/SUMMARY_SHOP_20240215_023000.txt", 1, "SHOP_A_20240215_023000|12", t),
            (2, "raw/Shop_20240215_023000/SUMMARY_SHOP_20240215_023000.txt", 2, "SHOP_B_20240215_023000|1 2", t),
            (3, "raw/Shop_20240215_023000/SUMMARY_SHOP_20240215_023000.txt", 3, "SHOP_C|12\r", t),
            (4, "raw/Shop_20240215_023000/SUMMARY_SHOP_20240215_023000.txt", 4, None, t),
            (5, "raw/Shop_20240215_023000/SUMMARY_SHOP_20240215_023000.txt", 5, "|3", t),
        ],
        "line_id bigint, summary_path string, line_no int, line string, file_mtime timestamp_ntz",
    )
    bad = {r["line_id"]: r["line"] for r in manifests.malformed_lines(lines).collect()}
    assert bad == {2: "SHOP_B_20240215_023000|1 2", 3: "SHOP_C|12\r", 4: None, 5: "|3"}
    parsed = {r["line_id"]: r["well_formed"] for r in manifests.parse_lines(lines).collect()}
    assert parsed == {1: True, 2: False, 3: False, 4: False, 5: False}


def test_quarantined_requests_give_the_reason(spark):
    t = dt.datetime(2024, 2, 15, 1)
    reqs = spark.createDataFrame(
        [
            (1, 101, "src_ledger", "2024-02-15T02:30:00", 1, t, "ops"),
            (2, 101, "src_ledger", "2024-02-30T02:30:00", 1, t, "ops"),   # no such day
            (3, 999, "src_ledger", "2024-02-15T02:30:00", 1, t, "ops"),
            (4, 101, "Src_Ledger", "2024-02-15T02:30:00", 1, t, "ops"),   # names compare exactly
        ],
        "request_id bigint, spec_id bigint, table_name string, rundate string, attempt int, requested_at timestamp_ntz, requested_by string",
    )
    specs = spark.createDataFrame([(101, "Shop")], "spec_id bigint, source_name string")
    entries = spark.createDataFrame([(101, "src_ledger")], "spec_id bigint, table_name string")
    got = {r["request_id"]: r["reason"] for r in requests.quarantined_requests(reqs, specs, entries).collect()}
    assert got == {2: "bad_rundate", 3: "unknown_spec", 4: "unknown_table"}


def _reconciliation(spark, rows):
    return spark.createDataFrame(
        rows, "run_folder string, output_name string, manifest_count bigint, written_count bigint, status string"
    )


def test_delivery_is_blocked_unless_every_output_matches(spark):
    rec = _reconciliation(spark, [
        ("Shop_20240215_023000", "A", 3, 3, "match"),
        ("Shop_20240215_023000", "B", 4, 4, "match"),
        ("Shop_20240216_023000", "A", 3, 3, "match"),
        ("Shop_20240216_023000", "B", 4, 2, "count_mismatch"),
        ("Shop_20240217_023000", "A", None, 5, "no_manifest_line"),
    ])
    manifests.assert_deliverable(rec, "Shop_20240215_023000")
    for folder in ("Shop_20240216_023000", "Shop_20240217_023000", "Shop_20240218_023000"):
        with pytest.raises(manifests.DeliveryBlocked):
            manifests.assert_deliverable(rec, folder)
    assert [tuple(r) for r in manifests.deliverable_runs(rec).collect()] == [("Shop_20240215_023000", 2)]
