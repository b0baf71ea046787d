"""Specification checks: every entry, every problem, before any data is read."""

import pytest

from quarry.plans.validate import validate_specs
from quarry.sources.tables import FolderSource


@pytest.fixture(scope="module")
def problems(spark, data_root):
    d = f"{data_root}/sf0.01"
    out = validate_specs(
        spark, spark.read.parquet(f"{d}/source_specs.parquet"), spark.read.parquet(f"{d}/table_specs.parquet"), FolderSource(d)
    )
    return {(r["spec_id"], r["position"]): (r["table_name"], r["problems"], r["valid"]) for r in out.collect()}


def test_one_row_per_entry(problems):
    assert len(problems) == 32


def test_clean_specs_are_valid(problems):
    for key in [(101, 1), (101, 2), (101, 3), (102, 1), (103, 1), (106, 1)]:
        assert problems[key][1] == [] and problems[key][2]


def test_source_level_codes(problems):
    assert "bad_extract_type" in problems[(110, 1)][1] and "bad_date_type" in problems[(110, 1)][1]
    assert {"bad_format", "bad_engine"} <= set(problems[(111, 1)][1])
    assert "bad_separator" in problems[(113, 1)][1]
    assert "bad_format" in problems[(114, 1)][1]


def test_entry_level_codes(problems):
    assert problems[(105, 2)][1] == ["stamp_collision"]
    assert "header_mismatch" in problems[(107, 2)][1]
    assert "duplicate_entry" in problems[(107, 1)][1]
    assert problems[(108, 4)][1] == ["unknown_table"]
    assert "bad_select_list" in problems[(110, 2)][1]
    assert "stamp_collision" in problems[(114, 5)][1]


def test_codes_are_sorted_and_distinct(problems):
    for _, codes, valid in problems.values():
        assert codes == sorted(set(codes))
        assert valid == (codes == [])
