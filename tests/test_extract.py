"""The extract query on hand-made rows: predicates, projection, stamp, cap, conformance."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.runs import RunContext
from quarry.operators.extract import (
    StampCollisionError, conform_strings, dev_cap, extract_frame, project_select_list, stamp_load_date,
)
from quarry.spec import SourceSpec, SpecError, TableSpec

RUN = RunContext.of("2021-10-13T12:26:00.000000")  # cut-off 2021-10-12

DAY_EDGES = [
    (1, "before", dt.datetime(2021, 10, 11, 23, 59, 59, 999999)),
    (2, "first", dt.datetime(2021, 10, 12, 0, 0, 0)),
    (3, "last", dt.datetime(2021, 10, 12, 23, 59, 59, 999999)),
    (4, "run day", dt.datetime(2021, 10, 13, 0, 0, 0)),
    (5, "future", dt.datetime(2021, 11, 1, 8, 0, 0)),
    (6, "no date", None),
    (None, None, dt.datetime(2021, 10, 12, 12, 0, 0)),
]
SELECT = "cast(column_1 as string) column_1, column_2, column_timestamp"


@pytest.fixture()
def table_a(spark):
    return spark.createDataFrame(DAY_EDGES, "column_1 bigint, column_2 string, column_timestamp timestamp_ntz")


def run(spark, df, extract_type="daily", date_type="equal", select=SELECT, date_column="DATE(column_timestamp)", **kw):
    src = SourceSpec(0, "Src", "p", "d", extract_type=extract_type, date_type=date_type, **kw)
    return extract_frame(spark, df, src, TableSpec(0, 1, "table_a", select, (), date_column), RUN)


def ids(df):
    return sorted((r["column_1"] for r in df.collect()), key=lambda v: (v is None, v))


def test_modes_keep_the_right_rows(spark, table_a):
    assert ids(run(spark, table_a, "full")) == ["1", "2", "3", "4", "5", "6", None]
    assert ids(run(spark, table_a, date_type="equal")) == ["2", "3", None]
    assert ids(run(spark, table_a, date_type="less_than")) == ["1"]
    assert ids(run(spark, table_a, date_type="bigger_equal")) == ["2", "3", "4", "5", None]


def test_before_and_since_split_the_dated_rows(spark, table_a):
    before = run(spark, table_a, date_type="less_than")
    since = run(spark, table_a, date_type="bigger_equal")
    undated = table_a.where(F.col("column_timestamp").isNull()).count()
    assert before.count() + since.count() + undated == run(spark, table_a, "full").count()


def test_filter_on_a_dropped_column(spark, table_a):
    out = run(spark, table_a, select="column_1")
    assert out.columns == ["column_1", "load_date"]
    assert out.count() == 3


def test_bare_timestamp_matches_midnight_only(spark, table_a):
    assert ids(run(spark, table_a, date_column="column_timestamp")) == ["2"]


def test_stamp_is_last_and_verbatim(spark, table_a):
    out = run(spark, table_a, "full")
    assert out.columns[-1] == "load_date"
    assert {r["load_date"] for r in out.collect()} == {"2021-10-13T12:26:00.000000"}


def test_stamp_collision_raises(spark, table_a):
    with pytest.raises(StampCollisionError):
        stamp_load_date(table_a.withColumn("load_date", F.lit("x")), "r")
    with pytest.raises(StampCollisionError):
        run(spark, table_a, "full", select="column_1, 'x' LOAD_DATE")


def test_unknown_modes_raise(spark, table_a):
    with pytest.raises(SpecError):
        run(spark, table_a, extract_type="dialy")
    with pytest.raises(SpecError):
        run(spark, table_a, date_type="greater_equal")


def test_select_list_with_braces_and_optional_as(spark, table_a):
    out = project_select_list(spark, table_a, "regexp_extract(column_2, '([a-z]{2})', 1) AS m, column_1 AS id, column_2 c2")
    assert out.columns == ["m", "id", "c2"]
    assert {r["m"] for r in out.collect()} == {"be", "fi", "la", "ru", "fu", "no", None}


def test_window_functions_pass_through_a_select_list(spark, table_a):
    # A full extract of the edge rows with analytic columns over one group and over all rows.
    select = (
        "column_1, row_number() OVER (ORDER BY column_1 NULLS LAST) rn, "
        "lag(column_2) OVER (PARTITION BY column_timestamp IS NULL ORDER BY column_1) prev, "
        "count(*) OVER () n"
    )
    out = run(spark, table_a, extract_type="full", select=select)
    assert out.columns == ["column_1", "rn", "prev", "n", "load_date"]
    got = {r["column_1"]: (r["rn"], r["prev"], r["n"]) for r in out.collect()}
    assert got[1] == (1, None, 7) and got[2] == (2, "before", 7) and got[None][0] == 7
    assert got[6] == (6, None, 7)


def test_correlated_subqueries_pass_through_a_select_list(spark, table_a):
    # A small made-up lookup table, with a repeated id and a null value.
    spark.createDataFrame([(1, 5), (1, 9), (3, None)], "id bigint, x int").createOrReplaceTempView("lookup_t")
    select = (
        "column_1, EXISTS (SELECT 1 FROM lookup_t l WHERE l.id = table_a.column_1) has, "
        "(SELECT max(l2.x) FROM lookup_t l2 WHERE l2.id = table_a.column_1) mx"
    )
    out = run(spark, table_a, extract_type="full", select=select)
    got = {r["column_1"]: (r["has"], r["mx"]) for r in out.collect()}
    assert got[1] == (True, 9) and got[3] == (True, None) and got[2] == (False, None) and got[None] == (False, None)
    spark.catalog.dropTempView("lookup_t")


def test_dev_cap_with_key_is_smallest(spark):
    df = spark.range(1000).selectExpr("999 - id AS k")
    got = [r["k"] for r in dev_cap(df, "k").collect()]
    assert got == list(range(100))
    assert dev_cap(df).count() == 100


def test_only_exact_dev_caps(spark, table_a):
    big = table_a.crossJoin(table_a.select(F.col("column_1").alias("x"))).drop("x")
    big = big.unionByName(big).unionByName(big)
    assert run(spark, big, "full", environment="dev").count() == 100
    assert run(spark, big, "full", environment="Dev").count() == big.count()


def test_conform_orders_by_header_and_renders(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, 0, 0, 0), dt.datetime(2024, 1, 1, 0, 0, 0, 500000), b"\x00\xff", ["a", None], 1.0e-4, None)],
        "id bigint, t0 timestamp_ntz, t1 timestamp_ntz, b binary, tags array<string>, r double, n string",
    ).withColumn("load_date", F.lit("s"))
    out = conform_strings(df, ["r", "tags", "b", "t1", "t0", "id", "n"])
    assert out.columns == ["r", "tags", "b", "t1", "t0", "id", "n", "load_date"]
    assert all(f.dataType.simpleString() == "string" for f in out.schema.fields)
    row = out.first()
    assert row["r"] == "1.0E-4"
    assert row["tags"] == '["a",null]'
    assert row["b"] == "AP8="
    assert row["t0"] == "2024-01-01 00:00:00"
    assert row["t1"] == "2024-01-01 00:00:00.5"
    assert row["n"] is None


def test_conform_rejects_missing_header_name(spark, table_a):
    with pytest.raises(SpecError):
        conform_strings(table_a, ["column_1", "nope"])
