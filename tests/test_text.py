"""The delimited text dialect, byte for byte, and its byte-order mark."""

import glob

import pytest

from quarry.sinks.files import read_text, write_text

# Values chosen to exercise quoting: tab, quote, LF, CR, spaces, empty, null, non-ASCII, backslash.
TEXT_EDGES = [
    (1, "a\tb"), (2, 'say "hi"'), (3, "l1\nl2"), (4, " pad "), (5, ""), (6, None), (7, "é漢"), (8, "b\\s"), (9, "c\rr"),
]
EXPECTED_BODY = (
    '1\t"a\tb"\n2\t"say ""hi"""\n3\t"l1\nl2"\n4\t pad \n5\t\n6\t\n7\té漢\n8\tb\\s\n9\t"c\rr"\n'
)


def _single_part(path):
    parts = sorted(glob.glob(f"{path}/*.txt"))
    assert len(parts) == 1
    return open(parts[0], "rb").read()


def test_bytes_without_mark(spark, out_dir):
    df = spark.createDataFrame(TEXT_EDGES, "id int, v string").coalesce(1)
    write_text(spark, df, f"{out_dir}/t.txt", sep="\t", bom=False)
    assert _single_part(f"{out_dir}/t.txt").decode("utf-8") == "id\tv\n" + EXPECTED_BODY


def test_bytes_with_mark(spark, out_dir):
    df = spark.createDataFrame(TEXT_EDGES, "id int, v string").coalesce(1)
    res = write_text(spark, df, f"{out_dir}/t.txt", sep="\t", bom=True)
    data = _single_part(f"{out_dir}/t.txt")
    assert data[:3] == b"\xef\xbb\xbf"
    assert data[3:].decode("utf-8") == "id\tv\n" + EXPECTED_BODY
    assert res.rows == len(TEXT_EDGES)


def test_every_part_has_mark_and_header(spark, out_dir):
    df = spark.range(10).selectExpr("id", "cast(id as string) v").repartition(3)
    write_text(spark, df, f"{out_dir}/t.txt", sep=",", bom=True)
    parts = glob.glob(f"{out_dir}/t.txt/*.txt")
    assert len(parts) == 3
    for p in parts:
        assert open(p, "rb").read().startswith(b"\xef\xbb\xbfid,v\n")


def test_round_trip(spark, out_dir):
    df = spark.createDataFrame(TEXT_EDGES, "id int, v string")
    write_text(spark, df, f"{out_dir}/t.txt", sep="\t", bom=True)
    back = {r["id"]: r["v"] for r in read_text(spark, f"{out_dir}/t.txt", sep="\t").collect()}
    expected = {str(i): (v if v != "" else None) for i, v in TEXT_EDGES}
    assert back == expected


def test_mark_cannot_precede_a_quoted_name(spark, out_dir):
    df = spark.createDataFrame([(1,)], "`a\tb` int")
    with pytest.raises(ValueError):
        write_text(spark, df, f"{out_dir}/t.txt", sep="\t", bom=True)


def test_nested_values_are_rendered(spark, out_dir):
    df = spark.createDataFrame([(1, [1.5, None], b"hi")], "id int, a array<double>, b binary")
    write_text(spark, df, f"{out_dir}/t.txt", sep="\t", bom=False)
    back = read_text(spark, f"{out_dir}/t.txt", sep="\t").first()
    assert back["a"] == "[1.5,null]"
    assert back["b"] == "aGk="


def test_separator_must_be_one_character(spark, out_dir):
    with pytest.raises(ValueError):
        write_text(spark, spark.range(1), f"{out_dir}/t.txt", sep="\\t")


def test_typed_read_back_stores_rows_and_quarantine_in_one_pass(spark, out_dir):
    from quarry.sources.text import load_typed_text, read_typed_text, stored_quarantine, stored_rows

    rows = [
        ("1", "plain", "10.50", "2024-02-14 08:00:00.123456"),
        ("2", "two\nlines", "-3.00", "2024-02-14 09:00:00.000000"),
        ("3", "", "7", "2024-02-14 10:00:00.000000"),       # empty memo reads as null
        ("x4", "bad id", "1.00", "2024-02-14 11:00:00.000000"),  # id is not a number
        ("5", "bad time", "2.00", "yesterday"),
        (None, None, None, None),
    ]
    src = spark.createDataFrame(rows, "entry_id string, memo string, amount string, booked_at string").coalesce(2)
    write_text(spark, src, f"{out_dir}/in.txt", sep="\t", bom=True)
    schema = "entry_id bigint, memo string, amount decimal(18,2), booked_at timestamp_ntz"
    ok, bad = load_typed_text(spark, f"{out_dir}/in.txt", schema, f"{out_dir}/rows", f"{out_dir}/quarantine")
    assert (ok.rows, bad.rows) == (4, 2)
    got = sorted((r["entry_id"] or 0, r["memo"], str(r["amount"])) for r in stored_rows(spark, ok.path).collect())
    assert got == [(0, None, "None"), (1, "plain", "10.50"), (2, "two\nlines", "-3.00"), (3, None, "7.00")]
    assert stored_rows(spark, ok.path).columns == ["entry_id", "memo", "amount", "booked_at"]
    q = sorted((tuple(r["failed_fields"]), r["text"]) for r in stored_quarantine(spark, bad.path).collect())
    assert [f for f, _ in q] == [("booked_at",), ("entry_id",)]
    assert '"entry_id":"x4"' in q[1][1]
    lazy_rows, lazy_q = read_typed_text(spark, f"{out_dir}/in.txt", schema)
    assert lazy_rows.count() == 4 and lazy_q.count() == 2


def test_typed_read_back_with_no_failing_rows_writes_an_empty_quarantine(spark, out_dir):
    from quarry.sources.text import load_typed_text, stored_quarantine

    write_text(spark, spark.createDataFrame([("1",)], "n string"), f"{out_dir}/in.txt", sep="\t", bom=False)
    ok, bad = load_typed_text(spark, f"{out_dir}/in.txt", "n int", f"{out_dir}/rows", f"{out_dir}/q")
    assert (ok.rows, bad.rows) == (1, 0)
    assert stored_quarantine(spark, bad.path).count() == 0


def test_task_side_paths_map_hadoop_names():
    from quarry.sinks.fs import arrow_filesystem

    for p in ("/tmp/a/b", "file:/tmp/a/b", "file:///tmp/a/b"):
        filesystem, path = arrow_filesystem(p)
        assert type(filesystem).__name__ == "LocalFileSystem" and path == "/tmp/a/b"
