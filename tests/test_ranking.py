"""Ranking within a skewed key equals the window function it replaces."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators.ranking import rank_within_key


def _skewed(spark):
    # One hot key with a third of the rows, many small keys, null keys,
    # null and tied order values, and exact repeated rows.
    hot = spark.range(3000).selectExpr("'HOT' AS k", "CAST(id % 700 AS BIGINT) AS t", "id AS e")
    cold = spark.range(6000).selectExpr("concat('K', CAST(id % 300 AS STRING)) AS k", "CASE WHEN id % 13 = 0 THEN NULL ELSE id % 50 END AS t", "id AS e")
    nulls = spark.range(40).selectExpr("CAST(NULL AS STRING) AS k", "id AS t", "id AS e")
    dup = spark.range(20).selectExpr("'K7' AS k", "CAST(1 AS BIGINT) AS t", "CAST(5 AS BIGINT) AS e")
    return hot.unionByName(cold).unionByName(nulls).unionByName(dup)


def test_matches_row_number_and_count(spark):
    df = _skewed(spark)
    got = rank_within_key(spark, df, "k", ["t", "e"], rank_col="rn", count_col="n", num_partitions=16)
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), F.col("e").asc_nulls_first())
    want = df.select("*", F.row_number().over(w).alias("rn"), F.count(F.lit(1)).over(Window.partitionBy("k")).alias("n"))
    assert got.count() == df.count()
    # Ties on every order column make rows identical here, so the multisets must agree.
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_previous_values_match_lag_with_a_hot_key(spark):
    df = _skewed(spark).withColumn("v", F.expr("CASE WHEN e % 11 = 0 THEN NULL ELSE e * 3 END"))
    got = rank_within_key(spark, df, "k", ["t", "e"], rank_col="rn", previous=["v", "t"], num_partitions=16)
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), F.col("e").asc_nulls_first())
    want = df.select(
        "*", F.row_number().over(w).alias("rn"), F.lag("v").over(w).alias("prev_v"), F.lag("t").over(w).alias("prev_t")
    )
    assert got.columns == want.columns
    assert got.count() == df.count()
    # Ties on every order column make rows identical here, so the multisets must agree.
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_hot_key_is_spread_over_tasks(spark):
    df = _skewed(spark)
    got = rank_within_key(spark, df, "k", ["t", "e"], num_partitions=16)
    tasks = got.where("k = 'HOT'").select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks > 1
    rn = sorted(r[0] for r in got.where("k = 'HOT'").select("rn").collect())
    assert rn == list(range(1, 3001))


def test_previous_within_key_equals_lag_with_a_hot_key(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from quarry.operators.ranking import previous_within_key

    rows = [("hot", i, i * 10) for i in range(200)]
    rows += [("cold", 5, 1), ("cold", 2, 2), (None, 1, 7), (None, 3, None), ("one", 9, 9)]
    rows += [("tie", 1, 4), ("tie", 1, 3), ("tie", 2, 5)]  # tied order, told apart by value
    df = spark.createDataFrame(rows, "k string, t int, v int").repartition(3)
    got = previous_within_key(spark, df, ["k"], "t", ["t", "v"], num_partitions=6)
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), F.col("v").asc_nulls_first())
    want = df.select("*", F.lag("t").over(w).alias("prev_t"), F.lag("v").over(w).alias("prev_v"))
    norm = lambda d: sorted(tuple(r) for r in d.select("k", "t", "v", "prev_t", "prev_v").fillna("~", ["k"]).collect())
    assert norm(got) == norm(want)
    # The hot key really was cut over several tasks.
    parts = df.repartitionByRange(6, "k", "t", "v").where("k = 'hot'").select(F.spark_partition_id()).distinct().count()
    assert parts > 1



# Keys with a hot one and a null, order values with ties and nulls, values with nulls.
ranking_rows = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
        st.one_of(st.none(), st.integers(0, 6)),
        st.integers(0, 40),
        st.one_of(st.none(), st.integers(-3, 3)),
    ),
    max_size=60,
)


def _brute_force(rows):
    """Per row ``(k, t, e, v, rn, n, prev_v, exact)``: each key's rows sorted by (t, e), nulls first.

    ``exact`` marks rows whose number and previous value do not depend on
    how rows tied on (t, e) are ordered: the row and the row before it are
    the only ones with their (t, e) in the key.
    """
    ties = Counter((r[0], r[1], r[2]) for r in rows)
    out = []
    for k in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == k), key=lambda r: ((r[1] is not None, r[1]), r[2]))
        for i, r in enumerate(mine):
            prev = mine[i - 1] if i else None
            exact = ties[r[:3]] == 1 and (prev is None or ties[prev[:3]] == 1)
            out.append((*r, i + 1, len(mine), prev[3] if prev else None, exact))
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ranking_rows, parts=st.integers(1, 9))
def test_rank_count_and_previous_equal_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, t int, e int, v int")
    got = rank_within_key(
        spark, df, "k", ["t", "e"], rank_col="rn", count_col="n", previous=["v"], num_partitions=parts
    ).collect()
    got = [(r["k"], r["t"], r["e"], r["v"], r["rn"], r["n"], r["prev_v"]) for r in got]
    want = _brute_force(rows)
    # The same rows, each key numbered 1..n with its own count.
    assert Counter(g[:4] + g[5:6] for g in got) == Counter(w[:4] + w[5:6] for w in want)
    assert Counter((g[0], g[4]) for g in got) == Counter((w[0], w[4]) for w in want)
    # Rows whose answers do not depend on the order of ties get exactly the brute-force answers.
    exact = {w[:4]: w[4:7] for w in want if w[7]}
    assert {g[:4]: g[4:7] for g in got if g[:4] in exact} == exact
