"""Rank rows within a key when one key may hold a large share of the rows.

``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends every row of a
key to one task.  When a single account holds a third of a 100 TB table,
that task sorts a third of the table alone.  This operator computes the same
numbers with the work spread out:

1. a range-partitioned sort on ``(key, order...)``; the sampled range bounds
   include the order columns, so a hot key is cut across many tasks;
2. each row gets its task number and its position inside the task; the
   result is checkpointed to the shared checkpoint folder, so those
   positions stay fixed even if an executor is lost and tasks rerun;
3. a small aggregate counts the rows of each (task, key) piece, and a
   running sum over the pieces of a key gives each piece its offset;
4. the offsets join back to the rows (broadcast when the piece table is
   proven small, a balanced shuffle join on (task, key) otherwise).

The row count per key comes from the same piece table, so no step ever
gathers a whole key in one place.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import work_root

# Piece tables up to this many rows are broadcast; larger ones are joined by
# a shuffle, which the (task, key) key keeps balanced.
BROADCAST_PIECES_MAX_ROWS = 2_000_000


def rank_within_key(
    spark: SparkSession,
    df: DataFrame,
    key: str,
    order: Sequence[str],
    *,
    rank_col: str = "rn",
    count_col: str | None = None,
    previous: Sequence[str] = (),
    prefix: str = "prev_",
    num_partitions: int | None = None,
    rank_type: str = "int",
) -> DataFrame:
    """``df`` with ``rank_col`` = position within ``key`` by ``order`` (nulls first).

    Keys of over two billion rows need ``rank_type="bigint"``.

    With ``count_col`` the number of rows of the key is added too, and for
    each column ``v`` of ``previous`` a column ``<prefix><v>``: ``v`` of the
    row ranked just before, null for a key's first row (``lag(v)`` over the
    same order).  Rows that tie on every order column take consecutive
    numbers in open order; numbers and previous rows come from the same
    fixed positions, so they agree.  Inside a piece the previous row is a
    ``lag`` over those positions; the first row of a piece takes the last
    row of the key's previous piece from the piece table.
    """
    work_root(spark)
    cols = df.columns
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(key).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order]
    ranked_input = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    previous = list(previous)
    piece_aggs = [F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n")]
    if previous:
        last = F.struct(*[F.col(f"`{v}`").alias(f"v{i}") for i, v in enumerate(previous)])
        piece_aggs.append(F.max_by(last, "_pos").alias("_last"))
    pieces = ranked_input.groupBy("_pid", key).agg(*piece_aggs)
    by_key = Window.partitionBy(key).orderBy("_pid")
    pieces = pieces.withColumn(
        "_off", F.coalesce(F.sum("_n").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    if count_col:
        pieces = pieces.withColumn("_total", F.sum("_n").over(Window.partitionBy(key)))
    if previous:
        pieces = pieces.withColumn("_carry", F.lag("_last").over(by_key)).drop("_last")
    pieces = pieces.drop("_n")
    if pieces.count() <= BROADCAST_PIECES_MAX_ROWS:
        pieces = F.broadcast(pieces)
    rows = ranked_input
    if previous:
        # A piece is at most one task's share of a key, so this window never
        # holds a whole hot key.
        in_piece = Window.partitionBy("_pid", key).orderBy("_pos")
        rows = rows.select("*", *[F.lag(F.col(f"`{v}`")).over(in_piece).alias(f"_in{i}") for i, v in enumerate(previous)])
    r, p = rows.alias("r"), pieces.alias("p")
    joined = r.join(p, (F.col("r._pid") == F.col("p._pid")) & F.col(f"r.{key}").eqNullSafe(F.col(f"p.{key}")))
    out = [F.col(f"r.`{c}`") for c in cols]
    out.append((F.col("p._off") + F.col("r._pos") - F.col("p._start") + 1).cast(rank_type).alias(rank_col))
    if count_col:
        out.append(F.col("p._total").cast("bigint").alias(count_col))
    for i, v in enumerate(previous):
        first_of_piece = F.col("r._pos") == F.col("p._start")
        out.append(
            F.when(first_of_piece, F.col("p._carry").getField(f"v{i}")).otherwise(F.col(f"r._in{i}")).alias(f"{prefix}{v}")
        )
    return joined.select(*out)


def previous_within_key(
    spark: SparkSession,
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
    *,
    prefix: str = "prev_",
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``<prefix><v>`` = ``v`` of the row before, within the key by ``order`` (nulls first).

    The same as ``lag(v) OVER (PARTITION BY keys ORDER BY order)``, without
    sending a key's rows to one task: a range-partitioned sort cuts a hot key
    over many tasks, the previous row is taken inside each piece, and the
    first row of a piece takes the last row of the key's previous piece from
    a piece table with at most one row per (task, key).  Rows that tie on
    ``order`` are ordered by ``values``, so tied rows get the same answers
    however the work is rerun.
    """
    work_root(spark)
    keys = list(keys)
    values = list(values)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordering = [F.col(order).asc_nulls_first()] + [F.col(v).asc_nulls_first() for v in values]
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + ordering
    # The range bounds come from a sample taken anew whenever the shuffle
    # runs; the rows and the piece table must see the same pieces, so the
    # task numbers are fixed once, in the shared checkpoint folder.
    parted = (
        df.repartitionByRange(n, *sort_cols).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    )
    in_piece = Window.partitionBy("_pid", *keys).orderBy(*ordering)
    rows = parted.select(
        "*",
        *[F.lag(F.col(v)).over(in_piece).alias(f"_in_{i}") for i, v in enumerate(values)],
        F.row_number().over(in_piece).alias("_rn"),
    )
    last = rows.groupBy("_pid", *keys).agg(F.max_by(F.struct(*[F.col(v) for v in values]), "_rn").alias("_last"))
    by_piece = Window.partitionBy(*keys).orderBy("_pid")
    pieces = last.select(
        "_pid", *keys, *[F.lag(F.col(f"_last.{v}")).over(by_piece).alias(f"_carry_{i}") for i, v in enumerate(values)]
    )
    if pieces.count() <= BROADCAST_PIECES_MAX_ROWS:
        pieces = F.broadcast(pieces)
    r, p = rows.alias("r"), pieces.alias("p")
    on = F.col("r._pid") == F.col("p._pid")
    for k in keys:
        on = on & F.col(f"r.{k}").eqNullSafe(F.col(f"p.{k}"))
    prev = [
        F.when(F.col("r._rn") == 1, F.col(f"p._carry_{i}")).otherwise(F.col(f"r._in_{i}")).alias(f"{prefix}{v}")
        for i, v in enumerate(values)
    ]
    return r.join(p, on).select(*[F.col(f"r.`{c}`") for c in df.columns], *prev)
