"""Mixing sources to target weights with the cube method.

Each source gets a share of the mix by its weight, at most ``max_repeats`` times
its own size; what a capped source can't use goes to the others by weight.  A
source whose target is ``r`` times its size takes every document ``floor(r)``
times, and once more with probability ``r - floor(r)``.

Those draws are balanced on words and on documents.  The cube method's flight
moves a few undecided probabilities at a time along a direction that changes
neither total, until one of them is 0 or 1.  It runs inside groups of documents
of one source; what a group can't decide, two documents at most, flies again
with the leftovers of other groups, until one group holds a source's rest.  The
landing decides these last two and corrects single draws of that group, so that
the source's words come as near to the target as its documents allow.

Draws depend on the seed, ids and texts alone, so a rerun takes the same
documents.  A null text has no words; a null source is a source of its own,
after all others.  Rows without an id and repeated rows are drawn one by one.
Extra columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import new_work_dir

_EPS = 1e-9


def n_words(text: Column) -> Column:
    """How many runs of characters other than ASCII white space a text has."""
    return F.when(text.isNull(), 0).otherwise(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """``(source, source_size, target)`` from one row per source with its size.

    Sources in code-point order, null last, get ``weights`` in turn.  A source
    is capped if its cap by weight is below the level that fills the mix, so in
    ascending order of cap by weight the level follows from running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    rows = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn))
    rows = rows.withColumn("cap", F.col("source_size") * float(max_repeats)).withColumn("ratio", F.col("cap") / F.col("weight"))
    rising = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    capped = F.coalesce(F.sum("cap").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everyone) * float(share) - capped) / open_weight
    rows = rows.withColumns({"place": F.row_number().over(rising), "level": level})
    # The first source that isn't capped sets the level of all.
    level = F.min_by("level", F.when(F.col("level") <= F.col("ratio"), F.col("place"))).over(everyone)
    target = F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap")))
    return rows.select("source", "source_size", target.alias("target"))


def fly(p: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Decide all but at most two of the probabilities, keeping their sum and ``sum(p * sizes)``."""
    p = p.astype(float).copy()
    open_: list[int] = []
    for i in np.flatnonzero((p > _EPS) & (p < 1 - _EPS)).tolist():
        open_.append(i)
        if len(open_) < 3:
            continue
        a, b, c = (float(sizes[x]) for x in open_)
        way = np.array([b - c, c - a, a - b])
        if not way.any():
            way = np.array([1.0, -1.0, 0.0])
        now = p[open_]
        moves = way != 0
        up = np.min(np.where(way > 0, 1 - now, now)[moves] / np.abs(way)[moves])
        down = np.min(np.where(way > 0, now, 1 - now)[moves] / np.abs(way)[moves])
        now = now + way * (up if rng.random() * (up + down) < down else -down)
        now[now < _EPS], now[now > 1 - _EPS] = 0, 1
        p[open_] = now
        open_ = [x for x, v in zip(open_, now) if 0 < v < 1]
    return p


def mix(
    docs: DataFrame,
    *,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: float = 2.0,
    group_size: int = 2000,
    seed: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``, ``target`` of its source, ``copies`` and ``taken`` words.

    ``row_key`` hashes id, source and text.
    """
    spark = docs.sparkSession
    text = F.col(text_col)
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(source_col).alias("source"),
        n_words(text).alias("size"),
        F.xxhash64(id_col, source_col, text).alias("row_key"),
    )
    path = new_work_dir(spark, "sizes")
    rows.write.parquet(path)
    rows = spark.read.parquet(path)
    per_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")).withColumn("s", F.col("source"))
    targets = source_targets(per_source, weights, share, max_repeats)
    targets = targets.join(per_source.select("s", "n"), F.col("source").eqNullSafe(F.col("s")))
    path = new_work_dir(spark, "targets")
    targets.withColumn("no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))).drop("source").write.parquet(path)
    targets = spark.read.parquet(path)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    placed = rows.join(targets, F.col("source").eqNullSafe(F.col("s")))
    placed = placed.withColumns({"whole": F.floor(rate), "p": rate - F.floor(rate)})
    drawn = placed.select("doc_id", "size", "source_size", "target", "row_key", "no", "whole", "p", "n")

    columns = "doc_id long, size long, source_size long, target double, row_key long, no int, whole long, p double, n long"

    def flight(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row_key", kind="stable")
        rng = np.random.default_rng([seed, *(int(x) & 0xFFFFFFFF for x in group["row_key"].iloc[[0, -1]]), len(group)])
        return group.assign(p=fly(group["p"].to_numpy(), group["size"].to_numpy(), rng))

    def land(group: pd.DataFrame) -> pd.DataFrame:
        """Decide the last documents, then turn draws around while that comes nearer to the words left to take."""
        want = float(group["p"] @ group["size"])
        group = flight(group)
        p, sizes = np.round(group["p"].to_numpy()), group["size"].to_numpy()
        while len(p):
            left = want - float(p @ sizes)
            turned = np.abs(left - np.where(p > 0, -sizes, sizes))
            best = int(np.argmin(turned))
            if turned[best] >= abs(left):
                break
            p[best] = 1 - p[best]
        return group.assign(p=p)

    largest = targets.agg(F.max("n")).first()[0] or 0
    decided, groups = [], math.ceil(largest / group_size)
    while True:
        final = groups <= 1
        count = F.lit(1) if final else F.greatest(F.lit(1), F.ceil(groups * F.col("n") / largest))
        key = F.pmod(F.xxhash64("row_key", F.lit(len(decided))), count)
        flown = drawn.groupBy("no", key.alias("part")).applyInPandas(land if final else flight, columns)
        path = new_work_dir(spark, "drawn")
        flown.write.parquet(path)
        flown = spark.read.parquet(path)
        decided.append(flown.where("p in (0, 1)"))
        if final:
            break
        drawn = flown.where("p not in (0, 1)")
        groups = math.ceil(2 * groups / group_size)
    out = decided[0]
    for more in decided[1:]:
        out = out.union(more)
    copies = (F.col("whole") + F.col("p")).cast("long")
    return out.select("doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies"), "row_key")


def apply_mix(
    docs: DataFrame, mixed: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """The documents, each as many times as the mix takes it, with their own columns."""
    # Rows that repeat in every column share a key; they are numbered on both sides.
    order = Window.partitionBy("_row_key").orderBy("_row_key")
    left = docs.withColumn("_row_key", F.xxhash64(id_col, source_col, text_col))
    repeated = mixed.groupBy(F.col("row_key").alias("_row_key")).agg(F.sum("copies").alias("_copies"), F.count("*").alias("_n"))
    joined = left.join(repeated, "_row_key").withColumn("_no", F.row_number().over(order))
    # Share the copies of one key out over its rows.
    own = F.floor(F.col("_copies") * F.col("_no") / F.col("_n")) - F.floor(F.col("_copies") * (F.col("_no") - 1) / F.col("_n"))
    return joined.where(own > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), own.cast("int")))).select(docs.columns)
