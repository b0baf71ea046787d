"""A Merkle manifest of a dataset, built with lag and lead windows.

Every row's columns are hashed into a leaf.  The leaves of a source, in order of
their ids, form a tree: every ``FAN_OUT`` nodes next to each other become one
parent, until one node is left; a source's last node joins those of the other
sources in the same way, up to one root.  A row is proved by the siblings on its
way up: with them its leaf leads to the root, and no other content does.

On each level a window gives a node its neighbours: columns for the nodes one to
``FAN_OUT - 1`` places before and after it, masked where they belong to another
run, are its siblings, and each run's first node hashes the parent.  A window
holds a few runs, and ids are numbered within a source by a sort that cuts a
large source over many tasks, so no task ever holds a source.  Texts are hashed
where they are read; only digests move.

Nulls in any column are hashed as such, and differ from empty values.  Rows
without a source form a source of their own, the first one; rows without an id
are the first of their source; rows of one id are ordered by their hash.  An
empty table has no rows and a null root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import rank_within_key
from quarry.session import new_work_dir

FAN_OUT = 16
#: Nodes that one window holds while parents are built, a multiple of the fan-out.
_BLOCK = 16 * FAN_OUT


def leaf(*columns: Column) -> Column:
    """SHA-256, in hex, of values that each state their length in bytes, so none can run into the next."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def fold(node: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof."""
    return F.aggregate(proof, node, lambda at, run: F.sha2(F.concat(run["before"], at, run["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest for all siblings of a proof, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), ""), 256)


@dataclass(frozen=True)
class Manifest:
    """``root``, and ``rows`` with ``leaf``, ``subroot`` (of its source), ``proof`` and the columns carried along.

    ``proof`` lists, from the leaf up, the digests of the siblings ``before`` and ``after`` a node, joined.
    """

    root: str | None
    rows: DataFrame


def _siblings(nodes: DataFrame, block: str, size: int) -> DataFrame:
    """``nodes`` with their ``block`` of ``size`` places, and the digests before and after each one in its run."""
    nodes = nodes.withColumn(block, F.expr(f"pos div {size}"))
    window = Window.partitionBy("tree", block).orderBy("pos")
    slot = F.col("pos") % FAN_OUT
    length = F.least(F.lit(FAN_OUT), F.col("n") - F.col("pos") + slot)
    steps = range(1, FAN_OUT)
    before = [F.when(slot >= i, F.lag("node", i).over(window)) for i in reversed(steps)]
    after = [F.when(slot + i < length, F.lead("node", i).over(window)) for i in steps]
    return nodes.select("*", F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))


def _stored(frame: DataFrame) -> DataFrame:
    path = new_work_dir(frame.sparkSession, "merkle")
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the trees, from ``leaves(tree, pos, n, node)`` to one node a tree.

    A tree that is down to one node keeps it on the levels above.
    """
    levels = [leaves]
    most = leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        first = _siblings(levels[-1], "block", _BLOCK).where(F.col("pos") % FAN_OUT == 0)
        parent = F.when(F.col("n") == 1, F.col("node")).otherwise(F.sha2(F.concat("node", "after"), 256))
        up = first.select("tree", F.expr(f"pos div {FAN_OUT}").alias("pos"), F.ceil(F.col("n") / FAN_OUT).alias("n"), parent.alias("node"))
        levels.append(_stored(up))
        most = -(-most // FAN_OUT)
    return levels


def _proved(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The first level's nodes with their proofs; ``tops(tree, subroot, proof)`` gives what lies above each tree."""
    above = levels[-1].join(tops, "tree")
    for level in reversed(levels[:-1]):
        above = above.select("tree", F.col("pos").alias("parent"), "subroot", F.col("proof").alias("above"))
        # A window for each run, so nodes meet their parents' proofs where their siblings are.
        nodes = _siblings(level, "parent", FAN_OUT)
        own = F.when(F.col("n") > 1, F.array(F.struct("before", "after"))).otherwise(F.slice(F.array(F.struct("before", "after")), 1, 0))
        above = nodes.join(above, ["tree", "parent"]).select(*level.columns, "subroot", F.concat(own, "above").alias("proof"))
    return above


def build(docs: DataFrame, columns: list[str], *, source_col: str = "source", id_col: str = "doc_id", carry: dict[str, Column] | None = None) -> Manifest:
    """Hash ``columns`` of every row into the manifest; ``carry`` names small columns to return beside it."""
    spark = docs.sparkSession
    source = F.col(source_col).cast("string")
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("tree"), F.col(id_col).alias("_id"),
        leaf(*(F.col(c) for c in columns)).alias("node"), F.struct(F.lit(0).alias("_"), *(c.alias(k) for k, c in (carry or {}).items())).alias("carried"),
    )
    placed = rank_within_key(spark, leaves, "tree", ["_id", "node"], rank_col="rank", count_col="n", rank_type="bigint")
    trees = _levels(_stored(placed.select("tree", (F.col("rank") - 1).alias("pos"), "n", "node", "carried")))

    # The sources' last nodes are the leaves of the tree above them.
    subroots = trees[-1].select(F.lit("").alias("all"), F.col("tree").alias("of"), "node")
    ranked = rank_within_key(spark, subroots, "all", ["of"], rank_col="rank", count_col="n", rank_type="bigint")
    upper = _levels(_stored(ranked.select(F.col("all").alias("tree"), (F.col("rank") - 1).alias("pos"), "n", "node", "of")))
    root = upper[-1].first()
    nothing = F.slice(F.array(F.struct(F.lit("").alias("before"), F.lit("").alias("after"))), 1, 0)
    end = spark.range(1).select(F.lit("").alias("tree"), F.lit(None).cast("string").alias("subroot"), nothing.alias("proof"))
    tops = _proved(upper, end).select(F.col("of").alias("tree"), F.col("node").alias("subroot"), "proof")
    rows = _proved(trees, tops).select(F.col("node").alias("leaf"), "subroot", "proof", *(F.col(f"carried.{k}") for k in carry or {}))
    return Manifest(root and root["node"], rows)
