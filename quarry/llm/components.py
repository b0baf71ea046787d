"""Connected components of a graph given as links between integers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the component's least node.

    Each pass hangs the larger neighbours of a node, then the smaller ones,
    under the least node in reach, until the links are stars.  That takes about
    as many passes as the logarithm of the longest chain.
    """
    work_root(links.sparkSession)
    a, b = F.col("a"), F.col("b")
    stars = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if not state[0] or state == seen:
            return stars.select(a.alias("node"), b.alias("root")).union(stars.select(b, b).distinct())
        seen = state
        both = stars.union(stars.select(b, a))
        low = both.groupBy("a").agg(F.least(F.min("b"), a).alias("low"))
        large = both.join(low, "a").where(b > a).select(b.alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where(b != F.col("low")).select(b.alias("a"), F.col("low").alias("b"))
        stars = small.union(low).distinct().checkpoint()
