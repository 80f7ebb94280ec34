"""Connected components of an edge table, found with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.store import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node reachable from it.

    ``edges`` has two integer columns, ``a`` and ``b``; direction, repeats and
    self-loops don't matter, and edges with a null end are ignored.  Returns
    ``node`` and ``component``; a table without edges gives no rows.

    Each step links every node's larger neighbours to its smallest neighbour,
    then its smaller neighbours likewise.  Both steps keep the components, and
    the trees flatten into stars in a logarithmic number of rounds.  A hub's
    rows are pre-aggregated for its minimum and then joined, so they are never
    gathered into one group.  Every round is written to the shared folder.
    """
    current = stored(_downward(edges), "components")
    while True:
        both = current.select("a", "b").union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = _downward(large)
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        following = stored(_downward(small.union(lowest.select("a", F.col("low").alias("b")))), "components")
        if _same(current, following):
            break
        current = following
    roots = following.select(F.col("b").alias("node")).distinct()
    return following.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger end ``a`` to the smaller end ``b``."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _same(one: DataFrame, other: DataFrame) -> bool:
    """Whether two distinct edge tables are equal, by row count and two order-free sums."""
    summary = [F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))]
    return one.agg(*summary).first() == other.agg(*summary).first()
