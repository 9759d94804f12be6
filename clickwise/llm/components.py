"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.session import materialize


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, root)`` for every node that is not its component's smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours. Paths shrink
    to stars in a number of passes that grows with the logarithm of their
    length. Each pass aggregates and joins edges, and keeps no node's
    neighbours in one place. Rows with a null end or equal ends are no edges.
    """
    stars = materialize(
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("root"))).distinct())
    before = _fingerprint(stars)
    while before[0]:
        stars = materialize(_link_smaller(_link_larger(stars)))
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    return stars


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
    return (both.join(least, "node").filter(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())


def _link_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    others = (edges.join(least, "node").filter(F.col("root") != F.col("least"))
              .select(F.col("root").alias("node"), F.col("least").alias("root")))
    return others.unionByName(least.select("node", F.col("least").alias("root"))).distinct()
