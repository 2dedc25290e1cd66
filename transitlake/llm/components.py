"""Connected components of a large graph, as rounds of joins and minima.

Alternates two steps on the edge table until it stops changing: every node
hands its larger neighbours to its smallest one, then its smaller neighbours
and itself. Each component ends as a star around its smallest node, after a
number of rounds that grows with the logarithm of the graph's size, not with
the length of its chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.tables import stored


# A node with at least this share of all links is joined without a shuffle. There can be only so many of them.
_HOT_SHARE = 1 / 1000


def _hand_over(edges: DataFrame, hot_links: float, keep_self: bool) -> DataFrame:
    """Link each ``b`` of a node ``a`` to the smallest of ``a`` and its neighbours.

    Links of nodes with ``hot_links`` or more stay in the tasks that read them.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n")).select("a", F.least("a", "m").alias("m"), "n")
    hot = least.where(F.col("n") >= hot_links).select("a", "m")
    spread = edges.join(F.broadcast(hot), "a", "left")
    rest = spread.where("m is null").drop("m").join(least.where(F.col("n") < hot_links).drop("n"), "a")
    handed = spread.where("m is not null").unionByName(rest)
    if keep_self:
        moved = handed.select(F.explode(F.array("a", "b")).alias("b"), "m")
    else:
        moved = handed.filter("b > a").select("b", "m")
    return moved.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Component of every node that has an edge: columns ``node`` and ``component``.

    ``component`` is the smallest node of the component. Rows with a null end
    and loops are ignored, repeated edges count once, and an empty edge table
    gives an empty result. Node values may have any type that can be ordered.
    """
    current = stored(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (F.col(a) != F.col(b)).alias("_linked"))
        .filter("_linked").select("a", "b").distinct(), "edges")
    mark = _fingerprint(current)
    while mark[0]:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # After the first step every edge points from a node to a smaller one.
        hot_links = max(2, 2 * mark[0] * _HOT_SHARE)
        current = stored(_hand_over(_hand_over(both, hot_links, False), hot_links, True), "edges")
        last, mark = mark, _fingerprint(current)
        if mark == last:
            break
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether a round changed anything."""
    wide = F.xxhash64("a", "b").cast("decimal(20,0)")
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(wide).alias("s"), F.bit_xor(F.xxhash64("b", "a")).alias("x")).first()
    return row.n, row.s, row.x
