"""Connected components of a graph that is only ever held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metavault.llm.tables import stored


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node that has an edge to a smaller one in its component's star.

    ``edges`` has columns ``a`` and ``b``.  ``root`` is the smallest node of the
    component; the root itself and nodes without edges have no row.  Every
    round links each node's larger neighbours to its smallest one, then its
    smaller neighbours to the smallest of them, until all edges point at roots;
    the number of rounds grows with the logarithm of the longest path.
    Minima are aggregated before the joins, so a node with very many
    neighbours does not gather them in one task.
    """
    now = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "edges",
    )
    before, state = None, _summary(now)
    while state != before and state[0]:
        both = now.union(now.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))
        )).alias("e")).select("e.*").where("u <> v").distinct()
        now = stored(small, "edges")
        before, state = state, _summary(now)
    return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
