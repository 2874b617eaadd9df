"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.storage import staged


def _toward_minimum(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the least of them and the node itself.

    With ``larger``, only neighbours above the node are moved (a large star); without
    it, the node and its neighbours below it are (a small star). The least neighbour
    is found by an aggregation that starts before the shuffle, and joined back, so a
    node with very many neighbours is never gathered in one task.
    """
    if larger:
        edges = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = edges.join(least, "u")
    if larger:
        return moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))


def components(edges: DataFrame) -> DataFrame:
    """Each node that has an edge, with the least node it is connected to: node, root.

    ``edges`` has the long columns ``u`` and ``v``. Large and small stars alternate
    until nothing changes; the number of rounds grows with the logarithm of the
    longest chain. Each round is stored in the shared folder. Self-links are ignored.
    """
    pair = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    state = staged(pair.distinct(), "edges")
    seen = None
    while True:
        mark = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen = mark
        stars = _toward_minimum(state, larger=True).distinct()
        state = staged(_toward_minimum(stars, larger=False).distinct(), "edges")
    return state.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        state.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )
