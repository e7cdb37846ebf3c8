"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each end of an edge (``a``, ``b``) to the ``root`` of its component, as (``node``, ``root``).

    In every step each node joins its smallest neighbour and the graph shrinks
    to what is left. Node names should be random, such as digests: then each
    step leaves a fraction of the nodes, whatever the shape of the graph.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct()
    roots = None
    while True:
        both = written(both, "component-edges")
        if both.isEmpty():
            break
        step = written(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to")), "component-step")
        if roots is None:
            roots = step.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            moved = step.select(F.col("a").alias("root"), "to")
            roots = roots.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
        roots = written(roots, "component-roots")
        left, right = (step.select(F.col("a").alias(side), F.col("to").alias(f"to_{side}")) for side in "ab")
        both = (both.join(left, "a").join(right, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
                .where("a != b").distinct())
    return both.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else roots
