"""Connected components of a graph that no single machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.workspace import Workspace


def connected_components(edges: DataFrame, space: Workspace) -> DataFrame:
    """Map every ``node`` of the edges (``a``, ``b``) to a ``root`` shared by its component.

    Each round hooks every node to its smallest neighbour and replaces both ends
    of all edges by what they hook to; edges within one hook vanish.  With node
    numbers that are hashes, a round removes a constant share of the nodes.
    The hooks of all rounds, followed from the last back to the first, give the
    roots.  Hooking is a plain minimum, so a node with very many neighbours is
    combined before the shuffle.
    """
    hooks = []
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hook = space.save("hooks", both.groupBy(F.col("a").alias("node")).agg(
            F.least(F.min("b"), F.col("node")).alias("root")))
        hooks.append(hook)
        moved = (edges.join(hook.toDF("a", "new_a"), "a").join(hook.toDF("b", "new_b"), "b")
                 .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                 .filter("a < b").distinct())
        edges = space.save("edges", moved)
        if edges.isEmpty():
            break
    roots = hooks.pop()
    while hooks:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("final"))
        roots = hooks.pop().join(later, "root", "left").select("node", F.coalesce("final", "root").alias("root"))
    return space.save("roots", roots)
