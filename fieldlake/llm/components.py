"""Connected components by randomized graph contraction, in a logarithmic number of iterations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.expressions import alias_columns
from fieldlake.llm.frames import stage


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, root)``, mapping each node to its merge target for one iteration.

    The target is the lesser of the node's minimum neighbor and that neighbor's minimum neighbor.
    Nodes are ordered by a hash reseeded each iteration, which shortens any path by a constant
    factor. The second hop collapses a star in one iteration, whichever of its nodes sorts first.
    """

    def sort_key(node: str) -> Column:
        return F.struct(*alias_columns(order=F.xxhash64(node, F.lit(seed)), node=node))

    symmetric_edges = edges.union(edges.select("other", "node"))
    min_neighbors = stage(
        symmetric_edges.groupBy("node").agg(
            F.min(sort_key("other"))["node"].alias("first")
        )
    )
    hops = min_neighbors.join(min_neighbors.toDF("first", "second"), "first")
    return hops.select(
        "node", F.least(sort_key("first"), sort_key("second"))["node"].alias("root")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each node in ``(node, other)``; connected nodes share a root.

    No step collects a whole component or a node's neighbors, so both can be arbitrarily large.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        targets = stage(_merge_targets(edges, seed=len(mappings)))
        mappings.append(targets)
        merged = edges.join(targets, "node").join(
            targets.toDF("other", "other_root"), "other"
        )
        endpoints = alias_columns(
            node=F.least("root", "other_root"), other=F.greatest("root", "other_root")
        )
        edges = stage(merged.filter("root != other_root").select(*endpoints).distinct())

    roots = mappings.pop()
    for mapping in reversed(mappings):
        roots = mapping.join(roots.toDF("root", "final"), "root", "left").select(
            "node", F.coalesce("final", "root").alias("root")
        )
    return roots
