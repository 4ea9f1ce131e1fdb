"""Connected components of an edge table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.session import materialize


def _towards_minimum(pairs: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them (or the node).

    ``pairs`` holds ``(u, v)`` with one row per direction to consider. The
    minimum is a partial aggregate and is joined back, so the neighbours of a
    well-connected node are never gathered in one place.
    """
    least = pairs.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    linked = pairs.join(least, "u")
    if only_larger:
        out = linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v")))
    return out.where("u <> v").distinct()


def connected_components(edges: DataFrame, max_steps: int = 100) -> DataFrame:
    """``(node, root)`` for every node of ``edges(u, v)`` that is not itself a root.

    The root is the smallest node of the component. Alternates two steps:
    larger neighbours are linked to a node's minimum, then smaller ones are.
    Each step keeps the components and flattens them towards stars, so the
    number of steps grows with the logarithm of the longest chain. Each
    pair of steps is checkpointed in the shared checkpoint folder. Self links
    and repeated links are ignored; an empty table gives an empty result.
    """
    current = materialize(edges.where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = None
    for _ in range(max_steps):
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        stars = _towards_minimum(both, only_larger=True)
        current = materialize(_towards_minimum(stars, only_larger=False))
        seen = current.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")),
                           F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            return current.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = seen
    raise RuntimeError(f"components did not settle in {max_steps} steps")
