"""Connected components of a large graph, by repeated joins.

Each round links every node to the smallest neighbour it knows, first for
larger and then for smaller neighbours.  Paths shrink geometrically until
every component is a star around its smallest node.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.session import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that is not the smallest of its component.

    Edges are undirected pairs of longs; loops, repeats and pairs with a null
    are ignored.  Every round is written to the shared work folder.
    """
    links = stored(
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("to"))).distinct(),
        "component-links")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.min("to").alias("low"))
        wide = both.where(F.col("to") > F.col("node")).join(lowest, "node").select(
            F.col("to").alias("node"), F.least("node", "low").alias("to")).distinct()
        lower = wide.groupBy("node").agg(F.min("to").alias("low"))
        near = wide.join(lower, "node").where(F.col("to") != F.col("low")).select(
            F.col("to").alias("node"), F.col("low").alias("to"))
        links = stored(near.unionByName(lower.select("node", F.col("low").alias("to"))).distinct(), "component-links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select("node", F.col("to").alias("component"))


def lowest_linked(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each of a few nodes the smallest id connected with it; ``linked`` is their adjacency matrix."""
    root = ids.copy()
    while True:  # the smallest id spreads along the links
        lowest = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lowest == root).all():
            return root
        root = lowest


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()
    return row[0], row[1]
