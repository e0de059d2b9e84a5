"""Connected components of a link table, by repeated hooking to the smallest neighbour."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.common import store


def spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the links (a, b) that is not its component's smallest, with the smallest."""
    nodes, both = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = both[:len(a)], both[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        before = root.copy()
        np.minimum.at(root, root[x], low)
        np.minimum.at(root, root[y], low)
        while (jumped := root[root] != root).any():
            root[jumped] = root[root[jumped]]
        if (root == before).all():
            break
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _local_stars(batches):
    """Replace a partition's links by the fewest that connect the same nodes."""
    held = [np.zeros((2, 0), np.int64)]
    for batch in batches:
        held.append(np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()]))
        if sum(h.shape[1] for h in held) > 2_000_000:
            held = [np.stack(spanning_stars(*np.concatenate(held, axis=1)))]
    u, v = spanning_stars(*np.concatenate(held, axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])


def components(links: DataFrame) -> DataFrame:
    """For links ``a``, ``b`` (long): ``node`` and ``component``, its smallest reachable node.

    Only nodes other than their component's smallest are returned. Each pass points all
    neighbours of a node to the smallest of them (first the larger ones, then the smaller
    ones); passes are stored, and the number of passes grows with the logarithm of the size.
    """
    edges = store(links.select("a", "b").mapInArrow(_local_stars, "u long, v long"), "links")
    seen = None
    while True:
        mark = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if mark == seen or not mark[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = mark
        around = edges.union(edges.select("v", "u"))
        least = around.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = around.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = store(small.select("e.u", "e.v").where("u <> v").distinct(), "links")
