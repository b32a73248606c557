"""Connected components of a graph given as an edge table, without collecting any of it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchwise.session import write_table


def smallest_reached(links: np.ndarray, nodes_a: np.ndarray, nodes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For two tiles of nodes and the matrix of links between them, the smallest node that each node reaches."""
    low_a, low_b = nodes_a.copy(), nodes_b.copy()
    none = np.iinfo(np.int64).max
    while True:
        new_a = np.minimum(low_a, np.where(links, low_b[None, :], none).min(axis=1))
        new_b = np.minimum(low_b, np.where(links, new_a[:, None], none).min(axis=0))
        if (new_a == low_a).all() and (new_b == low_b).all():
            return low_a, low_b
        low_a, low_b = new_a, new_b


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours are
    tied to its smallest one, then its smaller neighbours are. The number of edges
    never grows, and each round is written, so a lost executor repeats one round at most.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, seen = write_table(edges, "links"), None
    while True:
        state = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if state == seen or not state["n"]:
            break
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = write_table(smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
