"""Near-duplicate embeddings: all pairs of vectors with equal labels and a high cosine.

Vectors are turned onto their principal axes, so that the first few dimensions
carry most of every product. Two unit vectors with the wanted cosine differ by at
most sqrt(2 - 2 * cosine) on each axis; cut into cells of that width along the
first axis, a vector can only link within its cell and with the next. Cells are
dealt into tiles of bounded size, and pairs of tiles are compared: the leading
dimensions are multiplied first, the rest is bounded by the product of the
remaining norms, and a pair is dropped as soon as it cannot reach the threshold.
What is left is settled in double precision on the original numbers.

Rules: a vector that is null, empty, all zero or holds a null or non-finite number
links with nothing, nor does one with a null label or another length. Equal
vectors are compared once and counted as often as they occur; each row counts as
a vector, repeated rows too. An empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchwise.llm.batches import map_batches
from patchwise.llm.components import connected_components, smallest_reached
from patchwise.session import write_table

THRESHOLD = 0.98
#: Vectors in a tile: two tiles and their products fit into a task's memory.
TILE = 2048
#: Rounding allowance of the screening steps; the last step is exact.
SLACK = 1e-6


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors in double precision, one per row."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def principal_axes(nodes: DataFrame) -> dict[int, np.ndarray]:
    """Per vector length, the axes in falling order of the sum of squares along them, over all vectors."""

    def start():
        def work(batch):
            sizes = np.array([len(vector) for vector in batch.column(0)])
            for size in set(sizes.tolist()):
                unit = _matrix(batch.column(0).filter(pa.array(sizes == size)))
                products = (unit.T @ unit).ravel()
                yield [[size] * len(products), np.arange(len(products)), products]

        return work

    parts = map_batches(nodes.select("embedding"), {"size": "long", "place": "long", "total": "double"}, start)
    sums: dict[int, dict[int, float]] = {}
    for row in parts.groupBy("size", "place").agg(F.sum("total").alias("total")).collect():
        sums.setdefault(row.size, {})[row.place] = row.total
    axes = {}
    for size, places in sums.items():
        square = np.array([places[i] for i in range(size * size)]).reshape(size, size)
        axes[size] = np.linalg.eigh(square)[1][:, ::-1]
    return axes


def linked_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float) -> np.ndarray:
    """Matrix of links between two tiles of unit vectors."""
    a, b = left @ axes, right @ axes
    products = np.zeros((len(a), len(b)))
    done, size = 0, a.shape[1]
    while done < size:
        upto = min(size, max(4, 2 * done))
        products += a[:, done:upto] @ b[:, done:upto].T
        done = upto
        rest = np.outer(np.linalg.norm(a[:, done:], axis=1), np.linalg.norm(b[:, done:], axis=1))
        rows, columns = np.nonzero(products + rest >= threshold - SLACK)
        if len(rows) <= products.size // 50:
            break
    # Few pairs are left, or all dimensions are in: settle them on the original numbers, a bounded number at a time.
    links = np.zeros(products.shape, dtype=bool)
    for at in range(0, len(rows), 1 << 17):
        i, j = rows[at : at + (1 << 17)], columns[at : at + (1 << 17)]
        links[i, j] = np.einsum("nd,nd->n", left[i], right[j]) >= threshold
    return links


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD, tile: int = TILE) -> DataFrame:
    """One row per vector of (vec_id, embedding, label): vec_id, n_links, component_id, kept."""
    rows = vectors.select("vec_id", "embedding", "label")
    number = "x is not null and not isnan(x) and abs(x) < double('infinity')"
    usable = rows.filter(f"label is not null and forall(embedding, x -> {number}) and exists(embedding, x -> x <> 0)")
    distinct = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    nodes = write_table(distinct.withColumn("node", F.monotonically_increasing_id()), "vectors")
    axes = principal_axes(nodes)
    width = math.sqrt(2 - 2 * threshold) + SLACK

    def place():
        def work(batch):
            node, embedding = batch.column(0), batch.column(1)
            cells = [int(_matrix(embedding.slice(i, 1))[0] @ axes[len(v)][:, 0] // width) for i, v in enumerate(embedding)]
            yield [node, cells]

        return work

    cells = map_batches(nodes.select("node", "embedding"), {"node": "long", "cell": "long"}, place)
    placed = nodes.join(cells, "node").withColumn("size", F.size("embedding"))
    key = ["label", "size", "cell"]
    parts = placed.groupBy(*key).agg(F.ceil(F.count("*") / tile).alias("parts"))
    placed = placed.join(parts, key).withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    placed = write_table(placed.drop("parts", "first_id"), "placed-vectors")

    # Every pair of tiles once: within a cell, and of a cell with the next.
    tiles = placed.select(*key, "part").distinct()
    first = tiles.select("label", "size", F.col("cell").alias("cell_a"), F.col("part").alias("part_a"))
    second = tiles.withColumnsRenamed({"cell": "cell_b", "part": "part_b"})
    near = first.withColumn("cell_b", F.explode(F.array(F.col("cell_a"), F.col("cell_a") + 1)))
    pairs = near.join(second, ["label", "size", "cell_b"]).filter("cell_b > cell_a or part_b >= part_a")
    pairs = pairs.withColumn("same", F.expr("cell_b = cell_a and part_b = part_a"))
    pair = ["label", "size", "cell_a", "part_a", "cell_b", "part_b", "same"]
    sides = []
    for side, needed in (("a", F.lit(True)), ("b", ~F.col("same"))):
        own = placed.withColumnsRenamed({"cell": f"cell_{side}", "part": f"part_{side}"})
        both = pairs.filter(needed).join(own, ["label", "size", f"cell_{side}", f"part_{side}"])
        sides.append(both.select(*pair, F.lit(side).alias("side"), "node", "embedding", "copies"))

    def compare(table: pa.Table) -> pa.Table:
        side = table["side"].to_numpy()
        left = table.filter(pa.array(side == "a"))
        same = table["same"][0].as_py()
        right = left if same else table.filter(pa.array(side == "b"))
        links = linked_pairs(_matrix(left["embedding"]), _matrix(right["embedding"]), axes[table["size"][0].as_py()], threshold)
        if same:
            np.fill_diagonal(links, False)
        node_a, node_b = left["node"].to_numpy(), right["node"].to_numpy()
        low_a, low_b = smallest_reached(links, node_a, node_b)
        found = [(node_a, links @ right["copies"].to_numpy(), low_a)]
        if not same:
            found.append((node_b, left["copies"].to_numpy() @ links, low_b))
        node, linked, low = (np.concatenate(column) for column in zip(*found))
        some = linked > 0
        return pa.table({"node": node[some], "linked": linked[some].astype(np.int64), "low": low[some]})

    compared = sides[0].unionByName(sides[1]).groupBy(*pair).applyInArrow(compare, "node long, linked long, low long")
    links = write_table(compared, "vector-links")
    components = connected_components(links.select(F.col("node").alias("a"), F.col("low").alias("b")))
    linked = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    named = nodes.join(linked, "node", "left").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("label", "embedding", "copies", "linked", "component_id")
    result = rows.join(named, ["label", "embedding"], "left")
    return result.select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("linked", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )
