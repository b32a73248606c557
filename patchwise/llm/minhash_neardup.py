"""Near-duplicate documents by the Jaccard similarity of their five-word shingles.

One hash function names every shingle; a document's sketch is its smallest names.
Documents are found through inverted lists of the sketch values. Two documents
that are similar enough share many values, so each is listed only under its
rarest ones, and passages that many unrelated documents quote bring nobody
together. The members of a short list are paired; the union of two sketches
estimates their similarity, and what may reach the threshold is confirmed on the
full shingle sets. A long list, such as a large family of copies, is cut into
tiles whose full sets are compared at once, and only enough links to tell the
groups apart leave the task, never all pairs.

Rules: A-Z count as lower case; a document with fewer than five words has them all
as its one shingle; without words or text the set is empty and links with
nothing. Equal sets are compared once. A group is named by its smallest document
id. Rows that repeat an id each get a result. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from patchwise.llm.batches import map_batches
from patchwise.llm.components import connected_components, smallest_reached
from patchwise.llm.lookup import only_keys
from patchwise.llm.words import mix, window_names, word_names
from patchwise.session import write_table

WIDTH = 5
THRESHOLD = 75  # per cent
SKETCH = 32
#: A pair at the threshold shares this part of its sketches or more (24 of 32 values on
#: average; fewer than 12 has odds of about one in a million, before any other list is tried).
SHARED = 12 / 32
#: Longer lists are compared tile by tile instead of pair by pair.
LONG_LIST = 64
#: Sets in a tile.
TILE = 1024


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct names of the text's shingles."""
    names = word_names((text or "").encode(), lower=True)
    return np.unique(window_names(names, min(WIDTH, len(names)))) if len(names) else names


def set_name(shingles: np.ndarray) -> bytes:
    """A 128-bit name of a whole set."""
    sums = np.array([len(shingles), mix(shingles).sum(), mix(shingles ^ np.uint64(0x5BD1E995)).sum()], dtype=np.uint64)
    return sums[1:].tobytes() if len(shingles) else b""


def _documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, n_shingles, the set's name and its smallest shingle names."""

    def start():
        def work(batch):
            sets = [shingle_set(text.as_py()) for text in batch.column(1)]
            smallest = [s[:SKETCH].view(np.int64) for s in sets]
            yield [batch.column(0), batch.column(2), [len(s) for s in sets], [set_name(s) for s in sets], smallest]

        return work

    return map_batches(docs, {"doc_id": "long", "text_key": "long", "n_shingles": "long", "set": "binary", "sketch": "array<long>"}, start)


def rare_lists(sets: DataFrame) -> DataFrame:
    """(value, set, n_shingles, sets): each set under the rarest values of its sketch, if others have them too."""
    values = sets.select("set", "n_shingles", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    shared = values.withColumn("sets", F.count("*").over(W.partitionBy("value"))).filter("sets > 1")
    own = W.partitionBy("set")
    place = F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("sets", "value"))
    needed = F.ceil(F.col("size") * SHARED)
    return shared.withColumn("place", place).filter(F.col("place") <= F.col("size") - needed + 1).select(
        "value", "set", "n_shingles", "sets"
    )


def likely_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) without those whose sketches share less than a pair at the threshold ever does."""
    left = sets.select(F.col("set").alias("a"), F.col("sketch").alias("sketch_a"))
    right = sets.select(F.col("set").alias("b"), F.col("sketch").alias("sketch_b"))
    both = pairs.join(left, "a").join(right, "b")

    def start():
        def work(batch):
            a, b, first, second = batch.columns
            keep = []
            for one, two in zip(first, second):
                x, y = (s.values.to_numpy().view(np.uint64) for s in (one, two))
                union = np.union1d(x, y)[: max(len(x), len(y)) if min(len(x), len(y)) < SKETCH else SKETCH]
                common = np.isin(union, np.intersect1d(x, y, assume_unique=True), assume_unique=True).sum()
                keep.append(common >= SHARED * len(union))
            mask = pa.array(keep, pa.bool_())
            yield [a.filter(mask), b.filter(mask)]

        return work

    return map_batches(both.select("a", "b", "sketch_a", "sketch_b"), {"a": "binary", "b": "binary"}, start)


def full_sets(wanted: DataFrame, docs: DataFrame, prints: DataFrame) -> DataFrame:
    """(set, shingles) with the whole shingle set of each wanted one."""
    first = prints.join(wanted, "set", "left_semi").groupBy("set").agg(F.min("doc_id").alias("doc_id"))

    def start():
        def work(batch):
            sets = [shingle_set(text.as_py()) for text in batch.column(1)]
            yield [[set_name(s) for s in sets], [s.tobytes() for s in sets]]

        return work

    # Rows that repeat an id may bring other texts along; the set's name tells them apart.
    texts = only_keys(docs, first, "doc_id").select("doc_id", "text")
    return map_batches(texts, {"set": "binary", "shingles": "binary"}, start).dropDuplicates(["set"])


def confirmed(pairs: DataFrame, full: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def start():
        def work(batch):
            a, b, first, second = batch.columns
            keep = []
            for one, two in zip(first, second):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, two))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= threshold * (len(x) + len(y) - common))
            mask = pa.array(keep, pa.bool_())
            yield [a.filter(mask), b.filter(mask)]

        return work

    left = full.select(F.col("set").alias("a"), F.col("shingles").alias("shingles_a"))
    right = full.select(F.col("set").alias("b"), F.col("shingles").alias("shingles_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "shingles_a", "shingles_b")
    return map_batches(both, {"a": "binary", "b": "binary"}, start)


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left shares with each on the right."""
    values = [np.concatenate(side) for side in (left, right)]
    owners = [np.repeat(np.arange(len(side)), [len(s) for s in side]) for side in (left, right)]
    both = np.intersect1d(*values)
    places = [np.minimum(np.searchsorted(both, v), max(len(both) - 1, 0)) for v in values]
    common = np.zeros((len(left), len(right)), dtype=np.float64)
    known = [both[at] == v if len(both) else np.zeros(len(v), bool) for at, v in zip(places, values)]
    for begin in range(0, len(both), 4096):
        marks = []
        for side, at, own, ok in zip((left, right), places, owners, known):
            here = ok & (at >= begin) & (at < begin + 4096)
            mark = np.zeros((len(side), min(4096, len(both) - begin)), dtype=np.float32)
            mark[own[here], at[here] - begin] = 1
            marks.append(mark)
        common += marks[0] @ marks[1].T
    return common


def tile_links(lists: DataFrame, full: DataFrame, threshold: int) -> DataFrame:
    """Links (a, b) within long lists: each set with the smallest one that it reaches inside two tiles."""
    sized = lists.withColumn("parts", F.ceil(F.col("sets") / TILE))
    dealt = sized.withColumn("part", F.pmod(F.xxhash64("set"), "parts"))
    # Each part meets each other part of its list, and itself.
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = met.select("value", "set", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        part, low = table["part"].to_numpy(), table["low"][0].as_py()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
        names = table["set"].to_pylist()
        first = np.flatnonzero(part == low)
        second = np.flatnonzero(part != low) if table["high"][0].as_py() != low else first
        if not len(first) or not len(second):
            return pa.table({"a": pa.array([], pa.binary()), "b": pa.array([], pa.binary())})
        common = common_counts([sets[i] for i in first], [sets[i] for i in second])
        sizes = np.array([len(s) for s in sets])
        links = 100 * common >= threshold * (sizes[first][:, None] + sizes[second][None, :] - common)
        reach = smallest_reached(links, first, second)
        pairs = {(int(i), int(j)) for at, to in zip((first, second), reach) for i, j in zip(at, to) if i != j}
        return pa.table({side: pa.array([names[pair[k]] for pair in pairs], pa.binary()) for k, side in enumerate("ab")})

    return met.join(full, "set").groupBy("value", "low", "high").applyInArrow(compare, "a binary, b binary")


def _grouped(docs: DataFrame, threshold: int) -> DataFrame:
    """One row per document: doc_id, text_key, n_shingles and `first`, the first document (id and text) of its group."""
    prints = write_table(sketches(docs), "sketches")
    sets = prints.filter("n_shingles > 0").groupBy("set", "n_shingles").agg(F.first("sketch").alias("sketch"))
    lists = write_table(rare_lists(sets), "shared-values")

    short = lists.filter(F.col("sets") <= LONG_LIST)
    other = short.select("value", F.col("set").alias("other"), F.col("n_shingles").alias("n_other"))
    close = f"100 * least(n_shingles, n_other) >= {threshold} * greatest(n_shingles, n_other)"
    pairs = short.join(other, "value").filter("set < other").filter(close)
    pairs = pairs.select(F.col("set").alias("a"), F.col("other").alias("b")).distinct()
    pairs = write_table(likely_pairs(pairs, sets), "likely-pairs")

    long = lists.filter(F.col("sets") > LONG_LIST)
    wanted = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).union(long.select("set")).distinct()
    full = write_table(full_sets(wanted, docs, prints), "shingle-sets")
    groups = connected_components(confirmed(pairs, full, threshold).union(tile_links(long, full, threshold)))

    named = prints.filter("n_shingles > 0").join(groups.withColumnRenamed("node", "set"), "set", "left")
    named = named.withColumn("component", F.coalesce("component", "set"))
    row = F.struct("doc_id", "text_key")
    first = named.groupBy("component").agg(F.min(row).alias("first"))
    linked = named.join(first, "component").select("doc_id", "text_key", "n_shingles", "first")
    return linked.unionByName(prints.filter("n_shingles = 0").select("doc_id", "text_key", "n_shingles", row.alias("first")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: int = THRESHOLD) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept."""
    grouped = _grouped(_documents(docs, id_col, text_col), threshold)
    component = F.col("first.doc_id")
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: int = THRESHOLD) -> DataFrame:
    """The documents without those that another one of their group stands for.

    A document is told by its id and text, so another text under the same id is judged
    on its own. Rows that repeat both all stay, or all go.
    """
    grouped = _grouped(_documents(docs, id_col, text_col), threshold)
    gone = grouped.filter(~F.struct("doc_id", "text_key").eqNullSafe(F.col("first"))).select("doc_id", "text_key")
    same = docs[id_col].cast("long").eqNullSafe(gone["doc_id"]) & (F.xxhash64(docs[text_col]) == gone["text_key"])
    return docs.join(gone, same, "left_anti")
