"""Exact deduplication of documents that stays even when a few texts fill much of the corpus.

Frequent digests are found first with Misra-Gries counters, which are small and
can be merged. Their exact counts and first documents are then broadcast (at
most `counters` rows) and settle all their copies where they lie, without a
shuffle. Only digests that are each rarer than one row in `counters` are
shuffled, so that no task receives a large group.

Rules: runs of white space (space, tab to carriage return) count as one space; a
null text counts as empty; of equal texts the row with the smallest document id
stays (a null id comes last); repeated rows of that id are all marked as kept. An
empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from patchwise.session import write_table


def text_digest(text: Column | str) -> Column:
    """SHA-256 (binary) of the text with each run of white space as one space."""
    text = F.col(text) if isinstance(text, str) else text
    one_space = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(one_space.cast("binary"), 256))


def shrink(counts: Counter, counters: int) -> Counter:
    """Misra-Gries step: keep at most `counters` keys by taking the next largest count off all of them."""
    if len(counts) <= counters:
        return counts
    cut = sorted(counts.values(), reverse=True)[counters]
    return Counter({key: n - cut for key, n in counts.items() if n > cut})


def frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """At most `counters` digests, among them each that makes up over 1/counters of the rows."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = Counter()
        for batch in batches:
            kept.update(batch.column(0).to_pylist())
            kept = shrink(kept, counters)
        yield pa.RecordBatch.from_pydict({"digest": pa.array(kept.keys(), pa.binary()), "n": pa.array(kept.values(), pa.int64())})

    summaries = digests.select("digest").mapInArrow(summarise, "digest binary, n long")
    merged = summaries.groupBy("digest").agg(F.sum("n").alias("n"))
    return merged.orderBy(F.desc("n"), "digest").limit(counters).select("digest")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = 1024) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256."""
    rows = docs.select(F.col(id_col).alias("doc_id"), text_digest(text_col).alias("digest"))
    rows = write_table(rows, "text-digests")
    # Exact figures of the frequent digests; the broadcast side never exceeds `counters` rows.
    candidates = F.broadcast(frequent_digests(rows, counters))
    groups = rows.join(candidates, "digest").groupBy("digest")
    frequent = write_table(groups.agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "frequent-texts")
    settled = rows.join(F.broadcast(frequent), "digest", "left")
    by_digest = W.partitionBy("digest")
    rest = settled.filter("group_size is null").select(
        "doc_id", "digest", F.min("doc_id").over(by_digest).alias("keep_id"), F.count("*").over(by_digest).alias("group_size")
    )
    return settled.filter("group_size is not null").select("doc_id", "digest", "keep_id", "group_size").unionByName(rest).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, one row each, with all their columns."""

    def key(id_column: str, digest: Column) -> Column:
        return F.concat(F.coalesce(F.col(id_column).cast("string"), F.lit("null")), F.lit(":"), F.hex(digest))

    row = "_row"
    while row in map(str.lower, docs.columns):
        row += "_"
    kept = exact_duplicates(docs, id_col, text_col).filter("kept").select(key("doc_id", F.unhex("text_sha256")).alias(row))
    marked = docs.withColumn(row, key(id_col, text_digest(text_col)))
    return marked.join(kept, row, "left_semi").dropDuplicates([row]).drop(row)
