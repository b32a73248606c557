"""Dense 1..n numbering over a total order, without a single-task window.

A window with no partition key moves every row to one task. Instead the rows
are range-partitioned and sorted (Spark's global sort), each row takes its
position inside its partition, and a per-partition count table (one row per
partition, so its size is bounded by the partition count and safe to
broadcast) supplies the offsets. With `group_cols`, numbering restarts per
group; the count table then has one row per (partition, group) that meet,
which is bounded by partitions + groups.

The sorted rows are written once before counting so that positions and
counts come from the same files, whatever happens to executors in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchwise.session import write_table

_LOCAL_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def dense_rank_by(
    df: DataFrame,
    order: list[Column],
    rank_col: str,
    group_cols: list[str] | None = None,
    name: str = "ranked",
    keep: list[str] | None = None,
) -> DataFrame:
    """Number rows 1..n in `order` (which must be a total order), per group if given.

    `keep` names the columns to carry to the output (all by default), so sort
    keys that are not needed later are not written.
    """
    group_cols = group_cols or []
    sort_cols = [F.col(c).asc() for c in group_cols] + list(order)
    carried = list(dict.fromkeys(group_cols + (keep or df.columns)))
    sorted_rows = df.orderBy(*sort_cols).select(*carried).withColumn("_mid", F.monotonically_increasing_id())
    stored = write_table(sorted_rows, name)
    with_pos = stored.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    counts = with_pos.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    w = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    if not group_cols:
        w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", *group_cols, "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset")
    )
    ranked = with_pos.join(F.broadcast(offsets), ["_part", *group_cols])
    return ranked.withColumn(
        rank_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    ).drop("_mid", "_part", "_pos", "_first", "_offset")
