"""Fetch the few documents that a step needs without shuffling the whole corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the membership table. At 2 MB it is small enough to broadcast at any size of the corpus.
BITS = 1 << 24


def only_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose `key` is among `keys`, a column of long values of the same name.

    A fixed-size bitmap of hashed keys is broadcast and removes nearly all other rows
    where they lie; the join that follows is exact. With very many keys the bitmap
    fills up and removes less, and the result is the same.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(BITS)) + 1
    marks = keys.select(slot.alias("_slot"))
    bitmaps = marks.groupBy(F.expr("bitmap_bucket_number(_slot)").alias("_bucket")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(_slot))").alias("_bits")
    )
    placed = rows.withColumn("_slot", slot).withColumn("_bucket", F.expr("bitmap_bucket_number(_slot)"))
    byte = "cast(conv(hex(substring(_bits, cast(bitmap_bit_position(_slot) div 8 as int) + 1, 1)), 16, 10) as int)"
    marked = placed.join(F.broadcast(bitmaps), "_bucket").filter(
        f"(shiftright({byte}, cast(bitmap_bit_position(_slot) % 8 as int)) & 1) = 1"
    )
    return marked.drop("_slot", "_bucket", "_bits").join(keys.select(key).distinct(), key, "left_semi")
