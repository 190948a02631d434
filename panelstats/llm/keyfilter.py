"""A membership filter of fixed size for a set of keys that may be too large to broadcast.

The set is folded into a bitmap of ``2 ** bits`` positions by hash. Its size does not
depend on the number of keys, so it can always be broadcast. A key of the set always
passes; other keys pass now and then, so callers confirm what passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2 ** 25 positions are 4 MB in at most 1,024 rows.
FILTER_BITS = 25


def _position(keys: list[Column], bits: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(1 << bits))


def build_filter(keys: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """The bitmap of all rows of ``keys``, over all their columns, in pieces of 4 KB."""
    position = _position([keys[c] for c in keys.columns], bits)
    return (keys.select(position.alias("_at"))
            .groupBy(F.bitmap_bucket_number("_at").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_at")).alias("_bitmap")))


def mark_members(df: DataFrame, bitmap: DataFrame, keys: list[Column], flag: str,
                 bits: int = FILTER_BITS) -> DataFrame:
    """``df`` with a boolean column ``flag``: false only where the keys are surely not in the set."""
    at = F.bitmap_bit_position("_at")
    byte = F.conv(F.hex(F.substring("_bitmap", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.expr("_byte >> cast(_bit % 8 as int) & 1") == 1
    return (df.withColumn("_at", _position(keys, bits))
            .withColumn("_bucket", F.bitmap_bucket_number("_at"))
            .join(F.broadcast(bitmap), "_bucket", "left")
            .withColumns({"_byte": byte, "_bit": at})
            .withColumn(flag, F.coalesce(hit, F.lit(False)))
            .drop("_at", "_bucket", "_bitmap", "_byte", "_bit"))
