"""Setting aside the rows that a join or a deduplication can't concern.

Most event rows are wide, and few of them share a key with another row or with a list.
A filter of one bit per hashed key, 8 MB whatever the number of keys, tells
most of the others where they lie, so that they are never sorted or shuffled.  Keys whose
hashes fall on a listed key's bit count as listed, so listed rows still need the exact check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 2 ** 26
# Smaller tables are shuffled whole: a filter takes passes of its own, which would cost more than they save.
FILTERED_ROWS = 1_000_000
# A row of the filter holds this many bytes: few enough to hand them to each row that looks one up.
PIECE = 64


def key_hash(key: Column) -> Column:
    return F.xxhash64(key)


def _place(hashed: Column) -> Column:
    return F.pmod(hashed, F.lit(FILTER_BITS))


def key_filter(hashes: DataFrame) -> DataFrame:
    """The filter for the keys whose :func:`key_hash` is the only column of ``hashes``."""
    place = _place(F.col(hashes.columns[0])) + 1  # Spark's bitmaps count from 1
    places = hashes.select(F.bitmap_bucket_number(place).alias("_bucket"), F.bitmap_bit_position(place).alias("_bit"))
    bitmaps = places.repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bitmap"))
    pieces = F.transform(F.sequence(F.lit(0), F.lit(4096 // PIECE - 1)),
                         lambda i: F.substring("_bitmap", i * PIECE + 1, F.lit(PIECE)))
    return (bitmaps.select("_bucket", F.posexplode(pieces).alias("_i", "_bits"))
                   .select(((F.col("_bucket") - 1) * (4096 // PIECE) + F.col("_i")).alias("_piece"), "_bits"))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """The filter for the values of ``key`` that several rows have, NULL among them."""
    counts = df.groupBy(key_hash(F.col(key)).alias("_hash")).agg(F.count(F.lit(1)).alias("_n"))
    return key_filter(counts.where("_n > 1").select("_hash"))


def split_by_filter(df: DataFrame, key: Column, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose ``key`` may be listed, and those whose key surely isn't."""
    place = _place(key_hash(key))
    marked = df.join(F.broadcast(listed), F.shiftright(place, 9) == F.col("_piece"), "left")  # 512 bits a piece
    byte = F.substring("_bits", F.shiftright(place, 3).bitwiseAND(F.lit(PIECE - 1)).cast("int") + 1, F.lit(1))
    bit = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), place.bitwiseAND(F.lit(7)).cast("int"))
    found = F.coalesce(bit == 1, F.lit(False))
    return marked.where(found).select(*df.columns), marked.where(~found).select(*df.columns)
