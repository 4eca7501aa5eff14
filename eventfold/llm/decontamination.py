"""Benchmark items that occur in documents, found by SimHash and confirmed on weighted shingles.

Documents are read in windows as long as an item.  A window can only be similar
to an item if it shares a shingle with it, so windows are laid where a shared
shingle puts the item; all others have similarity zero.  Each window gets a
64-bit SimHash, and a multi-index over blocks of bits finds every item of that
length within ``RADIUS`` bits: if two fingerprints differ in no more, at least
one of the blocks differs in at most ``BLOCK_RADIUS``.  The pairs found are then
compared exactly, by the weighted Jaccard similarity of their shingles, a
shingle's weight being how often it occurs.

Everything runs as DataFrame functions.

Cases: null texts match nothing, and neither do texts or items of fewer than
``SHINGLE_WORDS`` words, which have no shingle.  Items with equal texts are each
reported.  Rows that share a ``doc_id`` are reported once, with the most similar
window.  Rows with a null id are left out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.llm.tables import broadcast_up_to, store

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Blocks of the 64 bits, as (first bit, number of bits).
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
BLOCK_RADIUS = 2
RADIUS = len(BLOCKS) * (BLOCK_RADIUS + 1) - 1
#: A side of a join with more rows than this isn't broadcast.
BROADCAST_ROWS = 1_000_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingles(found: str) -> Column:
    """Hashes of each ``SHINGLE_WORDS`` words in a row, for a column of words."""
    each = F.transform(F.col(found), lambda w, i: F.xxhash64(
        w, *[F.get(F.col(found), i + k) for k in range(1, SHINGLE_WORDS)]))
    return F.slice(each, F.lit(1), F.greatest(F.size(found) - (SHINGLE_WORDS - 1), F.lit(0)))


def simhash(hashes: Column) -> Column:
    """The bits set in over half of the hashes."""
    def bit(b: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int"))
        return F.when(ones * 2 > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda all_, b: all_.bitwiseOR(bit(b)))


def weighted_similarity(one: Column, two: Column) -> Column:
    """Jaccard similarity of two lists of shingles in which repeats count."""
    times = lambda where, what: F.size(F.filter(where, lambda x: x == what))
    shared = F.aggregate(F.array_distinct(one), F.lit(0),
                         lambda n, h: n + F.least(times(one, h), times(two, h)))
    return shared / (F.size(one) + F.size(two) - shared)


def contaminated(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, item_id, start_word, words, similarity) of each item found in each document."""
    items = store(
        benchmark.where(F.col("item_id").isNotNull()).select("item_id", words(F.col("text")).alias("_words"))
                 .select("item_id", F.size("_words").alias("length"), shingles("_words").alias("item_shingles"))
                 .where(F.size("item_shingles") > 0)
                 .withColumn("item_bits", simhash(F.col("item_shingles"))), "benchmark-items")
    windows = _fingerprinted_windows(documents, _window_places(documents, items))
    return _confirmed(windows, items, similarity)


def without_contaminated(documents: DataFrame, found: DataFrame) -> DataFrame:
    """The documents in which no item was found, with all their columns."""
    leaked = found.select(F.col("doc_id").alias("_id")).distinct()
    return documents.join(leaked, documents["doc_id"] == leaked["_id"], "left_anti")


def _window_places(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Per document, where windows of an item's length can be similar to an item."""
    marks = store(items.select("length", F.posexplode("item_shingles").alias("item_at", "_hash"))
                       .distinct(), "benchmark-shingles")
    text = documents.where(F.col("doc_id").isNotNull()).select("doc_id", words(F.col("text")).alias("_words"))
    hits = (text.select("doc_id", F.size("_words").alias("total"), F.posexplode(shingles("_words")).alias("at", "hash"))
                .join(broadcast_up_to(marks, BROADCAST_ROWS), F.col("hash") == F.col("_hash")))
    last = F.greatest(F.col("total") - F.col("length"), F.lit(0))
    start = F.greatest(F.least(F.col("at") - F.col("item_at"), last), F.lit(0))
    return store(hits.groupBy("doc_id").agg(F.collect_set(F.struct(start.alias("start"), "length")).alias("places")),
                 "window-places")


def _fingerprinted_windows(documents: DataFrame, places: DataFrame) -> DataFrame:
    held = broadcast_up_to(places.withColumnRenamed("doc_id", "_id"), BROADCAST_ROWS // 10)
    found = (documents.select("doc_id", "text").join(held, F.col("doc_id") == F.col("_id"))
                      .select("doc_id", "places", words(F.col("text")).alias("_words"))
                      .select("doc_id", "places", shingles("_words").alias("_all")))
    cut = F.transform("places", lambda p: F.struct(
        p["start"].alias("start"), p["length"].alias("length"),
        F.slice("_all", p["start"] + 1, p["length"] - (SHINGLE_WORDS - 1)).alias("shingles")))
    return store(found.select("doc_id", F.explode(cut).alias("w")).select("doc_id", "w.*")
                      .where(F.size("shingles") > 0).withColumn("bits", simhash(F.col("shingles"))), "windows")


def _confirmed(windows: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    def block(bits: str, i: int) -> Column:
        first, size = BLOCKS[i]
        return F.shiftrightunsigned(bits, first).bitwiseAND(F.lit((1 << size) - 1))

    def near(size: int) -> Column:
        one = [1 << b for b in range(size)]
        return F.array(*[F.lit(x) for x in sorted({a | b for a in one for b in one} | {0})])

    keys = lambda bits: F.explode(F.array(*[
        F.struct(F.lit(i).alias("block"), block(bits, i).alias("value")) for i in range(len(BLOCKS))]))
    flips = F.array(*[near(size) for _, size in BLOCKS])
    indexed = (items.select("*", keys("item_bits").alias("k"))
                    .select("item_id", F.col("length").alias("_length"), "item_shingles", "item_bits",
                            F.col("k.block").alias("_block"), F.col("k.value").alias("own"),
                            F.explode(flips[F.col("k.block")]).alias("flip"))
                    .withColumn("_value", F.col("own").cast("long").bitwiseXOR(F.col("flip").cast("long")))
                    .drop("own", "flip"))
    asked = windows.select("*", keys("bits").alias("k")).select(
        "doc_id", "start", "length", "shingles", "bits", "k.block", F.col("k.value").cast("long").alias("value"))
    apart = F.col("bits").bitwiseXOR(F.col("item_bits"))
    # a pair meets in every block that is near; the first of them stands for all
    first = F.coalesce(*[
        F.when(F.bit_count(F.shiftrightunsigned(apart, b).bitwiseAND(F.lit((1 << n) - 1))) <= BLOCK_RADIUS, F.lit(i))
        for i, (b, n) in enumerate(BLOCKS)])
    same = reduce(Column.__and__, [F.col("length") == F.col("_length"), F.col("block") == F.col("_block"),
                                   F.col("value") == F.col("_value")])
    pairs = asked.join(indexed, same).where((F.bit_count(apart) <= RADIUS) & (first == F.col("block")))
    alike = pairs.select("doc_id", "item_id", "start", F.col("length"),
                         weighted_similarity(F.col("shingles"), F.col("item_shingles")).alias("similarity"))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "length")).alias("best")
    return (alike.where(F.col("similarity") >= similarity).groupBy("doc_id", "item_id").agg(best)
                 .select("doc_id", "item_id", (-F.col("best.before")).alias("start_word"),
                         F.col("best.length").alias("words"), "best.similarity"))
