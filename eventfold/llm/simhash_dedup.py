"""Near-duplicate documents by SimHash, found with the generalised pigeonhole principle.

Documents get a 64-bit fingerprint of their word shingles.  Fingerprints that
differ in at most ``distance`` bits are linked, and linked documents form one
component.

The bits are split into partitions, correlated ones together, and each
partition gets its own threshold.  If the thresholds add up to ``distance``
less the number of partitions plus one, two fingerprints within the distance
must, in at least one partition, differ by no more than its threshold (-1 leaves
a partition out).  Dynamic programming picks the thresholds with the fewest
estimated candidates.  Every fingerprint then probes each partition with all
values within the threshold, and candidates are verified on all 64 bits.

Copies count once: everything after the first step works on distinct
fingerprints.

Cases: texts that are null or have no word have fingerprint zero and are linked
like any other.  Rows that repeat a ``doc_id`` stay separate rows.  Rows with a
null ``doc_id`` take part; their component is the smallest id linked with them,
or null.  Columns beside ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.llm.tables import store
from eventfold.operators.components import connected_components

BITS = 64
SHINGLE_WORDS = 3
DISTANCE = 2
_SEED = 42
#: Lower-cases A-Z and turns the control characters that separate words into spaces.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64 bits that are set in over half of the XXH64 hashes of the text's shingles."""
    found = (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()
    if not found:
        return 0
    plain = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = np.concatenate([[0], ends[:-1]])
    width = min(words, len(found))
    spans = zip(starts[:len(found) - width + 1].tolist(), (ends[width - 1:] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(plain[a:b], _SEED) for a, b in spans), "<u8")
    return _majority(hashes)


def _majority(hashes: np.ndarray, block: int = 1 << 16) -> int:
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), block):
        part = hashes[at:at + block].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) of every row; ``bits`` holds the fingerprint as a signed 64-bit integer."""
    return documents.select("doc_id", _bits(F.col("text"), words).alias("bits"))


def _bits(text: Column, words: int) -> Column:
    @F.arrow_udf("long")
    def bits(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t, words) for t in texts.to_pylist()), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return bits(text)


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id, component) of every row.

    ``fingerprint`` is 16 hexadecimal digits, ``component_id`` the smallest
    ``doc_id`` that links reach, the row's own included.  ``component`` tells
    components apart that share it, as rows may repeat a ``doc_id``.
    """
    documents = store(fingerprints(documents, words), "fingerprints")
    distinct = store(documents.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    components = connected_components(links(distinct, distance))
    # a component is named by a fingerprint first, and its smallest document is found in a second step
    classes = distinct.join(components, F.col("bits") == F.col("node"), "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(smallest, "component").select(F.col("bits").alias("_bits"), "component_id", "component")
    return documents.join(named, F.col("bits") == F.col("_bits")).select(
        "doc_id", _digits("bits").alias("fingerprint"), "component_id", "component")


def _digits(bits: str) -> Column:
    return F.lpad(F.lower(F.hex(bits)), 16, "0")


def keep_representatives(documents: DataFrame, classes: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each component, that with the smallest ``doc_id``, with all its columns.

    ``classes`` is what :func:`near_duplicates` gives for the documents.  Rows with a
    null ``doc_id`` stay.  Rows that repeat a ``doc_id`` are told apart by their
    fingerprints, so a text without a duplicate stays whatever its row's id.
    """
    known = classes.where(F.col("doc_id").isNotNull())
    repeated = store(known.groupBy(F.col("doc_id").alias("_id")).count().where("count > 1").select("_id"), "repeated-ids")
    going = known.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_id")).distinct()
    going = going.union(repeated)
    once = documents.join(going, documents["doc_id"] == going["_id"], "left_anti")
    shared = documents.join(repeated, documents["doc_id"] == repeated["_id"], "left_semi")
    first = known.where(F.col("doc_id") == F.col("component_id")).join(
        repeated, F.col("doc_id") == F.col("_id"), "left_semi").select(
        F.col("doc_id").alias("_first_id"), F.col("fingerprint").alias("_print"), F.col("component").alias("_component")).distinct()
    marked = shared.withColumn("_bits", _bits(F.col("text"), words)).withColumn("_digits", _digits("_bits"))
    kept = marked.join(first, (F.col("doc_id") == F.col("_first_id")) & (F.col("_digits") == F.col("_print")))
    return once.unionByName(kept.dropDuplicates(["_component"]).select(*documents.columns))


def links(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Pairs (one, two) of the distinct ``bits`` that differ in at most ``distance`` bits."""
    count, together = _bit_counts(distinct)
    if count < 2:
        return distinct.select(F.col("bits").alias("one"), F.col("bits").alias("two")).limit(0)
    plan = choose_partitions(distinct, count, together, distance)
    probes = F.array(*[
        F.struct(F.lit(i).cast("int").alias("part"), F.col("bits").bitwiseAND(F.lit(_signed(mask))).alias("value"))
        for i, (mask, _) in enumerate(plan)])
    stored = distinct.select("bits", F.explode(probes).alias("p")).select(
        F.col("bits").alias("two"), F.col("p.part").alias("part"), F.col("p.value").alias("value"))
    flips = F.array(*[
        F.array(*[F.lit(_signed(flip)) for flip in _flips(mask, threshold)]) for mask, threshold in plan])
    asked = (stored.select(F.col("two").alias("one"), "part", F.explode(flips[F.col("part")]).alias("flip"),
                           F.col("value").alias("own"))
                   .select("one", "part", F.col("own").bitwiseXOR(F.col("flip")).alias("value")))
    near = (F.col("one") < F.col("two")) & (F.bit_count(F.col("one").bitwiseXOR(F.col("two"))) <= distance)
    return asked.join(stored, ["part", "value"]).where(near).select("one", "two")


def choose_partitions(distinct: DataFrame, count: int, together: np.ndarray,
                      distance: int) -> list[tuple[int, int]]:
    """(bit mask, threshold) of each partition that is probed, for the fewest estimated candidates.

    Each possible number of partitions is weighed.  Pairs that agree on a whole
    partition are counted over all fingerprints; how many more a larger
    threshold brings is estimated from how often each bit is set.
    """
    shares = np.diag(together) / count
    differ = 2 * shares * (1 - shares)
    layouts = {n: group_bits(together, count, n) for n in range(1, distance + 2)}
    masks = sorted({_mask(part) for layout in layouts.values() for part in layout})
    squares = {}
    sizes = [F.struct(F.lit(i).alias("part"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("value"))
             for i, m in enumerate(masks) if m != (1 << BITS) - 1]
    if sizes:
        buckets = distinct.select(F.explode(F.array(*sizes)).alias("p")).groupBy("p.part", "p.value").count()
        same = buckets.groupBy("part").agg(F.sum(F.col("count").cast("double") * F.col("count")).alias("pairs"))
        squares = {masks[r["part"]]: r["pairs"] for r in same.collect()}

    def cost(part: list[int], threshold: int) -> float:
        """Estimated rows that probing a partition makes: its probes and the candidates they meet."""
        if threshold < 0:
            return 0.0
        odds = differ[part] / np.maximum(1 - differ[part], 1e-9)
        ways = [1.0] + [0.0] * threshold  # elementary symmetric sums of the odds
        for o in odds:
            for k in range(threshold, 0, -1):
                ways[k] += ways[k - 1] * o
        probes = sum(math.comb(len(part), k) for k in range(threshold + 1))
        return count * probes + squares.get(_mask(part), count) * sum(ways)

    best = None
    for layout in layouts.values():
        # the thresholds plus one each share out distance + 1 units; cheapest way to have given out so many
        shared = {0: (0.0, [])}
        for part in layout:
            ways = {}
            for given, (total, chosen) in shared.items():
                for units in range(distance + 2 - given):
                    way = total + cost(part, units - 1), [*chosen, units - 1]
                    ways[given + units] = min(way, ways.get(given + units, way))
            shared = ways
        total, thresholds = shared[distance + 1]
        if best is None or total < best[0]:
            best = total, [(_mask(part), t) for part, t in zip(layout, thresholds) if t >= 0]
    return best[1]


def group_bits(together: np.ndarray, count: int, parts: int) -> list[list[int]]:
    """Split the bits into equal groups, each grown by the bit most correlated with it."""
    shares = np.diag(together) / count
    spread = np.sqrt(np.maximum(shares * (1 - shares), 1e-12))
    related = np.abs(together / count - np.outer(shares, shares)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for i in range(parts):
        size = len(left) // (parts - i)
        group = [max(left, key=lambda b: (related[b, list(left)].sum(), -b))]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (related[b, group].sum(), -b)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def _bit_counts(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have bits i and j both set."""
    def count(batches):
        for batch in batches:
            bits = batch.column("bits").to_numpy(zero_copy_only=False).astype(np.int64)
            ones = np.unpackbits(bits.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both = (ones.T @ ones).astype(np.int64)
            yield pa.RecordBatch.from_pydict({
                "cell": pa.array(np.arange(BITS * BITS + 1)), "n": pa.array(np.append(both.ravel(), len(bits)))})

    cells = distinct.select("bits").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = np.zeros(BITS * BITS + 1, np.int64)
    for row in cells.collect():
        found[row["cell"]] = row["n"]
    return int(found[-1]), found[:-1].reshape(BITS, BITS).astype(float)


def _mask(bits: list[int]) -> int:
    return sum(1 << b for b in bits)


def _flips(mask: int, threshold: int) -> list[int]:
    """All ways to flip at most ``threshold`` bits of the mask."""
    bits = [b for b in range(BITS) if mask >> b & 1]
    return [_mask(list(c)) for k in range(threshold + 1) for c in combinations(bits, k)]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits
