"""Packing of tokenised documents into training sequences, best fit first, then improved by swaps.

Documents become token ids, a closing id after each, and are cut only where they
exceed a whole sequence.  The pieces are dealt into groups, which are packed side
by side.  A group is packed best fit, longest piece first.  A local search then
moves pieces between sequences with room left, and swaps one for one or one for
two, whenever that raises the sum of squared fills, until sequences fall empty.

Cases: null and empty texts give one piece, the closing id.  Rows that share a
``doc_id`` are packed each on its own.  Columns beside ``doc_id`` and ``text``
don't matter; an empty table gives no sequence.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.llm.tables import store
from eventfold.llm.word_bpe import word_ids

SEQUENCE_TOKENS = 4096
CLOSING_ID = 1
#: Pieces of a group, on average; a group is packed in one task.
GROUP_PIECES = 20_000
_PIECES = "array<struct<piece: int, start: long, length: long, ids_crc32: long, ids: binary>>"


def token_pieces(documents: DataFrame, tokenizer_file: str, tokens: int = SEQUENCE_TOKENS,
                 keep_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of each piece, and its ``ids`` if they are asked for.

    ``tokenizer_file`` is a ``tokenizers`` file of BPE with word ends that every executor can open.
    ``ids`` holds the ids as little-endian unsigned 32-bit integers.
    """
    @F.arrow_udf(_PIECES)
    def pieces(texts: pa.Array) -> pa.Array:
        rows = []
        for ids in word_ids(tokenizer_file)(texts.to_pylist(), CLOSING_ID):
            cuts = range(0, len(ids), 4 * tokens)
            rows.append([dict(piece=i, start=at // 4, length=len(part) // 4, ids_crc32=zlib.crc32(part),
                              ids=part if keep_ids else None)
                         for i, at in enumerate(cuts) for part in [ids[at:at + 4 * tokens]]])
        return pa.array(rows, pa.list_(pa.struct([
            ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
            ("ids", pa.binary())])))

    found = documents.select("doc_id", F.explode(pieces(F.col("text"))).alias("p")).select("doc_id", "p.*")
    return found if keep_ids else found.drop("ids")


def pack(documents: DataFrame, tokenizer_file: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of :func:`token_pieces` with their place: ``sequence_id`` and ``offset``."""
    pieces = store(token_pieces(documents, tokenizer_file, tokens), "token-pieces")
    groups = -(-pieces.count() // GROUP_PIECES)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"

    def place(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        bins, offsets = packed(table.column("length").to_pylist(), tokens)
        bins = np.array(bins, np.int64) + (key[0].as_py() << 32)
        return (table.drop_columns(["_group"]).append_column("sequence_id", pa.array(bins))
                     .append_column("offset", pa.array(offsets, pa.int64())))

    return (pieces.withColumn("doc_id", F.col("doc_id").cast("long"))
                  .withColumn("_group", _group(max(groups, 1))).groupBy("_group").applyInArrow(place, schema))


def _group(groups: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))


def packed(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset of each length; the lengths descend and none exceeds the capacity."""
    bins = _best_fit(lengths, capacity)
    bins = [b for b in _improved(bins, lengths, capacity) if b]
    where, offsets = [0] * len(lengths), [0] * len(lengths)
    for number, members in enumerate(bins):
        at = 0
        for i in members:
            where[i], offsets[i] = number, at
            at += lengths[i]
    return where, offsets


def _best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Put each item where it leaves the least room."""
    bins, by_room, rooms = [], defaultdict(list), 0  # bit r of rooms: a bin has room r
    for i, size in enumerate(lengths):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[at].append(i)
        else:
            at, room = len(bins), capacity
            bins.append([i])
        room -= size
        if room:
            by_room[room].append(at)
            rooms |= 1 << room
    return bins


def _improved(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Move and swap items from emptier to fuller bins while that raises the sum of squared fills.

    A fuller bin that gains what an emptier one loses always raises the sum.  The
    emptiest bin gives first, to any fuller one, until no fewer bins could hold
    the items or no swap is left.
    """
    fill = [sum(lengths[i] for i in b) for b in bins]
    used = sum(map(bool, bins))
    fewest = max(-(-sum(fill) // capacity), sum(2 * size > capacity for size in lengths))
    changed = True
    while changed and used > fewest:
        changed = False
        takers = _Takers(capacity)
        queue = [(fill[b], b) for b in range(len(bins)) if 0 < fill[b] < capacity]
        heapify(queue)
        for level, b in queue:
            takers.put(b, bins[b], lengths, capacity - level)
        while queue and used > fewest:
            level, giver = heappop(queue)
            if giver not in takers.back or level != fill[giver]:
                continue
            takers.drop(giver)
            while swap := takers.best_swap(bins[giver], lengths):
                gain, out, taker, back = swap
                bins[giver] = [i for i in bins[giver] if i != out] + list(back)
                bins[taker] = [i for i in bins[taker] if i not in back] + [out]
                fill[giver] -= gain
                fill[taker] += gain
                takers.drop(taker)
                if fill[taker] < capacity:
                    takers.put(taker, bins[taker], lengths, capacity - fill[taker])
                    heappush(queue, (fill[taker], taker))
                changed = True
            used -= not bins[giver]
    return bins


class _Takers:
    """Bins with room, found by the total length of what they can give back: nothing, an item or two."""

    def __init__(self, capacity: int):
        self.back: dict[int, dict[int, tuple[int, ...]]] = {}
        self.room: dict[int, int] = {}
        self.by_size: dict[int, list[tuple[int, int]]] = defaultdict(list)
        #: For each total given back, the longest item that a bin can take for it.
        self.reach = np.full(capacity + 1, -1)

    def put(self, b: int, members: list[int], lengths: list[int], room: int) -> None:
        alike = defaultdict(list)
        for i in members:
            alike[lengths[i]].append(i)
        few = [i for same in alike.values() for i in same[:2]]
        back = {0: ()} | {lengths[i]: (i,) for i in few}
        for n, i in enumerate(few):
            for j in few[:n]:
                back.setdefault(lengths[i] + lengths[j], (j, i))
        self.back[b], self.room[b] = back, room
        for size in back:
            heappush(self.by_size[size], (-room, b))
            self.reach[size] = max(self.reach[size], size + room)

    def drop(self, b: int) -> None:
        gone = self.back.pop(b)
        del self.room[b]
        for size in gone:
            found = self.by_size[size]
            while found and not (self.room.get(found[0][1]) == -found[0][0] and size in self.back[found[0][1]]):
                heappop(found)
            self.reach[size] = size - found[0][0] if found else -1

    def best_swap(self, giver: list[int], lengths: list[int]) -> tuple[int, int, int, tuple[int, ...]] | None:
        """(gain, item to give, taker, items to take back) that moves most from the giver, or None."""
        best = None
        for size, out in {lengths[i]: i for i in giver}.items():
            enough = self.reach[:size] >= size
            least = int(enough.argmax())
            if enough[least] and (best is None or size - least > best[0]):
                best = size - least, out, least
        if best is None:
            return None
        gain, out, least = best
        taker = self.by_size[least][0][1]
        return gain, out, taker, self.back[taker][least]


def assembled(documents: DataFrame, places: DataFrame, tokenizer_file: str,
              tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """(sequence_id, ids) of every sequence that :func:`pack` laid out, ready for training."""
    pieces = token_pieces(documents, tokenizer_file, tokens, keep_ids=True).drop("start", "length")
    placed = places.select("doc_id", "piece", "ids_crc32", "sequence_id", "offset").distinct()
    joined = pieces.join(placed, ["doc_id", "piece", "ids_crc32"])
    parts = F.transform(F.sort_array(F.collect_list(F.struct("offset", "ids"))), lambda p: F.hex(p["ids"]))
    return joined.groupBy("sequence_id").agg(F.unhex(F.array_join(parts, "")).alias("ids"))
