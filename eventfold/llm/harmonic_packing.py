"""Harmonic packing of tokenised documents into training sequences.

A document's last piece, shorter than a sequence, belongs to class ``k`` if ``k``
pieces of its length fit a sequence but ``k + 1`` don't.  Sequences of class ``k``
get ``k`` pieces each, so no search for room is needed, and every task packs the
documents that it reads by itself, without a shuffle.

Sequences packed this way still have gaps.  The emptiest ones are dissolved:
their documents are cut to fill the gaps of the others.  What remains at the end
is cut into sequences whose lengths are powers of two, which need no padding.

Cases: null and empty texts give the closing id alone.  Rows that share a
``doc_id`` are packed each on its own.  Other columns don't matter; an empty table
gives no sequence.
"""

from __future__ import annotations

import zlib
from collections import defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.llm.byte_bpe import token_ids
from eventfold.llm.tables import store

SEQUENCE_TOKENS = 1024
CLOSING_ID = 0

#: A piece: number of the document, start in it, length.
Piece = tuple[int, int, int]


def pack_harmonic(documents: DataFrame, tokenizer_file: str, tokens: int = SEQUENCE_TOKENS,
                  closing_id: int = CLOSING_ID, keep_ids: bool = False) -> DataFrame:
    """The pieces of all documents with their places in sequences of at most ``tokens`` tokens.

    (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset), and with
    ``keep_ids`` also ``ids``, little-endian unsigned 32-bit integers.  A sequence never
    spans tasks.  ``tokenizer_file`` is a byte-level BPE ``tokenizers`` file that every
    executor can open.
    """
    schema = pa.schema([(name, pa.int64()) for name in (
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            ids = [token_ids(text, tokenizer_file, closing_id) for text in batch.column("text").to_pylist()]
            rows = []
            for number, sequence in enumerate(harmonic_sequences([len(x) for x in ids], tokens), number):
                offset = 0
                for document, start, length in sequence:
                    part = ids[document][start:start + length].tobytes()
                    rows.append((names[document], start, length, zlib.crc32(part), len(ids[document]), number, offset,
                                 part if keep_ids else None))
                    offset += length
            number += 1
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    types = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    placed = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(place, types + ", ids binary")
    return store(placed if keep_ids else placed.drop("ids"), "harmonic-pieces")


def harmonic_sequences(lengths: list[int], capacity: int) -> list[list[Piece]]:
    """Sequences that hold every token of documents of these lengths once."""
    full, classes = [], defaultdict(list)
    for document, length in enumerate(lengths):
        whole = length - length % capacity
        full += [[(document, start, capacity)] for start in range(0, whole, capacity)]
        if length > whole:
            classes[capacity // (length - whole)].append((document, whole, length - whole))
    packed = [pieces[at:at + count] for count, pieces in classes.items() for at in range(0, len(pieces), count)]
    return full + _without_gaps(sorted(packed, key=_tokens, reverse=True), capacity)


def _tokens(sequence: list[Piece]) -> int:
    return sum(length for _, _, length in sequence)


def _without_gaps(sequences: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """Fills the gaps of the first sequences with what the last ones hold."""
    waiting, filled, loose = deque(sequences), [], []
    while waiting:
        sequence = waiting.popleft()
        room = capacity - _tokens(sequence)
        while room and (loose or waiting):
            loose = loose or waiting.pop()
            head, loose = _cut(loose, room)
            sequence = sequence + head
            room -= _tokens(head)
        filled.append(sequence)
    if not loose and filled and _tokens(filled[-1]) < capacity:
        loose = filled.pop()
    while loose:
        head, loose = _cut(loose, 1 << (_tokens(loose).bit_length() - 1))
        filled.append(head)
    return filled


def _cut(pieces: list[Piece], tokens: int) -> tuple[list[Piece], list[Piece]]:
    """The first ``tokens`` tokens of the pieces, or all if they are fewer, and the rest."""
    head = []
    for at, (document, start, length) in enumerate(pieces):
        taken = min(length, tokens)
        if taken:
            head.append((document, start, taken))
        tokens -= taken
        if taken < length:
            return head, [(document, start + taken, length - taken), *pieces[at + 1:]]
    return head, []
