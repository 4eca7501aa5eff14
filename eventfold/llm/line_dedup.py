"""Removal of passages that repeat across or within documents, by hashing normalised stretches of text.

Lines are cut into units of at most eight words.  The words themselves decide
where, so a passage pasted into the middle of a line is cut in the same places
wherever it stands.  From each unit on, the shortest stretch of units with at least
``min_words`` words is compared as a whole, by a digest of its lower-case letters and
digits.  The first occurrence of a stretch, by ``doc_id`` and place, stays, and the
others go.  So every repeat of over 50 words is found, and text goes only where that
many words in a row stand earlier; shorter repeats, such as common phrases and
licence lines, stay.

Chinese and Japanese have no spaces; each of their characters counts as half a word.

Cases: null and empty texts have no unit.  Rows that share a ``doc_id`` count as
one document, and equal ones stay as they are.  Rows with a null ``doc_id`` are
neither compared nor changed.  Columns beside ``doc_id`` and ``text`` don't matter.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_WORDS = 22
_UNSPACED = "\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD = re.compile(rf"[{_UNSPACED}]|[^\W{_UNSPACED}]+")
_HALF = re.compile(rf"[{_UNSPACED}]")
_STRETCHES = "array<struct<start: int, end: int, from: int, to: int, digest: long>>"


def _cut(text: str) -> tuple[list[str], list[int], list[int], list[int], list[int]]:
    """The words, and for each unit its first word, start, end and the half words before it.

    The first words and half words have one more entry, for the end of the text.
    A unit starts at the word with the least hash of any eight in a row in a line,
    and at the start of a line.  It reaches to the start of the next one, or to the
    end of its line.
    """
    words, starts, lines, ends, begin = [], [], [], [], 0
    for line in text.splitlines(keepends=True):
        before = len(words)
        for match in _WORD.finditer(line):
            words.append(match[0].lower())
            starts.append(begin + match.start())
        if len(words) > before:
            lines.append(before)
            starts[before] = begin
            ends.append(begin + len(line))
        begin += len(line)
    if not words:
        return [], [0], [], [], [0]
    least = np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) for w in words), np.int64, len(words))
    least = (least << 31) | np.arange(len(words))
    line = np.zeros(len(words), np.int32)
    line[lines] = 1
    first = line.astype(bool)
    line = np.cumsum(line)
    for step in (1, 2, 4):
        least = np.minimum(least[:-step], least[step:])
    first[least[line[:len(least)] == line[7:]] & ((1 << 31) - 1)] = True
    firsts = np.flatnonzero(first).tolist()
    begins = [starts[i] for i in firsts]
    line_ends = dict(zip([*lines[1:], len(words)], ends))
    firsts.append(len(words))
    stops = [line_ends[i] if i in line_ends else starts[i] for i in firsts[1:]]
    halves = np.concatenate([[0], np.cumsum([1 if _HALF.match(w) else 2 for w in words])])
    return words, firsts, begins, stops, halves[firsts].tolist()


def units(text: str | None) -> list[tuple[int, int, int]]:
    """(start, end, words) of each unit; the bounds are characters of the text."""
    _, _, starts, ends, halves = _cut(text or "")
    return [(a, b, (to - since + 1) // 2) for a, b, since, to in zip(starts, ends, halves, halves[1:])]


def stretches(text: str | None, min_words: int = MIN_WORDS) -> list[tuple[int, int, int, int, int]]:
    """(start, end, half words before the start, and before the end, digest) of each stretch to compare.

    Every unit with enough words after it starts a stretch, and every unit with
    enough words before it ends one.
    """
    words, firsts, starts, ends, halves = _cut(text or "")
    found, last = [], [bisect_left(halves, h + 2 * min_words) for h in halves]
    for i, start in enumerate(starts):
        for j in range(last[i], min(max(last[i] + 1, last[i + 1]), len(halves))):
            digest = xxhash.xxh64_intdigest(" ".join(words[firsts[i]:firsts[j]]).encode("utf-8", "replace"))
            found.append((start, ends[j - 1], halves[i], halves[j], digest - (1 << 64) if digest >> 63 else digest))
    return found


def repeated_spans(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, start, end, words, first_doc_id), one row for each span to remove.

    ``first_doc_id`` is the document where the span's beginning stands first.
    """
    @F.arrow_udf(_STRETCHES)
    def split(texts: pa.Array) -> pa.Array:
        found = [stretches(t, min_words) for t in texts.to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(f) for f in found])])
        rows = np.array([row for f in found for row in f], np.int64).reshape(-1, 5)
        columns = [pa.array(rows[:, n], pa.int64() if n == 4 else pa.int32()) for n in range(5)]
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, ["start", "end", "from", "to", "digest"]))

    every = (documents.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
                      .select("doc_id", F.explode(split(F.col("text"))).alias("u"))
                      .select("doc_id", "u.*"))
    # read in order, each stretch learns where its like stands first, so that all are shuffled only once
    alike = Window.partitionBy("digest").orderBy("doc_id", "start").rowsBetween(Window.unboundedPreceding, 0)
    later = (every.withColumn("first", F.first(F.struct("doc_id", "start")).over(alike))
                  .where(F.struct("doc_id", "start") != F.col("first"))
                  .select("doc_id", "start", "end", "from", "to", F.col("first.doc_id").alias("first_doc_id")))
    in_document = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(in_document.rowsBetween(Window.unboundedPreceding, -1))
    apart = later.withColumn("_apart", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    runs = apart.withColumn("_run", F.sum("_apart").over(in_document.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy("doc_id", "_run")
                .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                     F.ceil((F.max("to") - F.min("from")) / 2).alias("words"),
                     F.min_by("first_doc_id", "start").alias("first_doc_id"))
                .drop("_run"))


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """The documents with the spans cut out of ``text``; all other columns and rows stay."""
    cuts = spans.groupBy(F.col("doc_id").alias("_id")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    text, places = documents["text"], cuts["_cuts"]
    after = lambda i: F.coalesce(F.get(places, i - 1)["end"], F.lit(0))
    upto = lambda i: F.coalesce(F.get(places, i)["start"], F.length(text))
    kept = F.transform(F.sequence(F.lit(0), F.size(places)),
                       lambda i: F.substring(text, after(i) + 1, upto(i) - after(i)))
    left = F.when(places.isNull(), text).otherwise(F.array_join(kept, "")).alias("text")
    return (documents.join(cuts, documents["doc_id"] == cuts["_id"], "left")
                     .select([left if c == "text" else documents[c] for c in documents.columns]))
