"""Toxicity scores from how well zstandard compresses a text with a toxic and an ordinary dictionary.

Training reads whole texts.  The toxic dictionary gets the words and beginnings of
words that toxic texts use significantly more often than ordinary ones, so endings
never seen before don't hide an insult.  Both dictionaries hold the commonest
ordinary words as well.  A text is read in windows of several words; a window is
evidence if the toxic dictionary compresses it to fewer bytes than the ordinary one,
by a calibrated gain.  The share of toxic training texts for each count of evidence
is the score.  Long texts hold some evidence by chance, so short, long and very long
texts have shares of their own, which start from the common ones and follow the
training texts of that length.

Plain letters compress by accidental matches too.  So each letter is written as a
code of a few bytes that depends on all letters before it in its word: only equal
beginnings of words match, and a match of a few letters saves more than it costs.

Cases: null and empty texts, and texts without a word, have no evidence and get
the score of such texts.  Equal texts get equal scores.  If the training rows
hold only one class, every text gets that class's share, smoothed; without any
training row, every text scores 0.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventfold.llm.tables import store

_WORD = re.compile(r"\w+")
#: Words of a window, letters of a word that are looked at, and least letters of a beginning.
WINDOW = 16
_LETTERS = 24
_LEAST = 4
#: Bytes that stand for a letter.
_CODE = 3
#: Least counts of evidence that are told apart, and least windows of long and very long texts.
_COUNTS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 12, 20, 40, 80])
_LONG = np.array([25, 250])
_REMEMBERED = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    """The dictionaries' words, the least gain of evidence, and the score for each length and count of evidence."""

    toxic: tuple[str, ...]
    ordinary: tuple[str, ...]
    gain: int
    scores: tuple[float, ...]


def training_sample(documents: DataFrame, labels: DataFrame, per_class: int = 600,
                    max_chars: int = 30_000_000) -> DataFrame:
    """(text, toxic) of at most ``per_class`` toxic and twice as many ordinary documents.

    Which ones depends on a hash of ``doc_id`` alone.  Texts are whole, whatever
    their length; only if those of a class exceed ``max_chars`` together are its
    longest left out, so the sample's size is bounded.
    """
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    parts = [labels.where(F.col("toxic") == c).orderBy(*order).limit(n)
             for c, n in ((1, per_class), (0, 2 * per_class))]
    chosen = store(parts[0].unionByName(parts[1]).select(F.col("doc_id").alias("_id"), "toxic").distinct(), "labels")
    held = F.sum(F.length("text")).over(Window.partitionBy("toxic").orderBy(F.length("text"), "doc_id"))
    return (documents.select("doc_id", "text").where(F.col("text").isNotNull())
                     .join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
                     .withColumn("_held", held).where(F.col("_held") <= max_chars).select("text", "toxic"))


def fit(sample: DataFrame, significance: float = 5.0) -> ToxicityModel:
    """Train on a bounded sample of (text, toxic) rows, such as :func:`training_sample` gives."""
    rows = _without_copies(sorted({(r["text"] or "", int(r["toxic"])) for r in sample.collect()
                                   if r["toxic"] is not None}))
    label = np.array([toxic for _, toxic in rows], int)
    total = np.bincount(label, minlength=2)
    base = (total[1] + 1) / (len(rows) + 2) if rows else 0.0
    used = [Counter(), Counter()]
    for words, toxic in rows:
        used[toxic].update({word[:n] for word in set(words) for n in range(_LEAST, min(len(word), _LETTERS))} | {f"{w} " for w in words})
    toxic = _significant(used, total, significance) if total.all() else ()
    common = sorted(((-n, word) for word, n in used[0].items() if word[-1] == " "))[:300]
    model = ToxicityModel(toxic, tuple(word.strip() for _, word in common), 0,
                          (base,) * len(_COUNTS) * (len(_LONG) + 1))
    if not toxic:
        return model
    gains, windows = _Gains(model), np.array([-(-len(words) // WINDOW) for words, _ in rows])
    found = [gains(words) for words, _ in rows]
    best = None
    for gain in range(3, 9):
        counts = np.array([(g >= gain).sum() for g in found])
        places = _places(counts, windows)
        scores = _shares(places, label, base)
        chance = np.clip(np.array(scores)[places], 1e-6, 1 - 1e-6)
        likelihood = np.where(label == 1, np.log(chance), np.log(1 - chance)).sum()
        if best is None or likelihood > best[0]:
            best = likelihood, gain, scores
    return ToxicityModel(model.toxic, model.ordinary, *best[1:])


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score of a text column, from 0 to 1; higher is likelier toxic."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        gains, counts, windows = _gains_of(model), [], []
        for text in texts.to_pylist():
            found = gains(_words(text)) if model.toxic else np.zeros(0)
            counts.append((found >= model.gain).sum())
            windows.append(len(found))
        return pa.array(np.array(model.scores)[_places(counts, windows)], pa.float64())

    return score(text)


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _without_copies(rows: list[tuple[str, int]]) -> list[tuple[list[str], int]]:
    """The texts' words, but only one of texts that share one of their rarest-looking word triples.

    Near-copies of one toxic text would make all its words look toxic.
    """
    seen, kept = set(), []
    for text, toxic in rows:
        words = _words(text)
        triples = {zlib.crc32(" ".join(words[i:i + 3]).encode()) for i in range(len(words) - 2)}
        marks = set(sorted(triples)[:3])
        if not marks & seen:
            kept.append((words, toxic))
        seen |= marks
    return kept


def _significant(used: list[Counter], total: np.ndarray, significance: float) -> tuple[str, ...]:
    """Words (with a space at the end) and beginnings of words typical of toxic texts, none part of another."""
    found = []
    for word, times in used[1].items():
        share = (times + used[0][word]) / total.sum()
        spread = math.sqrt(share * (1 - share) * (1 / total[0] + 1 / total[1])) or 1
        z = (times / total[1] - used[0][word] / total[0]) / spread
        if times > 2 and z > significance and len(word.strip()) >= _LEAST:
            found.append((-z, -len(word), word))
    chosen: list[str] = []
    for _, _, word in sorted(found):
        if not any(word.strip().startswith(c.strip()) or c.startswith(word.strip()) for c in chosen):
            chosen.append(word)
    return tuple(word.strip() for word in chosen[:2000])


class _Codes(dict):
    """The bytes that stand for a word, remembered for each word seen."""

    def __missing__(self, word: str) -> bytes:
        if len(self) > _REMEMBERED:
            self.clear()
        state, out = 7, bytearray()
        for letter in word[:_LETTERS]:
            state = (state * 1_000_003 + ord(letter) * 7919 + 12_345) % (1 << 48)
            out += (state >> 9).to_bytes(6, "little")[:_CODE]
        self[word] = found = bytes(out)
        return found


class _Gains:
    """How many bytes fewer each window of a text takes with the toxic dictionary."""

    def __init__(self, model: ToxicityModel):
        self.code = _Codes().__getitem__
        ordinary, toxic = (b"".join(map(self.code, words)) for words in (model.ordinary, model.toxic))
        self.compressors = [self._compressor(words) for words in (toxic + ordinary, ordinary)]

    @staticmethod
    def _compressor(words: bytes) -> zstandard.ZstdCompressor:
        log = max(15, len(words).bit_length() + 1)
        settings = zstandard.ZstdCompressionParameters(
            window_log=log, hash_log=log - 1, chain_log=log - 1, search_log=4, min_match=6, target_length=16,
            strategy=zstandard.STRATEGY_LAZY, write_content_size=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        held = zstandard.ZstdCompressionDict(words.ljust(8, b" "), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=held, compression_params=settings)

    def __call__(self, words: list[str]) -> np.ndarray:
        one, two = self.compressors
        windows = [b"".join(map(self.code, words[at:at + WINDOW])) for at in range(0, len(words), WINDOW)]
        return np.array([len(two.compress(w)) - len(one.compress(w)) for w in windows], int)


@lru_cache(maxsize=2)
def _gains_of(model: ToxicityModel) -> _Gains:
    """One set of compressors and word codes for all batches of an executor's process."""
    return _Gains(model)


def _places(counts: np.ndarray | list[int], windows: np.ndarray | list[int]) -> np.ndarray:
    """Where the scores hold that of texts with so much evidence among so many windows."""
    count = np.searchsorted(_COUNTS, np.asarray(counts, np.int64), "right") - 1
    return np.searchsorted(_LONG, np.asarray(windows, np.int64), "right") * len(_COUNTS) + count


def _shares(places: np.ndarray, label: np.ndarray, base: float) -> tuple[float, ...]:
    """Share of toxic texts for each length and count of evidence, never falling as the count grows.

    Shares of all lengths are smoothed towards that of all texts with any
    evidence, and those of one length towards those of all.
    """
    levels = len(_COUNTS)
    texts = np.bincount(places, minlength=levels * (len(_LONG) + 1)).reshape(-1, levels)
    toxic = np.bincount(places, label, texts.size).reshape(-1, levels)
    some = (toxic[:, 1:].sum() + base) / (texts[:, 1:].sum() + 1)
    every = _rising(toxic.sum(0) + np.array([base] + [some] * (levels - 1)), texts.sum(0) + 1)
    return tuple(share for t, n in zip(toxic, texts) for share in _rising(t + every, n + 1))


def _rising(toxic: np.ndarray, texts: np.ndarray) -> list[float]:
    """Shares of toxic texts, where neighbours whose shares would fall are taken together."""
    pools = []
    for t, n in zip(toxic.tolist(), texts.tolist()):
        pools.append((t, n, 1))
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] > pools[-1][0] * pools[-2][1]:
            pools[-2:] = [tuple(map(sum, zip(*pools[-2:])))]
    return [t / n for t, n, width in pools for _ in range(width)]
