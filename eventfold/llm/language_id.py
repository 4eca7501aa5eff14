"""Language identification with a bidirectional gated recurrent network over UTF-8 bytes.

The network reads segments of a text in both directions, gives every byte
position a probability for each language, and a document's probabilities are
the mean over all its positions.  It is trained in numpy by backpropagation
through time, on a bounded sample of labelled texts, and then labels texts in
Arrow batches on the executors.

Cases: a null text, or one without any letter, is ``und`` with score 0.  Other
columns of the input play no part.  Equal texts get equal results.  Without any
labelled text to learn from, every text is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventfold.llm.tables import utf8

UNDETERMINED = "und"
#: Bytes of one segment; the state starts anew with each.
SEGMENT = 128
#: Segments that are labelled together, which bounds a task's memory.
BATCH = 4096


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the network; ``forward`` and ``backward`` are (byte table, recurrent, output)."""

    languages: tuple[str, ...]
    forward: tuple[np.ndarray, np.ndarray, np.ndarray]
    backward: tuple[np.ndarray, np.ndarray, np.ndarray]
    bias: np.ndarray


def training_sample(documents: DataFrame, per_language: int = 300, max_chars: int = 20_000) -> DataFrame:
    """(text, lang) of at most ``per_language`` documents of each language.

    Which ones depends on a hash of ``doc_id`` alone.  Texts over ``max_chars``
    are left to the others, so the sample's size is bounded.
    """
    known = documents.where(F.col("lang").isNotNull()).select("doc_id", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (known.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_language)
                   .select(F.col("doc_id").alias("_id")).distinct())
    return (documents.select("doc_id", "text", "lang").where(F.length("text") <= max_chars)
                     .join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"), "left_semi")
                     .where(F.col("lang").isNotNull()).select("text", "lang"))


def fit(sample: DataFrame, hidden: int = 8, steps: int = 140, batch: int = 256, seed: int = 7) -> LanguageModel:
    """Train on a bounded sample of (text, lang) rows, such as :func:`training_sample` gives."""
    rows = sorted((r["lang"], r["text"]) for r in sample.collect() if r["text"] and r["lang"])
    languages = tuple(sorted({lang for lang, _ in rows}))
    rng = np.random.default_rng(seed)
    pools = []
    for lang in languages:
        data = np.frombuffer("\n".join(t for k, t in rows if k == lang).encode(), np.uint8)
        pools.append(np.resize(_lower(data), max(len(data), SEGMENT)))
    sizes = {"E": (256, 3 * hidden), "U": (hidden, 3 * hidden), "V": (hidden, len(languages))}
    weights = {d + k: rng.normal(0, 0.3, s).astype(np.float32) for d in "fb" for k, s in sizes.items()}
    weights["bias"] = np.zeros(len(languages), np.float32)
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    length = SEGMENT // 2
    for step in range(1, steps + 1) if languages else ():
        label = rng.integers(len(languages), size=batch)
        starts = [rng.integers(len(pools[k]) - length + 1) for k in label]
        inputs = np.stack([pools[k][s:s + length] for k, s in zip(label, starts)], axis=1)
        rate = 0.03 * (1 - step / (steps + 1))
        for k, g in _gradients(weights, inputs, label).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            weights[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
    for table in (weights["fE"], weights["bE"]):
        table[65:91] = table[97:123]
    side = lambda d: (weights[d + "E"], weights[d + "U"], weights[d + "V"])
    return LanguageModel(languages, side("f"), side("b"), weights["bias"])


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """Struct (lang_pred, score) for a text column."""
    @F.arrow_udf("lang_pred string, score double")
    def label(texts: pa.Array) -> pa.Array:
        chance = document_probabilities(model, texts)
        names = np.array(model.languages, object)[chance.argmax(axis=1)]
        score = np.clip(chance.max(axis=1), 0, 1)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score, pa.float64())],
                                          ["lang_pred", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(text.rlike(r"\p{L}"), label(text)).otherwise(nothing) if model.languages else nothing


def document_probabilities(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Mean probability of each language over all byte positions, one row per text."""
    data, bounds = utf8(texts)
    lengths = np.diff(bounds)
    segments = -(-lengths // SEGMENT)
    owner = np.repeat(np.arange(len(lengths)), segments)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(segments) - segments, segments)
    start = bounds[owner] + nth * SEGMENT
    size = np.minimum(SEGMENT, bounds[owner + 1] - start)
    sums = np.zeros((len(lengths), len(model.languages)))
    by_size = np.argsort(-size, kind="stable")
    for at in range(0, len(owner), BATCH):
        part = by_size[at:at + BATCH]
        steps = np.arange(size[part[0]])[:, None]
        inputs = data[np.minimum(start[part] + steps, len(data) - 1)] * (steps < size[part])
        np.add.at(sums, owner[part], _summed_probabilities(model, inputs.astype(np.intp), size[part]))
    return sums / np.maximum(lengths, 1)[:, None]


def _lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def _summed_probabilities(model: LanguageModel, inputs: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Sum of each segment's position probabilities; ``inputs`` is (steps, segments), ``size`` descends."""
    steps, count = inputs.shape
    total = np.zeros((count, len(model.languages)), np.float32)
    logits = np.tile(model.bias, (steps, count, 1))
    for (table, recurrent, output), order in ((model.forward, 1), (model.backward, -1)):
        width = len(recurrent)
        # sigmoid(x) = (1 + tanh(x / 2)) / 2, with the halves put into the gates' weights
        parts = [(np.ascontiguousarray(table[:, k:k + width] * f), np.ascontiguousarray(recurrent[:, k:k + width] * f))
                 for k, f in ((0, np.float32(0.5)), (width, np.float32(0.5)), (2 * width, np.float32(1)))]
        state = np.zeros((count, width), np.float32)
        given, carried, update, reset = (np.empty_like(state) for _ in range(4))
        for t in range(steps)[::order]:
            for (known, weights), gate in zip(parts[:2], (update, reset)):
                np.take(known, inputs[t], axis=0, out=given, mode="clip")
                np.matmul(state, weights, out=gate)
                gate += given
                np.tanh(gate, out=gate)
                gate += 1
            np.take(parts[2][0], inputs[t], axis=0, out=given, mode="clip")
            np.matmul(state, parts[2][1], out=carried)
            carried *= reset
            carried *= 0.5
            carried += given
            np.tanh(carried, out=carried)
            carried -= state
            carried *= update
            carried *= 0.5
            state += carried
            logits[t] += state @ output
            if order < 0:  # both directions have been read; the output weights bound the exponent
                chance = np.exp(logits[t])
                chance *= ((size > t) / chance.sum(axis=1))[:, None]
                total += chance
    return total


def _gradients(weights: dict[str, np.ndarray], inputs: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy over all positions, by backpropagation through time."""
    steps, batch = inputs.shape
    logits = np.zeros((steps, batch, len(weights["bias"])), np.float32) + weights["bias"]
    traces = {}
    for d, order in (("f", 1), ("b", -1)):
        table, recurrent, output = (weights[d + k] for k in "EUV")
        width = len(recurrent)
        state, trace = np.zeros((batch, width), np.float32), []
        for t in range(steps)[::order]:
            given, carried = table[inputs[t]], state @ recurrent
            gates = 1 / (1 + np.exp(-(given[:, :2 * width] + carried[:, :2 * width])))
            update, reset = gates[:, :width], gates[:, width:]
            fresh = np.tanh(given[:, 2 * width:] + reset * carried[:, 2 * width:])
            after = state + update * (fresh - state)
            logits[t] += after @ output
            trace.append((t, state, carried, update, reset, fresh, after))
            state = after
        traces[d] = trace
    chance = np.exp(logits - logits.max(axis=2, keepdims=True))
    chance /= chance.sum(axis=2, keepdims=True)
    chance[:, np.arange(batch), label] -= 1
    chance /= steps * batch
    out = {"bias": chance.sum(axis=(0, 1))}
    for d, trace in traces.items():
        recurrent, output = weights[d + "U"], weights[d + "V"]
        width = len(recurrent)
        grads = {k: np.zeros_like(weights[d + k]) for k in "UV"}
        inner = []
        later = np.zeros((batch, width), np.float32)
        for t, before, carried, update, reset, fresh, after in reversed(trace):
            grads["V"] += after.T @ chance[t]
            later = later + chance[t] @ output.T
            d_fresh = later * update * (1 - fresh * fresh)
            d_update = later * (fresh - before) * update * (1 - update)
            d_reset = d_fresh * carried[:, 2 * width:] * reset * (1 - reset)
            d_given = np.concatenate([d_update, d_reset, d_fresh], axis=1)
            d_carried = np.concatenate([d_update, d_reset, d_fresh * reset], axis=1)
            inner.append((inputs[t], d_given))
            grads["U"] += before.T @ d_carried
            later = later * (1 - update) + d_carried @ recurrent.T
        seen, flows = (np.concatenate(x) for x in zip(*inner))
        grads["E"] = np.stack([np.bincount(seen, column, 256) for column in flows.T], axis=1).astype(np.float32)
        out |= {d + k: v for k, v in grads.items()}
    return out
