import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventfold.llm import language_id

# Made-up words of two made-up languages.
WORDS = {"aa": ["thon", "whed", "ing", "ther", "and"], "bb": ["ñoz", "ció", "rra", "quez", "ía"]}


def sentence(lang, words, seed):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(sentence(lang, 40, i), lang) for lang in WORDS for i in range(30)]
    return language_id.fit(spark.createDataFrame(rows, "text string, lang string"), steps=60, batch=64)


def test_held_out_texts_get_their_language(model, documents):
    langs = ["aa", "bb"] * 20
    texts = [sentence(lang, 5 + i, 1000 + i) for i, lang in enumerate(langs)]
    rows = documents(texts, langs).withColumn("found", language_id.predicted_language(model, F.col("text"))).collect()
    assert sum(r["found"]["lang_pred"] == r["lang"] for r in rows) >= 38
    assert all(0 <= r["found"]["score"] <= 1 for r in rows)


def test_odd_texts(model, documents):
    texts = [None, "", "12 !?", "é", sentence("bb", 60_000, 1), sentence("aa", 30, 2), sentence("aa", 30, 2)]
    found = [r["f"] for r in documents(texts).orderBy("doc_id")
             .select(language_id.predicted_language(model, F.col("text")).alias("f")).collect()]
    assert [(f["lang_pred"], f["score"]) for f in found[:3]] == [("und", 0.0)] * 3
    assert found[3]["lang_pred"] in WORDS and found[4]["lang_pred"] == "bb"
    assert found[5] == found[6]
    empty = documents(["a"]).limit(0)
    assert empty.select(language_id.predicted_language(model, F.col("text"))).collect() == []


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(1)
    shapes = {"E": (256, 6), "U": (2, 6), "V": (2, 3)}
    weights = {d + k: rng.normal(0, 0.5, s) for d in "fb" for k, s in shapes.items()} | {"bias": rng.normal(size=3)}
    inputs, label = rng.integers(97, 100, (4, 3)), np.array([0, 1, 2])

    def loss():
        """Mean cross-entropy over all positions, each position's chance taken as what it adds to the sum."""
        model = language_id.LanguageModel(("x", "y", "z"), *[tuple(weights[d + k] for k in "EUV") for d in "fb"],
                                          weights["bias"])
        total = 0
        for i, k in enumerate(label):
            sums = [language_id._summed_probabilities(model, inputs[:, [i]], np.array([n]))[0, k] for n in range(5)]
            total -= np.log(np.diff(sums)).mean()
        return total / len(label)

    grads = language_id._gradients(weights, inputs, label)
    for name, at in (("fE", (98, 1)), ("bE", (97, 4)), ("fU", (0, 3)), ("bU", (1, 5)), ("fV", (1, 2)), ("bias", (0,))):
        weights[name][at] += 1e-2
        up = loss()
        weights[name][at] -= 2e-2
        down = loss()
        weights[name][at] += 1e-2
        assert (up - down) / 2e-2 == pytest.approx(grads[name][at], abs=2e-3)
