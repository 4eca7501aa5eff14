import random

import pytest
from pyspark.sql import functions as F

from eventfold.llm import jobs, toxicity

# Made-up insults for the test.
INSULTS = ["grobnik", "zulfa", "vrex"]


def text(toxic, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 7))) for _ in range(60)]
    for _ in range(4 if toxic else 0):
        words.insert(rng.randrange(60), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text(i % 4 == 0, i), int(i % 4 == 0)) for i in range(200)] + [(None, 0)]
    return toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))


def test_held_out_texts(model, documents):
    scores = [r["s"] for r in documents([text(i % 4 == 0, 1000 + i) for i in range(80)]).orderBy("doc_id")
              .select(toxicity.toxicity_score(model, F.col("text")).alias("s")).collect()]
    assert all(s >= 0.5 for s in scores[::4])
    assert sum(s >= 0.5 for i, s in enumerate(scores) if i % 4) <= 1


def test_odd_texts(model, documents):
    texts = [None, "", "!?", "ZULFA, vrex! grobnik zulfa", "x" * 100_000, text(False, 1) * 400 + " vrex zulfa vrex"]
    scores = [r["s"] for r in documents(texts).orderBy("doc_id")
              .select(toxicity.toxicity_score(model, F.col("text")).alias("s")).collect()]
    assert scores[0] == scores[1] == scores[2] < 0.5
    assert scores[3] >= 0.5 and scores[5] >= 0.5
    assert all(0 <= s <= 1 for s in scores)


def test_unseen_endings_of_an_insult(spark, documents):
    # Made-up insult with an ending of its own each time.
    ending = lambda i: random.Random(i).choice("aeiou") + "".join(random.Random(i).choices("bdfgklm", k=4))
    rows = [(text(False, i) + (f" krazul{ending(i)} krazul{ending(-i)}" if i % 3 == 0 else ""), int(i % 3 == 0))
            for i in range(200)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    docs = documents([text(False, 900 + i) + (f" krazul{ending(900 + i)}" if i % 2 else "") for i in range(40)])
    scores = [r["s"] for r in docs.orderBy("doc_id").select(toxicity.toxicity_score(model, F.col("text")).alias("s")).collect()]
    assert all((s >= 0.5) == bool(i % 2) for i, s in enumerate(scores))


def test_no_training_rows(spark, documents, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert jobs.score_toxicity(spark, str(tmp_path)).collect() == []


def test_one_class_gives_one_score(spark):
    model = toxicity.fit(spark.createDataFrame([("a b", 0), ("c", 0)], "text string, toxic int"))
    assert set(model.scores) == {0.25}


def test_sample_is_bounded(documents, spark):
    docs = documents([f"t{i}" for i in range(50)])
    labels = spark.createDataFrame([(i, i % 2, "x") for i in range(60)] + [(None, 1, "x")],
                                   "doc_id long, toxic int, text string")
    rows = toxicity.training_sample(docs, labels, per_class=5).collect()
    assert len(rows) <= 15 and {r["toxic"] for r in rows} == {0, 1}


def test_long_clean_texts_stay_clean(spark, documents):
    # Long clean texts quote an insult now and then.
    long = lambda i: " ".join(text(False, 100 * i + n) + (" " + INSULTS[n % 3] if n % 20 == 0 else "") for n in range(100))
    docs = documents([text(i % 4 == 0, i) if i < 200 else long(i) for i in range(230)])
    labels = spark.createDataFrame([(i, int(i < 200 and i % 4 == 0)) for i in range(220)], "doc_id long, toxic int")
    model = toxicity.fit(toxicity.training_sample(docs, labels))
    scores = [r["s"] for r in docs.orderBy("doc_id").select(toxicity.toxicity_score(model, F.col("text")).alias("s")).collect()]
    assert all(s >= 0.5 for s in scores[:200:4])
    assert all(s < 0.5 for s in scores[220:])
