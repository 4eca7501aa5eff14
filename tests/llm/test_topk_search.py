import random

from pyspark.sql import functions as F

from eventfold.llm import topk_search


def brute_force(rows, queries, k):
    out = set()
    for q in queries:
        scored = sorted((-sum(a * b for a, b in zip(rows[q], v)), i) for i, v in rows.items() if i != q)
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])}
    return out


def search(spark, rows, k, every):
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, vector array<long>, score string")
    found = topk_search.top_scores(table, F.col("vec_id") % every == 0, k).collect()
    return [tuple(r) for r in found]


def test_scores_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "VECTOR_BLOCK", 70)
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", 11)
    rng = random.Random(2)
    # few values, so that many scores tie; some rows repeat, some are shorter
    rows = {i: [rng.randint(-3, 3) for _ in range(9 if i % 7 else 5)] for i in range(300)}
    rows |= {300: rows[4], 301: rows[4], 302: [1 << 40] * 9, 303: []}
    found = search(spark, rows.items(), 5, 10)
    assert len(found) == len(set(found))
    assert set(found) == brute_force(rows, [i for i in rows if i % 10 == 0], 5)


def test_repeated_query_rows_ask_once(spark):
    rows = [(0, [1, 2]), (0, [1, 2]), (0, [9, 9]), (1, [3, 4]), (3, [1, 1]), (5, [0, 1])]
    assert sorted(search(spark, rows, 2, 2)) == [(0, 1, 1, 11), (0, 2, 3, 3)]


def test_few_odd_and_no_rows(spark):
    rows = {0: [1, 2], 1: [3, 4], 2: [-1, 0]}
    odd = [(10, None), (20, [1, None]), (None, [1, 2])]
    assert set(search(spark, [*rows.items(), *odd], 20, 2)) == brute_force(rows, [0, 2], 20)
    assert search(spark, [], 5, 2) == []
    assert search(spark, [(0, [1])], 5, 2) == []
