import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventfold.llm import decontamination as leaks


def prose(words, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(words)]


def plain_similarity(one, two):
    """Weighted Jaccard similarity of five-word shingles, from its definition."""
    a, b = (Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for w in (one, two))
    return sum((a & b).values()) / sum((a | b).values())


@pytest.fixture
def benchmark(spark):
    items = [prose(40, 1), prose(25, 2), prose(3, 3), ["x"] * 30]
    return items, spark.createDataFrame(
        [(i, " ".join(w), "x") for i, w in enumerate(items)] + [(4, None, "x"), (5, " ".join(items[1]), "x")],
        "item_id long, text string, bits string")


def test_items_are_found_where_they_stand(documents, benchmark):
    items, table = benchmark
    a, b, _, same = items
    changed = a[:20] + ["new"] + a[21:]
    rough = [w if i % 6 else "new" for i, w in enumerate(a)]
    texts = [" ".join(prose(50, 10) + a + prose(50, 11)), " ".join(prose(200, 12)),
             ". ".join(b).upper() + "!", " ".join(prose(9, 13) + changed + prose(9, 14)), " ".join(rough), None, "",
             " ".join(prose(30_000, 15) + b), " ".join(a[1:39]), " ".join(same + same), "a b"]
    found = {(r["doc_id"], r["item_id"]): r for r in leaks.contaminated(documents(texts), table).collect()}
    assert set(found) == {(0, 0), (2, 1), (2, 5), (7, 1), (7, 5), (8, 0), (9, 3)} | (
        {(3, 0)} if plain_similarity(changed, a) >= 0.8 else set())
    assert found[0, 0]["start_word"] == 50 and found[0, 0]["similarity"] == 1
    assert found[8, 0]["similarity"] == pytest.approx(plain_similarity(a, a[1:39]))
    assert found[7, 1]["start_word"] == 30_000


def test_documents_without_items_stay(documents, benchmark):
    items, table = benchmark
    docs = documents([" ".join(items[0]), "clean text of a few words", None])
    docs = docs.unionByName(docs)
    kept = leaks.without_contaminated(docs, leaks.contaminated(docs, table))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 1, 2, 2]


def test_empty_tables(documents, benchmark):
    docs = documents([" ".join(benchmark[0][0])])
    assert leaks.contaminated(docs.limit(0), benchmark[1]).collect() == []
    assert leaks.contaminated(docs, benchmark[1].limit(0)).collect() == []


def test_simhash_is_the_majority_of_bits(spark):
    hashes = [random.Random(i).getrandbits(64) - (1 << 63) for i in range(7)]
    got = spark.createDataFrame([(hashes,)], "h array<long>").select(leaks.simhash(F.col("h"))).first()[0]
    assert got % (1 << 64) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 7)
