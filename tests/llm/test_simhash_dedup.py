import random

import numpy as np
import xxhash
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from eventfold.llm import simhash_dedup as dedup


def plain_fingerprint(text, words=3):
    """The fingerprint from its definition."""
    found = [w for w in "".join(c.lower() if "A" <= c <= "Z" else " " if c in "\t\n\v\f\r" else c
                                for c in text or "").split(" ") if w]
    shingles = [" ".join(found[i:i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(bits, distance=2):
    """Smallest row number reachable over fingerprints within the distance."""
    parent = list(range(len(bits)))
    for _ in bits:
        for i, a in enumerate(bits):
            for j, b in enumerate(bits):
                if (a ^ b).bit_count() <= distance:
                    parent[i] = min(parent[i], parent[j])
    return parent


@settings(max_examples=60, deadline=None)
@given(st.text(st.sampled_from("aB Cé\t\n x"), max_size=40))
def test_fingerprint_follows_its_definition(text):
    assert dedup.fingerprint(text) == plain_fingerprint(text)


def test_documents_and_their_components(documents):
    rng = random.Random(3)
    base = [rng.choice("abcdefgh") + str(rng.randrange(50)) for _ in range(400)]
    near = [base[:k] + ["new"] + base[k + 1:] for k in (5, 200, 390)]
    texts = [None, " ".join(base), "", *[" ".join(n) for n in near], " ".join(base).upper(), "one", "one two",
             "\n", " ".join(map(str, range(30_000)))]
    rows = dedup.near_duplicates(documents(texts)).orderBy("doc_id").collect()
    bits = [plain_fingerprint(t) for t in texts]
    assert [r["fingerprint"] for r in rows] == [f"{b:016x}" for b in bits]
    assert [r["component_id"] for r in rows] == plain_components(bits)


def test_no_link_is_lost(spark):
    rng = random.Random(5)
    bits = {rng.getrandbits(64) for _ in range(60)} | {0, (1 << 64) - 1}
    for b in list(bits):
        for flips in (1, 2, 3):
            bits.add(b ^ sum(1 << k for k in rng.sample(range(64), flips)))
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    for distance in (1, 2, 3):
        found = dedup.links(spark.createDataFrame([(b,) for b in signed], "bits long"), distance).distinct().collect()
        wanted = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= distance}
        assert {(r["one"], r["two"]) for r in found} == wanted


def test_thresholds_avoid_a_crowded_partition(spark):
    # half of the bits never vary, so that any pair agrees on them
    rng = random.Random(1)
    rows = spark.createDataFrame([(rng.getrandbits(32),) for _ in range(3000)], "bits long").distinct()
    count, together = dedup._bit_counts(rows)
    plan = dedup.choose_partitions(rows, count, together, 2)
    assert sum(t + 1 for _, t in plan) == 3
    assert all(mask & ((1 << 32) - 1) for mask, _ in plan)


def test_one_document_of_each_component_stays(documents):
    texts = ["a b c d", "a b c d", "x y z w", None, "A B C D", ""]
    docs = documents(texts)
    kept = dedup.keep_representatives(docs, dedup.near_duplicates(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3]
    twice = docs.unionByName(docs).unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    kept = dedup.keep_representatives(twice, dedup.near_duplicates(twice))
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["0", "2", "3", "None"]


def test_empty_table(documents):
    assert dedup.near_duplicates(documents(["a"]).limit(0)).collect() == []


def test_groups_hold_every_bit_once():
    together = np.eye(64) * 10 + 5
    for parts in (1, 2, 3, 5):
        groups = dedup.group_bits(together, 20, parts)
        assert sorted(b for g in groups for b in g) == list(range(64))
