import hashlib
import zlib

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from eventfold.llm import jobs, merkle_manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_of(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def sides_of(levels, index):
    for level in levels[:-1]:
        first = index - index % 8
        yield level[first:index], level[index + 1:first + 8]
        index //= 8


@given(st.integers(1, 700))
@settings(max_examples=30, deadline=None)
def test_positions_follow_the_order_of_completion(leaves):
    done = []
    for leaf in range(leaves):
        done.append((0, leaf))
        for level in range(1, merkle_manifest.height(leaves) + 1):
            if (leaf + 1) % 8 ** level == 0 or leaf + 1 == leaves:
                done.append((level, leaf // 8 ** level))
    assert [merkle_manifest.position(*node, leaves) for node in done] == list(range(len(done)))


def expected(rows):
    """Every row's result, from trees built in plain Python."""
    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    leaf = lambda row, text: digest(*map(field, (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)))
    langs = sorted({row["lang"] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in langs:
        mine = [(row["doc_id"] is not None, row["doc_id"] or 0, leaf(row, row["text"]), row) for row in rows
                if row["lang"] == lang]
        mine.sort(key=lambda entry: entry[:3])
        trees[lang] = [entry[3] for entry in mine], levels_of([entry[2] for entry in mine])
    top = levels_of([trees[lang][1][-1][0] for lang in langs])
    out = []
    for place, lang in enumerate(langs):
        mine, levels = trees[lang]
        for index, row in enumerate(mine):
            sides = [*sides_of(levels, index), *sides_of(top, place)]
            folded = levels[0][index]
            if row["doc_id"] is not None and row["text"] and zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0:
                folded = leaf(row, "".join(c.lower() if "A" <= c <= "Z" else c for c in row["text"]))
            for left, right in sides:
                folded = digest(*left, folded, *right)
            root = top[-1][0]
            out.append((row["doc_id"], levels[0][index], levels[-1][0], root,
                        digest(*(d for left, right in sides for d in left + right)), folded, folded == root))
    return sorted(out, key=repr)


def test_proofs_equal_those_of_plain_trees(spark, documents, tmp_path):
    texts = ["Ärger ÄB", None, "", "same", "same", "lower only", "X" * 100_000] + [f"Text {i}" for i in range(120)]
    langs = ["de", None, None, "fr", "fr", "zz", "en"] + ["en"] * 75 + ["é"] * 45
    rows = documents(texts, langs)
    rows = rows.unionByName(rows.limit(4)).unionByName(rows.limit(2).withColumn("doc_id", F.lit(None).cast("long")))
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    stored = [row.asDict() for row in rows.collect()]
    want = expected(stored)
    got = jobs.prove_documents(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=repr) == want
    assert {row[-1] for row in want} == {True, False}


@pytest.mark.parametrize("leaves", [4096, 4097, 40_000])
def test_trees_of_several_blocks(spark, leaves):
    rows = spark.range(leaves).select(F.col("id").alias("key"), F.lit("a").alias("part"),
                                      F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    checked = merkle_manifest.check_proofs(merkle_manifest.manifest(rows))
    levels = levels_of([digest(str(i)) for i in range(leaves)])
    assert checked.agg(F.count("*"), F.min("root"), F.max("root"), F.min("folded_root"), F.max("folded_root")).first() == (
        leaves, *[levels[-1][0]] * 4)
    for row in checked.where(F.col("key").isin(0, 4095, leaves - 1)).collect():
        assert row["proof_sha256"] == digest(*(d for a, b in sides_of(levels, row["key"]) for d in a + b))


def test_no_documents(spark, documents, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.prove_documents(spark, str(tmp_path)).collect() == []
