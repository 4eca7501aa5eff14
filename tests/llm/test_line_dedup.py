import random

from pyspark.sql import functions as F

from eventfold.llm import line_dedup


def prose(words, seed):
    """Invented sentences; every word is new, so nothing repeats by chance."""
    rng = random.Random(seed)
    out = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(words)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(out))


def test_units_cover_every_word_once():
    text = "One two. Three\nfour!  " + prose(100, 1).replace(".", "") + "\n\n ß? "
    found = line_dedup.units(text)
    assert found[0][0] == 0
    assert all(a[1] <= b[0] for a, b in zip(found, found[1:]))
    assert sum(u[2] for u in found) == 105
    assert len(found) > 10
    assert line_dedup.units(None) == line_dedup.units("") == line_dedup.units(" .\n!") == []


def test_pasted_passages_stay_once(documents):
    passage, flat = prose(60, 2), prose(60, 3).replace(".", "")
    texts = [prose(40, 10) + " " + passage + " " + prose(30, 11), prose(50, 12),
             prose(40, 13) + " " + passage + " " + prose(30, 14), f"{prose(20, 15)} {flat} {prose(20, 16)}",
             f"{flat} {prose(20, 17)}", "Same short line.\n" + prose(30, 18), "Same short line.\n" + prose(30, 19),
             prose(50, 12).upper(), None, ""]
    docs = documents(texts)
    spans = line_dedup.repeated_spans(docs)
    rows = spans.orderBy("doc_id").collect()
    assert [(r["doc_id"], r["first_doc_id"]) for r in rows] == [(2, 0), (4, 3), (7, 1)]
    assert all(r["words"] >= 40 for r in rows)
    for r in rows[:2]:
        assert texts[r["doc_id"]][r["start"]:r["end"]].strip() in (passage if r["doc_id"] == 2 else flat)
    cut = line_dedup.remove_spans(docs, spans)
    assert cut.columns == docs.columns
    left = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert [left[i] for i in (0, 1, 3, 5, 6, 8, 9)] == [texts[i] for i in (0, 1, 3, 5, 6, 8, 9)]
    for r in rows:
        text = texts[r["doc_id"]]
        assert left[r["doc_id"]] == text[:r["start"]] + text[r["end"]:]


def test_repeats_within_a_long_document_and_repeated_rows(documents):
    passage = prose(60, 4)
    docs = documents([f"{passage}\n{prose(20_000, 5)}\n{passage}"])
    assert [r["words"] for r in line_dedup.repeated_spans(docs).collect()] == [60]
    twice = docs.unionByName(docs)
    assert line_dedup.repeated_spans(twice).count() == 1
    assert line_dedup.remove_spans(twice, line_dedup.repeated_spans(twice)).count() == 2
    assert line_dedup.repeated_spans(docs.limit(0)).collect() == []
    assert line_dedup.repeated_spans(docs.withColumn("doc_id", F.lit(None).cast("long"))).collect() == []


def test_every_passage_of_51_words_is_found():
    for seed in range(300):
        passage = prose(51, seed)
        one, two = (f"{prose(20, seed + n)} {passage} {prose(20, seed + n + 500)}" for n in (1000, 2000))
        assert {s[4] for s in line_dedup.stretches(one)} & {s[4] for s in line_dedup.stretches(two)}


def test_phrases_from_different_documents_are_no_passage(documents):
    phrases = [prose(12, seed).replace(".", "") for seed in range(30, 36)]
    docs = documents([f"{prose(20, 40 + i)}\n{p}\n{prose(20, 50 + i)}" for i, p in enumerate(phrases)]
                     + ["\n".join(phrases)])
    assert line_dedup.repeated_spans(docs).collect() == []


def test_passages_without_spaces(documents):
    rng = random.Random(6)
    # Invented text of random Chinese characters.
    clause = lambda n: "".join(chr(rng.randrange(0x4e00, 0x9000)) for _ in range(n))
    passage = "，".join(clause(15) for _ in range(8))
    docs = documents([clause(30) + passage + clause(30), clause(25) + passage + clause(35)])
    [span] = line_dedup.repeated_spans(docs).collect()
    assert span["doc_id"] == 1 and span["words"] >= 45


def test_stretches_are_shuffled_once(documents):
    plan = line_dedup.repeated_spans(documents([prose(60, 7)] * 3))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("hashpartitioning(digest") == 1
