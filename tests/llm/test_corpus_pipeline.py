import random

import pytest

import corpus_pipeline
from eventfold.llm import jobs


def prose(seed, words=120):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdeghilmnoprstu", k=pick.randint(2, 8))) for _ in range(words))


@pytest.fixture
def folder(documents, spark, tmp_path):
    """Writes the tables of a corpus; texts are by ``doc_id``, and an id may have several."""
    def write(texts, items=("a benchmark question about nothing in particular that no document holds",)):
        rows = [(i, t, "en", "s", len(t or "")) for i, t in texts]
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
            f"{tmp_path}/documents.parquet")
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)
    return write


def test_texts_without_a_language_go(spark, folder):
    docs, path = folder([(1, prose(1)), (2, "12 !? 7"), (3, None), (4, ""), (5, "short note")])
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, path).collect()} == {1, 5}


def test_one_of_each_group_of_copies_stays_and_no_unique_text_goes(spark, folder):
    # document 5 stands on two rows: a copy of document 2 and a text of its own; so does 7, twice its own
    texts = [(2, prose(2)), (5, prose(2)), (5, prose(5)), (6, prose(5)), (7, prose(7)), (7, prose(8)), (9, prose(9))]
    docs, path = folder(texts)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, path)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == sorted(
        [(2, prose(2)), (5, prose(5)), (7, prose(7)), (7, prose(8)), (9, prose(9))])


def test_repeated_passages_are_cut_once(spark, folder):
    shared = prose(50, 60)
    docs, path = folder([(1, f"{prose(1)}\n{shared}\n{prose(2)}"), (2, f"{prose(3)}\n{shared}\n{prose(4)}"), (3, prose(5))])
    kept = {r["doc_id"]: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, path).collect()}
    assert shared in kept[1]["text"] and shared not in kept[2]["text"] and kept[3]["text"] == prose(5)
    assert prose(3) in kept[2]["text"] and prose(4) in kept[2]["text"]
    assert all(r["n_chars"] == len(r["text"]) for r in kept.values())


def test_documents_with_a_benchmark_item_go(spark, folder):
    item = prose(70, 30)
    docs, path = folder([(1, f"{prose(1)} {item} {prose(2)}"), (2, prose(3))], [item])
    assert [r["doc_id"] for r in corpus_pipeline.drop_contaminated(spark, docs, path).collect()] == [2]


def test_the_pipeline_packs_what_is_left(spark, folder):
    docs, path = folder([(1, prose(1)), (2, prose(1)), (3, "..."), (4, prose(4))])
    packed = corpus_pipeline.run(spark, path).collect()
    assert sorted(r["doc_id"] for r in packed) == [1, 4] and len({r["sequence_id"] for r in packed}) == 1


def test_an_empty_corpus(spark, folder):
    docs, path = folder([])
    assert corpus_pipeline.run(spark, path).collect() == []
    assert jobs.identify_languages(spark, path).collect() == []
