import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from eventfold.llm import harmonic_packing, jobs
from eventfold.llm.byte_bpe import token_ids


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]), max_size=40))
def test_ids_are_those_of_the_tokenizer(tokenizer_file, text):
    assert token_ids(text, tokenizer_file, 0)[:-1].tolist() == _tokenizer(tokenizer_file).encode(
        text, add_special_tokens=False).ids


def _tokenizer(path, loaded={}):
    if path not in loaded:
        loaded[path] = Tokenizer.from_file(path)
    return loaded[path]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 100), max_size=40), st.sampled_from([12, 32]))
def test_every_token_has_one_place_and_no_sequence_needs_padding(lengths, capacity):
    sequences = harmonic_packing.harmonic_sequences(lengths, capacity)
    held = defaultdict(list)
    for sequence in sequences:
        tokens = sum(length for _, _, length in sequence)
        assert tokens == capacity or (tokens < capacity and tokens.bit_count() == 1)
        for document, start, length in sequence:
            held[document] += range(start, start + length)
    assert {document: sorted(places) for document, places in held.items()} == {
        document: list(range(length)) for document, length in enumerate(lengths)}


def test_pieces_of_a_class_share_sequences_uncut():
    sequences = harmonic_packing.harmonic_sequences([16] * 8 + [64], 64)
    assert sorted(map(len, sequences)) == [1, 4, 4]


def test_documents_come_back_whole(spark, documents, tokenizer_file, tmp_path):
    texts = ["Hello, World! don't\t\n stop 123", None, "", "é " * 9, "<|endoftext|> x", "same", "same", "a" * 5000,
             " ".join(f"word{i}" for i in range(20_000))]
    rows = documents(texts)
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    wanted = {i: [*_tokenizer(tokenizer_file).encode(t or "", add_special_tokens=False).ids, 0]
              for i, t in enumerate(texts)}
    held, sequences = defaultdict(list), defaultdict(list)
    for row in jobs.pack_documents_by_class(spark, str(tmp_path)).collect():
        ids = wanted[row["doc_id"]]
        part = ids[row["start"]:row["start"] + row["length"]]
        assert (len(part), row["doc_tokens"]) == (row["length"], len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
        held[row["doc_id"]] += range(row["start"], row["start"] + row["length"])
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    assert {i: sorted(places) for i, places in held.items()} == {i: list(range(len(x))) for i, x in wanted.items()}
    for pieces in sequences.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 1024
    kept = harmonic_packing.pack_harmonic(rows, tokenizer_file, keep_ids=True).where("doc_id = 0").collect()
    kept.sort(key=lambda row: row["start"])
    assert np.frombuffer(b"".join(row["ids"] for row in kept), "<u4").tolist() == wanted[0]
    assert harmonic_packing.pack_harmonic(rows.limit(0), tokenizer_file).collect() == []
