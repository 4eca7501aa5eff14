import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from eventfold.llm import packing
from eventfold.llm.word_bpe import word_ids


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=500, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("aAbe's.,\n\u0301 12<|>Σ\x01")), max_size=30))
def test_ids_are_those_of_the_tokenizer(tokenizer_file, text):
    ids = np.frombuffer(word_ids(tokenizer_file)([text], 7)[0], "<u4").tolist()
    assert ids == [*word_ids(tokenizer_file).tokenizer.encode(text, add_special_tokens=False).ids, 7]


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_packed_sequences_hold_every_piece_once(lengths):
    lengths.sort(reverse=True)
    where, offsets = packing.packed(lengths, 50)
    held = defaultdict(list)
    for length, number, offset in zip(lengths, where, offsets):
        held[number].append((offset, length))
    for pieces in held.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 50
    assert len(held) <= 2 * -(-sum(lengths) // 50)


def test_swaps_empty_a_sequence():
    lengths = [6, 5, 4, 3, 2]
    # best fit could leave 6+3, 5+4 and 2; taking 3 back for 4 and 5 for 6 fills two sequences of 10
    bins = packing._improved([[0, 3], [1, 2], [4]], lengths, 10)
    assert sorted(sum(lengths[i] for i in b) for b in bins if b) == [10, 10]


def test_swaps_go_on_over_thousands_of_open_sequences():
    rng = np.random.default_rng(1)
    lengths = sorted(rng.integers(1000, 2501, 20_000).tolist(), reverse=True)
    fewest, best_fit = -(-sum(lengths) // 4096), len(packing._best_fit(lengths, 4096))
    assert max(packing.packed(lengths, 4096)[0]) + 1 - fewest < 0.6 * (best_fit - fewest)


def test_documents_come_back_whole(documents, tokenizer_file):
    texts = ["Hello, World! don't\t\n stop 123", None, "", "é " * 9, "a\x1cb　c\x0bd <|endoftext|> x",
             " ".join(f"word{i}" for i in range(20_000)), "same", "same"]
    docs = documents(texts)
    places = packing.pack(docs, tokenizer_file)
    rows = places.collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    wanted = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    for doc_id, ids in wanted.items():
        pieces = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        assert [(r["start"], r["length"]) for r in pieces] == [
            (at, min(4096, len(ids) - at)) for at in range(0, len(ids), 4096)]
        assert [r["ids_crc32"] for r in pieces] == [
            zlib.crc32(np.array(ids[at:at + 4096], "<u4").tobytes()) for at in range(0, len(ids), 4096)]
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4").tolist()
                 for r in packing.assembled(docs, places, tokenizer_file).collect()}
    assert len(sequences) == -(-sum(map(len, wanted.values())) // 4096)
    for r in rows:
        there = sequences[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]
        assert there == wanted[r["doc_id"]][r["start"]:r["start"] + r["length"]]
    assert packing.pack(docs.limit(0), tokenizer_file).collect() == []
