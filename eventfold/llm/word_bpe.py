"""Fast token ids of BPE tokenizers that mark the ends of words, the same that their ``tokenizers`` file gives.

Such a tokenizer drops white space and lower-cases text, so each string between
spaces has ids of its own.  They are computed once and remembered; all new strings
of a batch are encoded in one go.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from eventfold.llm.byte_bpe import byte_letters

_END = "</w>"
#: Stands for the end of a word; strings that hold it are left to the tokenizer itself.
_MARK = "\x01"
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Anything but long-standing characters of common scripts, on whose classes all Unicode versions agree; also letters
#: whose lower case depends on their place, and the start of special tokens.
_ODD = re.compile("[^ -~\xa0-\u024f\u0370-\u052f\u2010-\u2027\u2030-\u205e\u3001-\u30ff\u4e00-\u9fa5\uac00-\ud7a3]"
                  "|[Σİ]|<[|]")
_REMEMBERED = 800_000


class WordIds:
    """Token ids of texts, as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            content = json.load(file)
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        special = {token["content"] for token in content["added_tokens"]}
        letters = byte_letters()
        ranks = {}
        for token, rank in content["model"]["vocab"].items():
            if token not in special:
                ends = token.endswith(_END) and token != _END
                ranks[bytes(letters[c] for c in (token.removesuffix(_END) if ends else token)) + _MARK.encode() * ends] = rank
        self.encoding = tiktoken.Encoding(tokenizer_file, pat_str=f"[^{_MARK}]+{_MARK}", mergeable_ranks=ranks,
                                          special_tokens={})
        self.ends = np.zeros(max(ranks.values()) + 1, bool)
        self.ends[[rank for token, rank in ranks.items() if len(token) > 1 and token.endswith(_MARK.encode())]] = True
        self.known: dict[str, bytes] = {"": b""}

    def __call__(self, texts: list[str | None], closing_id: int) -> list[bytes]:
        """Ids of each text, followed by the closing id; null counts as empty."""
        closing, out = np.array([closing_id], "<u4").tobytes(), []
        for text in texts:
            parts = (text or "").replace("\n", " ").split(" ")
            new = {part for part in parts if part not in self.known}
            if new:
                if len(self.known) > _REMEMBERED:
                    self.known = {"": b""}
                    new = set(parts) - {""}
                self._learn(list(new))
            out.append(b"".join(map(self.known.__getitem__, parts)) + closing)
        return out

    def _learn(self, parts: list[str]) -> None:
        odd = [part for part in parts if _ODD.search(part)]
        for part, found in zip(odd, self.tokenizer.encode_batch_fast(odd, add_special_tokens=False)):
            self.known[part] = np.array(found.ids, "<u4").tobytes()
        plain = [part for part in parts if part not in self.known]
        words = [_WORD.findall((part if part.isascii() else unicodedata.normalize("NFC", part)).lower()) for part in plain]
        ids = self.encoding.encode_to_numpy("".join([word + _MARK for found in words for word in found])).astype("<u4")
        # where each word ends, and with it each string
        ends = np.append(0, np.flatnonzero(self.ends[ids]) + 1)[np.cumsum([0, *map(len, words)])] * 4
        data = ids.tobytes()
        self.known.update((part, data[a:b]) for part, a, b in zip(plain, ends.tolist(), ends[1:].tolist()))


@lru_cache(maxsize=2)
def word_ids(tokenizer_file: str) -> WordIds:
    """One encoder for all batches of an executor's process."""
    return WordIds(tokenizer_file)
