"""Fast token ids of byte-level BPE tokenizers, the same that their ``tokenizers`` file gives."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken

#: How byte-level BPE splits a text before it merges bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: itself if it is printable, else one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + n): byte for n, byte in enumerate(hidden)}


@lru_cache(maxsize=2)
def encoding(tokenizer_file: str) -> tiktoken.Encoding:
    """The encoding of a ``tokenizers`` file whose model is byte-level BPE; kept for a process's later batches."""
    with open(tokenizer_file, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): rank for token, rank in content["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding(tokenizer_file, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str | None, tokenizer_file: str, closing_id: int) -> np.ndarray:
    """Ids of a text as little-endian unsigned 32-bit integers, and the closing id; null counts as empty."""
    ids = encoding(tokenizer_file).encode_to_numpy(text or "", allowed_special="all")
    return np.append(ids, closing_id).astype("<u4")
