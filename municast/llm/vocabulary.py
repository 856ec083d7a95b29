"""Byte-level BPE vocabularies in the JSON format of the tokenizers library."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: How byte-level BPE cuts a text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters from which on a text may hold a run too long for tiktoken.
LONG = 400_000


def vocabulary_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that the environment
    variable ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _alphabet() -> dict[str, int]:
    """The character that stands for each byte: itself where it is printable,
    else the next free one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


@dataclass(frozen=True)
class Vocabulary:
    """``tokens``: bytes by id; ``special``: id by text; ``merges``: pairs of
    ids in the order of their ranks; ``merged``: the id each of them makes."""

    tokens: dict[int, bytes]
    special: dict[str, int]
    merges: np.ndarray
    merged: np.ndarray


@lru_cache(maxsize=2)
def load(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as f:
        data = json.load(f)
    byte = _alphabet()
    ids = data["model"]["vocab"]
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    tokens = {i: bytes(byte[c] for c in t) for t, i in ids.items() if t not in special}
    tokens |= {i: t.encode() for t, i in special.items()}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
    return Vocabulary(
        tokens,
        special,
        np.array([(ids[a], ids[b]) for a, b in pairs], dtype=np.int64).reshape(-1, 2),
        np.array([ids[a + b] for a, b in pairs], dtype=np.int32),
    )


@lru_cache(maxsize=2)
def fast_encoding(path: str):
    """The same vocabulary for tiktoken, which gives the same ids sooner."""
    import tiktoken

    v = load(path)
    ranks = {t: i for i, t in v.tokens.items() if i not in v.special.values()}
    return tiktoken.Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=v.special)


@lru_cache(maxsize=2)
def patient_encoding(path: str) -> Tokenizer:
    """The same vocabulary for tokenizers, which takes runs of any length."""
    out = Tokenizer.from_file(path)
    out.no_truncation()
    out.no_padding()
    return out


def encode(text: str, path: str) -> np.ndarray:
    """Token ids of ``text``.  Strings of special tokens become their ids.

    tiktoken refuses a run of about a million spaces, so that texts of
    :data:`LONG` characters and more go to the slower library.
    """
    if len(text) < LONG:
        return fast_encoding(path).encode_to_numpy(text, allowed_special="all")
    return np.array(patient_encoding(path).encode(text, add_special_tokens=False).ids, np.uint32)
