"""Encode texts with a byte-level BPE vocabulary.

A piece of text that begins with a single space is always encoded by itself, so
the ids of a text are the ids of its space-separated pieces one after another.
Pieces repeat, and each is encoded once and then looked up.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens that stand for themselves, with the ids that the rank files leave free for them.
SPECIAL = {"<|endoftext|>": 50256}
#: Pieces that a process keeps (beyond them it starts anew), and the length of the longest.
KEPT_PIECES = 1_000_000
LONGEST_KEPT = 14

# A space inside a run of white space, or ending one at the end, doesn't begin a piece.
_UNSPLIT = re.compile(r"\s \s|\s $")


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class _Pieces(dict):
    def __init__(self, encode, lead: str):
        super().__init__()
        self.encode, self.lead = encode, lead

    def __missing__(self, piece: str) -> bytes:
        ids = _packed(self.encode(self.lead + piece))
        if len(piece) <= LONGEST_KEPT:
            self[piece] = ids
        return ids


class Encoder:
    """Encodes texts to little-endian 32-bit ids.

    The strings of ``special`` tokens get their one id wherever they stand in a
    text, and the text on either side is encoded by itself.
    """

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        self._plain = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._pieces = _Pieces(self._plain, " ")
        self._special = {token: _packed([i]) for token, i in special.items()}
        self._cut = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        widths = [(i, len(token)) for token, i in ranks.items()] + [(i, len(token.encode())) for token, i in special.items()]
        self.widths = np.zeros(max(widths)[0] + 1, np.int64)
        for i, width in widths:
            self.widths[i] = width

    def encode(self, text: str) -> bytes:
        if not any(token in text for token in self._special):
            return self._encode(text)
        return b"".join(self._special.get(part) or self._encode(part) for part in self._cut.split(text) if part)

    def _encode(self, text: str) -> bytes:
        if _UNSPLIT.search(text):
            return _packed(self._plain(text))
        if len(self._pieces) > KEPT_PIECES:
            self._pieces.clear()
        first, *rest = text.split(" ")
        return _packed(self._plain(first)) + b"".join(map(self._pieces.__getitem__, rest))


@lru_cache(maxsize=1)
def load_encoder(path: str) -> Encoder:
    """The encoder of a rank file: a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return Encoder({base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}, SPECIAL)


def default_vocabulary() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
