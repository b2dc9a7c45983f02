"""Token ids of whole texts, word by word.

Byte-level BPE first cuts a text by a split pattern in which a space followed by anything
but white space always begins a new piece. So a text can be cut at those spaces, each
part encoded by itself, and the ids of parts that come again taken from a table. The
result is the same as encoding the whole text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken

# How the rank files in the tokenizer folder expect a text to be cut before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE = re.compile(r" (?=\S)")
_WHITE_PAIR = re.compile(r"\s\s")
_MOST = 400_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file and their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def rank_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file, with no special tokens."""
    return tiktoken.Encoding(
        os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={}
    )


def rank_encoder(path: str) -> Callable[[str], bytes]:
    """Encode short texts by a rank file into little-endian 32-bit ids."""
    encoding = rank_encoding(path)
    return lambda text: np.array(encoding.encode_ordinary(text), "<u4").tobytes()


def words_of(text: str) -> list[str]:
    """The parts of a text that can be encoded separately; all but the first have lost the
    space they begin with."""
    # with no two white-space characters in a row, every space is followed by a word
    return _SPACE.split(text) if _WHITE_PAIR.search(text) else text.split(" ")


class WordIds(dict):
    """Ids of the parts of texts, as little-endian 32-bit integers. The table is emptied
    when it is full; that only costs time."""

    def __init__(self, encode: Callable[[str], bytes], most: int = _MOST) -> None:
        self.encode, self.most = encode, most

    def __missing__(self, part: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        self[part] = ids = self.encode(f" {part}")
        return ids

    def of(self, text: str) -> bytes:
        """The ids of a whole text."""
        first, *parts = words_of(text)
        return b"".join([self.encode(first), *map(self.__getitem__, parts)])
