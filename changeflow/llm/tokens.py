"""Token ids of texts from a public byte-pair vocabulary."""

from __future__ import annotations

import base64
import functools
import os
from array import array

import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Words whose ids are remembered, the first ones that a task meets.
REMEMBERED = 500_000


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the byte-pair ranks in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def read_vocabulary(path: str | None = None) -> bytes:
    """The rank file's content, to be sent along with the tasks (under 1 MB)."""
    with open(vocabulary_path(path), "rb") as f:
        return f.read()


class _Ids(dict):
    """Packed 16-bit ids of " " + word, computed when first asked for."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        # A mark after letters only is a token run of its own, so "word," shares the memory of "word".
        if len(word) > 1 and word[-1] in ".,;:!?" and word[:-1].isalpha():
            ids = self[word[:-1]] + self.encode(word[-1])
        else:
            ids = self.encode(" " + word)
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids


class Tokenizer:
    """Encodes texts word by word and remembers the ids of frequent words.

    ``end`` is the id after the vocabulary, which marks the end of a document.
    """

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
        self.end = len(ranks)
        if self.end >= 1 << 16:
            raise ValueError("token ids must fit 16 bits")
        coder = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._whole = lambda text: array("H", coder.encode_ordinary(text)).tobytes()
        self._ids = _Ids(self._whole)

    def encode(self, text: str | None) -> bytes:
        """Packed little-endian 16-bit ids; empty for a null or empty text."""
        if not text:
            return b""
        if "  " in text:  # only runs of spaces make tokens that reach over a cut before a space
            return self._whole(text)
        first, *rest = text.split(" ")
        return self._whole(first) + b"".join(map(self._ids.__getitem__, rest))


@functools.lru_cache(maxsize=1)
def tokenizer(vocabulary: bytes) -> Tokenizer:
    """The process's tokenizer; tasks that run in the same process share its memory of words."""
    return Tokenizer(vocabulary)
