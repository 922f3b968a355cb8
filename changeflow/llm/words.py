"""Words of UTF-8 texts, taken on the bytes.

A table of 256 bytes turns A-Z into lower case and every separator into a
space, and ``bytes.split`` does the rest.  This is safe in UTF-8, where
characters beyond ASCII have no byte in common with ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator

#: Bytes of a text that are split at once, so that a very long text takes little memory.
PIECE = 1 << 20


def byte_table(digits: bool) -> bytes:
    """The table for words of letters, characters beyond ASCII and, if asked for, digits."""
    kept = set(range(97, 123)) | set(range(128, 256)) | (set(range(48, 58)) if digits else set())
    lower = [c + 32 if 65 <= c <= 90 else c for c in range(256)]
    return bytes(c if c in kept else 32 for c in lower)


def word_lists(text: bytes | None, table: bytes, piece: int = PIECE) -> Iterator[list[bytes]]:
    """The words of a text in order, as lists of at most about ``piece`` bytes; none for null."""
    clean = (text or b"").translate(table)
    start = 0
    while start < len(clean):
        end = clean.find(b" ", start + piece)
        end = len(clean) if end < 0 else end
        yield clean[start:end].split()
        start = end
