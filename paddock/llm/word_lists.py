"""Splitting whole texts into lower-cased words, a bounded part of a text at a time."""

from __future__ import annotations

from collections.abc import Iterator

PART = 1 << 20


def fold_table(separators: bytes, breaks: bytes = b"") -> bytes:
    """A table for ``bytes.translate``: A-Z become a-z, separators a space and breaks the byte 255, which no text holds."""
    table = bytearray(range(256))
    table[65:91] = table[97:123]
    for byte in separators:
        table[byte] = 32
    for byte in breaks:
        table[byte] = 255
    return bytes(table)


def word_lists(text: str | None, table: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists that stand for about 1 MB each; a null text has none.

    A run of breaks and spaces between two words leaves one or more words ``b"\\xff"`` if it holds a break.
    """
    data = (text or "").encode("utf-8", "replace").translate(table)
    at = 0
    while at < len(data):
        to = len(data)
        if to - at > PART:
            to = data.find(b" ", at + PART)
            to = len(data) if to < 0 else to
        yield data[at:to].replace(b"\xff", b" \xff ").split()
        at = to
