"""64-bit hashes of the words and word shingles of whole texts, many texts at a time.

Words are runs of bytes other than ASCII white space; A-Z count as a-z.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20_24)
_BYTES = _RANDOM.integers(0, 1 << 64, 256, np.uint64)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _FOLDED[97:123]
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_ODD = _RANDOM.integers(0, 1 << 64, 8, np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
SEGMENT = 1 << 17


@functools.cache
def _powers(n: int, inverse: bool) -> np.ndarray:
    base = pow(_STEP, -1, 1 << 64) if inverse else _STEP
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def byte_sums(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Running sums from which ``spans_hash`` gets the hash of any span of the bytes."""
    table = SEGMENT if len(data) <= SEGMENT else 1 << len(data).bit_length()  # one very long word
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _BYTES)[data] * _powers(table, False)[:len(data)], out=sums[1:])
    return sums


def spans_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans; equal content has equal hashes, wherever it stands."""
    table = SEGMENT if len(sums) <= SEGMENT + 1 else 1 << (len(sums) - 1).bit_length()
    return (sums[ends] - sums[starts]) * _powers(table, True)[starts]


def hash_words(texts: list[bytes], head_bits: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and where each text's words begin (one more entry than texts).

    With ``head_bits``, the topmost bits depend on the first two bytes only,
    so that words which begin alike share them.
    """
    data = np.frombuffer(b"\n" + b"".join(t + b"\n" for t in texts), np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    text_starts = np.cumsum([1] + [len(t) + 1 for t in texts])
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + SEGMENT, "right")))
        sums = byte_sums(data[low:ends[to - 1]], fold_case=True)
        hashes[at:to] = spans_hash(sums, starts[at:to] - low, ends[at:to] - low)
        at = to
    hashes = scramble(hashes)
    if head_bits:
        after = data[np.minimum(starts + 1, ends - 1)]
        heads = scramble(_FOLDED[data[starts]] + _FOLDED[after] * _ODD[0]) >> np.uint64(64 - head_bits)
        hashes = (hashes >> np.uint64(head_bits)) | (heads << np.uint64(64 - head_bits))
    return hashes, np.searchsorted(starts, text_starts)


def shingle_sets(texts: list[bytes], size: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its word shingles.

    A text with fewer than ``size`` words has its whole word sequence as its one shingle, or none without words.
    """
    words, first = hash_words(texts)
    n = max(len(words) - size + 1, 0)
    shingles = np.zeros(n, np.uint64)
    for k in range(size):
        shingles += words[k:k + n] * _ODD[k]
    shingles = scramble(shingles)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= size:
            yield np.unique(shingles[a:b - size + 1])
        elif b > a:
            yield scramble((words[a:b] * _ODD[:b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield np.empty(0, np.uint64)


def text_groups(texts: pa.Array, most_bytes: int = 1 << 19) -> Iterator[list[bytes]]:
    """The texts in order, null as empty, in lists of about ``most_bytes`` or of one longer text."""
    group, size = [], 0
    for text in texts:
        value = (text.as_py() or "").encode("utf-8", "replace")
        if group and size + len(value) > most_bytes:
            yield group
            group, size = [], 0
        group.append(value)
        size += len(value)
    if group:
        yield group
