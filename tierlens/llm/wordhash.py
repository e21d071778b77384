"""Words and word shingles of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Texts come as one UTF-8 buffer with the
offsets where each text starts, which is how Arrow stores a string column, so
no Python object is made per text or per word. Equal words always get equal
hashes, on every executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SEED = 20_240_607

_rng = np.random.default_rng(SEED)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
# For splitting words at punctuation: ASCII letters and digits, then ASCII marks but the apostrophe.
_PLAIN, _MARK = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_PLAIN[[b for b in range(128) if chr(b).isalnum()]] = True
_MARK[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'"]] = True
_BASE = 0x9E3779B97F4A7C15 | 5
_BACK = pow(_BASE, -1, 2**64)
_STEP = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, BLOCK_BYTES), _powers(_BACK, BLOCK_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the ``len(texts) + 1`` offsets between them; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def _starts_and_ends(data: np.ndarray, text_starts: np.ndarray, split_marks: bool) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start and end (exclusive)."""
    gap = _SPACE[data]
    first = ~gap
    first[1:] &= gap[:-1]
    cut = text_starts[text_starts < len(data)]
    first[cut] = ~gap[cut]
    last = ~gap
    last[:-1] &= gap[1:]
    before = cut[cut > 0] - 1
    last[before] = ~gap[before]
    if split_marks:
        plain, mark = _PLAIN[data], _MARK[data]
        turn = (plain[:-1] & mark[1:]) | (mark[:-1] & plain[1:])
        first[1:] |= turn
        last[:-1] |= turn
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False, split_marks: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word, and the ``len(texts) + 1`` word offsets of the texts.

    ``lower`` reads the letters A-Z as a-z. ``split_marks`` also cuts words where
    an ASCII letter or digit meets an ASCII mark other than the apostrophe. Work is done in blocks of about
    1 MiB, so memory stays near 20 bytes for each byte of text.
    """
    if len(data) == 0:
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64)
    start, end = _starts_and_ends(data, offsets[:-1], split_marks)
    table = _BYTE_LOWER if lower else _BYTE
    out = np.empty(len(start), dtype=np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + BLOCK_BYTES, side="right")))
        at, size = start[i], int(end[j - 1] - start[i])
        up, down = (_UP, _DOWN) if size <= BLOCK_BYTES else (_powers(_BASE, size), _powers(_BACK, size))
        total = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(table[data[at : at + size]] * up[:size], out=total[1:])
        s, e = start[i:j] - at, end[i:j] - at
        out[i:j] = (total[e] - total[s]) * down[s] + (e - s).astype(np.uint64)
        i = j
    return mix(out), start, end, np.searchsorted(start, offsets)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; empty if there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return hashes[:0]
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total += hashes[k : k + n] * _STEP[k]
    return mix(total)


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z read as a-z.

    A text with fewer than ``size`` words has its whole word sequence as its
    one shingle; a text without words has none.
    """
    data, offsets = utf8_buffer(texts)
    words, _, _, at = word_hashes(data, offsets, lower=True)
    for i in range(len(texts)):
        own = words[at[i] : at[i + 1]]
        if len(own) >= size:
            own = np.sort(windows(own, size))
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        else:
            yield windows(own, len(own)) if len(own) else own
