"""Words and word hashes of whole Arrow text columns, computed with NumPy.

A word is a run of bytes outside a separator set; A-Z are lower-cased. UTF-8
bytes above 127 are never separators, so words never split a character.
Words are identified by 64-bit hashes: two different words share one with a
chance of about 1 in 10**19.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed at once; keeps a task's working set near 25 MB.
SLICE_BYTES = 512 << 10

# Separators: space and the control characters tab to carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
# Separators: every ASCII character that is no letter or digit.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_BYTE_VALUES = np.random.default_rng(20240117).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """Words of ``len(counts)`` texts, in order; ``data`` holds the lower-cased bytes."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray  # words per text

    @property
    def first(self) -> np.ndarray:
        """Index of each text's first word, and the total at the end."""
        return np.concatenate([[0], np.cumsum(self.counts)])

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all input bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of a text column of about ``size`` bytes, with their first row.

    Null texts become empty. A longer text is a part of its own, never cut.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield row, texts.slice(row, stop - row)
        row = stop


def _grow_powers(n: int) -> None:
    if len(_powers[0]) <= n:
        inverse = pow(_BASE, -1, 2**64)
        for k, base in enumerate((_BASE, inverse)):
            full = np.full(n + 1, base, np.uint64)
            full[0] = 1
            _powers[k] = np.cumprod(full, dtype=np.uint64)


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a ``large_string`` array and its ``len + 1`` offsets into them."""
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from ``start`` up to ``end``, for many spans at once, from prefix sums."""
    n = len(data)
    _grow_powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers[0][:n], out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers[1][start])


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Words of one slice of texts (see :func:`slices`)."""
    data, offsets = bytes_of(texts)
    data = _LOWER[data]
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(0, np.uint64), np.zeros(len(texts), np.int64))
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    inside = in_word[data]
    edge = np.zeros(n + 1, bool)  # a text starts here
    edge[offsets] = True
    before = np.zeros(n, bool)
    before[1:] = inside[:-1]
    after = np.zeros(n, bool)
    after[:-1] = inside[1:]
    start = np.flatnonzero(inside & ~(before & ~edge[:-1]))
    end = np.flatnonzero(inside & ~(after & ~edge[1:])) + 1
    hashes = hash_spans(data, start, end)
    counts = np.diff(np.searchsorted(start, offsets))
    return Words(data, start, end, hashes, counts)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every run of ``size`` words.

    A text with fewer words, but at least one, has its whole sequence as its
    only shingle.
    """
    hashes, counts, first = words.hashes, words.counts, words.first[:-1]
    factors = [mix(np.uint64([k + 1]))[0] | np.uint64(1) for k in range(size)]
    runs = np.maximum(counts - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(first, runs)
    values = np.zeros(len(at), np.uint64)
    for k, factor in enumerate(factors):
        values += hashes[at + k] * factor
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = counts[short].astype(np.uint64)
        for k, factor in enumerate(factors[:-1]):
            has = counts[short] > k
            whole[has] += hashes[first[short[has]] + k] * factor
        text, values = np.concatenate([text, short]), np.concatenate([values, whole])
    return text, mix(values)
