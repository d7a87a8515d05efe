"""Hashes of words and word shingles, computed on whole Arrow string columns.

Texts are never split into Python strings: word borders come from a byte
table and word hashes from a running polynomial over the column's UTF-8
buffer, so the cost is a few nanoseconds a byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# White space that separates words: space and the control characters \t \n \v \f \r.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Everything in ASCII but letters and digits; bytes of other scripts belong to words.
NON_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: a bijection that spreads every input bit."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(256, dtype=np.uint64)) | np.uint64(1)


def _power(which: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[which] = np.multiply.accumulate(steps)
    return _powers[which]


def text_slices(texts: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) in pieces of about ``most`` bytes; one longer text stands alone."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, texts.slice(row, end - row)
        row = end


def word_spans(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, ...]:
    """(bytes, row, first, end) of a slice made by ``text_slices``: its text, and where each word lies."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        none = np.empty(0, np.int64)
        return np.empty(0, np.uint8), none, none, none
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~separators[data]
    starts, ends = inside.copy(), np.empty(size, bool)
    starts[1:] &= ~inside[:-1]
    ends[-1], ends[:-1] = inside[-1], inside[:-1] & ~inside[1:]
    borders = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < size)]
    starts[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    first = np.flatnonzero(starts)
    return data, np.searchsorted(offsets, first, "right") - 1, first, np.flatnonzero(ends) + 1


def span_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span of ``data``."""
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power("up", _BASE, len(data))[: len(data)], out=running[1:])
    return mix((running[end] - running[first]) * _power("down", _BASE_INVERSE, len(data) + 1)[first])


def word_hashes(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every word, in text order, of a slice made by ``text_slices``."""
    data, row, first, end = word_spans(texts, separators)
    return row, span_hashes(data, first, end)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Rolling (Karp-Rabin) hash of every run of ``length`` words; empty if there are fewer."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    total = np.zeros(len(words) - length + 1, np.uint64)
    for k in range(length):
        total = total * _BASE + words[k : k + len(total)]
    return mix(total)


def shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, 64-bit hash) of every word shingle, ordered by row.

    A text with fewer than ``length`` words has one shingle, of all its words;
    a text without words has none.
    """
    rows, words = word_hashes(texts)
    if not len(rows):
        return rows, words
    per_row = np.bincount(rows, minlength=len(texts))
    found = window_hashes(words, length)
    whole = rows[: len(found)] == rows[length - 1 :] if len(found) else np.empty(0, bool)
    owner, found = rows[: len(found)][whole], found[whole]
    short = np.flatnonzero((per_row > 0) & (per_row < length))
    if len(short):
        begin = np.cumsum(per_row) - per_row
        extra = [window_hashes(words[begin[r] : begin[r] + per_row[r]], int(per_row[r]))[0] for r in short]
        owner, found = np.concatenate([owner, short]), np.concatenate([found, np.array(extra, np.uint64)])
        order = np.argsort(owner, kind="stable")
        owner, found = owner[order], found[order]
    return owner, found


def counted(owner: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, count) of distinct shingles, sorted: 24 bits of row, 40 bits of shingle."""
    keys = (owner.astype(np.uint64) << np.uint64(40)) | (found >> np.uint64(24))
    keys.sort()
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[new], np.diff(np.append(new, len(keys)))
