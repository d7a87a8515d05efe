"""Encode the passages of texts as vectors of character and word statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from hearthlens.llm.words import mix, span_hashes, word_spans

PASSAGE_WORDS = 64
PAIR_BUCKETS = 48


def _byte_classes() -> np.ndarray:
    """0 lower case, 1 upper case, 2 digits, 3 blanks, 4 line feeds, 5 common marks, 6 other ASCII, 7 other scripts."""
    classes = np.full(256, 6)
    for k, members in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:'\"-()?!")):
        classes[[ord(c) for c in members]] = k
    classes[128:] = 7
    return classes


_CLASSES = _byte_classes()
_PAIRS = (mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(PAIR_BUCKETS)).astype(np.int64)
N_FEATURES = 8 + PAIR_BUCKETS + 4


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, features) of every passage of ``PASSAGE_WORDS`` words, the last of a text shorter.

    Every text has a passage; that of a text without words is all zeros.
    """
    data, row, first, end = word_spans(texts)
    per_row = np.bincount(row, minlength=len(texts))
    within = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    opens = within % PASSAGE_WORDS == 0
    passage = np.cumsum(opens) - 1
    owner, n = row[opens], int(opens.sum())
    if n:
        last = np.append(np.flatnonzero(opens)[1:], len(row)) - 1
        begin, stop = first[opens], end[last]
        inside = np.zeros(len(data) + 1, np.int8)
        inside[begin] += 1
        np.subtract.at(inside, stop, 1)
        covered = np.flatnonzero(np.cumsum(inside[:-1]))
        of_byte = np.repeat(np.arange(n), stop - begin)
        size = (stop - begin)[:, None]
        classes = np.bincount(of_byte * 8 + _CLASSES[data[covered]], minlength=n * 8).reshape(n, 8) / size
        pairs = _PAIRS[data[covered[:-1]].astype(np.int64) << 8 | data[covered[1:]]]
        pairs = np.bincount(of_byte[:-1] * PAIR_BUCKETS + pairs, minlength=n * PAIR_BUCKETS).reshape(n, PAIR_BUCKETS) / size
        hashes = span_hashes(data, first, end)
        words = np.bincount(passage, minlength=n)
        distinct = np.unique((passage.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24))) >> np.uint64(40)
        same = np.bincount(passage[1:][(hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])], minlength=n)
        others = [np.bincount(distinct.astype(np.int64), minlength=n) / words, same / words, np.log1p(size[:, 0] / words), np.log1p(words)]
        features = np.concatenate([classes, pairs, np.stack(others, axis=1)], axis=1)
    else:
        features = np.empty((0, N_FEATURES))
    empty = np.flatnonzero(per_row == 0)
    owner = np.concatenate([owner, empty])
    features = np.concatenate([features, np.zeros((len(empty), N_FEATURES))])
    order = np.argsort(owner, kind="stable")
    return owner[order], features[order].astype(np.float32)
