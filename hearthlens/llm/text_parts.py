"""Work through text columns in parts of bounded size, however long a single text is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from hearthlens.llm.words import text_slices

PART_BYTES = 2 << 20


def text_parts(
    texts: pa.Array | pa.ChunkedArray, separators: np.ndarray, ahead: int = 0, most: int = PART_BYTES
) -> Iterator[tuple[int, pa.Array, int]]:
    """(first row, texts, own bytes) in parts of about ``most`` bytes.

    Short texts are taken together.  A text longer than ``most`` comes alone,
    cut after a separator; each of its parts has at least ``ahead`` words of
    the next one at its end.  The words that begin within the own bytes of all
    parts are the words of all texts, each once.
    """
    for row, part in text_slices(texts, most):
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        size = int(offsets[-1] - offsets[0])
        if size <= most:
            yield row, part, size
            continue
        data = np.frombuffer(part.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        start = 0
        while start < size:
            cut = _after_separator(data, start + most, separators)
            end = cut
            for _ in range(ahead):
                end = _after_separator(data, _next_word(data, end, separators), separators)
            yield row, pa.array([data[start:end].tobytes()], pa.large_binary()), cut - start
            start = cut


def _find(data: np.ndarray, start: int, wanted: np.ndarray) -> int:
    """Position of the first byte from ``start`` on that is ``wanted``, or the end."""
    step = 64
    while start < len(data):
        found = wanted[data[start : start + step]]
        if found.any():
            return start + int(found.argmax())
        start, step = start + step, 2 * step
    return len(data)


def _next_word(data: np.ndarray, start: int, separators: np.ndarray) -> int:
    return _find(data, start, ~separators)


def _after_separator(data: np.ndarray, start: int, separators: np.ndarray) -> int:
    return min(len(data), _find(data, start, separators) + 1)
