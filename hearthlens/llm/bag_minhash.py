"""BagMinHash: signatures of multisets that estimate weighted Jaccard similarity.

Every distinct element owns, for each of the ``m`` signature components, a
Poisson process over (weight, time).  A component is the earliest time among
the points whose weight lies within the element's count, so two multisets
agree in a component with probability sum(min)/sum(max) of their counts,
exactly and without bias.

The weights are discretised at the whole numbers and grouped in dyadic levels
(0, 1], (1, 2], (2, 4], (4, 8], ...; the bits of one hash split a level's
process down to a single cell, so an element of count c touches log2(c)
processes instead of c.  One process of rate m serves all components, and its
points are generated in order of time only up to a bound that the smallest
times stay under, which costs about m log m points for a text of any length
(O. Ertl, BagMinHash - Minwise Hashing Algorithm for Weighted Sets, KDD 2018).
"""

from __future__ import annotations

import numpy as np

from hearthlens.llm.words import mix

_STEP = 0xD1342543DE82EF95


def _level_entries(row: np.ndarray, element: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """One entry for each dyadic level that reaches below the element's count."""
    parts = [(row, element, count, np.zeros(len(row), np.uint64))]
    level, left = 1, count > 1
    while left.any():
        parts.append((row[left], element[left], count[left], np.full(int(left.sum()), level, np.uint64)))
        left = count > (1 << level)
        level += 1
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def signatures(keys: np.ndarray, counts: np.ndarray, n_rows: int, m: int = 128) -> np.ndarray:
    """``n_rows`` x ``m`` signatures of the multisets in ``keys`` (24 bits of row, 40 of element).

    ``m`` is a power of two.  Rows without elements keep infinity everywhere.
    """
    out = np.full(n_rows * m, np.inf)
    row, element = (keys >> np.uint64(40)).astype(np.int64), keys & np.uint64((1 << 40) - 1)
    total = np.bincount(row, weights=counts, minlength=n_rows)
    row, element, count, level = _level_entries(row, element, counts)
    seed = mix(element ^ (level << np.uint64(56)))
    width = np.where(level < 2, 1, np.uint64(1) << (np.maximum(level, 1) - np.uint64(1)).astype(np.uint64)).astype(np.uint64)
    low = np.where(level == 0, np.uint64(0), width)
    reach = np.log(m) + 3
    while len(row):
        latest = reach / total[row]
        at, live = np.zeros(len(row)), np.arange(len(row))
        cells, times, turn = [], [], 0
        while len(live):
            turn += 1
            bits = mix(seed[live] + np.uint64(turn * _STEP % 2**64))
            waited = -np.log(((bits >> np.uint64(11)) + 0.5) * 2.0**-53)
            at[live] += waited / (m * width[live].astype(np.float64))
            live_now = at[live] <= latest[live]
            live, bits = live[live_now], mix(bits[live_now])
            cell = low[live] + ((bits >> np.uint64(16)) & (width[live] - np.uint64(1)))
            within = cell < count[live]
            cells.append(row[live[within]] * m + (bits[within] & np.uint64(m - 1)).astype(np.int64))
            times.append(at[live[within]])
        np.minimum.at(out, np.concatenate(cells), np.concatenate(times))
        # A component without a point below the bound needs a longer look at its text.
        unfilled = np.isinf(out.reshape(n_rows, m)).any(axis=1)[row]
        row, count, seed, width, low = (x[unfilled] for x in (row, count, seed, width, low))
        reach *= 3
    return out.reshape(n_rows, m)


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` components."""
    bits = signature[:, : bands * rows].copy().view(np.uint64).reshape(len(signature), bands, rows)
    keys = np.broadcast_to(mix(np.arange(bands, dtype=np.uint64)), bits.shape[:2])
    for k in range(rows):
        keys = mix(keys ^ bits[:, :, k])
    return keys


def bit_sketch(signature: np.ndarray) -> np.ndarray:
    """One bit a component, packed in 64-bit words: similar multisets differ in few bits."""
    bits = (mix(signature.copy().view(np.uint64)) & np.uint64(1)).astype(np.uint8)
    return np.packbits(bits, axis=1).view(np.uint64)
