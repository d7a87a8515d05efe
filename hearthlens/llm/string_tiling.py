"""Greedy string tiling of two token sequences by running Karp-Rabin.

Tiles are runs of tokens that both sequences share.  The longest one is marked
in both first, then the longest among the unmarked tokens, until none of at
least the given length is left; so moved passages are found in any order
(M. Wise, String Similarity via Greedy String Tiling and Running Karp-Rabin
Matching, 1993).
"""

from __future__ import annotations

import numpy as np

from hearthlens.llm.words import window_hashes


def _free_windows(tokens: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of the runs of ``length`` tokens that hold no marked one."""
    marked = np.concatenate([[0], np.cumsum(~free)])
    starts = np.flatnonzero(marked[length:] == marked[:-length]) if len(tokens) >= length else np.empty(0, np.int64)
    return starts, window_hashes(tokens, length)[starts]


def tiles(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(start in item, start in text, length) of the greedy tiles, longest first.

    Of equally long tiles the first in the item comes first, and of its places
    in the text the first.
    """
    free_item, free_text, found = np.ones(len(item), bool), np.ones(len(text), bool), []
    longest = min(len(item), len(text))
    while longest >= least:
        # A shared run of some length contains shared runs of all shorter ones.
        low, high, best = least, longest, None
        while low <= high:
            length = (low + high) // 2
            at_item, in_item = _free_windows(item, free_item, length)
            at_text, in_text = _free_windows(text, free_text, length)
            if (shared := np.isin(in_item, in_text)).any():
                first = int(np.argmax(shared))
                best = (int(at_item[first]), int(at_text[np.argmax(in_text == in_item[first])]), length)
                low = length + 1
            else:
                high = length - 1
        if best is None:
            break
        i, j, longest = best
        free_item[i : i + longest] = free_text[j : j + longest] = False
        found.append(best)
    return found
