"""Suffix sorting by prefix doubling.

Suffixes are first ranked by their first seven bytes. The ranks of a suffix and of
the one that starts where its ranked prefix ends then rank it by twice as many
bytes, and so on. Each step is one sort of whole numbers. See Manber and Myers,
"Suffix Arrays: A New Method for On-Line String Searches" (1993).
"""

from __future__ import annotations

import numpy as np


def suffix_order(text: bytes, depth: int | None = None) -> list[int]:
    """The starts of all suffixes of a text in ascending order of the suffixes, or of their first `depth` bytes."""
    size = len(text)
    if not size:
        return []
    depth, ranked = size if depth is None else depth, 7
    # nine bits for each byte, since the end of the text comes before any byte
    symbols = np.zeros(size + ranked, dtype=np.int64)
    symbols[:size] = np.frombuffer(text, dtype=np.uint8)
    symbols[:size] += 1
    keys = np.zeros(size, dtype=np.int64)
    for k in range(ranked):
        keys = keys << 9 | symbols[k : k + size]
    while True:
        order = np.argsort(keys)
        ordered = keys[order]
        rank = np.cumsum(np.append(True, ordered[1:] != ordered[:-1]))
        if ranked >= depth or rank[-1] == size:
            return order.tolist()
        step = min(ranked, depth - ranked)
        ranks = np.zeros(size + step, dtype=np.int64)
        ranks[order] = rank
        keys = ranks[:size] * (size + 1) + ranks[step:]
        ranked += step
