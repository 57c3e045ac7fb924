"""Vectorised hashing of words and word n-grams inside Arrow batches.

Texts are handled as the UTF-8 bytes that Arrow already holds, so one batch
costs a few numpy passes and no Python object per word. A word is a run of
bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; A-Z count as a-z. Null texts hold no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; longer texts are handled alone.
SLICE_BYTES = 500_000

#: Bytes that end a word: white space, and white space with ASCII punctuation.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
SPACE_AND_PUNCTUATION = SPACE.copy()
SPACE_AND_PUNCTUATION[[byte for byte in range(33, 127) if not chr(byte).isalnum()]] = True

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = values + _STEP
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
    codes[65:91] = codes[97:123]
    return codes


#: A code for each byte, the same for A-Z and a-z.
_CODES = _byte_codes()
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def power_table(kind: str, size: int) -> np.ndarray:
    """Powers of the hash's base ("up") or of its inverse ("down"), modulo 2 to the 64th."""
    if len(_powers[kind]) < size:
        table = np.full(max(size, SLICE_BYTES + 1), _BASE if kind == "up" else _BASE_INVERSE, dtype=np.uint64)
        table[0] = 1
        _powers[kind] = np.multiply.accumulate(table)
    return _powers[kind][:size]


class Texts(NamedTuple):
    """Consecutive texts of one batch: their rows, bytes and byte offsets."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into slices of whole texts of about `slice_bytes`."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def word_hashes(texts: Texts, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word, a run of bytes that `between` leaves out; also return where each text's words start (one more entry than texts)."""
    data, offsets = texts.data, texts.offsets
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    inside = ~between[data]
    starts_here = inside.copy()
    starts_here[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    starts_here[edges] = inside[edges]
    ends_here = inside.copy()
    ends_here[:-1] &= ~inside[1:] | starts_here[1:]
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * power_table("up", len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * power_table("down", len(data))[starts]
    return mix(hashes), np.searchsorted(starts, offsets).astype(np.int64)


def ngram_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of `size` words within a text; also return where each text's runs start.

    A text with fewer words, but at least one, has its whole sequence as its only run.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    run_bounds = np.concatenate([[0], np.cumsum(runs)])
    total = int(run_bounds[-1])
    # position in `words` of the first word of each run
    first = np.arange(total) + np.repeat(bounds[:-1] - run_bounds[:-1], runs)
    short = np.repeat(np.where(counts < size, counts, size), runs)
    out = np.zeros(total, dtype=np.uint64)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    for k in range(size):
        part = padded[first + k]
        if k:
            part = np.where(short > k, part, np.uint64(0))
        out = out * np.uint64(_BASE) + part
    return mix(out), run_bounds


def distinct_per_text(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop repeated hashes within each text; hashes come back in ascending order per text."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(bounds)))
