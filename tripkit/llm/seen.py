"""Bloom filters that tell hashes seen once from hashes seen at least twice.

Each task marks its own hashes in two filters, and filters of different tasks
are merged section by section on the executors: what is in the once-seen filter
of two tasks has been seen twice. The twice-seen filter that remains has a fixed
size, so it can be broadcast whatever the size of the corpus. It never misses a
repeated hash; when the corpus outgrows the filter, more unrepeated hashes pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sections into which the bits are dealt for merging.
SECTIONS = 64
#: A task hands its marks on when it has one hash for so many bits of the filter, or ends.
BITS_PER_HELD_HASH = 512
#: Hashes that a task gathers at least.
LEAST_HELD_HASHES = 100_000


def bits_for_bytes(total: int, most: int = 1 << 29) -> int:
    """Bits for a filter of all words of `total` bytes of text: a power of two, at least half the bytes and at most `most`."""
    return min(most, max(1 << 20, 1 << (total // 2).bit_length()))


def bits_for_words(texts: DataFrame, most: int = 1 << 29) -> int:
    """Bits for a filter of all words of a text column, by :func:`bits_for_bytes`."""
    total = texts.select(F.octet_length(texts.columns[0]).alias("n")).agg(F.sum("n")).first()[0] or 0
    return bits_for_bytes(total, most)


def bit_positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Two bits for each 64-bit hash, as an array of shape (2, n); `bits` is a power of two."""
    return np.stack([hashes >> np.uint64(32), hashes]) & np.uint64(bits - 1)


def contains(filter_bytes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash has both its bits set."""
    where = bit_positions(hashes, 8 * len(filter_bytes))
    found = (filter_bytes[where >> np.uint64(3)] >> (where & np.uint64(7)).astype(np.uint8)) & np.uint8(1)
    return found.astype(bool).all(axis=0)


def _ascending(positions: np.ndarray) -> np.ndarray:
    """Distinct positions in ascending order."""
    ordered = np.sort(positions, axis=None)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def _packed(ascending: np.ndarray) -> bytes:
    """Steps between ascending positions are small numbers, which compress well when equal bytes of each lie together."""
    steps = np.diff(ascending, prepend=np.uint64(0)).astype("<u4")
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(zstandard.decompress(packed), dtype=np.uint8).reshape(4, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view("<u4").ravel(), dtype=np.int64)


def _marks(hashes: np.ndarray, bits: int) -> Iterator[tuple[int, bytes, bytes]]:
    """The once-seen and twice-seen bits of some hashes, by section."""
    values, counts = np.unique(hashes, return_counts=True)
    once = _ascending(bit_positions(values, bits))
    twice = _ascending(bit_positions(values[counts > 1], bits))
    size = np.uint64(bits // SECTIONS)
    edges = np.arange(SECTIONS + 1, dtype=np.uint64) * size
    cuts, twice_cuts = np.searchsorted(once, edges), np.searchsorted(twice, edges)
    for k in range(SECTIONS):
        parts = once[cuts[k] : cuts[k + 1]], twice[twice_cuts[k] : twice_cuts[k + 1]]
        if len(parts[0]):
            yield k, *(_packed(part - edges[k]) for part in parts)


def seen_filter(frame: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], times: int = 2, bits: int = 1 << 27) -> np.ndarray:
    """Build the filter of the hashes that `hashes_of` finds in the frame's batches once or twice, by `times`.

    Returns the filter's bytes, `bits` / 8 of them.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        enough = max(LEAST_HELD_HASHES, bits // BITS_PER_HELD_HASH)

        def marked() -> pa.RecordBatch:
            rows = list(_marks(np.concatenate(held), bits))
            held.clear()
            columns = zip(*rows, strict=True) if rows else [[]] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()), strict=True)], names=["section", "once", "twice"])

        for batch in batches:
            for hashes in hashes_of(batch):
                held.append(hashes)
                if sum(map(len, held)) >= enough:
                    yield marked()
        if held:
            yield marked()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = bits // SECTIONS
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for section, once_marks, twice_marks in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                once, twice = filters.setdefault(section, (np.zeros(size, dtype=bool), np.zeros(size, dtype=bool)))
                marks = _unpacked(once_marks)
                twice[marks[once[marks]]] = True
                twice[_unpacked(twice_marks)] = True
                once[marks] = True
        for section, found in filters.items():
            packed = np.packbits(found[times - 1], bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([section], pa.int32()), pa.array([packed], pa.binary())], names=["section", "bits"])

    sections = frame.mapInArrow(mark, "section int, once binary, twice binary").repartition(SECTIONS, "section").mapInArrow(merge, "section int, bits binary")
    out = np.zeros(bits // 8, dtype=np.uint8)
    size = bits // 8 // SECTIONS
    for row in sections.toLocalIterator(prefetchPartitions=True):
        out[row["section"] * size : (row["section"] + 1) * size] = np.frombuffer(row["bits"], dtype=np.uint8)
    return out
