"""Remove passages that an earlier document already holds, to the byte.

Each window of 50 bytes is filed under one short gram that it contains, its
anchor: the one with the smallest hash. Equal windows have equal anchors, so only
stretches of text whose anchor occurs more than once need a comparison. Their hashes
are shuffled first, without text. They settle each anchor that always has the same
surroundings. Text follows only for the other anchors, whose stretches meet in one
task. There a suffix array of the different stretches brings equal windows together
and shows the first document of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm.hashing import Texts, mix, power_table, text_slices
from tripkit.llm.seen import bits_for_bytes, contains, seen_filter
from tripkit.llm.storage import bound_batches, stored
from tripkit.llm.suffixes import suffix_order

#: Bytes of an anchor.
GRAM = 24
#: Bytes of text that are hashed at once, few enough for a processor's cache to hold the hashes.
HASHED_BYTES = 100_000
#: Bytes of text for one suffix array; it may grow by the stretches of one anchor.
PORTION_BYTES = 50_000
#: An anchor with more bytes of different stretches is settled by the hashes of its windows.
LARGEST_SORT = 1_000_000
#: Bytes of stretches, with their numbers, that a task gathers before it packs them.
HELD_BYTES = 32_000_000
#: Bytes of text for each task that compares stretches.
TEXT_PER_TASK = 16_000_000
#: Bytes of stretches that are compared at once; their hashes take many times as much. The stretches of one anchor may exceed it.
COMPARED_BYTES = 2_000_000

_CODES = mix(np.arange(1_000, 1_256, dtype=np.uint64))


class Stretches(NamedTuple):
    """Runs of windows with a common anchor: text row, first window's start in the slice, number of windows, hashes."""

    owner: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def rolling_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which :func:`span_hashes` gets the hash of any span of the bytes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * power_table("up", len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray | slice, size: int) -> np.ndarray:
    """Hashes of the spans of `size` bytes from each start."""
    places = max(len(sums) - size, 0)
    if isinstance(start, slice):
        return mix((sums[size:] - sums[:places]) * power_table("down", len(sums))[:places])
    return mix((sums[start + size] - sums[start]) * power_table("down", len(sums))[start])


def anchored_stretches(texts: Texts, window: int) -> Stretches:
    """Cut each text's windows into runs that have the same anchor."""
    data, offsets = texts.data, texts.offsets
    places = len(data) - window + 1
    if places <= 0:
        return Stretches(*(np.zeros(0, dtype=np.int64) for _ in range(3)), *(np.zeros(0, dtype=np.uint64) for _ in range(2)))
    sums, down = rolling_sums(data), power_table("down", len(data))
    lowest = span_hashes(sums, slice(None), GRAM)
    width, span = window - GRAM + 1, 1
    while 2 * span <= width:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    lowest = np.minimum(lowest[:places], lowest[width - span : width - span + places])
    inside = np.arange(places) + window <= np.repeat(offsets[1:], np.diff(offsets))[:places]
    start = np.flatnonzero(np.append(True, (lowest[1:] != lowest[:-1]) | (inside[1:] != inside[:-1])))
    stop = np.append(start[1:], places)
    start, stop = start[inside[start]], stop[inside[start]]
    owner = np.searchsorted(offsets, start, side="right") - 1
    content = mix(mix((sums[stop + window - 1] - sums[start]) * down[start]) ^ lowest[start])
    return Stretches(owner, start, stop - start, lowest[start], content)


def first_holders(texts: list[bytes], holders: np.ndarray, window: int) -> list[np.ndarray]:
    """For every window of each text, the smallest holder of a text with the same window."""
    text = b"".join(texts)
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(texts)), lengths)
    order = np.array(suffix_order(text, window))
    order = order[order + window <= ends[owner[order]]]
    views = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, dtype=np.uint8), window)
    new = np.append(True, (views[order[1:]] != views[order[:-1]]).any(axis=1))
    lowest = np.minimum.reduceat(holders[owner[order]], np.flatnonzero(new))
    first = np.zeros(len(text), dtype=np.int64)
    first[order] = lowest[np.cumsum(new) - 1]
    return [first[end - length : end - window + 1] for end, length in zip(ends, lengths, strict=True)]


def holders_by_hash(texts: list[bytes], holders: np.ndarray, window: int) -> list[np.ndarray]:
    """The same as :func:`first_holders` in memory that stays small for any size: equal hashes stand for equal windows."""
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths)
    found = span_hashes(rolling_sums(np.frombuffer(b"".join(texts), dtype=np.uint8)), slice(None), window)
    sizes = lengths - window + 1
    starts = np.arange(sizes.sum()) + np.repeat(ends - lengths - np.cumsum(sizes) + sizes, sizes)
    owner = np.repeat(holders, sizes)
    _, number = np.unique(found[starts], return_inverse=True)
    lowest = np.full(number.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(lowest, number, owner)
    return np.split(lowest[number], np.cumsum(sizes)[:-1])


def _pieces(text: bytes, length: np.ndarray, chosen: np.ndarray) -> bytes:
    """The chosen pieces of a text that consists of pieces with these lengths."""
    if not text:
        return b""
    ends = np.cumsum(length)
    return b"".join([text[a:b] for a, b in zip((ends - length)[chosen].tolist(), ends[chosen].tolist(), strict=True)])


class Parts(NamedTuple):
    """Different stretches: hashes, smallest and largest holder, length, and the bytes of all, one after the other, or none."""

    anchor: np.ndarray
    content: np.ndarray
    first: np.ndarray
    last: np.ndarray
    length: np.ndarray
    text: bytes

    @classmethod
    def distinct(cls, anchor: np.ndarray, content: np.ndarray, first: np.ndarray, last: np.ndarray, length: np.ndarray, text: bytes) -> Parts:
        """Keep each stretch once, in the order of anchors."""
        order = np.lexsort((content, anchor))
        anchor, content = anchor[order], content[order]
        cuts = np.flatnonzero(np.append(True, (content[1:] != content[:-1]) | (anchor[1:] != anchor[:-1])))
        one = order[cuts]
        return cls(anchor[cuts], content[cuts], np.minimum.reduceat(first[order], cuts), np.maximum.reduceat(last[order], cuts), length[one], _pieces(text, length, one))

    def take(self, chosen: np.ndarray) -> Parts:
        return Parts(*(column[chosen] for column in self[:5]), _pieces(self.text, self.length, chosen))

    def slices(self, size: int) -> Iterator[Parts]:
        """Consecutive parts of about `size` bytes of text; an anchor's stretches stay together."""
        ends = np.cumsum(self.length)
        last_of_anchor = np.flatnonzero(np.append(self.anchor[1:] != self.anchor[:-1], True))
        portion = ends[last_of_anchor] // size
        stops = last_of_anchor[np.append(portion[1:] != portion[:-1], True)] + 1
        start = byte = 0
        for stop, end in zip(stops.tolist(), ends[stops - 1].tolist(), strict=True):
            yield Parts(*(column[start:stop] for column in self[:5]), self.text[byte:end])
            start, byte = stop, end

    def alone(self) -> np.ndarray:
        """Whether each stretch is the only one of its anchor; stretches are in the order of anchors."""
        new = np.append(True, self.anchor[1:] != self.anchor[:-1])
        return new & np.append(new[1:], True)

    def packed(self) -> bytes:
        # anchors ascend and most stretches have one holder, so differences are small
        numbers = (np.diff(self.anchor, prepend=np.uint64(0)), self.content, self.first, self.last - self.first, self.length)
        return zstandard.compress(b"".join([len(self.anchor).to_bytes(8, "little"), *(column.astype("<i8").tobytes() for column in numbers), self.text]), 6)

    @classmethod
    def unpacked(cls, packed: bytes) -> Parts:
        data = zstandard.decompress(packed)
        size = int.from_bytes(data[:8], "little")
        anchor, content, first, more, length = (np.frombuffer(data, dtype="<u8" if k < 2 else "<i8", count=size, offset=8 + 8 * size * k) for k in range(5))
        return cls(np.cumsum(anchor), content, first, first + more, length, data[8 + 40 * size :])

    @classmethod
    def joined(cls, several: list[Parts]) -> Parts:
        return cls.distinct(*(np.concatenate([parts[k] for parts in several]) for k in range(5)), b"".join([parts.text for parts in several]))


def may_share_windows(parts: Parts, window: int) -> np.ndarray:
    """Whether each stretch can have a window in common with a different stretch of its anchor.

    A window holds its anchor and half of the other bytes on one side of it. So if two
    stretches share a window, they also share the anchor with so many bytes before or after it.
    """
    more = (window - GRAM + 1) // 2
    begin, end = np.cumsum(parts.length) - parts.length, np.cumsum(parts.length)
    sums = rolling_sums(np.frombuffer(parts.text, dtype=np.uint8))
    owner = np.repeat(np.arange(len(parts.length)), parts.length)[: len(sums) - GRAM]
    at = np.flatnonzero(span_hashes(sums, slice(None), GRAM) == parts.anchor[owner])
    owner = owner[at]
    before, after = at - more >= begin[owner], at + GRAM + more <= end[owner]
    keys = np.concatenate([span_hashes(sums, at[before] - more, GRAM + more), ~span_hashes(sums, at[after], GRAM + more)])
    owner = np.concatenate([owner[before], owner[after]])
    order = np.lexsort((owner, keys))
    keys, owner = keys[order], owner[order]
    new = np.append(True, keys[1:] != keys[:-1])
    group = np.cumsum(new) - 1
    several = np.bincount(group, weights=np.append(False, (owner[1:] != owner[:-1]) & ~new[1:])) > 0
    shared = np.zeros(len(parts.length), dtype=bool)
    shared[owner[several[group]]] = True
    return shared


def passage_runs(parts: Parts, window: int, largest_sort: int = LARGEST_SORT) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(content, first window, windows, first holder) of what later holders must drop, for anchors with several stretches; parts are in the order of anchors."""
    varied = parts.take(np.flatnonzero(~parts.alone()))
    if len(varied.anchor):
        for some in varied.slices(COMPARED_BYTES):
            yield from _runs_of_varied(some, window, largest_sort)


def _runs_of_varied(varied: Parts, window: int, largest_sort: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    shared = may_share_windows(varied, window)
    plain = np.flatnonzero(~shared & (varied.first < varied.last))
    yield varied.content[plain], np.zeros(len(plain), dtype=np.int64), varied.length[plain] - window + 1, varied.first[plain]
    varied = varied.take(np.flatnonzero(shared))
    if not len(varied.anchor):
        return
    # an anchor's stretches stay together; a portion ends with the anchor that fills it
    ends = np.cumsum(varied.length)
    last_of_anchor = np.flatnonzero(np.append(varied.anchor[1:] != varied.anchor[:-1], True))
    portion = ends[last_of_anchor] // PORTION_BYTES
    large = np.diff(ends[last_of_anchor], prepend=0) > largest_sort
    # a large anchor is a portion of its own
    closes = np.append((portion[1:] != portion[:-1]) | large[1:] | large[:-1], True)
    stops = last_of_anchor[closes] + 1
    for start, stop, by_hash in zip([0, *stops[:-1].tolist()], stops.tolist(), large[closes].tolist(), strict=True):
        texts = [varied.text[b - n : b] for b, n in zip(ends[start:stop].tolist(), varied.length[start:stop].tolist(), strict=True)]
        firsts = (holders_by_hash if by_hash else first_holders)(texts, varied.first[start:stop], window)
        sizes = np.array([len(f) for f in firsts])
        first, owner = np.concatenate(firsts), np.repeat(np.arange(start, stop), sizes)
        cuts = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (owner[1:] != owner[:-1])))
        begins = np.cumsum(sizes) - sizes
        windows = np.diff(np.append(cuts, len(first)))
        lose = np.flatnonzero(first[cuts] < varied.last[owner[cuts]])
        cuts, windows = cuts[lose], windows[lose]
        yield varied.content[owner[cuts]], cuts - begins[owner[cuts] - start], windows, first[cuts]


def drop_repeated_passages(
    docs: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text", largest_sort: int = LARGEST_SORT
) -> DataFrame:
    """Remove every byte covered by a `window`-byte string that also starts in a document with a smaller id.

    Texts are taken as UTF-8, and strings are judged before anything is removed. The
    result has one row per input row: the id column, which must be of whole numbers,
    n_bytes, removed (an array of start and stop, neither overlapping nor touching)
    and kept (the remaining bytes, which may cut a character).

    A null text is empty. Rows that repeat an id don't affect each other; a null id
    counts as larger than all others. Other columns are ignored. An empty table gives
    no rows. `window` must be at least 24. An anchor with more than about `largest_sort`
    bytes of different surroundings is settled by hashes instead of a suffix array,
    which wouldn't fit in memory; the result is the same.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), F.coalesce(F.col(id_column).cast("long"), F.lit((1 << 63) - 1)).alias("rank"))

    def anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for texts in text_slices(batch.column(0), HASHED_BYTES):
            yield anchored_stretches(texts, window).anchor

    text_bytes = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    bits = bits_for_bytes(text_bytes)
    repeated = spark.sparkContext.broadcast(seen_filter(rows.select("text"), anchors, times=2, bits=bits))

    def suspects(column: pa.Array, wanted: Broadcast) -> Iterator[tuple[Texts, Stretches]]:
        for texts in text_slices(column, HASHED_BYTES):
            found = anchored_stretches(texts, window)
            chosen = contains(wanted.value, found.anchor)
            yield texts, Stretches(*(part[chosen] for part in found))

    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism, text_bytes // TEXT_PER_TASK)

    def by_anchor(wanted: Broadcast, with_text: bool) -> DataFrame:
        """Each different stretch of many documents once, packed and dealt to the task that settles its anchor."""

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            several: list[Parts] = []

            def packed() -> pa.RecordBatch:
                parts = Parts.joined(several)
                several.clear()
                task = (mix(parts.anchor) % np.uint64(tasks)).astype(np.int64)
                order = np.argsort(task, kind="stable")
                used, starts = np.unique(task[order], return_index=True)
                columns = pa.array(used, pa.int32()), pa.array([parts.take(chosen).packed() for chosen in np.split(order, starts[1:])], pa.binary())
                return pa.RecordBatch.from_arrays(list(columns), names=["task", "parts"])

            for batch in batches:
                ranks = batch.column(1).to_numpy()
                for texts, found in suspects(batch.column(0), wanted):
                    if not len(found.start):
                        continue
                    length, rank, text = found.windows + window - 1, ranks[texts.first + found.owner], b""
                    if with_text:
                        data = texts.data.tobytes()
                        text = b"".join([data[a:b] for a, b in zip(found.start.tolist(), (found.start + length).tolist(), strict=True)])
                    several.append(Parts(found.anchor, found.content, rank, rank, length, text))
                    if sum(len(parts.text) + 40 * len(parts.anchor) for parts in several) > HELD_BYTES:
                        yield packed()
            if several:
                yield packed()

        return rows.select("text", "rank").mapInArrow(pack, "task int, parts binary").repartitionById(tasks, "task")

    def gathered(batches: Iterator[pa.RecordBatch]) -> Parts | None:
        several = [Parts.unpacked(packed) for batch in batches for packed in batch.column(1).to_pylist()]
        return Parts.joined(several) if several else None

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What to drop where an anchor has one stretch; the anchors that have several."""
        parts = gathered(batches)
        if parts:
            alone = parts.alone()
            plain = np.flatnonzero(alone & (parts.first < parts.last))
            varied = np.unique(parts.anchor[~alone])
            for columns in ([None, parts.content[plain], parts.length[plain] - window + 1, parts.first[plain]], [varied, None, None, None]):
                size = max(len(column) for column in columns if column is not None)
                yield pa.RecordBatch.from_arrays([
                    pa.nulls(size, t) if column is None else pa.array(column.view(np.int64), pa.int64()).cast(t)
                    for column, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int64()), strict=True)
                ], names=["anchor", "content", "windows", "first"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = gathered(batches)
        if parts:
            for content, *numbers in passage_runs(parts, window, largest_sort):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(content.view(np.int64)), *(pa.array(n, t) for n, t in zip(numbers, (pa.int32(), pa.int32(), pa.int64()), strict=True))],
                    names=["content", "skip", "windows", "first"],
                )

    settled = stored(by_anchor(repeated, with_text=False).mapInArrow(settle, "anchor bigint, content bigint, windows int, first bigint"), "passages")
    several_stretches = settled.where("anchor IS NOT NULL").select("anchor")
    varied = spark.sparkContext.broadcast(seen_filter(several_stretches, lambda batch: iter([batch.column(0).to_numpy().view(np.uint64)]), times=1, bits=bits))
    runs = by_anchor(varied, with_text=True).mapInArrow(compare, "content bigint, skip int, windows int, first bigint")
    runs = stored(runs.union(settled.where("anchor IS NULL").select("content", F.lit(0).alias("skip"), "windows", "first")), "passage_runs")
    losing = spark.sparkContext.broadcast(seen_filter(runs.select("content"), lambda batch: iter([batch.column(0).to_numpy().view(np.uint64)]), times=1, bits=bits))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0), HASHED_BYTES):
                found = anchored_stretches(texts, window)
                chosen = contains(losing.value, found.content)
                found = Stretches(*(part[chosen] for part in found))
                row = texts.first + found.owner
                start = found.start - texts.offsets[found.owner]
                yield pa.RecordBatch.from_arrays([
                    pa.array(found.content.view(np.int64)), batch.column(1).take(pa.array(row)), pa.array(batch.column(2).to_numpy()[row] << 32 | start),
                ], names=["content", "rank", "place"])

    # half of the text's hash keeps rows apart that share an id; with a start or a span it fills one number
    text_hash = F.xxhash64("text").bitwiseAND((1 << 31) - 1)
    held = rows.select("text", "rank", text_hash).mapInArrow(places, "content bigint, rank bigint, place bigint")
    begin = F.col("place").bitwiseAND((1 << 32) - 1) + F.col("skip")
    span = F.shiftleft(begin, 32).bitwiseOR(begin + F.col("windows") + window - 1)
    dropped = held.join(runs, "content").where("first < rank").select("rank", F.shiftright("place", 32).alias("text_hash"), span.alias("span"))
    dropped = dropped.groupBy("rank", "text_hash").agg(F.collect_list("span").alias("spans"))

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, spans, strict=True):
            data = text.as_py().encode()
            if not found.is_valid:
                out.append({"n_bytes": len(data), "removed": [], "kept": data})
                continue
            change = np.zeros(len(data) + 1, dtype=np.int64)
            span = found.values.to_numpy()
            np.add.at(change, span >> 32, 1)
            np.add.at(change, span & ((1 << 32) - 1), -1)
            gone = np.cumsum(change)[:-1] > 0
            edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
            out.append({"n_bytes": len(data), "removed": [{"start": a, "stop": b} for a, b in edges.tolist()], "kept": np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), ("kept", pa.binary())]))

    cut_text = F.arrow_udf(cut, "struct<n_bytes:bigint,removed:array<struct<start:bigint,stop:bigint>>,kept:binary>")
    result = rows.withColumn("text_hash", text_hash).join(dropped, ["rank", "text_hash"], "left")
    return result.select(F.col("id").alias(id_column), cut_text("text", "spans").alias("cut")).select(id_column, "cut.*")
