"""Find stretches of a text that repeat themselves over and over, and cut each down to its first period.

The dictionary of basic factors gives every stretch of 1, 2, 4, 8, ... words a
number, equal for equal stretches of one text. Where a stretch occurs again
within a few times its own length, the distance between the two is a possible
period: such occurrences lie in arithmetic progressions, so there are few that
differ. Comparing numbers from long stretches to short ones shows how far each
period reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm.storage import bound_batches

#: Words of texts that are searched together; a longer text is searched alone.
SLICE_WORDS = 100_000
#: Pairs of occurrences that are extended together.
PAIRS = 500_000


def _numbered(keys: np.ndarray, places: np.ndarray, size: int) -> tuple[np.ndarray, int]:
    """Numbers for `size` + 1 places: equal below the returned limit for equal keys that occur at several of `places`, and unique from there on."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = counts > 1
    limit = int(repeated.sum())
    numbers = limit + np.arange(size + 1)
    again = repeated[inverse]
    numbers[places[again]] = (np.cumsum(repeated) - 1)[inverse[again]]
    return numbers, limit


def basic_factors(symbols: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """The numbers of all stretches of 1, 2, 4, ... symbols, as long as any occurs twice."""
    size = len(symbols)
    levels = [_numbered(symbols, np.arange(size), size)]
    while levels[-1][1]:
        numbers, limit = levels[-1]
        half = 1 << (len(levels) - 1)
        places = np.flatnonzero((numbers[:-half] < limit) & (numbers[half:] < limit))
        levels.append(_numbered(numbers[places] * limit + numbers[places + half], places, size))
    return levels[:-1]


def _reach(levels: list[tuple[np.ndarray, int]], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many symbols before, and how many from, two different places on are equal."""
    before, after = np.zeros_like(left), np.zeros_like(left)
    for level in reversed(range(len(levels))):
        numbers, length = levels[level][0], 1 << level
        after += length * (numbers[left + after] == numbers[right + after])
        ends = left - before
        back = np.maximum(ends - length, 0)
        before += length * ((ends >= length) & (numbers[back] == numbers[back + right - left]))
    return before, after


def periodic_runs(symbols: np.ndarray, least_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, in the order of starts and periods.

    A run has at least `least_length` symbols and twice its period, and neither
    neighbour continues it. A period of 2 to 4 times a factor's length shows in any
    factor that starts in the run's first part, so every `length`-th place is enough.
    """
    size = len(symbols)
    levels = basic_factors(symbols)
    found = [np.zeros((3, 0), dtype=np.int64)]
    for level, (numbers, limit) in enumerate(levels):
        length = 1 << level
        repeated = np.flatnonzero(numbers < limit)
        keys = np.sort(numbers[repeated] * (size + 1) + repeated)
        places = repeated[repeated % length == 0]
        own = numbers[places] * (size + 1)
        first = np.searchsorted(keys, own + np.minimum(places + (2 * length if level else 1), size))
        counts = np.searchsorted(keys, own + np.minimum(places + 4 * length, size)) - first
        places, first, counts = (column[counts > 0] for column in (places, first, counts))
        portion = np.cumsum(counts) // PAIRS
        for cut in np.split(np.arange(len(places)), np.flatnonzero(np.diff(portion)) + 1):
            n = counts[cut]
            one = np.repeat(places[cut], n)
            other = keys[np.repeat(first[cut] - np.cumsum(n) + n, n) + np.arange(n.sum())] % (size + 1)
            before, after = _reach(levels, one, other)
            period = other - one
            whole = period + before + after >= np.maximum(least_length, 2 * period)
            found.append(np.unique(np.stack([one - before, other + after, period])[:, whole], axis=1))
    start, end, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(start)]
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def _collapsed(words: pa.ListArray, least_words: int) -> pa.RecordBatch:
    """Number of words, runs and remaining text of each row of words."""
    parents, flat = pc.list_parent_indices(words), words.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    rows, flat = parents.filter(full).to_numpy(), flat.filter(full)
    bounds = np.searchsorted(rows, np.arange(len(words) + 1))
    symbols = flat.dictionary_encode().indices.to_numpy().astype(np.int64)
    start, length, period = periodic_runs(symbols * len(words) + rows, least_words)
    change = np.zeros(len(rows) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    kept_bounds = np.append(0, np.cumsum(kept))[bounds]
    owner = rows[start]
    runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start - bounds[owner], length, period)], names=["start", "length", "period"])
    text = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_bounds, pa.int32()), flat.filter(pa.array(kept))), " ")
    run_bounds = np.searchsorted(owner, np.arange(len(words) + 1))
    return pa.RecordBatch.from_arrays([pa.array(np.diff(bounds), pa.int64()), pa.ListArray.from_arrays(pa.array(run_bounds, pa.int32()), runs), text], names=["n_words", "runs", "text"])


def collapse_repeats(docs: DataFrame, least_words: int = 12, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find all runs of periodically repeated words, and keep only the first period of each.

    A run is a stretch of at least `least_words` words, and of two periods, in which
    words a period apart are equal; no neighbouring word continues it. Words are
    parted by white space and compared exactly. The result has one row per input
    row: the id column, n_words, runs (an array of start, length and smallest
    period, in words and in this order) and text (the remaining words, joined by
    single spaces). A word goes if any run holds it after that run's first period.

    A null or empty text has no words. Rows that repeat an id are judged one by one.
    Other columns are ignored, and an empty table gives no rows.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pc.ascii_split_whitespace(batch.column(1))
            portion = np.cumsum(pc.list_value_length(words).to_numpy()) // SLICE_WORDS
            cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(words)]
            for a, b in zip(cuts, cuts[1:]):
                found = _collapsed(words.slice(a, b - a), least_words)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), *found.columns], names=["id", *found.schema.names])

    out = rows.mapInArrow(collapse, f"id {id_type}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string")
    return out.withColumnRenamed("id", id_column)
