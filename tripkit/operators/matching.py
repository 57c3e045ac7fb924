"""Joins of events in time: the next event after a moment, and the longest overlap with another interval."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.columns import hour_start, seconds

#: Intervals that a task compares together, about.
PORTION = 100_000


def join_next(left: DataFrame, right: DataFrame, by: Sequence[str], at: str, order: Sequence[str] = (), name: str = "next") -> DataFrame:
    """Attach to each left row, as struct `name`, the first right row with equal `by` whose `at` is not earlier.

    Both frames have the columns `by` and `at`; `order` are columns of `right` that
    decide between rows of the same moment. Left rows with a null key or time, or
    with nothing after them, get null.

    The events of both sides are merged hour by hour, so a busy key is spread over
    many tasks. One row per key and hour carries over what comes first after it. Both
    frames are read twice and should be stored.
    """
    l, r = (F.struct(*(f"`{c}`" for c in frame.columns)) for frame in (left, right))
    keyed = [frame.select(*by, F.col(at).alias("_at"), *columns) for frame, columns in (
        (left, (l.alias("_left"), F.lit(None).cast(right.select(r).schema[0].dataType).alias("_right"))),
        (right.dropna(subset=[*by, at]), (F.lit(None).cast(left.select(l).schema[0].dataType).alias("_left"), r.alias("_right"))),
    )]
    events = keyed[0].union(keyed[1]).withColumn("_hour", hour_start("_at"))
    backwards = [F.col("_at").desc(), F.col("_right").isNull(), *(F.col(f"_right.{c}").desc_nulls_first() for c in order)]
    so_far = Window.partitionBy(*by, "_hour").orderBy(*backwards).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = events.withColumn("_same_hour", F.last("_right", ignorenulls=True).over(so_far)).where("_left is not null")

    first = F.min_by("_right", F.when(F.col("_right").isNotNull(), F.struct("_at", *(F.struct(F.col(f"_right.{c}").isNull(), f"_right.{c}") for c in order))))
    later_hours = Window.partitionBy(*by).orderBy(F.col("_hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy(*by, "_hour").agg(first.alias("_first"))
    hours = hours.select(*by, "_hour", F.last("_first", ignorenulls=True).over(later_hours).alias("_later"))
    found = F.when(F.col("_at").isNotNull(), F.coalesce("_same_hour", "_later"))
    return merged.join(hours, [*by, "_hour"], "left").select("_left.*", found.alias(name))


def longest_overlaps(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each interval, the other one that it overlaps longest, and for how long.

    Starts ascend. Of equally long overlaps the first in this order counts; where
    there is none, the length is 0 or less and the other one has no meaning.
    """
    n = len(start)
    place = np.arange(n)
    # of those that start before: the first that lasts as long as any of them, or to this one's end
    latest = np.maximum.accumulate(end)
    until = np.minimum(end, np.append(start[:1], latest[:-1]))
    best, other = until - start, np.searchsorted(latest, until)
    # of those that start later: the first that outlasts this one, and the longest that doesn't; halves of ever larger blocks are compared
    _, end_rank = np.unique(end, return_inverse=True)
    by_length = np.lexsort((-place, end - start))
    length_rank = np.empty(n, dtype=np.int64)
    length_rank[by_length] = place
    outlasting, longest = np.full(n, n), np.full(n, -1)
    size = 1
    while size < n:
        block, late = place // (2 * size), place // size % 2 == 1
        key = block * n + end_rank
        right = np.flatnonzero(late)
        right = right[np.argsort(key[right])]
        left = np.flatnonzero(~late)
        cut = np.searchsorted(key[right], key[left])
        first = np.append(np.minimum.accumulate(right[::-1])[::-1], n)[cut]
        outlasting[left] = np.minimum(outlasting[left], np.where(first // (2 * size) == block[left], first, n))
        top = np.append(-1, np.maximum.accumulate(block[right] * n + length_rank[right]))[cut]
        longest[left] = np.maximum(longest[left], np.where(top // n == block[left], top % n, -1))
        size *= 2
    for found, candidate in ((outlasting < n, np.minimum(outlasting, n - 1)), (longest >= 0, by_length[longest])):
        shared = np.where(found, np.minimum(end, end[candidate]) - start[candidate], 0)
        better = (shared > best) | ((shared == best) & (candidate < other))
        best, other = np.where(better, shared, best), np.where(better, candidate, other)
    return best, other


def longest_overlapping(rows: DataFrame, by: Sequence[str], start: str, end: str, identity: Sequence[str]) -> DataFrame:
    """Each row's partner: the other row with equal `by` whose time from `start` up to `end` it shares longest.

    Returns the `identity` columns, those of the partner with the prefix partner_, and
    shared_seconds; rows without a partner are left out. `identity` tells rows apart;
    of equally long overlaps the one that starts first counts, then the one with the
    smallest `identity`. Rows with nulls in `by`, or that don't end after they start,
    have no partner.

    Rows meet in every hour that they touch, so a busy key is spread over many tasks,
    and no pairs are formed: each hour's best partners are found by sorting.
    """
    spark = rows.sparkSession
    timed = rows.dropna(subset=list(by)).where(F.col(end) > F.col(start)).select(*by, *identity, seconds(start).alias("_start"), seconds(end).alias("_end"))
    hours = F.sequence(F.floor(F.col("_start") / 3600), F.floor((F.col("_end") - 1) / 3600))
    entries = timed.withColumn("_hour", F.explode(hours)).withColumn("_group", F.xxhash64(*by, "_hour")).drop("_hour")
    names = [*identity, *(f"partner_{name}" for name in identity)]
    types = {field.name: field.dataType.simpleString() for field in rows.schema}
    schema = ", ".join([*(f"`{name}` {types[name.removeprefix('partner_')]}" for name in names), "shared_seconds bigint", "_partner_start bigint"])
    order = [(name, "ascending") for name in ("_group", *by, "_start", *identity)]

    def partners(table: pa.Table) -> pa.Table:
        table = table.sort_by(order).combine_chunks()
        keys = [table[name].combine_chunks().dictionary_encode().indices.to_numpy() for name in ("_group", *by)]
        group = np.cumsum(np.append(0, np.any([np.diff(key) != 0 for key in keys], axis=0)))
        begin, stop = table["_start"].to_numpy(), table["_end"].to_numpy()
        # groups follow each other in time without touching
        shift = group * (stop.max() - begin.min() + 1)
        shared, other = longest_overlaps(begin + shift, stop + shift)
        found = np.flatnonzero(shared > 0)
        own, partner = table.select(list(identity)).take(pa.array(found)), table.select([*identity, "_start"]).take(pa.array(other[found]))
        return pa.Table.from_arrays([*own.columns, *partner.columns[:-1], pa.chunked_array([pa.array(shared[found])]), partner.columns[-1]], names=[*names, "shared_seconds", "_partner_start"])

    portions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + timed.count() // PORTION)
    found = entries.groupBy(F.pmod("_group", F.lit(portions))).applyInArrow(partners, schema)
    partner = [f"partner_{name}" for name in identity]
    best = F.min_by(F.struct(*partner, "shared_seconds"), F.struct(-F.col("shared_seconds"), "_partner_start", *partner))
    return found.groupBy(*identity).agg(best.alias("_best")).select(*identity, "_best.*")
