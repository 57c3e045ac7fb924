"""Group documents whose sets of word n-grams are alike by Jaccard similarity.

The range of hash values is cut into a few more parts than two similar sets can
have different n-grams, so some parts are equal in both. Documents are joined on
the hashes of parts that hold several n-grams, which unrelated texts hardly ever
share, however many there are; parts that occur in one document only aren't
shipped at all. Documents that the join connects are compared in bounded blocks,
where length, positional and suffix filters leave few pairs to verify, each once.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.llm.components import connected_components
from tripkit.llm.hashing import distinct_per_text, mix, ngram_hashes, text_slices, word_hashes
from tripkit.llm.seen import bits_for_words, contains, seen_filter
from tripkit.llm.storage import bound_batches, stored

#: An n-gram found in so many documents of one Arrow batch is common.
COMMON = 8
#: Counters for the n-grams of one Arrow batch.
COUNTERS = 1 << 22
#: N-grams in a block of documents that are compared with each other.
BLOCK_NGRAMS = 2_000_000
#: Ranges of the n-gram order that the suffix filter counts separately.
RANGES = 16


def _sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct n-gram hashes of consecutive texts: the first text's row, all hashes, where each text's start."""
    for texts in text_slices(column):
        yield texts.first, *distinct_per_text(*ngram_hashes(*word_hashes(texts), words))


def _signatures(hashes: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """A 128-bit fingerprint of each set."""
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(salt)))]) for salt in (0, 0x5851F42D4C957F2D)]
    parts = np.stack([s[bounds[1:]] - s[bounds[:-1]] for s in sums], axis=1)
    return [row.tobytes() for row in parts]


class SetParts:
    """Cuts sets of n-gram hashes into parts, of which any two similar sets have one in common.

    An n-gram that one of two sets lacks changes one part. With more parts than such
    n-grams, some parts are equal. Sets are cut alike when their sizes are in one band.
    """

    def __init__(self, least: Fraction):
        self.least = least
        steps = np.arange(0, 40, -3 * np.log(float(least))) if least < 1 else np.zeros(1)
        self.edges = np.append(np.unique(np.ceil(np.exp(steps))), 1 << 60).astype(np.int64)
        most = self._different(np.minimum(self.edges[1:] - 1, 1 << 31))
        # the more parts, the more of those with few n-grams can be left out
        self.parts = np.minimum(1 + most + (most + 4) // 5, (1 << 31) - 1)

    def _different(self, sizes: np.ndarray) -> np.ndarray:
        """N-grams that only one of two similar sets has, at most."""
        return sizes * (self.least.denominator - self.least.numerator) // self.least.numerator

    def keys(self, hashes: np.ndarray, bounds: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the parts to be joined on, and the set of each; n-grams ascend in each set, and `common` marks frequent ones."""
        sizes = np.diff(bounds)
        band = np.searchsorted(self.edges, sizes, side="right") - 1
        largest = sizes * self.least.denominator // self.least.numerator
        # a set whose larger partners can be in the next band is also cut as they are
        found = [self._band_keys(hashes, bounds, common, np.flatnonzero(sizes), band)]
        found.append(self._band_keys(hashes, bounds, common, np.flatnonzero((sizes > 0) & (largest >= self.edges[band + 1])), band + 1))
        return np.concatenate([keys for keys, _ in found]), np.concatenate([owner for _, owner in found])

    def _band_keys(self, hashes: np.ndarray, bounds: np.ndarray, common: np.ndarray, chosen: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(chosen):
            return np.zeros(0, dtype=np.uint64), chosen
        sizes, band = np.diff(bounds)[chosen], band[chosen]
        at = np.arange(sizes.sum()) + np.repeat(bounds[chosen] - np.cumsum(sizes) + sizes, sizes)
        owner, hashes, common = np.repeat(np.arange(len(chosen)), sizes), hashes[at], common[at]
        part = (hashes >> np.uint64(32)) * self.parts[band].astype(np.uint64)[owner] >> np.uint64(32)
        start = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])))
        # parts with many n-grams come first, above all with rare ones
        weight = np.add.reduceat(np.where(common, 1, 16), start)
        owner, place = owner[start], mix(part[start] << np.uint64(32) | band[owner[start]].astype(np.uint64))
        keys = mix(np.add.reduceat(mix(hashes), start) ^ place)
        order = np.lexsort((keys, -weight, owner))
        first = np.searchsorted(owner, np.arange(len(chosen)))
        needed = self._different(sizes) + 1
        used = order[np.arange(len(order)) - first[owner] < needed[owner]]
        # sets with too few filled parts may have only empty ones in common
        short = np.flatnonzero(np.diff(np.append(first, len(owner))) < needed)
        return np.concatenate([keys[used], mix(~band[short].astype(np.uint64))]), chosen[np.concatenate([owner[used], short])]


def _id_hashes(column: pa.Array) -> np.ndarray:
    return mix(column.to_numpy().view(np.uint64))


class SetBlock:
    """Sets of n-grams to be compared, each put in order from n-grams that are rare here to common ones."""

    def __init__(self, sets: list[np.ndarray], least: Fraction):
        self.least = least
        self.sizes = np.array([len(s) for s in sets])
        self.bounds = np.concatenate([[0], np.cumsum(self.sizes)])
        _, tokens, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(counts), dtype=np.int64)
        rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        tokens = rank[tokens]
        self.tokens = tokens[np.lexsort((tokens, np.repeat(np.arange(len(sets)), self.sizes)))]
        needed = -(-self.sizes * least.numerator // least.denominator)
        self.prefixes = self.sizes - needed + 1
        owner = np.repeat(np.arange(len(sets)), self.prefixes)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(self.prefixes) - self.prefixes, self.prefixes)
        tokens = self.tokens[self.bounds[owner] + place]
        order = np.argsort(tokens, kind="stable")
        self.index_owner, self.index_place = owner[order], place[order]
        self.index_bounds = np.searchsorted(tokens[order], np.arange(self.tokens.max() + 2))
        # how many n-grams of each set fall into each range of hash values, which all sets share
        cell = np.repeat(np.arange(len(sets)), self.sizes) * RANGES + self.tokens % RANGES
        self.ranges = np.bincount(cell, minlength=len(sets) * RANGES).reshape(-1, RANGES)
        self.first_hit = np.full(len(sets), -1)
        self.marked = np.zeros(self.tokens.max() + 1, dtype=bool)

    def _overlap_needed(self, size: int, others: np.ndarray) -> np.ndarray:
        share = self.least / (1 + self.least)
        return -(-(size + others) * share.numerator // share.denominator)

    def similar(self, x: int, skip: np.ndarray) -> np.ndarray:
        """The sets similar to set x, except those that `skip` marks."""
        mine = self.tokens[self.bounds[x] : self.bounds[x + 1]]
        slices = [(self.index_bounds[t], self.index_bounds[t + 1]) for t in mine[: self.prefixes[x]]]
        hits = np.concatenate([np.arange(a, b) for a, b in slices])
        place = np.repeat(np.arange(len(slices)), [b - a for a, b in slices])
        usable = ~skip[self.index_owner[hits]]
        hits, place = hits[usable], place[usable]
        # written backwards, the first n-gram in common is what remains
        self.first_hit[self.index_owner[hits[::-1]]] = np.arange(len(hits))[::-1]
        others = np.flatnonzero(self.first_hit >= 0)
        first = self.first_hit[others]
        self.first_hit[others] = -1
        sizes, size = self.sizes[others], self.sizes[x]
        needed = self._overlap_needed(size, sizes)
        # length: the smaller set must be able to hold the overlap
        fits = np.minimum(size, sizes) >= needed
        # position: after the first n-gram in common, what is left of both must suffice
        fits &= 1 + np.minimum(size - place[first] - 1, sizes - self.index_place[hits[first]] - 1) >= needed
        others, needed = others[fits], needed[fits]
        # suffix: differing counts in any range are n-grams that one of the two lacks
        apart = np.abs(self.ranges[others] - self.ranges[x]).sum(axis=1)
        fits = apart <= size + self.sizes[others] - 2 * needed
        others, needed = others[fits], needed[fits]
        if not len(others):
            return others
        self.marked[mine] = True
        sizes = self.sizes[others]
        ends = np.cumsum(sizes)
        where = np.arange(ends[-1]) + np.repeat(self.bounds[others] - ends + sizes, sizes)
        shared = np.add.reduceat(self.marked[self.tokens[where]], ends - sizes, dtype=np.int64)
        self.marked[mine] = False
        return others[shared >= needed]


def similar_groups(sets: list[np.ndarray], sides: np.ndarray, least: Fraction) -> np.ndarray:
    """Group sets linked directly or through others; returns the first set of each one's group.

    Sets of different sides are compared, or all sets if there is one side. A pair
    already in one group isn't looked at again.
    """
    block = SetBlock(sets, least)
    group = np.arange(len(sets))
    crossing = len(np.unique(sides)) > 1
    for x in range(len(sets)):
        skip = group == group[x]
        if crossing:
            skip |= sides == sides[x]
        found = block.similar(x, skip)
        if len(found):
            merged = np.unique(np.append(group[found], group[x]))
            group[np.isin(group, merged)] = merged[0]
    return group


def sets_that_meet(postings: DataFrame) -> DataFrame:
    """Link each set to the smallest one that has a part in common with it; `postings` has one row (set, key) per part.

    In a large corpus nearly all postings get past the filter of repeated parts, so
    they are short and shuffled once.
    """
    lowest = F.min("set").over(Window.partitionBy("key"))
    return postings.withColumn("other", lowest).where("set <> other").select("set", "other").distinct()


def similar_documents(docs: DataFrame, words: int = 5, least_similarity: float = 0.8, most_filter_bits: int = 1 << 29, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Put documents into one group when a chain of similar documents connects them.

    A document's set holds its distinct runs of `words` words, or its whole word
    sequence if that is shorter; case of A-Z doesn't count. Two documents are
    similar when the sets' intersection has at least `least_similarity` of their
    union. The result has one row per input row: the id column, n_shingles (the
    set's size) and component_id, the smallest id in the group.

    Null texts and texts without words have an empty set and a group of their own.
    Rows that repeat an id are compared each by its own text and share their links. Other columns are
    ignored. An empty table gives no rows. The filter of parts of sets
    that occur more than once grows with the texts up to `most_filter_bits`; beyond
    that more of them are shuffled and the result stays the same.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    least = Fraction(least_similarity).limit_denominator(10_000)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    set_parts = SetParts(least)

    def common_ngrams(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        found = [hashes for _, hashes, _ in _sets(batch.column(0), words)]
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for hashes in found:
            counts += np.bincount((hashes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        often = [hashes[counts[(hashes % np.uint64(COUNTERS)).astype(np.int64)] >= COMMON] for hashes in found]
        values, counts = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *often]), return_counts=True)
        yield values[counts >= COMMON]

    common = spark.sparkContext.broadcast(seen_filter(texts.select("text"), common_ngrams, times=1, bits=1 << 24))

    def all_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, hashes, bounds in _sets(batch.column(0), words):
            yield set_parts.keys(hashes, bounds, contains(common.value, hashes))[0]

    repeated = spark.sparkContext.broadcast(seen_filter(texts.select("text"), all_keys, times=2, bits=bits_for_words(texts.select("text"), most_filter_bits)))
    id_type = docs.schema[id_column].dataType.simpleString()

    def repeated_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in _sets(batch.column(1), words):
                sizes = np.diff(bounds)
                keys, owner = set_parts.keys(hashes, bounds, contains(common.value, hashes))
                used = contains(repeated.value, keys)
                keys, owner = keys[used], owner[used]
                order = np.argsort(owner, kind="stable")
                cuts = np.searchsorted(owner[order], np.arange(len(sizes) + 1))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(sizes)), pa.array(_signatures(hashes, bounds), pa.binary()), pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(keys[order].view(np.int64))),
                ], names=["id", "signature", "size", "parts"])

    sets = stored(texts.mapInArrow(repeated_parts, f"id {id_type}, signature binary, size bigint, parts array<bigint>"), "ngram_parts")
    filled = sets.where("size > 0")
    # equal sets need no comparison: the smallest id stands for them
    classes = stored(filled.groupBy("signature").agg(F.min("id").alias("member"), F.first("size").alias("size")), "ngram_sets")

    met = sets_that_meet(filled.select(F.xxhash64("signature").alias("set"), F.explode("parts").alias("key")))
    named = classes.select(F.xxhash64("signature").alias("set"), "member")
    edges = met.join(named, "set").select(F.col("member").alias("a"), F.col("other").alias("set")).join(named, "set").select("a", F.col("member").alias("b"))
    met_groups = connected_components(edges)
    members = met_groups.union(met_groups.select("component", "component").distinct())

    # one task compares two blocks of a group at most
    members = members.join(classes, F.col("node") == F.col("member"))
    blocks = members.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_NGRAMS).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("signature"), F.col("blocks")).cast("int")
    members = members.join(blocks, "component").withColumn("side", mine)
    members = members.select("component", "member", "signature", "side", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("opposite"))
    members = stored(members, "ngram_blocks")
    compared = spark.sparkContext.broadcast(seen_filter(members.select(F.xxhash64("member")), lambda batch: iter([_id_hashes(batch.column(0))]), times=1, bits=1 << 26))

    def chosen_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The whole sets of documents that have someone to be compared with."""
        for batch in batches:
            batch = batch.filter(pa.array(contains(compared.value, _id_hashes(batch.column(2)))))
            for first, hashes, bounds in _sets(batch.column(1), words):
                signatures = _signatures(hashes, bounds)
                ngrams = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(ngrams)), pa.array(signatures, pa.binary()), pa.array(ngrams, pa.binary())], names=["member", "signature", "ngrams"])

    def link(block: pa.Table) -> pa.Table:
        ngrams = [np.frombuffer(value, dtype=np.uint64) for value in block["ngrams"].to_pylist()]
        group = similar_groups(ngrams, block["side"].to_numpy(), least)
        linked = np.flatnonzero(group != np.arange(len(group)))
        return pa.table([block["member"].take(linked), block["member"].take(group[linked])], names=["a", "b"])

    whole_sets = texts.select("id", "text", F.xxhash64("id")).mapInArrow(chosen_sets, f"member {id_type}, signature binary, ngrams binary")
    compared_sets = members.join(whole_sets, ["member", "signature"]).select(
        "component", F.least("side", "opposite").alias("low"), F.greatest("side", "opposite").alias("high"), "member", "side", "ngrams",
    )
    links = compared_sets.groupBy("component", "low", "high").applyInArrow(link, f"a {id_type}, b {id_type}")
    groups = connected_components(links)
    named = classes.join(groups, F.col("member") == F.col("node"), "left").select("signature", F.coalesce("component", "member").alias("component"))
    return sets.join(named, "signature", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"),
    )
