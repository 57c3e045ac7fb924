"""Find benchmark passages in training documents, changed words included.

Spaced seeds are masks such as 1101011 laid over the words: a hash takes in the
words under a 1 and ignores the others, so a substituted word under a 0 does no
harm. Hashes of benchmark items go into a Bloom filter of fixed size; documents
are scanned against it, and only hits are joined with the benchmark. Around each
hit the words of document and item are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm.hashing import SPACE_AND_PUNCTUATION, mix, text_slices, word_hashes
from tripkit.llm.seen import contains, seen_filter
from tripkit.llm.storage import bound_batches, stored

MASKS = ("1110111", "11011011", "110100111", "1100101011")

_FACTOR = np.uint64(0x9FB21C651E98DF25)


def seed_hashes(words: np.ndarray, bounds: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash the words under the ones of a mask at every place where it fits into a text; also return the places."""
    places = len(words) - len(mask) + 1
    if places <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    total = np.full(places, int(mask, 2) + 2 ** len(mask), dtype=np.uint64)
    for k, bit in enumerate(mask):
        if bit == "1":
            total = total * _FACTOR + words[k : k + places]
    ends = np.repeat(bounds[1:], np.diff(bounds))[:places]
    fits = np.flatnonzero(np.arange(places) + len(mask) <= ends)
    return mix(total[fits]), fits


def _longest_match(document: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """The best stretch of equal words when the item's first word lies at `shift`: first word, words, equal words.

    An equal word counts 1 and a different one -1.
    """
    first = max(0, -shift)
    size = min(len(item), len(document) - shift) - first
    if size <= 0:
        return 0, 0, 0
    equal = document[shift + first : shift + first + size] == item[first : first + size]
    sums = np.concatenate([[0], np.cumsum(np.where(equal, 1, -1))])
    gains = sums - np.minimum.accumulate(sums)
    end = int(np.argmax(gains))
    start = int(np.argmin(sums[: end + 1]))
    return shift + first + start, end - start, int(equal[start:end].sum())


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.6, enough_words: int = 13, least_words: int = 5, masks: Sequence[str] = MASKS, filter_bits: int = 1 << 24, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """List the documents that hold a benchmark item, or a good part of one.

    Words are compared without case and without ASCII punctuation. A document
    overlaps with an item when a stretch of it has `enough_words` words in common
    with the item at the same places, or `least_share` of the item's words if that
    is less. The result has one row per document and item: both ids, first_word
    (where the stretch starts in the document), n_words (its length),
    matched_words and item_words.

    Items of fewer than `least_words` words are too short to be evidence and match
    nothing, as do null and empty texts. Items shorter than a mask are looked up by
    all of their words. Rows that repeat an id give one row, for the best stretch;
    a null id counts as an id.
    Other columns are ignored. An empty table on either side gives no rows.
    """
    spark = docs.sparkSession
    bound_batches(spark)

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(pc.utf8_lower(batch.column(1))):
                words, bounds = word_hashes(texts, SPACE_AND_PUNCTUATION)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(words.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(lists)), lists], names=["item", "item_hashes"])

    item_type = benchmark.schema[item_column].dataType.simpleString()
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text")).mapInArrow(words_of, f"item {item_type}, item_hashes array<bigint>")
    items = stored(items.where(F.size("item_hashes") >= least_words), "benchmark_items")
    span = max(map(len, masks))
    short = items.where(F.size("item_hashes") < span).select(F.size("item_hashes").alias("n")).distinct().collect()
    seeds = [*masks, *("1" * row["n"] for row in short)]
    reach = items.agg(F.max(F.size("item_hashes"))).first()[0] or 0

    def item_seeds(hashes: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for value in hashes:
            words = np.array(value.as_py(), dtype=np.int64).view(np.uint64)
            usable = [mask for mask in seeds if "0" in mask or len(mask) == len(words)]
            found = [seed_hashes(words, np.array([0, len(words)]), mask) for mask in usable]
            yield np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def seed_rows(hashes: pa.Array) -> pa.Array:
        rows = [[{"seed": s, "item_word": w} for s, w in zip(h.view(np.int64).tolist(), places.tolist(), strict=True)] for h, places in item_seeds(hashes)]
        return pa.array(rows, pa.list_(pa.struct([("seed", pa.int64()), ("item_word", pa.int32())])))

    known = spark.sparkContext.broadcast(seen_filter(items.select("item_hashes"), lambda batch: (h for h, _ in item_seeds(batch.column(0))), times=1, bits=filter_bits))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The parts of documents around hits, with the words that may belong to an item."""
        for batch in batches:
            rows = []
            for texts in text_slices(pc.utf8_lower(batch.column(1))):
                words, bounds = word_hashes(texts, SPACE_AND_PUNCTUATION)
                found = [(hashes[maybe], places[maybe]) for hashes, places in (seed_hashes(words, bounds, mask) for mask in seeds) if len(maybe := np.flatnonzero(contains(known.value, hashes)))]
                if not found:
                    continue
                hashes, places = (np.concatenate(part) for part in zip(*found, strict=True))
                order = np.argsort(places, kind="stable")
                hashes, places = hashes[order], places[order]
                owner = np.searchsorted(bounds, places, side="right") - 1
                cuts = np.flatnonzero((np.diff(owner) > 0) | (np.diff(places) > reach)) + 1
                for part in np.split(np.arange(len(places)), cuts):
                    text = owner[part[0]]
                    first = max(int(places[part[0]]) - reach, int(bounds[text]))
                    last = min(int(places[part[-1]]) + span + reach, int(bounds[text + 1]))
                    rows.append((
                        batch.column(0)[texts.first + int(text)].as_py(), first - int(bounds[text]), words[first:last].view(np.int64),
                        [{"seed": s, "word": w} for s, w in zip(hashes[part].view(np.int64).tolist(), (places[part] - first).tolist(), strict=True)],
                    ))
            if rows:
                kinds = (batch.schema.field(0).type, pa.int32(), pa.list_(pa.int64()), pa.list_(pa.struct([("seed", pa.int64()), ("word", pa.int32())])))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=["id", "start", "hashes", "hits"])

    id_type = docs.schema[id_column].dataType.simpleString()
    parts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(scan, f"id {id_type}, start int, hashes array<bigint>, hits array<struct<seed:bigint,word:int>>")
    parts = stored(parts.withColumn("part", F.xxhash64("id", "start", "hashes")), "benchmark_hits")
    index = items.select("item", F.inline(F.arrow_udf(seed_rows, "array<struct<seed:bigint,item_word:int>>")("item_hashes")))
    pairs = parts.select("part", F.inline("hits")).join(index, "seed").select("part", "item", (F.col("word") - F.col("item_word")).alias("shift")).distinct()

    def matches(documents: pa.Array, items: pa.Array, shifts: pa.Array) -> pa.Array:
        rows = [_longest_match(np.array(d.as_py()), np.array(i.as_py()), s.as_py()) for d, i, s in zip(documents, items, shifts, strict=True)]
        return pa.array([dict(zip(("first", "n_words", "matched_words"), row, strict=True)) for row in rows], pa.struct([(n, pa.int32()) for n in ("first", "n_words", "matched_words")]))

    compare = F.arrow_udf(matches, "struct<first:int,n_words:int,matched_words:int>").asNondeterministic()
    same_item = F.col("item").eqNullSafe(F.col("known_item"))
    compared = pairs.join(parts.drop("hits"), "part").join(items.withColumnRenamed("item", "known_item"), same_item).select("id", "item", "start", F.size("item_hashes").alias("item_words"), compare("hashes", "item_hashes", "shift").alias("match"))
    best = (
        compared.where(F.col("match.matched_words") >= F.least(F.lit(enough_words), F.ceil(F.col("item_words") * least_share)))
        .groupBy("id", "item")
        .agg(F.max(F.struct("match.matched_words", -F.col("match.n_words"), F.col("start") + F.col("match.first"), "item_words")).alias("best"))
        .toDF("id", "item", "best")
    )
    fields = best.schema["best"].dataType.names
    return best.select(
        F.col("id").alias(id_column), F.col("item").alias(item_column), F.col("best")[fields[2]].alias("first_word"),
        (-F.col("best")[fields[1]]).alias("n_words"), F.col("best")[fields[0]].alias("matched_words"), F.col("best")[fields[3]].alias("item_words"),
    )
