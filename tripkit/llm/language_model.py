"""Score texts with a bigram language model smoothed by deleted interpolation.

The probability of a word mixes its share after the previous word, its share of
all words and an equal share for every word. The mixture depends on how often the
previous word occurs; its weights are learned by expectation-maximisation on
counts from which each occurrence has been deleted in turn.

Every word and every pair of words is counted. The most frequent words and pairs
are known to every task, and what occurs once is counted where it stands. Other
pairs of frequent words are shuffled in packed form to tasks that count them; pairs
with a rarer word meet at that word, where they are counted and get its count.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.llm.hashing import mix, text_slices, word_hashes
from tripkit.llm.seen import bits_for_words, contains, seen_filter
from tripkit.llm.storage import bound_batches, stored

#: The token that ends each text, and that comes before its first word.
END = np.uint64(0x8A91A6D40BF42040)
#: The rank of any word that isn't among the frequent ones.
FREQUENT = (1 << 20) - 1
#: Words whose counts are broadcast, at most FREQUENT; the counts of others are joined.
BROADCAST_WORDS = FREQUENT
#: Pairs whose counts are broadcast, about.
HEAVY_PAIRS = 1 << 20
#: Classes of context frequency: powers of two, and one for contexts without a count.
CLASSES = 48
#: Tokens whose counts are gathered by one task.
TASK_TOKENS = 10_000_000
#: Pairs that a task gathers before it adds them up and hands them on.
HELD_PAIRS = 3_000_000
#: A task counts its pairs in so many portions, which bounds its memory.
PORTIONS = 20
#: Steps per factor of two in which probabilities are rounded while the weights are learned.
STEPS = 4


class Counts(NamedTuple):
    """What every task knows: frequent words by hash with their counts, all tokens, and distinct tokens."""

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.full(len(hashes), FREQUENT, dtype=np.int64)
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[place] == hashes, place, FREQUENT)


def text_tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of consecutive texts, each followed by END: the first text's row, all tokens, where each text starts."""
    for texts in text_slices(column):
        words, bounds = word_hashes(texts)
        yield texts.first, np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def mixture(pair: np.ndarray, context: np.ndarray, word: np.ndarray, known: Counts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word's share after its context, its share of all tokens, and an equal share."""
    after = np.where(context > 0, pair / np.maximum(context, 1), 0.0)
    return after, word / max(known.tokens, 1), np.full(len(word), 1 / (known.types + 1))


def context_class(counts: np.ndarray) -> np.ndarray:
    """0 for contexts without a count, else one more than the binary logarithm."""
    return np.where(counts > 0, np.minimum(np.log2(np.maximum(counts, 1)).astype(np.int64) + 1, CLASSES - 1), 0)


def learn_weights(cells: np.ndarray, amounts: np.ndarray, types: int, rounds: int = 100) -> np.ndarray:
    """Mixture weights per context class by expectation-maximisation.

    Each cell is (context class, rounded share after the context, rounded share of
    all tokens) as `_cell` packs them, with the number of occurrences in it.
    """
    cells = cells.astype(np.int64)
    kind, after, share = cells >> 20, cells >> 10 & 1023, cells & 1023
    value = lambda step: np.where(step > 0, 2.0 ** ((1 - step) / STEPS), 0.0)
    parts = np.stack([value(after), value(share), np.full(len(cells), 1 / (types + 1))], axis=1)
    weights = np.tile([0.3, 0.6, 0.1], (CLASSES, 1))
    weights[0] = [0, 0.9, 0.1]
    for _ in range(rounds):
        credit = parts * weights[kind]
        credit *= (amounts / np.maximum(credit.sum(axis=1), 1e-300))[:, None]
        totals = np.stack([np.bincount(kind, credit[:, k], CLASSES) for k in range(3)], axis=1).astype(float)
        # one occurrence in a hundred thousand, at least, is left to unseen words
        totals[:, 2] += 1e-5 * totals.sum(axis=1)
        seen = totals.sum(axis=1) > 0
        weights[seen] = totals[seen] / totals[seen].sum(axis=1, keepdims=True)
    return weights


def _cell(context: np.ndarray, after: np.ndarray, share: np.ndarray) -> np.ndarray:
    step = lambda x: np.where(x > 0, np.minimum(1 + np.rint(-STEPS * np.log2(np.maximum(x, 1e-70))), 1023), 0).astype(np.int64)
    return context_class(context) << 20 | step(after) << 10 | step(share)


class Occurrences(NamedTuple):
    """Tokens with the counts of pair, context and word in training texts.

    `joined` tells where the count of word or context is only in the table of all
    words (it is -1 here), and `away` where a pair of frequent words, `code`, has to
    be counted together with other texts.
    """

    pair: np.ndarray
    context: np.ndarray
    word: np.ndarray
    code: np.ndarray
    joined: np.ndarray
    away: np.ndarray

    @classmethod
    def read(cls, tokens: np.ndarray, trained: np.ndarray, known: Counts, repeated: np.ndarray, heavy: Counts | None = None) -> Occurrences:
        tokens, once = np.append(END, tokens), np.append(trained[:1], trained).astype(np.int64)
        rank = known.ranks(tokens)
        rare = np.flatnonzero(rank == FREQUENT)
        count = np.append(known.counts, 0)[np.minimum(rank, len(known.counts))]
        # a word that occurs once has been counted once if this text is for training, else never
        count[rare] = np.where(contains(repeated, tokens[rare]), -1, once[rare])
        code = pair_codes(rank)
        pair, away = once[1:], code >= 0
        away[away] = contains(repeated, mix(code[away].view(np.uint64)))
        if heavy is not None and len(heavy.words):
            asked = np.flatnonzero(away)
            place = np.minimum(np.searchsorted(heavy.words, code[asked]), len(heavy.words) - 1)
            hit = heavy.words[place] == code[asked]
            pair[asked[hit]] = heavy.counts[place[hit]]
            away[asked[hit]] = False
        return cls(pair, count[:-1], count[1:], code, (count[:-1] < 0) | (count[1:] < 0), away)


def pair_codes(ranks: np.ndarray) -> np.ndarray:
    """A number for each pair of neighbours that are both frequent words, else -1."""
    return np.where((ranks[1:] < FREQUENT) & (ranks[:-1] < FREQUENT), ranks[1:] << 20 | ranks[:-1], -1)


def _packed(*columns: np.ndarray) -> bytes:
    """Whole numbers of 8 bytes in columns of one length; equal bytes of each lie together, since most are 0."""
    data = np.stack(columns).astype("<i8")
    return zstandard.compress(data.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes(), 1)


def _unpacked(packed: bytes, columns: int) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(packed), dtype=np.uint8).reshape(columns, 8, -1)
    return np.ascontiguousarray(data.transpose(0, 2, 1)).view("<i8")[:, :, 0]


def _task_of(codes: np.ndarray, tasks: int) -> np.ndarray:
    return ((mix(codes.view(np.uint64)) >> np.uint64(20)) % np.uint64(tasks)).astype(np.int64)


def _base(word: np.ndarray, known: Counts) -> np.ndarray:
    return np.log10((word + 1) / (known.tokens + known.types + 1))


def _score(pair: np.ndarray, context: np.ndarray, word: np.ndarray, known: Counts, weights: np.ndarray) -> np.ndarray:
    return np.log10((np.stack(mixture(pair, context, word, known), axis=1) * weights[context_class(context)]).sum(axis=1))


def _deleted_cells(pair: np.ndarray, context: np.ndarray, word: np.ndarray, amounts: np.ndarray, known: Counts) -> tuple[np.ndarray, np.ndarray]:
    """Training occurrences by cell, each judged by the counts without itself; `amounts` says how many each entry stands for."""
    after, share, _ = mixture(np.maximum(pair - 1, 0), np.maximum(context - 1, 0), np.maximum(word - 1, 0), known)
    cells, place = np.unique(_cell(context, after, share), return_inverse=True)
    return cells, np.bincount(place, amounts, len(cells)).astype(np.int64)


def _added(keys: np.ndarray, *amounts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in ascending order, and the sums of their amounts."""
    if not len(keys):
        return keys, *amounts
    order = np.argsort(keys)
    keys = keys[order]
    cuts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[cuts], *(np.add.reduceat(a[order], cuts) for a in amounts)


def _pair_counts(batches: Iterator[pa.RecordBatch], known: Counts, most: int) -> Iterator[pa.RecordBatch]:
    """Add up pairs (key, n, uses) that belong to this task: cells for the weights (uses 0), and the most used pairs."""

    def out(key: np.ndarray, n: np.ndarray, uses: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (key, n, uses)], names=["key", "n", "uses"])

    parts = []
    for batch in batches:
        for is_cells, packed in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            steps, n, uses = _unpacked(packed, 3)
            if is_cells:
                yield out(np.cumsum(steps), n, uses)
            else:
                parts.append((np.cumsum(steps), n.astype(np.uint32), uses.astype(np.uint32)))
    if not parts:
        return
    top = [np.zeros(0, dtype=np.int64)] * 3
    for portion in range(PORTIONS):
        some = [[column[chosen] for column in part] for part in parts for chosen in [part[0] % PORTIONS == portion]]
        code, count, used = _added(*(np.concatenate(column).astype(np.int64) for column in zip(*some, strict=True)))
        seen = np.flatnonzero(count)
        cells, amounts = _deleted_cells(count[seen], known.counts[code[seen] & FREQUENT], known.counts[code[seen] >> 20], count[seen], known)
        yield out(cells, amounts, np.zeros(len(cells)))
        top = [np.concatenate(pair) for pair in zip(top, (code, count, used), strict=True)]
        best = np.argsort(-top[2], kind="stable")[:most]
        top = [column[best] for column in top]
    yield out(*top)


_MESSAGE = ("task", "ids", "training", "pairs", "sums")


def _messages(ids: pa.Array, trained: np.ndarray, tokens: np.ndarray, bounds: np.ndarray, found: Occurrences, known: Counts, weights: np.ndarray, tasks: int) -> pa.RecordBatch:
    """Settle what can be settled here; send the other pairs of frequent words to the tasks that count them."""
    lengths = np.diff(bounds)
    documents = len(lengths)
    owner = np.repeat(np.arange(documents), lengths)
    worded, here = np.flatnonzero(~found.joined), np.flatnonzero(~found.joined & ~found.away)
    word = found.word[worded]
    sums = np.stack([
        lengths, np.bincount(owner[worded], word > 0, documents), np.bincount(owner[worded], _base(word, known), documents),
        np.bincount(owner[here], _score(found.pair[here], found.context[here], found.word[here], known, weights), documents),
    ])
    rows = [(int(bounds[-1]) % tasks, ids, b"", b"", sums.tobytes())]
    sent = np.flatnonzero(found.away)
    task = _task_of(found.code[sent], tasks)
    order = np.argsort(task, kind="stable")
    sent, cuts = sent[order], np.searchsorted(task[order], np.arange(tasks + 1))
    for k in np.flatnonzero(np.diff(cuts)).tolist():
        mine = sent[cuts[k] : cuts[k + 1]]
        new = np.append(True, owner[mine[1:]] != owner[mine[:-1]])
        people = owner[mine[new]]
        rows.append((k, ids.take(pa.array(people)), trained[people].tobytes(), _packed(found.code[mine], new), b""))
    columns = list(zip(*rows, strict=True))
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum([len(i) for i in columns[1]])]), pa.int32()), pa.concat_arrays(columns[1]))
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), lists, *(pa.array(c, pa.binary()) for c in columns[2:])], names=_MESSAGE)


def _answers(batches: Iterator[pa.RecordBatch], known: Counts, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Count the pairs sent to this task, and give each document its sums."""

    def out(ids: pa.Array, sums: np.ndarray) -> pa.RecordBatch:
        whole = [pa.array(np.rint(row).astype(np.int64)) for row in sums[:2]]
        return pa.RecordBatch.from_arrays([ids, *whole, *(pa.array(row) for row in sums[2:])], names=["id", "n_tokens", "n_known", "base", "score"])

    ids, training, codes, owners, documents = [], [], [], [], 0
    for batch in batches:
        for row in range(len(batch)):
            people = batch.column(1)[row].values
            if sums := batch.column(4)[row].as_py():
                yield out(people, np.frombuffer(sums).reshape(4, -1))
                continue
            code, new = _unpacked(batch.column(3)[row].as_py(), 2)
            codes.append(code)
            owners.append((np.cumsum(new) + (documents - 1)).astype(np.uint32))
            training.append(np.frombuffer(batch.column(2)[row].as_py(), dtype=bool))
            ids.append(people)
            documents += len(people)
    if not ids:
        return
    everyone, trained = pa.concat_arrays(ids), np.concatenate(training)
    codes, owners = np.concatenate(codes), np.concatenate(owners)
    score = np.zeros(documents)
    for portion in range(PORTIONS):
        some = np.flatnonzero(codes % PORTIONS == portion)
        if len(some):
            code, number = np.unique(codes[some], return_inverse=True)
            pair = np.bincount(number, trained[owners[some]], len(code)).astype(np.int64)
            value = _score(pair, known.counts[code & FREQUENT], known.counts[code >> 20], known, weights)
            score += np.bincount(owners[some], value[number], documents)
    yield out(everyone, np.stack([np.zeros(documents)] * 3 + [score]))


def token_scores(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text", most_filter_bits: int = 1 << 29) -> DataFrame:
    """Score every whole text by a model of the rows for which `training` is true.

    Tokens are words, without case of A-Z, and an end after each text. The result
    has one row per document: the id column, n_tokens, n_known (tokens that occur
    in training rows), train_tokens (how many these hold), base_score and score. Both
    scores are base-10 logarithms of the text's probability: `base_score` from word
    counts with one added, `score` from the interpolated model.

    A null text counts as empty: one end. Rows that repeat an id are added up. If no
    row is for training, all tokens are equally likely. Other columns are ignored.
    An empty table gives no rows.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    id_type = docs.schema[id_column].dataType.simpleString()

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trained, parts = batch.column(1).to_numpy(zero_copy_only=False), []
            for first, tokens, bounds in text_tokens(batch.column(0)):
                lengths = np.diff(bounds)
                parts.append(_added(tokens, np.repeat(trained[first : first + len(lengths)], lengths).astype(np.int64), np.ones(len(tokens), dtype=np.int64)))
            if parts:
                words, n, uses = _added(*(np.concatenate(column) for column in zip(*parts, strict=True)))
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n), pa.array(uses)], names=["word", "n", "uses"])

    words = rows.select("text", "training").mapInArrow(count_words, "word bigint, n bigint, uses bigint")
    words = stored(words.groupBy("word").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")), "word_counts")
    totals = words.agg(F.sum("n").alias("tokens"), F.count_if(F.col("n") > 0).alias("types"), F.sum("uses").alias("uses")).first()
    frequent = words.where("uses > 1").orderBy(F.desc("uses"), "word").limit(BROADCAST_WORDS).select("word", "n", "uses").toArrow()
    hashes, counts = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy().astype(np.int64)
    order = np.argsort(hashes)
    known = Counts(hashes[order], counts[order], totals["tokens"] or 0, totals["types"])
    shared = spark.sparkContext.broadcast(known)

    def questions(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Words that aren't frequent, and pairs of frequent words."""
        for _, tokens, _ in text_tokens(batch.column(0)):
            ranks = shared.value.ranks(np.append(END, tokens))
            codes = pair_codes(ranks)
            yield np.concatenate([tokens[ranks[1:] == FREQUENT], mix(codes[codes >= 0].view(np.uint64))])

    repeated = spark.sparkContext.broadcast(seen_filter(rows.select("text"), questions, times=2, bits=bits_for_words(rows.select("text"), most_filter_bits)))
    tasks = max(spark.sparkContext.defaultParallelism, -(-(totals["uses"] or 0) // TASK_TOKENS))

    def occurrences(batch: pa.RecordBatch, heavy: Counts | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, Occurrences]]:
        trained = batch.column(2).to_numpy(zero_copy_only=False)
        for first, tokens, bounds in text_tokens(batch.column(1)):
            mine = trained[first : first + len(bounds) - 1]
            yield first, tokens, bounds, mine, Occurrences.read(tokens, np.repeat(mine, np.diff(bounds)), shared.value, repeated.value, heavy)

    def with_rarer_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, tokens, bounds, trained, found in occurrences(batch):
                chosen = np.flatnonzero(found.joined)
                owner = np.searchsorted(bounds, chosen, side="right") - 1
                before = np.append(END, tokens)[chosen]
                columns = before.view(np.int64), tokens[chosen].view(np.int64), found.context[chosen], found.word[chosen], trained[owner].astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner + first)), *map(pa.array, columns)], names=["id", "context", "word", "context_n", "word_n", "n"])

    rarer = stored(rows.mapInArrow(with_rarer_words, f"id {id_type}, context bigint, word bigint, context_n bigint, word_n bigint, n bigint"), "rarer_words")
    counted_words = words.where("uses > 1").select(F.col("word").alias("key"), F.col("n").alias("found"), "uses")
    if len(frequent):
        counted_words = counted_words.where(F.col("uses") <= frequent["uses"].to_numpy().min().item())
    counted_words = counted_words.drop("uses")
    # a word that isn't in the table occurs only here, so its count is that of this occurrence
    found = F.coalesce("found", "n")
    both = (F.col("context_n") < 0) & (F.col("word_n") < 0)
    known_context = rarer.where(both).withColumn("key", F.col("context")).join(counted_words, "key", "left").withColumn("context_n", found).select(rarer.columns)
    # one count is missing now, that of a rare word, which also brings equal pairs together
    pairs = rarer.where(~both).union(known_context).withColumn("key", F.when(F.col("word_n") < 0, F.col("word")).otherwise(F.col("context")))
    pairs = stored(pairs.join(counted_words, "key", "left").select(
        "id", "n", F.sum("n").over(Window.partitionBy("key", "context", "word")).alias("pair_n"),
        *(F.when(F.col(side) < 0, found).otherwise(F.col(side)).alias(side) for side in ("context_n", "word_n")),
    ), "rarer_pairs")

    def cells_of_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, context, word = (column.to_numpy() for column in batch.columns)
            yield pa.RecordBatch.from_arrays([*map(pa.array, _deleted_cells(pair, context, word, np.ones(len(pair)), shared.value))], names=["key", "n"])

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of frequent words, added up for the tasks that count them, and cells of what is settled here."""
        # codes, each with a last bit that tells whether the text is for training
        held: list[np.ndarray] = []
        cells: list[tuple[np.ndarray, ...]] = []

        def added() -> pa.RecordBatch:
            marked = np.concatenate(held)
            held.clear()
            marked.sort()
            cuts = np.flatnonzero(np.diff(marked >> 1, prepend=-1))
            codes, uses = marked[cuts] >> 1, np.diff(np.append(cuts, len(marked)))
            n = np.add.reduceat(marked & 1, cuts) if len(cuts) else uses
            cell, amounts = _added(*(np.concatenate(column) for column in zip(*cells, strict=True)))
            cells.clear()
            task = _task_of(codes, tasks)
            order = np.argsort(task, kind="stable")
            cuts = np.searchsorted(task[order], np.arange(tasks + 1))
            out = [(len(codes) % tasks, True, _packed(np.diff(cell, prepend=0), amounts, np.zeros(len(cell))))]
            for k in np.flatnonzero(np.diff(cuts)).tolist():
                mine = order[cuts[k] : cuts[k + 1]]
                out.append((k, False, _packed(np.diff(codes[mine], prepend=0), n[mine], uses[mine])))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int32(), pa.bool_(), pa.binary()), strict=True)], names=["task", "cells", "packed"])

        for batch in batches:
            for _, _, bounds, trained, found in occurrences(batch):
                once = np.repeat(trained, np.diff(bounds))
                held.append(found.code[found.away] << 1 | once[found.away])
                here = np.flatnonzero(once & ~found.away & ~found.joined)
                cells.append(_deleted_cells(found.pair[here], found.context[here], found.word[here], np.ones(len(here)), shared.value))
                if sum(map(len, held)) > HELD_PAIRS:
                    yield added()
        if held:
            yield added()

    counted = rows.mapInArrow(count_pairs, "task int, cells boolean, packed binary").repartitionById(tasks, "task")
    counted = stored(counted.mapInArrow(lambda batches: _pair_counts(batches, shared.value, -(-HEAVY_PAIRS // tasks)), "key bigint, n bigint, uses bigint"), "pair_counts")
    cells = counted.where("uses = 0").select("key", "n").union(pairs.where("n > 0").select("pair_n", "context_n", "word_n").mapInArrow(cells_of_pairs, "key bigint, n bigint"))
    cells = cells.groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    weights = learn_weights(cells["key"].to_numpy(), cells["n"].to_numpy(), known.types)
    top = counted.where("uses > 0").select("key", "n").orderBy("key").toArrow()
    heavy = spark.sparkContext.broadcast(Counts(top["key"].to_numpy(), top["n"].to_numpy(), known.tokens, known.types))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, tokens, bounds, trained, found in occurrences(batch, heavy.value):
                yield _messages(batch.column(0).slice(first, len(trained)), trained, tokens, bounds, found, shared.value, weights, tasks)

    base = F.arrow_udf(lambda word: pa.array(_base(word.to_numpy(), shared.value)), "double")
    score = F.arrow_udf(lambda *counts: pa.array(_score(*(c.to_numpy() for c in counts), shared.value, weights)), "double")

    result = f"id {id_type}, n_tokens bigint, n_known bigint, base double, score double"
    messages = rows.mapInArrow(ask, f"task int, ids array<{id_type}>, training binary, pairs binary, sums binary")
    sums = messages.repartitionById(tasks, "task").mapInArrow(lambda batches: _answers(batches, shared.value, weights), result)
    known_word = (F.col("word_n") > 0).cast("long")
    sums = sums.union(pairs.select("id", F.lit(0).cast("long"), known_word, base("word_n"), score("pair_n", "context_n", "word_n")))
    return sums.groupBy(F.col("id").alias(id_column)).agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(known.tokens).cast("long").alias("train_tokens"),
        F.sum("base").alias("base_score"), F.sum("score").alias("score"),
    )
