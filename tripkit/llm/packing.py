"""Pack tokenised documents into fixed-size training windows.

Documents are placed online by the sum-of-squares rule: a level array counts
the partly filled windows at each fill level, and a document goes where the sum
of the squared counts grows least. That keeps every fill level about equally
rare, so a window that a later document completes is usually at hand.

Each Spark partition packs its own documents, so nothing is shuffled and no
state is shared; a lost task is packed again as a whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tripkit.llm.storage import bound_batches

#: Splits text before byte-pair merging, as the vocabulary expects.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Rows per batch that a task hands back.
OUTPUT_ROWS = 2_000


class ByteLevelEncoder:
    """Encodes texts with a byte-level BPE vocabulary in the JSON form of `tokenizers`.

    tiktoken does the work from the same vocabulary, about five times as fast.
    Texts that it refuses, such as a million spaces in a row, go to `tokenizers`.
    """

    def __init__(self, vocabulary: str):
        self.slow = Tokenizer.from_str(vocabulary)
        special = {token.content: number for number, token in self.slow.get_added_tokens_decoder().items()}
        # the vocabulary writes each byte as one character: itself if printable, else the next from 256 on
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [byte for byte in range(256) if byte not in set(plain)]
        byte_of = {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in token): number for token, number in self.slow.get_vocab(with_added_tokens=True).items() if token not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(vocabulary)


class WindowPacker:
    """Places pieces of documents into windows of `size` tokens.

    A piece is (document key, start in the document, token ids). `closed` holds
    finished windows, each a list of pieces. More than `max_open` partly filled
    windows are merged, which bounds memory.
    """

    def __init__(self, size: int, max_open: int = 2_048):
        self.size, self.max_open = size, max_open
        self.levels = np.zeros(size + 1, dtype=np.int64)
        self.open: list[list[list]] = [[] for _ in range(size + 1)]
        self.closed: list[list] = []

    def add(self, key, ids: np.ndarray) -> None:
        """Place one document: full windows as they come, the rest by the level array."""
        rest = len(ids) % self.size
        full = len(ids) - rest
        for start in range(0, full, self.size):
            self.closed.append([(key, start, ids[start : start + self.size])])
        if rest:
            self._place((key, full, ids[full:]), rest)

    def _place(self, piece: tuple, length: int) -> None:
        levels, size = self.levels, self.size
        # growth of the sum of squares when a window moves from level h to h + length, for h = 0 to size - length
        growth = 2 * (levels[length:] - levels[: size - length + 1]) + 2
        growth[0] = 2 * levels[length] + 1
        growth[-1] = 1 - 2 * levels[size - length] if length < size else 0
        usable = levels[: size - length + 1] > 0
        usable[0] = True
        level = int(np.argmin(np.where(usable, growth, np.iinfo(np.int64).max)))
        window = self.open[level].pop() if level else []
        if level:
            levels[level] -= 1
        window.append(piece)
        if level + length == size:
            self.closed.append(window)
            return
        self.open[level + length].append(window)
        levels[level + length] += 1
        if levels.sum() > self.max_open:
            self._merge()

    def _merge(self) -> None:
        """Fill the fullest open windows with cuts from the emptiest until one is left."""
        windows = [(level, w) for level in range(self.size - 1, 0, -1) for w in self.open[level]]
        self.open = [[] for _ in range(self.size + 1)]
        self.levels[:] = 0
        first, last = 0, len(windows) - 1
        while first < last:
            level, window = windows[first]
            other_level, other = windows[last]
            key, start, ids = other.pop()
            taken = min(self.size - level, len(ids))
            window.append((key, start + len(ids) - taken, ids[len(ids) - taken :]))
            if taken < len(ids):
                other.append((key, start, ids[: len(ids) - taken]))
            windows[first] = (level + taken, window)
            windows[last] = (other_level - taken, other)
            if level + taken == self.size:
                self.closed.append(window)
                first += 1
            if other_level == taken:
                last -= 1
        if first == last:
            level, window = windows[first]
            self.open[level].append(window)
            self.levels[level] = 1

    def finish(self) -> None:
        """Close every window; what cannot fill one is cut into lengths that are powers of two."""
        self._merge()
        for level in np.flatnonzero(self.levels):
            pieces = self.open[level].pop()
            left = int(level)
            while left:
                room = 1 << (left.bit_length() - 1)
                left -= room
                window = []
                while room:
                    key, start, ids = pieces.pop(0)
                    window.append((key, start, ids[:room]))
                    if len(ids) > room:
                        pieces.insert(0, (key, start + room, ids[room:]))
                    room -= min(room, len(ids))
                self.closed.append(window)
        self.levels[:] = 0


def pack_documents(docs: DataFrame, vocabulary: str | None = None, window: int = 1024, id_column: str = "doc_id", text_column: str = "text", end_id: int = 0) -> DataFrame:
    """Tokenise whole texts and pack them into windows of `window` tokens.

    `vocabulary` is a byte-level BPE file of `tokenizers` (default:
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names). Each document's ids are followed by
    `end_id`. Every id lies in exactly one piece; the result has one row per
    piece: the id column, start (ids of the document before the piece), length,
    tokens (ids as little-endian unsigned 32-bit integers), doc_tokens,
    sequence_id and offset (the piece's place in its window). Windows are full
    but for a few at the end of each partition, whose lengths are powers of two.

    A null or empty text is a document of one id, `end_id`. Rows that repeat an id
    are documents of their own. Other columns are ignored. An empty table gives
    no rows.
    """
    bound_batches(docs.sparkSession)
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        shared_vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema[id_column].dataType
    schema = T.StructType([
        T.StructField(id_column, id_type),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("tokens", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared_vocabulary.value)
        packer = WindowPacker(window)
        sequence = TaskContext.get().partitionId() << 33
        key_type = None

        def rows(enough: int) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            if sum(map(len, packer.closed)) < enough:
                return
            columns = [[] for _ in range(7)]
            for pieces in packer.closed:
                offset = 0
                for (key, total), start, ids in pieces:
                    for column, value in zip(columns, (key, start, len(ids), ids.astype("<u4").tobytes(), total, sequence, offset), strict=True):
                        column.append(value)
                    offset += len(ids)
                sequence += 1
            packer.closed = []
            types = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=schema.names)

        for batch in batches:
            key_type = batch.schema.field(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id))
                packer.add((key, len(ids)), ids)
                yield from rows(OUTPUT_ROWS)
        packer.finish()
        if packer.closed:
            yield from rows(0)

    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(pack, schema)
