"""Drop lines that many documents share.

A first pass over the texts fills two Bloom filters, for lines seen once and
lines seen at least twice. Only lines that the second filter suspects are
shuffled, as digests, to count their documents exactly and to choose the one
that keeps the line.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm.seen import contains, seen_filter
from tripkit.llm.storage import bound_batches

WHITE_SPACE = " \t\n\v\f\r"

#: Parts into which the documents of one shared line are dealt when they learn of it.
SALTS = 16


def _digests(text: str | None, least_chars: int) -> dict[bytes, list[int]]:
    """The digest of each long enough line of a text, with the numbers of the lines that have it."""
    found: dict[bytes, list[int]] = {}
    for number, line in enumerate((text or "").split("\n")):
        if len(line) >= least_chars and len(key := line.strip(WHITE_SPACE)) >= least_chars:
            found.setdefault(hashlib.blake2b(key.encode().lower(), digest_size=16).digest(), []).append(number)
    return found


def _hashes(digests: dict[bytes, list[int]]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype="<u8")[::2]


def drop_shared_lines(docs: DataFrame, least_documents: int = 5, least_chars: int = 40, keep: str = "first", filter_bits: int = 1 << 27, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove lines found in at least `least_documents` documents from all but one of them.

    Lines count as equal when they differ only in the case of A-Z and in white
    space at their ends; lines of fewer than `least_chars` characters always stay.
    The document with the smallest id keeps a shared line, or with the largest if
    `keep` is "last". The result has the input's rows and columns with the text
    shortened, and two more: n_lines, counted before, and n_dropped. Columns of
    those names in the input are replaced.

    A null text becomes an empty one, which is one empty line. Rows that repeat an
    id count as documents of their own and keep or lose a line together. An empty
    table gives no rows. `filter_bits` sets the size of the filters; about twenty
    bits for each distinct line keep unshared lines out of the shuffle.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def line_hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for text in batch.column(0):
            yield _hashes(_digests(text.as_py(), least_chars))

    repeated = spark.sparkContext.broadcast(seen_filter(texts.select("text"), line_hashes, times=2, bits=filter_bits))

    def suspects(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            digests = _digests(text.as_py(), least_chars)
            suspected = contains(repeated.value, _hashes(digests)) if digests else ()
            rows.append([{"digest": digest, "lines": numbers} for (digest, numbers), maybe in zip(digests.items(), suspected, strict=True) if maybe])
        return pa.array(rows, pa.list_(pa.struct([("digest", pa.binary()), ("lines", pa.list_(pa.int32()))])))

    found = F.arrow_udf(suspects, "array<struct<digest:binary,lines:array<int>>>")
    # the hash of the text keeps rows apart that share an id
    suspected = texts.select("id", F.xxhash64("text").alias("text_hash"), F.inline(found("text")))
    chosen = F.max("id") if keep == "last" else F.min("id")
    shared = suspected.groupBy("digest").agg(F.count("*").alias("documents"), chosen.alias("keeper")).where(F.col("documents") >= least_documents)
    dealt = shared.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dropped = (
        suspected.withColumn("salt", F.pmod(F.xxhash64("id", "text_hash"), F.lit(SALTS)).cast("int")).join(dealt, ["digest", "salt"])
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("id", "text_hash")
        .agg(F.flatten(F.collect_set("lines")).alias("dropped"))
    )
    rows = docs.select(
        F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"), F.col(id_column).alias("row_id"), F.xxhash64(text_column).alias("row_hash"),
    )
    joined = rows.join(dropped, F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_hash") == F.col("text_hash")), "left")
    lines = F.split(F.coalesce(F.col("row")[text_column], F.lit("")), "\n", -1)
    kept = F.array_join(F.filter("lines", lambda line, number: ~F.array_contains("dropped", number)), "\n")
    counted = joined.select("row", "dropped", lines.alias("lines"))
    text = F.when(F.col("dropped").isNull(), F.coalesce(F.col("row")[text_column], F.lit(""))).otherwise(kept)
    columns = {name: text if name == text_column else F.col("row")[name] for name in docs.columns}
    columns |= {"n_lines": F.size("lines").cast("long"), "n_dropped": F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long")}
    return counted.select(*(column.alias(name) for name, column in columns.items()))
