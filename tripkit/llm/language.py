"""Language identification by compression.

Each language has a zstandard dictionary of raw sample text. A text is
compressed with every dictionary, and the language whose dictionary makes it
smallest wins, since its letters and words are the ones already in that
dictionary.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.llm.storage import bound_batches

#: What a text without a letter, or null, is called.
UNDETERMINED = "und"

_LETTER = re.compile(r"[^\W\d_]")


def language_dictionaries(labelled: DataFrame, documents: int = 32, languages: int = 256, text_column: str = "text", language_column: str = "lang") -> dict[str, bytes]:
    """Collect sample text for each language of a labelled table.

    The sample is bounded: `documents` different texts of each of the `languages` most
    frequent languages, chosen by a hash of the text. Texts are taken whole. Rows
    without text or language are skipped. An empty table gives no dictionaries.
    """
    bound_batches(labelled.sparkSession)
    rows = labelled.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("draw")).where("lang is not null and trim(text) <> ''")
    texts = rows.groupBy("lang", "draw").agg(F.count("*").alias("copies"))
    frequent = texts.groupBy("lang").agg(F.sum("copies").alias("n")).orderBy(F.desc("n"), "lang").limit(languages).select("lang")
    chosen = texts.join(frequent, "lang", "left_semi").withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))).where(F.col("n") <= documents)
    # at most `languages` times `documents` rows of numbers, so that no text is shuffled to be chosen
    sample = rows.join(F.broadcast(chosen.select("lang", "draw", "n")), ["lang", "draw"]).groupBy("lang", "n").agg(F.min("text").alias("text"))
    found: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "n").collect():
        found.setdefault(row["lang"], []).append(row["text"])
    return {language: "\n".join(parts).lower().encode() for language, parts in found.items()}


def identified_language(text: Column, dictionaries: Mapping[str, bytes], least_margin: float = 0.005, level: int = 9, block: int = 2_048) -> Column:
    """The language of a whole text, as a struct (language, score, margin, accepted).

    Texts are compressed in blocks of `block` bytes, so that a long text keeps
    leaning on the dictionary and not on its own beginning. `margin` is how much
    smaller the best result is than the second best, as a share of the latter;
    `accepted` is false below `least_margin`. `score`, from 0 to 1, weighs the
    best size against all others. Ties go to the first language by name.

    A null text, one without letters, or any text when there are no dictionaries
    is "und" with score and margin 0, and is not accepted. With one dictionary
    the margin is 1.
    """
    names = sorted(dictionaries)
    contents = [bytes(dictionaries[name]) for name in names]
    coders: list[zstandard.ZstdCompressor] = []

    def sizes(text: str) -> list[int]:
        if not coders:
            for content in contents:
                # a raw dictionary needs at least 8 bytes
                raw = zstandard.ZstdCompressionDict(content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                raw.precompute_compress(level=level)
                coders.append(zstandard.ZstdCompressor(dict_data=raw, level=level, write_content_size=False))
        data = text.lower().encode()
        blocks = [data[start : start + block] for start in range(0, len(data), block)]
        return [sum(len(coder.compress(part)) for part in blocks) for coder in coders]

    def identify(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            text = value.as_py()
            if text is None or not names or not _LETTER.search(text):
                rows.append((UNDETERMINED, 0.0, 0.0, False))
                continue
            found = sizes(text)
            best = min(found)
            second = min((size for k, size in enumerate(found) if k != found.index(best)), default=None)
            margin = 1.0 if second is None else (second - best) / second
            rows.append((names[found.index(best)], 1 / sum(2 ** ((best - size) / 4) for size in found), margin, margin >= least_margin))
        kinds = (pa.string(), pa.float64(), pa.float64(), pa.bool_())
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True) if rows else [[]] * 4, kinds, strict=True)]
        return pa.StructArray.from_arrays(columns, names=["language", "score", "margin", "accepted"])

    # a filter on the result would otherwise make Spark compress every text again
    return F.arrow_udf(identify, "language string, score double, margin double, accepted boolean").asNondeterministic()(text)
