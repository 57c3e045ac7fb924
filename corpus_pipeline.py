"""Turn a folder's `documents` table into packed training windows.

Each stage takes (spark, docs, tables_folder) and works on all that the one
before it kept. Stages that filter return the columns of `documents`. Null texts,
empty tables and further columns are handled as the operators in `tripkit.llm`
say; rows that repeat a doc_id stay or go together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.decontamination import benchmark_overlaps
from tripkit.llm.language import identified_language, language_dictionaries
from tripkit.llm.lines import drop_shared_lines
from tripkit.llm.packing import pack_documents
from tripkit.llm.similarity import similar_documents
from tripkit.llm.storage import stored


def _whole(docs: DataFrame) -> Column:
    """A document's columns in one, where they can't clash with those that operators add."""
    return F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("document")


def _documents(frame: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of `docs` again, some of them changed."""
    return frame.select(*(changed.get(name, F.col("document")[name]).alias(name) for name in docs.columns))


def keep_identified_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents whose language can't be told, and fill in missing languages.

    Samples of the labelled documents themselves show what each language looks
    like. Without any label no language can be told, and no document stays.
    """
    found = docs.select(_whole(docs), identified_language(F.col("text"), language_dictionaries(docs)).alias("found"))
    return _documents(found.where("found.accepted"), docs, lang=F.coalesce("document.lang", "found.language"))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave long lines that five or more documents share in the first of them only; documents left without text go."""
    kept = drop_shared_lines(docs.select("doc_id", "text", _whole(docs))).where(F.regexp_like("text", F.lit(r"\S")))
    return _documents(kept, docs, text=F.col("text"), n_chars=F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its runs of five words."""
    first = similar_documents(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return docs.alias("d").join(first.alias("f"), F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")), "left_semi")


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = benchmark_overlaps(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return docs.alias("d").join(leaks.alias("l"), F.col("d.doc_id").eqNullSafe(F.col("l.doc_id")), "left_anti")


def pack_windows(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenise what is left and pack it into windows of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_identified_languages),
    ("shared lines", remove_shared_lines),
    ("similar documents", keep_one_of_similar),
    ("benchmark leaks", remove_benchmark_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each one's result is stored for the next."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "_"))
    return docs
