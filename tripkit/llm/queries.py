"""One function per job over the tables of a folder, taking (spark, tables_folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.decontamination import benchmark_overlaps
from tripkit.llm.embeddings import linked_embeddings
from tripkit.llm.language import identified_language, language_dictionaries
from tripkit.llm.language_model import token_scores
from tripkit.llm.lines import drop_shared_lines
from tripkit.llm.packing import pack_documents
from tripkit.llm.quality import learn_quality_rules, text_statistics
from tripkit.llm.repeats import collapse_repeats
from tripkit.llm.reputation import UrlRule, judge_pages
from tripkit.llm.similarity import similar_documents
from tripkit.llm.storage import bound_batches, stored
from tripkit.llm.substrings import drop_repeated_passages


#: Verdicts that hold whatever a host's reputation.
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where every token of the corpus lies in the training windows, with a checksum per piece."""
    pieces = pack_documents(_table(spark, tables, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """A verdict for every page url; labels of the document with the page's id say whether a page was good."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    outcomes = _table(spark, tables, "labels").select(F.col("doc_id").alias("page_id"), good.alias("good"))
    return judge_pages(_table(spark, tables, "pages"), outcomes, URL_RULES)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = _table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    dictionaries = language_dictionaries(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), identified_language(F.col("text"), dictionaries).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.margin")


def documents_without_shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's line counts and a checksum of what is left once widely shared lines are gone."""
    kept = drop_shared_lines(_table(spark, tables, "documents"), keep="last")
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a benchmark item, with the place and extent of the overlap."""
    return benchmark_overlaps(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def similar_document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words, directly or through others."""
    return similar_documents(_table(spark, tables, "documents"), words=4, least_similarity=0.85)


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Embeddings of one label that nearly coincide, and the one of each group to keep."""
    return linked_embeddings(_table(spark, tables, "embeddings"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model scores of every document, learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = token_scores(_table(spark, tables, "documents"), training=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What each document loses when passages of 50 bytes or more stay in their first document only."""
    cut = drop_repeated_passages(_table(spark, tables, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_word_runs(documents: DataFrame) -> DataFrame:
    """How often and how far each document repeats itself, with checksums of its runs and of the text without repeats."""
    found = collapse_repeats(documents)
    longest = F.reduce("runs", F.try_element_at("runs", F.lit(1)), lambda best, run: F.when(run["length"] > best["length"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learned from the labels of four fifths of them."""
    bound_batches(spark)
    documents = _table(spark, tables, "documents")
    measured = stored(documents.select("doc_id", text_statistics(F.col("text")).alias("statistics"), F.xxhash64("text").alias("order")), "text_statistics")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, tables, "labels").select("doc_id", F.col("quality").alias("good"))
    rules = learn_quality_rules(measured.where(~held_out).join(labels, "doc_id"))
    scored = measured.select("doc_id", held_out.alias("held_out"), rules.score("statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
