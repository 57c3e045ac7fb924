from pyspark.sql import functions as F

from tripkit.llm.language import identified_language, language_dictionaries


def test_held_out_texts_are_recognised(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    dictionaries = language_dictionaries(docs.where(~held_out))
    renumbered = docs.where(~held_out).withColumn("doc_id", -F.col("doc_id")).repartition(5)
    assert dictionaries == language_dictionaries(renumbered)
    found = docs.where(held_out).select("lang", identified_language(F.col("text"), dictionaries).alias("found"))
    right = found.agg(F.avg((F.col("lang") == F.col("found.language")).cast("int")), F.avg(F.col("found.accepted").cast("int"))).first()
    assert right[0] > 0.97 and right[1] > 0.97


def test_texts_without_letters_and_missing_dictionaries(spark, odd_documents, no_documents):
    docs = spark.createDataFrame([("123 !?",), (None,), ("",), ("some words",)], "text string")
    one = {"en": b"some words and others"}
    rows = [tuple(r[0]) for r in docs.select(identified_language(F.col("text"), one)).collect()]
    assert rows == [("und", 0.0, 0.0, False)] * 3 + [("en", 1.0, 1.0, True)]
    assert {r[0].language for r in docs.select(identified_language(F.col("text"), {})).collect()} == {"und"}
    tied = [r[0] for r in docs.select(identified_language(F.col("text"), {"b": b"same same", "a": b"same same"})).collect()][3]
    assert (tied.language, tied.score, tied.margin, tied.accepted) == ("a", 0.5, 0.0, False)
    assert language_dictionaries(no_documents.withColumn("lang", F.lit("en"))) == {}
    assert set(language_dictionaries(odd_documents.withColumn("lang", F.when(F.col("doc_id") > 5, "en")))) == {"en"}


def test_samples_hold_whole_different_texts_of_frequent_languages(spark):
    rows = [("en", "word " * 3000)] * 9 + [("en", "OTHER")] + [("fr", "mot")] * 3 + [("typo", "x"), (None, "y"), ("en", None), ("en", " ")]
    labelled = spark.createDataFrame(rows, "lang string, text string")
    found = language_dictionaries(labelled, documents=2, languages=2)
    assert {k: sorted(v.decode().split("\n")) for k, v in found.items()} == {"en": ["other", "word " * 3000], "fr": ["mot"]}
