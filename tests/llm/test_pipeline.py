import corpus_pipeline
from pyspark.sql import functions as F

from tripkit.llm.storage import stored


def test_stages_keep_columns_and_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = docs.limit(3).withColumns({"doc_id": F.col("doc_id") + 1_000_000, "text": F.lit(None).cast("string"), "lang": F.lit(None).cast("string")})
    docs = docs.union(odd).union(docs.where("doc_id = 7"))
    clashing = ["kept_id", "leaking_id", "n_lines", "n_dropped", "found", "document", "row", "component_id"]
    docs = docs.withColumns({name: F.col("doc_id") for name in clashing})
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, sf001), "pipeline_test")
        assert kept.columns == columns and kept.count() < docs.count(), name
        assert kept.where(" or ".join(f"{name} <> doc_id" for name in clashing)).count() == 0
        assert kept.join(docs.select("doc_id"), "doc_id", "left_anti").count() == 0
        docs = kept
    assert docs.count() > 800 and docs.where("text is null or n_chars <> length(text)").count() == 0
    packed = corpus_pipeline.pack_windows(spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stages_take_an_empty_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0
