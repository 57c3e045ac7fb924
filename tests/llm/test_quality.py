import math

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import odd_rows, sentence
from tripkit.llm.quality import STATISTICS, QualityRules, Rule, learn_quality_rules, text_statistics, tree_rules


def measured_by_hand(text):
    data = (text or "").encode()
    words = data.lower().split()
    runs = [tuple(words[k : k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))]
    share = lambda test: sum(test(chr(b)) for b in data) / max(len(data), 1)
    return [
        len(data), len(words), sum(map(len, words)) / max(len(words), 1), share(lambda c: c < "\x80" and c.isupper()), share(lambda c: c < "\x80" and c.isdigit()),
        share(lambda c: c in '!"#$%&()*+/:;<=>?@[\\]^_`{|}~'), share(lambda c: c in ".,'-"), share(lambda c: c == "\n"), share(lambda c: c >= "\x80"),
        len(set(words)) / max(len(words), 1), len(set(runs)) / max(len(runs), 1),
    ]


def test_statistics_match_a_plain_count(spark, odd_documents, no_documents):
    texts = dict(odd_rows()) | {50: "1,000 *** (ok) ~ x", 51: "one two"}
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame([(50, texts[50]), (51, texts[51])], "doc_id bigint, text string"))
    for row in docs.select("doc_id", text_statistics(F.col("text")).alias("s")).collect():
        assert list(row.s) == pytest.approx(measured_by_hand(texts[row.doc_id]))
    assert no_documents.select(text_statistics(F.col("text"))).count() == 0


def made_texts(spark):
    """Texts of words, and worse ones made of shouting or of one word again and again."""
    good = [(sentence(k, 40), 1) for k in range(150)]
    bad = [(sentence(k, 40).upper() + "!!!", 0) for k in range(40)] + [("word " * (20 + k), 0) for k in range(40)]
    return spark.createDataFrame(good + bad, "text string, good int").select("text", "good", text_statistics(F.col("text")).alias("statistics"), F.xxhash64("text").alias("order"))


def test_rules_tell_unseen_texts_apart(spark):
    texts = made_texts(spark)
    rules = learn_quality_rules(texts.where(F.col("order") % 3 != 0).withColumn("values", F.lit("x")))
    assert 0 < len(rules.weights) < 60
    wrong = texts.where(F.col("order") % 3 == 0).where((rules.score("statistics") >= 0.5) != (F.col("good") == 1))
    assert wrong.count() == 0
    empty = spark.createDataFrame([(None,), ("",)], "text string").select(text_statistics(F.col("text")).alias("statistics"))
    scores = {row[0] for row in empty.select(rules.score("statistics")).collect()}
    assert len(scores) == 1 and 0 <= scores.pop() <= 1


def test_labels_that_agree_or_are_missing(spark):
    texts = made_texts(spark)
    assert learn_quality_rules(texts.limit(0)) == QualityRules(0.0, ())
    assert learn_quality_rules(texts.withColumn("good", F.lit(None).cast("int"))) == QualityRules(0.0, ())
    only = learn_quality_rules(texts.where("good = 1"))
    assert not only.weights and only.start == pytest.approx(math.log(150.5 / 0.5))


def test_rules_follow_the_paths_of_trees():
    description = "\n".join([
        "RandomForestClassificationModel: uid=x, numTrees=1", "  Tree 0 (weight 1.0):", "    If (feature 1 <= 2.5)", "     Predict: 0.0", "    Else (feature 1 > 2.5)",
        "     If (feature 3 <= 1.0E-4)", "      Predict: 1.0", "     Else (feature 3 > 1.0E-4)", "      Predict: 0.0",
    ])
    few, many, plain, loud = (STATISTICS[1], False, 2.5), (STATISTICS[1], True, 2.5), (STATISTICS[3], False, 1e-4), (STATISTICS[3], True, 1e-4)
    assert tree_rules(description) == [Rule((few,)), Rule((many,)), Rule((plain, many)), Rule((loud, many))]
