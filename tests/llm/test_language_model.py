import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import odd_rows, sentence
from tripkit.llm import language_model
from tripkit.llm.language_model import CLASSES, learn_weights, token_scores


def test_base_scores_match_counting_and_the_model_is_better(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = token_scores(docs, F.col("doc_id") % 5 > 0).where("doc_id % 5 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    assert found[1] < found[0] < 0


def test_counts_of_odd_rows(odd_documents):
    tokens = {n: [*re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")), None] for n, text in odd_rows()}
    counts = Counter(token for n, found in tokens.items() if n % 3 for token in found)
    total = sum(counts.values())
    rows = token_scores(odd_documents.repartition(3), F.col("doc_id") % 3 > 0).collect()
    assert len(rows) == len(tokens)
    for row in rows:
        found = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(found), sum(counts[t] > 0 for t in found), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in found), rel_tol=1e-9)
        assert -math.inf < row.score < 0


def test_no_training_rows_and_empty_tables(odd_documents, no_documents):
    rows = token_scores(odd_documents, F.lit(None).cast("boolean")).collect()
    assert {(r.n_known, r.train_tokens, r.base_score) for r in rows} == {(0, 0, 0.0)}
    assert token_scores(no_documents, F.lit(True)).count() == 0


def test_learned_weights_raise_the_likelihood():
    cells = np.array([(3 << 20) | (5 << 10) | 40, (3 << 20) | 30])
    amounts = np.array([900, 100])
    weights = learn_weights(cells, amounts, types=1_000)
    assert weights.shape == (CLASSES, 3) and np.allclose(weights.sum(axis=1), 1)
    assert weights[3][0] > 0.85


def expected_scores(rows, is_training, weights=None):
    """Scores from plain counts of all words and pairs; without weights, they are learned from every training occurrence."""
    tokens = {n: [*text.split(), None] for n, text in rows}
    words, pairs = Counter(), Counter()
    for n, found in tokens.items():
        if is_training(n):
            words.update(found)
            pairs.update(zip([None, *found], found))
    known = language_model.Counts(np.zeros(0), np.zeros(0), sum(words.values()), len(words))
    if weights is None:
        pair, context, word = (np.array(c) for c in zip(*((n, words[a], words[b]) for (a, b), n in pairs.items())))
        after, share, _ = language_model.mixture(pair - 1, context - 1, word - 1, known)
        weights = learn_weights(language_model._cell(context, after, share), pair, known.types)
    out = {}
    for n, found in tokens.items():
        counts = [np.array(c) for c in zip(*((pairs[a, b], words[a], words[b]) for a, b in zip([None, *found], found)))]
        parts = np.stack(language_model.mixture(*counts, known), axis=1)
        out[n] = np.log10((parts * weights[language_model.context_class(counts[1])]).sum(axis=1)).sum()
    return out


def compare_scores(spark, weights=None):
    rows = [(n, sentence(n % 50, 60) + (" hot pair" * 100 if n % 3 else " seldom seen")) for n in range(70)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    expected = expected_scores(rows, lambda n: n % 7 != 2, weights)
    found = {r.doc_id: r.score for r in token_scores(docs, F.col("doc_id") % 7 != 2).collect()}
    assert found.keys() == expected.keys()
    assert all(math.isclose(found[n], expected[n], rel_tol=1e-6) for n in expected)


@pytest.mark.parametrize("frequent", [language_model.BROADCAST_WORDS, 40, 0])
def test_every_context_is_counted_however_few_words_are_broadcast(spark, monkeypatch, frequent):
    weights = np.tile([0.5, 0.3, 0.2], (CLASSES, 1))
    monkeypatch.setattr(language_model, "BROADCAST_WORDS", frequent)
    monkeypatch.setattr(language_model, "learn_weights", lambda *_: weights)
    compare_scores(spark, weights)


@pytest.mark.parametrize("frequent", [language_model.BROADCAST_WORDS, 40])
def test_weights_are_learned_from_all_words_and_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "BROADCAST_WORDS", frequent)
    compare_scores(spark)


def test_the_most_used_pairs_are_settled_without_a_shuffle():
    tokens = np.array([5, 9] * 1_000 + [9, 5, 5], dtype=np.uint64)
    known = language_model.Counts(np.array([5, 9], dtype=np.uint64), np.array([1_002, 1_001]), 2_003, 2)
    everything = np.full(1 << 17, 255, dtype=np.uint8)
    heavy = language_model.Counts(np.array([1, 1 << 20]), np.array([1_000, 1_000]), 2_003, 2)
    found = language_model.Occurrences.read(tokens, np.ones(len(tokens), dtype=bool), known, everything, heavy)
    assert found.away.sum() == 2 and (found.pair[1:2_000] == 1_000).all()


def test_pairs_with_rarer_words_are_scored_where_they_were_counted(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BROADCAST_WORDS", 40)
    docs = spark.createDataFrame([(n, sentence(n % 50, 60)) for n in range(70)], "doc_id bigint, text string")
    plan = token_scores(docs, F.col("doc_id") % 7 != 2)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Join" not in plan
