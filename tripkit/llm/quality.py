"""Judge the quality of texts by a few weighted rules over plain statistics.

Small trees learn from labelled texts where quality changes. Every path in them
becomes a rule, such as "more than 3 % symbols and less than half of the words
differ". A lasso logistic regression gives most rules no weight; the rest are
written as one column expression, so scoring needs nothing but the statistics.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.llm.hashing import SPACE, distinct_per_text, ngram_hashes, text_slices, word_hashes
from tripkit.llm.storage import stored

#: What is measured of a text: bytes and words, then shares of its bytes, then of its words and three-word runs.
STATISTICS = ("bytes", "words", "bytes_per_word", "capitals", "digits", "symbols", "stops", "line_ends", "accented", "different_words", "different_runs")

_BYTES = [chr(byte) for byte in range(128)]
_KINDS = {
    "capitals": [c.isupper() for c in _BYTES],
    "digits": [c.isdigit() for c in _BYTES],
    "symbols": [c.isprintable() and not c.isalnum() and c not in " .,'-" for c in _BYTES],
    "stops": [c in ".,'-" for c in _BYTES],
    "line_ends": [c == "\n" for c in _BYTES],
    "accented": [False] * 128,
}


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _statistics(texts: pa.Array) -> pa.Array:
    columns: dict[str, list[np.ndarray]] = {name: [np.zeros(0)] for name in STATISTICS}
    for part in text_slices(texts):
        size = np.diff(part.offsets)
        hashes, bounds = word_hashes(part)
        words, runs = np.diff(bounds), ngram_hashes(hashes, bounds, 3)
        spaces = np.append(0, np.cumsum(SPACE[part.data]))[part.offsets]
        found = {"bytes": size, "words": words, "bytes_per_word": _share(size - np.diff(spaces), words)}
        for kind, members in _KINDS.items():
            table = np.append(members, np.full(128, kind == "accented"))
            found[kind] = _share(np.diff(np.append(0, np.cumsum(table[part.data]))[part.offsets]), size)
        found["different_words"] = _share(np.diff(distinct_per_text(hashes, bounds)[1]), words)
        found["different_runs"] = _share(np.diff(distinct_per_text(*runs)[1]), np.diff(runs[1]))
        for name, values in found.items():
            columns[name].append(values.astype(float))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(values)) for values in columns.values()], names=list(columns))


def text_statistics(text: Column) -> Column:
    """The `STATISTICS` of a text as a struct of doubles; a null text counts as empty, and an empty text has only zeros."""
    return F.arrow_udf(_statistics, f"struct<{','.join(f'{name}:double' for name in STATISTICS)}>")(text)


class Rule(NamedTuple):
    """Conditions that must all hold: a statistic's name, whether it lies above the limit, and the limit."""

    conditions: tuple[tuple[str, bool, float], ...]

    def holds(self, statistics: str) -> Column:
        held = F.lit(True)
        for name, above, limit in self.conditions:
            value = F.col(f"{statistics}.{name}")
            held = held & ((value > limit) if above else (value <= limit))
        return held


class QualityRules(NamedTuple):
    """Weighted rules; the log odds of a good text are the sum of `start` and the weights of the rules that hold."""

    start: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self, statistics: str) -> Column:
        """How likely a text is good, from 0 to 1, given the column of its `text_statistics`."""
        odds = F.lit(self.start)
        for rule, weight in self.weights:
            odds = odds + F.when(rule.holds(statistics), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def tree_rules(description: str) -> list[Rule]:
    """Every path from a root to another node, as a rule, in the trees of Spark's textual description of a forest."""
    rules, path = {}, []
    for line in description.splitlines():
        branch = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if branch:
            depth = len(branch[1])
            path = [step for step in path if step[0] < depth] + [(depth, (STATISTICS[int(branch[2])], branch[3] == ">", float(branch[4])))]
            rules[Rule(tuple(sorted({condition for _, condition in path})))] = None
    return list(rules)


def learn_quality_rules(labelled: DataFrame, most_rows: int = 50_000, trees: int = 30, depth: int = 3, penalty: float = 0.001) -> QualityRules:
    """Learn rules from the columns statistics, good (0 or 1) and order (any number).

    At most `most_rows` rows are used, those with the smallest `order`; a hash of the
    text makes it a fair sample that doesn't depend on how texts are numbered. Rows
    with nulls are left out. If all labels agree, or nothing tells them apart, there
    are no rules: every score is the share of good texts, and 0.5 without labels.
    """
    values = F.array(*(F.col(f"statistics.{name}") for name in STATISTICS))
    rows = labelled.select("statistics", F.col("good").cast("double").alias("good"), "order", array_to_vector(values).alias("values"))
    rows = stored(rows.dropna().orderBy("order", "good", "values").limit(most_rows).drop("order"), "quality_sample")
    total, good = rows.agg(F.count("*"), F.coalesce(F.sum("good"), F.lit(0.0))).first()
    rules = []
    if 0 < good < total:
        forest = RandomForestClassifier(labelCol="good", featuresCol="values", numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", minInstancesPerNode=5, seed=7)
        rules = tree_rules(forest.fit(rows).toDebugString)
    if not rules:
        return QualityRules(float(np.log((good + 0.5) / (total - good + 0.5))), ())
    held = rows.select("good", array_to_vector(F.array(*(rule.holds("statistics").cast("double") for rule in rules))).alias("held"))
    lasso = LogisticRegression(labelCol="good", featuresCol="held", elasticNetParam=1.0, regParam=penalty).fit(held)
    weights = tuple((rule, float(weight)) for rule, weight in zip(rules, lasso.coefficients.toArray(), strict=True) if weight)
    return QualityRules(float(lasso.intercept), weights)
