import re
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.conftest import WORDS, odd_rows, sentence
from tripkit.llm.similarity import SetParts, sets_that_meet, similar_documents, similar_groups

SPACE = "[^\x20\x09-\x0d]+"


def groups(rows, words, share):
    fold = lambda text: re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    sets = {}
    for number, text in rows:
        found = re.findall(SPACE, fold(text))
        sets[number] = {tuple(found[k : k + words]) for k in range(max(len(found) - words + 1, min(len(found), 1)))}
    group = {number: number for number in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= share * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {n: low if g == high else g for n, g in group.items()}
    return {number: (len(sets[number]), group[number]) for number in sets}


@pytest.mark.parametrize("words,share", [(5, 0.8), (4, 0.85), (1, 1)])
def test_groups_match_comparing_all_pairs(spark, odd_documents, words, share):
    rows = odd_rows()
    for chain in range(6):  # each text differs from the one before in a few words
        text = sentence(50, 150).split()
        for place in range(chain * 3):
            text[(place * 17) % 150] = WORDS[place % 20]
        rows.append((100 - chain, " ".join(text)))
    docs = spark.createDataFrame([(n, t, "x", 0) for n, t in rows], "doc_id bigint, text string, signature string, size int").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, words, share).collect()}
    assert got == groups(rows, words, share)


def test_repeated_rows_and_empty_tables(odd_documents, no_documents):
    doubled = similar_documents(odd_documents.union(odd_documents)).collect()
    once = {r.doc_id: r.component_id for r in similar_documents(odd_documents).collect()}
    assert len(doubled) == 2 * len(once) and {r.doc_id: r.component_id for r in doubled} == once
    assert similar_documents(no_documents).count() == 0


def test_blocks_compared_crosswise_find_the_same_pairs():
    draw = np.random.default_rng(1)
    base = draw.integers(0, 1 << 60, 60, dtype=np.uint64)
    sets = [np.sort(np.unique(np.where(draw.random(60) < 0.06, draw.integers(0, 1 << 60, 60, dtype=np.uint64), base))) for _ in range(40)]
    least = Fraction(8, 10)
    whole = similar_groups(sets, np.zeros(40), least)
    sides = np.arange(40) % 2
    crossed = similar_groups(sets, sides, least)
    linked = lambda a, b: len(np.intersect1d(sets[a], sets[b])) >= 0.8 * len(np.union1d(sets[a], sets[b]))
    assert all(whole[a] == whole[b] for a in range(40) for b in range(40) if linked(a, b))
    assert all(crossed[a] == crossed[b] for a in range(40) for b in range(40) if sides[a] != sides[b] and linked(a, b))


@pytest.mark.parametrize("least", [Fraction(80, 100), Fraction(85, 100)])
def test_sets_meet_when_similar_and_not_through_single_ngrams(least):
    draw = np.random.default_rng(2)
    numbers = lambda size: draw.integers(0, 1 << 64, size, dtype=np.uint64)
    often = numbers(3000)  # each is in several of the unrelated sets
    sets = [np.unique(np.append(draw.choice(often, 60, replace=False), numbers(240))) for _ in range(300)]
    near = [np.unique(np.append(s[draw.permutation(len(s))[:280]], numbers(20))) for s in sets[:50]]
    hashes = np.concatenate(sets + near)
    bounds = np.cumsum([0] + [len(s) for s in sets + near])
    keys, owner = SetParts(least).keys(hashes, bounds, np.zeros(len(hashes), dtype=bool))
    found = [set(keys[owner == k].tolist()) for k in range(350)]
    assert all(found[k] & found[300 + k] for k in range(50))
    met = sum(bool(found[a] & found[b]) for a in range(300) for b in range(a))
    assert met < 10


def test_parts_are_shuffled_once(spark):
    rows = [(5, 1), (7, 1), (9, 1), (9, 2), (4, 2), (3, 3), (8, 4), (8, 4)]
    met = sets_that_meet(spark.createDataFrame(rows, "set bigint, key bigint"))
    assert sorted(map(tuple, met.collect())) == [(7, 5), (9, 4), (9, 5)]
    plan = met._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan
    assert met._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning(key") == 1
