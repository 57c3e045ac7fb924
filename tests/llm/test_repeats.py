import random

import numpy as np

from tests.llm.conftest import odd_rows, sentence
from tripkit.llm.repeats import collapse_repeats, periodic_runs


def runs_by_hand(symbols, least):
    """Every (start, length, smallest period), found by comparing all words a period apart."""
    found = {}
    for period in range(1, len(symbols) // 2 + 1):
        start = 0
        while start + period < len(symbols):
            end = start + period
            while end < len(symbols) and symbols[end] == symbols[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end - start), period)
            start = max(end - period + 1, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_of_small_alphabets():
    draw = random.Random(3)
    for letters in (1, 2, 3, 5):
        for _ in range(400):
            symbols = [draw.randrange(letters) for _ in range(draw.randrange(60))]
            if draw.random() < 0.5 and symbols:
                symbols += symbols[-draw.randrange(1, len(symbols) + 1) :] * draw.randrange(4)
            for least in (2, 12):
                found = periodic_runs(np.array(symbols, dtype=np.int64), least)
                assert list(zip(*(column.tolist() for column in found), strict=True)) == runs_by_hand(symbols, least)


def test_texts_keep_the_first_period_of_each_run(spark):
    rows = odd_rows() + [
        (100, "so it goes " * 9 + "until it ends"), (101, "ha " * 5000), (102, "x " * 11), (103, "x " * 12), (104, sentence(7, 900) + " " + sentence(7, 900)),
        (105, "so it goes\x0b\x0cSo it goes " * 8), (106, ("a b " * 9 + "c ") * 4), (None, "no id " * 7), (100, "an id that repeats " * 4),
    ]
    docs = spark.createDataFrame([(n, t, "x", 1) for n, t in rows], "doc_id bigint, text string, runs string, id int").repartition(3)
    got = sorted(((r.doc_id is None, r.doc_id), r.n_words, [tuple(run) for run in r.runs], r.text) for r in collapse_repeats(docs).collect())
    known = {10: [], 101: [(0, 5000, 1)]}  # too long to search by hand
    want = []
    for number, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = known[number] if number in known else runs_by_hand(words, 12)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        want.append(((number is None, number), len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert got == sorted(want)


def test_an_empty_table_has_no_repeats(no_documents):
    assert collapse_repeats(no_documents).count() == 0
