import random
import tracemalloc

import numpy as np

from tests.llm.conftest import odd_rows, sentence
from tripkit.llm.hashing import Texts
from tripkit.llm.substrings import Parts, anchored_stretches, drop_repeated_passages, first_holders, holders_by_hash, passage_runs
from tripkit.llm.suffixes import suffix_order


def test_suffix_order_on_small_alphabets():
    draw = random.Random(5)
    for letters in (b"a", b"ab", b"abc", bytes(range(256))):
        for _ in range(300):
            text = bytes(draw.choice(letters) for _ in range(draw.randrange(25)))
            assert suffix_order(text) == sorted(range(len(text)), key=lambda k: text[k:])


def test_suffix_order_by_first_bytes():
    draw = random.Random(6)
    for letters in (b"a", b"ab", bytes(range(256))):
        for depth in (1, 6, 7, 8, 20, 50):
            text = bytes(draw.choice(letters) for _ in range(200))
            starts = [text[k : k + depth] for k in suffix_order(text, depth)]
            assert starts == sorted(text[k : k + depth] for k in range(len(text)))


def test_first_holders_of_windows():
    for holders in (first_holders, holders_by_hash):
        firsts = holders([b"abcdef", b"xabcdy", b"zzcdef"], np.array([3, 1, 2]), 4)
        assert [f.tolist() for f in firsts] == [[1, 3, 2], [1, 1, 1], [2, 2, 2]]


def without_repeats(rows, size=50):
    first, out = {}, {}
    for number, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for start in range(len(data) - size + 1):
            if first.setdefault(data[start : start + size], number) < number:
                gone[start : start + size] = True
        out[number] = bytes(b for b, drop in zip(data, gone, strict=True) if not drop)
    return out


def test_passages_stay_in_their_first_document(spark):
    passage = sentence(9, 12)
    rows = odd_rows() + [(200 + k, f"{sentence(k, 9)} {passage[k:]} {'ab' * k} {sentence(k + 40, 9)}") for k in range(8)]
    rows += [(300, "ha" * 60), (301, "x" + "ha" * 60), (302, passage[:49]), (303, passage[:50])]
    docs = spark.createDataFrame([(n, t, "x", 1) for n, t in rows], "doc_id bigint, text string, removed string, `rank` int").repartition(3)
    got = {r.doc_id: r for r in drop_repeated_passages(docs).collect()}
    assert {n: bytes(r.kept) for n, r in got.items()} == without_repeats(rows)
    for number, text in rows:
        spans = [(s.start, s.stop) for s in got[number].removed]
        assert got[number].n_bytes == len((text or "").encode()) == len(got[number].kept) + sum(b - a for a, b in spans)
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_repeated_ids_and_empty_tables(spark, no_documents):
    text = sentence(1, 30)
    docs = spark.createDataFrame([(1, text), (1, text), (1, "y" + text), (None, text)], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, len(r.kept)) for r in drop_repeated_passages(docs).collect()) == [(0, 0), (1, len(text)), (1, len(text)), (1, len(text) + 1)]
    assert drop_repeated_passages(no_documents).count() == 0


def test_common_phrase_in_many_surroundings(spark):
    draw = random.Random(3)
    phrase = "this phrase of forty bytes is everywhere"
    around = [sentence(k, 4) for k in range(12)]
    rows = [(n, f"{draw.choice(around)} {phrase} {draw.choice(around)} {'-' * draw.randrange(90)}{phrase}") for n in range(120)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    for largest_sort in (0, 1_000_000):
        got = {r.doc_id: bytes(r.kept) for r in drop_repeated_passages(docs, largest_sort=largest_sort).collect()}
        assert got == without_repeats(rows)


def test_memory_follows_a_portion_of_the_stretches():
    draw = np.random.default_rng(4)
    once = draw.integers(97, 123, 4_000_000).astype(np.uint8)  # made-up letters
    again = once.copy()
    again[::37] = 48  # short grams stay, but no window does
    data = np.concatenate([once, again])
    found = anchored_stretches(Texts(0, data, np.arange(0, 8_000_001, 1000)), 50)
    length = found.windows + 49
    text = b"".join(data[a : a + n].tobytes() for a, n in zip(found.start.tolist(), length.tolist(), strict=True))
    parts = Parts.distinct(found.anchor, found.content, found.owner, found.owner, length, text)
    parts = parts.take(np.flatnonzero(~parts.alone()))
    tracemalloc.start()
    assert sum(len(content) for content, *_ in passage_runs(parts, 50)) == 0
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(parts.text) > 5_000_000
    assert peak < 25 * len(parts.text)
