import random
import re
from collections import Counter

import numpy as np

from tests.llm.conftest import odd_rows
from tripkit.llm.spelling import near_entries, spelling_variants


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter makes two different words equal."""
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def test_scan_of_sorted_lists():
    draw = random.Random(1)
    for size in (1, 5, 60):
        for _ in range(60):
            groups = [sorted({"".join(draw.choice("abä") for _ in range(draw.randrange(6))) for _ in range(size)}) for _ in range(3)]
            texts = sum(groups, [])
            group = np.repeat(range(3), [len(g) for g in groups])
            one, other, whole = near_entries(texts, group, np.ones(len(texts), dtype=bool))
            want = {(i, k) for i in range(len(texts)) for k in range(len(texts)) if group[i] == group[k] and one_edit(texts[i], texts[k])}
            assert set(zip(one.tolist(), other.tolist(), strict=True)) == want and len(one) == len(want)
            assert all(w == texts[k].startswith(texts[i]) for i, k, w in zip(one.tolist(), other.tolist(), whole.tolist(), strict=True))


def variants_by_hand(texts, least_letters, least_count, ratio):
    counts = Counter(w for text in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    words = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= ratio * words[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}


def test_variants_match_a_comparison_of_all_words(spark):
    draw = random.Random(2)
    chain = ["lanterns ", "lantern " * 5, "lanter " * 30, "lantér " * 160, "Zantér " * 900]
    made = [" ".join("".join(draw.choice("aBé") for _ in range(draw.randrange(3, 9))) for _ in range(500)) for _ in range(8)]
    texts = [text for _, text in odd_rows()] + made + chain + ["x" * 5000 + " " + "x" * 5001 + " " + "x" * 4999 + "y"] + ["öööööö, ööööööö-öööööö"] * 3
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(4)
    for letters, count, ratio in ((3, 1, 2), (6, 5, 5)):
        got = [tuple(row) for row in spelling_variants(docs, letters, count, ratio).select("word", "n", "n_near", "form", "form_n", "root").collect()]
        assert set(got) == variants_by_hand(texts, letters, count, ratio) and len(got) == len(set(got))


def test_a_table_without_words(spark, no_documents):
    assert spelling_variants(no_documents).count() == 0
    assert spelling_variants(spark.createDataFrame([("a b", 1), (None, 2)], "text string, doc_id int")).count() == 0
