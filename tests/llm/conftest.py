"""Small documents for the text operators; all texts are made up for the tests."""

import random

import pytest

WORDS = "river stone cloud lantern harbor meadow violin copper winter garden marble thunder velvet island candle forest mirror silver pepper orchard".split()


def sentence(seed, words):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(words))


def odd_rows():
    """Nulls, empty and white texts, copies, near copies, a long text and characters of several bytes."""
    base = sentence(1, 120)
    near = base.split()
    near[60] = "changed"
    texts = [
        base, None, "", " \n\t", base, " ".join(near), sentence(2, 80), "Ünïcödé " * 40, base.upper(), sentence(3, 3),
        sentence(4, 30_000), base + "\n" + sentence(2, 80), "a", "   ", sentence(5, 80) + " " + base,
    ]
    return [(number, text) for number, text in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """The odd rows with further columns whose names operators might use themselves."""
    rows = [(number, text, "x", number, None, "y") for number, text in odd_rows()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string, start bigint, `row` string, component string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
