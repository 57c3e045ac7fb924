import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import odd_rows
from tripkit.llm.packing import ByteLevelEncoder, WindowPacker, pack_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoder_agrees_with_the_tokenizers_library():
    with open(VOCABULARY, encoding="utf-8") as file:
        encoder = ByteLevelEncoder(file.read())
    tokenizer = Tokenizer.from_file(VOCABULARY)
    texts = ["It's 3 o'clock \n\n  now", "a <|endoftext|> b", "漢字かな交じり 😀‍", " " * 300_000 + "x", "\r\n\t ", "ＦＵＬＬ ½ ²"]
    for text in texts:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packed_pieces_give_back_every_document(odd_documents):
    doubled = odd_documents.union(odd_documents.where("doc_id = 6"))
    pieces = pack_documents(doubled.repartition(3)).toPandas()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for number, text in odd_rows():
        mine = pieces[pieces.doc_id == number].sort_values("start")
        ids = np.concatenate([np.frombuffer(tokens, dtype="<u4") for tokens in mine.tokens]).tolist()
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert len(ids) == len(expected) * (2 if number == 6 else 1)
        if number != 6:
            assert ids == expected and set(mine.doc_tokens) == {len(expected)}
            assert mine.start.tolist() == np.cumsum([0, *mine.length[:-1]]).tolist()
    for _, window in pieces.groupby("sequence_id"):
        window = window.sort_values("offset")
        assert window.offset.tolist() == np.cumsum([0, *window.length[:-1]]).tolist()
        size = window.length.sum()
        assert size <= 1024 and size & (size - 1) == 0


def test_no_documents_give_no_pieces(no_documents):
    assert pack_documents(no_documents).count() == 0


@pytest.mark.parametrize("most_open", [2_048, 5])
def test_packer_places_each_token_once_and_bounds_open_windows(most_open):
    draw = np.random.default_rng(3)
    packer, total = WindowPacker(64, most_open), 0
    for key in range(500):
        size = int(draw.integers(1, 150))
        packer.add(key, np.arange(size, dtype=np.uint32))
        total += size
        assert packer.levels.sum() <= most_open
    packer.finish()
    sizes = [sum(len(ids) for _, _, ids in window) for window in packer.closed]
    assert sum(sizes) == total and sum(size < 64 for size in sizes) <= 6
    assert all((ids == np.arange(start, start + len(ids))).all() for window in packer.closed for _, start, ids in window)


def test_packer_fills_gaps_without_cutting():
    packer = WindowPacker(10)
    for key, size in enumerate([6, 4, 7, 3]):
        packer.add(key, np.zeros(size, dtype=np.uint32))
    assert len(packer.closed) == 2 and packer.levels.sum() == 0
